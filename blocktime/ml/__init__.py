"""Feature encoding, training, evaluation, registration and scoring of the delay models."""
