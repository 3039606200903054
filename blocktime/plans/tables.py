"""Names of the lake tables written by the jobs."""

# Flight history
BRONZE = "bronze_flights"
BAD_LINES = "bad_lines"
SILVER = "silver_flights"
ROUTE_STATS = "route_stats"
AIRLINE_DIRECTORY = "airline_directory"
GOLD = "gold_flights"
ENCODING = "feature_encoding"
SELECTED_SLOTS = "selected_slots"
TRAINING_SETS = {"pre": "training_set_pre", "in": "training_set_in"}

# Lookups and serving outputs
REJECTED_REQUESTS = "rejected_requests"
LOOKUP_SILVER = "lookup_silver"
LOOKUP_GOLD = "lookup_gold"
LOOKUP_VECTORS = {"pre": "lookup_vectors_pre", "in": "lookup_vectors_in"}
PREDICTIONS = "predictions"
PHASE_PREDICTIONS = "phase_predictions"
RECOMMENDATIONS = "recommendations"

# Streaming sinks
STREAMED_BRONZE = "streamed_bronze_flights"
STREAMED_BAD_LINES = "streamed_bad_lines"
CURRENT_LOOKUP_SILVER = "current_lookup_silver"
CURRENT_PREDICTIONS = "current_predictions"
HIGH_RISK_ALERTS = "high_risk_alerts"

# Tree model evaluation on prepared samples
TREE_IMPORTANCES = "tree_importances"
TREE_CONFUSION = "tree_confusion_matrix"
TREE_ROC = "tree_roc_points"
