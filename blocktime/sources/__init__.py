"""Readers and writers for source files, CSV deliveries, JSON payloads and data lake tables."""
