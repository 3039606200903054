"""Flight on-time analytics on Spark: from raw records to delay models, alternative flights and dashboards."""

__version__ = "0.1.0"
