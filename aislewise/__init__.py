"""Order analytics for an online grocer on Apache Spark: ingest, reports, marts, models and forecasts."""

__version__ = "0.1.0"
