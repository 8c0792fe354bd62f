"""Market time-series analytics on Spark: quote ingestion, feature engineering, model training and evaluation."""

__version__ = "0.1.0"
