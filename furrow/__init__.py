"""Farm sensor analytics on Spark: cleaning, daily metrics, drought alerts, audits and models."""

__version__ = "1.0.0"
