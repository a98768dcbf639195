"""Customer-retention analytics on PySpark: churn features, models, scoring and monitoring."""

__version__ = "0.1.0"
