"""Churn classifier training, persistence, scoring and explanation with Spark ML."""
