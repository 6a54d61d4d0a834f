"""Subscriber churn analytics on Spark, from landed billing files to scored retention lists."""

__version__ = "0.1.0"
