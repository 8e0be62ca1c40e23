"""Churn uplift analytics on Spark: choose which members to contact, and how many, to reduce churn."""

__version__ = "0.1.0"
