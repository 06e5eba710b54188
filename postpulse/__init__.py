"""Trend, sentiment and regional analytics for social posts on Apache Spark."""
