"""Aggregations and time-series analytics for positions, sales and the product catalog."""
