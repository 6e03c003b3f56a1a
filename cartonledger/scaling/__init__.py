"""Joins, running aggregates and graph algorithms that stay parallel under data skew."""
