"""Queries for carton transfer and allocation planning."""
