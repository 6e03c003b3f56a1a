"""Queries for the allocation balance and its intermediate steps."""
