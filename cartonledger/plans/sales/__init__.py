"""Queries that attribute order lines and grants to teams."""
