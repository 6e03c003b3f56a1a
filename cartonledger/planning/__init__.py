"""Carton transfer and allocation planning."""
