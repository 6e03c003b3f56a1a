"""Persisted tables and their incremental updates."""
