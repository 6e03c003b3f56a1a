"""Forecasts and classifiers."""
