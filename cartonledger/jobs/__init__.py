"""Restartable batch jobs that keep files and tables up to date."""
