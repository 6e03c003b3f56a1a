"""Readers for Parquet tables and uploaded XLSX workbooks."""
