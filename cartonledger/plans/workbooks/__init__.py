"""XLSX workbook ingestion and export."""
