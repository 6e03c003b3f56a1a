"""Writers for report tables, persisted state and XLSX workbooks."""
