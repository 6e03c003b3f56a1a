"""Data quality checks for input errors that drop or distort carton counts."""
