"""Parsing of allocation forms with schema drift in their sheets and columns."""
