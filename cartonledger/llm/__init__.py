"""Prepare a text corpus for language-model training: filter, deduplicate, decontaminate, count, search and pack.

Document operators read the ``doc_id`` and ``text`` columns and document any other columns they require. Extra columns
never affect them, regardless of name. No other part of the library imports this package.
"""
