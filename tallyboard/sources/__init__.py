"""Readers for files, databases and SQL statements, and idempotent writers for results."""
