"""Readers: the project's tables, delivered CSV extracts and their headers."""
