"""Readers for extracts and delivered files, and table storage."""
