"""Batch and streaming readers for stored tables, behavior CSV and plain text."""
