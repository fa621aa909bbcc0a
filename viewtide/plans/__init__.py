"""Batch jobs over bounded data."""
