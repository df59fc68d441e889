"""Readers of the raw inputs and the date-partitioned growth table."""
