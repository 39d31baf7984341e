"""Reusable DataFrame operators that Spark does not provide as one call."""
