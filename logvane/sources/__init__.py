"""Readers and writers for tables, files and databases."""
