"""Preparation of text, pages and vectors for training language models.

Each module holds one operator with a general interface (any table, any column
names); ``jobs`` applies them to the landed tables with production settings.
"""
