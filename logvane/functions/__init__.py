"""Column expressions for parsing and normalising log fields.

Everything here builds JVM-side expressions, so the parsing stays inside
whole-stage code generation and never crosses into Python.
"""
