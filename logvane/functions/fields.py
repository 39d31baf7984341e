"""Splitting delimited lines into fields."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_one_trailing(col: Column, sep: str) -> Column:
    """Remove a single trailing separator, if present."""
    return F.when(col.endswith(sep),
                  col.substr(F.lit(1), F.length(col) - F.lit(len(sep)))).otherwise(col)


def split_fields(col: Column, sep: str, strip_trailing: bool = False) -> Column:
    """Split on a literal separator, keeping empty fields (trailing ones too).

    With ``strip_trailing`` one trailing separator is removed first, so a
    stray separator at the end of a line does not add an empty field.
    """
    source = strip_one_trailing(col, sep) if strip_trailing else col
    return F.split(source, re.escape(sep), -1)


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based), or NULL when the line is shorter."""
    return F.get(fields, i)


def field_from_end(fields: Column, k: int) -> Column:
    """The ``k``-th field counted from the end (1 is the last)."""
    return F.get(fields, F.size(fields) - k)


def is_whole_number(col: Column) -> Column:
    """True for an unsigned run of decimal digits."""
    return col.rlike(r"^[0-9]+$")


def words_on_single_space(col: Column) -> Column:
    """Tokens between single spaces, empty tokens dropped, case kept."""
    return F.filter(F.split(col, " ", -1), lambda t: t != "")


def words_by_pattern(col: Column, pattern: str = "[a-z0-9_]+") -> Column:
    """Every run of text that matches ``pattern``, after lower-casing."""
    return F.regexp_extract_all(F.lower(col), F.lit(pattern), F.lit(0))


def words_lower_whitespace(col: Column) -> Column:
    """Lower-cased tokens between runs of whitespace, empty tokens dropped."""
    return F.filter(F.split(F.lower(col), r"\s+", -1), lambda t: t != "")
