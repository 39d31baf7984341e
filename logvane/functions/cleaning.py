"""Whole-table field cleaning and validation rules, JSON and XML payload columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Text that stands for "no value" in landed fields, compared case-insensitively after trimming.
NULL_WORDS = ["null", "undefined"]
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
HOUR_MINUTE_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]$"
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def clean_text(c: Column) -> Column:
    """Trimmed text; blank, 'null' and 'undefined' become NULL."""
    t = F.trim(c)
    return F.when((t == "") | F.lower(t).isin(NULL_WORDS), F.lit(None).cast("string")).otherwise(t)


def parse_number(c: Column, default: float | None = None, kind: str = "double") -> Column:
    """A trimmed number, or ``default`` when the text is not a number."""
    t = F.trim(c)
    value = F.when(t.rlike(NUMBER_PATTERN), t.try_cast(kind))
    return F.coalesce(value, F.lit(default).cast(kind)) if default is not None else value


def split_list(c: Column, sep: str = ",") -> Column:
    """Trimmed, non-empty items of a separated list; NULL stays NULL."""
    import re

    return F.filter(F.transform(F.split(c, re.escape(sep), -1), lambda x: F.trim(x)), lambda x: x != "")


def clean_fields(df: DataFrame, text: list[str] = (), numbers: dict[str, float | None] | None = None,
                 lists: dict[str, str] | None = None) -> DataFrame:
    """Apply the text, number and list rules to the named columns; others pass through."""
    numbers, lists = numbers or {}, lists or {}
    out = []
    for c in df.columns:
        if c in text:
            out.append(clean_text(F.col(c)).alias(c))
        elif c in numbers:
            out.append(parse_number(F.col(c), numbers[c]).alias(c))
        elif c in lists:
            out.append(split_list(F.col(c), lists[c]).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def rule(kind: str, c: Column) -> Column:
    """True when ``c`` fails the rule ``kind``: non_blank, numeric, positive, date or hour_minute."""
    t = F.trim(c)
    if kind == "non_blank":
        return c.isNull() | (t == "")
    if kind == "numeric":
        return c.isNull() | ~t.rlike(NUMBER_PATTERN)
    if kind == "positive":
        return c.isNull() | ~t.rlike(NUMBER_PATTERN) | (t.try_cast("double") <= 0)
    if kind == "date":
        return c.isNull() | ~t.rlike(DATE_PATTERN) | F.try_to_timestamp(t, F.lit("yyyy-MM-dd")).isNull()
    if kind == "hour_minute":
        return c.isNull() | ~t.rlike(HOUR_MINUTE_PATTERN)
    raise ValueError(f"unknown rule {kind}")


def validate_fields(df: DataFrame, rules: dict[str, tuple[str, str]]) -> DataFrame:
    """Failures per named rule in one pass: ``rules`` maps a name to (kind, column)."""
    counts = df.agg(*[F.count_if(rule(kind, F.col(col))).alias(name) for name, (kind, col) in rules.items()])
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("failures")) for n in rules]))
    return counts.select(stacked.alias("r")).select("r.*")


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def only_json_object(text: Column, schema: StructType | str) -> Column:
    """The one JSON object that a text holds, or NULL when it holds anything else, before or after it.

    The JSON reader ignores what follows a complete value.  So the text is
    read inside a list and inside an object: what closes one too early
    leaves the other broken.
    """
    kind = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(kind), STRICT_JSON)
    inside = F.from_json(F.concat(F.lit('{"o":'), text, F.lit("}")), "o struct<o: string>", STRICT_JSON)
    return F.when((F.size(listed) == 1) & inside["o"].isNotNull(), F.get(listed, F.lit(0)))


def json_to_columns(df: DataFrame, col: str, fields: dict[str, str]) -> DataFrame:
    """Parse a JSON payload column into typed fields; unknown fields are ignored.

    Values are read as text first and then converted, so a number written as
    a string ("5") still becomes an integer; a value that does not convert
    becomes NULL.
    """
    as_text = ", ".join(f"`{name}` string" for name in fields)
    parsed = df.withColumn("_j", F.from_json(col, as_text))
    typed = [(F.col(f"_j.`{n}`") if t == "string" else F.col(f"_j.`{n}`").try_cast(t)).alias(n)
             for n, t in fields.items()]
    return parsed.select(*[c for c in df.columns if c != col], *typed)


def columns_to_json(df: DataFrame, cols: list[str], name: str = "json") -> DataFrame:
    """One JSON object per row from ``cols``, NULL fields left out."""
    return df.withColumn(name, F.to_json(F.struct(*cols)))


def xml_to_columns(df: DataFrame, col: str, schema: str) -> DataFrame:
    """Parse an XML payload column into fields."""
    return df.withColumn("_x", F.from_xml(col, schema)).select(*[c for c in df.columns if c != col], "_x.*")


def columns_to_xml(df: DataFrame, cols: list[str], row_tag: str = "ROW", name: str = "xml") -> DataFrame:
    """One XML document per row from ``cols``."""
    return df.withColumn(name, F.to_xml(F.struct(*cols), {"rowTag": row_tag}))
