"""Intermediate tables, row numbers and text expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from logvane.session import work_path

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BROADCAST_ROWS = 1_000_000  # listed rows of 32 bytes that may travel to every executor
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Cuts the lineage, so later passes neither repeat the work nor depend on
    the executors that did it.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_enough(listed: DataFrame) -> DataFrame:
    """The stored table ``listed``, marked for broadcasting if its counted length allows."""
    return F.broadcast(listed) if listed.count() <= BROADCAST_ROWS else listed


def row_keys(docs: DataFrame) -> list[Column]:
    """``key1`` and ``key2``: a 128-bit hash of all columns, the same for equal rows only.

    The hash skips nulls, so where they are is hashed as well; nested values
    and maps are hashed as JSON text, which keeps their nulls.
    """
    values = []
    for field in docs.schema:
        column = F.col("`" + field.name.replace("`", "``") + "`")
        plain = isinstance(field.dataType, AtomicType) and not isinstance(field.dataType, VariantType)
        values += [column if plain else F.to_json(F.struct(column), {"ignoreNullFields": "false"}), column.isNull()]
    return [F.xxhash64(F.lit(n), *values).alias(f"key{n}") for n in (1, 2)]


def rows_as_often(docs: DataFrame, times: DataFrame, name: str) -> DataFrame:
    """``docs`` with every row as often as asked for, all columns as they were.

    ``times`` has ``key1``, ``key2`` and ``times`` for each row of ``docs``;
    rows that are equal in all columns are interchangeable.  Only rows that
    are not taken exactly once are listed, and the list is broadcast when its
    counted length allows; otherwise both sides are shuffled.
    """
    changed = stored(times.groupBy("key1", "key2").agg(F.count("*").alias("present"), F.sum("times").alias("wanted"))
                     .where("present <> wanted"), name)
    listed = small_enough(changed)
    found = docs.select(*row_keys(docs), F.struct("*").alias("doc")).join(listed, ["key1", "key2"], "left")
    once = found.where("wanted IS NULL OR (wanted > 0 AND present = 1)")
    if not changed.where("wanted > 0 AND present > 1").isEmpty():
        once = once.unionByName(found.where("wanted > 0 AND present > 1").dropDuplicates(["key1", "key2"]))
    wanted = F.coalesce("wanted", F.lit(1)).cast("int")
    return once.withColumn("copy", F.explode(F.sequence(F.lit(1), wanted))).select("doc.*")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ASCII_UPPER, ASCII_UPPER.lower()))


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
