"""Exact copies of texts, with frequent texts settled before the shuffle.

A Misra-Gries summary of the text digests finds every digest that holds more
than about one in 3,000 rows.  These candidates (a bounded list) are counted
exactly, and the row that stays in each such group is broadcast: the other
copies are decided where they are read.  Only the remaining digests, none of
which is frequent, are shuffled to one place each.  Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logvane.llm.tables import ascii_lower, row_keys, rows_as_often, stored

TRACKED = 4096  # counters of the summary: the bound of what is broadcast
SHARD_TASKS = 64  # summaries merged at a time


def text_digest(text):
    """SHA-256 of the UTF-8 text after lower-casing A-Z, in lower-case hex; null counts as empty."""
    return F.sha2(ascii_lower(F.coalesce(text, F.lit(""))), 256)


def frequent_values(rows: DataFrame, column: str, tracked: int = TRACKED) -> DataFrame:
    """At most ``tracked`` values of ``column``, all those with over ``1 / (0.75 tracked)`` of the rows among them.

    Each task summarizes its rows with a Misra-Gries sketch; sketches merge
    in groups of tasks and then once more.
    """
    shards = (rows.select(column, F.floor(F.spark_partition_id() / SHARD_TASKS).alias("shard"))
              .groupBy("shard").agg(F.expr(f"approx_top_k_accumulate({column}, {tracked}) AS sketch")))
    merged = shards.groupBy((F.col("shard") >= 0).alias("all")).agg(F.expr(f"approx_top_k_combine(sketch, {tracked}) AS sketch"))
    return (merged.select(F.expr(f"inline(approx_top_k_estimate(sketch, {tracked}))"))
            .where(F.col("count") > 1).select(F.col("item").alias(column)))


def mark_copies(digests: DataFrame, tracked: int = TRACKED) -> DataFrame:
    """Decide which row of each group of equal digests stays.

    ``digests`` has ``row`` (unique), ``id`` and ``digest`` and should be a
    stored table, as it is read several times.  Adds ``keep_id``,
    ``group_size`` and ``kept``.  The largest id stays; among rows that share
    it, the one with the largest row number.  A null id ranks below all.
    Other columns of ``digests`` stay.
    """
    winner = F.max(F.struct("id", "row"))
    winners = (digests.join(F.broadcast(frequent_values(digests, "digest", tracked)), "digest")
               .groupBy("digest").agg(winner.alias("winner"), F.count("*").alias("group_size")))
    winners = stored(winners, "frequent_copies")  # at most `tracked` rows
    frequent = digests.join(F.broadcast(winners), "digest")
    rest = digests.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
    same = Window.partitionBy("digest")
    rest = rest.withColumn("winner", winner.over(same)).withColumn("group_size", F.count("*").over(same))
    columns = ["row", "id", "digest", F.col("winner.id").alias("keep_id"), "group_size",
               (F.col("winner.row") == F.col("row")).alias("kept"),
               *[c for c in digests.columns if c not in ("row", "id", "digest")]]
    return frequent.select(*columns).unionByName(rest.select(*columns))


def mark_document_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``row``, ``id``, ``digest``, ``keep_id``, ``group_size``, ``kept`` for every row of ``docs``.

    Texts are equal when identical after lower-casing A-Z; null and empty
    texts are one group.  An empty table gives an empty result.
    """
    return mark_copies(stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                                          text_digest(F.col(text_column)).alias("digest")), "text_digests"))


def drop_document_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were."""
    digests = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                                 text_digest(F.col(text_column)).alias("digest"), *row_keys(docs)), "text_digests")
    kept = mark_copies(digests).select("key1", "key2", F.col("kept").cast("int").alias("times"))
    return rows_as_often(docs, kept, "exact_copies")
