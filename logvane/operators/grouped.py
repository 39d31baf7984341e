"""Grouped folds and side-by-side groups.

Lists per key are built from distinct or pre-aggregated rows and sorted, so
results do not depend on shuffle order.  A key's list lives in one row:
use the long (key, value) form for keys that can hold millions of values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cogroup(a: DataFrame, b: DataFrame, key: str, a_value: str, b_value: str,
            a_name: str = "left", b_name: str = "right") -> DataFrame:
    """Per key on either side, the sorted values of both sides; a missing side is an empty list."""
    la = a.groupBy(key).agg(F.sort_array(F.collect_list(a_value)).alias(a_name))
    lb = b.groupBy(key).agg(F.sort_array(F.collect_list(b_value)).alias(b_name))
    ta = a.schema[a_value].dataType.simpleString()
    tb = b.schema[b_value].dataType.simpleString()
    both = la.join(lb, key, "full")
    return both.select(key, F.coalesce(a_name, F.array().cast(f"array<{ta}>")).alias(a_name),
                       F.coalesce(b_name, F.array().cast(f"array<{tb}>")).alias(b_name))


def group_values(df: DataFrame, keys: list[str], value: str, sep: str | None = None,
                 name: str = "values") -> DataFrame:
    """All values per key as a sorted list, or joined by ``sep``."""
    listed = F.sort_array(F.collect_list(value))
    out = F.array_join(listed, sep) if sep is not None else listed
    return df.groupBy(*keys).agg(out.alias(name))


def fold_ordered(df: DataFrame, keys: list[str], value: str, order: str, start: str, sep: str,
                 name: str = "folded") -> DataFrame:
    """Per key: ``start`` then the values in ``order``, joined by ``sep`` (start used once)."""
    listed = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).cast("string").alias("v"))))
    joined = F.array_join(F.transform(listed, lambda e: e["v"]), sep)
    return df.groupBy(*keys).agg(F.concat(F.lit(start + sep), joined).alias(name))


def aggregate_two_level(df: DataFrame, bucket: str, value: str, zero: float) -> DataFrame:
    """Sum over buckets of max(zero, bucket maximum), plus ``zero`` once more at the end."""
    per_bucket = df.groupBy(bucket).agg(F.greatest(F.max(value), F.lit(zero)).alias("_m"))
    return per_bucket.agg((F.sum("_m") + F.lit(zero)).alias("result"))


def aggregate_by_key(df: DataFrame, keys: list[str], bucket: str, value: str, zero: float) -> DataFrame:
    """Per key: sum over its buckets of max(zero, bucket maximum); ``zero`` enters only the inner step."""
    per_bucket = df.groupBy(*keys, bucket).agg(F.greatest(F.max(value), F.lit(zero)).alias("_m"))
    return per_bucket.groupBy(*keys).agg(F.sum("_m").alias("result"))


def combine_by_key(df: DataFrame, keys: list[str], create: dict[str, Column], merge: dict[str, Column],
                   finish: dict[str, Column], row_id: list[str], spread: int = 32) -> DataFrame:
    """Per key: buffers made from its rows, merged with each other, and results made from the merged ones.

    ``create`` names aggregates over rows, ``merge`` aggregates over buffers
    of the same names, ``finish`` expressions over the merged buffers.  Rows
    are dealt to ``spread`` buffers per key by a hash of ``row_id``, so a hot
    key is never gathered in one task.
    """
    deal = F.pmod(F.xxhash64(*row_id), F.lit(spread)).alias("_deal")
    parts = df.groupBy(*keys, deal).agg(*[c.alias(n) for n, c in create.items()])
    merged = parts.groupBy(*keys).agg(*[c.alias(n) for n, c in merge.items()])
    return merged.select(*keys, *[c.alias(n) for n, c in finish.items()])


def partition_profile(df: DataFrame, value: str) -> DataFrame:
    """Per physical partition: its index, row count and value sum."""
    return (df.groupBy(F.spark_partition_id().alias("partition"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(value).alias("total")))


def cluster_by_key(df: DataFrame, keys: list[str], order: list[str], partitions: int | None = None) -> DataFrame:
    """Every key in one partition, rows sorted by ``order`` inside it."""
    clustered = df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
    return clustered.sortWithinPartitions(*keys, *order)


def dictionary_lookup(df: DataFrame, col: str, mapping: dict[str, str], default: str,
                      name: str = "label") -> DataFrame:
    """Enrich rows from a small fixed dictionary, with a default for misses."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return df.withColumn(name, F.coalesce(F.try_element_at(m, F.col(col)), F.lit(default)))
