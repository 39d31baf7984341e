"""Influence of the members of a network: PageRank by doubling the length of paths.

With M the links weighted by damping / links of the source, the ranks are
proportional to the sum of all powers of M applied to ones; members without
links only scale all ranks alike.  The sum over paths of up to 2n steps is the
one over n steps plus M^n applied to it, so where members have few links each
(one friend, say) some eight rounds do the work of a hundred.  Where longer
paths would multiply the rows, the length stops growing and is applied again
and again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logvane.session import materialize

DAMPING = 0.85
TOLERANCE = 1e-8  # relative error of every rank
GROWTH = 4  # rows of longer paths, as a multiple of the links, up to which the length is doubled


def _apply(paths: DataFrame, values: DataFrame) -> DataFrame:
    """What each member receives along ``paths`` when the members send ``values``."""
    return (paths.join(values.withColumnRenamed("member", "src"), "src").groupBy(F.col("dst").alias("member"))
            .agg(F.sum(F.col("weight") * F.col("value")).alias("value")))


def _double(paths: DataFrame, limit: int) -> DataFrame | None:
    """Paths of twice the length, or None when there would be more than ``limit`` before they are merged."""
    arriving = paths.groupBy(F.col("dst").alias("member")).agg(F.count("*").alias("arriving"))
    leaving = paths.groupBy(F.col("src").alias("member")).agg(F.count("*").alias("leaving"))
    rows = arriving.join(leaving, "member").agg(F.sum(F.col("arriving").cast("double") * F.col("leaving"))).first()[0]
    if (rows or 0) > limit:
        return None
    first = paths.select("src", F.col("dst").alias("via"), F.col("weight").alias("first"))
    second = paths.select(F.col("src").alias("via"), "dst", "weight")
    return materialize(first.join(second, "via").groupBy("src", "dst").agg(F.sum(F.col("first") * F.col("weight")).alias("weight")))


def influence(members: DataFrame, links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``member`` and ``influence`` for every row of ``members``; all influence adds up to 1.

    ``members`` holds each ``member`` once, ``links`` each pair (``src``,
    ``dst``) of members once.  Members without links share theirs among all.
    """
    out = links.groupBy("src").agg((F.lit(damping) / F.count("*")).alias("weight"))
    paths = materialize(links.join(out, "src").select("src", "dst", "weight"))
    limit = GROWTH * max(paths.count(), 1)
    total = term = materialize(members.select("member", F.lit(1.0).alias("value")))
    doubling = True
    while True:
        # every rank is at least 1, so the largest part still to come bounds the relative error of all
        term = materialize(_apply(paths, total if doubling else term))
        largest = term.agg(F.max("value")).first()[0] or 0.0
        total = materialize(total.unionByName(term).groupBy("member").agg(F.sum("value").alias("value")))
        if largest <= tolerance:
            break
        if doubling:
            longer = _double(paths, limit)
            doubling = longer is not None
            paths = longer if doubling else paths
    everything = total.agg(F.sum("value")).first()[0]
    return total.select("member", (F.col("value") / everything).alias("influence"))
