"""Mixing sources to target weights by balanced sampling (the cube method).

Every source has a target number of words.  A document is taken zero, one or
two times, so that each source's words come to its target: the whole part of
target / size is taken for certain, and the rest is an inclusion probability.
The cube method turns these probabilities into decisions.  It moves them along
directions that change neither the source's expected words nor its expected
number of documents, until each is 0 or 1.  Small blocks of documents do that
independently and leave at most two open each; these meet in the next, far
smaller level.  The two or fewer that a whole source leaves are rounded so
that its words end nearest the target.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logvane.llm.tables import row_keys, rows_as_often, stored, word_count

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5  # words of the mix / words of all sources
MAX_COPIES = 2
BLOCK = 1000  # documents that one flight settles
_OPEN = 1e-9


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, cap: float = MAX_COPIES) -> DataFrame:
    """Targets per source from ``source`` and ``source_size``.

    Sources by code point, null last, take the weights in turn.  Their targets
    are in proportion to the weights and add up to ``share`` of all sizes,
    except that none exceeds ``cap`` times its size; what it would have had
    beyond goes to the others by weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one short row per source
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    table = stored(sizes.withColumn("weight", weight), "source_weights")
    most = cap * F.col("source_size")
    total = table.agg(F.sum("source_size")).first()[0] or 0
    level, met = 0.0, -1
    while True:  # raises the words per unit of weight until the set of capped sources is stable
        capped = (level * F.col("weight") >= most) if met >= 0 else F.lit(False)
        full, free, n = table.agg(F.sum(F.when(capped, most).otherwise(0.0)),
                                  F.sum(F.when(capped, 0.0).otherwise(F.col("weight"))),
                                  F.sum(capped.cast("int"))).first()
        if not free or n == met:
            break
        level, met = (share * total - full) / free, n
    return table.select("source", "source_size", F.least(most, F.lit(float(level)) * F.col("weight")).alias("target"))


def _fly(p: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move probabilities until at most two lie strictly between 0 and 1.

    Three open documents at a time have a direction that keeps both
    sum(p * size) and sum(p): the cross product of their sizes with ones.
    """
    p = p.tolist()
    s = size.tolist()
    draws = iter(rng.random(len(p) + 3).tolist())
    held: list[int] = []
    for i in range(len(p)):
        if not _OPEN < p[i] < 1 - _OPEN:
            continue
        held.append(i)
        if len(held) < 3:
            continue
        a, b, c = held
        u = (s[b] - s[c], s[c] - s[a], s[a] - s[b])
        if not any(u):
            u = (1.0, -1.0, 0.0)
        up = min((1 - p[k]) / v if v > 0 else p[k] / -v for k, v in zip(held, u) if v)
        down = min(p[k] / v if v > 0 else (1 - p[k]) / -v for k, v in zip(held, u) if v)
        step = up if next(draws) * (up + down) < down else -down
        for k, v in zip(held, u):
            p[k] += step * v
        held = [k for k in held if _OPEN < p[k] < 1 - _OPEN]
    return np.array(p)


def _land(p: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Round the few open probabilities so that the words, then the documents, stay nearest their totals."""
    at = np.flatnonzero((p > _OPEN) & (p < 1 - _OPEN))
    best = min(itertools.product((0.0, 1.0), repeat=len(at)),
               key=lambda x: (abs(float(((np.array(x) - p[at]) * size[at]).sum())), abs(sum(x) - float(p[at].sum())), x))
    out = p.copy()
    out[at] = best
    return out


def _flight(level: int, last: bool):
    def settle(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["mark", "size", "row"], kind="stable")
        seed = [level, int(block["mark"].iloc[0]) & 0xFFFFFFFF, len(block)]
        size = block["size"].to_numpy("f8")
        p = _fly(block["p"].to_numpy("f8"), size, np.random.default_rng(seed))
        return block.drop(columns="block").assign(p=_land(p, size) if last else p)
    return settle


def balanced_copies(rows: DataFrame, targets: DataFrame, block: int = BLOCK) -> DataFrame:
    """Add ``copies``, ``source_size`` and ``target`` to ``rows`` of ``row``, ``mark``, ``source`` and ``size``.

    ``mark`` is any hash that spreads the documents of a source over blocks,
    those without an id or with the same one too;
    the same marks and sizes give the same decisions.
    """
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    same = rows["source"].eqNullSafe(targets["source"])
    drawn = (rows.join(targets, same).drop(targets["source"])
             .withColumn("whole", F.floor(ratio + _OPEN)).withColumn("p", F.greatest(ratio - F.col("whole"), F.lit(0.0))))
    level, open_rows, done = 0, drawn, None
    while True:
        per_source = open_rows.groupBy("source").count()
        most = per_source.agg(F.max("count")).first()[0] or 0
        last = most <= block
        same = open_rows["source"].eqNullSafe(per_source["source"])
        blocks = F.ceil(F.col("count") / block)
        dealt = (open_rows.join(per_source, same).drop(per_source["source"])
                 .withColumn("block", F.pmod(F.xxhash64("mark", F.lit(level)), blocks)).drop("count"))
        schema = dealt.drop("block").schema
        flown = stored(dealt.groupBy("source", "block").applyInPandas(_flight(level, last), schema), "mixing_flight")
        if last:
            done = flown if done is None else done.unionByName(flown)
            return done.withColumn("copies", (F.col("whole") + F.round("p")).cast("int")).drop("whole", "p")
        unsettled = (F.col("p") > _OPEN) & (F.col("p") < 1 - _OPEN)
        settled = flown.where(~unsettled)
        done = settled if done is None else done.unionByName(settled)
        open_rows, level = flown.where(unsettled), level + 1


def _mix(rows: DataFrame) -> DataFrame:
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    return balanced_copies(rows, source_targets(sizes))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source") -> DataFrame:
    """``id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` for every row of ``docs``.

    ``size`` is the words of the text (null: none) and ``taken`` the words the
    mix takes from it.  Null is a source of its own; documents without words
    never exceed it; repeated rows are decided one by one.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                              F.xxhash64(id_column, text_column).alias("mark"), F.col(source_column).alias("source"),
                              word_count(F.col(text_column)).alias("size")), "mixing_sizes")
    return _mix(rows).withColumn("taken", F.col("copies") * F.col("size"))


def take_mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             source_column: str = "source") -> DataFrame:
    """The rows of the mix: each row of ``docs`` as often as it is taken, all columns as they were."""
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"),
                              F.xxhash64(id_column, text_column).alias("mark"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"),
                              *row_keys(docs)), "mixing_sizes")
    return rows_as_often(docs, _mix(rows).select("key1", "key2", F.col("copies").alias("times")), "mixed_rows")
