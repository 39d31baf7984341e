"""Vectors as numpy matrices inside tasks, and sums of such matrices over all tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """A column of equally long lists as one row each."""
    values = batch.column(column)
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def whole_numbers(vector: Column, scale: int, limit: float) -> Column:
    """``floor(scale * x)`` of each component as double, or null for vectors that can't be used.

    Those are null vectors and vectors with a component that is null, not
    finite, or not below ``limit`` once scaled.
    """
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < limit, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def summed(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``part(batch)``, an array of fixed size, over all batches of ``rows``.

    Each task adds up its own batches and Spark adds up the tasks, place by
    place, so only one array arrives here.  No rows give an empty array.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                more = part(batch)
                total = more if total is None else total + more
        if total is not None:
            yield pa.RecordBatch.from_pydict({"sums": pa.array([total.ravel()])})

    places = (rows.mapInArrow(add, f"sums array<{kind}>").select(F.posexplode("sums").alias("place", "value"))
              .groupBy("place").agg(F.sum("value").alias("value")).collect())
    return np.array([r["value"] for r in sorted(places)], np.int64 if kind == "long" else np.float64)
