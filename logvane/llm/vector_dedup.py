"""Near-duplicate vectors by an inverted multi-index.

Two independent codebooks, one for each half of the vectors, span a grid of
cells; a vector lives in the cell of its nearest codewords.  To find its
neighbours it visits cells in the order of the multi-sequence traversal, by the
squared distance that the two halves together would have to move, and stops at
a bound that reaches the target recall.  The bound comes from neighbours drawn
at exactly the threshold around a sample of vectors.  Whatever meets in a cell
is verified by its exact cosine.

Equal vectors are indexed once and counted.  The grid grows with the number of
vectors.  Both the members and the visitors of a cell are cut into tiles, and
every tile of members meets every tile of visitors on its own, so a task holds
two tiles however many vectors are close.  It passes on link counts and a
spanning forest, not its pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logvane.llm.components import components
from logvane.llm.tables import small_enough, stored

SAMPLE = 10_000  # vectors that fit the codebooks and the bound; every vector is indexed
CODEWORDS = 32  # per half at least, so 1,024 cells
CELL = 1_000  # vectors in an average cell beyond which there are more codewords
RECALL = 0.95  # of neighbours at exactly the threshold; as either of two may find the other, more are found
TILE = 2_000  # members of a cell, and visitors, that one task compares


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _squared(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.maximum((points**2).sum(1)[:, None] - 2 * points @ words.T + (words**2).sum(1), 0)


def _codebook(points: np.ndarray, words: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Lloyd's algorithm; a codeword that loses all its points keeps its place."""
    book = points[rng.choice(len(points), min(words, len(points)), replace=False)].copy()
    for _ in range(rounds):
        near = _squared(points, book).argmin(1)
        count = np.bincount(near, minlength=len(book))
        total = np.zeros_like(book)
        np.add.at(total, near, points)
        book[count > 0] = total[count > 0] / count[count > 0, None]
    return book


@dataclass
class MultiIndex:
    """Codebooks of both halves and how far the traversal goes."""

    books: tuple[np.ndarray, np.ndarray]
    bound: float = 0.0

    def _moves(self, points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest codeword, and the squared distance to the border of every codeword's region."""
        far = _squared(points, book)
        home = far.argmin(1)
        gap = np.sqrt(_squared(book, book))[home]
        border = (far - far[np.arange(len(far)), home, None]) / np.maximum(2 * gap, 1e-12)
        border[np.arange(len(far)), home] = 0
        return home, border**2

    def moves(self, units: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """For each half, the home codeword of each vector and the squared distance to every other."""
        half = units.shape[1] // 2
        return self._moves(units[:, :half], self.books[0]), self._moves(units[:, half:], self.books[1])

    def visits(self, units: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Home cell of each vector, and the cells that it visits, by distance."""
        (a, left), (b, right) = self.moves(units)
        width, cells = len(self.books[1]), []
        for x, y in zip(left, right):
            rows, columns = np.flatnonzero(x <= self.bound), np.flatnonzero(y <= self.bound)
            far = x[rows, None] + y[columns]
            i, j = np.nonzero(far <= self.bound)
            cells.append((rows[i] * width + columns[j])[far[i, j].argsort(kind="stable")])
        return a * width + b, cells


def fit_index(sample: np.ndarray, min_cosine: float, codewords: int = CODEWORDS, recall: float = RECALL) -> MultiIndex:
    """Codebooks and traversal bound from a sample of unit vectors."""
    rng = np.random.default_rng(3)
    half = sample.shape[1] // 2
    index = MultiIndex((_codebook(sample[:, :half], codewords, rng), _codebook(sample[:, half:], codewords, rng)))
    tried = sample[rng.choice(len(sample), min(len(sample), 2000), replace=False)]
    aside = rng.standard_normal(tried.shape)
    aside -= (aside * tried).sum(1, keepdims=True) * tried
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    near = min_cosine * tried + np.sqrt(max(0.0, 1 - min_cosine**2)) * aside
    every = np.arange(len(tried))
    far = [moves[every, home] for (home, _), (_, moves) in zip(index.moves(near), index.moves(tried))]
    index.bound = float(np.quantile(far[0] + far[1], recall))
    return index


def _join(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> list[np.ndarray]:
    """Merge the groups in ``label`` along the pairs ``i``, ``j``; returns the places of the pairs that did it."""
    used = []
    while True:
        apart = np.flatnonzero(label[i] != label[j])
        if not len(apart):
            return used
        one, other = label[i[apart]], label[j[apart]]
        high, first = np.unique(np.maximum(one, other), return_index=True)
        into = np.arange(len(label))
        into[high] = np.minimum(one, other)[first]
        while (into[into] != into).any():
            into = into[into]
        label[:] = into[label]
        used.append(apart[first])


def _compare(min_cosine: float):
    """Links between a tile of a cell's members and a tile of its visitors."""
    def links(table: pa.Table) -> pa.Table:
        unit = np.stack(table["unit"].to_numpy(zero_copy_only=False))
        node, home, size, copies = (table[c].to_numpy() for c in ("node", "home", "size", "copies"))
        member = table["member"].to_numpy(zero_copy_only=False)
        visited = table["visits"].to_numpy(zero_copy_only=False)
        inside, guests = np.flatnonzero(member), np.flatnonzero(~member)
        found = np.zeros(len(node), np.int64)
        _, label = np.unique(node, return_inverse=True)
        a, b = [], []
        for at in range(0, len(guests), 512):
            block = guests[at:at + 512]
            i, j = np.nonzero(unit[block] @ unit[inside].T >= min_cosine)
            i, j = block[i], inside[j]
            real = (node[i] != node[j]) & (size[i] == size[j])
            i, j = i[real], j[real]
            np.add.at(found, i, copies[j])
            # the other way round is counted where j visits i's home, unless it never goes there
            away = np.flatnonzero(home[i] != home[j])
            alone = away[[home[x] not in visited[y] for x, y in zip(i[away].tolist(), j[away].tolist())]] \
                if len(away) else away
            np.add.at(found, j[alone], copies[i[alone]])
            for used in _join(label, i, j):
                a.append(node[i[used]])
                b.append(node[j[used]])
        some = np.flatnonzero(found)
        joined, to = np.concatenate([node[:0], *a]), np.concatenate([node[:0], *b])
        return pa.table({"node": pa.array(np.concatenate([node[some], joined]), pa.int64()),
                         "links": pa.array(np.concatenate([found[some], np.zeros(len(joined), np.int64)]), pa.int64()),
                         "other": pa.array([None] * len(some) + to.tolist(), pa.int64())})
    return links


def link_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                 min_cosine: float = 0.95, codewords: int = CODEWORDS, recall: float = RECALL,
                 tile: int = TILE) -> DataFrame:
    """``id``, ``n_links``, ``component`` and ``kept`` for every row of ``vectors``.

    Rows link when their cosine is at least ``min_cosine``; rows of different
    length never do.  Null, empty and zero vectors and those with null or
    non-finite values have no links and are components of their own.
    ``component`` is the smallest id reachable and ``kept`` marks the rows
    that have it.
    """
    value = F.transform(F.col(vector_column), lambda x: x.cast("double"))
    good = F.coalesce(F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(value, lambda x: x != 0), F.lit(False))
    rows = stored(vectors.select(F.col(id_column).alias("id"), F.when(good, value).alias("vector")), "vectors")
    distinct = stored(rows.where(F.col("vector").isNotNull()).groupBy("vector")
                      .agg(F.min("id").alias("first"), F.count("*").alias("copies"))
                      .withColumn("node", F.monotonically_increasing_id()), "distinct_vectors")
    longest, n = distinct.agg(F.max(F.size("vector")), F.count("*")).first()
    alone = rows.where(F.col("vector").isNull()).select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"), F.lit(True).alias("kept"))
    if longest is None:
        return alone
    longest += longest % 2

    def units(column) -> np.ndarray:
        out = np.zeros((len(column), longest))
        for i, v in enumerate(column.to_numpy(zero_copy_only=False)):
            out[i, :len(v)] = v / np.abs(v).max()
        return _unit(out)

    sample = distinct.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE).toArrow()
    index = fit_index(units(sample["vector"]), min_cosine, max(codewords, math.ceil(math.sqrt(n / CELL))), recall)
    shared = rows.sparkSession.sparkContext.broadcast(index)

    def place(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                unit = units(part["vector"])
                home, cells = shared.value.visits(unit)
                yield pa.RecordBatch.from_arrays(
                    [part["node"], part["copies"], pa.array([len(v) for v in part["vector"]], pa.int32()),
                     pa.array(home, pa.int32()), pa.array(cells, pa.list_(pa.int32())),
                     pa.array(list(unit), pa.list_(pa.float64()))],
                    names=["node", "copies", "size", "home", "visits", "unit"])

    placed = stored(distinct.select("node", "copies", "vector").mapInArrow(
        place, "node long, copies long, size int, home int, visits array<int>, unit array<double>"), "placed_vectors")
    inside = placed.groupBy(F.col("home").alias("cell")).agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles"))
    guests = (placed.select(F.explode("visits").alias("cell")).groupBy("cell")
              .agg(F.ceil(F.count("*") / tile).cast("int").alias("guest_tiles")))
    tiles = small_enough(stored(inside.join(guests, "cell"), "cell_tiles"))  # one row per cell
    own = F.xxhash64("node")
    as_guest = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: F.struct(
        t.alias("tile"), F.pmod(own, "guest_tiles").cast("int").alias("guest_tile"), F.lit(False).alias("member")))
    as_member = F.transform(F.sequence(F.lit(0), F.col("guest_tiles") - 1), lambda t: F.struct(
        F.pmod(own, "tiles").cast("int").alias("tile"), t.alias("guest_tile"), F.lit(True).alias("member")))
    met = (placed.withColumn("cell", F.explode("visits")).join(tiles, "cell")
           .withColumn("place", F.explode(F.when(F.col("cell") == F.col("home"), F.concat(as_guest, as_member))
                                          .otherwise(as_guest))).select("*", "place.*").drop("place"))
    found = stored(met.groupBy("cell", "tile", "guest_tile").applyInArrow(
        _compare(min_cosine), "node long, links long, other long"), "vector_links")
    counts = found.where("links > 0").groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.where("other IS NOT NULL").select(F.col("node").alias("a"), F.col("other").alias("b")))
    linked = distinct.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = linked.groupBy("root").agg(F.min("first").alias("component"))
    classes = stored(linked.join(smallest, "root").join(counts, "node", "left").select(
        "vector", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "vector_classes")
    return rows.join(classes, "vector").select(
        "id", "n_links", "component", F.col("id").eqNullSafe(F.col("component")).alias("kept")).unionByName(alone)
