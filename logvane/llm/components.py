"""Connected components of a graph of any size, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logvane.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``edges`` (``a``, ``b``): equal roots mean connected.

    Each round lets every node move to its neighbour (or itself) of lowest
    random rank and replaces the edges by those between the places moved to;
    that shrinks the graph by a constant factor, whatever its shape.  Counts
    are combined before each shuffle and joins have plain inputs, so a node
    with very many edges is spread over tasks.  Roots are arbitrary nodes.
    """
    graph = stored(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), "graph")
    found, turn = None, 0
    while found is None or not graph.isEmpty():
        rank = lambda c, t=turn: F.struct(F.xxhash64(F.col(c), F.lit(t)).alias("rank"), F.col(c).alias("node"))
        moves = stored(graph.groupBy("a").agg(F.min(rank("b")).alias("near"))
                       .select("a", F.least("near", rank("a"))["node"].alias("to")), "graph_moves")
        if found is None:
            found = moves.select(F.col("a").alias("node"), F.col("to").alias("root"))
        else:
            found = stored(found.join(moves, F.col("root") == F.col("a"), "left")
                           .select("node", F.coalesce("to", "root").alias("root")), "graph_roots")
        ends = moves.select(F.col("a").alias("b"), F.col("to").alias("b_to"))
        graph = stored(graph.join(moves, "a").join(ends, "b").where("to <> b_to")
                       .select(F.col("to").alias("a"), F.col("b_to").alias("b")).distinct(), "graph")
        turn += 1
    return found
