"""Connected components of a graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import checkpoint_root

#: Edges that one partition holds before another one is used.
ROWS_PER_PARTITION = 100_000


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder, so lost executors lose nothing."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for each node of ``edges`` (``a``, ``b``); the component is its smallest node.

    In every round each node merges into the one of itself and its neighbours that comes first in a random
    order, new for each round, so a constant share of the nodes is expected to vanish whatever the shape of the
    graph; a chain in the order of its ids would otherwise take as many rounds as it has nodes.  Edges are
    renamed and those inside one node dropped.  At the end the merges are followed from the last to the first.
    Nothing but the edge count reaches Spark's driver.  Edges with a NULL end are ignored.
    """
    edges = saved(edges.where(F.col("a") != F.col("b")).select("a", "b").distinct())
    merges = []
    while left := edges.count():
        # later rounds have fewer rows than this one, so they need no more partitions than its edges fill
        parts = -(-left // ROWS_PER_PARTITION)
        place = lambda c: F.struct(F.xxhash64(F.lit(len(merges)), c).alias("place"), F.col(c).alias("node"))
        both = edges.select("a", "b").union(edges.select("b", "a"))
        first = both.groupBy("a").agg(F.min(place("b")).alias("first"))
        merged = first.select(F.col("a").alias("node"), F.least("first", place("a"))["node"].alias("into"))
        merged = saved(merged.coalesce(parts))
        merges.append(merged)
        to_a = merged.select(F.col("node").alias("a"), F.col("into").alias("new_a"))
        to_b = merged.select(F.col("node").alias("b"), F.col("into").alias("new_b"))
        renamed = edges.join(to_a, "a").join(to_b, "b").where("new_a != new_b")
        edges = saved(
            renamed.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
            .distinct()
            .coalesce(parts)
        )
    if not merges:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    names = merges.pop()
    for merged in reversed(merges):
        later = names.select(F.col("node").alias("into"), F.col("into").alias("last"))
        names = merged.join(later, "into", "left").select("node", F.coalesce("last", "into").alias("into"))
    names = saved(names)
    smallest = names.groupBy("into").agg(F.min("node").alias("component"))
    return names.join(smallest, "into").select("node", "component")
