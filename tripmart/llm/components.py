"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.runs import checkpointed, joined


def connected_components(links: DataFrame, src: str = "src", dst: str = "dst", large_groups: bool = False) -> DataFrame:
    """Components of the undirected graph whose edges are the rows of ``links``.

    Returns ``id, component`` for every id that has a link to another one, where
    ``component`` is the smallest id that can be reached. Links with a null end,
    loops and repeats have no effect; an empty table gives an empty result.

    Every round joins each vertex to the neighbour of lowest hash (itself
    included) and keeps the links between different vertices that remain. Hash
    order makes long chains shrink by a constant share, so the number of rounds
    grows with the logarithm of the graph. All steps are joins and partial
    aggregates; links and labels stay on the executors.
    With ``large_groups`` a component may hold most ids and is still named by many
    tasks, at the cost of a few more stages.
    """
    edges = checkpointed(_distinct_edges(links.select(F.col(src).cast("long").alias("a"), F.col(dst).cast("long").alias("b"))))
    members: DataFrame | None = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = F.min(F.struct(F.xxhash64("b").alias("rank"), F.col("b").alias("id")))
        own = F.struct(F.xxhash64("a").alias("rank"), F.col("a").alias("id"))
        lowered = checkpointed(
            both.groupBy("a").agg(lowest.alias("low")).select("a", F.least("low", own)["id"].alias("root"))
        )
        if members is None:
            members = lowered.select(F.col("a").alias("id"), "root")
        else:
            onward = lowered.select(F.col("a").alias("root"), F.col("root").alias("next"))
            members = members.join(onward, "root", "left").select("id", F.coalesce("next", "root").alias("root"))
            members = checkpointed(members)
        of_a = lowered.withColumnRenamed("root", "root_a")
        of_b = lowered.select(F.col("a").alias("b"), F.col("root").alias("root_b"))
        moved = edges.join(of_a, "a").join(of_b, "b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
        edges = checkpointed(_distinct_edges(moved))
    if members is None:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    smallest = members.groupBy("root").agg(F.min("id").alias("component"))
    named = joined(members, smallest, "root") if large_groups else members.join(smallest, "root")
    return named.select("id", "component")


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
