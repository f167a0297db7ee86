"""Connected components of large graphs, with Spark joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiweek.llm.common import written


def _to_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """One star step: connect the neighbours of each node to the least one.

    With ``both_ways`` a node moves its larger neighbours (large star),
    otherwise its smaller neighbours and itself (small star)."""
    pairs = edges.select("a", "b")
    if both_ways:
        pairs = pairs.union(edges.select("b", "a"))
    least = pairs.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = pairs.join(least, "a")
    if both_ways:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, root) for every node of ``edges`` (a, b) that is not the least of
    its component; ``root`` is the least.

    Alternating star steps shorten all paths until every component is one
    star.  The number of rounds grows with the logarithm of the longest path;
    each round is written to shared storage.
    """
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    state, before = written(ordered, "components"), None
    measure = [F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    while (now := state.agg(*measure).first()) != before:
        before = now
        state = written(_to_least(_to_least(state, True), False), "components")
    return state.toDF("id", "root")
