"""Connected components of a graph given as pairs of node numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.common import saved


def _stars(pairs: DataFrame) -> DataFrame:
    """One round: every node hangs its larger, then its smaller neighbours on the smallest."""
    both = pairs.union(pairs.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    larger = both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("root").alias("low"))
    larger = larger.distinct()
    least = larger.groupBy("high").agg(F.min("low").alias("root"))
    smaller = larger.join(least, "high").select(
        F.when(F.col("low") == F.col("root"), F.col("high")).otherwise(F.col("low")).alias("high"), F.col("root").alias("low")
    )
    return smaller.distinct()


def connected_roots(pairs: DataFrame) -> DataFrame:
    """(node, root) for every node of a pair that isn't the smallest of its component.

    pairs holds two bigint columns; a pair of equal nodes or with a null is no
    link. The rounds alternate between hanging larger and smaller neighbours on
    the smallest one seen, until nothing changes; their number grows with the
    logarithm of a component's width. Links stay in Spark tables throughout.
    """
    a, b = pairs.columns
    now = saved(pairs.where(f"{a} <> {b}").select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    mark = now.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
    while mark[0]:
        now = saved(_stars(now))
        before, mark = mark, now.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if mark == before:
            break
    return now.select(F.col("high").alias("node"), F.col("low").alias("root"))
