"""Connected components of a link table, without gathering links in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydroframe.llm.common import hottest, saved, spread_join


def _to_least(links: DataFrame, least: DataFrame) -> DataFrame:
    """Link b of each row to the node m that ``least`` gives for a.  A node with very many links is worked on by many tasks."""
    return spread_join(links, least.select("a", "m"), "a", F.xxhash64("b"), hottest(least, "a")).select(
        F.col("b").alias("a"), F.col("m").alias("b"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    least = saved(both.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("n")).withColumn("m", F.least("a", "m")))
    return _to_least(both.where("b > a"), least).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = saved(down.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("n")))
    return _to_least(down, least).where("a > b").union(least.select("a", "m")).distinct()


def star_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links but the roots; root is the least node of its component.

    ``links`` has two columns of one orderable type.  NULL ends and links of a
    node to itself are ignored.  Large-star and small-star steps alternate
    until nothing changes; the number of steps grows with the logarithm of the
    longest chain.  Each step's links are saved, so a lost executor costs one
    step at most.
    """
    a, b = links.columns
    now = saved(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct())
    seen = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        now = saved(_small_star(saved(_large_star(now))))
