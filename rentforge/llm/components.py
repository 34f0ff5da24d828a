"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentforge.llm.text import shuffled, written


def large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(shuffled(least), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def small_star(links: DataFrame) -> DataFrame:
    """Link each node's smaller neighbours, and itself, to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(shuffled(least), "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(spark: SparkSession, links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has two columns of comparable node ids; their order, repeats, null
    ends and links of a node to itself don't matter. Returns ``node`` and
    ``root``, one row per node with a link to another one. Each round is written
    to the shared folder; rounds grow with the logarithm of the longest chain.
    """
    a, b = (F.col(c) for c in links.columns)
    now = written(spark, links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                  .distinct(), "links")
    state = None
    for _ in range(max_rounds):
        size = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == state or not size[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = size
        now = written(spark, small_star(large_star(now)), "links")
    raise RuntimeError(f"links still changed after {max_rounds} rounds")
