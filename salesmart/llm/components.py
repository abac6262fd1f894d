"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.skew import join_per_key
from salesmart.session import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for each node that has a link.

    ``links`` has the long columns ``a`` and ``b``.  Returns ``node`` and ``component``.
    Distributed union-find by alternating star contractions: every node hands its larger
    neighbours, then its smaller ones, to the smallest neighbour, until each component is
    a star.  The number of rounds grows with the logarithm of the component size.  Each
    round is checkpointed, which also bounds what a lost executor costs.
    """
    ensure_checkpoint_dir(links.sparkSession)
    down = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    links = links.where("a != b").select(down).distinct().checkpoint()
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = join_per_key(both, lowest, ["a"], "b").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a != b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = join_per_key(larger, lowest, ["a"], "b")
        smaller = smaller.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("s")).select("s.*")
        links = smaller.where("a != b").select(down).distinct().checkpoint()
        before, state = state, _state(links)
        if state == before:
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
