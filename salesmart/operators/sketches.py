"""Approximate and frequency statistics per group, built on Spark's aggregates.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna summary;
both merge partial sketches across partitions, so memory per group stays
bounded however many rows a group holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, group: Sequence[str], col: str, rsd: float = 0.01,
                       name: str = "approx_distinct") -> DataFrame:
    """Estimated distinct non-NULL values of ``col`` per group (relative std. error ``rsd``)."""
    return df.groupBy(*group).agg(F.approx_count_distinct(col, rsd).cast("double").alias(name),
                                  F.count(F.lit(1)).alias("rows"))


def approx_quantiles_by(df: DataFrame, group: Sequence[str], value: str,
                        quantiles: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Per group, the row count and values at the given quantiles; each returned
    value is taken by some row and its rank is within ``rows / accuracy`` of the
    exact rank."""
    q = F.percentile_approx(value, list(quantiles), accuracy)
    return df.groupBy(*group).agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))


def frequent_items(df: DataFrame, col: str, min_share: float, report_share: float | None = None) -> DataFrame:
    """Values of ``col`` holding at least ``report_share`` of non-NULL rows, with their share.

    Counts are exact: a partial aggregate per partition collapses hot values
    before the shuffle, so even a value holding a third of all rows costs one
    row per map task.  ``report_share`` defaults to ``min_share``.
    """
    report_share = min_share if report_share is None else report_share
    present = df.where(F.col(col).isNotNull())
    total = present.agg(F.count(F.lit(1))).scalar()
    counts = present.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    share = F.col("_n") / total
    return counts.where(share >= report_share).select(col, share.alias("share"))
