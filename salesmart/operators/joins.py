"""Join operators: attribute enrichment, surrogate key lookup and point-in-time matches.

All joins are left outer equi-joins on exact values: NULL keys never match and
duplicate right-hand keys multiply rows.  Join strategy is left to adaptive
execution, which broadcasts a side only after measuring it below the
configured threshold and splits skewed partitions otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def enrich(anchor: DataFrame, lookups: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Left-join each ``(lookup, anchor_col, lookup_col)`` in turn, keeping every anchor row."""
    out = anchor
    for lookup, left_col, right_col in lookups:
        out = out.join(lookup, out[left_col] == lookup[right_col], "left")
    return out


def lookup_key(df: DataFrame, natural: str, dim: DataFrame, dim_natural: str, dim_key: str,
               key_name: str) -> DataFrame:
    """Add ``key_name`` by matching ``natural`` to the dimension's natural key.

    Only the two key columns of the dimension take part, so the shuffle or
    broadcast carries no descriptive attributes.
    """
    keys = dim.select(F.col(dim_natural).alias("_nk"), F.col(dim_key).alias(key_name)) \
              .where(F.col("_nk").isNotNull())
    return df.join(keys, df[natural] == keys["_nk"], "left").drop("_nk")


def valid_version(df: DataFrame, key: str, at: Column, versions: DataFrame, version_key: str,
                  start: str, end: str, version_cols: Sequence[str]) -> DataFrame:
    """Attach the version whose [start, end] period holds the date ``at``.

    An equi-join on the key with the period as a join condition: each key has
    few versions, so the range test costs little, and a line without a valid
    version keeps NULL version columns.  Start is a date compared with ``at``;
    end is a timestamp compared with ``at``'s midnight.
    """
    v = versions.select(F.col(version_key).alias("_vk"), F.col(start).alias("_vs"),
                        F.col(end).alias("_ve"), *version_cols)
    cond = ((df[key] == v["_vk"]) & v["_vs"].isNotNull() & at.isNotNull() & (v["_vs"] <= at)
            & (v["_ve"].isNull() | (v["_ve"] >= at.cast("timestamp_ntz"))))
    return df.join(v, cond, "left").drop("_vk", "_vs", "_ve")
