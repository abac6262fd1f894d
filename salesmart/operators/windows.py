"""Window operators: newest row per key, validity periods and dense surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import ensure_checkpoint_dir


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order`` (NULL keys form one group).

    ``row_number() = 1`` lets Spark insert a group limit before and after the
    shuffle, so each key ships at most one row per map partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1).drop("_rank"))


def next_value(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str,
               name: str) -> DataFrame:
    """Add ``name``: the ``value`` of the next row in each key group, NULL for the last."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.lead(F.col(value)).over(w))


def validity_periods(df: DataFrame, keys: Sequence[str], start: str, tiebreak: Sequence[Column],
                     end_name: str) -> DataFrame:
    """A version ends one second before the next version's start (at midnight);
    the last version, or one followed by an undated version, stays open.
    ``tiebreak`` must make the order total within a key."""
    order = [F.col(start).asc_nulls_last(), *tiebreak]
    with_next = neighbour_value(df, keys, order, F.col(start), "_next_start", step=1)
    end = F.col("_next_start").cast("timestamp_ntz") - F.expr("INTERVAL 1 SECOND")
    return with_next.withColumn(end_name, end).drop("_next_start")


def dense_keys(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Number rows 1..N in ``order`` without funnelling them through one task.

    The rows are range-partitioned and sorted, each row records its partition
    and position, and the result is checkpointed so every consumer sees the
    same partitioning.  Per-partition row counts (one row per partition, a
    bound that does not grow with the data) are prefix-summed and broadcast
    back as offsets.  ``order`` should be total for repeatable keys.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cols = df.columns
    tagged = (df.orderBy(*order)
                .select(F.spark_partition_id().alias("_part"),
                        F.monotonically_increasing_id().alias("_mid"), *cols)
                .checkpoint(eager=True))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
                     .select("_part", F.coalesce(F.sum("_rows").over(running), F.lit(0)).alias("_offset")))
    position = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "_part")
                  .select((F.col("_offset") + position + 1).cast("long").alias(name), *cols))


def global_rank(df: DataFrame, value: str, descending: bool, name: str) -> DataFrame:
    """Add ``name`` = 1 + the number of rows ordered strictly before this row's ``value``
    (ties share a rank), as ``rank()`` over the whole table would give.

    Rows are first counted per distinct value, the distinct values are
    range-partitioned and checkpointed, prefix sums run within each range
    partition, and per-partition totals (one row per partition) are broadcast
    back as offsets.  No step gathers the table into one task.
    """
    ensure_checkpoint_dir(df.sparkSession)
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    tagged = (counts.orderBy(order)
                    .select(F.spark_partition_id().alias("_part"),
                            F.monotonically_increasing_id().alias("_mid"), value, "_n")
                    .checkpoint(eager=True))
    before = Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    within = tagged.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_part").agg(F.sum("_n").alias("_total"))
                     .select("_part", F.coalesce(F.sum("_total").over(running), F.lit(0)).alias("_offset")))
    ranks = within.join(F.broadcast(offsets), "_part") \
                  .select(F.col(value).alias("_rank_value"),
                          (F.col("_offset") + F.col("_before") + 1).cast("long").alias(name))
    return df.join(ranks, df[value].eqNullSafe(ranks["_rank_value"]), "left").drop("_rank_value")


def global_ranks(df: DataFrame, specs: Sequence[tuple[str, bool, str]]) -> DataFrame:
    """Several ``global_rank`` columns over integral columns in one pass.

    ``specs`` holds (column, descending, name).  The columns are stacked into
    (metric, value) pairs and counted, so one range partitioning and one
    checkpoint serve every metric; offsets restart for each metric.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cells = [F.struct(F.lit(i).alias("_m"),
                      (-F.col(c) if desc else F.col(c)).cast("long").alias("_v"))
             for i, (c, desc, _) in enumerate(specs)]
    counts = df.select(F.inline(F.array(*cells))).groupBy("_m", "_v").agg(F.count(F.lit(1)).alias("_n"))
    tagged = (counts.orderBy(F.col("_m"), F.col("_v").asc_nulls_last())
                    .select(F.spark_partition_id().alias("_part"),
                            F.monotonically_increasing_id().alias("_mid"), "_m", "_v", "_n")
                    .checkpoint(eager=True))
    before = Window.partitionBy("_part", "_m").orderBy("_mid") \
                   .rowsBetween(Window.unboundedPreceding, -1)
    within = tagged.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    running = Window.partitionBy("_m").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_part", "_m").agg(F.sum("_n").alias("_total"))
                     .select("_part", "_m", F.coalesce(F.sum("_total").over(running), F.lit(0)).alias("_offset")))
    ranks = within.join(F.broadcast(offsets), ["_part", "_m"]) \
                  .select("_m", "_v", (F.col("_offset") + F.col("_before") + 1).cast("long").alias("_rank"))
    out = df
    for i, (c, desc, name) in enumerate(specs):
        key = (-F.col(c) if desc else F.col(c)).cast("long")
        r = ranks.where(F.col("_m") == i).select(F.col("_v").alias(f"_v{i}"), F.col("_rank").alias(name))
        out = out.withColumn(f"_k{i}", key)
        out = out.join(r, out[f"_k{i}"].eqNullSafe(r[f"_v{i}"]), "left").drop(f"_k{i}", f"_v{i}")
    return out


def neighbour_value(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: Column,
                    name: str, step: int = 1) -> DataFrame:
    """Add ``name``: ``value`` of the next (``step=1``) or previous (``step=-1``)
    row of the same key under ``order``, NULL at the end of the key's rows.

    The same result as ``lead``/``lag`` over ``partitionBy(keys)``, without
    sorting a key's rows in one task: rows are range-partitioned on the keys
    plus ``order`` (a key with a third of all rows spans many partitions) and
    checkpointed; neighbours are found within each partition, and the rows at
    a partition edge take the value carried from the adjacent partition that
    holds the same key.  ``order`` should be total.
    """
    if step not in (1, -1):
        raise ValueError("step must be 1 or -1")
    ensure_checkpoint_dir(df.sparkSession)
    cols = df.columns
    tagged = (df.withColumn("_value", value)
                .orderBy(*[F.col(k).asc_nulls_first() for k in keys], *order)
                .select(F.spark_partition_id().alias("_part"),
                        F.monotonically_increasing_id().alias("_mid"), *cols, "_value")
                .checkpoint(eager=True))
    within = Window.partitionBy("_part", *keys).orderBy("_mid")
    shift = F.lead if step == 1 else F.lag
    local = (tagged.withColumn("_near", shift("_value").over(within))
                   .withColumn("_edge", shift("_mid").over(within).isNull()))
    pick = F.min_by if step == 1 else F.max_by
    edges = tagged.groupBy("_part", *keys).agg(pick("_value", "_mid").alias("_end_value"))
    across = Window.partitionBy(*keys).orderBy("_part")
    carry = edges.select(F.col("_part").alias("_cpart"), *[F.col(k).alias(f"_ck_{k}") for k in keys],
                         shift("_end_value").over(across).alias("_carry"))
    cond = F.col("_part") == F.col("_cpart")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_ck_{k}"))
    joined = local.join(carry, cond, "left")
    result = F.when(F.col("_edge"), F.col("_carry")).otherwise(F.col("_near"))
    return joined.select(*cols, result.alias(name))
