"""Acquisition cohorts: first purchase, cohort activity and cohort measures.

A customer's cohort is the period (month or day) of their earliest dated line.
Measures are computed in one scan of the lines: lines are first summed per
(customer, period), the cohort is the minimum period over each customer's
few aggregated rows, and the final group-by counts each customer once per
(cohort, index), so no distinct aggregate is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import month_start, months_between_starts, safe_ratio


def _period(date: Column, grain: str) -> Column:
    if grain == "month":
        return month_start(date)
    if grain == "day":
        return date
    raise ValueError(f"grain must be 'month' or 'day', not {grain!r}")


def _index(cohort: Column, period: Column, grain: str) -> Column:
    if grain == "month":
        return months_between_starts(cohort, period)
    return F.datediff(period, cohort).cast("int")


def first_purchase(df: DataFrame, entity: str, date: str, grain: str = "month") -> DataFrame:
    """One row per non-NULL ``entity``: its earliest non-NULL ``date`` and cohort period."""
    first = (df.where(F.col(entity).isNotNull())
               .groupBy(entity).agg(F.min(date).alias("first_order_date")))
    return first.withColumn("cohort_month" if grain == "month" else "cohort_day",
                            _period(F.col("first_order_date"), grain))


def cohort_activity(df: DataFrame, entity: str, date: str, grain: str = "month") -> DataFrame:
    """Tag every line with its entity's cohort, its own period and the index between.

    The first period is found per entity and joined to the lines, so a heavy
    buyer's lines stay spread.  Lines without an entity have no cohort and skip the join.
    """
    cohort_name, period_name, index_name = (("cohort_month", "order_month", "month_index")
                                            if grain == "month" else
                                            ("cohort_day", "order_day", "day_index"))
    known = df.where(F.col(entity).isNotNull())
    first = known.groupBy(entity).agg(_period(F.min(date), grain).alias(cohort_name))
    joined = known.join(first, entity).select(*df.columns, cohort_name)
    without = df.where(F.col(entity).isNull()).withColumn(cohort_name, F.lit(None).cast("date"))
    tagged = joined.unionByName(without).withColumn(period_name, _period(F.col(date), grain))
    return tagged.withColumn(index_name, _index(F.col(cohort_name), F.col(period_name), grain))


def cohort_measures(df: DataFrame, entity: str, date: str, amount: str,
                    grain: str = "month") -> DataFrame:
    """Per (cohort, index), NULL being a value: active entities, revenue and revenue per entity."""
    cohort_name, index_name = ("cohort_month", "month_index") if grain == "month" else \
                              ("cohort_day", "day_index")
    per_period = (df.select(F.col(entity).alias("_e"), _period(F.col(date), grain).alias("_p"),
                            F.col(amount).alias("_a"))
                    .groupBy("_e", "_p").agg(F.sum("_a").alias("_rev")))
    first = F.min("_p").over(Window.partitionBy("_e"))
    tagged = per_period.withColumn("_c", F.when(F.col("_e").isNotNull(), first))
    out = (tagged.groupBy(F.col("_c").alias(cohort_name),
                          _index(F.col("_c"), F.col("_p"), grain).alias(index_name))
                 .agg(F.count("_e").alias("active_user"), F.sum("_rev").alias("total_rev")))
    return (out.withColumn("rev_per_user", safe_ratio("total_rev", "active_user"))
               .orderBy(F.col(cohort_name).asc_nulls_last(), F.col(index_name).asc_nulls_last()))


def with_cohort_size(cohorts: DataFrame, cohort: str, index: str, users: str) -> DataFrame:
    """Drop NULL cohorts and indexes and add ``cohort_size``: users at index 0."""
    clean = cohorts.where(F.col(cohort).isNotNull() & F.col(index).isNotNull())
    size = F.max(F.when(F.col(index) == 0, F.col(users))).over(Window.partitionBy(cohort))
    return clean.withColumn("cohort_size", size)


def retention_grid(cohorts: DataFrame, cohort: str, index: str, users: str,
                   periods: int, basis: str = "cohort_size") -> DataFrame:
    """One row per cohort with columns ``m0..m{periods}``: users at each index
    divided by the cohort size, or with ``basis="row_total"`` by the cohort's
    users summed over the shown indexes."""
    sized = with_cohort_size(cohorts, cohort, index, users).where(F.col(index).between(0, periods))
    if basis == "row_total":
        denominator = F.sum(users).over(Window.partitionBy(cohort))
    elif basis == "cohort_size":
        denominator = F.col("cohort_size")
    else:
        raise ValueError(f"basis must be 'cohort_size' or 'row_total', not {basis!r}")
    sized = sized.withColumn("_basis", denominator)
    grid = (sized.groupBy(cohort, "cohort_size")
                 .pivot(index, list(range(periods + 1)))
                 .agg(F.first(safe_ratio(users, "_basis"))))
    return grid.select(cohort, F.col("cohort_size").cast("long"),
                       *[F.col(str(i)).alias(f"m{i}") for i in range(periods + 1)])
