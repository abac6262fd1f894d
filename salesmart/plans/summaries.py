"""One small stored summary per day, from which any range of days can be answered."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW_DAYS = (7, 30, 90, 365)
# Standard error of distinct counts 0.8 %, of the median's rank well under 1 %.
_DISTINCT_BITS = 14
_QUANTILE_SIZE = 1000


def daily_summaries(fact: DataFrame) -> DataFrame:
    """Per order date: lines, revenue, orders, and sketches of the customers and order values.

    An order is a number and a date; its value is the sum of its lines.  The sketches merge
    across tasks and days and don't grow with the number of sales.
    """
    dated = fact.where(F.col("order_date").isNotNull())
    days = dated.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("revenue"),
        F.hll_sketch_agg("customer_key", F.lit(_DISTINCT_BITS)).alias("customers"))
    orders = dated.where(F.col("order_number").isNotNull()).groupBy("order_date", "order_number").agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("value"))
    values = orders.groupBy("order_date").agg(F.count(F.lit(1)).alias("orders"), F.kll_sketch_agg_bigint("value", F.lit(_QUANTILE_SIZE)).alias("order_values"))
    return days.join(values, "order_date", "left")


def rolling_summaries(summaries: DataFrame, windows: Sequence[int] = WINDOW_DAYS) -> DataFrame:
    """Lines, revenue, customers and median order value of the days up to each day.

    Only ``summaries`` are read.  They have one row per calendar day whatever the number of
    sales, so one ordered pass over all of them is small.
    """
    parts = []
    for days in windows:
        span = Window.orderBy(F.unix_date("order_date")).rangeBetween(1 - days, 0)
        merged = summaries.select(
            F.col("order_date").alias("end_date"), F.lit(days).alias("window_days"), F.sum("lines").over(span).alias("lines"),
            F.sum("revenue").over(span).alias("revenue"), F.hll_union_agg("customers").over(span).alias("customers"),
            F.sum("orders").over(span).alias("orders"), F.kll_merge_agg_bigint("order_values").over(span).alias("order_values"))
        median = F.when(F.col("orders") > 0, F.kll_sketch_get_quantile_bigint("order_values", F.lit(0.5)))
        parts.append(merged.select("end_date", "window_days", "lines", "revenue", F.hll_sketch_estimate("customers").cast("double").alias("customers"),
                                   median.cast("double").alias("median_order_value")))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return every
