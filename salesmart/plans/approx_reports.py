"""Approximate customer, order-value and product statistics over the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import month_start
from salesmart.operators.sketches import approx_distinct_by, approx_quantiles_by, frequent_items


def approx_distinct_customers_monthly(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers and exact line count per month."""
    dated = fact.where(F.col("order_date").isNotNull()).withColumn("month", month_start("order_date"))
    out = approx_distinct_by(dated, ["month"], "customer_key", rsd, "approx_customers")
    return out.select("month", "approx_customers", F.col("rows").alias("lines"))


def approx_order_value_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile order value per year of the order's first date."""
    orders = (fact.where(F.col("order_number").isNotNull()).groupBy("order_number")
                  .agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("value"),
                       F.min("order_date").alias("_first")))
    dated = orders.where(F.col("_first").isNotNull()).withColumn("year", F.year("_first"))
    q = approx_quantiles_by(dated, ["year"], "value", [0.5, 0.9, 0.99], accuracy)
    return q.select(F.col("year").cast("int"), F.col("rows").alias("orders"),
                    *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_top_products(fact: DataFrame, min_share: float = 0.01, floor_share: float = 0.005) -> DataFrame:
    """Products holding at least ``min_share`` of lines (none below ``floor_share``)."""
    report = (min_share + floor_share) / 2
    out = frequent_items(fact, "product_key", min_share, report)
    return out.select("product_key", F.col("share").alias("est_share"))
