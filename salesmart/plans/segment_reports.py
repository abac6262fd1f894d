"""Lifetime value, category mix and price growth of customer and product groups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import month_start, safe_ratio, trim_spaces

REPORT_DATE = dt.date(2026, 1, 1)
VALUE_WINDOWS = (30, 90, 180, 365)

_MODEL = r"^\p{L}+-[0-9]+"


def _total(amount: F.Column) -> F.Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast("long")


def customer_lifetime_value(fact: DataFrame, as_of: dt.date = REPORT_DATE,
                            windows: tuple[int, ...] = VALUE_WINDOWS) -> DataFrame:
    """Revenue per customer in the first days after the first purchase, per monthly cohort.

    A window of n days holds the day of the first purchase and the n - 1 days after it.
    Only windows that are over by ``as_of`` for the whole cohort are reported.
    """
    per_day = (fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
                   .groupBy("customer_key", "order_date").agg(F.sum("sales_amount").alias("_rev")))
    first = F.min("order_date").over(Window.partitionBy("customer_key"))
    aged = per_day.withColumn("_first", first).withColumn("_age", F.datediff("order_date", "_first"))
    per_cohort = aged.groupBy(month_start("_first").alias("cohort_month")).agg(
        F.count_if(F.col("_age") == 0).alias("customers"),
        *[_total(F.when(F.col("_age") < days, F.col("_rev"))).alias(f"_{days}") for days in windows])
    rows = per_cohort.select("cohort_month", "customers", F.inline(F.array(*[
        F.struct(F.lit(days).alias("window_days"), F.col(f"_{days}").alias("revenue")) for days in windows])))
    over = F.date_add(F.last_day("cohort_month"), F.col("window_days")) <= F.lit(as_of)
    return rows.where(over).select("cohort_month", "window_days", "customers", "revenue",
                                   safe_ratio("revenue", "customers").alias("avg_revenue"))


def category_mix_by_segment(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's share of the yearly revenue of every (country, marital status) segment."""
    sold = fact.where(F.col("customer_key").isNotNull() & F.col("product_key").isNotNull() & F.col("order_date").isNotNull())
    per_customer = (sold.join(products.select("product_key", "category"), "product_key", "left")
                        .groupBy("customer_key", F.year("order_date").alias("year"), "category")
                        .agg(F.sum("sales_amount").alias("_rev")))
    mix = (per_customer.join(customers.select("customer_key", "country", "marital_status"), "customer_key", "left")
                       .groupBy("year", "country", "marital_status", "category").agg(_total(F.col("_rev")).alias("revenue")))
    segment = F.sum("revenue").over(Window.partitionBy("year", "country", "marital_status"))
    return mix.withColumn("revenue_share", safe_ratio(F.col("revenue"), segment))


def price_growth_by_group(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly mean price and quantity of product lines and models, with growth on the year before.

    A model is what a product's name starts with if that is letters, a hyphen and digits,
    and the whole name otherwise.  ``premium`` marks a higher price without loss of volume.
    """
    per_product = (fact.where(F.col("product_key").isNotNull() & F.col("order_date").isNotNull())
                       .groupBy("product_key", F.year("order_date").alias("year"))
                       .agg(F.sum("price").alias("_prices"), F.count("price").alias("_priced"), F.sum("quantity").alias("_qty")))
    name = trim_spaces("product_name")
    family = F.regexp_extract(name, _MODEL, 0)
    groups = products.select("product_key", "product_line", F.when(family == "", name).otherwise(family).alias("model"))
    grouped = per_product.join(groups, "product_key", "left").select("year", "_prices", "_priced", "_qty", F.inline(F.array(*[
        F.struct(F.lit(by).alias("grouping"), F.col(by).alias("group_value")) for by in ("product_line", "model")])))
    yearly = grouped.groupBy("grouping", "group_value", "year").agg(
        safe_ratio(F.sum("_prices"), F.sum("_priced")).alias("avg_price"), _total(F.col("_qty")).alias("quantity"))
    before = F.lag(F.struct("year", "avg_price", "quantity")).over(Window.partitionBy("grouping", "group_value").orderBy("year"))
    known = yearly.withColumn("_lag", before).withColumn("_prev", F.when(F.col("_lag.year") == F.col("year") - 1, F.col("_lag")))
    premium = (F.col("avg_price") > F.col("_prev.avg_price")) & (F.col("quantity") >= F.col("_prev.quantity"))
    return known.select("grouping", "group_value", "year", "avg_price", "quantity",
                        (safe_ratio("avg_price", "_prev.avg_price") - 1).alias("price_growth"),
                        (safe_ratio("quantity", "_prev.quantity") - 1).alias("quantity_growth"),
                        F.coalesce(premium, F.lit(False)).alias("premium"))
