"""What revenue and demand react to: seasonal alerts and price elasticity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import month_start

LEVEL_MONTHS = 12
ALERT_FACTOR = 4.5


def _median(values: Column) -> Column:
    """Median of an array, nulls ignored; the mean of the middle two for an even count."""
    found = F.array_sort(F.filter(values, lambda v: v.isNotNull()))
    half = F.floor(F.size(found) / 2).cast("int")
    middle = F.when(F.size(found) % 2 == 1, F.get(found, half).cast("double")).otherwise((F.get(found, half - 1) + F.get(found, half)) / 2)
    return F.when(F.size(found) > 0, middle)


def _quotient(value: Column, divisor: Column) -> Column:
    return F.when(divisor > 0, value / divisor)


def seasonal_revenue_alerts(star: DataFrame, as_of: dt.date) -> DataFrame:
    """Months in which a category's revenue falls well below what its season explains.

    The revenue to expect is the median of the 12 months before, times the median ratio
    that the same calendar month had in earlier years.  An alert is a shortfall of over 4.5
    times the median deviation of at least 12 earlier months.  All of it looks back only,
    so later sales change no earlier month.  Months without sales count with revenue 0.
    """
    sold = star.where(F.col("product_key").isNotNull() & (F.col("order_date") < F.lit(as_of)))
    monthly = sold.groupBy("category", month_start("order_date").alias("month")).agg(F.sum("sales_amount").alias("revenue"))
    last = F.add_months(F.trunc(F.lit(as_of), "month"), F.when(F.dayofmonth(F.lit(as_of)) > 1, 0).otherwise(-1))
    every = monthly.groupBy("category").agg(F.min("month").alias("first")).select(
        "category", F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("month"))
    months = monthly.unionByName(every, allowMissingColumns=True).groupBy("category", "month").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("long").alias("revenue"))

    by_month = Window.partitionBy("category").orderBy("month")
    before = by_month.rowsBetween(Window.unboundedPreceding, -1)
    past_year = F.collect_list("revenue").over(by_month.rowsBetween(-LEVEL_MONTHS, -1))
    season = Window.partitionBy("category", F.month("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    levels = months.withColumn("level", F.when(F.size(past_year) == LEVEL_MONTHS, _median(past_year)))
    ratios = levels.withColumn("ratio", _quotient(F.col("revenue"), F.col("level")))
    expected = ratios.withColumn("expected_revenue", F.col("level") * _median(F.collect_list("ratio").over(season)))
    found = expected.withColumn("deviation", _quotient(F.col("revenue"), F.col("expected_revenue")) - 1)
    usual = F.collect_list(F.abs("deviation")).over(before)
    alert = (F.size(usual) >= LEVEL_MONTHS) & (F.col("deviation") < -ALERT_FACTOR * _median(usual))
    return found.select("category", "month", "revenue", "expected_revenue", "deviation", F.coalesce(alert, F.lit(False)).alias("alert"))


def price_elasticity(star: DataFrame) -> DataFrame:
    """Per product line, how many per cent demand changes with one per cent of price.

    Demand is a product's share of all units of the year, so the market's growth doesn't
    count.  The slope is fitted over a line's product-years, weighted by units, with a
    level for each product.  Lines in which no product's price changed have none.
    """
    sold = star.where(F.col("product_key").isNotNull() & F.col("order_date").isNotNull() & (F.col("quantity") > 0) & (F.col("sales_amount") > 0))
    yearly = sold.groupBy("product_line", "product_key", F.year("order_date").alias("year")).agg(
        F.sum("quantity").alias("units"), F.sum("sales_amount").alias("amount"))
    market = yearly.groupBy("year").agg(F.sum("units").alias("all_units"))
    points = yearly.join(market, "year").select("product_line", "product_key", "units", F.log(F.col("amount") / F.col("units")).alias("x"),
                                                F.log(F.col("units") / F.col("all_units")).alias("y"))
    product = Window.partitionBy("product_key")

    def centred(column: str) -> Column:
        return F.col(column) - F.sum(F.col("units") * F.col(column)).over(product) / F.sum("units").over(product)

    moved = F.max("x").over(product) > F.min("x").over(product)
    around = points.select("product_line", "product_key", "units", moved.alias("moved"), centred("x").alias("x"), centred("y").alias("y"))
    weighted = [F.sum(F.when(F.col("moved"), F.col("units") * F.col("x") * F.col(c))) for c in ("y", "x")]
    return around.groupBy("product_line").agg(F.count_distinct("product_key").alias("products"), F.sum("units").alias("units"),
                                              F.try_divide(*weighted).alias("elasticity"))
