"""Sales totals for every choice of customer and product attributes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import new_scratch_dir

ATTRIBUTES = ("country", "marital_status", "gender", "category")
MEASURES = ("revenue", "quantity", "orders", "customers")


def _per_grouping(value: Callable[[str], Column], attributes: Sequence[str]) -> list[Column]:
    """For each subset of ``attributes``, its name and the attributes' values, null outside it."""
    subsets = [chosen for size in range(len(attributes) + 1) for chosen in combinations(attributes, size)]
    return [F.struct(F.lit(",".join(chosen)).alias("grouped_by"),
                     *[(value(a) if a in chosen else F.lit(None)).cast("string").alias(a) for a in attributes]) for chosen in subsets]


def sales_cube(star: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Yearly revenue, quantity, orders and customers for every subset of ``attributes``.

    Null is a value like any other.  Sales lines are read once and summed per order and
    customer.  Distinct orders and customers need no distinct count over the groupings:
    the few different attribute values of an id come together first, and ids with the same
    ones are counted before they are added to every group that they are in.
    """
    spark, keys = star.sparkSession, ["year", *attributes]
    path = new_scratch_dir(spark, "cube")
    star.groupBy(F.year("order_date").alias("year"), *attributes, "order_number", "customer_key").agg(
        F.sum("sales_amount").alias("revenue"), F.sum("quantity").alias("quantity")).write.parquet(path)
    detail = spark.read.parquet(path)

    sums = detail.groupBy(keys).agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity"))
    parts = [sums.select("year", "revenue", "quantity", F.inline(F.array(*_per_grouping(F.col, attributes))))]
    for column, measure in (("order_number", "orders"), ("customer_key", "customers")):
        values = detail.where(F.col(column).isNotNull()).groupBy("year", column).agg(F.array_sort(F.collect_set(F.struct(*attributes))).alias("values"))
        alike = values.groupBy("year", "values").agg(F.count(F.lit(1)).alias(measure))
        groups = F.flatten(F.transform("values", lambda v: F.array(*_per_grouping(v.getField, attributes))))
        parts.append(alike.select("year", measure, F.inline(F.array_distinct(groups))))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part, allowMissingColumns=True)
    totals = [F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in MEASURES]
    return every.groupBy("year", "grouped_by", *attributes).agg(*totals)
