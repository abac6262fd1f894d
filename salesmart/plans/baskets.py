"""Sets of products that customers buy together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import new_scratch_dir

MIN_PRODUCTS = 3
MIN_ORDERS = 3


def _stored(rows: DataFrame) -> DataFrame:
    path = new_scratch_dir(rows.sparkSession, "baskets")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _extended(rows: DataFrame) -> DataFrame:
    """Each ``set`` with one more product of its ``rest``, and what follows that product there."""
    each = rows.select("set", "rest", "n", F.posexplode("rest").alias("place", "product"))
    return each.select(F.concat("set", F.array("product")).alias("set"), F.expr("slice(rest, place + 2, size(rest))").alias("rest"), "n")


def _often(rows: DataFrame, min_orders: int) -> DataFrame:
    return rows.groupBy("set").agg(F.sum("n").alias("orders")).where(F.col("orders") >= min_orders)


def frequent_baskets(fact: DataFrame, products: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Sets of three or more product numbers that at least ``min_orders`` orders contain.

    Sets grow by one product at a time, in each order that holds them, and only those found
    often enough grow on.  So tasks hold counts of sets, never a tree of all orders.  ``lift``
    compares a set's orders with what chance would give if products were bought
    independently.  Repeated lines don't matter.
    """
    # The smallest key of a product number stands for it, as numbers are shorter than texts.
    numbers = products.where(F.col("product_number").isNotNull()).select("product_key", "product_number")
    named = numbers.groupBy("product_number").agg(F.min("product_key").alias("product"))
    keys = numbers.join(named, "product_number").select("product_key", "product")
    lines = fact.where(F.col("order_number").isNotNull()).select("order_number", "product_key").join(keys, "product_key")
    orders = lines.groupBy("order_number").agg(F.array_sort(F.collect_set("product")).alias("rest"))
    baskets = _stored(orders.groupBy("rest").agg(F.count(F.lit(1)).alias("n")))
    total = baskets.agg(F.sum("n")).first()[0]

    # Two products matter here only where a third follows.
    pairs = _extended(_extended(baskets.where(F.size("rest") >= MIN_PRODUCTS).withColumn("set", F.array().cast("array<long>")))).where("size(rest) > 0")
    growing, found = _stored(pairs.join(_often(pairs, min_orders), "set", "left_semi")), []
    while not found or not growing.isEmpty():
        grown = _extended(growing)
        found.append(_stored(_often(grown, min_orders)))
        growing = _stored(grown.where("size(rest) > 0").join(found[-1], "set", "left_semi"))

    single = baskets.select(F.explode("rest").alias("product"), "n").groupBy("product").agg((F.sum("n") / F.lit(total)).alias("share")).join(named, "product")
    members = reduce(DataFrame.unionByName, found).select("*", F.explode("set").alias("product")).join(single, "product")
    sets = members.groupBy("set", "orders").agg(F.array_sort(F.collect_list(F.struct("product_number", "share"))).alias("members"))
    by_chance = F.aggregate("members", F.lit(1.0), lambda product, member: product * member.getField("share"))
    return sets.select(F.col("members.product_number").alias("products"), F.size("set").alias("size"), "orders", (F.col("orders") / F.lit(total) / by_chance).alias("lift"))
