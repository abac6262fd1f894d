"""Follow sales lines from the raw extract to the fact and account for every difference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import month_start, parse_compact_date, repaired_amount

_COUNTS = ("source_lines", "source_amount", "silver_amount", "repaired_lines", "fact_lines", "fact_amount", "multiplied_lines", "orphan_lines")


def source_to_gold(raw: DataFrame, customers: DataFrame, products: DataFrame, fact: DataFrame) -> DataFrame:
    """Per month of the order date: lines and amounts in the extract, after repair, and in the fact.

    ``fact_lines`` and ``fact_amount`` are read from the fact itself.  What happened to a
    raw line in between follows from how many dimension rows its ids match: none makes it
    an orphan, several multiply it.  Raw lines are summed per month and pair of ids before
    they meet the dimensions, so a hot product's lines stay spread.
    """
    amount = repaired_amount("sls_sales", "sls_quantity", "sls_price")
    lines = raw.select(month_start(parse_compact_date("sls_order_dt")).alias("month"), "sls_cust_id", "sls_prd_key",
                       "sls_sales", amount.alias("repaired")).groupBy("month", "sls_cust_id", "sls_prd_key").agg(
        F.count(F.lit(1)).alias("source_lines"), F.sum("sls_sales").alias("source_amount"), F.sum("repaired").alias("silver_amount"),
        F.count_if(~F.col("sls_sales").eqNullSafe(F.col("repaired"))).alias("repaired_lines"))
    for key, dimension, natural, matches in (("sls_cust_id", customers, "customer_id", "_customers"), ("sls_prd_key", products, "product_number", "_products")):
        found = dimension.where(F.col(natural).isNotNull()).groupBy(F.col(natural).alias("_id")).agg(F.count(F.lit(1)).alias(matches))
        lines = lines.join(found, F.col(key) == F.col("_id"), "left").drop("_id")
    several = (F.col("_customers") > 1) | (F.col("_products") > 1)
    orphan = F.col("_customers").isNull() | F.col("_products").isNull()
    traced = lines.select("month", "source_lines", "source_amount", "silver_amount", "repaired_lines",
                          F.when(several, F.col("source_lines")).alias("multiplied_lines"), F.when(orphan, F.col("source_lines")).alias("orphan_lines"))
    loaded = fact.groupBy(month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("fact_lines"), F.sum("sales_amount").alias("fact_amount"))
    both = traced.unionByName(loaded, allowMissingColumns=True)
    return both.groupBy("month").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in _COUNTS])
