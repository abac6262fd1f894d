"""Products to recommend to each customer, learned from what customers bought before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import new_scratch_dir

RECOMMENDED = 10
# So many average purchases are added to a customer's own before their taste is judged.
PRIOR_PURCHASES = 20.0


def recommend_products(fact: DataFrame, products: DataFrame, before: dt.date, count: int = RECOMMENDED) -> DataFrame:
    """The ``count`` best products that each customer hasn't bought, or all if there are fewer.

    A product's score is the chance that the customer's next product is of its category
    times the product's share of the category's buyers.  The chance mixes the customer's
    own purchases with everybody's.  In a category of which a customer bought n products,
    the best ones left are among its first n + ``count``.  Only these are looked at, so the
    work grows with the purchases, not with customers times products.
    """
    spark = fact.sparkSession
    path = new_scratch_dir(spark, "bought")
    dated = fact.where(F.col("customer_key").isNotNull() & F.col("product_key").isNotNull() & (F.col("order_date") < F.lit(before)))
    dated.select("customer_key", "product_key").distinct().write.parquet(path)
    bought = spark.read.parquet(path)

    category = products.select("product_key", F.coalesce("category", F.lit("")).alias("category"))
    buyers = bought.groupBy("product_key").agg(F.count(F.lit(1)).alias("buyers")).join(category, "product_key")
    best_first = Window.partitionBy("category").orderBy(F.desc("buyers"), "product_key")
    ranked = buyers.select("category", "product_key", F.row_number().over(best_first).alias("place"),
                           (F.col("buyers") / F.sum("buyers").over(Window.partitionBy("category"))).alias("share"))
    sizes = {r.category: r.n for r in buyers.groupBy("category").agg(F.sum("buyers").alias("n")).collect()}
    if not sizes:
        return spark.createDataFrame([], "customer_key long, product_key long, rank int, score double")

    # Stored, so that Spark knows the size: a join with few products leaves customers where they are.
    path = new_scratch_dir(spark, "ranked")
    ranked.write.parquet(path)
    ranked = spark.read.parquet(path)
    own = bought.join(ranked.select("product_key", "category"), "product_key").groupBy("customer_key").agg(
        F.collect_list("category").alias("categories"), F.collect_list("product_key").alias("has"))
    common = F.array(*[F.struct(F.lit(c).alias("category"), F.lit(n / sum(sizes.values())).alias("usual")) for c, n in sorted(sizes.items())])
    tastes = own.select("customer_key", "categories", "has", F.inline(common)).withColumn("n", F.size(F.filter("categories", lambda c: c == F.col("category"))))
    taste = (F.col("n") + PRIOR_PURCHASES * F.col("usual")) / (F.size("has") + PRIOR_PURCHASES)
    places = tastes.select("customer_key", "has", "category", taste.alias("taste"), F.explode(F.sequence(F.lit(1), (F.col("n") + count).cast("int"))).alias("place"))
    open_ = places.join(ranked, ["category", "place"]).where(~F.array_contains("has", F.col("product_key"))).drop("has")
    scored = open_.withColumn("score", F.col("taste") * F.col("share"))
    rank = F.row_number().over(Window.partitionBy("customer_key").orderBy(F.desc("score"), "product_key"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= count).select("customer_key", "product_key", "rank", "score")
