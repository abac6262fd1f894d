"""Customer-level reports over the sales fact: summaries, RFM scores, repeat
purchases, purchase gaps, lapsed customers and new-versus-returning revenue.

Each report aggregates the fact by customer (plus period where needed) before
any join or window, so windows run over a customer's few aggregated rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import month_start, months_between_starts, safe_ratio
from salesmart.operators.windows import global_ranks

REPORT_DATE = dt.date(2026, 1, 1)


def _count() -> F.Column:
    return F.count(F.lit(1))


def customer_report(fact: DataFrame, customers: DataFrame, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """One summary row per dimension customer, customers without sales included."""
    per_customer = (fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key")
                        .agg(F.count_distinct("order_number").alias("_orders"),
                             F.sum("sales_amount").alias("_rev"), F.sum("quantity").alias("_qty"),
                             F.min("order_date").alias("first_order_date"),
                             F.max("order_date").alias("last_order_date")))
    joined = customers.select("customer_key", "customer_number", "country") \
                      .join(per_customer, "customer_key", "left")
    orders = F.coalesce(F.col("_orders"), F.lit(0)).cast("long")
    revenue = F.coalesce(F.col("_rev"), F.lit(0)).cast("long")
    return joined.select(
        "customer_key", "customer_number", "country", orders.alias("orders"), revenue.alias("revenue"),
        F.coalesce(F.col("_qty"), F.lit(0)).cast("long").alias("quantity"),
        "first_order_date", "last_order_date",
        months_between_starts("first_order_date", "last_order_date").alias("lifespan_months"),
        safe_ratio(revenue, orders).alias("avg_order_value"),
        F.datediff(F.lit(as_of), F.col("last_order_date")).alias("recency_days"))


def rfm_base(fact: DataFrame, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Recency, frequency and monetary value of customers with dated lines."""
    return (fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
                .groupBy("customer_key")
                .agg(F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
                     F.count_distinct("order_number").alias("frequency"),
                     F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("long").alias("monetary")))


def rfm_scores(fact: DataFrame, as_of: dt.date = REPORT_DATE, buckets: int = 5) -> DataFrame:
    """One-to-``buckets`` scores: a value's rank r is 1 + the customers strictly worse,
    and its score is 1 + floor(buckets * (r - 1) / n)."""
    base = rfm_base(fact, as_of)
    n = base.agg(_count()).scalar()
    ranked = global_ranks(base, [("recency_days", True, "_r"), ("frequency", False, "_f"),
                                 ("monetary", False, "_m")])

    def score(r: str) -> F.Column:
        return (F.floor(F.lit(buckets) * (F.col(r) - 1) / n) + 1).cast("int")

    return ranked.select("customer_key", "recency_days", "frequency", "monetary",
                         score("_r").alias("r_score"), score("_f").alias("f_score"),
                         score("_m").alias("m_score"),
                         (score("_r") + score("_f") + score("_m")).alias("rfm_total"))


def repeat_purchase_rate(fact: DataFrame) -> DataFrame:
    """Share of each monthly cohort with two or more distinct orders."""
    per_customer = (fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key")
                        .agg(month_start(F.min("order_date")).alias("cohort_month"),
                             F.count_distinct("order_number").alias("_orders")))
    return (per_customer.where(F.col("cohort_month").isNotNull()).groupBy("cohort_month")
                        .agg(_count().alias("customers"),
                             F.count_if(F.col("_orders") >= 2).alias("repeat_customers"))
                        .withColumn("repeat_rate", safe_ratio("repeat_customers", "customers")))


def days_between_orders(fact: DataFrame) -> DataFrame:
    """Typical, shortest and longest gaps between a customer's distinct purchase days."""
    days = (fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
                .select("customer_key", "order_date").distinct())
    gap = F.datediff("order_date", F.lag("order_date").over(
        Window.partitionBy("customer_key").orderBy("order_date")))
    gaps = days.withColumn("_gap", gap)
    out = gaps.groupBy("customer_key").agg(
        _count().alias("purchase_days"), F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"), F.min("_gap").cast("int").alias("min_gap_days"),
        F.max("_gap").cast("int").alias("max_gap_days"))
    return (out.where(F.col("purchase_days") >= 2)
               .select("customer_key", "purchase_days",
                       (F.datediff("_last", "_first") / (F.col("purchase_days") - 1)).alias("avg_gap_days"),
                       "min_gap_days", "max_gap_days"))


def lapsed_customers(fact: DataFrame, as_of: dt.date = REPORT_DATE, days: int = 365) -> DataFrame:
    """Customers whose latest purchase is more than ``days`` before ``as_of``."""
    per_customer = (fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key")
                        .agg(F.max("order_date").alias("last_order_date"),
                             F.count_distinct("order_number").alias("orders"),
                             F.sum("sales_amount").alias("revenue")))
    since = F.datediff(F.lit(as_of), F.col("last_order_date"))
    return (per_customer.where(since > days)
                        .select("customer_key", "last_order_date", "orders", "revenue",
                                since.alias("days_since_last")))


def new_vs_returning_revenue(fact: DataFrame) -> DataFrame:
    """Monthly customers and revenue of first-month customers versus returning ones."""
    per_month = (fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
                     .groupBy("customer_key", month_start("order_date").alias("month"))
                     .agg(F.sum("sales_amount").alias("_rev")))
    cohort = F.min("month").over(Window.partitionBy("customer_key"))
    tagged = per_month.withColumn("_new", F.col("month") == cohort)
    return tagged.groupBy("month").agg(
        F.count_if(F.col("_new")).alias("new_customers"),
        F.coalesce(F.sum(F.when(F.col("_new"), F.col("_rev"))), F.lit(0)).cast("long").alias("new_revenue"),
        F.count_if(~F.col("_new")).alias("returning_customers"),
        F.coalesce(F.sum(F.when(~F.col("_new"), F.col("_rev"))), F.lit(0)).cast("long").alias("returning_revenue"))


CUSTOMER_REPORT_SQL = """
SELECT d.customer_key, d.customer_number, d.country,
       coalesce(a.orders, 0) AS orders, CAST(coalesce(a.revenue, 0) AS BIGINT) AS revenue,
       CAST(coalesce(a.quantity, 0) AS BIGINT) AS quantity, a.first_order_date, a.last_order_date,
       CAST(12 * (year(a.last_order_date) - year(a.first_order_date)) + month(a.last_order_date) - month(a.first_order_date) AS INTEGER) AS lifespan_months,
       CASE WHEN coalesce(a.orders, 0) > 0 THEN CAST(coalesce(a.revenue, 0) AS DOUBLE) / a.orders END AS avg_order_value,
       CAST(DATE '2026-01-01' - a.last_order_date AS INTEGER) AS recency_days
FROM dim_customers d LEFT JOIN (
  SELECT customer_key, count(DISTINCT order_number) AS orders, sum(sales_amount) AS revenue,
         sum(quantity) AS quantity, min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY 1) a ON d.customer_key = a.customer_key
"""

RFM_SCORES_SQL = """
WITH b AS (
  SELECT customer_key, CAST(DATE '2026-01-01' - max(order_date) AS INTEGER) AS recency_days,
         count(DISTINCT order_number) AS frequency, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS monetary
  FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1),
r AS (
  SELECT *, rank() OVER (ORDER BY recency_days DESC) AS rr, rank() OVER (ORDER BY frequency) AS fr,
         rank() OVER (ORDER BY monetary) AS mr, count(*) OVER () AS n FROM b)
SELECT customer_key, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rr - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (fr - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (mr - 1) / n) AS INTEGER) AS m_score,
       CAST(3 + floor(5 * (rr - 1) / n) + floor(5 * (fr - 1) / n) + floor(5 * (mr - 1) / n) AS INTEGER) AS rfm_total
FROM r
"""

REPEAT_PURCHASE_RATE_SQL = """
WITH c AS (
  SELECT customer_key, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month,
         count(DISTINCT order_number) AS orders
  FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY 1)
SELECT cohort_month, count(*) AS customers, count(*) FILTER (WHERE orders >= 2) AS repeat_customers,
       CAST(count(*) FILTER (WHERE orders >= 2) AS DOUBLE) / count(*) AS repeat_rate
FROM c WHERE cohort_month IS NOT NULL GROUP BY 1
"""

DAYS_BETWEEN_ORDERS_SQL = """
WITH d AS (SELECT DISTINCT customer_key, order_date FROM fact_sales
           WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
g AS (SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS gap FROM d)
SELECT customer_key, count(*) AS purchase_days,
       CAST(max(order_date) - min(order_date) AS DOUBLE) / (count(*) - 1) AS avg_gap_days,
       CAST(min(gap) AS INTEGER) AS min_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY 1 HAVING count(*) >= 2
"""

LAPSED_CUSTOMERS_SQL = """
SELECT customer_key, max(order_date) AS last_order_date, count(DISTINCT order_number) AS orders,
       CAST(sum(sales_amount) AS BIGINT) AS revenue,
       CAST(DATE '2026-01-01' - max(order_date) AS INTEGER) AS days_since_last
FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY 1
HAVING DATE '2026-01-01' - max(order_date) > 365
"""

NEW_VS_RETURNING_REVENUE_SQL = """
WITH l AS (
  SELECT f.customer_key, CAST(date_trunc('month', f.order_date) AS DATE) AS month, f.sales_amount, fp.cohort_month
  FROM fact_sales f JOIN first_purchase fp ON f.customer_key = fp.customer_key
  WHERE f.customer_key IS NOT NULL AND f.order_date IS NOT NULL)
SELECT month,
       count(DISTINCT customer_key) FILTER (WHERE cohort_month = month) AS new_customers,
       CAST(coalesce(sum(sales_amount) FILTER (WHERE cohort_month = month), 0) AS BIGINT) AS new_revenue,
       count(DISTINCT customer_key) FILTER (WHERE cohort_month < month) AS returning_customers,
       CAST(coalesce(sum(sales_amount) FILTER (WHERE cohort_month < month), 0) AS BIGINT) AS returning_revenue
FROM l GROUP BY 1
"""

OWN_SQL = {
    "customer_report": CUSTOMER_REPORT_SQL,
    "rfm_scores": RFM_SCORES_SQL,
    "repeat_purchase_rate": REPEAT_PURCHASE_RATE_SQL,
    "days_between_orders": DAYS_BETWEEN_ORDERS_SQL,
    "lapsed_customers": LAPSED_CUSTOMERS_SQL,
    "new_vs_returning_revenue": NEW_VS_RETURNING_REVENUE_SQL,
}
