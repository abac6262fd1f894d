"""Cohort reports over the sales fact: first purchase, activity, cohort measures,
retention grids and cumulative revenue per acquired customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import safe_ratio
from salesmart.operators import cohorts


def first_purchase(fact: DataFrame) -> DataFrame:
    return cohorts.first_purchase(fact, "customer_key", "order_date", "month")


def cohort_activity(fact: DataFrame) -> DataFrame:
    tagged = cohorts.cohort_activity(fact, "customer_key", "order_date", "month")
    return tagged.select("customer_key", "order_date", "cohort_month", "order_month",
                         "month_index", "sales_amount")


def monthly_cohorts(fact: DataFrame) -> DataFrame:
    return cohorts.cohort_measures(fact, "customer_key", "order_date", "sales_amount", "month")


def daily_cohorts(fact: DataFrame) -> DataFrame:
    return cohorts.cohort_measures(fact, "customer_key", "order_date", "sales_amount", "day")


def retention_matrix_monthly(monthly: DataFrame, months: int = 12, basis: str = "cohort_size") -> DataFrame:
    return cohorts.retention_grid(monthly, "cohort_month", "month_index", "active_user", months, basis)


def retention_matrix_daily(daily: DataFrame, days: int = 30) -> DataFrame:
    sized = cohorts.with_cohort_size(daily, "cohort_day", "day_index", "active_user")
    return (sized.where(F.col("day_index").between(0, days))
                 .select("cohort_day", "day_index", F.col("cohort_size").cast("long"),
                         F.col("active_user").alias("retained_users"),
                         safe_ratio("active_user", "cohort_size").alias("retention_rate")))


def cohort_cumulative_revenue(monthly: DataFrame) -> DataFrame:
    sized = cohorts.with_cohort_size(monthly, "cohort_month", "month_index", "active_user")
    upto = Window.partitionBy("cohort_month").orderBy("month_index") \
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = F.sum(F.coalesce(F.col("total_rev"), F.lit(0))).over(upto)
    return (sized.select("cohort_month", "month_index", F.col("cohort_size").cast("long"),
                         cumulative.cast("long").alias("cumulative_rev"))
                 .withColumn("cum_rev_per_user", safe_ratio("cumulative_rev", "cohort_size")))


FIRST_PURCHASE_SQL = """
SELECT customer_key, min(order_date) AS first_order_date,
       CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month
FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key
"""

COHORT_ACTIVITY_SQL = """
SELECT f.customer_key, f.order_date, fp.cohort_month,
       CAST(date_trunc('month', f.order_date) AS DATE) AS order_month,
       CAST(12 * (year(f.order_date) - year(fp.cohort_month)) + month(f.order_date) - month(fp.cohort_month) AS INTEGER) AS month_index,
       f.sales_amount
FROM fact_sales f LEFT JOIN first_purchase fp ON f.customer_key = fp.customer_key
"""

MONTHLY_COHORTS_SQL = """
SELECT cohort_month, month_index, count(DISTINCT customer_key) AS active_user,
       CAST(sum(sales_amount) AS BIGINT) AS total_rev,
       CAST(sum(sales_amount) AS DOUBLE) / nullif(count(DISTINCT customer_key), 0) AS rev_per_user
FROM cohort_activity GROUP BY cohort_month, month_index
ORDER BY cohort_month ASC NULLS LAST, month_index ASC NULLS LAST
"""

DAILY_COHORTS_SQL = """
SELECT fp.first_order_date AS cohort_day,
       CAST(f.order_date - fp.first_order_date AS INTEGER) AS day_index,
       count(DISTINCT f.customer_key) AS active_user,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_rev,
       CAST(sum(f.sales_amount) AS DOUBLE) / nullif(count(DISTINCT f.customer_key), 0) AS rev_per_user
FROM fact_sales f LEFT JOIN first_purchase fp ON f.customer_key = fp.customer_key
GROUP BY 1, 2 ORDER BY 1 ASC NULLS LAST, 2 ASC NULLS LAST
"""

RETENTION_MATRIX_MONTHLY_SQL = """
WITH m AS (SELECT * FROM monthly_cohorts WHERE cohort_month IS NOT NULL AND month_index IS NOT NULL),
s AS (SELECT cohort_month, max(CASE WHEN month_index = 0 THEN active_user END) AS cohort_size FROM m GROUP BY 1)
SELECT s.cohort_month, s.cohort_size,
{cells}
FROM s LEFT JOIN m ON s.cohort_month = m.cohort_month
GROUP BY s.cohort_month, s.cohort_size
"""

RETENTION_MATRIX_DAILY_SQL = """
WITH d AS (SELECT * FROM daily_cohorts WHERE cohort_day IS NOT NULL AND day_index IS NOT NULL),
s AS (SELECT cohort_day, max(CASE WHEN day_index = 0 THEN active_user END) AS cohort_size FROM d GROUP BY 1)
SELECT d.cohort_day, d.day_index, s.cohort_size, d.active_user AS retained_users,
       CAST(d.active_user AS DOUBLE) / s.cohort_size AS retention_rate
FROM d JOIN s ON d.cohort_day = s.cohort_day WHERE d.day_index BETWEEN 0 AND 30
"""

COHORT_CUMULATIVE_REVENUE_SQL = """
WITH m AS (SELECT * FROM monthly_cohorts WHERE cohort_month IS NOT NULL AND month_index IS NOT NULL),
s AS (SELECT cohort_month, max(CASE WHEN month_index = 0 THEN active_user END) AS cohort_size FROM m GROUP BY 1)
SELECT m.cohort_month, m.month_index, s.cohort_size,
       CAST(sum(coalesce(m.total_rev, 0)) OVER (PARTITION BY m.cohort_month ORDER BY m.month_index) AS BIGINT) AS cumulative_rev,
       CAST(sum(coalesce(m.total_rev, 0)) OVER (PARTITION BY m.cohort_month ORDER BY m.month_index) AS DOUBLE) / s.cohort_size AS cum_rev_per_user
FROM m JOIN s ON m.cohort_month = s.cohort_month
"""


def retention_monthly_sql(months: int = 12, basis: str = "cohort_size") -> str:
    denominator = "s.cohort_size" if basis == "cohort_size" else "t.row_total"
    cells = ",\n".join(
        f"  max(CASE WHEN m.month_index = {i} THEN CAST(m.active_user AS DOUBLE) / {denominator} END) AS m{i}"
        for i in range(months + 1))
    sql = RETENTION_MATRIX_MONTHLY_SQL.format(cells=cells)
    if basis == "row_total":
        sql = sql.replace("s AS (SELECT", f"t AS (SELECT cohort_month, sum(active_user) AS row_total FROM m "
                          f"WHERE month_index BETWEEN 0 AND {months} GROUP BY 1),\ns AS (SELECT")
        sql = sql.replace("FROM s LEFT JOIN m ON s.cohort_month = m.cohort_month",
                          "FROM s JOIN t ON s.cohort_month = t.cohort_month LEFT JOIN m ON s.cohort_month = m.cohort_month")
        sql = sql.replace("GROUP BY s.cohort_month, s.cohort_size", "GROUP BY s.cohort_month, s.cohort_size, t.row_total")
    return sql
