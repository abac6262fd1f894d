"""Sales, product and segment reports over the star schema.

Reports that need customer or product attributes first aggregate the fact at
the grain of the attribute's key (customer or product, plus period), then join
the much smaller result to the dimension: the join never carries sales lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import age_band, month_start, safe_ratio

AGE_BAND_DATE = dt.date(2026, 1, 1)


def _dated(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("order_date").isNotNull())


def _count() -> F.Column:
    return F.count(F.lit(1))


def key_measures(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Headline figures in one row; the dimension counts are scalar subqueries."""
    return fact.agg(
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"),
        F.sum("sales_amount").alias("total_sales"), F.avg("price").alias("avg_price"),
        F.sum("quantity").alias("total_quantity"),
        F.count_distinct("order_number").alias("total_orders"),
    ).select("*", products.agg(_count()).scalar().alias("total_products"),
             customers.agg(_count()).scalar().alias("total_customers"))


def category_share(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's share of the catalogue and of revenue (NULL category is a value)."""
    per_product = (fact.where(F.col("product_key").isNotNull())
                       .groupBy("product_key").agg(F.sum("sales_amount").alias("_rev")))
    joined = products.select("product_key", "category").join(per_product, "product_key", "left")
    per_cat = joined.groupBy("category").agg(_count().alias("products"),
                                             F.coalesce(F.sum("_rev"), F.lit(0)).cast("long").alias("revenue"))
    total_products = products.agg(_count()).scalar()
    total_revenue = fact.where(F.col("product_key").isNotNull()).agg(F.sum("sales_amount")).scalar()
    return per_cat.select("category", "products",
                          safe_ratio(F.col("products"), total_products).alias("catalogue_share"),
                          "revenue", safe_ratio(F.col("revenue"), total_revenue).alias("revenue_share"))


def monthly_arpu(fact: DataFrame, drop: float = 0.5) -> DataFrame:
    """Revenue per active customer by month and its change on the previous calendar month."""
    monthly = (_dated(fact).groupBy(month_start("order_date").alias("month"))
                           .agg(F.sum("sales_amount").alias("revenue"),
                                F.count_distinct("customer_key").alias("active_customers"))
                           .withColumn("arpu", safe_ratio("revenue", "active_customers")))
    prev = monthly.select(F.add_months("month", 1).alias("_next"), F.col("arpu").alias("prev_arpu"))
    out = monthly.join(prev, monthly["month"] == prev["_next"], "left").drop("_next")
    change = F.when(F.col("prev_arpu") != 0, F.col("arpu") / F.col("prev_arpu") - 1)
    return (out.withColumn("arpu_change", change)
               .withColumn("large_drop", F.coalesce(F.col("arpu_change") <= -drop, F.lit(False)))
               .select("month", "revenue", "active_customers", "arpu", "prev_arpu", "arpu_change",
                       "large_drop"))


def _period(grain: str) -> Column:
    """The order date's year or month, named as ``grain``."""
    if grain not in ("year", "month"):
        raise ValueError(f"grain must be 'year' or 'month', not {grain!r}")
    return (F.year("order_date") if grain == "year" else month_start("order_date")).alias(grain)


def segment_revenue(fact: DataFrame, customers: DataFrame, grain: str = "year",
                    by: Sequence[str] = ("country", "marital_status")) -> DataFrame:
    """Revenue and customers per period and segment, ranked within the period.

    ``by`` names the customer attributes that make up a segment; ``grain`` is ``"year"``
    or ``"month"``.
    """
    per_customer = (_dated(fact).where(F.col("customer_key").isNotNull())
                                .groupBy("customer_key", _period(grain))
                                .agg(F.sum("sales_amount").alias("_rev")))
    seg = (per_customer.join(customers.select("customer_key", *by), "customer_key", "left")
                       .groupBy(grain, *by)
                       .agg(F.sum("_rev").alias("revenue"), _count().alias("customers")))
    rank = F.rank().over(Window.partitionBy(grain).orderBy(F.col("revenue").desc_nulls_last()))
    return seg.withColumn("revenue_rank", rank.cast("int"))


def price_volume_growth(sales: DataFrame, grain: str = "year", by: Sequence[str] = ("product_key",)) -> DataFrame:
    """Average price and quantity per group and period with the change on the period before.

    ``by`` names columns of ``sales``, the fact or the star; ``grain`` is ``"year"`` or
    ``"month"``.  Lines without a product are left out, and null is a group like any other.
    """
    per_period = (_dated(sales).where(F.col("product_key").isNotNull())
                               .groupBy(*by, _period(grain))
                               .agg(F.avg("price").alias("avg_price"), F.sum("quantity").alias("quantity")))
    following = F.col(grain) + 1 if grain == "year" else F.add_months(grain, 1)
    prev = per_period.select(*[F.col(c).alias(f"_{c}") for c in by], following.alias("_period"),
                             F.col("avg_price").alias("prev_avg_price"), F.col("quantity").alias("prev_quantity"))
    same = F.col(grain) == F.col("_period")
    for column in by:
        same = same & F.col(column).eqNullSafe(F.col(f"_{column}"))
    return per_period.join(prev, same, "left").select(
        *by, grain, "avg_price", "quantity", "prev_avg_price", "prev_quantity",
        (safe_ratio("avg_price", "prev_avg_price") - 1).alias("price_growth"),
        (safe_ratio("quantity", "prev_quantity") - 1).alias("quantity_growth"))


def customer_demographics(customers: DataFrame, on: dt.date = AGE_BAND_DATE) -> DataFrame:
    """Customer counts per value of country, gender, marital status and age band."""
    dims = [("country", F.col("country")), ("gender", F.col("gender")),
            ("marital_status", F.col("marital_status")),
            ("age_band", age_band(F.col("birthdate"), F.lit(on)))]
    stacked = customers.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("dimension"), value.cast("string").alias("value"))
        for name, value in dims])))
    return stacked.groupBy("dimension", "value").agg(_count().alias("customers"))


def product_performance(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, quantity, orders and margin at current cost for every product sold."""
    per_product = (fact.where(F.col("product_key").isNotNull())
                       .groupBy("product_key")
                       .agg(F.sum("sales_amount").alias("revenue"), F.sum("quantity").alias("quantity"),
                            F.count_distinct("order_number").alias("orders")))
    attrs = products.select("product_key", "product_name", "cost")
    joined = per_product.join(attrs, "product_key", "left")
    return joined.select("product_key", "product_name", "revenue", "quantity", "orders",
                         (F.col("revenue") - F.col("quantity") * F.col("cost")).alias("margin"))


def top_products(performance: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue, ties by product key."""
    top = (performance.where(F.col("revenue").isNotNull())
                      .orderBy(F.col("revenue").desc(), F.col("product_key").asc()).limit(k))
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("product_key").asc()))
    return top.select(rank.cast("int").alias("product_rank"), "product_key", "product_name", "revenue")


def sales_trend(fact: DataFrame, grain: str) -> DataFrame:
    """Sales, quantity, orders, customers and lines per month or per order date.

    Orders and customers are counted apart, so that no task holds both and no line is copied.
    """
    name, period = ("month", month_start("order_date")) if grain == "month" else ("order_date", F.col("order_date"))
    lines = _dated(fact).withColumn(name, period)
    totals = lines.groupBy(name).agg(F.sum("sales_amount").alias("sales"), F.sum("quantity").alias("quantity"),
                                     F.count_distinct("order_number").alias("orders"), _count().alias("lines"))
    customers = lines.groupBy(name).agg(F.count_distinct("customer_key").alias("customers"))
    return totals.join(customers, name).select(name, "sales", "quantity", "orders", "customers", "lines")


def category_sales_trend(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue and quantity per category with the category's share of the month."""
    per_product = (_dated(fact).where(F.col("product_key").isNotNull())
                               .groupBy("product_key", month_start("order_date").alias("month"))
                               .agg(F.sum("sales_amount").alias("_rev"), F.sum("quantity").alias("_qty")))
    joined = per_product.join(products.select("product_key", "category"), "product_key", "left")
    per_cat = joined.groupBy("month", "category").agg(F.sum("_rev").alias("revenue"),
                                                      F.sum("_qty").alias("quantity"))
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    return per_cat.withColumn("month_share", safe_ratio(F.col("revenue"), month_total))


def _month_ordinal(month: str = "month") -> F.Column:
    return F.year(month) * 12 + F.month(month)


def running_total_sales(monthly: DataFrame) -> DataFrame:
    """All-time and year-to-date running totals of monthly sales (one row per month)."""
    sales = F.coalesce(F.col("sales"), F.lit(0))
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ytd = Window.partitionBy(F.year("month")).orderBy("month") \
                .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select("month", "sales", F.sum(sales).over(upto).cast("long").alias("running_total"),
                          F.sum(sales).over(ytd).cast("long").alias("ytd_total"))


def moving_average_sales(monthly: DataFrame, months: int = 3) -> DataFrame:
    """Mean sales of this and the previous calendar months; absent months count as 0."""
    window = Window.orderBy(_month_ordinal()).rangeBetween(-(months - 1), 0)
    total = F.sum(F.coalesce(F.col("sales"), F.lit(0))).over(window)
    return monthly.select("month", "sales", (total.cast("double") / months).alias(f"moving_avg_{months}m"))


def year_over_year_sales(monthly: DataFrame) -> DataFrame:
    """Monthly sales next to the same calendar month one year earlier."""
    prev = monthly.select(F.add_months("month", 12).alias("_m"), F.col("sales").alias("prev_year_sales"))
    out = monthly.join(prev, monthly["month"] == prev["_m"], "left")
    return out.select("month", "sales", "prev_year_sales",
                      (safe_ratio("sales", "prev_year_sales") - 1).alias("yoy_change"))


def shipping_delay_stats(fact: DataFrame) -> DataFrame:
    """Shipping delay per order month with early and overdue shipments."""
    days = F.datediff("shipping_date", "order_date")
    return (fact.where(F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull())
                .groupBy(month_start("order_date").alias("month"))
                .agg(_count().alias("lines"), F.avg(days).alias("avg_ship_days"),
                     F.max(days).cast("int").alias("max_ship_days"),
                     F.count_if(F.col("shipping_date") < F.col("order_date")).alias("shipped_before_order"),
                     F.count_if(F.col("due_date") < F.col("shipping_date")).alias("shipped_after_due")))


def product_pairs(fact: DataFrame) -> DataFrame:
    """Unordered pairs of different products in the same order, with their order counts.

    Lines are first reduced to distinct (order, product); the pairs come from
    an equi-join of that set with itself on the order, so repeated lines and
    quantities never raise a count.  The output is the pair set itself, so its
    size bounds the work.
    """
    items = (fact.where(F.col("order_number").isNotNull() & F.col("product_key").isNotNull())
                 .select("order_number", "product_key").distinct())
    a = items.select(F.col("order_number").alias("_o"), F.col("product_key").alias("product_a"))
    b = items.select(F.col("order_number").alias("_o2"), F.col("product_key").alias("product_b"))
    pairs = a.join(b, (a["_o"] == b["_o2"]) & (a["product_a"] < b["product_b"]))
    return pairs.groupBy("product_a", "product_b").agg(_count().alias("orders_together"))


def product_cost_history(products: DataFrame) -> DataFrame:
    """Each product version's cost next to the previous version's cost."""
    w = Window.partitionBy("sls_prd_key").orderBy(F.col("prd_start_dt").asc_nulls_last(),
                                                  F.col("prd_id").asc())
    out = products.select("sls_prd_key", "prd_id", "prd_start_dt", "prd_cost",
                          F.lag("prd_cost").over(w).alias("prev_cost"))
    change = F.col("prd_cost") - F.col("prev_cost")
    return out.select("*", change.alias("cost_change"),
                      safe_ratio(change, F.col("prev_cost")).alias("cost_change_pct"))


def country_revenue(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, customers and orders per (year, country) with the country's share of the year."""
    per_order = (_dated(fact).where(F.col("customer_key").isNotNull())
                             .groupBy("customer_key", F.year("order_date").alias("year"), "order_number")
                             .agg(F.sum("sales_amount").alias("_rev")))
    joined = per_order.join(customers.select("customer_key", "country"), "customer_key", "left")
    per_country = joined.groupBy("year", "country").agg(
        F.sum("_rev").alias("revenue"), F.count_distinct("customer_key").alias("customers"),
        F.count_distinct("order_number").alias("orders"))
    year_total = F.sum("revenue").over(Window.partitionBy("year"))
    return per_country.withColumn("revenue_share", safe_ratio(F.col("revenue"), year_total))


def revenue_by_age_band(fact: DataFrame, customers: DataFrame,
                        on: dt.date = AGE_BAND_DATE) -> DataFrame:
    """Revenue, customers and orders per ten-year age band."""
    per_order = (fact.where(F.col("customer_key").isNotNull())
                     .groupBy("customer_key", "order_number").agg(F.sum("sales_amount").alias("_rev")))
    bands = customers.select("customer_key", age_band(F.col("birthdate"), F.lit(on)).alias("age_band"))
    joined = per_order.join(bands, "customer_key", "left")
    return joined.groupBy("age_band").agg(F.sum("_rev").alias("revenue"),
                                          F.count_distinct("customer_key").alias("customers"),
                                          F.count_distinct("order_number").alias("orders"))


# The reports as DuckDB SQL over the gold models, used to test the plans.
SALES_TREND_MONTHLY_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(sum(sales_amount) AS BIGINT) AS sales,
       CAST(sum(quantity) AS BIGINT) AS quantity, count(DISTINCT order_number) AS orders,
       count(DISTINCT customer_key) AS customers, count(*) AS lines
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
"""

PRODUCT_PERFORMANCE_SQL = """
SELECT f.product_key, p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS revenue,
       CAST(sum(f.quantity) AS BIGINT) AS quantity, count(DISTINCT f.order_number) AS orders,
       CAST(sum(f.sales_amount) - sum(f.quantity) * any_value(p.cost) AS BIGINT) AS margin
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
WHERE f.product_key IS NOT NULL GROUP BY f.product_key, p.product_name
"""

SHARED_SQL = {
    "sales_trend_monthly": SALES_TREND_MONTHLY_SQL,
    "product_performance": PRODUCT_PERFORMANCE_SQL,
}

OWN_SQL = {
    "key_measures": """
SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, avg(price) AS avg_price,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT order_number) AS total_orders,
       (SELECT count(*) FROM dim_products) AS total_products,
       (SELECT count(*) FROM dim_customers) AS total_customers
FROM fact_sales
""",
    "category_share": """
WITH r AS (SELECT product_key, sum(sales_amount) AS rev FROM fact_sales WHERE product_key IS NOT NULL GROUP BY 1),
c AS (SELECT p.category, count(*) AS products, CAST(coalesce(sum(r.rev), 0) AS BIGINT) AS revenue
      FROM dim_products p LEFT JOIN r ON p.product_key = r.product_key GROUP BY 1)
SELECT category, products, CAST(products AS DOUBLE) / (SELECT count(*) FROM dim_products) AS catalogue_share,
       revenue, CAST(revenue AS DOUBLE) / (SELECT sum(sales_amount) FROM fact_sales WHERE product_key IS NOT NULL) AS revenue_share
FROM c
""",
    "monthly_arpu": """
WITH m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(sum(sales_amount) AS BIGINT) AS revenue,
                  count(DISTINCT customer_key) AS active_customers
           FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1),
a AS (SELECT *, CAST(revenue AS DOUBLE) / nullif(active_customers, 0) AS arpu FROM m)
SELECT a.month, a.revenue, a.active_customers, a.arpu, p.arpu AS prev_arpu,
       a.arpu / nullif(p.arpu, 0) - 1 AS arpu_change,
       coalesce(a.arpu / nullif(p.arpu, 0) - 1 <= -0.5, false) AS large_drop
FROM a LEFT JOIN a p ON p.month + INTERVAL 1 MONTH = a.month
""",
    "segment_revenue": """
WITH s AS (SELECT year(order_date) AS year, country, marital_status, CAST(sum(sales_amount) AS BIGINT) AS revenue,
                  count(DISTINCT customer_key) AS customers
           FROM sales_star WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT CAST(year AS INTEGER) AS year, country, marital_status, revenue, customers,
       CAST(rank() OVER (PARTITION BY year ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM s
""",
    "price_volume_growth": """
WITH y AS (SELECT product_key, CAST(year(order_date) AS INTEGER) AS year, avg(price) AS avg_price,
                  CAST(sum(quantity) AS BIGINT) AS quantity
           FROM fact_sales WHERE product_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2)
SELECT y.product_key, y.year, y.avg_price, y.quantity, p.avg_price AS prev_avg_price, p.quantity AS prev_quantity,
       y.avg_price / nullif(p.avg_price, 0) - 1 AS price_growth,
       CAST(y.quantity AS DOUBLE) / nullif(p.quantity, 0) - 1 AS quantity_growth
FROM y LEFT JOIN y p ON y.product_key = p.product_key AND p.year = y.year - 1
""",
    "customer_demographics": """
WITH a AS (SELECT *, CASE WHEN birthdate IS NOT NULL THEN
             CAST(floor(date_sub('year', birthdate, DATE '2026-01-01') / 10) * 10 AS BIGINT) END AS lo FROM dim_customers),
b AS (SELECT country, gender, marital_status,
             CASE WHEN lo IS NOT NULL THEN CAST(lo AS VARCHAR) || '-' || CAST(lo + 9 AS VARCHAR) END AS age_band FROM a)
SELECT 'country' AS dimension, country AS value, count(*) AS customers FROM b GROUP BY 2
UNION ALL SELECT 'gender', gender, count(*) FROM b GROUP BY 2
UNION ALL SELECT 'marital_status', marital_status, count(*) FROM b GROUP BY 2
UNION ALL SELECT 'age_band', age_band, count(*) FROM b GROUP BY 2
""",
    "top_products": """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_key) AS INTEGER) AS product_rank,
       product_key, product_name, revenue
FROM product_performance WHERE revenue IS NOT NULL ORDER BY revenue DESC, product_key LIMIT 10
""",
    "sales_trend_daily": """
SELECT order_date, CAST(sum(sales_amount) AS BIGINT) AS sales, CAST(sum(quantity) AS BIGINT) AS quantity,
       count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers, count(*) AS lines
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
""",
    "category_sales_trend": """
WITH c AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, category,
                  CAST(sum(sales_amount) AS BIGINT) AS revenue, CAST(sum(quantity) AS BIGINT) AS quantity
           FROM sales_star WHERE product_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2)
SELECT *, CAST(revenue AS DOUBLE) / nullif(sum(revenue) OVER (PARTITION BY month), 0) AS month_share FROM c
""",
    "running_total_sales": """
SELECT month, sales,
       CAST(sum(coalesce(sales, 0)) OVER (ORDER BY month) AS BIGINT) AS running_total,
       CAST(sum(coalesce(sales, 0)) OVER (PARTITION BY year(month) ORDER BY month) AS BIGINT) AS ytd_total
FROM sales_trend_monthly
""",
    "moving_average_sales": """
SELECT m.month, m.sales,
       CAST((SELECT coalesce(sum(coalesce(x.sales, 0)), 0) FROM sales_trend_monthly x
             WHERE x.month BETWEEN m.month - INTERVAL 2 MONTH AND m.month) AS DOUBLE) / 3 AS moving_avg_3m
FROM sales_trend_monthly m
""",
    "year_over_year_sales": """
SELECT m.month, m.sales, p.sales AS prev_year_sales,
       CAST(m.sales AS DOUBLE) / nullif(p.sales, 0) - 1 AS yoy_change
FROM sales_trend_monthly m LEFT JOIN sales_trend_monthly p ON p.month + INTERVAL 12 MONTH = m.month
""",
    "shipping_delay_stats": """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS lines,
       avg(shipping_date - order_date) AS avg_ship_days, CAST(max(shipping_date - order_date) AS INTEGER) AS max_ship_days,
       count(*) FILTER (WHERE shipping_date < order_date) AS shipped_before_order,
       count(*) FILTER (WHERE due_date < shipping_date) AS shipped_after_due
FROM fact_sales WHERE order_date IS NOT NULL AND shipping_date IS NOT NULL GROUP BY 1
""",
    "product_pairs": """
WITH i AS (SELECT DISTINCT order_number, product_key FROM fact_sales
           WHERE order_number IS NOT NULL AND product_key IS NOT NULL)
SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS orders_together
FROM i a JOIN i b ON a.order_number = b.order_number AND a.product_key < b.product_key GROUP BY 1, 2
""",
    "product_cost_history": """
SELECT sls_prd_key, prd_id, prd_start_dt, prd_cost,
       lag(prd_cost) OVER w AS prev_cost, prd_cost - lag(prd_cost) OVER w AS cost_change,
       CAST(prd_cost - lag(prd_cost) OVER w AS DOUBLE) / nullif(lag(prd_cost) OVER w, 0) AS cost_change_pct
FROM silver_products WINDOW w AS (PARTITION BY sls_prd_key ORDER BY prd_start_dt ASC NULLS LAST, prd_id)
""",
    "country_revenue": """
WITH c AS (SELECT CAST(year(order_date) AS INTEGER) AS year, country, CAST(sum(sales_amount) AS BIGINT) AS revenue,
                  count(DISTINCT customer_key) AS customers, count(DISTINCT order_number) AS orders
           FROM sales_star WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2)
SELECT *, CAST(revenue AS DOUBLE) / nullif(sum(revenue) OVER (PARTITION BY year), 0) AS revenue_share FROM c
""",
    "revenue_by_age_band": """
WITH a AS (SELECT *, CASE WHEN birthdate IS NOT NULL THEN
             CAST(floor(date_sub('year', birthdate, DATE '2026-01-01') / 10) * 10 AS BIGINT) END AS lo
           FROM sales_star WHERE customer_key IS NOT NULL)
SELECT CASE WHEN lo IS NOT NULL THEN CAST(lo AS VARCHAR) || '-' || CAST(lo + 9 AS VARCHAR) END AS age_band,
       CAST(sum(sales_amount) AS BIGINT) AS revenue, count(DISTINCT customer_key) AS customers,
       count(DISTINCT order_number) AS orders
FROM a GROUP BY 1
""",
}


def basket_size_stats(fact: DataFrame) -> DataFrame:
    """Per month of an order's first dated line: orders, and their mean lines,
    distinct products and value (NULL amounts count as 0)."""
    orders = (fact.where(F.col("order_number").isNotNull()).groupBy("order_number")
                  .agg(F.min("order_date").alias("_first"), _count().alias("_lines"),
                       F.count_distinct("product_key").alias("_products"),
                       F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("_value")))
    return (orders.where(F.col("_first").isNotNull())
                  .groupBy(month_start("_first").alias("month"))
                  .agg(_count().alias("orders"), F.avg("_lines").alias("avg_lines"),
                       F.avg("_products").alias("avg_products"), F.avg("_value").alias("avg_order_value")))


def margin_by_category_monthly(lines_at_cost: DataFrame, products: DataFrame,
                               categories: DataFrame) -> DataFrame:
    """Monthly revenue, cost and margin per category, each line priced with the
    product version valid on its order date (NULL category when none was)."""
    per_version = (lines_at_cost.where(F.col("order_date").isNotNull())
                   .groupBy(month_start("order_date").alias("month"), "product_id")
                   .agg(F.sum("sales_amount").alias("_rev"),
                        F.sum(F.col("quantity") * F.col("unit_cost")).alias("_cost"),
                        F.sum("margin").alias("_margin")))
    version_cat = products.select(F.col("prd_id").alias("product_id"), "cat_id") \
                          .join(categories.select(F.col("id").alias("cat_id"), F.col("cat").alias("category")),
                                "cat_id", "left").drop("cat_id")
    joined = per_version.join(version_cat, "product_id", "left")
    return joined.groupBy("month", "category").agg(F.sum("_rev").alias("revenue"),
                                                   F.sum("_cost").alias("cost"),
                                                   F.sum("_margin").alias("margin"))


OWN_SQL["basket_size_stats"] = """
WITH o AS (SELECT order_number, min(order_date) AS first, count(*) AS lines, count(DISTINCT product_key) AS products,
                  coalesce(sum(sales_amount), 0) AS value
           FROM fact_sales WHERE order_number IS NOT NULL GROUP BY 1)
SELECT CAST(date_trunc('month', first) AS DATE) AS month, count(*) AS orders, avg(lines) AS avg_lines,
       avg(products) AS avg_products, avg(value) AS avg_order_value
FROM o WHERE first IS NOT NULL GROUP BY 1
"""

OWN_SQL["margin_by_category_monthly"] = """
WITH l AS (SELECT s.sls_order_dt AS order_date, s.sls_sales AS sales_amount, s.sls_quantity AS quantity,
                  v.prd_id, v.prd_cost AS unit_cost, s.sls_sales - s.sls_quantity * v.prd_cost AS margin, c.cat AS category
           FROM silver_sales s
           LEFT JOIN silver_products v ON s.sls_prd_key = v.sls_prd_key
                AND v.prd_start_dt IS NOT NULL AND s.sls_order_dt IS NOT NULL AND v.prd_start_dt <= s.sls_order_dt
                AND (v.prd_end_dt IS NULL OR v.prd_end_dt >= CAST(s.sls_order_dt AS TIMESTAMP))
           LEFT JOIN silver_categories c ON v.cat_id = c.id)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, category, CAST(sum(sales_amount) AS BIGINT) AS revenue,
       CAST(sum(quantity * unit_cost) AS BIGINT) AS cost, CAST(sum(margin) AS BIGINT) AS margin
FROM l WHERE order_date IS NOT NULL GROUP BY 1, 2
"""


def order_fulfilment_sla(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per order month and product line: lines with ship and due dates, the share
    shipped by the due date, and the median days late of late lines.

    Lines are first counted per (month, product, days late); the median is
    exact and weighted by those counts, so its memory is bounded by the few
    distinct day counts, not by the lines.
    """
    dated = fact.where(F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull()
                       & F.col("due_date").isNotNull())
    late = F.datediff("shipping_date", "due_date")
    counts = (dated.groupBy(month_start("order_date").alias("month"), "product_key", late.alias("_late"))
                   .agg(_count().alias("_n")))
    lines = counts.join(products.select("product_key", "product_line"), "product_key", "left")
    is_late = F.col("_late") > 0
    return (lines.groupBy("month", "product_line")
                 .agg(F.sum("_n").alias("lines"),
                      F.sum(F.when(~is_late, F.col("_n")).otherwise(0)).alias("_on_time"),
                      F.percentile(F.when(is_late, F.col("_late")), F.lit(0.5), F.col("_n")).alias("median_days_late"))
                 .select("month", "product_line", F.col("lines").cast("long"),
                         safe_ratio("_on_time", "lines").alias("on_time_share"), "median_days_late"))


OWN_SQL["order_fulfilment_sla"] = """
SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS month, p.product_line, count(*) AS lines,
       CAST(count(*) FILTER (WHERE f.shipping_date <= f.due_date) AS DOUBLE) / count(*) AS on_time_share,
       CAST(median(f.shipping_date - f.due_date) FILTER (WHERE f.shipping_date > f.due_date) AS DOUBLE) AS median_days_late
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
WHERE f.order_date IS NOT NULL AND f.shipping_date IS NOT NULL AND f.due_date IS NOT NULL
GROUP BY 1, 2
"""

OWN_SQL["segment_revenue_monthly"] = """
WITH s AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, country, marital_status,
                  CAST(sum(sales_amount) AS BIGINT) AS revenue, count(DISTINCT customer_key) AS customers
           FROM sales_star WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT month, country, marital_status, revenue, customers,
       CAST(rank() OVER (PARTITION BY month ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM s
"""
