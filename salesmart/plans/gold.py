"""Gold models: customer and product dimensions, the sales fact and the star view.

Dimensions get dense surrogate keys 1..N, renumbered on every build, so the
dimensions and the fact are always rebuilt together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import prefer
from salesmart.operators.joins import enrich, lookup_key, valid_version
from salesmart.operators.projection import current_rows
from salesmart.operators.windows import dense_keys

DIM_CUSTOMER_COLUMNS = ["customer_id", "customer_number", "first_name", "last_name", "country",
                        "marital_status", "gender", "birthdate", "created_date"]
DIM_PRODUCT_COLUMNS = ["product_id", "product_number", "product_name", "category_id", "category",
                       "subcategory", "maintenance", "cost", "product_line", "start_date"]
FACT_COLUMNS = ["order_number", "product_key", "customer_key", "order_date", "shipping_date",
                "due_date", "sales_amount", "quantity", "price"]


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """CRM customers (the master) enriched with ERP demographics and location.

    Exact-text left joins on the customer number; duplicate ERP ids multiply
    rows.  Gender comes from CRM unless it is N/A, then from ERP.
    """
    demo = demographics.select(F.col("cid").alias("_demo_cid"), "bdate", "gen")
    loc = locations.select(F.col("cid").alias("_loc_cid"), "cntry")
    joined = enrich(customers, [(demo, "cst_key", "_demo_cid"), (loc, "cst_key", "_loc_cid")])
    shaped = joined.select(
        F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"), F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"), F.col("cst_marital_status").alias("marital_status"),
        prefer("cst_gndr", "gen").alias("gender"), F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("created_date"))
    return dense_keys(shaped, [F.col(c).asc_nulls_last() for c in DIM_CUSTOMER_COLUMNS],
                      "customer_key")


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with the category hierarchy flattened in.

    Filtering on the open validity period happens before the join; a product
    whose newest version moved category, or has an undated version, keeps
    several current rows.
    """
    current = current_rows(products, "prd_end_dt")
    cats = categories.select(F.col("id").alias("_cat_id"), "cat", "subcat", "maintenance")
    joined = enrich(current, [(cats, "cat_id", "_cat_id")])
    shaped = joined.select(
        F.col("prd_id").alias("product_id"), F.col("sls_prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"), F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"), F.col("subcat").alias("subcategory"), "maintenance",
        F.col("prd_cost").alias("cost"), F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"))
    return dense_keys(shaped, [F.col(c).asc_nulls_last() for c in DIM_PRODUCT_COLUMNS],
                      "product_key")


def fact_columns() -> list[Column]:
    """The fact's columns from sales lines that have their surrogate keys."""
    named = {"order_number": "sls_ord_num", "order_date": "sls_order_dt", "shipping_date": "sls_ship_dt", "due_date": "sls_due_dt",
             "sales_amount": "sls_sales", "quantity": "sls_quantity", "price": "sls_price"}
    return [F.col(named.get(column, column)).alias(column) for column in FACT_COLUMNS]


def fact_sales(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales lines with surrogate keys in place of natural keys.

    Lines without a match keep NULL keys; every sale gets the current product
    version whatever its date.  Products, the smaller dimension, come first: where the
    customers need a shuffle, it then carries product keys instead of their longer numbers.
    """
    keyed = lookup_key(sales, "sls_prd_key", products, "product_number", "product_key", "product_key").drop("sls_prd_key")
    keyed = lookup_key(keyed, "sls_cust_id", customers, "customer_id", "customer_key", "customer_key")
    return keyed.select(fact_columns())


def sales_star(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Fact lines with descriptive customer and product attributes (keys are unique)."""
    cust = customers.select(F.col("customer_key").alias("_ck"), "country", "marital_status",
                            "gender", "birthdate")
    prod = products.select(F.col("product_key").alias("_pk"), "product_name", "category",
                           "subcategory", "product_line", "cost")
    joined = fact.join(cust, fact["customer_key"] == cust["_ck"], "left") \
                 .join(prod, F.col("product_key") == prod["_pk"], "left")
    return joined.select("order_number", "order_date", "sales_amount", "quantity", "price",
                         "customer_key", "product_key", "country", "marital_status", "gender",
                         "birthdate", "product_name", "category", "subcategory", "product_line",
                         "cost")


def lines_at_version_cost(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales lines with the product version valid on the order date and its cost.

    margin = sales_amount - quantity * unit_cost, NULL if any part is NULL.
    """
    versions = products.select("sls_prd_key", "prd_start_dt", "prd_end_dt",
                               F.col("prd_id").alias("product_id"),
                               F.col("prd_cost").alias("unit_cost"))
    matched = valid_version(sales, "sls_prd_key", F.col("sls_order_dt"), versions, "sls_prd_key",
                            "prd_start_dt", "prd_end_dt", ["product_id", "unit_cost"])
    margin = F.col("sls_sales") - F.col("sls_quantity") * F.col("unit_cost")
    return matched.withColumn("margin", margin)


def fact_sales_point_in_time(sales: DataFrame, products: DataFrame,
                             customers: DataFrame) -> DataFrame:
    """Sales lines matched to the product version valid on the order date, with
    its cost and margin, and the customer key as in the fact."""
    keyed = lookup_key(sales, "sls_cust_id", customers, "customer_id", "customer_key", "customer_key")
    return lines_at_version_cost(keyed, products).select(
        F.col("sls_ord_num").alias("order_number"), F.col("sls_order_dt").alias("order_date"),
        "customer_key", F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"), "product_id", "unit_cost", "margin")


# The gold models as DuckDB SQL over the silver models, used to test the plans.
DIM_CUSTOMERS_SQL = """
SELECT row_number() OVER (ORDER BY customer_id ASC NULLS LAST, customer_number ASC NULLS LAST,
         first_name ASC NULLS LAST, last_name ASC NULLS LAST, country ASC NULLS LAST,
         marital_status ASC NULLS LAST, gender ASC NULLS LAST, birthdate ASC NULLS LAST,
         created_date ASC NULLS LAST) AS customer_key, *
FROM (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
         c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
         coalesce(nullif(c.cst_gndr, 'N/A'), d.gen, 'N/A') AS gender, d.bdate AS birthdate,
         c.cst_create_date AS created_date
  FROM silver_customers c
  LEFT JOIN silver_demographics d ON c.cst_key = d.cid
  LEFT JOIN silver_locations l ON c.cst_key = l.cid
)
"""

DIM_PRODUCTS_SQL = """
SELECT row_number() OVER (ORDER BY product_id ASC NULLS LAST, product_number ASC NULLS LAST,
         product_name ASC NULLS LAST, category_id ASC NULLS LAST, category ASC NULLS LAST,
         subcategory ASC NULLS LAST, maintenance ASC NULLS LAST, cost ASC NULLS LAST,
         product_line ASC NULLS LAST, start_date ASC NULLS LAST) AS product_key, *
FROM (
  SELECT p.prd_id AS product_id, p.sls_prd_key AS product_number, p.prd_nm AS product_name,
         p.cat_id AS category_id, c.cat AS category, c.subcat AS subcategory, c.maintenance,
         p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
  FROM silver_products p LEFT JOIN silver_categories c ON p.cat_id = c.id
  WHERE p.prd_end_dt IS NULL
)
"""

FACT_SALES_SQL = """
SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
       s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
       s.sls_quantity AS quantity, s.sls_price AS price
FROM silver_sales s
LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
LEFT JOIN dim_products p ON s.sls_prd_key = p.product_number
"""

SALES_STAR_SQL = """
SELECT f.order_number, f.order_date, f.sales_amount, f.quantity, f.price, f.customer_key,
       f.product_key, c.country, c.marital_status, c.gender, c.birthdate, p.product_name,
       p.category, p.subcategory, p.product_line, p.cost
FROM fact_sales f
LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
LEFT JOIN dim_products p ON f.product_key = p.product_key
"""

FACT_SALES_POINT_IN_TIME_SQL = """
SELECT s.sls_ord_num AS order_number, s.sls_order_dt AS order_date, c.customer_key,
       s.sls_sales AS sales_amount, s.sls_quantity AS quantity, v.prd_id AS product_id,
       v.prd_cost AS unit_cost, s.sls_sales - s.sls_quantity * v.prd_cost AS margin
FROM silver_sales s
LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
LEFT JOIN silver_products v ON s.sls_prd_key = v.sls_prd_key
     AND v.prd_start_dt IS NOT NULL AND s.sls_order_dt IS NOT NULL
     AND v.prd_start_dt <= s.sls_order_dt
     AND (v.prd_end_dt IS NULL OR v.prd_end_dt >= CAST(s.sls_order_dt AS TIMESTAMP))
"""
