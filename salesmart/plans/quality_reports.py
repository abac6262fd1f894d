"""Declared data-quality checks of the silver and gold layers, plus orphan,
duplicate-key and column-profile reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.quality import Check, quality_report

MARITAL = ("Single", "Married", "N/A")
GENDER = ("Male", "Female", "N/A")

SILVER_CHECKS = [
    Check("crm_cust_info", "cst_key", "not_null"),
    Check("crm_cust_info", "cst_marital_status", "accepted_values", MARITAL),
    Check("crm_cust_info", "cst_gndr", "accepted_values", GENDER),
    Check("crm_prd_info", "sls_prd_key", "not_null"),
    Check("crm_prd_info", "prd_cost", "positive", warn=True),
    Check("crm_prd_info", "prd_line", "accepted_values",
          ("Mountain", "Road", "Other Sales", "Touring", "N/A")),
    Check("crm_sales_details", "sls_ord_num", "not_null"),
    Check("crm_sales_details", "sls_prd_key", "relationships", parent=("crm_prd_info", "sls_prd_key")),
    Check("crm_sales_details", "sls_cust_id", "relationships", parent=("crm_cust_info", "cst_id")),
    Check("crm_sales_details", "sls_sales", "positive"),
    Check("crm_sales_details", "sls_quantity", "positive"),
    Check("crm_sales_details", "sls_price", "positive"),
    Check("erp_cust_info", "cid", "relationships", parent=("crm_cust_info", "cst_key")),
    Check("erp_cust_info", "gen", "accepted_values", ("Female", "Male", "N/A")),
    Check("erp_loc", "cid", "relationships", parent=("erp_cust_info", "cid")),
    Check("erp_loc", "cntry", "not_null"),
    Check("erp_category", "cat", "accepted_values", ("Clothing", "Bikes", "Components", "Accessories")),
    Check("erp_category", "maintenance", "accepted_values", ("Yes", "No")),
]

GOLD_CHECKS = [
    Check("dim_customers", "customer_key", "not_null"),
    Check("dim_customers", "customer_key", "relationships", parent=("dim_customers", "customer_key")),
    Check("dim_customers", "customer_number", "not_null"),
    Check("dim_customers", "marital_status", "accepted_values", MARITAL),
    Check("dim_customers", "gender", "accepted_values", GENDER),
    Check("dim_products", "product_key", "not_null"),
    Check("dim_products", "product_key", "relationships", parent=("dim_products", "product_key")),
    Check("fact_sales", "customer_key", "relationships", parent=("dim_customers", "customer_key")),
    Check("fact_sales", "product_key", "relationships", parent=("dim_products", "product_key")),
    Check("fact_sales", "customer_key", "not_null", warn=True),
    Check("fact_sales", "product_key", "not_null", warn=True),
    Check("dim_customers", "customer_id", "unique", warn=True),
    Check("dim_products", "product_number", "unique", warn=True),
]


def silver_quality_report(silver: Mapping[str, DataFrame]) -> DataFrame:
    """The eighteen declared silver checks, one report row each."""
    return quality_report(silver, SILVER_CHECKS)


def gold_quality_report(gold: Mapping[str, DataFrame]) -> DataFrame:
    """The declared gold checks plus fact-to-dimension, NULL-key and duplicate-key checks."""
    return quality_report(gold, GOLD_CHECKS)


def orphan_sales(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Cleansed sales lines whose customer or product is absent from the dimensions."""
    cust = customers.select(F.col("customer_id").alias("_cid")).where(F.col("_cid").isNotNull()) \
                    .distinct().withColumn("_has_c", F.lit(True))
    prod = products.select(F.col("product_number").alias("_pid")).where(F.col("_pid").isNotNull()) \
                   .distinct().withColumn("_has_p", F.lit(True))
    flagged = (sales.select("sls_ord_num", "sls_cust_id", "sls_prd_key")
                    .join(cust, F.col("sls_cust_id") == F.col("_cid"), "left")
                    .join(prod, F.col("sls_prd_key") == F.col("_pid"), "left"))
    missing_c = F.col("_has_c").isNull()
    missing_p = F.col("_has_p").isNull()
    return flagged.where(missing_c | missing_p).select(
        F.col("sls_ord_num").alias("order_number"), "sls_cust_id", "sls_prd_key",
        missing_c.alias("missing_customer"), missing_p.alias("missing_product"))


def duplicate_keys_report(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Natural keys held by more than one dimension row (NULL counts as one key)."""
    def dups(df: DataFrame, dimension: str, col: str) -> DataFrame:
        return (df.groupBy(F.col(col).alias("natural_key")).agg(F.count(F.lit(1)).alias("copies"))
                  .where(F.col("copies") > 1)
                  .select(F.lit(dimension).alias("dimension"), "natural_key", "copies"))
    return dups(customers, "dim_customers", "customer_id").unionByName(
        dups(products, "dim_products", "product_number"))


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Nulls, exact distinct values, blanks and longest text of every column.

    Counts and lengths take one aggregate per table.  Only the distinct counts shuffle
    values, each at most once per task.  An empty table has a row per column too.
    """
    parts = []
    for table, df in tables.items():
        def measures(c: str, text: bool):
            blank = F.count(F.when(F.trim(c) == "", 1)) if text else F.lit(None)
            longest = F.max(F.char_length(c)) if text else F.lit(None)
            return F.struct(F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("row_count"), F.count(F.when(F.col(c).isNull(), 1)).alias("null_count"),
                            blank.cast("long").alias("blank_count"), longest.cast("int").alias("max_length"))

        totals = df.agg(F.array(*[measures(c, kind == "string") for c, kind in df.dtypes]).alias("m")).select(F.inline("m"))
        cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns]))
        distinct = df.select(cells).where("value is not null").distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
        parts.append(totals.join(distinct, "column_name", "left").select(
            F.lit(table).alias("table_name"), "column_name", "row_count", "null_count",
            F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"), "blank_count", "max_length"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB statements of the same checks, generated from the declarations above.
SILVER_SQL_TABLES = {"crm_cust_info": "silver_customers", "crm_prd_info": "silver_products",
                     "crm_sales_details": "silver_sales", "erp_cust_info": "silver_demographics",
                     "erp_loc": "silver_locations", "erp_category": "silver_categories"}


def _check_sql(check: Check, tables: Mapping[str, str]) -> str:
    t, c = tables.get(check.table, check.table), check.column
    if check.rule == "not_null":
        n = f"(SELECT count(*) FROM {t} WHERE {c} IS NULL)"
    elif check.rule == "accepted_values":
        values = ", ".join("'" + v.replace("'", "''") + "'" for v in check.values)
        n = f"(SELECT count(*) FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({values}))"
    elif check.rule == "positive":
        n = f"(SELECT count(*) FROM {t} WHERE {c} <= 0)"
    elif check.rule == "relationships":
        pt, pc = check.parent
        pt = tables.get(pt, pt)
        n = (f"(SELECT count(*) FROM {t} x WHERE x.{c} IS NOT NULL AND NOT EXISTS "
             f"(SELECT 1 FROM {pt} y WHERE y.{pc} = x.{c}))")
    else:
        n = f"(SELECT coalesce(sum(k), 0) FROM (SELECT count(*) AS k FROM {t} GROUP BY {c} HAVING count(*) > 1))"
    bad = "warn" if check.warn else "fail"
    return (f"SELECT '{check.table}' AS table_name, '{c}' AS column_name, '{check.rule_name}' AS rule, "
            f"CAST({n} AS BIGINT) AS failing_rows, "
            f"CASE WHEN {n} = 0 THEN 'pass' ELSE '{bad}' END AS status")


def checks_sql(checks: list[Check], tables: Mapping[str, str] | None = None) -> str:
    return "\nUNION ALL\n".join(_check_sql(c, tables or {}) for c in checks)


SILVER_QUALITY_REPORT_SQL = checks_sql(SILVER_CHECKS, SILVER_SQL_TABLES)
GOLD_QUALITY_REPORT_SQL = checks_sql(GOLD_CHECKS)

ORPHAN_SALES_SQL = """
SELECT s.sls_ord_num AS order_number, s.sls_cust_id, s.sls_prd_key,
       NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = s.sls_cust_id) AS missing_customer,
       NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_number = s.sls_prd_key) AS missing_product
FROM silver_sales s
WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = s.sls_cust_id)
   OR NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_number = s.sls_prd_key)
"""

DUPLICATE_KEYS_REPORT_SQL = """
SELECT 'dim_customers' AS dimension, customer_id AS natural_key, count(*) AS copies
FROM dim_customers GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_products', product_number, count(*) FROM dim_products GROUP BY product_number HAVING count(*) > 1
"""


def column_profile_sql(schemas: Mapping[str, list[tuple[str, bool]]]) -> str:
    """Profile statement over raw tables given (column, is_text) lists per table."""
    parts = []
    for table, cols in schemas.items():
        for col, is_text in cols:
            blank = f"count(*) FILTER (WHERE trim({col}, ' ') = '')" if is_text else "NULL"
            longest = f"max(length({col}))" if is_text else "NULL"
            parts.append(
                f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS row_count, "
                f"count(*) - count({col}) AS null_count, count(DISTINCT {col}) AS distinct_count, "
                f"CAST({blank} AS BIGINT) AS blank_count, CAST({longest} AS INTEGER) AS max_length FROM {table}")
    return "\nUNION ALL\n".join(parts)
