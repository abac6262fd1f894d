"""DuckDB statements stating what each job returns, for testing the Spark plans.

The shared models (gold and a few intermediate reports) become common table
expressions in dependency order, followed by the job's own statement.  The
statements read the bronze tables as views under their own names, and the stored
silver tables as ``silver_customers``, ``silver_products``, ``silver_sales``,
``silver_demographics``, ``silver_locations`` and ``silver_categories``.
"""

from __future__ import annotations

import re

from salesmart.plans import cohort_reports, gold


def _shared() -> list[tuple[str, str]]:
    models = [("dim_customers", gold.DIM_CUSTOMERS_SQL), ("dim_products", gold.DIM_PRODUCTS_SQL),
               ("fact_sales", gold.FACT_SALES_SQL), ("sales_star", gold.SALES_STAR_SQL),
               ("first_purchase", cohort_reports.FIRST_PURCHASE_SQL),
               ("cohort_activity", cohort_reports.COHORT_ACTIVITY_SQL),
               ("monthly_cohorts", cohort_reports.MONTHLY_COHORTS_SQL),
               ("daily_cohorts", cohort_reports.DAILY_COHORTS_SQL)]
    models += _extra_shared()
    return models


def _extra_shared() -> list[tuple[str, str]]:
    from salesmart.plans import reports
    return list(reports.SHARED_SQL.items())


def _own() -> dict[str, str]:
    from salesmart.plans import customer_reports, reports
    own = {
        "fact_sales_point_in_time": gold.FACT_SALES_POINT_IN_TIME_SQL,
        "retention_matrix_monthly": cohort_reports.retention_monthly_sql(12),
        "retention_share_monthly": cohort_reports.retention_monthly_sql(12, "row_total"),
        "retention_matrix_daily": cohort_reports.RETENTION_MATRIX_DAILY_SQL,
        "cohort_cumulative_revenue": cohort_reports.COHORT_CUMULATIVE_REVENUE_SQL,
    }
    own.update(reports.OWN_SQL)
    own.update(customer_reports.OWN_SQL)
    own.update(_quality_sql())
    own.update(_load_sql())
    return own


def _load_sql() -> dict[str, str]:
    from salesmart.plans import loads
    return {
        "load_skip_errors": loads.LOAD_SKIP_ERRORS_SQL,
        "validate_load": loads.VALIDATE_LOAD_SQL,
        "load_rejects_by_file": loads.LOAD_REJECTS_BY_FILE_SQL,
        "strict_load_by_file": loads.STRICT_LOAD_BY_FILE_SQL,
        "load_matching_files": loads.LOAD_MATCHING_FILES_SQL,
        "load_named_files": loads.LOAD_NAMED_FILES_SQL,
        "load_json_extract": JSON_EXTRACT_SQL,
        "silver_refresh": SILVER_REFRESH_SQL,
        "gold_refresh": GOLD_REFRESH_SQL,
        "gated_refresh": _gated_sql(),
        "customer_history_scd2": _history_sql(),
        "replace_partitioned_table": (
            "SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM fact_sales"),
    }


def _history_sql() -> str:
    from salesmart.plans import history
    return history.CUSTOMER_HISTORY_SQL


def _gated_sql() -> str:
    from salesmart.plans import quality_reports as q
    return (f"WITH sr AS ({q.SILVER_QUALITY_REPORT_SQL}), gr AS ({q.GOLD_QUALITY_REPORT_SQL})\n"
            "SELECT 'silver' AS layer, * FROM sr\nUNION ALL\n"
            "SELECT 'gold' AS layer, * FROM gr WHERE NOT EXISTS (SELECT 1 FROM sr WHERE status = 'fail')")


JSON_EXTRACT_SQL = """
SELECT json_extract_string(line, '$.sls_ord_num') AS sls_ord_num,
       json_extract_string(line, '$.sls_prd_key') AS sls_prd_key,
       json_extract_string(line, '$.sls_cust_id') AS sls_cust_id,
       CAST(json_extract(line, '$.sls_order_dt') AS BIGINT) AS sls_order_dt,
       CAST(json_extract(line, '$.sls_quantity') AS BIGINT) AS sls_quantity,
       CAST(json_extract(line, '$.sls_price') AS BIGINT) AS sls_price,
       file_path AS source_file, line_number
FROM landed_lines
WHERE file_path LIKE 'landing/crm/sales_json/%' AND file_path LIKE '%.json'
  AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
"""

SILVER_REFRESH_SQL = """
SELECT 'crm_cust_info' AS table_name, count(*) AS rows_written FROM silver_customers
UNION ALL SELECT 'crm_prd_info', count(*) FROM silver_products
UNION ALL SELECT 'crm_sales_details', count(*) FROM silver_sales
UNION ALL SELECT 'erp_cust_info', count(*) FROM silver_demographics
UNION ALL SELECT 'erp_loc', count(*) FROM silver_locations
UNION ALL SELECT 'erp_category', count(*) FROM silver_categories
"""

GOLD_REFRESH_SQL = """
SELECT 'dim_customers' AS table_name, count(*) AS rows_written FROM dim_customers
UNION ALL SELECT 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
"""


def _quality_sql() -> dict[str, str]:
    from salesmart.plans import quality_reports as q
    from salesmart.schemas import BRONZE_SCHEMAS
    raw = {t: [(f.name, f.dataType.simpleString() == "string") for f in s.fields]
           for t, s in BRONZE_SCHEMAS.items()}
    return {
        "check_not_null": "SELECT * FROM crm_sales_details WHERE sls_ord_num IS NULL",
        "check_positive": "SELECT * FROM crm_sales_details WHERE sls_price <= 0",
        "check_relationship": (
            "SELECT * FROM crm_sales_details s WHERE s.sls_cust_id IS NOT NULL AND NOT EXISTS "
            "(SELECT 1 FROM crm_cust_info c WHERE c.cst_id = s.sls_cust_id)"),
        "check_accepted_values": (
            "SELECT cat AS value, count(*) AS row_count FROM erp_category WHERE cat IS NOT NULL "
            "AND cat NOT IN ('Clothing', 'Bikes', 'Components', 'Accessories') GROUP BY cat"),
        "silver_quality_report": q.SILVER_QUALITY_REPORT_SQL,
        "gold_quality_report": q.GOLD_QUALITY_REPORT_SQL,
        "orphan_sales": q.ORPHAN_SALES_SQL,
        "duplicate_keys_report": q.DUPLICATE_KEYS_REPORT_SQL,
        "column_profile": q.column_profile_sql(raw),
    }


def statement(name: str) -> str | None:
    """The DuckDB statement for job ``name``, or None when it has none."""
    names = [n for n, _ in _shared()]
    own = _own()
    if name in own:
        return with_models(own[name])
    if name in names:
        return with_models(f"SELECT * FROM {name}")
    return None


def with_models(body: str) -> str:
    """Prefix ``body`` with the shared models as common table expressions."""
    shared = _shared()
    ctes = ",\n".join(f"{n} AS ({sql.strip()})" for n, sql in shared)
    body = body.strip()
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].strip()}"
    return f"WITH {ctes}\n{body}"


def source_statements() -> dict[str, str]:
    """The statements that read the bronze tables only, without the shared models."""
    return {name: sql for name, sql in _own().items() if not re.search(r"silver_|dim_|fact_|sales_star|monthly|daily", sql)}


def statements() -> dict[str, str]:
    """Every job that has a DuckDB statement."""
    names = [n for n, _ in _shared()] + list(_own())
    out = {}
    for n in names:
        sql = statement(n)
        if sql is not None:
            out[n] = sql
    return out
