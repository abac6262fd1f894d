"""Layer refreshes: write silver, check it, and build, write and check gold only
when silver passes.

Each layer is written as Parquet tables under a warehouse root and re-read
before the next step, so checks run on what was published and gold is built
from stored silver.  A failed silver check leaves the stored gold untouched.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans import gold, quality_reports, silver
from salesmart.sources.sinks import read_table, replace_table

log = logging.getLogger(__name__)
T = TypeVar("T")

SILVER_TABLES = list(silver.SILVER_MODELS)
GOLD_TABLES = ["dim_customers", "dim_products", "fact_sales"]


def with_retry(step: Callable[[], T], name: str, retries: int = 1) -> T:
    """Run ``step``, retrying it up to ``retries`` times after a failure."""
    for attempt in range(retries + 1):
        try:
            return step()
        except Exception:
            if attempt == retries:
                raise
            log.warning("step %s failed, retrying", name)
    raise AssertionError("unreachable")


def _path(root: str, layer: str, table: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{table}"


def _row_counts(spark: SparkSession, root: str, layer: str, tables: list[str]) -> DataFrame:
    parts = [read_table(spark, _path(root, layer, t)).agg(
        F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("rows_written")) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _in_parallel(steps: Mapping[str, Callable[[], object]], retries: int) -> None:
    """Run independent write steps as concurrent Spark jobs, each retried on failure."""
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = [pool.submit(with_retry, step, name, retries) for name, step in steps.items()]
        for f in futures:
            f.result()


def write_silver(bronze: Mapping[str, DataFrame], root: str, as_of: dt.datetime,
                 retries: int = 0) -> dict[str, DataFrame]:
    """Build and replace the six silver tables (as concurrent jobs); return them as stored."""
    spark = next(iter(bronze.values())).sparkSession
    steps = {}
    for table in SILVER_TABLES:
        steps[f"silver {table}"] = (lambda t=table: replace_table(
            silver.SILVER_MODELS[t](bronze[t], as_of), _path(root, "silver", t)))
    _in_parallel(steps, retries)
    return {t: read_table(spark, _path(root, "silver", t)) for t in SILVER_TABLES}


def write_gold(stored_silver: Mapping[str, DataFrame], root: str,
               retries: int = 0) -> dict[str, DataFrame]:
    """Build and replace the dimensions, then the fact from the stored dimensions."""
    spark = next(iter(stored_silver.values())).sparkSession
    s = stored_silver
    dims = {
        "dim_customers": lambda: gold.dim_customers(s["crm_cust_info"], s["erp_cust_info"], s["erp_loc"]),
        "dim_products": lambda: gold.dim_products(s["crm_prd_info"], s["erp_category"]),
    }
    _in_parallel({f"gold {t}": (lambda b=build, p=_path(root, "gold", t): replace_table(b(), p))
                  for t, build in dims.items()}, retries)
    out = {t: read_table(spark, _path(root, "gold", t)) for t in dims}
    fact_path = _path(root, "gold", "fact_sales")
    with_retry(lambda: replace_table(
        gold.fact_sales(s["crm_sales_details"], out["dim_customers"], out["dim_products"]), fact_path),
        "gold fact_sales", retries)
    out["fact_sales"] = read_table(spark, fact_path)
    return out


def silver_refresh(bronze: Mapping[str, DataFrame], root: str, as_of: dt.datetime) -> DataFrame:
    """Write the six silver tables and report (table_name, rows_written)."""
    stored = write_silver(bronze, root, as_of)
    return _row_counts(next(iter(stored.values())).sparkSession, root, "silver", SILVER_TABLES)


def gold_refresh(stored_silver: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write dimensions then fact from stored silver and report (table_name, rows_written)."""
    stored = write_gold(stored_silver, root)
    return _row_counts(next(iter(stored.values())).sparkSession, root, "gold", GOLD_TABLES)


def gated_refresh(bronze: Mapping[str, DataFrame], root: str, as_of: dt.datetime,
                  retries: int = 0) -> DataFrame:
    """Write and check silver; only when no silver check fails, write and check gold.

    Returns the combined report with a ``layer`` column.  The silver report is
    small (one row per check) and is collected to decide the gate.
    """
    spark = next(iter(bronze.values())).sparkSession
    stored = write_silver(bronze, root, as_of, retries)
    report_path = _path(root, "reports", "silver_quality")
    with_retry(lambda: replace_table(quality_reports.silver_quality_report(stored), report_path), "silver checks", retries)
    silver_rows = read_table(spark, report_path)
    report = silver_rows.select(F.lit("silver").alias("layer"), *silver_rows.columns)
    failed = silver_rows.where(F.col("status") == "fail").limit(1).count() > 0
    if failed:
        log.warning("silver checks failed; gold is not rebuilt")
        return report
    stored_gold = write_gold(stored, root, retries)
    gold_path = _path(root, "reports", "gold_quality")
    with_retry(lambda: replace_table(quality_reports.gold_quality_report(stored_gold), gold_path), "gold checks", retries)
    gold_rows = read_table(spark, gold_path)
    return report.unionByName(gold_rows.select(F.lit("gold").alias("layer"), *gold_rows.columns))


def replace_partitioned_fact(fact: DataFrame, path: str) -> DataFrame:
    """Store the fact partitioned by order month, replacing earlier contents, and read it back."""
    with_month = fact.withColumn("order_month", F.trunc("order_date", "month"))
    # Range-partition by month, date and a row hash: each task covers a narrow
    # span of months (few files per task) and no month is funnelled into one task.
    spread = F.xxhash64(*fact.columns)
    ranged = with_month.repartitionByRange(F.col("order_month").asc_nulls_last(),
                                           F.col("order_date").asc_nulls_last(), spread)
    replace_table(ranged, path, partition_by=["order_month"])
    return read_table(fact.sparkSession, path, with_month.schema)


def warehouse_refresh(spark: SparkSession, manifest: Mapping[str, str], root: str,
                      as_of: dt.datetime, retries: int = 1) -> DataFrame:
    """The whole warehouse in one run: load the six extracts into bronze, skipping
    malformed rows, then run the gated silver and gold refresh on the loaded
    tables.  Every step is retried once after a failure."""
    from salesmart.schemas import BRONZE_SCHEMAS
    from salesmart.sources.extracts import load_sources

    bronze_root = f"{root.rstrip('/')}/bronze"
    with_retry(lambda: load_sources(spark, manifest, BRONZE_SCHEMAS, bronze_root).collect(),
               "bronze load", retries)
    bronze = {t: read_table(spark, f"{bronze_root}/{t}") for t in manifest}
    return gated_refresh(bronze, root, as_of, retries)
