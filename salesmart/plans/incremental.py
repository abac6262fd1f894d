"""Bring a stored warehouse up to date with newly landed files, without rebuilding it.

Changes are followed through the layers.  New customer records touch the customers they
name; only these are cleansed again, and only those that differ are stored.  They get new
dimension rows, which keep the surrogate keys the customer had.  Old sales lines are
matched again only if their customer's set of keys changed, for example because the
customer was unknown before.  New sales records add fact lines.  What a batch replaces is
left out when reading, so no stored file is rewritten.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import lookup_key
from salesmart.plans import gold, loads, silver
from salesmart.schemas import CRM_CUST_INFO, CRM_SALES_DETAILS
from salesmart.sources import landing
from salesmart.sources.batches import Batches

CUSTOMERS_PREFIX = "landing/crm/customers/"
CUSTOMER_COLUMNS = [*CRM_CUST_INFO.names[:6], "cst_create_date"]
RESULT_COLUMNS = ["order_number", "customer_id", "product_id", *gold.FACT_COLUMNS[3:]]


def customer_records(lines: DataFrame) -> DataFrame:
    """Accepted records of the landed customer files, each once."""
    files = landing.select_files(lines, CUSTOMERS_PREFIX, ".csv").withColumn("line", F.regexp_replace("line", r"\r\z", ""))
    return landing.parse_csv_lines(files, CRM_CUST_INFO).select(CRM_CUST_INFO.names).distinct()


def sales_records(lines: DataFrame) -> DataFrame:
    """Accepted records of the landed CSV and JSON sales files, each once; JSON leaves some fields null."""
    records = loads.load_skip_errors(lines).unionByName(loads.load_json_extract(lines), allowMissingColumns=True)
    return records.select(CRM_SALES_DETAILS.names).distinct()


def _same(left: str, right: str, columns: list[str]) -> F.Column:
    same = F.lit(True)
    for column in columns:
        same = same & F.col(f"{left}.{column}").eqNullSafe(F.col(f"{right}.{column}"))
    return same


def _of_keys(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """``rows`` whose ``key`` is in the one column of ``keys``, null being a value."""
    wanted = keys.select(F.col(keys.columns[0]).alias("_wanted")).distinct()
    return rows.join(wanted, F.col(key).eqNullSafe(F.col("_wanted")), "left_semi")


def start_customers(store: Batches, raw: DataFrame, as_of: dt.datetime) -> None:
    """Store the customer extract and its cleansed customers as part of the open batch."""
    store.append("bronze_customers", raw.select(CRM_CUST_INFO.names))
    store.append("silver_customers", silver.silver_customers(raw, as_of).withColumn("change", F.lit("new")))


def merge_customers(store: Batches, records: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Store new customer records and return the cleansed customers that are new or changed.

    Only customers named by a record are cleansed again, from all records they have.
    """
    new = store.append("bronze_customers", records)
    earlier = store.current("silver_customers", "cst_id")
    touched = _of_keys(store.read("bronze_customers"), "cst_id", new.select("cst_id"))
    after = silver.silver_customers(touched, as_of)
    before = earlier.select(F.struct("*").alias("before")).alias("b")
    found = after.alias("a").join(before, F.col("a.cst_id").eqNullSafe(F.col("before.cst_id")), "left")
    change = F.when(F.col("before").isNull(), "new").when(~_same("a", "before", CUSTOMER_COLUMNS), "changed")
    return store.append("silver_customers", found.select("a.*", change.alias("change")).where("change is not null"))


def load_customer_drops(spark: SparkSession, root: str, lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Apply the landed customer files to the customers under ``root``.

    Returns every customer with ``change``: whether this run found them new, changed or
    unchanged.  The order of files doesn't matter, and a record sent twice counts once.
    """
    store = Batches(spark, root)
    batch = store.begin()
    merge_customers(store, customer_records(lines), as_of)
    store.commit()
    change = F.when(F.col("batch") == batch, F.col("change")).otherwise("unchanged")
    return store.current("silver_customers", "cst_id").select(*CUSTOMER_COLUMNS, change.alias("change"))


def create_warehouse(spark: SparkSession, root: str, bronze: Mapping[str, DataFrame], as_of: dt.datetime) -> None:
    """Build the warehouse under ``root`` from the six extracts."""
    store = Batches(spark, root)
    store.begin()
    start_customers(store, bronze["crm_cust_info"], as_of)
    for table in ("crm_sales_details", "crm_prd_info", "erp_cust_info", "erp_loc", "erp_category"):
        store.append(f"silver_{table}", silver.SILVER_MODELS[table](bronze[table], as_of))
    store.append("dim_products", gold.dim_products(store.read("silver_crm_prd_info"), store.read("silver_erp_category")))
    customers = store.append("dim_customers", _customer_rows(store, store.read("silver_customers")))
    store.append("fact_sales", _fact_rows(store, store.read("silver_crm_sales_details"), customers))
    store.commit()


def _customer_rows(store: Batches, customers: DataFrame) -> DataFrame:
    return gold.dim_customers(customers, store.read("silver_erp_cust_info"), store.read("silver_erp_loc"))


def _fact_rows(store: Batches, sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact lines with the natural customer id, by which later batches find them."""
    natural = sales.withColumn("customer_id", F.col("sls_cust_id"))
    keyed = lookup_key(natural, "sls_cust_id", customers, "customer_id", "customer_key", "customer_key")
    keyed = lookup_key(keyed, "sls_prd_key", store.read("dim_products"), "product_number", "product_key", "product_key")
    return keyed.select("customer_id", *gold.fact_columns())


def _with_kept_keys(earlier: DataFrame, rows: DataFrame) -> DataFrame:
    """New dimension rows of changed customers, with the keys these customers had.

    The nth row of a customer takes over the key of their nth row before.  Rows without
    one get keys above all others.
    """
    nth = F.row_number().over(Window.partitionBy("customer_id").orderBy("customer_key"))
    known = _of_keys(earlier, "customer_id", rows.select("customer_id")).select(
        F.col("customer_id").alias("_id"), nth.alias("_place"), F.col("customer_key").alias("_kept"))
    highest = earlier.agg(F.max("customer_key")).first()[0] or 0
    placed = rows.withColumn("_nth", nth).join(known, F.col("customer_id").eqNullSafe(F.col("_id")) & (F.col("_nth") == F.col("_place")), "left")
    key = F.coalesce(F.col("_kept"), F.col("customer_key") + highest)
    return placed.select(key.alias("customer_key"), *gold.DIM_CUSTOMER_COLUMNS)


def apply_landed_files(spark: SparkSession, root: str, lines: DataFrame, as_of: dt.datetime) -> bool:
    """Apply the landed files that the warehouse under ``root`` doesn't have yet.

    Returns whether there were any; otherwise nothing is written.  A file counts as
    applied by its path.  Malformed lines are skipped.
    """
    store = Batches(spark, root)
    landed = lines.where(F.col("file_path").startswith("landing/crm/")).select("file_path").distinct()
    applied = store.read("applied_files")
    if applied is not None:
        landed = landed.join(applied.select("file_path"), "file_path", "left_anti")
    if landed.isEmpty():
        return False
    store.begin()
    new_lines = lines.join(store.append("applied_files", landed), "file_path", "left_semi")

    before = store.current("dim_customers", "customer_id")
    changed = merge_customers(store, customer_records(new_lines), as_of)
    rows = store.append("dim_customers", _with_kept_keys(before, _customer_rows(store, changed.drop("change"))))
    keys = [part.groupBy("customer_id").agg(F.sort_array(F.collect_list("customer_key")).alias(name))
            for part, name in ((rows, "keys"), (_of_keys(before, "customer_id", rows.select("customer_id")), "old_keys"))]
    rematched = keys[0].join(keys[1], "customer_id", "left").where(~F.col("keys").eqNullSafe(F.col("old_keys")))
    rematched = store.append("rematched_customers", rematched.where("customer_id is not null").select("customer_id"))

    records, known = sales_records(new_lines), store.read("landed_sales")
    if known is not None:
        records = records.alias("n").join(known.alias("s"), _same("n", "s", CRM_SALES_DETAILS.names), "left_anti")
    sales = silver.silver_sales(store.append("landed_sales", records), as_of)
    old_sales = _of_keys(store.read("silver_crm_sales_details").drop("batch"), "sls_cust_id", rematched)
    sales = store.append("silver_crm_sales_details", sales)
    customers = store.current("dim_customers", "customer_id")
    store.append("fact_sales", _fact_rows(store, sales.unionByName(old_sales), customers))
    store.commit()
    return True


def _current_lines(spark: SparkSession, root: str) -> DataFrame:
    return Batches(spark, root).current("fact_sales", "customer_id", "rematched_customers")


def current_fact(spark: SparkSession, root: str) -> DataFrame:
    """The up-to-date fact with surrogate keys."""
    return _current_lines(spark, root).select(gold.FACT_COLUMNS)


def current_customers(spark: SparkSession, root: str) -> DataFrame:
    """The up-to-date customer dimension."""
    return Batches(spark, root).current("dim_customers", "customer_id").drop("batch")


def fact_with_natural_ids(spark: SparkSession, root: str) -> DataFrame:
    """The up-to-date fact with the ids of the matched customers and products in place of keys.

    Lines are stored with the customer id that they were matched by, so they need no join for it.
    """
    matched = F.when(F.col("customer_key").isNotNull(), F.col("customer_id"))
    products = Batches(spark, root).read("dim_products").select("product_key", "product_id")
    return _current_lines(spark, root).withColumn("customer_id", matched).join(products, "product_key", "left").select(RESULT_COLUMNS)
