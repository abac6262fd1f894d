"""A warehouse brought up to date by landed files equals one that is built anew."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from salesmart.plans import incremental
from salesmart.plans.warehouse import REPORT_DATE, Warehouse, read_bronze
from salesmart.schemas import BRONZE_SCHEMAS, CRM_CUST_INFO
from salesmart.session import new_scratch_dir
from salesmart.sources.batches import Batches
from tests.conftest import data_root


def same_rows(left, right) -> bool:
    right = right.select(left.columns)
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def made_up_lines(spark):
    """Made-up files: a sale of an unknown customer, who is then introduced, sent twice with other files."""
    files = {
        "landing/crm/customers/a.csv": ["header", "900001,CU900001, Ann,Lee,M,F,2025-01-01\r", "broken,line", "10048,CU00010048,New,Name,S,F,2025-12-30"],
        "landing/crm/customers/b.csv": ["header", "900001,CU900001, Ann,Lee,M,F,2025-01-01", "900001,CU900002,Ann,Lee,S,F,2025-02-01"],
        "landing/crm/sales/x.csv": ["header", "SO900001,HT-0000042,900001,20251201,20251205,20251210,10,1,10", "SO900001,HT-0000042,900001,x,,,,,"],
        "landing/crm/sales_json/y.json": ['{"sls_ord_num": "SO900002", "sls_prd_key": "HT-0000042", "sls_cust_id": "900001", "sls_order_dt": 20251202, "sls_quantity": 2, "sls_price": 5}'],
    }
    rows = [(path, i, line) for path, lines in files.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_path string, line_number long, line string").withColumn("landed_at", F.lit(REPORT_DATE))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_a_full_rebuild(spark, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.exists(path):
        pytest.skip("no such tables")
    bronze = {t: read_bronze(spark, path, t) for t in BRONZE_SCHEMAS}
    landed = spark.read.parquet(f"{path}/landed_lines.parquet").select("file_path", "line_number", "line", "landed_at")
    lines = landed.unionByName(made_up_lines(spark))
    root = new_scratch_dir(spark, "incremental")
    incremental.create_warehouse(spark, root, bronze, REPORT_DATE)
    before = incremental.current_customers(spark, root).select("customer_key", "customer_id").collect()

    # Sales arrive before the customer files that explain them, and one file comes alone.
    late = F.col("file_path").startswith(incremental.CUSTOMERS_PREFIX)
    assert incremental.apply_landed_files(spark, root, lines.where(~late), REPORT_DATE)
    assert incremental.apply_landed_files(spark, root, lines.where(~late | F.col("file_path").endswith("a.csv")), REPORT_DATE)
    assert incremental.apply_landed_files(spark, root, lines, REPORT_DATE)

    enlarged = dict(bronze)
    enlarged["crm_cust_info"] = bronze["crm_cust_info"].unionByName(incremental.customer_records(lines))
    enlarged["crm_sales_details"] = bronze["crm_sales_details"].unionByName(incremental.sales_records(lines))
    rebuilt = Warehouse(spark, bronze=enlarged)
    assert same_rows(rebuilt.dim_customers.drop("customer_key"), incremental.current_customers(spark, root).drop("customer_key"))
    fact = rebuilt.fact_sales.join(rebuilt.dim_customers.select("customer_key", "customer_id"), "customer_key", "left") \
                             .join(rebuilt.dim_products.select("product_key", "product_id"), "product_key", "left")
    found = incremental.fact_with_natural_ids(spark, root)
    assert same_rows(found, fact)
    assert found.where("customer_id = '900001'").select("order_number").distinct().count() == 2

    after = incremental.current_customers(spark, root)
    keys = {(r.customer_key, r.customer_id) for r in after.select("customer_key", "customer_id").collect()}
    assert after.count() == len(keys) == len({key for key, _ in keys})
    customers_before = {r.customer_id for r in before}
    assert all(key > len(before) for key, customer in keys if customer not in customers_before)
    assert {tuple(r) for r in before} <= keys

    batches = dict(Batches(spark, root).tables)
    assert not incremental.apply_landed_files(spark, root, lines, REPORT_DATE)
    assert Batches(spark, root).tables == batches


def test_customers_are_new_changed_or_unchanged(spark):
    columns = ", ".join(f"{name} string" for name in CRM_CUST_INFO.names)
    raw = spark.createDataFrame([("1", "K1", "Ann", "Lee", "M", "F", "2024-01-01"), ("2", "K2", "Bo", None, "S", "M", "2024-01-01"),
                                 ("3", "K3", "Cy", "Fox", "S", "M", "2024-01-01"), (None, "K4", "No", "Id", "S", "M", "2024-01-01")], columns)
    lines = spark.createDataFrame([
        ("landing/crm/customers/b.csv", 1, "header"), ("landing/crm/customers/b.csv", 2, "1,K1, Ann ,Lee,m,F,2025-01-01"),
        ("landing/crm/customers/b.csv", 3, "2,K2, Bo ,\\N,S,M,2024-01-01"), ("landing/crm/customers/b.csv", 4, "4,K5,\"Di,Ray,S,F,2025-13-01"),
        ("landing/crm/customers/b.csv", 5, ",K6,Some,One,S,M,2023-01-01"), ("landing/crm/customers/b.csv", 6, "5,too,few"),
        ("landing/crm/customers/b.csv.tmp", 2, "6,K6,Not,Yet,S,M,2023-01-01"),
    ], "file_path string, line_number long, line string").withColumn("landed_at", F.lit(REPORT_DATE))
    root = new_scratch_dir(spark, "customers")
    store = Batches(spark, root)
    store.begin()
    incremental.start_customers(store, raw, REPORT_DATE)
    store.commit()
    found = {r.cst_id: (r.cst_firstname, r.change) for r in incremental.load_customer_drops(spark, root, lines, REPORT_DATE).collect()}
    assert found == {"1": ("Ann", "changed"), "2": ("Bo", "unchanged"), "3": ("Cy", "unchanged"), None: ("No", "unchanged"), "4": ('"Di', "new")}


def test_a_failed_run_leaves_nothing_to_see(spark):
    root = new_scratch_dir(spark, "batches")
    store = Batches(spark, root)
    rows = spark.createDataFrame([(1, "a"), (None, "b")], "id long, value string")
    store.begin()
    store.append("t", rows)
    store.commit()
    failed = Batches(spark, root)
    failed.begin()
    failed.append("t", rows)
    assert Batches(spark, root).read("t").count() == 2
    again = Batches(spark, root)
    again.begin()
    again.append("t", spark.createDataFrame([(None, "c")], "id long, value string"))
    again.commit()
    assert sorted(r.value for r in Batches(spark, root).current("t", "id").collect()) == ["a", "c"]
