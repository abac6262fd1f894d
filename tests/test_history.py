"""Type 2 history merges and the stable key map."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from salesmart.plans import history
from salesmart.schemas import CRM_CUST_INFO

ROWS = [  # invented customer records
    ("1", "CU1", "Ann ", "Lee", "M", "F", "2020-01-01"),
    ("1", "CU1", "Ann", "Lee", "M", "F", "2021-01-01"),
    ("1", "CU1", "Ann", "Lee", "S", "F", "2022-01-01"),
    ("2", "CU2", "Bo", "Ng", "S", "M", "2023-05-05"),
    ("2", "CU2", "Bo", "Ng", "S", "M", "not a date"),
    (None, "CU3", "X", "Y", "S", "M", "2023-05-05"),
]


def test_history_versions_and_incremental_merge(spark):
    raw = spark.createDataFrame(ROWS, CRM_CUST_INFO)
    one_shot = history.merge_history(spark, tempfile.mkdtemp(prefix="salesmart-h1-") + "/h", raw)
    got = sorted((r.cst_id, str(r.valid_from), str(r.valid_to), r.is_current, r.marital_status)
                 for r in one_shot.collect())
    assert got == [("1", "2020-01-01", "2021-12-31", False, "Married"),
                   ("1", "2022-01-01", "None", True, "Single"),
                   ("2", "2023-05-05", "None", True, "Single")]
    path = tempfile.mkdtemp(prefix="salesmart-h2-") + "/h"
    early = raw.where(F.col("cst_create_date") < "2021-06-01")
    history.merge_history(spark, path, early)
    merged = history.merge_history(spark, path, raw.where(F.col("cst_create_date") >= "2021-06-01"))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, one_shot.collect()))


def test_key_map_keeps_keys_and_appends(spark):
    path = tempfile.mkdtemp(prefix="salesmart-keys-") + "/map"
    history.create_key_map(spark.createDataFrame([("2",), ("10",)], "id string"), path)
    ids = spark.createDataFrame([("2",), ("10",), ("3",), (None,)], "id string")
    first = {r.customer_id: (r.customer_key, r.is_new) for r in history.merge_key_map(spark, path, ids).collect()}
    assert first == {"10": (1, False), "2": (2, False), "3": (3, True), None: (4, True)}
    again = {r.customer_id: r.customer_key for r in history.merge_key_map(spark, path, ids).collect()}
    assert again == {k: v[0] for k, v in first.items()}


def test_a_merge_changes_no_stored_file(spark):
    path = tempfile.mkdtemp(prefix="salesmart-h3-") + "/h"
    many = [(str(i), f"CU{i}", "Ann", "Lee", "M", "F", "2020-01-01") for i in range(200)]  # made-up customers
    history.merge_history(spark, path, spark.createDataFrame(many, CRM_CUST_INFO))
    stored = spark.read.parquet(path + "/versions")
    files, rows = set(stored.inputFiles()), stored.count()
    # A late record takes over the start of the stored version, and another closes one.
    news = [("7", "CU7", "Ann", "Lee", "M", "F", "2019-01-01"), ("8", "CU8", "Ann", "Ray", "M", "F", "2021-01-01")]
    merged = history.merge_history(spark, path, spark.createDataFrame([*many, *news], CRM_CUST_INFO))
    full = history.merge_history(spark, tempfile.mkdtemp(prefix="salesmart-h4-") + "/h", spark.createDataFrame([*news, *many], CRM_CUST_INFO))
    assert sorted(map(str, merged.collect())) == sorted(map(str, full.collect()))
    after = spark.read.parquet(path + "/versions")
    assert files < set(after.inputFiles()) and after.count() == rows + 4
    history.merge_history(spark, path, spark.createDataFrame(news, CRM_CUST_INFO))
    assert set(spark.read.parquet(path + "/versions").inputFiles()) == set(after.inputFiles())


def test_history_without_customers(spark):
    path = tempfile.mkdtemp(prefix="salesmart-h5-") + "/h"
    assert history.merge_history(spark, path, spark.createDataFrame([], CRM_CUST_INFO)).collect() == []
    assert history.merge_history(spark, path, spark.createDataFrame(ROWS, CRM_CUST_INFO)).count() == 3
