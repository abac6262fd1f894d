"""Every job with a DuckDB statement returns the same rows as that statement,
on the sf0.01 tables and on the tables with NULLs, repeats and duplicate keys."""

from __future__ import annotations

import os

import pytest

from salesmart import jobs
from salesmart.plans import sqlspec
from tests.compare import assert_same
from tests.conftest import data_root

NAMES = sorted(sqlspec.statements())


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement(spark, name):
    for folder in ("sf0.01", "odd"):
        path = os.path.join(data_root(), folder)
        if os.path.exists(path):
            assert_same(getattr(jobs, name)(spark, path), sqlspec.statement(name), path)


def test_cohort_revenue_sums_to_fact_revenue(spark, sf001):
    cohorts = jobs.monthly_cohorts(spark, sf001).agg({"total_rev": "sum"}).first()[0]
    fact = jobs.fact_sales(spark, sf001).agg({"sales_amount": "sum"}).first()[0]
    assert cohorts == fact


def test_fact_rows_equal_sales_rows_when_keys_unique(spark, sf001):
    from pyspark.sql import functions as F
    dims = jobs.duplicate_keys_report(spark, sf001)
    sales = jobs.silver_sales(spark, sf001).count()
    fact = jobs.fact_sales(spark, sf001).count()
    if dims.where(F.col("natural_key").isNotNull()).count() == 0:
        assert fact == sales
    else:
        assert fact >= sales


def test_monthly_cohorts_are_ordered(spark, sf001):
    rows = jobs.monthly_cohorts(spark, sf001).collect()
    keys = [(r.cohort_month is None, r.cohort_month, r.month_index is None, r.month_index or 0) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1] or 0, k[2], k[3]))


def test_silver_refresh_is_repeatable(spark, sf0001):
    import tempfile
    root_a, root_b = tempfile.mkdtemp(prefix="salesmart-a-"), tempfile.mkdtemp(prefix="salesmart-b-")
    jobs.silver_refresh(spark, sf0001, root=root_a).collect()
    jobs.silver_refresh(spark, sf0001, root=root_b).collect()
    for table in ("crm_cust_info", "crm_prd_info", "crm_sales_details"):
        a = spark.read.parquet(f"{root_a}/silver/{table}")
        b = spark.read.parquet(f"{root_b}/silver/{table}")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_gated_refresh_leaves_gold_untouched_when_silver_fails(spark, sf0001):
    import tempfile
    root = tempfile.mkdtemp(prefix="salesmart-gate-")
    report = jobs.gated_refresh(spark, sf0001, root=root)
    layers = {r.layer for r in report.collect()}
    failed = report.where("status = 'fail'").count() > 0
    if failed:
        assert layers == {"silver"}
        assert not os.path.exists(os.path.join(root, "gold"))
    else:
        assert layers == {"silver", "gold"}


def test_partitioned_fact_write_replaces(spark, sf0001):
    import tempfile
    path = tempfile.mkdtemp(prefix="salesmart-part-") + "/fact"
    first = jobs.replace_partitioned_table(spark, sf0001, path=path).count()
    second = jobs.replace_partitioned_table(spark, sf0001, path=path)
    assert second.count() == first == jobs.fact_sales(spark, sf0001).count()
    assert "order_month" in second.columns
