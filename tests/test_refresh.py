"""The gate between silver and gold, and retries, on small made-up extracts."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from salesmart.plans import refresh, reports
from salesmart.plans.warehouse import REPORT_DATE
from salesmart.schemas import BRONZE_SCHEMAS


def extracts(spark, quantity=2):
    rows = {
        "crm_cust_info": [("1", "CU00000001", "Ann", "Lee", "M", "F", "2024-01-01")],
        "crm_prd_info": [(1, "AC-TB-HT-0000042", "Bottle", 3, "R", dt.date(2020, 1, 1))],
        "crm_sales_details": [("SO1", "HT-0000042", "1", 20250101, 20250102, 20250103, 10, quantity, 5)],
        "erp_cust_info": [("CU00000001", dt.date(1980, 1, 1), "F")],
        "erp_loc": [("CU-00000001", "DE")],
        "erp_category": [("AC_TB", "Accessories", "Bottles", "Yes")],
    }
    return {table: spark.createDataFrame(found, BRONZE_SCHEMAS[table]) for table, found in rows.items()}


def test_gold_is_built_from_clean_silver_and_survives_a_failure(spark):
    root = tempfile.mkdtemp(prefix="salesmart-gold-")
    report = refresh.gated_refresh(extracts(spark), root, REPORT_DATE).collect()
    assert {r.layer for r in report} == {"silver", "gold"} and not [r for r in report if r.status == "fail"]
    before = spark.read.parquet(f"{root}/gold/fact_sales")
    files, rows = set(before.inputFiles()), before.collect()
    assert [(r.customer_key, r.product_key, r.sales_amount) for r in rows] == [(1, 1, 10)]
    report = refresh.gated_refresh(extracts(spark, quantity=-2), root, REPORT_DATE).collect()
    assert {r.layer for r in report} == {"silver"} and [r for r in report if r.status == "fail"]
    after = spark.read.parquet(f"{root}/gold/fact_sales")
    assert set(after.inputFiles()) == files and after.collect() == rows


@pytest.mark.parametrize("step", ["silver_quality_report", "gold_quality_report"])
def test_failed_checks_are_retried(spark, monkeypatch, step):
    real, calls = getattr(refresh.quality_reports, step), []

    def fails_once(tables):
        calls.append(1)
        if len(calls) == 1:
            raise RuntimeError("lost connection")
        return real(tables)

    monkeypatch.setattr(refresh.quality_reports, step, fails_once)
    report = refresh.gated_refresh(extracts(spark), tempfile.mkdtemp(prefix="salesmart-retry-"), REPORT_DATE, retries=1)
    assert len(calls) == 2 and {r.layer for r in report.collect()} == {"silver", "gold"}


def test_reports_by_other_groups_and_months(spark):
    day = dt.date.fromisoformat
    fact = spark.createDataFrame([(1, 1, None, day("2025-01-05"), 10, 1, 10), (2, 2, "A", day("2025-01-09"), 30, 1, 30), (1, 1, None, day("2025-02-01"), 24, 2, 12)],
                                 "customer_key long, product_key long, category string, order_date date, sales_amount long, quantity long, price long")
    customers = spark.createDataFrame([(1, "F"), (2, "M")], "customer_key long, gender string")
    found = reports.segment_revenue(fact, customers, grain="month", by=["gender"])
    assert {tuple(r) for r in found.collect()} == {(day("2025-01-01"), "F", 10, 1, 2), (day("2025-01-01"), "M", 30, 1, 1), (day("2025-02-01"), "F", 24, 1, 1)}
    grown = reports.price_volume_growth(fact, grain="month", by=["category"]).where("prev_quantity is not null").collect()
    assert [tuple(r)[:6] for r in grown] == [(None, day("2025-02-01"), 12.0, 2, 10.0, 1)] and grown[0].price_growth == pytest.approx(0.2)
