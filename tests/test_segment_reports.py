"""Lifetime value, category mix and price growth on hand-worked, made-up sales."""

from __future__ import annotations

import datetime as dt

import pytest

from salesmart.plans import segment_reports

FACT = ("customer_key long, product_key long, order_date date, sales_amount long, quantity long, price long")


def _day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_customer_lifetime_value(spark):
    fact = spark.createDataFrame([
        (1, 1, _day("2025-01-10"), 100, 1, 100), (1, 1, _day("2025-01-10"), 10, 1, 10),
        (1, 1, _day("2025-02-08"), 20, 1, 20),    # day 29: inside 30 days
        (1, 1, _day("2025-02-09"), 40, 1, 40),    # day 30: outside
        (2, 1, _day("2025-01-31"), None, 1, None),
        (3, 1, _day("2025-12-01"), 70, 1, 70),    # its 30 days end after the reporting date
        (None, 1, _day("2025-01-01"), 999, 1, 1), (4, 1, None, 999, 1, 1),
    ], FACT)
    found = {(r.cohort_month, r.window_days): tuple(r[2:]) for r in segment_reports.customer_lifetime_value(fact).collect()}
    january = _day("2025-01-01")
    assert found == {(january, 30): (2, 130, 65.0), (january, 90): (2, 170, 85.0), (january, 180): (2, 170, 85.0)}


def test_category_mix_by_segment(spark):
    customers = spark.createDataFrame([(1, "Germany", "Single"), (2, "Germany", "Single"), (3, None, "Married")],
                                      "customer_key long, country string, marital_status string")
    products = spark.createDataFrame([(1, "Bikes"), (2, None)], "product_key long, category string")
    day = _day("2024-05-01")
    fact = spark.createDataFrame([(1, 1, day, 30, 1, 30), (2, 1, day, 30, 1, 30), (2, 2, day, 20, 1, 20), (3, 2, day, None, 1, None),
                                  (None, 1, day, 999, 1, 1), (1, None, day, 999, 1, 1), (1, 1, None, 999, 1, 1)], FACT)
    found = {tuple(r) for r in segment_reports.category_mix_by_segment(fact, customers, products).collect()}
    assert found == {(2024, "Germany", "Single", "Bikes", 60, 0.75), (2024, "Germany", "Single", None, 20, 0.25),
                     (2024, None, "Married", None, 0, None)}


def test_price_growth_by_group(spark):
    products = spark.createDataFrame([(1, " Nova-350 - 42", "Road"), (2, "Nova-350 - 44", "Road"), (3, "Bottle", None)],
                                     "product_key long, product_name string, product_line string")
    fact = spark.createDataFrame([
        (1, 1, _day("2022-01-01"), 0, 1, 100), (1, 2, _day("2022-06-01"), 0, 1, 200), (1, 2, _day("2022-06-01"), 0, None, None),
        (1, 1, _day("2023-01-01"), 0, 2, 180), (1, 3, _day("2021-01-01"), 0, 5, 10), (1, 3, _day("2023-01-01"), 0, 5, 20),
    ], FACT)
    found = {tuple(r[:3]): tuple(r[3:]) for r in segment_reports.price_growth_by_group(fact, products).collect()}
    first, second = (150.0, 2, None, None, False), (180.0, 2, pytest.approx(0.2), 0.0, True)
    assert found == {
        ("model", "Nova-350", 2022): first, ("model", "Nova-350", 2023): second,
        ("product_line", "Road", 2022): first, ("product_line", "Road", 2023): second,
        # The year between is missing, so there is nothing to compare with.
        ("model", "Bottle", 2021): (10.0, 5, None, None, False), ("model", "Bottle", 2023): (20.0, 5, None, None, False),
        ("product_line", None, 2021): (10.0, 5, None, None, False), ("product_line", None, 2023): (20.0, 5, None, None, False)}
