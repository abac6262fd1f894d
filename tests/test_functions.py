"""Hand-worked cases for the column rules and money repairs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from salesmart.functions import (age_band, decode, drop_prefix_unless_length, imputed_price,
                                 months_between_starts, normalize_aliases, parse_compact_date,
                                 parse_iso_date, prefer, product_number_of, category_id_of,
                                 repaired_amount)
from salesmart.plans.silver import COUNTRY_ALIASES, CRM_GENDER, ERP_GENDER, silver_demographics


def test_money_repair_reads_raw_values(spark):
    cases = [  # sales, quantity, price -> sales out, price out
        (20, 2, 10, 20, 10), (None, 2, 10, 20, 10), (-20, 2, 10, 20, 10), (25, 2, 10, 20, 10),
        (20, 2, None, 20, 10), (30, 2, -10, 20, 15), (20, 2, 0, 0, 10), (5, 2, None, 5, 3),
        (None, 2, -10, 20, None), (-20, 2, None, None, -10), (20, 0, None, 20, None),
        (20, None, 10, 20, 10), (-5, 2, None, None, -3),
    ]
    df = spark.createDataFrame([c[:3] for c in cases], "s long, q long, p long")
    got = df.select(repaired_amount("s", "q", "p").alias("s2"), imputed_price("p", "s", "q").alias("p2"))
    rows = [(r.s2, r.p2) for r in got.collect()]
    assert rows == [(c[3], c[4]) for c in cases]


def test_code_rules(spark):
    df = spark.createDataFrame([(" f",), ("MALE",), (None,), (" ",)], "g string")
    crm = [r[0] for r in df.select(decode("g", CRM_GENDER)).collect()]
    erp = [r[0] for r in df.select(decode("g", ERP_GENDER)).collect()]
    assert crm == ["Female", "N/A", "N/A", "N/A"]
    assert erp == ["Female", "Male", "N/A", "N/A"]


def test_country_aliases_keep_case(spark):
    df = spark.createDataFrame([(" usa",), (" france ",), ("  ",), (None,), ("de",)], "c string")
    got = [r[0] for r in df.select(normalize_aliases("c", COUNTRY_ALIASES)).collect()]
    assert got == ["United States", "france", "N/A", "N/A", "Germany"]


def test_key_splitting_and_prefixes(spark):
    df = spark.createDataFrame([("AB-CD-XY-01",), ("AB",)], "k string")
    got = df.select(category_id_of("k"), product_number_of("k")).collect()
    assert [tuple(r) for r in got] == [("AB_CD", "XY-01"), ("AB", "")]
    ids = spark.createDataFrame([("ERPCU00000001",), ("CU00000001",), ("CU001",), (None,)], "c string")
    assert [r[0] for r in ids.select(drop_prefix_unless_length("c")).collect()] == \
        ["CU00000001", "CU00000001", "01", None]


def test_date_parsing(spark):
    df = spark.createDataFrame([(20120229,), (0,), (12345,), (None,), (20130230,)], "d long")
    got = [r[0] for r in df.select(parse_compact_date("d")).collect()]
    assert got == [dt.date(2012, 2, 29), None, None, None, None]
    edge = [20240229, 20230229, 20241301, 20240001, 20240100, 20240431, 20240430, 10000101, 99991231,
            9999999, 100000000, -1234567, 20200230, 20001232, 19000229, 20000229]
    e = spark.createDataFrame([(v,) for v in edge], "d long")
    by_name = [r[0] for r in e.select(parse_compact_date("d")).collect()]
    by_text = [r[0] for r in e.select(parse_compact_date(F.col("d"))).collect()]
    assert by_name == by_text
    iso = spark.createDataFrame([("2021-02-30",), ("2021-2-3",), (" 2021-01-01",), ("2021-01-01",), ("",)],
                                "s string")
    assert [r[0] for r in iso.select(parse_iso_date("s")).collect()] == \
        [None, None, None, dt.date(2021, 1, 1), None]


def test_birthdate_bounds(spark):
    raw = spark.createDataFrame([("CU00000001", dt.date(y, m, d), "F") for y, m, d in
                                 [(1924, 1, 1), (2026, 1, 1), (1923, 12, 31), (2026, 1, 2)]],
                                "cid string, bdate date, gen string")
    got = [r.bdate for r in silver_demographics(raw, dt.datetime(2026, 1, 1)).collect()]
    assert got == [dt.date(1924, 1, 1), dt.date(2026, 1, 1), None, None]


def test_prefer_and_calendar(spark):
    df = spark.createDataFrame([("Male", "Female"), ("N/A", "Female"), ("N/A", None)], "a string, b string")
    assert [r[0] for r in df.select(prefer("a", "b")).collect()] == ["Male", "Female", "N/A"]
    d = spark.createDataFrame([(dt.date(2024, 1, 31), dt.date(2024, 2, 1), dt.date(1986, 1, 2))],
                              "a date, b date, birth date")
    row = d.select(months_between_starts("a", "b").alias("m"),
                   age_band(F.col("birth"), F.lit(dt.date(2026, 1, 1))).alias("band")).first()
    assert row.m == 1 and row.band == "30-39"
