"""Loading and cleansing rules on hand-worked rows, deliberately malformed ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from salesmart.functions import imputed_price, parse_iso_date
from salesmart.plans import history, silver
from salesmart.schemas import SALES_JSON
from salesmart.session import new_scratch_dir
from salesmart.sources import landing, sinks

BIG = (1 << 63) - 1


def test_price_repair_is_exact_up_to_64_bits(spark):
    rows = [(9007199254740993, 1, 9007199254740993), (5 * 10**18, 1, 5 * 10**18), (-BIG - 1, 1, -BIG - 1), (-BIG - 1, -1, None),
            (7, 2, 4), (-7, 2, -4), (5, 3, 2), (4, 3, 1), (BIG, 2, (BIG + 1) // 2), (1, 0, None), (0, -5, 0)]
    found = spark.createDataFrame(rows, "a long, q long, e long").select("a", "q", "e", imputed_price(F.lit(None).cast("long"), "a", "q").alias("p")).collect()
    assert [(r.a, r.q, r.p) for r in found] == rows


def test_dates_and_numbers_end_with_the_text(spark):
    assert spark.createDataFrame([("2021-01-01\n",)], "d string").select(parse_iso_date("d")).first()[0] is None


def test_json_lines(spark):
    good = ['{"sls_ord_num":"a","sls_quantity":"2"}', ' {"sls_quantity":2} ', '{"sls_quantity":2.5}', "{}"]
    bad = ['{"sls_quantity":2}{"sls_quantity":3}', '{"sls_quantity":2}}', "{'sls_quantity':2}", '{"sls_quantity":', "[]", "", '{"a":1},{"b":2}']
    lines = spark.createDataFrame([("f", i, x) for i, x in enumerate(good + bad)], "file_path string, line_number long, line string")
    found = {r.line_number: r.sls_quantity for r in landing.parse_json_lines(lines, SALES_JSON).collect()}
    assert set(found) == {0, 1, 2, 3}
    assert (found[0], found[1]) == (2, 2)


@pytest.mark.parametrize("whole", [True, False])
def test_line_ends_and_encoded_paths(spark, tmp_path, whole):
    folder = tmp_path / "my files"
    folder.mkdir()
    (folder / "a b+c.csv").write_bytes(b"head\r\n1,\r\n2,x\ry\r\n")
    found = landing.read_landing(spark, str(folder), whole_files=whole).collect()
    assert {(r.file_path, r.line_number, r.line) for r in found} == {("a b+c.csv", 1, "head"), ("a b+c.csv", 2, "1,"), ("a b+c.csv", 3, "2,x\ry")}


def test_only_a_missing_table_counts_as_absent(spark, tmp_path):
    assert sinks.read_existing(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken.parquet").write_bytes(b"not parquet")
    with pytest.raises(Exception) as caught:
        sinks.read_existing(spark, str(tmp_path / "broken.parquet"))
    assert not isinstance(caught.value, AnalysisException) or caught.value.getCondition() != "PATH_NOT_FOUND"


def test_late_records_merge_like_a_full_build(spark, tmp_path):
    columns = "cst_id string, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, cst_create_date string"
    rows = [("1", "k", "A", "B", s, "M", d) for s, d in (("S", "2020-01-01"), ("S", "2021-01-01"), ("M", "2022-01-01"), ("M", "2020-06-01"), ("X", "2022-01-01"))]
    rows += [("2", "k", "C", "D", "S", "F", "2020-01-01")]
    whole = history.merge_history(spark, new_scratch_dir(spark, "test"), spark.createDataFrame(rows, columns)).collect()
    path = str(tmp_path / "history")
    for part in (rows[:3], rows[3:], rows):
        found = history.merge_history(spark, path, spark.createDataFrame(part, columns)).collect()
    assert sorted(found, key=str) == sorted(whole, key=str)
    files = {p: p.stat().st_mtime_ns for p in (tmp_path / "history").rglob("*.parquet")}
    history.merge_history(spark, path, spark.createDataFrame(rows, columns)).collect()
    assert files == {p: p.stat().st_mtime_ns for p in (tmp_path / "history").rglob("*.parquet")}


def test_silver_rules(spark):
    as_of = dt.datetime(2026, 1, 1)
    customers = spark.createDataFrame([("1", "CU1", " Ann ", "B", " m", "f ", "2021-02-03"), ("1", "CU1", "Old", "B", "S", "F", "2020-01-01"), ("2", None, None, "C", "D", None, "2021-02-30")],
                                      "cst_id string, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, cst_create_date string")
    found = {r.cst_id: tuple(r)[1:7] for r in silver.silver_customers(customers, as_of).collect()}
    assert found == {"1": ("CU1", "Ann", "B", "Married", "Female", dt.date(2021, 2, 3)), "2": (None, None, "C", "N/A", "N/A", None)}
    places = spark.createDataFrame([("CU-1", "usa "), ("CU2", " "), ("CU-3", "DE"), ("CU-4", " France")], "cid string, cntry string")
    assert {tuple(r)[:2] for r in silver.silver_locations(places, as_of).collect()} == {("CU1", "United States"), ("CU2", "N/A"), ("CU3", "Germany"), ("CU4", "France")}
