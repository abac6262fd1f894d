"""Loading extracts and landed drops: acceptance rules, files read back exactly,
and accepted plus rejected lines covering every data line."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import types as T

from salesmart.plans import loads
from salesmart.schemas import CRM_SALES_DETAILS, SALES_JSON
from salesmart.sources import extracts, landing

ABC = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType()),
                    T.StructField("c", T.LongType())])


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_csv_extract_skips_malformed_rows(spark):
    folder = tempfile.mkdtemp(prefix="salesmart-csv-")
    lines = ["a,b,c", "1,x,5", "5,,7", '6,"",8', "8, p ,1", "10,q,", "2,y", "3,z,5,9", "4,w,bad",
             '9,"a,b",2']
    path = _write(folder, "t.csv", "\n".join(lines) + "\n")
    parsed = extracts.parse_csv(spark, path, ABC)
    good = sorted(tuple(r) for r in extracts.accepted_rows(parsed, ABC).collect())
    assert good == [(1, "x", 5), (5, None, 7), (6, '""', 8), (8, " p ", 1), (10, "q", None)]
    assert extracts.rejected_rows(parsed).count() == 4


def test_load_sources_reports_counts(spark):
    folder = tempfile.mkdtemp(prefix="salesmart-manifest-")
    path = _write(folder, "t.csv", "a,b,c\n1,x,5\n2,y\n")
    report = extracts.load_sources(spark, {"t": path}, {"t": ABC}, folder + "/bronze").collect()
    assert [(r.table_name, r.rows_loaded, r.rows_rejected) for r in report] == [("t", 1, 1)]
    assert spark.read.parquet(folder + "/bronze/t").count() == 1


def test_landing_files_read_back_with_line_numbers(spark):
    root = tempfile.mkdtemp(prefix="salesmart-landing-")
    header = ",".join(CRM_SALES_DETAILS.names)
    # Invented sales lines; the second is missing a field and the last has a quoted comma.
    body = [header, "SO1,P-1,7,20250101,20250102,20250110,10,2,5", "SO2,P-1,7,20250101,,,10,2",
            "SO3,P-2, 8,\\N,,,n/a,1,1", "SO4,P-2,8,20250101,,,-3,1,-3", 'SO5,"P-1, x",8,1,,,1,1,1']
    _write(root, "landing/crm/sales/2025/01/a.csv", "\n".join(body) + "\n")
    _write(root, "landing/crm/sales/2025/01/a.csv.tmp", "junk\n")
    lines = landing.read_landing(spark, root)
    got = {(r.file_path, r.line_number): r.line for r in lines.collect()}
    assert got[("landing/crm/sales/2025/01/a.csv", 6)] == body[5]
    assert len([k for k in got if k[0].endswith(".csv")]) == 6
    accepted = loads.load_skip_errors(lines).collect()
    rejected = loads.validate_load(lines).collect()
    assert sorted(r.line_number for r in accepted) == [2, 5]
    assert sorted(r.line_number for r in rejected) == [3, 4, 6]
    row = [r for r in accepted if r.line_number == 5][0]
    assert row.sls_sales == -3 and row.sls_ship_dt is None
    per_file = loads.load_rejects_by_file(lines).collect()
    assert [(r.data_lines, r.accepted_lines, r.rejected_lines) for r in per_file] == [(5, 2, 3)]
    outcome = loads.strict_load_by_file(lines).collect()
    assert [(r.outcome, r.rows_loaded) for r in outcome] == [("failed", 0)]


def test_json_lines(spark):
    # Invented JSON drop lines; the second is cut off, the third is an array.
    rows = [("f.json", 1, '{"sls_ord_num":"SO1","sls_quantity":2}'),
            ("f.json", 2, '{"sls_ord_num":"SO2","sls_prd'), ("f.json", 3, "[1]"),
            ("f.json", 4, '{"sls_ord_num":null}')]
    lines = spark.createDataFrame(rows, "file_path string, line_number long, line string")
    got = sorted((r.line_number, r.sls_ord_num, r.sls_quantity)
                 for r in landing.parse_json_lines(lines, SALES_JSON).collect())
    assert got == [(1, "SO1", 2), (4, None, None)]


def test_strict_csv_load_fails_on_a_bad_row(spark):
    import pytest
    folder = tempfile.mkdtemp(prefix="salesmart-strict-")
    good = _write(folder, "good.csv", "a,b,c\n1,x,5\n")
    bad = _write(folder, "bad.csv", "a,b,c\n1,x,5\n4,w,bad\n")
    assert extracts.load_csv(spark, good, ABC).count() == 1
    with pytest.raises(Exception):
        extracts.load_csv(spark, bad, ABC).collect()


def test_file_selection_and_dry_run(spark):
    folder = tempfile.mkdtemp(prefix="salesmart-select-")
    _write(folder, "in/2025/a.csv", "a,b,c\n1,x,5\n2,y\n")
    _write(folder, "in/2025/b_resend.csv", "a,b,c\n3,z,6\n")
    _write(folder, "in/2025/c.csv.tmp", "a,b,c\n9,q,9\n")
    matched = extracts.load_matching(spark, folder + "/in", ABC, pattern=".*[.]csv")
    assert sorted(r.a for r in matched.collect()) == [1, 3]
    named = extracts.load_files(spark, folder + "/in/2025", ["b_resend.csv"], ABC)
    assert [r.a for r in named.collect()] == [3]
    rejected = extracts.validate_load(spark, folder + "/in/2025/a.csv", ABC).collect()
    assert [r.line for r in rejected] == ["2,y"]


def test_json_extract_file(spark):
    folder = tempfile.mkdtemp(prefix="salesmart-json-")
    path = _write(folder, "a.json", '{"sls_ord_num":"SO1","sls_quantity":2}\n{"sls_ord_num":"SO2"\n')
    got = extracts.load_json(spark, path, SALES_JSON).collect()
    assert [(r.sls_ord_num, r.sls_quantity) for r in got] == [("SO1", 2)]


def test_accepted_and_rejected_lines_partition_every_data_line(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "landed_lines.parquet"))
    csv = loads.sales_csv_lines(lines)
    data = csv.where("line_number > 1").count()
    assert loads.load_skip_errors(lines).count() + loads.validate_load(lines).count() == data


def test_split_reading_numbers_lines_like_whole_files(spark):
    root = tempfile.mkdtemp(prefix="salesmart-split-")
    # Invented lines; the blank line and the long lines cross split boundaries.
    lines = [f"row {i}," + "x" * (i % 17) for i in range(400)]
    lines[57] = ""
    _write(root, "landing/big.csv", "\n".join(lines) + "\n")
    _write(root, "landing/small.csv", "a\nb\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        split = {(r.file_path, r.line_number): r.line for r in landing.read_landing(spark, root).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    whole = {(r.file_path, r.line_number): r.line
             for r in landing.read_landing(spark, root, whole_files=True).collect()}
    assert split == whole
    assert split[("landing/big.csv", 58)] == "" and len(split) == 402
