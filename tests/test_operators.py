"""Window, key and check operators against brute-force answers."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from salesmart.operators.cohorts import cohort_measures
from salesmart.operators.quality import (Check, check_accepted_values, check_relationship,
                                         quality_report)
from salesmart.operators.windows import dense_keys, global_rank, latest_per_key, validity_periods


def test_latest_per_key_prefers_undated_and_keeps_one_null_id(spark):
    df = spark.createDataFrame(
        [("1", dt.date(2024, 1, 1), "a"), ("1", dt.date(2024, 2, 1), "b"), ("1", None, "c"),
         (None, dt.date(2024, 1, 1), "x"), (None, dt.date(2024, 1, 1), "y")],
        "id string, d date, v string")
    got = latest_per_key(df, ["id"], [F.col("d").desc_nulls_first(), F.col("v").asc()]).collect()
    assert sorted((r.id, r.v) for r in got if r.id) == [("1", "c")]
    assert [r.v for r in got if r.id is None] == ["x"]


def test_validity_periods(spark):
    df = spark.createDataFrame([("k", 1, dt.date(2011, 7, 1)), ("k", 2, dt.date(2012, 7, 1)),
                                ("j", 3, dt.date(2011, 7, 1)), ("j", 4, None)],
                               "key string, id long, start date")
    got = {r.id: r.end for r in validity_periods(df, ["key"], "start", [F.col("id")], "end").collect()}
    assert got[1] == dt.datetime(2012, 6, 30, 23, 59, 59)
    assert got[2] is None and got[3] is None and got[4] is None


def test_dense_keys_are_1_to_n_in_order(spark):
    rng = random.Random(3)
    values = [str(rng.randint(0, 5000)) for _ in range(3000)] + [None, "2", "10"]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v string, i long").repartition(7)
    keyed = dense_keys(df, [F.col("v").asc_nulls_last(), F.col("i").asc()], "k").collect()
    expected = sorted(range(len(values)), key=lambda i: (values[i] is None, values[i] or "", i))
    assert sorted(r.k for r in keyed) == list(range(1, len(values) + 1))
    by_i = {r.i: r.k for r in keyed}
    assert [by_i[i] for i in expected] == list(range(1, len(values) + 1))


def test_string_ids_sort_as_text(spark):
    df = spark.createDataFrame([("2",), ("10",), (None,)], "id string")
    got = {r.id: r.k for r in dense_keys(df, [F.col("id").asc_nulls_last()], "k").collect()}
    assert got == {"10": 1, "2": 2, None: 3}


def test_global_rank_matches_brute_force(spark):
    rng = random.Random(5)
    values = [rng.randint(0, 50) for _ in range(800)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v long").repartition(5)
    for desc in (False, True):
        got = {r.i: r.r for r in global_rank(df, "v", desc, "r").collect()}
        for i, v in enumerate(values):
            worse = sum(1 for w in values if (w > v if desc else w < v))
            assert got[i] == 1 + worse


def test_monthly_cohorts_hand_worked(spark):
    rows = [(1, dt.date(2024, 1, 31), 10), (1, dt.date(2024, 2, 1), 20), (1, dt.date(2024, 2, 15), 5),
            (2, dt.date(2024, 1, 5), 30), (2, None, 7), (None, dt.date(2024, 3, 1), 9)]
    df = spark.createDataFrame(rows, "c long, d date, a long")
    got = [tuple(r) for r in cohort_measures(df, "c", "d", "a").collect()]
    assert got == [(dt.date(2024, 1, 1), 0, 2, 40, 20.0), (dt.date(2024, 1, 1), 1, 1, 25, 25.0),
                   (dt.date(2024, 1, 1), None, 1, 7, 7.0), (None, None, 0, 9, None)]


def test_checks_pass_and_fail(spark):
    t = spark.createDataFrame([(1, "a", 5), (2, None, -1), (3, "z", 0), (None, "a", 1)],
                              "id long, s string, n long")
    parent = spark.createDataFrame([(1,), (2,)], "id long")
    checks = [Check("t", "s", "not_null"), Check("t", "s", "accepted_values", ("a", "z")),
              Check("t", "n", "positive", warn=True), Check("t", "id", "relationships", parent=("p", "id")),
              Check("t", "s", "unique"), Check("p", "id", "unique")]
    report = {(r.column_name, r.rule, r.table_name): (r.failing_rows, r.status)
              for r in quality_report({"t": t, "p": parent}, checks).collect()}
    assert report[("s", "not_null", "t")] == (1, "fail")
    assert report[("s", "accepted_values", "t")] == (0, "pass")
    assert report[("n", "positive", "t")] == (2, "warn")
    assert report[("id", "relationships", "t")] == (1, "fail")
    assert report[("s", "unique", "t")] == (2, "fail")
    assert report[("id", "unique", "p")] == (0, "pass")
    bad = check_accepted_values(t, "s", ["a"]).collect()
    assert [(r.value, r.row_count) for r in bad] == [("z", 1)]
    assert check_relationship(t, "id", parent, "id").count() == 1


def test_retention_grid_bases(spark):
    from salesmart.operators.cohorts import retention_grid
    rows = [(dt.date(2024, 1, 1), 0, 4), (dt.date(2024, 1, 1), 1, 2), (dt.date(2024, 1, 1), 3, 2),
            (dt.date(2024, 2, 1), 0, 1), (None, None, 3)]
    df = spark.createDataFrame(rows, "cohort_month date, month_index int, active_user long")
    grid = {r.cohort_month: r for r in retention_grid(df, "cohort_month", "month_index", "active_user", 3).collect()}
    assert (grid[dt.date(2024, 1, 1)].m0, grid[dt.date(2024, 1, 1)].m1, grid[dt.date(2024, 1, 1)].m2) == (1.0, 0.5, None)
    share = {r.cohort_month: r for r in retention_grid(df, "cohort_month", "month_index", "active_user", 3,
                                                       basis="row_total").collect()}
    assert share[dt.date(2024, 1, 1)].m0 == 0.5 and share[dt.date(2024, 2, 1)].m0 == 1.0


def test_dense_keys_under_any_partitioning(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=6, deadline=None)
    @given(st.lists(st.one_of(st.none(), st.integers(0, 30)), min_size=1, max_size=200),
           st.integers(1, 9))
    def check(values, parts):
        df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v long, i long").repartition(parts)
        keyed = dense_keys(df, [F.col("v").asc_nulls_last(), F.col("i").asc()], "k").collect()
        order = sorted(range(len(values)), key=lambda i: (values[i] is None, values[i] or 0, i))
        by_i = {r.i: r.k for r in keyed}
        assert [by_i[i] for i in order] == list(range(1, len(values) + 1))

    check()


def test_neighbour_value_matches_lead_and_lag_with_a_hot_key(spark):
    from pyspark.sql import Window

    from salesmart.operators.windows import neighbour_value
    rng = random.Random(11)
    rows = [("hot" if rng.random() < 0.4 else rng.choice(["a", "b", None]), rng.choice([None, *range(40)]), i)
            for i in range(1500)]
    df = spark.createDataFrame(rows, "k string, s long, i long").repartition(5)
    order = [F.col("s").asc_nulls_last(), F.col("i").asc()]
    for step, fn in ((1, F.lead), (-1, F.lag)):
        got = {r.i: r.n for r in neighbour_value(df, ["k"], order, F.struct("s", "i"), "n", step).collect()}
        w = Window.partitionBy("k").orderBy(*order)
        assert got == {r.i: r.n for r in df.select("i", fn(F.struct("s", "i")).over(w).alias("n")).collect()}
