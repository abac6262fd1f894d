"""Projection helpers."""

from __future__ import annotations

import datetime as dt

from salesmart.operators import projection as P


def test_projection_helpers(spark):
    df = spark.createDataFrame([(" a ", "2024-01-02", None, dt.date(1900, 1, 1), None),
                                ("b", "bad", 5, dt.date(2000, 1, 1), dt.datetime(2024, 1, 1))],
                               "s string, d string, n long, b date, e timestamp")
    out = P.trim_columns(df, ["s"])
    out = P.cast_dates(out, ["d"])
    out = P.fill_defaults(out, {"n": 0})
    out = P.null_outside_range(out, "b", dt.date(1924, 1, 1), dt.date(2026, 1, 1))
    out = P.stamp_load_time(out, dt.datetime(2026, 1, 1))
    rows = out.collect()
    assert [r.s for r in rows] == ["a", "b"]
    assert [r.d for r in rows] == [dt.date(2024, 1, 2), None]
    assert [r.n for r in rows] == [0, 5]
    assert [r.b for r in rows] == [None, dt.date(2000, 1, 1)]
    assert dict(out.dtypes)["dwh_create_date"] == "timestamp_ntz"
    assert P.current_rows(df, "e").count() == 1
    assert P.select_as(df, {"n": "number", "s": "text"}).columns == ["number", "text"]
