"""Held-out accuracy of the revenue forecast and sanity of the learned models."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans import customer_reports, models


def test_forecast_beats_the_last_month_on_held_out_months(spark, sf001):
    trend = jobs.category_sales_trend(spark, sf001)
    last = trend.agg(F.max("month")).first()[0]
    index = last.year * 12 + last.month - 1 - 6
    cut = dt.date(index // 12, index % 12 + 1, 1)
    train = trend.where(F.col("month") <= F.lit(cut))
    forecast = models.revenue_forecast(train, horizon=6).toPandas()
    actual = (trend.where(F.col("month") > F.lit(cut))
                   .select(F.coalesce("category", F.lit("N/A")).alias("category"), "month", "revenue").toPandas())
    both = forecast.merge(actual, on=["category", "month"])
    last_month = (train.where(F.col("month") == F.lit(cut))
                       .select(F.coalesce("category", F.lit("N/A")).alias("category"), "revenue").toPandas().set_index("category").revenue)
    both["baseline"] = both.category.map(last_month).fillna(0)
    model_error = np.abs(both.forecast_revenue - both.revenue).sum()
    baseline_error = np.abs(both.baseline - both.revenue).sum()
    assert len(both) > 0 and model_error < baseline_error, (model_error, baseline_error)


def test_forecast_starts_after_the_data_for_every_category(spark):
    rows = [("a", dt.date(2023, m, 1), 10) for m in range(1, 13)] + [("b", dt.date(2024, m, 1), 10) for m in range(1, 4)]
    found = models.revenue_forecast(spark.createDataFrame(rows, "category string, month date, revenue long"), 2).collect()
    assert {(r.category, r.month.month) for r in found} == {(c, m) for c in "ab" for m in (4, 5)}


def test_segments_separate_customers(spark, sf001):
    rfm = customer_reports.rfm_base(jobs.fact_sales(spark, sf001))
    seg = models.customer_segments(rfm, k=4).toPandas()
    feats = np.column_stack([np.log1p(seg.recency_days), np.log1p(seg.frequency), np.log1p(seg.monetary.clip(lower=0))])
    feats = (feats - feats.mean(axis=0)) / feats.std(axis=0)
    total = ((feats - feats.mean(axis=0)) ** 2).sum()
    within = sum(((feats[seg.segment == s] - feats[seg.segment == s].mean(axis=0)) ** 2).sum()
                 for s in seg.segment.unique())
    assert within < 0.5 * total


def test_forecast_function_ships_without_the_library():
    import subprocess
    import sys

    from pyspark import cloudpickle

    payload = cloudpickle.dumps(models._forecast_series(6, 24000))
    code = "import pickle, sys; pickle.loads(sys.stdin.buffer.read())"
    done = subprocess.run([sys.executable, "-c", code], input=payload, cwd="/", capture_output=True,
                          env={"PATH": "/usr/bin:/bin"})
    assert done.returncode == 0, done.stderr.decode()
