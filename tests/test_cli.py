"""The command-line runner finds every job and writes a result."""

from __future__ import annotations

import tempfile

from salesmart.__main__ import available_jobs, main


def test_runner_lists_jobs_and_writes(spark, sf0001):
    jobs = available_jobs()
    assert {"monthly_cohorts", "gated_refresh", "load_skip_errors", "revenue_forecast"} <= set(jobs)
    out = tempfile.mkdtemp(prefix="salesmart-cli-") + "/key_measures"
    main(["key_measures", sf0001, "--out", out])
    assert spark.read.parquet(out).count() == 1
