"""Plan shape: no Python UDFs in the warehouse plans, filters reach the scan,
and the cohort query never funnels unaggregated lines into one partition."""

from __future__ import annotations

from salesmart import jobs
from salesmart.plans.warehouse import warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_in_core_plans(spark, sf001):
    for name in ("silver_sales", "dim_customers", "fact_sales", "monthly_cohorts", "rfm_scores",
                 "load_skip_errors"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_cohorts_have_no_single_partition_exchange(spark, sf001):
    plan = _plan(jobs.monthly_cohorts(spark, sf001))
    assert "SinglePartition" not in plan


def test_check_not_null_pushes_filter_to_scan(spark, sf001):
    df = jobs.check_not_null(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNull(sls_ord_num)]" in plan


def test_reports_read_only_the_fact_columns_they_use(spark, sf001):
    plan = _plan(jobs.monthly_cohorts(spark, sf001))
    assert "ReadSchema: struct<customer_key:bigint,order_date:date,sales_amount:bigint>" in plan


def test_silver_sales_is_one_narrow_stage(spark, sf001):
    plan = _plan(jobs.silver_sales(spark, sf001))
    assert "Exchange" not in plan and "Window" not in plan


def test_newest_customer_record_limits_groups_before_the_shuffle(spark, sf001):
    plan = jobs.silver_customers(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_warehouse_is_built_anew_when_extracts_change(spark, tmp_path):
    path = str(tmp_path / "crm_cust_info.parquet")
    spark.range(3).write.parquet(path)
    first = warehouse(spark, str(tmp_path))
    assert warehouse(spark, f"{tmp_path}/") is first
    spark.range(3, 5).write.mode("append").parquet(path)
    assert warehouse(spark, str(tmp_path)) is not first
