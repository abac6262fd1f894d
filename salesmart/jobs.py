"""Runnable jobs: each takes a session and the folder holding the source extracts
and returns the job's result as a DataFrame.

Jobs over the warehouse share one build of silver and gold per session and
source folder, dated by the warehouse reporting date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import quality
from salesmart.plans import (approx_reports, baskets, cohort_reports, cube, customer_reports, gold, history,
                             incremental, lineage, loads, models, quality_reports, recommendations,
                             refresh, reports, segment_reports, signals, summaries, triggers)
from salesmart.plans.warehouse import REPORT_DATE, read_bronze, warehouse
from salesmart.schemas import BRONZE_SCHEMAS
from salesmart.session import new_scratch_dir
from salesmart.sources.batches import Batches
from salesmart.sources.sinks import read_table, replace_table

REPORT_TIME = REPORT_DATE


def _wh(spark: SparkSession, source_dir: str):
    return warehouse(spark, source_dir)


# Silver models -----------------------------------------------------------------

def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest cleansed record per CRM customer id."""
    return _wh(spark, source_dir).silver("crm_cust_info")


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed CRM product versions with validity periods."""
    return _wh(spark, source_dir).silver("crm_prd_info")


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed sales lines with parsed dates and repaired money."""
    return _wh(spark, source_dir).silver("crm_sales_details")


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed ERP demographics."""
    return _wh(spark, source_dir).silver("erp_cust_info")


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed ERP locations."""
    return _wh(spark, source_dir).silver("erp_loc")


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP categories with the load time."""
    return _wh(spark, source_dir).silver("erp_category")


# Gold models -------------------------------------------------------------------

def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with dense surrogate keys."""
    return _wh(spark, source_dir).dim_customers


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current product dimension with dense surrogate keys."""
    return _wh(spark, source_dir).dim_products


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line-level sales fact with surrogate keys."""
    return _wh(spark, source_dir).fact_sales


def sales_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines with customer and product attributes."""
    return _wh(spark, source_dir).sales_star


def fact_sales_point_in_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines matched to the product version valid on the order date."""
    wh = _wh(spark, source_dir)
    return gold.fact_sales_point_in_time(wh.silver("crm_sales_details"), wh.silver("crm_prd_info"),
                                         wh.dim_customers)


# Cohorts -----------------------------------------------------------------------

def first_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest order date and cohort month per customer."""
    return cohort_reports.first_purchase(_wh(spark, source_dir).fact_sales)


def cohort_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sales line tagged with cohort month, order month and month index."""
    return cohort_reports.cohort_activity(_wh(spark, source_dir).fact_sales)


def monthly_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly acquisition cohorts: active customers, revenue, revenue per user."""
    return cohort_reports.monthly_cohorts(_wh(spark, source_dir).fact_sales)


def daily_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily acquisition cohorts."""
    return cohort_reports.daily_cohorts(_wh(spark, source_dir).fact_sales)


def retention_matrix_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each monthly cohort active in months 0 to 12."""
    return cohort_reports.retention_matrix_monthly(monthly_cohorts(spark, source_dir))


def retention_matrix_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each daily cohort active on days 0 to 30."""
    return cohort_reports.retention_matrix_daily(daily_cohorts(spark, source_dir))


def retention_share_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each monthly cohort's active customers in months 0 to 12 as shares of their row total."""
    return cohort_reports.retention_matrix_monthly(monthly_cohorts(spark, source_dir), basis="row_total")


def cohort_cumulative_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative revenue per acquired customer as each monthly cohort ages."""
    return cohort_reports.cohort_cumulative_revenue(monthly_cohorts(spark, source_dir))


# Sales, product and segment reports --------------------------------------------

def key_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures: date range, sales, average price, quantity, orders, products, customers."""
    wh = _wh(spark, source_dir)
    return reports.key_measures(wh.fact_sales, wh.dim_products, wh.dim_customers)


def category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's share of the catalogue and of revenue."""
    wh = _wh(spark, source_dir)
    return reports.category_share(wh.fact_sales, wh.dim_products)


def monthly_arpu(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per active customer by month, with large drops flagged."""
    return reports.monthly_arpu(_wh(spark, source_dir).fact_sales, drop=0.5)


def segment_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly revenue of country and marital-status segments, ranked."""
    wh = _wh(spark, source_dir)
    return reports.segment_revenue(wh.fact_sales, wh.dim_customers)


def segment_revenue_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue of country and marital-status segments, ranked within the month."""
    wh = _wh(spark, source_dir)
    return reports.segment_revenue(wh.fact_sales, wh.dim_customers, grain="month")


def price_volume_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average price and quantity per product and year with year-on-year change."""
    return reports.price_volume_growth(_wh(spark, source_dir).fact_sales)


def customer_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer counts by country, gender, marital status and age band."""
    return reports.customer_demographics(_wh(spark, source_dir).dim_customers)


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, quantity, orders and margin per product sold."""
    wh = _wh(spark, source_dir)
    return reports.product_performance(wh.fact_sales, wh.dim_products)


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products with the highest revenue."""
    return reports.top_products(product_performance(spark, source_dir), k=10)


def sales_trend_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, quantity, orders, customers and lines per month."""
    return reports.sales_trend(_wh(spark, source_dir).fact_sales, "month")


def sales_trend_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, quantity, orders, customers and lines per order date."""
    return reports.sales_trend(_wh(spark, source_dir).fact_sales, "day")


def category_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue and quantity per category with its share of the month."""
    wh = _wh(spark, source_dir)
    return reports.category_sales_trend(wh.fact_sales, wh.dim_products)


def running_total_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales with all-time and year-to-date running totals."""
    return reports.running_total_sales(sales_trend_monthly(spark, source_dir))


def moving_average_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales with a three-month moving average."""
    return reports.moving_average_sales(sales_trend_monthly(spark, source_dir), months=3)


def year_over_year_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales against the same month a year earlier."""
    return reports.year_over_year_sales(sales_trend_monthly(spark, source_dir))


def basket_size_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per month with their mean lines, products and value."""
    return reports.basket_size_stats(_wh(spark, source_dir).fact_sales)


def margin_by_category_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly category margin at the product cost valid on each order date."""
    wh = _wh(spark, source_dir)
    products = wh.silver("crm_prd_info")
    lines = gold.lines_at_version_cost(wh.silver("crm_sales_details"), products).select(
        F.col("sls_order_dt").alias("order_date"), F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"), "product_id", "unit_cost", "margin")
    return reports.margin_by_category_monthly(lines, products, wh.silver("erp_category"))


def order_fulfilment_sla(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time shipping share and median lateness per month and product line."""
    wh = _wh(spark, source_dir)
    return reports.order_fulfilment_sla(wh.fact_sales, wh.dim_products)


def shipping_delay_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipping delays per order month."""
    return reports.shipping_delay_stats(_wh(spark, source_dir).fact_sales)


def product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products bought in the same order."""
    return reports.product_pairs(_wh(spark, source_dir).fact_sales)


def product_cost_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost of each product version next to the previous version's."""
    return reports.product_cost_history(_wh(spark, source_dir).silver("crm_prd_info"))


def country_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, customers and orders per country and year with yearly shares."""
    wh = _wh(spark, source_dir)
    return reports.country_revenue(wh.fact_sales, wh.dim_customers)


def revenue_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, customers and orders per ten-year age band."""
    wh = _wh(spark, source_dir)
    return reports.revenue_by_age_band(wh.fact_sales, wh.dim_customers)


def category_mix_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category shares of each country and marital-status segment's yearly revenue."""
    wh = _wh(spark, source_dir)
    return segment_reports.category_mix_by_segment(wh.fact_sales, wh.dim_customers, wh.dim_products)


def price_growth_by_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly price and volume growth of product lines and models."""
    wh = _wh(spark, source_dir)
    return segment_reports.price_growth_by_group(wh.fact_sales, wh.dim_products)


# Customer reports --------------------------------------------------------------

def customer_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One summary row per customer."""
    wh = _wh(spark, source_dir)
    return customer_reports.customer_report(wh.fact_sales, wh.dim_customers)


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores per customer."""
    return customer_reports.rfm_scores(_wh(spark, source_dir).fact_sales)


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each monthly cohort with more than one order."""
    return customer_reports.repeat_purchase_rate(_wh(spark, source_dir).fact_sales)


def days_between_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps between a customer's purchase days."""
    return customer_reports.days_between_orders(_wh(spark, source_dir).fact_sales)


def lapsed_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers without a purchase in the year before the reporting date."""
    return customer_reports.lapsed_customers(_wh(spark, source_dir).fact_sales, days=365)


def new_vs_returning_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue of new versus returning customers."""
    return customer_reports.new_vs_returning_revenue(_wh(spark, source_dir).fact_sales)


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per customer in fixed windows after the first purchase, per monthly cohort."""
    return segment_reports.customer_lifetime_value(_wh(spark, source_dir).fact_sales)


# Data quality ------------------------------------------------------------------

def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales lines without an order number."""
    return quality.check_not_null(_wh(spark, source_dir).bronze("crm_sales_details"), "sls_ord_num")


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category values outside the accepted list, with their row counts."""
    return quality.check_accepted_values(_wh(spark, source_dir).bronze("erp_category"), "cat",
                                         ["Clothing", "Bikes", "Components", "Accessories"])


def check_positive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales lines whose unit price is zero or negative."""
    return quality.check_positive(_wh(spark, source_dir).bronze("crm_sales_details"), "sls_price")


def check_relationship(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales lines whose customer id matches no CRM customer id."""
    wh = _wh(spark, source_dir)
    return quality.check_relationship(wh.bronze("crm_sales_details"), "sls_cust_id",
                                      wh.bronze("crm_cust_info"), "cst_id")


def silver_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eighteen declared silver checks, run on the stored silver tables."""
    return quality_reports.silver_quality_report(_wh(spark, source_dir).stored_silver)


def gold_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The declared gold checks plus fact, NULL-key and duplicate-key checks."""
    wh = _wh(spark, source_dir)
    return quality_reports.gold_quality_report({"dim_customers": wh.dim_customers,
                                                "dim_products": wh.dim_products,
                                                "fact_sales": wh.fact_sales})


def orphan_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed sales lines without a customer or product in the dimensions."""
    wh = _wh(spark, source_dir)
    return quality_reports.orphan_sales(wh.silver("crm_sales_details"), wh.dim_customers,
                                        wh.dim_products)


def duplicate_keys_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural keys held by several dimension rows."""
    wh = _wh(spark, source_dir)
    return quality_reports.duplicate_keys_report(wh.dim_customers, wh.dim_products)


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of every column of the six raw extracts."""
    wh = _wh(spark, source_dir)
    return quality_reports.column_profile({t: wh.bronze(t) for t in BRONZE_SCHEMAS})


# Layer refreshes and stored tables ---------------------------------------------

def _bronze_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {t: read_bronze(spark, source_dir, t) for t in BRONZE_SCHEMAS}


def silver_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write all six silver tables under ``root`` (a fresh scratch folder by default)."""
    root = root or new_scratch_dir(spark, "warehouse")
    return refresh.silver_refresh(_bronze_tables(spark, source_dir), root, REPORT_TIME)


def gold_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write silver, then rebuild and write both dimensions and the fact from it."""
    root = root or new_scratch_dir(spark, "warehouse")
    stored = refresh.write_silver(_bronze_tables(spark, source_dir), root, REPORT_TIME)
    return refresh.gold_refresh(stored, root)


def gated_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write and check silver; build, write and check gold only if silver passes."""
    root = root or new_scratch_dir(spark, "warehouse")
    return refresh.gated_refresh(_bronze_tables(spark, source_dir), root, REPORT_TIME)


def replace_partitioned_table(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Store the fact partitioned by order month and read it back."""
    path = path or new_scratch_dir(spark, "fact_by_month")
    return refresh.replace_partitioned_fact(_wh(spark, source_dir).fact_sales, path)


# Landing-area loads ------------------------------------------------------------

def _landed(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/landed_lines.parquet")


def load_skip_errors(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Append accepted lines of every CSV sales drop to bronze sales and read them back."""
    target = target or new_scratch_dir(spark, "bronze_sales")
    return loads.load_skip_errors(_landed(spark, source_dir), target)


def validate_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines the sales load would reject; writes nothing."""
    return loads.validate_load(_landed(spark, source_dir))


def load_matching_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of sales files whose whole path matches ``.*.csv``."""
    return loads.load_matching_files(_landed(spark, source_dir), ".*.csv")


def load_named_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of the re-sent sales drops, named explicitly."""
    lines = _landed(spark, source_dir)
    return loads.load_named_files(lines, loads.resent_sales_files(lines))


def load_json_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """JSON-lines sales drops in their declared schema."""
    return loads.load_json_extract(_landed(spark, source_dir))


def load_rejects_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted and rejected line counts per CSV sales drop."""
    return loads.load_rejects_by_file(_landed(spark, source_dir))


def strict_load_by_file(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """All-or-nothing load of each CSV sales drop, with the outcome per file."""
    target = target or new_scratch_dir(spark, "bronze_sales_strict")
    return loads.strict_load_by_file(_landed(spark, source_dir), target)


# History and keys --------------------------------------------------------------

def customer_history_scd2(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Merge CRM customer records into a stored type 2 history and return it.

    A new history is started with the records dated before the reporting year's
    predecessor; the whole extract is then merged into it.
    """
    customers = _wh(spark, source_dir).bronze("crm_cust_info")
    if path is None:
        path = new_scratch_dir(spark, "customer_history")
        history.merge_history(spark, path, customers.where(F.col("cst_create_date") < f"{REPORT_DATE.year - 1}"))
    return history.merge_history(spark, path, customers)


# Approximate statistics and models ---------------------------------------------

def approx_distinct_customers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buying customers per month."""
    return approx_reports.approx_distinct_customers_monthly(_wh(spark, source_dir).fact_sales)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate order-value percentiles per year."""
    return approx_reports.approx_order_value_quantiles(_wh(spark, source_dir).fact_sales)


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with at least one per cent of sales lines."""
    return approx_reports.approx_top_products(_wh(spark, source_dir).fact_sales)


def churn_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn score per customer, learned from purchase history."""
    return models.churn_propensity(_wh(spark, source_dir).fact_sales)


def customer_segments_kmeans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer segments by recency, frequency and spend."""
    return models.customer_segments(customer_reports.rfm_base(_wh(spark, source_dir).fact_sales))


def revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six-month revenue forecast per product category."""
    return models.revenue_forecast(category_sales_trend(spark, source_dir), horizon=6)


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten products for each customer that they haven't bought, learned from sales before July 2025."""
    wh = _wh(spark, source_dir)
    return recommendations.recommend_products(wh.fact_sales, wh.dim_products, models.CHURN_CUTOFF)


def frequent_baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sets of three or more products that at least three orders contain."""
    wh = _wh(spark, source_dir)
    return baskets.frequent_baskets(wh.fact_sales, wh.dim_products)


# Dashboards and alerts ---------------------------------------------------------

def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sales totals for every choice of customer and product attributes."""
    return cube.sales_cube(_wh(spark, source_dir).sales_star)


def source_to_gold_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, what became of the raw sales lines and amounts on their way to the fact."""
    wh = _wh(spark, source_dir)
    return lineage.source_to_gold(wh.bronze("crm_sales_details"), wh.dim_customers, wh.dim_products, wh.fact_sales)


def reengagement_triggers(spark: SparkSession, source_dir: str, log: str | None = None) -> DataFrame:
    """Triggers for customers who were silent for 30 days, kept in a log that raises each once."""
    log = log or new_scratch_dir(spark, "triggers")
    return triggers.reengagement_triggers(_wh(spark, source_dir).fact_sales, log, REPORT_DATE.date())


def seasonal_revenue_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue per category against what the season explains, with alerts."""
    return signals.seasonal_revenue_alerts(_wh(spark, source_dir).sales_star, REPORT_DATE.date())


def price_elasticity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How strongly demand in each product line reacts to price."""
    return signals.price_elasticity(_wh(spark, source_dir).sales_star)


def rolling_sales_summaries(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Active customers and typical order value over 7 to 365 days, from stored daily summaries."""
    path = replace_table(summaries.daily_summaries(_wh(spark, source_dir).fact_sales), path or new_scratch_dir(spark, "daily"))
    return summaries.rolling_summaries(read_table(spark, path))


# Updates from landed files -----------------------------------------------------

def customer_drop_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load landed customer files into the stored customers and tell new and changed ones apart."""
    root = root or new_scratch_dir(spark, "customers")
    store = Batches(spark, root)
    if store.first is None:
        store.begin()
        incremental.start_customers(store, read_bronze(spark, source_dir, "crm_cust_info"), REPORT_TIME)
        store.commit()
    return incremental.load_customer_drops(spark, root, _landed(spark, source_dir), REPORT_TIME)


def incremental_gold_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Apply landed files to a stored warehouse, built first if there is none, and return its fact."""
    root = root or new_scratch_dir(spark, "warehouse")
    if Batches(spark, root).first is None:
        incremental.create_warehouse(spark, root, _bronze_tables(spark, source_dir), REPORT_TIME)
    incremental.apply_landed_files(spark, root, _landed(spark, source_dir), REPORT_TIME)
    return incremental.fact_with_natural_ids(spark, root)
