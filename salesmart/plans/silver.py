"""Silver models: one cleansing plan per bronze table, each stamped with the load time.

Every model is a function ``bronze DataFrame -> silver DataFrame``.  Only the
customer and product models shuffle (newest row per id, validity periods);
the others are narrow projections.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import (category_id_of, decode, drop_prefix_unless_length,
                                 imputed_price, normalize_aliases, parse_compact_date,
                                 parse_iso_date, product_number_of, remove_char,
                                 repaired_amount, trim_spaces, zone_less)
from salesmart.operators.windows import latest_per_key, validity_periods

# Code tables of the source systems (code -> label); other codes become N/A.
MARITAL_STATUS = {"M": "Married", "S": "Single"}
CRM_GENDER = {"M": "Male", "F": "Female"}
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# Country aliases of the ERP location extract; other non-blank values keep their text.
COUNTRY_ALIASES = {"US": "United States", "USA": "United States", "DE": "Germany"}

EARLIEST_BIRTHDATE = dt.date(1924, 1, 1)


def _stamp(as_of: dt.datetime):
    return zone_less(as_of).alias("dwh_create_date")


def silver_customers(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Newest record per ``cst_id`` with trimmed names and decoded codes.

    An undated record ranks above every date; remaining ties go to the
    smallest raw (key, names, codes), so exact repeats collapse to one row.
    """
    created = parse_iso_date("cst_create_date")
    ranked = raw.withColumn("_created", created)
    order = [F.col("_created").desc_nulls_first()] + [
        F.col(c).asc_nulls_last() for c in
        ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")]
    newest = latest_per_key(ranked, ["cst_id"], order)
    return newest.select(
        "cst_id", "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        decode("cst_gndr", CRM_GENDER).alias("cst_gndr"),
        F.col("_created").alias("cst_create_date"),
        _stamp(as_of))


def silver_products(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """All product versions with split keys, default cost, decoded line and validity."""
    periods = validity_periods(raw, ["prd_key"], "prd_start_dt", [F.col("prd_id").asc()],
                               "prd_end_dt")
    return periods.select(
        "prd_id",
        category_id_of("prd_key").alias("cat_id"),
        product_number_of("prd_key").alias("sls_prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0).cast("long")).alias("prd_cost"),
        decode("prd_line", PRODUCT_LINE).alias("prd_line"),
        "prd_start_dt", "prd_end_dt",
        _stamp(as_of))


def silver_sales(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Parse compact dates and repair amount and price from the raw values; drops no rows."""
    return raw.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        parse_compact_date("sls_order_dt").alias("sls_order_dt"),
        parse_compact_date("sls_ship_dt").alias("sls_ship_dt"),
        parse_compact_date("sls_due_dt").alias("sls_due_dt"),
        repaired_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        imputed_price("sls_price", "sls_sales", "sls_quantity").alias("sls_price"),
        _stamp(as_of))


def silver_demographics(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Align ids with CRM numbers, null impossible birth dates, decode gender."""
    bdate = F.col("bdate")
    latest = zone_less(as_of)
    valid = (bdate >= F.lit(EARLIEST_BIRTHDATE)) & (bdate.cast("timestamp_ntz") <= latest)
    return raw.select(
        drop_prefix_unless_length("cid").alias("cid"),
        F.when(valid, bdate).alias("bdate"),
        decode("gen", ERP_GENDER).alias("gen"),
        _stamp(as_of))


def silver_locations(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Remove hyphens from ids and normalise country names."""
    return raw.select(
        remove_char("cid", "-").alias("cid"),
        normalize_aliases("cntry", COUNTRY_ALIASES).alias("cntry"),
        _stamp(as_of))


def silver_categories(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Pass the category table through and add the load time."""
    return raw.select("id", "cat", "subcat", "maintenance", _stamp(as_of))


SILVER_MODELS = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_cust_info": silver_demographics,
    "erp_loc": silver_locations,
    "erp_category": silver_categories,
}
