"""Declared schemas of the six source extracts and the load manifest.

Bronze tables are schema-on-write: files bind to these schemas by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D = T.StringType(), T.LongType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CRM_CUST_INFO = _schema(
    ("cst_id", S), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
    ("cst_marital_status", S), ("cst_gndr", S), ("cst_create_date", S))

CRM_PRD_INFO = _schema(
    ("prd_id", L), ("prd_key", S), ("prd_nm", S), ("prd_cost", L), ("prd_line", S),
    ("prd_start_dt", D))

CRM_SALES_DETAILS = _schema(
    ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", S), ("sls_order_dt", L),
    ("sls_ship_dt", L), ("sls_due_dt", L), ("sls_sales", L), ("sls_quantity", L),
    ("sls_price", L))

ERP_CUST_INFO = _schema(("cid", S), ("bdate", D), ("gen", S))

ERP_LOC = _schema(("cid", S), ("cntry", S))

ERP_CATEGORY = _schema(("id", S), ("cat", S), ("subcat", S), ("maintenance", S))

BRONZE_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": CRM_CUST_INFO,
    "crm_prd_info": CRM_PRD_INFO,
    "crm_sales_details": CRM_SALES_DETAILS,
    "erp_cust_info": ERP_CUST_INFO,
    "erp_loc": ERP_LOC,
    "erp_category": ERP_CATEGORY,
}

# Source file name of each bronze table, as the CRM and ERP systems export them.
SOURCE_FILES: dict[str, str] = {
    "crm_cust_info": "cust_info.csv",
    "crm_prd_info": "prd_info.csv",
    "crm_sales_details": "sales_details.csv",
    "erp_cust_info": "CUST_AZ12.csv",
    "erp_loc": "LOC_A101.csv",
    "erp_category": "PX_CAT_G1V2.csv",
}

# Sales lines as carried by JSON-lines drops: no ship date, due date or amount.
SALES_JSON = _schema(
    ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", S), ("sls_order_dt", L),
    ("sls_quantity", L), ("sls_price", L))

SALES_NUMBER_FIELDS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales",
                       "sls_quantity", "sls_price")
