"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb

from salesmart import jobs

SOURCE_TABLES = ("crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_info",
                 "erp_loc", "erp_category", "landed_lines")


SILVER_TABLES = {"silver_customers": "crm_cust_info", "silver_products": "crm_prd_info", "silver_sales": "crm_sales_details",
                 "silver_demographics": "erp_cust_info", "silver_locations": "erp_loc", "silver_categories": "erp_category"}
_stored_silver: dict[str, str] = {}


def stored_silver(spark, folder: str) -> str:
    """Folder of the silver tables built from ``folder``, written on first use."""
    if folder not in _stored_silver:
        _stored_silver[folder] = tempfile.mkdtemp(prefix="salesmart-silver-")
        for name in SILVER_TABLES:
            getattr(jobs, name)(spark, folder).write.mode("overwrite").parquet(f"{_stored_silver[folder]}/{name}")
    return _stored_silver[folder]


def duckdb_rows(sql: str, folder: str, silver: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    for t in SILVER_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{silver}/{t}/*.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(spark_df, sql: str, folder: str) -> None:
    cols, expected = duckdb_rows(sql, folder, stored_silver(spark_df.sparkSession, folder))
    got = [tuple(r) for r in spark_df.collect()]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    a, b = normalized(got), normalized(expected)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)
