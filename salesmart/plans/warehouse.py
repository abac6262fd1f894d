"""The warehouse of one source folder: bronze, silver and gold, built once per session.

Bronze tables are read from Parquet extracts (or given as DataFrames, for
example after a CSV load).  Silver models are lazy plans.  The dimensions and
the fact are written once as Parquet tables under a gold folder (by default a
fresh folder on the shared scratch root), so every report re-reads stored gold
with column pruning and filter pushdown instead of re-running the joins.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans import gold, silver
from salesmart.schemas import BRONZE_SCHEMAS
from salesmart.session import new_scratch_dir
from salesmart.sources.sinks import read_table, replace_table

# Reporting date of the warehouse: the day after the last sale in the extracts.
REPORT_DATE = dt.datetime(2026, 1, 1)


def read_bronze(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one extract in its declared column order and types."""
    schema = BRONZE_SCHEMAS[name]
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Warehouse:
    """Bronze, silver and gold DataFrames of one source, built lazily and at most once."""

    def __init__(self, spark: SparkSession, source_dir: str | None = None,
                 as_of: dt.datetime = REPORT_DATE,
                 bronze: Mapping[str, DataFrame] | None = None,
                 gold_root: str | None = None) -> None:
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of
        self._bronze = dict(bronze or {})
        self._gold_root = gold_root

    @cached_property
    def gold_root(self) -> str:
        return self._gold_root or new_scratch_dir(self.spark, "gold")

    def _stored(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.gold_root.rstrip('/')}/{name}"
        replace_table(df, path)
        return read_table(self.spark, path)

    def bronze(self, name: str) -> DataFrame:
        if name not in self._bronze:
            if self.source_dir is None:
                raise KeyError(f"no bronze table {name}")
            self._bronze[name] = read_bronze(self.spark, self.source_dir, name)
        return self._bronze[name]

    def silver(self, name: str) -> DataFrame:
        return silver.SILVER_MODELS[name](self.bronze(name), self.as_of)

    @cached_property
    def stored_silver(self) -> dict[str, DataFrame]:
        """The six silver tables written (as concurrent jobs) under the warehouse
        folder and read back."""
        tables = list(silver.SILVER_MODELS)
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            stored = pool.map(lambda t: self._stored(f"silver/{t}", self.silver(t)), tables)
            return dict(zip(tables, stored))

    @cached_property
    def dim_customers(self) -> DataFrame:
        return self._stored("dim_customers", gold.dim_customers(
            self.silver("crm_cust_info"), self.silver("erp_cust_info"), self.silver("erp_loc")))

    @cached_property
    def dim_products(self) -> DataFrame:
        return self._stored("dim_products", gold.dim_products(
            self.silver("crm_prd_info"), self.silver("erp_category")))

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self._stored("fact_sales", gold.fact_sales(
            self.silver("crm_sales_details"), self.dim_customers, self.dim_products))

    @cached_property
    def sales_star(self) -> DataFrame:
        return gold.sales_star(self.fact_sales, self.dim_customers, self.dim_products)


_BUILT: dict[tuple, tuple[tuple, Warehouse]] = {}


def _source_state(spark: SparkSession, source_dir: str) -> tuple:
    """Number, bytes and newest change of the extracts' files; their contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{source_dir}/*.parquet")
    return tuple(files.agg(F.count("path"), F.sum("length"), F.max("modificationTime")).first())


def warehouse(spark: SparkSession, source_dir: str, as_of: dt.datetime = REPORT_DATE) -> Warehouse:
    """The session's warehouse for ``source_dir`` and ``as_of``, built anew when the extracts change."""
    folder = source_dir.rstrip("/")
    key = (id(spark.sparkContext), spark.sparkContext.applicationId, folder, as_of)
    state = _source_state(spark, folder)
    if key not in _BUILT or _BUILT[key][0] != state:
        _BUILT[key] = state, Warehouse(spark, source_dir, as_of)
    return _BUILT[key][1]
