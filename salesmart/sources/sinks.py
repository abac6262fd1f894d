"""Table writers.  Tables are Parquet folders; a replace is an overwrite, which
is not atomic without a table format that versions its files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Create or replace the table at ``path`` with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_table(df: DataFrame, path: str) -> str:
    """Append ``df`` to the table at ``path``, creating it when absent."""
    df.write.mode("append").parquet(path)
    return path


def read_existing(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The stored table, or None if nothing was written there yet; other read errors are raised."""
    try:
        return read_table(spark, path, schema)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored table, optionally with a declared schema (partition columns included)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
