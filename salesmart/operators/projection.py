"""DataFrame-level projection helpers: rename and order, trim, cast, fill,
bound, stamp and keep current rows.  Each is one narrow ``select`` or
``where``, so chains of them fuse into a single code-generated stage."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import parse_iso_date, trim_spaces, zone_less


def select_as(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Pick, order and rename columns: ``{source: target}`` in output order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def _replace(df: DataFrame, cols: Sequence[str], fn) -> DataFrame:
    chosen = set(cols)
    return df.select(*[fn(F.col(c)).alias(c) if c in chosen else F.col(c) for c in df.columns])


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip leading and trailing ASCII spaces from the given text columns."""
    return _replace(df, cols, trim_spaces)


def cast_dates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Read ``YYYY-MM-DD`` text as dates; anything else becomes NULL."""
    return _replace(df, cols, parse_iso_date)


def fill_defaults(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULLs of each column with its default, keeping the column's type."""
    types = dict(df.dtypes)
    return df.select(*[F.coalesce(F.col(c), F.lit(values[c]).cast(types[c])).alias(c) if c in values
                       else F.col(c) for c in df.columns])


def null_outside_range(df: DataFrame, col: str, low, high) -> DataFrame:
    """Set values outside [low, high] to NULL; both bounds are valid and the row stays."""
    c = F.col(col)
    return df.withColumn(col, F.when(c.between(F.lit(low), F.lit(high)), c))


def stamp_load_time(df: DataFrame, as_of: dt.datetime, name: str = "dwh_create_date") -> DataFrame:
    """Append the load time as a zone-less timestamp."""
    return df.withColumn(name, zone_less(as_of))


def current_rows(df: DataFrame, end_col: str) -> DataFrame:
    """Keep versions whose validity has no end."""
    return df.where(F.col(end_col).isNull())
