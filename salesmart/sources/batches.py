"""Parquet tables that grow by batches, each visible as a whole or not at all.

A batch writes its rows into folders of its own and ends with one row in a log.  Readers
take only the folders that the log names, so a run that fails half-way leaves nothing to
see, and files once written are never changed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources.sinks import read_existing


class Batches:
    """The tables under ``root``.  One batch may be open at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        log = read_existing(spark, f"{self.root}/log")
        rows = [] if log is None else log.orderBy("batch").collect()
        self.tables = {row.batch: set(row.tables) for row in rows}
        self.open: tuple[str, set[str]] | None = None

    @property
    def first(self) -> str | None:
        return next(iter(self.tables), None)

    def begin(self) -> str:
        """Start a batch; its name sorts after those of all earlier ones."""
        name = f"b{len(self.tables):08d}-{uuid.uuid4().hex[:8]}"
        self.open = (name, set())
        return name

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` into the open batch and return them as stored."""
        name, tables = self.open
        rows.write.parquet(self._path(table, name))
        tables.add(table)
        return self.spark.read.schema(rows.schema).parquet(self._path(table, name))

    def commit(self) -> None:
        """Make the open batch visible."""
        name, tables = self.open
        log = self.spark.createDataFrame([(name, sorted(tables))], "batch string, tables array<string>")
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        self.tables[name], self.open = tables, None

    def read(self, table: str) -> DataFrame | None:
        """All rows of ``table`` with their ``batch``, the open batch included; None if there are none yet."""
        every = [*self.tables.items(), *([self.open] if self.open else [])]
        paths = [self._path(table, name) for name, tables in every if table in tables]
        if not paths:
            return None
        return self.spark.read.option("basePath", f"{self.root}/{table}").parquet(*paths)

    def current(self, table: str, keys: str | Sequence[str], replaced: str | None = None) -> DataFrame:
        """Rows of ``table`` that no later batch replaces.

        A batch after the first replaces all earlier rows of the ``keys`` that it has in
        the table ``replaced``, by default ``table`` itself.  Null is a key like any other.
        """
        keys = [keys] if isinstance(keys, str) else list(keys)
        rows, later = self.read(table), self.read(replaced or table)
        if later is None or len(self.tables) + bool(self.open) < 2:
            return rows
        named = [F.col(key).alias(f"_key{i}") for i, key in enumerate(keys)]
        since = later.where(F.col("batch") > self.first).groupBy(*named).agg(F.max("batch").alias("_since"))
        same = reduce(and_, [F.col(key).eqNullSafe(F.col(f"_key{i}")) for i, key in enumerate(keys)])
        live = rows.join(since, same, "left").where(F.col("_since").isNull() | (F.col("batch") >= F.col("_since")))
        return live.select(*rows.columns)

    def _path(self, table: str, batch: str) -> str:
        return f"{self.root}/{table}/batch={batch}"
