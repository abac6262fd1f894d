"""Declarative data-quality checks.

A check returns its violations and passes when there are none.  ``quality_report``
runs many checks and reports one row per check with its failing row count and
status.  All row-level rules on one table share a single aggregate; only
relationship and uniqueness rules need their own shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["table_name", "column_name", "rule", "failing_rows", "status"]


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """One row per distinct non-NULL value outside ``values`` (exact, case sensitive),
    with the number of rows carrying it."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
              .groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("row_count")))


def check_positive(df: DataFrame, col: str) -> DataFrame:
    """Rows with a non-NULL value of ``col`` that is zero or negative."""
    return df.where(F.col(col) <= 0)


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` equals no ``field_name`` of the parent."""
    parents = parent.select(F.col(field_name).alias("_parent")).where(F.col("_parent").isNotNull()).distinct()
    return child.where(F.col(col).isNotNull()).join(parents, F.col(col) == F.col("_parent"), "left_anti")


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Values (NULL counted as one value) that occur in more than one row, with their counts."""
    return (df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") > 1))


@dataclass(frozen=True)
class Check:
    """One declared rule on a table column; ``warn`` downgrades a failure to a warning."""

    table: str
    column: str
    rule: str  # not_null | accepted_values | positive | relationships | unique
    values: tuple[str, ...] = ()
    parent: tuple[str, str] | None = None  # (table, column) for relationships
    warn: bool = False
    name: str = field(default="")

    @property
    def rule_name(self) -> str:
        return self.name or self.rule


def _row_rule(check: Check) -> Column:
    c = F.col(check.column)
    if check.rule == "not_null":
        return c.isNull()
    if check.rule == "accepted_values":
        return c.isNotNull() & ~c.isin(list(check.values))
    if check.rule == "positive":
        return c <= 0
    raise ValueError(check.rule)


def _status(failing: Column, warn: bool) -> Column:
    return F.when(failing == 0, F.lit("pass")).otherwise(F.lit("warn" if warn else "fail"))


def _report_row(check: Check, failing: Column) -> list[Column]:
    return [F.lit(check.table).alias("table_name"), F.lit(check.column).alias("column_name"),
            F.lit(check.rule_name).alias("rule"), failing.cast("long").alias("failing_rows"),
            _status(failing, check.warn).alias("status")]


def quality_report(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Run ``checks`` over ``tables`` and return one report row per check, in order."""
    parts: list[DataFrame] = []
    row_checks: dict[str, list[tuple[int, Check]]] = {}
    for i, check in enumerate(checks):
        if check.rule in ("not_null", "accepted_values", "positive"):
            row_checks.setdefault(check.table, []).append((i, check))
    for table, items in row_checks.items():
        aggs = [F.count_if(_row_rule(c)).alias(f"_c{i}") for i, c in items]
        counts = tables[table].agg(*aggs)
        rows = [F.struct(F.lit(i).alias("_order"), *_report_row(c, F.col(f"_c{i}")))
                for i, c in items]
        parts.append(counts.select(F.inline(F.array(*rows))))
    for i, check in enumerate(checks):
        if check.rule == "relationships":
            ptable, pcol = check.parent
            bad = check_relationship(tables[check.table].select(check.column), check.column,
                                     tables[ptable], pcol)
            parts.append(bad.agg(F.count(F.lit(1)).alias("_n"))
                            .select(F.lit(i).alias("_order"), *_report_row(check, F.col("_n"))))
        elif check.rule == "unique":
            dup = check_unique(tables[check.table].select(check.column), check.column)
            parts.append(dup.agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("_n"))
                            .select(F.lit(i).alias("_order"), *_report_row(check, F.col("_n"))))
    report = reduce(DataFrame.unionByName, parts)
    return report.orderBy("_order").drop("_order")
