"""Batch loads of landed sales drops into bronze.

The landing area is given as its lines (file_path, line_number, line,
landed_at), read from files with ``read_landing`` or kept as a table.  Every
load is set-based: lines are typed and filtered in one pass and per-file
decisions are aggregates joined back, so no file is handled in a driver loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.schemas import CRM_SALES_DETAILS, SALES_JSON
from salesmart.sources import landing
from salesmart.sources.sinks import append_table, read_table

SALES_PREFIX = "landing/crm/sales/"
SALES_JSON_PREFIX = "landing/crm/sales_json/"


def sales_csv_lines(lines: DataFrame) -> DataFrame:
    """Lines of the CSV sales drops: under the sales prefix and ending in .csv."""
    return landing.select_files(lines, SALES_PREFIX, ".csv")


def sales_json_lines(lines: DataFrame) -> DataFrame:
    """Lines of the JSON-lines sales drops."""
    return landing.select_files(lines, SALES_JSON_PREFIX, ".json")


def load_skip_errors(lines: DataFrame, target: str | None = None) -> DataFrame:
    """Accepted sales lines of every CSV drop; appended to ``target`` when given."""
    accepted = landing.parse_csv_lines(sales_csv_lines(lines), CRM_SALES_DETAILS)
    if target is None:
        return accepted
    append_table(accepted, target)
    return read_table(lines.sparkSession, target)


def validate_load(lines: DataFrame) -> DataFrame:
    """Dry run: the CSV sales lines a load would reject."""
    return landing.rejected_csv_lines(sales_csv_lines(lines), CRM_SALES_DETAILS)


def load_matching_files(lines: DataFrame, pattern: str = ".*.csv") -> DataFrame:
    """Accepted lines of files under the sales prefix whose whole path matches ``pattern``."""
    chosen = landing.select_files(lines, SALES_PREFIX, pattern=pattern)
    return landing.parse_csv_lines(chosen, CRM_SALES_DETAILS)


def load_named_files(lines: DataFrame, names: DataFrame | list[str]) -> DataFrame:
    """Accepted lines of exactly the named files."""
    return landing.parse_csv_lines(landing.named_files(lines, names), CRM_SALES_DETAILS)


def resent_sales_files(lines: DataFrame) -> DataFrame:
    """Names of re-sent sales drops (``_resend.csv``) as a one-column DataFrame."""
    return landing.select_files(lines, SALES_PREFIX, "_resend.csv").select("file_path").distinct()


def load_json_extract(lines: DataFrame) -> DataFrame:
    """Complete JSON objects of the JSON-lines sales drops."""
    return landing.parse_json_lines(sales_json_lines(lines), SALES_JSON)


def load_rejects_by_file(lines: DataFrame) -> DataFrame:
    """Data, accepted and rejected line counts of every CSV sales drop."""
    csv = sales_csv_lines(lines)
    counts = landing.per_file_counts(csv, CRM_SALES_DETAILS)
    files = csv.select("file_path").distinct()
    out = files.join(counts, "file_path", "left")
    zero = F.lit(0).cast("long")
    return out.select("file_path", F.coalesce("data_lines", zero).alias("data_lines"),
                      F.coalesce("accepted_lines", zero).alias("accepted_lines"),
                      F.coalesce("rejected_lines", zero).alias("rejected_lines"))


def strict_load_by_file(lines: DataFrame, target: str | None = None) -> DataFrame:
    """Load each CSV drop all-or-nothing: a file with any malformed data line loads no rows.

    Returns one row per file with its outcome; the lines of loaded files are
    appended to ``target`` when given.
    """
    per_file = load_rejects_by_file(lines)
    loaded = per_file.where(F.col("rejected_lines") == 0).select("file_path")
    if target is not None:
        good = landing.named_files(sales_csv_lines(lines), loaded)
        append_table(landing.parse_csv_lines(good, CRM_SALES_DETAILS), target)
    ok = F.col("rejected_lines") == 0
    return per_file.select("file_path", F.when(ok, "loaded").otherwise("failed").alias("outcome"),
                           F.when(ok, F.col("data_lines")).otherwise(0).cast("long").alias("rows_loaded"))


# DuckDB statements of the same loads over the landed_lines table.
_SPLIT = "string_split(line, ',')"


def _csv_accept_sql() -> str:
    nums = [4, 5, 6, 7, 8, 9]
    checks = " AND ".join(
        f"(f[{i}] IN ('', '\\N') OR (regexp_full_match(f[{i}], '-?[0-9]+') AND TRY_CAST(f[{i}] AS BIGINT) IS NOT NULL))"
        for i in nums)
    return f"len(f) = 9 AND {checks}"


def _csv_fields_sql() -> str:
    names = [f.name for f in CRM_SALES_DETAILS.fields]
    out = []
    for i, n in enumerate(names, start=1):
        v = f"CASE WHEN f[{i}] IN ('', '\\N') THEN NULL ELSE f[{i}] END"
        out.append(f"{v} AS {n}" if i <= 3 else f"CAST({v} AS BIGINT) AS {n}")
    return ", ".join(out)


CSV_LINES_SQL = (f"SELECT *, {_SPLIT} AS f FROM landed_lines WHERE file_path LIKE 'landing/crm/sales/%' "
                 "AND file_path LIKE '%.csv' AND line_number > 1")

LOAD_SKIP_ERRORS_SQL = (f"SELECT {_csv_fields_sql()}, file_path AS source_file, line_number "
                        f"FROM ({CSV_LINES_SQL}) WHERE {_csv_accept_sql()}")

VALIDATE_LOAD_SQL = (f"SELECT file_path, line_number, line FROM ({CSV_LINES_SQL}) "
                     f"WHERE NOT ({_csv_accept_sql()})")

LOAD_REJECTS_BY_FILE_SQL = f"""
SELECT d.file_path, count(l.line_number) AS data_lines,
       count(l.line_number) FILTER (WHERE {_csv_accept_sql()}) AS accepted_lines,
       count(l.line_number) FILTER (WHERE NOT ({_csv_accept_sql()})) AS rejected_lines
FROM (SELECT DISTINCT file_path FROM landed_lines WHERE file_path LIKE 'landing/crm/sales/%' AND file_path LIKE '%.csv') d
LEFT JOIN (SELECT *, {_SPLIT} AS f FROM landed_lines WHERE line_number > 1) l ON d.file_path = l.file_path
GROUP BY d.file_path
"""

STRICT_LOAD_BY_FILE_SQL = f"""
SELECT file_path, CASE WHEN rejected_lines = 0 THEN 'loaded' ELSE 'failed' END AS outcome,
       CASE WHEN rejected_lines = 0 THEN data_lines ELSE 0 END AS rows_loaded
FROM ({LOAD_REJECTS_BY_FILE_SQL})
"""

LOAD_MATCHING_FILES_SQL = (f"SELECT {_csv_fields_sql()}, file_path AS source_file, line_number FROM "
                           f"(SELECT *, {_SPLIT} AS f FROM landed_lines WHERE file_path LIKE 'landing/crm/sales/%' "
                           f"AND regexp_full_match(file_path, '.*.csv') AND line_number > 1) WHERE {_csv_accept_sql()}")

LOAD_NAMED_FILES_SQL = (f"SELECT {_csv_fields_sql()}, file_path AS source_file, line_number FROM "
                        f"(SELECT *, {_SPLIT} AS f FROM landed_lines WHERE file_path LIKE 'landing/crm/sales/%' "
                        f"AND file_path LIKE '%\\_resend.csv' ESCAPE '\\' AND line_number > 1) WHERE {_csv_accept_sql()}")
