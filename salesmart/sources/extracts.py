"""Loading source extracts: CSV bound by position to a declared schema, JSON,
file selection, dry runs and a manifest of six tables.

CSV defaults follow the source systems: one header line, comma separators,
no quoting convention (a double quote is an ordinary character), empty field
or ``\\N`` for NULL, and no trimming.  Pass options to override any of them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.session import ensure_checkpoint_dir
from salesmart.sources.sinks import replace_table

CORRUPT = "_corrupt_record"
CSV_DEFAULTS = {"header": "true", "sep": ",", "quote": "", "nullValue": "\\N",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _reader(spark: SparkSession, schema: T.StructType, mode: str, options: Mapping[str, str]):
    return (spark.read.schema(schema).options(**{**CSV_DEFAULTS, **options})
                 .option("mode", mode).option("columnNameOfCorruptRecord", CORRUPT))


def load_csv(spark: SparkSession, path: str | Sequence[str], schema: T.StructType,
             **options: str) -> DataFrame:
    """Strict load: fields bind by position and the first malformed row fails the read."""
    return _reader(spark, schema, "FAILFAST", options).csv(path)


def parse_csv(spark: SparkSession, path: str | Sequence[str], schema: T.StructType,
              **options: str) -> DataFrame:
    """Every row with its parse outcome, materialised.

    Spark decides whether a row is malformed only for the columns it parses,
    so the full parse is checkpointed once before it is split into good and
    bad rows; every later count and filter then sees the same outcome.
    """
    ensure_checkpoint_dir(spark)
    full = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    parsed = _reader(spark, full, "PERMISSIVE", options).csv(path)
    return parsed.select("*", F.col("_metadata.file_path").alias("_file")).checkpoint(eager=True)


def accepted_rows(parsed: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows that parsed, in the declared schema."""
    return parsed.where(F.col(CORRUPT).isNull()).select(*schema.names)


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Rows that did not parse: source file and raw text."""
    return parsed.where(F.col(CORRUPT).isNotNull()) \
                 .select(F.col("_file").alias("file_path"), F.col(CORRUPT).alias("line"))


def load_skip_errors(spark: SparkSession, path: str | Sequence[str], schema: T.StructType,
                     **options: str) -> DataFrame:
    """Keep rows that parse and skip malformed ones."""
    return accepted_rows(parse_csv(spark, path, schema, **options), schema)


def validate_load(spark: SparkSession, path: str | Sequence[str], schema: T.StructType,
                  **options: str) -> DataFrame:
    """Dry run: the rows a load would reject; nothing is written."""
    return rejected_rows(parse_csv(spark, path, schema, **options))


def load_files(spark: SparkSession, prefix: str, names: Sequence[str], schema: T.StructType,
               **options: str) -> DataFrame:
    """Load exactly the named files under ``prefix``, skipping malformed rows."""
    paths = [f"{prefix.rstrip('/')}/{n}" for n in names]
    if not paths:
        return spark.createDataFrame([], schema)
    return load_skip_errors(spark, paths, schema, **options)


def load_matching(spark: SparkSession, prefix: str, schema: T.StructType,
                  pattern: str | None = None, **options: str) -> DataFrame:
    """Load all files under ``prefix`` whose full path matches ``pattern``."""
    parsed = parse_csv(spark, prefix, schema, recursiveFileLookup="true", **options)
    if pattern is not None:
        parsed = parsed.where(F.col("_file").rlike(f"^(?:{pattern})$"))
    return accepted_rows(parsed, schema)


def load_json(spark: SparkSession, path: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """Load JSON lines into a declared schema, dropping lines that are not objects."""
    return spark.read.schema(schema).option("mode", "DROPMALFORMED").json(path)


def load_sources(spark: SparkSession, manifest: Mapping[str, str],
                 schemas: Mapping[str, T.StructType], target_root: str,
                 **options: str) -> DataFrame:
    """Load each (table -> file) entry of ``manifest`` into its schema, skipping
    malformed rows, replace the bronze tables under ``target_root`` and report
    (table_name, rows_loaded, rows_rejected).  Each file is read once and written once."""
    def load(table: str, path: str) -> tuple[str, int, int]:
        full = T.StructType(schemas[table].fields + [T.StructField(CORRUPT, T.StringType())])
        counts, parsed = Observation(), _reader(spark, full, "PERMISSIVE", options).csv(path)
        # Counting as rows pass by keeps the filter behind the full parse, which decides what is malformed.
        counted = parsed.observe(counts, F.count_if(F.col(CORRUPT).isNull()).alias("loaded"), F.count_if(F.col(CORRUPT).isNotNull()).alias("rejected"))
        replace_table(accepted_rows(counted, schemas[table]), f"{target_root.rstrip('/')}/{table}")
        return table, counts.get["loaded"], counts.get["rejected"]

    # The tables are independent, so their loads run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=max(1, len(manifest))) as pool:
        rows = list(pool.map(lambda item: load(*item), manifest.items()))
    return spark.createDataFrame(rows, "table_name string, rows_loaded long, rows_rejected long")
