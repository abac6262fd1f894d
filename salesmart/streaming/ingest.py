"""Continuous ingestion of landed sales drops.

The landing area is watched with Spark's file source: each new file is read
whole (drops are small files), split into numbered lines and parsed with the
same rules as the batch loads.  Progress lives in a checkpoint folder, so a
stopped job restarts where it left off:

* ``incremental_file_load`` appends accepted CSV lines through the file sink,
  whose commit log makes every file count exactly once.
* ``forced_reload`` rebuilds the target and its state in a new generation
  folder and then switches the current-generation pointer, so readers never
  see a half-built reload and no earlier folder is deleted.
* ``streaming_sales_ingest`` merges CSV and JSON drops into one de-duplicated
  table; each micro-batch keeps a record's earliest arrival and anti-joins
  the stored records, which also makes a replayed batch harmless.
* ``streaming_daily_revenue`` and ``streaming_reject_monitor`` keep running
  aggregates in the state store and publish the full result after each batch.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions import imputed_price, parse_compact_date, repaired_amount
from salesmart.schemas import CRM_SALES_DETAILS, SALES_JSON
from salesmart.sources import landing
from salesmart.session import ensure_checkpoint_dir
from salesmart.sources.sinks import read_existing, read_table

SALES_CSV_DIR = "landing/crm/sales"
SALES_JSON_DIR = "landing/crm/sales_json"
# The file source skips files much older than the newest one; this age is beyond any timestamp.
NO_AGE_LIMIT = "100000000d"
RECORD_FIELDS = [f.name for f in CRM_SALES_DETAILS.fields]
ARRIVAL = ["landed_at", "source_file", "line_number"]
SALES_ROWS = T.StructType(CRM_SALES_DETAILS.fields + [
    T.StructField("source_file", T.StringType()), T.StructField("line_number", T.LongType())])


def watch_files(spark: SparkSession, root: str, subdir: str, name_glob: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of whole files under ``root/subdir`` matching ``name_glob``:
    (value, _uri, landed_at), oldest modification time first."""
    reader = (spark.readStream.format("text").option("wholetext", True)
                   .option("recursiveFileLookup", True).option("pathGlobFilter", name_glob)
                   .option("maxFileAge", NO_AGE_LIMIT))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(f"{root.rstrip('/')}/{_as_glob(subdir)}").select(
        "value", F.col("_metadata.file_path").alias("_uri"),
        F.col("_metadata.file_modification_time").alias("landed_at"))


def _as_glob(subdir: str) -> str:
    """The folder as a glob matching only itself, so watching may start before it exists."""
    head, _, last = subdir.rstrip("/").rpartition("/")
    last = f"[{last[0]}]{last[1:]}"
    return f"{head}/{last}" if head else last


def _csv_rows(spark: SparkSession, root: str, max_files: int | None) -> DataFrame:
    """Accepted CSV sales lines of newly landed files."""
    lines = landing.file_lines(watch_files(spark, root, SALES_CSV_DIR, "*.csv", max_files), root)
    return landing.parse_csv_lines(lines, CRM_SALES_DETAILS)


def _run(query_writer, checkpoint: str) -> None:
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def incremental_file_load(spark: SparkSession, root: str, target: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Append accepted lines of CSV drops not loaded before; return the whole target."""
    rows = _csv_rows(spark, root, max_files_per_trigger)
    _run(rows.writeStream.format("parquet").option("path", target), checkpoint)
    return read_table(spark, target, SALES_ROWS)


def _current_generation(spark: SparkSession, load_root: str) -> str | None:
    pointer = f"{load_root.rstrip('/')}/_current"
    try:
        row = spark.read.json(pointer).orderBy(F.col("switched_at").desc()).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return None if row is None else row["generation"]


def _switch_generation(spark: SparkSession, load_root: str, generation: str) -> None:
    pointer = f"{load_root.rstrip('/')}/_current"
    spark.createDataFrame([(generation,)], "generation string") \
         .select("generation", F.current_timestamp().alias("switched_at")) \
         .write.mode("append").json(pointer)


def managed_file_load(spark: SparkSession, root: str, load_root: str, force: bool = False,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Incremental load whose target and state live in a generation under ``load_root``.

    ``force`` starts a new generation, loads every file into it, and only
    then makes it current; earlier generations are left for housekeeping.
    """
    generation = None if force else _current_generation(spark, load_root)
    fresh = generation is None
    if fresh:
        generation = uuid.uuid4().hex[:12]
    base = f"{load_root.rstrip('/')}/generation={generation}"
    out = incremental_file_load(spark, root, f"{base}/table", f"{base}/checkpoint",
                                max_files_per_trigger)
    if fresh:
        _switch_generation(spark, load_root, generation)
    return out


def forced_reload(spark: SparkSession, root: str, load_root: str) -> DataFrame:
    """Reload every CSV drop from scratch, replacing the target and its load state."""
    return managed_file_load(spark, root, load_root, force=True)


def current_table(spark: SparkSession, load_root: str) -> DataFrame:
    """The table of the current generation of a managed load."""
    generation = _current_generation(spark, load_root)
    return read_table(spark, f"{load_root.rstrip('/')}/generation={generation}/table", SALES_ROWS)


def _json_rows(spark: SparkSession, root: str, max_files: int | None) -> DataFrame:
    lines = landing.file_lines(watch_files(spark, root, SALES_JSON_DIR, "*.json", max_files), root)
    parsed = lines.select("*", landing.json_parsed(F.col("line"), SALES_JSON).alias("_rec"))
    ok = landing.json_line_ok(F.col("line"), SALES_JSON)
    fields = [F.col(f"_rec.{f.name}").alias(f.name) if f.name in SALES_JSON.names
              else F.lit(None).cast(f.dataType).alias(f.name) for f in CRM_SALES_DETAILS.fields]
    return parsed.where(ok).select(*fields, F.col("file_path").alias("source_file"), "line_number",
                                   "landed_at")


def _arrival_rows(spark: SparkSession, root: str, max_files: int | None) -> DataFrame:
    csv_lines = landing.file_lines(watch_files(spark, root, SALES_CSV_DIR, "*.csv", max_files), root)
    return _csv_with_arrival(csv_lines).unionByName(_json_rows(spark, root, max_files))


def _csv_with_arrival(lines: DataFrame) -> DataFrame:
    accepted = landing.data_lines(lines).where(landing.line_accepted(F.col("line"), CRM_SALES_DETAILS))
    return accepted.select(*landing.typed_fields(F.col("line"), CRM_SALES_DETAILS),
                           F.col("file_path").alias("source_file"), "line_number", "landed_at")


def _merge_new_records(target: str):
    """foreachBatch body: keep each record's earliest arrival, drop records
    already stored, append the rest.  If a stored record turns up in a file that had
    landed before, that arrival goes to a table beside the records.

    The record table is partitioned by the month of the order date, null for an
    impossible date.  Equal records share it, so only the months present in the
    batch are read back for the anti-join.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrival = F.struct(*ARRIVAL)
        firsts = (batch.groupBy(*RECORD_FIELDS)
                       .agg(F.min(arrival).alias("_first"))
                       .select(*RECORD_FIELDS, F.col("_first.source_file").alias("source_file"),
                               F.col("_first.landed_at").alias("landed_at"),
                               F.col("_first.line_number").alias("line_number"))
                       .withColumn("_h", F.xxhash64(*RECORD_FIELDS))
                       .withColumn("order_month", F.date_format(parse_compact_date("sls_order_dt"), "yyyyMM").cast("int"))
                       .checkpoint(eager=True))
        months = [r[0] for r in firsts.select("order_month").distinct().collect()]
        stored = read_existing(spark, target)
        if stored is not None and months:
            wanted = F.col("order_month").isin([m for m in months if m is not None])
            if None in months:
                wanted = wanted | F.col("order_month").isNull()
            s = stored.where(wanted).alias("s")
            cond = (F.col("n._h") == F.col("s._h")) & F.col("n.order_month").eqNullSafe(F.col("s.order_month"))
            for c in RECORD_FIELDS:
                cond = cond & F.col(f"n.{c}").eqNullSafe(F.col(f"s.{c}"))
            n, when = firsts.alias("n"), [F.struct(*[F.col(f"{side}.{c}") for c in ARRIVAL]) for side in "ns"]
            n.join(s, cond & (when[0] < when[1]), "left_semi").write.mode("append").parquet(_earlier(target))
            firsts = n.join(s, cond, "left_anti")
        firsts.write.mode("append").partitionBy("order_month").parquet(target)
    return merge


def streaming_sales_ingest(spark: SparkSession, root: str, target: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest CSV and JSON drops into a de-duplicated record table; return it cleansed."""
    rows = _arrival_rows(spark, root, max_files_per_trigger)
    ensure_checkpoint_dir(spark)
    _run(rows.writeStream.foreachBatch(_merge_new_records(target)), checkpoint)
    return cleansed_records(ingested_records(spark, target))


def _earlier(target: str) -> str:
    return f"{target.rstrip('/')}-earlier-arrivals"


def ingested_records(spark: SparkSession, target: str) -> DataFrame:
    """The stored records, each with the file in which it landed first, however late that was found."""
    stored, earlier = read_existing(spark, target), read_existing(spark, _earlier(target))
    if stored is None:
        return spark.createDataFrame([], SALES_ROWS)
    if earlier is None:
        return stored
    arrivals = stored.unionByName(earlier).groupBy(*RECORD_FIELDS).agg(F.min(F.struct(*ARRIVAL)).alias("_first"))
    return arrivals.select(*RECORD_FIELDS, "_first.*")


def cleansed_records(records: DataFrame) -> DataFrame:
    """Stored raw records with the silver sales rules applied."""
    return records.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        parse_compact_date("sls_order_dt").alias("sls_order_dt"),
        repaired_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity", imputed_price("sls_price", "sls_sales", "sls_quantity").alias("sls_price"),
        "source_file")


def _publish(result: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)
    return write


def streaming_daily_revenue(spark: SparkSession, records: str, result: str,
                            checkpoint: str) -> DataFrame:
    """Running revenue and line count per order date over the ingested records."""
    schema = read_table(spark, records).schema
    stream = spark.readStream.schema(schema).option("maxFileAge", NO_AGE_LIMIT).parquet(records)
    daily = (cleansed_records(stream).where(F.col("sls_order_dt").isNotNull())
             .groupBy(F.col("sls_order_dt").alias("order_date"))
             .agg(F.sum("sls_sales").alias("revenue"), F.count(F.lit(1)).alias("lines")))
    _run(daily.writeStream.outputMode("complete").foreachBatch(_publish(result)), checkpoint)
    return read_table(spark, result)


def _file_summary(files: DataFrame, root: str, fmt: str) -> DataFrame:
    lines = landing.split_lines(F.col("value"))
    if fmt == "csv":
        data = F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))
        rejected = F.size(F.filter(data, lambda l: ~landing.line_accepted(l, CRM_SALES_DETAILS)))
    else:
        data = lines
        rejected = F.size(F.filter(data, lambda l: ~landing.json_line_ok(l, SALES_JSON)))
    return files.select(F.to_date(F.col("landed_at").cast("timestamp_ntz")).alias("landed_date"),
                        F.lit(fmt).alias("file_format"),
                        F.size(data).cast("long").alias("_data"), rejected.cast("long").alias("_rejected"))


def streaming_reject_monitor(spark: SparkSession, root: str, result: str, checkpoint: str) -> DataFrame:
    """Files, data lines and rejected lines per arrival day and format, kept up to date."""
    csv = _file_summary(watch_files(spark, root, SALES_CSV_DIR, "*.csv"), root, "csv")
    js = _file_summary(watch_files(spark, root, SALES_JSON_DIR, "*.json"), root, "json")
    summary = (csv.unionByName(js).groupBy("landed_date", "file_format")
                  .agg(F.count(F.lit(1)).alias("files"), F.sum("_data").alias("data_lines"),
                       F.sum("_rejected").alias("rejected_lines")))
    _run(summary.writeStream.outputMode("complete").foreachBatch(_publish(result)), checkpoint)
    return read_table(spark, result)
