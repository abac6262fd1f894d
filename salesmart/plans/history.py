"""Customer history (type 2 versions) and a stable surrogate-key map.

Both are merged into stored tables that only ever append.  A merge adds the versions
that it opens or closes.  In the key map, existing customers keep their keys and new ones
continue the numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions import decode, parse_iso_date, trim_spaces
from salesmart.operators.windows import dense_keys, neighbour_value
from salesmart.plans.silver import CRM_GENDER, MARITAL_STATUS
from salesmart.session import ensure_checkpoint_dir
from salesmart.sources.batches import Batches
from salesmart.sources.sinks import read_table

ATTRIBUTES = ["cst_key", "first_name", "last_name", "marital_status", "gender"]
RECORD_COLUMNS = ["cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date"]
HISTORY_COLUMNS = ["cst_id", "valid_from", "valid_to", "is_current", *ATTRIBUTES]


def dated_records(raw: DataFrame) -> DataFrame:
    """One cleansed record per (cst_id, date): rows with an id and a valid date,
    ties broken as in the silver customer model."""
    dated = raw.withColumn("valid_from", parse_iso_date("cst_create_date")) \
               .where(F.col("cst_id").isNotNull() & F.col("valid_from").isNotNull())
    order = [F.col(c).asc_nulls_last() for c in
             ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")]
    w = Window.partitionBy("cst_id", "valid_from").orderBy(*order)
    first = dated.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return first.select("cst_id", "valid_from", "cst_key",
                        trim_spaces("cst_firstname").alias("first_name"),
                        trim_spaces("cst_lastname").alias("last_name"),
                        decode("cst_marital_status", MARITAL_STATUS).alias("marital_status"),
                        decode("cst_gndr", CRM_GENDER).alias("gender"))


def versions(records: DataFrame) -> DataFrame:
    """Collapse consecutive equal records of each customer into versions with validity.

    Previous and next records come from ``neighbour_value``, so a customer
    with a very long history is spread over many tasks.
    """
    order = [F.col("valid_from").asc()]
    with_prev = neighbour_value(records, ["cst_id"], order, F.struct("valid_from", *ATTRIBUTES),
                                "_prev", step=-1)
    same = F.col("_prev").isNotNull()
    for a in ATTRIBUTES:
        same = same & F.col(a).eqNullSafe(F.col(f"_prev.{a}"))
    changes = with_prev.where(~F.coalesce(same, F.lit(False))).drop("_prev")
    with_next = neighbour_value(changes, ["cst_id"], order, F.col("valid_from"), "_next", step=1)
    valid_to = F.date_sub(F.col("_next"), 1)
    return with_next.select("cst_id", "valid_from", valid_to.alias("valid_to"),
                            valid_to.isNull().alias("is_current"), *ATTRIBUTES)


def merge_history(spark: SparkSession, path: str, raw: DataFrame) -> DataFrame:
    """Merge customer records into the stored history at ``path``.

    Customers with records that are not stored yet have their versions derived anew from
    all their records, so late records and ties give the same history as a full build.
    Only versions that are new, closed or no longer hold are appended, and reading takes
    the latest of each.  No stored file is rewritten, and a repeated merge writes nothing.
    """
    ensure_checkpoint_dir(spark)
    store, version = Batches(spark, path), ["cst_id", "valid_from"]
    dated = F.col("cst_id").isNotNull() & parse_iso_date("cst_create_date").isNotNull()
    incoming, known = raw.where(dated).select(*RECORD_COLUMNS).distinct(), store.read("records")
    if known is not None:
        incoming = incoming.alias("n").join(known.alias("s"), _equal("n", "s", RECORD_COLUMNS), "left_anti").checkpoint()
    if known is None or not incoming.isEmpty():
        before = None if known is None else store.current("versions", version).where("not removed")
        store.begin()
        customers = store.append("records", incoming).select("cst_id").distinct()
        found = versions(dated_records(store.read("records").join(customers, "cst_id", "left_semi")))
        changes = found.withColumn("removed", F.lit(False))
        if before is not None:
            before = before.join(customers, "cst_id", "left_semi").drop("batch")
            gone = before.join(found.select(version), version, "left_anti").withColumn("removed", F.lit(True))
            changes = changes.alias("n").join(before.alias("s"), _equal("n", "s", HISTORY_COLUMNS), "left_anti").unionByName(gone)
        store.append("versions", changes)
        store.commit()
    return store.current("versions", version).where("not removed").select(*HISTORY_COLUMNS)


def _equal(left: str, right: str, columns: list[str]) -> Column:
    same = F.lit(True)
    for column in columns:
        same = same & F.col(f"{left}.{column}").eqNullSafe(F.col(f"{right}.{column}"))
    return same


def create_key_map(ids: DataFrame, path: str) -> DataFrame:
    """Store a key map numbering the distinct ids 1..N in text order, NULL last."""
    distinct = ids.select(F.col(ids.columns[0]).alias("customer_id")).distinct()
    keyed = dense_keys(distinct, [F.col("customer_id").asc_nulls_last()], "customer_key")
    keyed.select("customer_id", "customer_key").write.mode("overwrite").parquet(path)
    return read_table(ids.sparkSession, path)


def merge_key_map(spark: SparkSession, path: str, current_ids: DataFrame) -> DataFrame:
    """Give ids missing from the stored map the next keys, appending only the new rows.

    Returns one row per current id: (customer_id, customer_key, is_new).
    """
    stored = read_table(spark, path)
    highest = stored.agg(F.coalesce(F.max("customer_key"), F.lit(0))).first()[0]
    ids = current_ids.select(F.col(current_ids.columns[0]).alias("customer_id")).distinct()
    new = ids.join(stored, ids["customer_id"].eqNullSafe(stored["customer_id"]), "left_anti")
    numbered = dense_keys(new, [F.col("customer_id").asc_nulls_last()], "_n")
    numbered.select("customer_id", (F.col("_n") + F.lit(highest)).alias("customer_key")) \
            .write.mode("append").parquet(path)
    merged = read_table(spark, path)
    out = ids.join(merged, ids["customer_id"].eqNullSafe(merged["customer_id"]), "left") \
             .select(ids["customer_id"], merged["customer_key"])
    return out.withColumn("is_new", F.col("customer_key") > F.lit(highest))


CUSTOMER_HISTORY_SQL = """
WITH r AS (SELECT *, CASE WHEN regexp_full_match(cst_create_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                          THEN try_strptime(cst_create_date, '%Y-%m-%d')::DATE END AS d FROM crm_cust_info),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cst_id, d ORDER BY cst_key ASC NULLS LAST,
          cst_firstname ASC NULLS LAST, cst_lastname ASC NULLS LAST, cst_marital_status ASC NULLS LAST,
          cst_gndr ASC NULLS LAST) AS rn FROM r WHERE cst_id IS NOT NULL AND d IS NOT NULL) WHERE rn = 1),
c AS (SELECT cst_id, d AS valid_from, cst_key, trim(cst_firstname, ' ') AS first_name, trim(cst_lastname, ' ') AS last_name,
             CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'N/A' END AS marital_status,
             CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'N/A' END AS gender FROM f),
x AS (SELECT *, lag(valid_from) OVER w IS NOT NULL
                AND cst_key IS NOT DISTINCT FROM lag(cst_key) OVER w
                AND first_name IS NOT DISTINCT FROM lag(first_name) OVER w
                AND last_name IS NOT DISTINCT FROM lag(last_name) OVER w
                AND marital_status IS NOT DISTINCT FROM lag(marital_status) OVER w
                AND gender IS NOT DISTINCT FROM lag(gender) OVER w AS same
      FROM c WINDOW w AS (PARTITION BY cst_id ORDER BY valid_from)),
v AS (SELECT * FROM x WHERE NOT same)
SELECT cst_id, valid_from, CAST(lead(valid_from) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to,
       lead(valid_from) OVER w IS NULL AS is_current, cst_key, first_name, last_name, marital_status, gender
FROM v WINDOW w AS (PARTITION BY cst_id ORDER BY valid_from)
"""
