"""Per-key values for every row, without gathering a hot key's rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_per_key(rows: DataFrame, per_key: DataFrame, keys: list[str], spread: str) -> DataFrame:
    """``rows`` inner-joined with ``per_key``, which has one row per key.

    Rows of a key are dealt over salts by the column ``spread``.  Each salt that occurs
    gets its own copy of the key's values, so the join moves a hot key's rows to many
    tasks and copies its values at most once per salt.  Keys must not be null.
    """
    salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(F.col(spread)), F.lit(salts)).cast("int"))
    copies = salted.select(*keys, "_salt").distinct().join(per_key, keys)
    return salted.join(copies, [*keys, "_salt"]).drop("_salt")
