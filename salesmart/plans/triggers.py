"""Re-engagement triggers for customers who fall silent, each raised once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.sources.sinks import append_table, read_existing, read_table

SILENT_DAYS = 30
_KEY = ["customer_key", "last_purchase_date"]
_LOGGED = [*_KEY, "trigger_date", "purchase_number"]


def purchase_days(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Each customer's different purchase days up to ``as_of``, numbered, with the next one."""
    days = fact.where(F.col("customer_key").isNotNull() & (F.col("order_date") <= F.lit(as_of))).select(
        "customer_key", F.col("order_date").alias("last_purchase_date")).distinct()
    by_day = Window.partitionBy("customer_key").orderBy("last_purchase_date")
    return days.select("*", F.row_number().over(by_day).cast("long").alias("purchase_number"),
                       F.lead("last_purchase_date").over(by_day).alias("returned_on"))


def reengagement_triggers(fact: DataFrame, log: str, as_of: dt.date, silent_days: int = SILENT_DAYS) -> DataFrame:
    """Add the triggers that are due by ``as_of`` to the table ``log`` and return all it has.

    A trigger is due ``silent_days`` after a purchase day if no purchase followed up to
    that day.  A trigger in the log is not raised again, so a repeated run adds nothing.
    ``returned_on`` is the customer's next purchase day as the fact has it now.
    """
    days = purchase_days(fact, as_of)
    due = days.withColumn("trigger_date", F.date_add("last_purchase_date", silent_days)).where(
        (F.col("trigger_date") <= F.lit(as_of)) & F.coalesce(F.col("returned_on") > F.col("trigger_date"), F.lit(True)))
    raised = read_existing(fact.sparkSession, log)
    new = due if raised is None else due.join(raised.select(_KEY), _KEY, "left_anti")
    if raised is None or not new.isEmpty():
        append_table(new.select(_LOGGED), log)
    return read_table(fact.sparkSession, log).join(days.select(*_KEY, "returned_on"), _KEY, "left").select(*_LOGGED, "returned_on")
