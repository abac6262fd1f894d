"""Date parsing and calendar arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def zone_less(moment: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal of ``moment`` read as wall-clock time, whatever
    the session or process time zone."""
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def checked_date(year: Column, month: Column, day: Column) -> Column:
    """The date of (year, month, day), or NULL when that day does not exist."""
    zero = F.lit(0)
    return F.when(year >= 1, F.try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date"))


def parse_compact_date(c: str | Column) -> Column:
    """``YYYYMMDD`` number to date; 0, NULL, a text length other than 8 or an
    impossible day give NULL.

    Only positive eight-digit numbers can be dates (a negative number of eight
    characters has seven digits).  For a named column the parts are taken with
    integer division and checked against the calendar, which avoids formatting
    and re-parsing text; any other column expression is parsed as text.
    """
    if isinstance(c, str):
        name = f"`{c}`"
        year = F.expr(f"CAST({name} DIV 10000 AS INT)")
        month = F.expr(f"CAST(({name} DIV 100) % 100 AS INT)")
        day = F.expr(f"CAST({name} % 100 AS INT)")
        return F.when(F.col(c).between(10000000, 99999999), checked_date(year, month, day))
    text = c.cast("string")
    return F.when(c.isNull() | (c == 0) | (F.length(text) != 8), F.lit(None).cast("date")) \
        .otherwise(F.try_to_date(text, "yyyyMMdd"))


def parse_iso_date(c: str | Column) -> Column:
    """Strict ``YYYY-MM-DD`` text to date; anything else, blank or impossible gives NULL."""
    c = _col(c)
    parts = [F.substring(c, start, length).cast("int") for start, length in ((1, 4), (6, 2), (9, 2))]
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), checked_date(*parts))


def month_start(d: str | Column) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(d), "month")


def months_between_starts(start: str | Column, end: str | Column) -> Column:
    """Calendar-month boundaries crossed from ``start`` to ``end``:
    12 * year difference + month difference (Jan 31 to Feb 1 is 1)."""
    start, end = _col(start), _col(end)
    return (F.lit(12) * (F.year(end) - F.year(start)) + (F.month(end) - F.month(start))).cast("int")


def whole_years(birth: str | Column, on: str | Column) -> Column:
    """Completed years of age on the date ``on``."""
    birth, on = _col(birth), _col(on)
    before_birthday = (F.month(on) < F.month(birth)) | (
        (F.month(on) == F.month(birth)) & (F.dayofmonth(on) < F.dayofmonth(birth)))
    return (F.year(on) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def age_band(birth: str | Column, on: str | Column, width: int = 10) -> Column:
    """Age band as text such as ``'30-39'``; NULL without a birth date."""
    low = F.floor(whole_years(birth, on) / width) * width
    return F.when(_col(birth).isNotNull(),
                  F.concat(low.cast("string"), F.lit("-"), (low + width - 1).cast("string")))
