"""Time expressions that do not depend on the session time zone.

All call times are UTC. Spark's ``to_date``, ``date_trunc`` and ``date_format``
follow ``spark.sql.session.timeZone``; the helpers here use epoch arithmetic (or
an explicit conversion to UTC wall-clock time) so results are the same in any
session. Every helper returns a Column and stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
US_PER_HOUR = 3_600_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
HOURS_PER_WEEK = 168
# 1970-01-01 was a Thursday: 72 hours after the Monday 00:00 that starts its week.
EPOCH_HOUR_OF_WEEK = 72


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant_from_millis(ms: Column | str) -> Column:
    """The instant ``ms`` milliseconds after 1970-01-01 00:00 UTC."""
    return F.timestamp_millis(_col(ms))


def utc_hour_from_millis(ms: Column | str) -> Column:
    """Start of the UTC hour that holds ``ms``; exact integer arithmetic."""
    ms = _col(ms)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(MS_PER_HOUR)))


def utc_date_from_millis(ms: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds."""
    ms = _col(ms)
    return F.date_from_unix_date(((ms - F.pmod(ms, F.lit(MS_PER_DAY))) / MS_PER_DAY).cast("int"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour of a timestamp."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(US_PER_HOUR)))


def utc_midnight(d: Column | str) -> Column:
    """00:00 UTC of a date (a DATE column or 'yyyy-MM-dd' text)."""
    d = _col(d)
    return F.timestamp_seconds(F.unix_date(F.to_date(d)).cast("long") * SECONDS_PER_DAY)


def date_literal(value: str) -> Column:
    """A DATE literal from 'yyyy-MM-dd' text."""
    return F.to_date(F.lit(value))


def epoch_hours(ts: Column | str) -> Column:
    """Hours since 1970-01-01 00:00 UTC, as a double (whole for hour starts)."""
    return F.unix_seconds(_col(ts)).cast("double") / SECONDS_PER_HOUR


def hour_of_week(ts: Column | str) -> Column:
    """Hour of the UTC week, Monday 00:00 being 0 and Sunday 23:00 being 167."""
    hours = F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_HOUR)
    return F.pmod(hours + EPOCH_HOUR_OF_WEEK, F.lit(HOURS_PER_WEEK)).cast("int")


def round_to_bucket(ts: Column | str, width_hours: int) -> Column:
    """Move a timestamp to the nearest multiple of ``width_hours`` counted from the epoch.

    Ties go to the even multiple (``rint``), the rule of pandas' ``Series.dt.round``:
    with six-hour buckets 03:00 goes to 00:00 and 09:00 to 12:00.
    """
    if width_hours <= 0:
        raise ValueError("bucket width must be a positive number of hours")
    width_s = width_hours * SECONDS_PER_HOUR
    seconds = F.unix_seconds(_col(ts)).cast("double")
    return F.timestamp_seconds((F.rint(seconds / width_s) * width_s).cast("long"))


def utc_text(ts: Column | str) -> Column:
    """A timestamp's UTC wall-clock time as ``yyyy-MM-dd HH:mm:ss`` text.

    Counted from the epoch without a zone: local time in between would merge the two hours
    that a clock change in autumn gives the same name.
    """
    zero = F.lit(0)
    since = F.make_dt_interval(zero, zero, zero, F.unix_seconds(_col(ts)).cast("decimal(18,6)"))
    return (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since).cast("string")


def add_hours(ts: Column | str, hours: int | Column) -> Column:
    """Timestamp plus a whole number of hours."""
    h = hours if isinstance(hours, Column) else F.lit(hours)
    return F.timestamp_micros(F.unix_micros(_col(ts)) + h.cast("long") * US_PER_HOUR)


def add_days(ts: Column | str, days: int) -> Column:
    """Timestamp plus a whole number of 24-hour days."""
    return add_hours(ts, days * 24)
