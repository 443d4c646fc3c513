"""Time and naming functions: epochs, checkpoints, month starts and batch names.

Everything is computed from epoch seconds and calendar dates, so the results
are UTC whatever the session or host time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86400


def to_utc_datetime(value: str | dt.datetime) -> dt.datetime:
    """A timezone-aware UTC datetime from ISO text or a datetime (naive values are UTC)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def epoch_seconds_of(value: str | dt.datetime) -> int:
    """Whole epoch seconds of a UTC time given as text or datetime."""
    return int(to_utc_datetime(value).timestamp() // 1)


def timestamp_literal(value: str | dt.datetime) -> Column:
    """A TIMESTAMP literal for a UTC time, independent of the session time zone."""
    moment = to_utc_datetime(value)
    micros = (moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def epoch_to_timestamp(epoch: Column) -> Column:
    """UTC timestamp of epoch seconds; null or 0 gives null."""
    return F.timestamp_seconds(F.nullif(epoch, F.lit(0)))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / (_DAY * 1_000_000)).cast("int"))


def month_start(ts: Column) -> Column:
    """Midnight UTC on the first day of the month containing ts."""
    first = F.trunc(utc_date(ts), "month")
    return F.timestamp_seconds(F.unix_date(first).cast("long") * _DAY)


def month_start_epoch(ts: Column) -> Column:
    """month_start in epoch seconds."""
    return F.unix_date(F.trunc(utc_date(ts), "month")).cast("long") * _DAY


def _utc_clock(ts: Column, date_pattern: str) -> Column:
    secs = F.floor(F.unix_micros(ts) / 1_000_000)
    of_day = F.pmod(secs, F.lit(_DAY))
    return F.format_string(
        date_pattern,
        F.date_format(utc_date(ts), "yyyy-MM-dd"),
        F.floor(of_day / 3600).cast("int"),
        F.floor(F.pmod(of_day, F.lit(3600)) / 60).cast("int"),
        F.pmod(of_day, F.lit(60)).cast("int"),
    )


def batch_label(ts: Column) -> Column:
    """Second-resolution batch name 'yyyy-MM-dd-HH-mm-ss' of a time in UTC (sub-seconds dropped)."""
    return F.when(ts.isNotNull(), _utc_clock(ts, "%s-%02d-%02d-%02d"))


def checkpoint_string(ts: Column) -> Column:
    """A checkpoint value 'YYYY-MM-DDTHH:MM:SS' of a UTC time, without fraction or zone."""
    return F.when(ts.isNotNull(), _utc_clock(ts, "%sT%02d:%02d:%02d"))


# ISO-8601 checkpoint: a date, or a date-time with an optional fraction of up to
# six digits and an optional 'Z' or +-HH:MM offset.
_ISO_CHECKPOINT = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:T([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.[0-9]{1,6})?(Z|([+-])([0-9]{2}):([0-9]{2}))?)?\z"
)


def checkpoint_epoch(checkpoint: Column) -> Column:
    """Epoch seconds of an ISO checkpoint string, or null when it is missing or malformed.

    Zoneless values are UTC, a bare date is its midnight and the fraction is dropped.
    """
    s = F.coalesce(checkpoint, F.lit(""))

    def part(i: int) -> Column:
        return F.regexp_extract(s, _ISO_CHECKPOINT, i)

    def num(i: int) -> Column:
        return F.coalesce(F.nullif(part(i), F.lit("")).cast("int"), F.lit(0))

    day = F.try_to_date(F.nullif(part(1), F.lit("")), "yyyy-MM-dd")
    hour, minute, second = num(2), num(3), num(4)
    off_h, off_m = num(7), num(8)
    sign = F.when(part(6) == "-", F.lit(-1)).otherwise(F.lit(1))
    valid = (
        s.rlike(_ISO_CHECKPOINT)
        & day.isNotNull()
        & (hour <= 23)
        & (minute <= 59)
        & (second <= 59)
        & (off_h <= 23)
        & (off_m <= 59)
    )
    epoch = (
        F.unix_date(day).cast("long") * _DAY
        + hour * 3600
        + minute * 60
        + second
        - sign * (off_h * 3600 + off_m * 60)
    )
    return F.when(valid, epoch)


def run_date_from_file(file_name: Column) -> Column:
    """Date after the first 'jobs_' followed by YYYY-MM-DD in a batch file name; null if absent or impossible."""
    raw = F.regexp_extract(file_name, r"jobs_([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.try_to_date(F.nullif(raw, F.lit("")), "yyyy-MM-dd")
