"""Epochs, checkpoints, month starts and batch names; results must not depend on the session time zone."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from hiring_signals.functions import times

UTC = dt.timezone.utc


def _checkpoint_model(s):
    """Epoch of a valid checkpoint, or None (plain-Python statement of the rule)."""
    if s is None:
        return None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2}):(\d{2})(?:\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?", s, re.ASCII)
    if not m:
        return None
    try:
        y, mo, d = int(m[1]), int(m[2]), int(m[3])
        h, mi, se = int(m[4] or 0), int(m[5] or 0), int(m[6] or 0)
        tz = UTC
        if m[7] and m[7] != "Z":
            sign = -1 if m[7][0] == "-" else 1
            tz = dt.timezone(sign * dt.timedelta(hours=int(m[7][1:3]), minutes=int(m[7][4:6])))
        return int(dt.datetime(y, mo, d, h, mi, se, tzinfo=tz).timestamp())
    except ValueError:
        return None


CHECKPOINTS = [
    "2024-02-10T12:30:45", "2024-02-10", "2024-02-10T12:30:45.123456", "2024-02-10T12:30:45Z",
    "2024-02-10T12:30:45+00:00", "2024-02-10T12:30:45+02:00", "2024-02-10T12:30:45-05:30",
    "2024-02-10T12:30:45.5Z", "junk", "", "None", "1709251200", "2024-13-01T00:00:00", "2025-02-30T10:00:00",
    "2024-02-29", "2023-02-29", "2024-02-10T24:00:00", "2024-02-10T12:30", "2024-02-10 12:30:45",
    "2024-02-10T12:30:45.1234567", None,
]


@pytest.fixture(params=["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def zone(spark, request):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", old)


def test_checkpoint_epoch(spark, zone):
    df = spark.createDataFrame([(c,) for c in CHECKPOINTS], "c string")
    got = [r["e"] for r in df.select(times.checkpoint_epoch(F.col("c")).alias("e")).collect()]
    assert got == [_checkpoint_model(c) for c in CHECKPOINTS]


def test_epoch_month_start_and_labels(spark, zone):
    epochs = [0, None, 1, 1709251199, 1709251200, 1740000000, 1706745599]
    df = spark.createDataFrame([(e,) for e in epochs], "e long")
    ts = times.epoch_to_timestamp(F.col("e"))
    out = df.select(
        F.unix_seconds(ts).alias("ts"),
        F.unix_seconds(times.month_start(ts)).alias("ms"),
        times.batch_label(ts).alias("label"),
        times.checkpoint_string(ts).alias("cp"),
    ).collect()
    for e, r in zip(epochs, out):
        if not e:
            assert r["ts"] is None and r["label"] is None
            continue
        moment = dt.datetime.fromtimestamp(e, UTC)
        assert r["ts"] == e
        assert r["ms"] == int(moment.replace(day=1, hour=0, minute=0, second=0).timestamp())
        assert r["label"] == moment.strftime("%Y-%m-%d-%H-%M-%S")
        assert r["cp"] == moment.strftime("%Y-%m-%dT%H:%M:%S")


def test_sub_second_label_truncates(spark, zone):
    df = spark.range(1).select(times.timestamp_literal("2025-03-05T06:30:59.999999Z").alias("t"))
    assert df.select(times.batch_label(F.col("t"))).first()[0] == "2025-03-05-06-30-59"


def test_run_date_from_file(spark):
    names = {
        "jobs_2025-03-03-06-12-35.json": dt.date(2025, 3, 3),
        "jobs_backfill.json": None,
        "jobs_.json": None,
        "jobs_2024-02-30-01-00-00.json": None,
        "x/jobs_2024-02-29.json": dt.date(2024, 2, 29),
        "JOBS_2024-01-01.json": None,
        "jobs_x_jobs_2024-01-05.json": dt.date(2024, 1, 5),
    }
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = {r["n"]: r["d"] for r in df.select("n", times.run_date_from_file(F.col("n")).alias("d")).collect()}
    assert got == names
