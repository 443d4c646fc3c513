"""Round trips of the writers, idempotent reruns, ingest runs and the streaming refresh."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from hiring_signals.functions.times import run_date_from_file
from hiring_signals.operators import dictionary as Dict
from hiring_signals.operators import threads as T
from hiring_signals.plans import ingest as I
from hiring_signals.plans import silver as S
from hiring_signals.plans.gold import gold_rows
from hiring_signals.sources import bronze as B
from hiring_signals.sources import lake
from hiring_signals.streaming.refresh import parquet_bronze_stream, start_refresh

COLS = ["id", "author", "text", "created_at"]


def _sortable(v):
    if v is None:
        return (0, "")
    if isinstance(v, list):
        return (1, tuple(_sortable(x) for x in v))
    return (1, str(v))


def _rows(df, cols):
    rows = [tuple(tuple(x) if isinstance(x, list) else x for x in (r[c] for c in cols)) for r in df.select(*cols).collect()]
    return sorted(rows, key=lambda t: tuple(_sortable(list(x) if isinstance(x, tuple) else x) for x in t))


def _inputs(spark, tables):
    def read(name):
        return spark.read.parquet(os.path.join(tables, f"{name}.parquet"))

    return read("stories"), read("comments"), read("checkpoints"), read("bronze_posts"), Dict.load_dictionary(read("tech_aliases"))


def test_bronze_batches_round_trip(spark, workdir):
    # Made-up posts for the test, with Unicode, line breaks and a null author.
    rows = spark.createDataFrame(
        [("1", "ana", "Zürich | Staff Engineer\nline two 東京 🚀", dt.datetime(2025, 3, 1, 10, 0, 5)), ("2", None, "x", None)],
        "id string, author string, text string, created_at timestamp",
    )
    root = os.path.join(workdir, "bronze")
    first = B.write_batch(rows, root, "2025-03-04T06:30:00Z")
    second = B.write_batch(rows.limit(1), root, "2025-03-05T06:30:00Z")
    assert first == ("2025-03-04", "2025-03-04-06-30-00")
    assert _rows(B.read_batch(spark, root, *first), COLS) == _rows(rows, COLS)
    assert _rows(B.read_batch(spark, root, *second), COLS) == _rows(rows.limit(1), COLS)
    names = {r["file_name"] for r in B.read_batches(spark, root).collect()}
    assert names == {"jobs_2025-03-04-06-30-00.json", "jobs_2025-03-05-06-30-00.json"}
    B.write_batch(rows.limit(0), root, "2025-03-06T06:30:00Z")
    assert B.read_batches(spark, root).count() == 3


def test_array_files_are_read(spark, workdir):
    folder = os.path.join(workdir, "legacy")
    os.makedirs(folder)
    with open(os.path.join(folder, "jobs_2025-03-03-06-00-00.json"), "w", encoding="utf-8") as fh:
        fh.write('[\n    {"id": "7", "author": "a", "text": "t\\nu", "created_at": "2025-03-02T10:00:00"}\n]')
    got = B.read_all(spark, array_folder=folder).collect()
    assert [(r["id"], r["text"], r["file_name"]) for r in got] == [("7", "t\nu", "jobs_2025-03-03-06-00-00.json")]


def test_silver_daily_reruns_are_idempotent(spark, tables, workdir):
    _, _, _, bronze, dictionary = _inputs(spark, tables)
    root = os.path.join(workdir, "silver")
    days = sorted({str(r["d"]) for r in bronze.select(run_date_from_file(F.col("file_name")).alias("d")).where("d is not null").collect()})[:2]
    a, b = days
    for day in (a, b, a):
        lake.write_partitions(S.silver_daily(bronze, dictionary, day), root)
    cols = ["id", "text", "run_date", "comment_key"]
    want = _rows(S.silver_daily(bronze, dictionary, a), cols) + _rows(S.silver_daily(bronze, dictionary, b), cols)
    assert _rows(lake.read_silver(spark, root), cols) == sorted(want)
    lake.write_days(S.silver_daily(bronze, dictionary, a).limit(0), root, [a])
    assert {str(r["run_date"]) for r in lake.read_silver(spark, root).collect()} == {b}


def test_backfill_and_gold_round_trip(spark, tables, workdir):
    _, _, _, bronze, dictionary = _inputs(spark, tables)
    silver = S.silver_backfill(bronze, dictionary)
    root = os.path.join(workdir, "silver")
    lake.write_table(silver, root)
    back = lake.read_silver(spark, root)
    cols = ["id", "text", "roles", "tech_stack", "run_date", "created_at"]
    assert _rows(back, cols) == _rows(silver, cols)
    some_day = back.where("run_date is not null").first()["run_date"]
    assert _rows(back.where(F.col("run_date") == some_day), cols) == _rows(silver.where(F.col("run_date") == some_day), cols)
    gold_root = os.path.join(workdir, "gold")
    first_day = str(some_day)
    lake.write_partitions(gold_rows(S.silver_daily(bronze, dictionary, first_day)), gold_root)
    full = gold_rows(silver)
    lake.write_partitions(full, gold_root)
    lake.write_partitions(full, gold_root)
    gcols = ["run_date", "job_id", "role", "tech"]
    def key(t):
        return tuple("" if v is None else str(v) for v in t)

    assert sorted(_rows(lake.read_gold(spark, gold_root), gcols), key=key) == sorted(_rows(full, gcols), key=key)


def test_single_file_export(spark, tables, workdir):
    _, _, _, bronze, dictionary = _inputs(spark, tables)
    silver = S.silver_backfill(bronze, dictionary).select("company", "location", "roles", "seniority", "text")
    path = os.path.join(workdir, "review")
    lake.export_single_file(silver, path)
    lake.export_single_file(silver, path)
    assert len(glob.glob(os.path.join(path, "*.parquet"))) == 1
    cols = ["company", "roles", "text"]
    assert _rows(spark.read.parquet(path), cols) == _rows(silver, cols)


def test_ingest_runs(spark, tables, workdir):
    stories, comments, checkpoints, _, _ = _inputs(spark, tables)
    bronze_root, cp_root = os.path.join(workdir, "b"), os.path.join(workdir, "cp")
    as_of = T.DEFAULT_AS_OF
    first = I.run(spark, stories, comments, checkpoints, bronze_root, cp_root, as_of)
    ids = [r["id"] for r in first.rows.collect()]
    assert len(ids) == len(set(ids)) == first.landed
    if not first.landed:
        return
    saved = spark.read.parquet(cp_root).unionByName(checkpoints.select("thread_id", "checkpoint", "saved_at"))
    again = I.run(spark, stories, comments, saved, bronze_root, cp_root, as_of)
    assert again.landed == 0
    newest = first.rows.agg(F.max("created_at")).first()[0]
    changed = [r for r in first.checkpoints.collect() if r["changed"]]
    assert [r["checkpoint"] for r in changed] == [newest.strftime("%Y-%m-%dT%H:%M:%S")]
    for r in first.rows.collect():
        assert len(r["text"].split()) > 50


def test_history_restricted_to_latest_equals_incremental(spark, tables, workdir):
    stories, comments, checkpoints, _, _ = _inputs(spark, tables)
    one = I.run(spark, stories, comments, checkpoints, os.path.join(workdir, "b1"), os.path.join(workdir, "c1"))
    every = I.run(spark, stories, comments, checkpoints, os.path.join(workdir, "b2"), os.path.join(workdir, "c2"), all_threads=True)
    latest = T.latest_thread(stories).first()
    if latest is None:
        return
    restricted = every.rows.where(F.col("thread_id") == latest["objectID"])
    assert _rows(restricted, COLS) == _rows(one.rows, COLS)


def test_streaming_refresh_equals_daily_runs(spark, tables, workdir):
    _, _, _, bronze, dictionary = _inputs(spark, tables)
    staged = os.path.join(workdir, "files")
    bronze.write.partitionBy("file_name").parquet(staged)
    schema = spark.createDataFrame([], "id string, author string, text string, created_at timestamp, file_name string").schema
    work, silver_root, gold_root = (os.path.join(workdir, n) for n in ("work", "silver", "gold"))
    for _ in range(2):
        start_refresh(spark, parquet_bronze_stream(spark, staged, schema, 97), dictionary, work, silver_root, gold_root)
    got = lake.read_silver(spark, silver_root)
    days = sorted({str(r["run_date"]) for r in got.select("run_date").distinct().collect()})
    want = S.silver_days(bronze, dictionary, days)
    cols = ["run_date", "id", "comment_key", "tech_stack"]
    assert _rows(got, cols) == _rows(want, cols)
    gold = lake.read_gold(spark, gold_root)
    assert gold.count() == gold_rows(want).count()
