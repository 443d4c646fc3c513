"""Incremental ingest: new top-level posts of hiring threads, landed as bronze batches.

A run at time ``as_of`` sees the comments fetched by then (the latest fetch
of each comment), keeps the top-level ones of its threads created after the
thread's saved checkpoint, cleans their HTML, keeps posts longer than 50
words and lands them as one bronze batch.  The next checkpoint, the newest
landed creation time per thread, is appended to the checkpoint history only
after the batch is committed, so a failed run never skips posts.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiring_signals.functions.text import html_to_text, word_count
from hiring_signals.functions.times import checkpoint_string, timestamp_literal, to_utc_datetime
from hiring_signals.operators import threads as T
from hiring_signals.sources import bronze as B
from hiring_signals.sources.storage import fresh_dir
from hiring_signals.streaming import comment_store

DEFAULT_AS_OF = T.DEFAULT_AS_OF


def scoped_versions(comments: DataFrame, thread_ids: DataFrame, as_of) -> DataFrame:
    """Visible comments that have at least one visible version in the given threads.

    Versions of one comment may disagree on thread, parent or time, so the
    latest version is chosen among all of them; restricting to comments that
    touch the threads first keeps that choice off the rest of the history.  The
    ids are stored first: Spark then knows how few they are and does not shuffle
    the text of every comment to find them.
    """
    spark = comments.sparkSession
    visible = comments.where(F.col("fetched_at") <= timestamp_literal(as_of))
    path = fresh_dir(spark, "touching-ids")
    T.thread_comments(visible, thread_ids).select("objectID").distinct().write.parquet(path)
    return visible.join(spark.read.schema("objectID string").parquet(path), "objectID", "left_semi")


def latest_versions(versions: DataFrame) -> DataFrame:
    """Each comment's latest fetched version (ties: greatest text, then comment_text; nulls lowest)."""
    w = Window.partitionBy("objectID").orderBy(
        F.col("fetched_at").desc(), F.col("text").desc_nulls_last(), F.col("comment_text").desc_nulls_last()
    )
    return versions.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def new_posts(comments: DataFrame, lookup: DataFrame, as_of, min_words: int = T.MIN_WORDS) -> DataFrame:
    """Landable posts: thread_id, id, author, text (cleaned), created_at.

    ``lookup`` holds the run's threads with their ``since`` epoch.  Cheap
    filters run before the HTML cleaning, which is the only Python step.
    Comments from :func:`staged_comments` have been scoped and cleaned already.
    """
    threads = lookup.select("thread_id")
    if "clean" in comments.columns:
        latest = latest_versions(comments.where(F.col("fetched_at") <= timestamp_literal(as_of)))
    else:
        latest = latest_versions(scoped_versions(comments, threads, as_of))
    fresh = T.since_checkpoint(T.thread_comments(latest, threads), lookup)
    kept = T.with_body(T.top_level_comments(fresh))
    cleaned = kept if "clean" in kept.columns else kept.withColumn("clean", html_to_text(F.col("body")))
    long_enough = cleaned.where(word_count(F.col("clean")) > min_words)
    return long_enough.select(
        F.col("story_id").cast("string").alias("thread_id"),
        F.col("objectID").alias("id"),
        "author",
        F.col("clean").alias("text"),
        F.timestamp_seconds(F.nullif(F.col("created_at_i"), F.lit(0))).alias("created_at"),
    )


def staged_comments(comments: DataFrame, thread_ids: DataFrame, as_of) -> DataFrame:
    """All versions of the comments that touch the threads, cleaned once and stored for many runs."""
    path = fresh_dir(comments.sparkSession, "staged-comments")
    scoped = scoped_versions(comments, thread_ids, as_of)
    scoped.withColumn("clean", html_to_text(T.comment_body())).write.parquet(path)
    return comments.sparkSession.read.parquet(path)


def advance(lookup: DataFrame, landed: DataFrame) -> DataFrame:
    """Next checkpoint per thread: newest landed created_at, or the current value when nothing landed."""
    newest = landed.groupBy("thread_id").agg(F.max("created_at").alias("_newest"))
    joined = lookup.join(newest, "thread_id", "left")
    changed = F.col("_newest").isNotNull()
    return joined.select(
        "thread_id",
        F.when(changed, checkpoint_string(F.col("_newest"))).otherwise(F.col("checkpoint")).alias("checkpoint"),
        changed.alias("changed"),
    )


@dataclass
class IngestRun:
    """Outcome of one ingest run."""

    rows: DataFrame  # the landed batch, read back: thread_id, id, author, text, created_at
    checkpoints: DataFrame  # thread_id, checkpoint, changed
    landed: int
    run_date: str
    batch: str

    @property
    def has_data(self) -> bool:
        return self.landed > 0


def run(
    spark: SparkSession,
    stories: DataFrame,
    comments: DataFrame,
    checkpoints: DataFrame,
    bronze_root: str,
    checkpoint_root: str,
    as_of=DEFAULT_AS_OF,
    all_threads: bool = False,
    saved_until=None,
    min_words: int = T.MIN_WORDS,
) -> IngestRun:
    """One ingest run: choose threads, land new posts as a bronze batch, then append next checkpoints.

    ``all_threads`` ingests every hiring thread created by as_of instead of the newest only.
    Checkpoint rows are appended (thread_id, checkpoint, saved_at = as_of) to
    Parquet at ``checkpoint_root``; ``checkpoints`` is the history read so far.
    The batch is written once and read back, so the Python cleaning never reruns.  A run
    repeated after its checkpoint was lost finds its posts in the batch and saves it again.
    """
    threads = T.threads_as_of(stories, as_of) if all_threads else T.latest_thread(stories, as_of)
    lookup = T.checkpoint_lookup(threads, checkpoints, as_of, saved_until)
    run_date, batch = B.write_batch(new_posts(comments, lookup, as_of, min_words), bronze_root, as_of)
    # Another run may share the batch; this one's posts are those behind its threads' checkpoints.
    stored = B.read_batch(spark, bronze_root, run_date, batch).select("thread_id", *B.BRONZE_COLUMNS)
    rows = stored.join(lookup.select("thread_id", "since"), "thread_id").where(F.unix_seconds("created_at") > F.col("since")).drop("since")
    landed = rows.count()
    nxt = advance(lookup, rows)
    if landed:
        saved = timestamp_literal(as_of)
        (
            nxt.where("changed")
            .select("thread_id", "checkpoint", saved.alias("saved_at"))
            .write.mode("append")
            .parquet(checkpoint_root)
        )
    return IngestRun(rows, nxt, landed, run_date, batch)


def run_new_fetches(
    spark: SparkSession,
    stories: DataFrame,
    fetched: DataFrame,
    checkpoints: DataFrame,
    store_root: str,
    stage: str,
    bronze_root: str,
    checkpoint_root: str,
    as_of=DEFAULT_AS_OF,
    **options,
) -> IngestRun:
    """As :func:`run`, but reads only the comments ``fetched`` since the run before.

    They are merged into the stored table of latest versions at ``store_root`` first, where
    older versions of the same comments are found; ``stage`` is a folder for this run alone.
    A comment that was not fetched again has been judged by an earlier run.
    """
    comment_store.update(spark, fetched, store_root, stage)
    latest = comment_store.latest_fetches(spark, store_root, fetched)
    return run(spark, stories, latest, checkpoints, bronze_root, checkpoint_root, as_of, **options)


def replay(
    spark: SparkSession,
    stories: DataFrame,
    comments: DataFrame,
    checkpoints: DataFrame,
    bronze_root: str,
    checkpoint_root: str,
    first_day: str,
    last_day: str,
    clock: str = "06:30:00",
) -> DataFrame:
    """Runs the daily ingest for every day in [first_day, last_day] in order; returns all landed rows with run_date.

    Each run starts from the checkpoints saved by the earlier runs; the stored
    history is used only up to the first run's time.  The comments are scanned and
    cleaned once for all days; each run chooses its versions from the stored part.
    """
    start = dt.date.fromisoformat(first_day)
    end = dt.date.fromisoformat(last_day)
    first_as_of = to_utc_datetime(f"{first_day}T{clock}")
    history = checkpoints.where(F.col("saved_at") <= timestamp_literal(first_as_of)).select("thread_id", "checkpoint", "saved_at")
    history.write.mode("overwrite").parquet(checkpoint_root)
    last_as_of = to_utc_datetime(f"{last_day}T{clock}")
    first = T.latest_thread(stories, first_as_of).select("created_at_i").first()
    threads = T.threads_as_of(stories, last_as_of).where(F.col("created_at_i") >= (first[0] if first else 0))
    comments = staged_comments(comments, threads.select(F.col("objectID").alias("thread_id")), last_as_of)
    runs = []
    day = start
    while day <= end:
        as_of = to_utc_datetime(f"{day.isoformat()}T{clock}")
        saved = spark.read.parquet(checkpoint_root)
        runs.append(run(spark, stories, comments, saved, bronze_root, checkpoint_root, as_of))
        day += dt.timedelta(days=1)
    landed = [r for r in runs if r.landed]
    if not landed:
        return spark.createDataFrame([], "run_date date, id string, author string, text string, created_at timestamp")
    return B.read_batches(spark, bronze_root).select("run_date", *B.BRONZE_COLUMNS)
