"""Forum threads, saved checkpoints and the comment filters of an ingest run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiring_signals.functions.times import (
    checkpoint_epoch,
    epoch_seconds_of,
    epoch_to_timestamp,
    month_start_epoch,
    timestamp_literal,
)

HIRING_ACCOUNT = "hiring_desk"
HIRING_PREFIX = "Ask HN: Who is hiring?"
SEEKER_PREFIX = "Ask HN: Who wants to be hired?"
DEFAULT_AS_OF = "2025-03-05T06:30:00+00:00"
MIN_WORDS = 50


def hiring_threads(stories: DataFrame, account: str = HIRING_ACCOUNT, prefix: str = HIRING_PREFIX) -> DataFrame:
    """Stories by the hiring account whose title starts with the prefix, compared exactly."""
    return stories.where((F.col("author") == F.lit(account)) & F.col("title").startswith(prefix))


def threads_as_of(
    stories: DataFrame, as_of=DEFAULT_AS_OF, account: str = HIRING_ACCOUNT, prefix: str = HIRING_PREFIX
) -> DataFrame:
    """Hiring threads created at or before as_of."""
    return hiring_threads(stories, account, prefix).where(F.col("created_at_i") <= F.lit(epoch_seconds_of(as_of)))


def latest_thread(
    stories: DataFrame, as_of=DEFAULT_AS_OF, account: str = HIRING_ACCOUNT, prefix: str = HIRING_PREFIX
) -> DataFrame:
    """The newest hiring thread at as_of (ties: larger numeric objectID); one row or none."""
    return (
        threads_as_of(stories, as_of, account, prefix)
        .orderBy(F.col("created_at_i").desc(), F.col("objectID").try_cast("decimal(38,0)").desc_nulls_last(), F.col("objectID").desc())
        .limit(1)
    )


def thread_records(
    stories: DataFrame,
    source: str,
    url_prefix: str,
    account: str = HIRING_ACCOUNT,
    prefix: str = HIRING_PREFIX,
) -> DataFrame:
    """Hiring threads shaped as records: source, title, date, url, objectID."""
    return hiring_threads(stories, account, prefix).select(
        F.lit(source).alias("source"),
        "title",
        F.col("created_at").alias("date"),
        F.concat(F.lit(url_prefix), F.col("objectID")).alias("url"),
        "objectID",
    )


def checkpoint_values(checkpoints: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every checkpoint row with its epoch (month start of as_of when invalid) and a validity flag."""
    fallback = month_start_epoch(timestamp_literal(as_of))
    parsed = checkpoint_epoch(F.col("checkpoint"))
    return checkpoints.select(
        "thread_id",
        "saved_at",
        "checkpoint",
        F.coalesce(parsed, fallback).alias("epoch"),
        parsed.isNotNull().alias("valid"),
    )


def checkpoint_lookup(
    threads: DataFrame,
    checkpoints: DataFrame,
    as_of=DEFAULT_AS_OF,
    saved_until=None,
) -> DataFrame:
    """Each thread (column objectID) with its current checkpoint string and ``since`` epoch.

    The current checkpoint is the row saved last at or before ``saved_until``
    (default as_of); ties go to the greatest epoch, then the greatest string.
    No row, or an invalid one, gives the month start of as_of.  The thread
    side is small (one row per monthly thread), so it drives a broadcast.
    """
    saved_until = as_of if saved_until is None else saved_until
    fallback = month_start_epoch(timestamp_literal(as_of))
    values = checkpoint_values(checkpoints, as_of).where(F.col("saved_at") <= timestamp_literal(saved_until))
    w = Window.partitionBy("thread_id").orderBy(
        F.col("saved_at").desc(), F.col("epoch").desc(), F.col("checkpoint").desc_nulls_last()
    )
    current = values.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select("thread_id", "checkpoint", "epoch")
    ids = threads.select(F.col("objectID").alias("thread_id")).distinct()
    return ids.join(current, "thread_id", "left").select(
        "thread_id", "checkpoint", F.coalesce("epoch", fallback).alias("since")
    )


def thread_comments(comments: DataFrame, thread_ids: DataFrame) -> DataFrame:
    """Comments whose story_id, as a decimal string, is one of the thread ids (column thread_id)."""
    chosen = thread_ids.select(F.col("thread_id").cast("string").alias("_tid")).distinct()
    return comments.join(chosen, F.col("story_id").cast("string") == F.col("_tid"), "left_semi")


def first_versions(comments: DataFrame) -> DataFrame:
    """Each comment of each thread as first fetched (ties: greatest text, then the other fields; nulls lowest)."""
    fields = ["text", "comment_text", "parent_id", "created_at_i", "author"]
    order = [F.col("fetched_at"), *[F.col(name).desc_nulls_last() for name in fields]]
    place = F.row_number().over(Window.partitionBy("story_id", "objectID").orderBy(*order))
    return comments.withColumn("_place", place).where("_place = 1").drop("_place")


def checkpoint_histories(threads: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Each thread (column objectID) with all its checkpoints in saved order, in ``history``.

    One entry for each moment: ``saved_at``, the greatest valid ``epoch`` saved then, and
    whether a malformed value was saved too.  A thread has one entry for a run at most.
    """
    parsed = checkpoint_epoch(F.col("checkpoint"))
    moments = (
        checkpoints.select("thread_id", "saved_at", parsed.alias("epoch"))
        .groupBy("thread_id", "saved_at")
        .agg(F.max("epoch").alias("epoch"), F.max(F.col("epoch").isNull()).alias("malformed"))
        .groupBy("thread_id")
        .agg(F.array_sort(F.collect_list(F.struct("saved_at", "epoch", "malformed"))).alias("history"))
    )
    return threads.select(F.col("objectID").alias("thread_id")).distinct().join(moments, "thread_id", "left")


def since_when_fetched(comments: DataFrame, histories: DataFrame) -> DataFrame:
    """As-of join: adds ``thread_id`` and ``since``, the thread's checkpoint in force when the comment was fetched.

    Only checkpoints saved before that moment count; without one, or with a malformed one,
    it is the start of the month of the fetch.  Comments of other threads are left out.  The
    side with the histories has one row for each monthly thread, so comments do not move.
    """
    joined = comments.join(histories, comments["story_id"].cast("string") == histories["thread_id"])
    before = F.filter("history", lambda entry: entry["saved_at"] < F.col("fetched_at"))
    current, month = F.try_element_at(before, F.lit(-1)), month_start_epoch(F.col("fetched_at"))
    # Of values saved at one moment the greatest counts, and a malformed one stands for the month's start.
    since = F.greatest(current["epoch"], F.when(F.coalesce(current["malformed"], F.lit(True)), month))
    return joined.withColumn("since", since).drop("history")


def since_checkpoint(comments: DataFrame, lookup: DataFrame) -> DataFrame:
    """Comments strictly newer than their thread's ``since`` (lookup: thread_id, since)."""
    marks = lookup.select(F.col("thread_id").alias("_tid"), F.col("since").alias("_since"))
    joined = comments.join(marks, F.col("story_id").cast("string") == F.col("_tid"), "inner")
    return joined.where(F.col("created_at_i") > F.col("_since")).drop("_tid", "_since")


def top_level_comments(comments: DataFrame) -> DataFrame:
    """Comments whose parent is the thread itself (parent_id equals story_id as strings)."""
    return comments.where(F.col("parent_id").cast("string") == F.col("story_id").cast("string"))


def comment_body(text: str = "text", comment_text: str = "comment_text"):
    """The raw body: text unless null or empty, else comment_text unless null or empty, else null."""
    return F.coalesce(F.nullif(F.col(text), F.lit("")), F.nullif(F.col(comment_text), F.lit("")))


def with_body(comments: DataFrame) -> DataFrame:
    """Comments that have a body, with the chosen raw HTML in column ``body``."""
    return comments.withColumn("body", comment_body()).where(F.col("body").isNotNull())


def as_bronze(df: DataFrame, text: str = "clean") -> DataFrame:
    """Shapes hits as bronze records: id, author, text, created_at."""
    return df.select(
        F.col("objectID").alias("id"),
        "author",
        F.col(text).alias("text"),
        epoch_to_timestamp(F.col("created_at_i")).alias("created_at"),
    )


__all__ = [name for name in dir() if not name.startswith("_")]
