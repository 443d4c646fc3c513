"""What daily ingest has seen, landed and missed, and how missed posts are recovered.

A daily run lands posts newer than the thread's saved checkpoint.  A post that is
fetched late, when the checkpoint has moved past its time, never lands.  Here every
comment is judged by the checkpoint that was in force when it was first fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiring_signals.functions.text import html_to_text, word_count
from hiring_signals.functions.times import epoch_to_timestamp
from hiring_signals.operators import threads as T
from hiring_signals.sources import bronze as B

OUTCOMES = ["no_body", "short", "missed", "landed"]


def judged_comments(stories: DataFrame, comments: DataFrame, checkpoints: DataFrame, min_words: int = T.MIN_WORDS) -> DataFrame:
    """Comments of all hiring threads as first fetched, with their ``outcome``; null for replies.

    ``clean`` holds the text of top-level comments.  Replies are not cleaned.
    """
    threads = T.hiring_threads(stories)
    ids = threads.select(F.col("objectID").alias("thread_id"))
    first = T.first_versions(T.thread_comments(comments, ids))
    dated = T.since_when_fetched(first, T.checkpoint_histories(threads, checkpoints))
    top_level = F.coalesce(F.col("parent_id").cast("string") == F.col("story_id").cast("string"), F.lit(False))
    body = F.when(top_level, T.comment_body())
    cleaned = dated.select(
        "thread_id", "objectID", "author", "created_at_i", "since", top_level.alias("top_level"),
        body.isNotNull().alias("has_body"), html_to_text(body).alias("clean"),
    )
    outcome = (
        F.when(~F.col("top_level"), None)
        .when(~F.col("has_body"), "no_body")
        .when(word_count(F.col("clean")) <= min_words, "short")
        .when(F.col("created_at_i") > F.col("since"), "landed")
        .otherwise("missed")
    )
    return cleaned.withColumn("outcome", outcome)


def thread_coverage(stories: DataFrame, judged: DataFrame) -> DataFrame:
    """Per hiring thread: comments seen, top-level ones, and how many of these had each outcome."""
    counts = judged.groupBy("thread_id").agg(
        F.count("*").alias("seen"),
        F.count_if("top_level").alias("top_level"),
        *[F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES],
    )
    threads = T.hiring_threads(stories).select(F.col("objectID").alias("thread_id"))
    return threads.join(counts, "thread_id", "left").fillna(0)


def missed_posts(judged: DataFrame) -> DataFrame:
    """The posts that daily ingest passed over, in the shape of bronze rows with their thread."""
    return judged.where("outcome = 'missed'").select(
        "thread_id", F.col("objectID").alias("id"), "author", F.col("clean").alias("text"),
        epoch_to_timestamp(F.col("created_at_i")).alias("created_at"),
    )


def land_missed(spark: SparkSession, missed: DataFrame, bronze_root: str, as_of) -> DataFrame:
    """Land missed posts that no stored batch holds, as a batch of their own; returns that batch.

    Earlier batches and saved checkpoints stay as they are, and a repeated run adds nothing.
    """
    held = B.read_batches(spark, bronze_root).select("id").distinct()
    run_date, batch = B.write_batch(missed.join(held, "id", "left_anti"), bronze_root, as_of)
    return B.read_batch(spark, bronze_root, run_date, batch).select("thread_id", *B.BRONZE_COLUMNS)
