"""Thread snapshots: a story's JSON with its direct ``children`` comments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiring_signals.functions.text import html_to_text, word_count
from hiring_signals.functions.times import epoch_to_timestamp
from hiring_signals.schemas import THREAD_TREE

SNAPSHOT_MIN_WORDS = 30


def tree_children(snapshots: DataFrame, min_words: int = SNAPSHOT_MIN_WORDS) -> DataFrame:
    """Bronze records of each snapshot's direct children whose cleaned text has more than min_words words.

    Nested replies are not read; a child in several snapshots appears once per snapshot.
    Columns: snapshot_id, item_id, id, author, text, created_at.
    """
    tree = snapshots.select("snapshot_id", "item_id", F.from_json("body", THREAD_TREE).alias("t"))
    kids = tree.select("snapshot_id", "item_id", F.explode(F.col("t.children")).alias("c"))
    cleaned = kids.select(
        "snapshot_id",
        "item_id",
        F.col("c.id").cast("string").alias("id"),
        F.col("c.author").alias("author"),
        html_to_text(F.col("c.text")).alias("text"),
        epoch_to_timestamp(F.col("c.created_at_i")).alias("created_at"),
    )
    return cleaned.where(word_count(F.col("text")) > min_words)
