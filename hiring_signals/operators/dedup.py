"""Deduplication of landed posts: one row per post id, then one per exact text.

Both steps keep the first row of a deterministic total order with
``row_number() = 1``.  Spark plans this as a map-side partial group limit
before the shuffle, so a key holding a large share of the rows reaches the
reducer as one row per map task, not as one giant group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiring_signals.functions.times import run_date_from_file


def non_null_text(bronze: DataFrame) -> DataFrame:
    """Drops rows whose text is null; empty and blank texts stay."""
    return bronze.where(F.col("text").isNotNull())


def content_key(text_col: str = "text"):
    """SHA-256 of the text's UTF-8 bytes as 64 lower-case hex characters."""
    return F.sha2(F.col(text_col), 256)


def with_run_date_from_file(bronze: DataFrame) -> DataFrame:
    return bronze.withColumn("run_date", run_date_from_file(F.col("file_name")))


def _first_per(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedup_id(posts: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """One row per id: earliest created_at (nulls last), then smallest text, author, run_date (nulls last).

    ``within`` names columns (such as run_date) inside which ids are deduplicated separately.
    """
    return _first_per(
        posts,
        [*within, "id"],
        [
            F.col("created_at").asc_nulls_last(),
            F.col("text").asc_nulls_last(),
            F.col("author").asc_nulls_last(),
            F.col("run_date").asc_nulls_last(),
        ],
    )


def dedup_text(posts: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """One row per exact text (by its SHA-256 ``comment_key``): earliest created_at, then smallest id, run_date."""
    keyed = posts.withColumn("comment_key", content_key())
    return _first_per(
        keyed,
        [*within, "comment_key"],
        [
            F.col("created_at").asc_nulls_last(),
            F.col("id").asc_nulls_last(),
            F.col("run_date").asc_nulls_last(),
        ],
    )
