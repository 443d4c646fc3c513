"""A stored table of all forum comments, each in its latest version.

Comments are fetched again and again, late, edited or deleted.  The store keeps one row
for each, made of minima and maxima over its fetches.  Such a row can be merged with new
fetches in any order and any number of times, so earlier fetches are never read again.

Rows lie in buckets of neighbouring ids.  Ids grow with time, so the fetches of a day
touch the last few buckets, and only these are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hiring_signals.operators.threads import comment_body
from hiring_signals.sources import lake
from hiring_signals.sources.storage import exists

BUCKET_IDS = 1_000_000

# The latest version is the greatest by these fields in turn, nulls lowest.
VERSION = ["fetched_at", "text", "comment_text", "parent_id", "created_at_i", "author", "story_id"]

STORED = (
    "objectID string, latest struct<fetched_at: timestamp, text: string, comment_text: string, parent_id: bigint, "
    "created_at_i: bigint, author: string, story_id: bigint>, first_fetched timestamp, "
    "least_body string, greatest_body string, bucket bigint"
)


def as_stored(fetched: DataFrame) -> DataFrame:
    """Each fetched comment as a row of the store; bodies are compared by their SHA-256."""
    body = F.sha2(comment_body(), 256)
    number = F.col("objectID").try_cast("bigint")
    return fetched.select(
        "objectID",
        F.struct(*VERSION).alias("latest"),
        F.col("fetched_at").alias("first_fetched"),
        body.alias("least_body"),
        body.alias("greatest_body"),
        F.coalesce(F.floor(number / BUCKET_IDS), F.lit(-1)).cast("bigint").alias("bucket"),
    )


def merged(rows: DataFrame) -> DataFrame:
    """One row for each comment; rows of one comment always lie in one bucket."""
    return rows.groupBy("objectID").agg(
        F.max("latest").alias("latest"),
        F.min("first_fetched").alias("first_fetched"),
        F.min("least_body").alias("least_body"),
        F.max("greatest_body").alias("greatest_body"),
        F.min("bucket").alias("bucket"),
    )


def stored_rows(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(StructType.fromDDL(STORED)).parquet(root)


def update(spark: SparkSession, fetched: DataFrame, root: str, stage: str) -> None:
    """Merge new fetches into the store at ``root``; a repeated update changes nothing.

    ``stage`` is a folder for this update alone (see :func:`lake.replace_partitions`).
    """
    new = as_stored(fetched)
    if exists(spark, root):
        touched = [row[0] for row in new.select("bucket").distinct().collect()]  # one value for a million ids
        new = new.unionByName(stored_rows(spark, root).where(F.col("bucket").isin(touched)))
    lake.replace_partitions(merged(new), root, stage, by="bucket")


def latest_fetches(spark: SparkSession, root: str, fetched: DataFrame) -> DataFrame:
    """The latest version of each comment in ``fetched``, in the shape in which it was fetched."""
    ids = as_stored(fetched).select("objectID", "bucket").distinct()
    touched = [row[0] for row in ids.select("bucket").distinct().collect()]
    stored = stored_rows(spark, root).where(F.col("bucket").isin(touched))
    return stored.join(ids.select("objectID"), "objectID", "left_semi").select("objectID", "latest.*")


def comments(spark: SparkSession, root: str) -> DataFrame:
    """The store for readers: latest fields, first and last fetch, and whether edited or deleted.

    ``edited``: its fetches held at least two different bodies.  ``deleted``: the latest
    version has no body, but another one had.
    """
    body = comment_body("latest.text", "latest.comment_text")
    return stored_rows(spark, root).select(
        "objectID",
        *[f"latest.{name}" for name in ("story_id", "parent_id", "author", "created_at_i")],
        body.alias("body"),
        "first_fetched",
        F.col("latest.fetched_at").alias("last_fetched"),
        F.coalesce(F.col("least_body") != F.col("greatest_body"), F.lit(False)).alias("edited"),
        (body.isNull() & F.col("least_body").isNotNull()).alias("deleted"),
    )


def follow(spark: SparkSession, fetched: DataFrame, root: str, work_root: str):
    """Bring the store up to date with a stream of fetched comments, then stop; returns the query.

    ``work_root`` holds the stream's progress; with the same one, a restart reads only new files.
    """

    def on_batch(batch: DataFrame, number: int) -> None:
        update(spark, batch, root, f"{work_root}/staged/{number}")

    started = (
        fetched.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{work_root}/stream")
        .trigger(availableNow=True)
        .start()
    )
    started.awaitTermination()
    return started
