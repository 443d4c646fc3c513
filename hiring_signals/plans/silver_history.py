"""Silver kept up to date day by day, without deduplicating all history again.

Two tables are stored: ``posts``, the first row of each post id, and ``silver``, the
enriched first post of each text.  A day's batches can change the rows of their own ids,
and then only texts that these ids have or had.  Old rows are found by these few ids and
text keys; their texts are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiring_signals.operators.dedup import content_key, dedup_id, dedup_text, non_null_text, with_run_date_from_file
from hiring_signals.plans.silver import enrich
from hiring_signals.schemas import SILVER
from hiring_signals.sources import lake
from hiring_signals.sources.storage import exists

POSTS = "id string, author string, text string, created_at timestamp, comment_key string, run_date date"
POST_COLUMNS = ["id", "author", "text", "created_at", "comment_key", "run_date"]


def _first_posts(rows: DataFrame) -> DataFrame:
    return dedup_id(rows).withColumn("comment_key", content_key()).select(*POST_COLUMNS)


def start_history(bronze: DataFrame, dictionary: DataFrame, root: str) -> None:
    """Build both tables under ``root`` from all given batches."""
    posts = _first_posts(non_null_text(with_run_date_from_file(bronze)))
    lake.write_table(posts, f"{root}/posts")
    stored = bronze.sparkSession.read.schema(POSTS).parquet(f"{root}/posts")
    lake.write_table(enrich(dedup_text(stored), dictionary), f"{root}/silver")


def merge_day(spark: SparkSession, batches: DataFrame, dictionary: DataFrame, root: str, work: str) -> DataFrame:
    """Merge new batches into the tables under ``root`` and return what changed in silver.

    One row for each id whose silver row differs: ``change`` is 'added', 'updated' or 'removed',
    the other columns are those of silver, as they are now, or were for removed ids.  A text that
    silver has under an earlier post is not new.  Afterwards silver equals a full rebuild.

    ``work`` is a folder for this merge alone.  After a failure, call again with the same one: what
    changed is then taken from there.  Merging the same batches once more changes nothing.
    """
    held = spark.read.schema(POSTS).parquet(f"{root}/posts")
    silver = lake.read_silver(spark, f"{root}/silver")
    if not exists(spark, f"{work}/changes/_SUCCESS"):
        fresh = dedup_id(non_null_text(with_run_date_from_file(batches)))
        ids = fresh.select("id")
        old = held.join(ids, "id", "left_semi")
        columns = ["id", "author", "text", "created_at", "run_date"]
        _first_posts(old.select(*columns).union(fresh.select(*columns))).write.mode("overwrite").parquet(f"{work}/posts")
        now = spark.read.schema(POSTS).parquet(f"{work}/posts")

        keys = old.select("comment_key").union(now.select("comment_key")).distinct()
        keys.write.mode("overwrite").parquet(f"{work}/keys")
        keys = spark.read.schema("comment_key string").parquet(f"{work}/keys")
        others = held.join(keys, "comment_key", "left_semi").join(now.select("id"), "id", "left_anti")
        after = enrich(dedup_text(others.select(*POST_COLUMNS).union(now.select(*POST_COLUMNS))), dictionary)
        before = silver.join(keys, "comment_key", "left_semi").select(*SILVER.fieldNames())
        _changes(before, after).write.mode("overwrite").parquet(f"{work}/changes")

    changes = spark.read.parquet(f"{work}/changes")
    now = spark.read.schema(POSTS).parquet(f"{work}/posts")
    present = changes.where("change != 'removed'").select(*SILVER.fieldNames())
    _replace(silver, present, changes.select("id"), f"{root}/silver", f"{work}/silver", changes.select("run_date", "was_on"))
    was_on = held.join(now.select("id"), "id", "left_semi").select("run_date", F.col("run_date").alias("was_on"))
    touched = now.select("run_date", F.col("run_date").alias("was_on")).union(was_on)
    _replace(held, now.select(*held.columns), now.select("id"), f"{root}/posts", f"{work}/staged-posts", touched)
    return changes.select("change", *SILVER.fieldNames())


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that differ between two states of silver, with the ``run_date`` that they had before."""
    names = [name for name in SILVER.fieldNames() if name != "id"]
    a = after.select("id", F.struct(*names).alias("now"))
    b = before.select("id", F.struct(*names).alias("was"))
    change = F.when(F.col("was").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("updated")
    differs = a.join(b, "id", "full").where(~F.col("now").eqNullSafe(F.col("was")))
    shown = differs.select(change.alias("change"), "id", F.coalesce("now", "was").alias("row"), F.coalesce("was", "now")["run_date"].alias("was_on"))
    return shown.select("change", "id", "row.*", "was_on")


def _replace(table: DataFrame, new: DataFrame, gone: DataFrame, root: str, stage: str, days: DataFrame) -> None:
    """Put ``new`` rows in place of those with the ids ``gone``, rewriting only the ``days`` that hold any."""
    pairs = days.distinct().collect()  # a few dates
    touched = {day for pair in pairs for day in pair}
    if not touched:
        return
    on_them = F.col("run_date").isin([day for day in touched if day is not None])
    on_them = F.coalesce(on_them, F.lit(None in touched))
    kept = table.where(on_them).join(gone, "id", "left_anti").select(*new.columns)
    lake.replace_partitions(kept.union(new), root, stage, values=touched)
