"""Refresh silver and gold as bronze batch files arrive.

A file stream of bronze rows drives ``foreachBatch``.  A micro-batch only
names the days it touches (from its files' names); each touched day is then
recomputed from all bronze of that day seen so far, never from the new file
alone, and its gold follows.  Seen rows are kept in a store with one folder a
day, rewritten as a whole when files for the day arrive, so its number of files
stays bounded.  The new state of these days is staged under the micro-batch's id
first: a replay after a failure goes on from there and adds no row twice, and the
stream's checkpoint makes a restart skip files already processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampType

from hiring_signals.functions.times import run_date_from_file
from hiring_signals.plans.gold import gold_rows
from hiring_signals.plans.silver import silver_days
from hiring_signals.sources import lake
from hiring_signals.sources.storage import exists

BRONZE_FILE_COLUMNS = ["id", "author", "text", "created_at", "file_name"]

_SEEN_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("author", StringType()),
        StructField("text", StringType()),
        StructField("created_at", TimestampType()),
        StructField("file_name", StringType()),
        StructField("touched_day", DateType()),
    ]
)


def touched_days(batch: DataFrame) -> list[str]:
    """Valid run dates named by the micro-batch's file names (a handful of values per batch)."""
    days = batch.select(run_date_from_file(F.col("file_name")).alias("d")).where("d is not null").distinct()
    return sorted(str(r["d"]) for r in days.collect())


def refresh_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    dictionary: DataFrame,
    work_root: str,
    silver_root: str,
    gold_root: str,
) -> list[str]:
    """Processes one micro-batch; returns the days it refreshed.

    Seen rows are stored by ``touched_day``, so each micro-batch reads back and
    rewrites only the days it touches (partition pruning), not all history; files
    without a valid day touch nothing.
    """
    days = touched_days(batch)
    if not days:
        return days
    day_values = [F.lit(d).cast("date") for d in days]
    seen_root = f"{work_root}/seen"

    def seen_before() -> DataFrame:
        return spark.read.schema(_SEEN_SCHEMA).parquet(seen_root).where(F.col("touched_day").isin(day_values))

    rows = batch.select(*BRONZE_FILE_COLUMNS, run_date_from_file(F.col("file_name")).alias("touched_day"))
    rows = rows.where("touched_day is not null")
    if exists(spark, seen_root):
        rows = rows.unionByName(seen_before())
    lake.replace_partitions(rows, seen_root, f"{work_root}/staged/{batch_id}", by="touched_day")
    seen = seen_before().select(*BRONZE_FILE_COLUMNS)
    # A day's rows only grow as its files arrive, so replacing the days present is enough.
    lake.write_partitions(silver_days(seen, dictionary, days), silver_root)
    fresh_silver = lake.read_silver(spark, silver_root).where(F.col("run_date").isin(day_values))
    lake.write_partitions(gold_rows(fresh_silver), gold_root)
    return days


def start_refresh(
    spark: SparkSession,
    bronze_stream: DataFrame,
    dictionary: DataFrame,
    work_root: str,
    silver_root: str,
    gold_root: str,
):
    """Runs the refresh over every file available now, then stops; returns the finished query.

    ``bronze_stream`` is a streaming DataFrame of bronze rows with file_name.
    ``work_root`` holds the stream checkpoint, the seen-rows store and what each
    micro-batch has staged; reuse it to resume after a restart.
    """
    dictionary = dictionary.cache()

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        refresh_batch(spark, batch, batch_id, dictionary, work_root, silver_root, gold_root)

    query = (
        bronze_stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{work_root}/stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def parquet_bronze_stream(spark: SparkSession, folder: str, schema: StructType, max_files_per_trigger: int = 1) -> DataFrame:
    """A file stream over a folder of Parquet bronze files (schema must include file_name)."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
        .select(*BRONZE_FILE_COLUMNS)
    )
