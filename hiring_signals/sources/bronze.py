"""Bronze batches: landed posts as JSON.

Layout written here: JSON Lines under ``<root>/run_date=<YYYY-MM-DD>/batch=<label>/``,
appended one batch per ingest run.  The older layout, one indented JSON array
per file named ``jobs_<label>.json``, is read as well.  Either way each row
carries a ``file_name`` naming its batch as ``jobs_<label>.json``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from hiring_signals.functions.times import to_utc_datetime
from hiring_signals.schemas import BRONZE
from hiring_signals.sources.storage import exists

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
BRONZE_COLUMNS = ["id", "author", "text", "created_at"]

# Batches may carry the thread each post came from; readers that do not need it ignore it.
_PARTITIONED = StructType(
    list(BRONZE.fields)
    + [StructField("thread_id", StringType()), StructField("run_date", DateType()), StructField("batch", StringType())]
)


def write_batch(rows: DataFrame, root: str, as_of) -> tuple[str, str]:
    """Lands rows (id, author, text, created_at, optional thread_id) as one batch; returns (run_date, batch label).

    Nothing that has landed before is changed.  Where the batch exists already, from a
    repeated run or from another run at the same ``as_of``, only posts that it lacks are
    added, so posts never land twice and none is lost.  The write goes through Spark's
    commit protocol, so a failure raises and leaves no partial batch; an empty input
    writes no batch folder.
    """
    moment = to_utc_datetime(as_of)
    run_date, label = moment.strftime("%Y-%m-%d"), moment.strftime("%Y-%m-%d-%H-%M-%S")
    cols = BRONZE_COLUMNS + (["thread_id"] if "thread_id" in rows.columns else [])
    spark = rows.sparkSession
    if exists(spark, f"{root}/run_date={run_date}/batch={label}"):
        rows = rows.join(read_batch(spark, root, run_date, label).select("id"), "id", "left_anti")
    labelled = rows.select(*cols).withColumns({"run_date": F.lit(run_date).cast("date"), "batch": F.lit(label)})
    (
        labelled.write.mode("append")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("compression", "gzip")
        .partitionBy("run_date", "batch")
        .json(root)
    )
    return run_date, label


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """Every batch of the partitioned layout, with run_date, batch and file_name columns; none where nothing landed yet."""
    if not exists(spark, root):
        return spark.createDataFrame([], _PARTITIONED).withColumn("file_name", F.lit(""))
    df = (
        spark.read.schema(_PARTITIONED)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("basePath", root)
        .option("mode", "FAILFAST")
        .json(root)
    )
    return df.withColumn("file_name", F.concat(F.lit("jobs_"), F.col("batch"), F.lit(".json")))


def read_batch(spark: SparkSession, root: str, run_date: str, batch: str) -> DataFrame:
    """One batch read back (partition-pruned to its folder)."""
    return read_batches(spark, root).where((F.col("run_date") == F.lit(run_date).cast("date")) & (F.col("batch") == batch))


def read_array_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files ``jobs_*.json`` holding one JSON array each, with each row's file name captured at the scan."""
    return (
        spark.read.schema(BRONZE)
        .option("multiLine", True)
        .option("timeZone", "UTC")
        .option("mode", "FAILFAST")
        .option("pathGlobFilter", "jobs_*.json")
        .json(folder)
        .select(*BRONZE_COLUMNS, F.col("_metadata.file_name").alias("file_name"))
    )


def read_all(spark: SparkSession, root: str | None = None, array_folder: str | None = None) -> DataFrame:
    """All bronze rows from either layout: id, author, text, created_at, file_name."""
    parts = []
    if root is not None:
        parts.append(read_batches(spark, root).select(*BRONZE_COLUMNS, "file_name"))
    if array_folder is not None:
        parts.append(read_array_files(spark, array_folder))
    if not parts:
        raise ValueError("give a partitioned root, an array-file folder, or both")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def for_day(bronze: DataFrame, day: str) -> DataFrame:
    """Rows whose batch file name starts with 'jobs_<day>'."""
    return bronze.where(F.col("file_name").startswith(f"jobs_{day}"))
