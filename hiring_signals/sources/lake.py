"""Silver and gold tables: Parquet partitioned by ``run_date``.

Writers replace whole partitions and never append to one, so reruns are
idempotent.  Failures raise; nothing is reported as written unless Spark's
commit succeeded.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hiring_signals.schemas import GOLD, SILVER
from hiring_signals.sources.storage import exists


def _balanced(df: DataFrame) -> DataFrame:
    # Few, evenly sized files per day: a rebalance hint lets AQE split large days and merge small ones.
    return df.hint("rebalance", "run_date")


def write_partitions(df: DataFrame, root: str) -> None:
    """Replaces exactly the run_date partitions present in df (dynamic partition overwrite)."""
    (
        _balanced(df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date")
        .parquet(root)
    )


def write_days(df: DataFrame, root: str, days: Iterable[str]) -> None:
    """Replaces the given days' partitions with df's rows for them, emptying a day that has none."""
    for day in days:
        part = df.where(F.col("run_date") == F.lit(day).cast("date")).drop("run_date")
        part.write.mode("overwrite").parquet(f"{root}/run_date={day}")


def write_table(df: DataFrame, root: str) -> None:
    """Replaces the whole table; rows with a null run_date go to the default partition."""
    _balanced(df).write.mode("overwrite").partitionBy("run_date").parquet(root)


def replace_partitions(df: DataFrame, root: str, stage: str, by: str = "run_date", values: Iterable = ()) -> None:
    """Replaces partitions of ``root``, even where ``df`` is computed from what stands in them.

    The rows are first written in full to ``stage``, a folder for this update alone.  If the
    update is repeated after a failure, it goes on from there and does not read ``root``
    again, which may be half replaced by then.  ``values`` names partitions that must be
    replaced even if ``df`` has no row for them.
    """
    spark = df.sparkSession
    staged_here = not exists(spark, f"{stage}/_SUCCESS")
    if staged_here:
        df.hint("rebalance", by).write.mode("overwrite").partitionBy(by).parquet(stage)
    staged = spark.read.schema(df.schema).parquet(stage)
    staged.hint("rebalance", by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(root)
    values = list(values)
    filled = {row[0] for row in staged.select(by).distinct().collect()} if values else set()
    for value in values:
        if value not in filled:
            name = "__HIVE_DEFAULT_PARTITION__" if value is None else value
            staged.where("false").drop(by).write.mode("overwrite").parquet(f"{root}/{by}={name}")


def read_table(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Reads a partitioned table; run_date comes from the folder names (default partition gives null)."""
    return spark.read.schema(schema).option("basePath", root).parquet(root)


def read_silver(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SILVER).select(*SILVER.fieldNames())


def read_gold(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, GOLD).select(*GOLD.fieldNames())


def export_single_file(df: DataFrame, path: str) -> None:
    """Writes df as exactly one Parquet file at path, replacing an earlier export.

    The upstream plan stays parallel; only the final write is one task.
    """
    df.repartition(1).write.mode("overwrite").parquet(path)
