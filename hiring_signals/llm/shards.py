"""Random sharding of a corpus by a two-pass external shuffle.

The first pass scatters the records into buckets small enough for memory, the
second shuffles each bucket and writes it.  Read in bucket order, the written
records are in random order, and consecutive runs of them form the shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiring_signals.llm.columns import without

BUCKET_BYTES = 16 << 20
ROW_BYTES = 100  # held in memory for each record besides its text


def write_shards(
    rows: DataFrame,
    path: str,
    size: Column,
    shards: int = 16,
    seed: int = 17,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Shuffle ``rows`` into ``shards`` shards, write them at ``path`` and read them back.

    ``size`` gives a record's bytes, from which the number of buckets follows.
    The result has the columns of ``rows`` plus ``shard`` (from 0) and ``slot``
    (from 0, without gaps in a shard); columns of these names are replaced.
    Shards differ by one row at most.  Records are dealt by their position in the
    input and not by any value, so repeated rows, equal keys and nulls spread
    evenly; the input should be a stored table, whose row order is the same when
    a lost task is run again.  An empty input gives an empty result.

    ``path`` then holds the columns ``bucket``, ``place`` and ``record``; a shard
    is a run of whole buckets but for its ends.  Beside it, ``<path>-starts`` holds
    the number of records before each bucket.
    """
    total = rows.agg(F.sum(F.coalesce(size, F.lit(0)) + ROW_BYTES)).first()[0] or 0
    buckets = max(shards, -(-total // bucket_bytes))

    record = F.struct(*[F.col(f"`{name}`") for name in without(rows, ["shard", "slot"])])
    numbered = rows.select(F.monotonically_increasing_id().alias("at"), record.alias("record"))
    scattered = numbered.select(F.pmod(F.xxhash64(F.lit(seed), "at"), F.lit(buckets)).alias("bucket"), F.struct("at", "record").alias("held"))
    # Records arrive in any order; put back in that of the input, they are shuffled alike in every run.
    arrived = F.array_sort(F.collect_list("held"), lambda a, b: F.signum(a["at"] - b["at"]).cast("int"))
    shuffled = (
        scattered.repartition("bucket")
        .groupBy("bucket")
        .agg(F.shuffle(arrived, F.lit(seed)).alias("records"))
        .select("bucket", F.posexplode("records").alias("place", "held"))
        .select("bucket", "place", "held.record")
    )
    shuffled.write.parquet(path)
    written = rows.sparkSession.read.schema(shuffled.schema).parquet(path)

    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        written.groupBy("bucket")
        .agg(F.count("*").alias("n"))
        .select(
            "bucket",
            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"),
            F.sum("n").over(Window.partitionBy()).alias("total"),
        )
    )
    # Stored, so that Spark knows how small they are and leaves the records where they lie.
    starts.write.parquet(f"{path.rstrip('/')}-starts")
    starts = rows.sparkSession.read.parquet(f"{path.rstrip('/')}-starts")
    return (
        written.join(starts, "bucket")
        .withColumn("at", F.col("start") + F.col("place"))
        .withColumn("shard", F.expr(f"at * {shards} div total"))
        .withColumn("slot", F.expr(f"at - (shard * total + {shards - 1}) div {shards}"))
        .select("record.*", F.col("shard").cast("int").alias("shard"), "slot")
    )
