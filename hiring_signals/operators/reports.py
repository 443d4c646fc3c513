"""Reports over silver and gold: counts, distributions and top-k lists.

Every ranked report orders by a total order (ties broken by the label), so
results are deterministic.  Ranking an unbounded number of groups uses
:func:`dense_order_rank`, which never gathers the groups in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiring_signals.operators.gold import filter_roles


def dense_order_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Adds 1-based positions in a total order without moving all rows to one partition.

    Rows are range-partitioned on the order, numbered inside each partition,
    and offset by the row counts of the partitions before it (a table with
    one row per partition, broadcast back).  The partitioned rows are
    checkpointed to the session's checkpoint directory, so numbering and
    counting read them instead of recomputing the input twice.
    """
    ranged = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    joined = local.join(F.broadcast(offsets), "_part")
    return joined.withColumn(name, (F.coalesce("_before", F.lit(0)) + F.col("_local")).cast("int")).drop(
        "_part", "_local", "_before"
    )


def _small_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    # For results bounded by a fixed small number of rows (a top-k list or a handful of labels).
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def tech_counts(gold: DataFrame, roles: Sequence[str] = ()) -> DataFrame:
    """Gold rows per non-null technology after the role filter."""
    return filter_roles(gold, roles).where(F.col("tech").isNotNull()).groupBy("tech").agg(F.count(F.lit(1)).alias("count"))


def top_technologies(gold: DataFrame, roles: Sequence[str] = (), k: int = 10) -> DataFrame:
    """The k technologies with the most gold rows (ties by name), ranked from 1."""
    order = [F.col("count").desc(), F.col("tech").asc()]
    top = tech_counts(gold, roles).orderBy(*order).limit(k)
    return _small_rank(top, order).select("tech", "count", F.col("rank").cast("int"))


def seniority_distribution(gold: DataFrame, roles: Sequence[str] = ()) -> DataFrame:
    """Gold rows per non-null seniority after the role filter, ranked largest first."""
    counts = (
        filter_roles(gold, roles)
        .where(F.col("seniority").isNotNull())
        .groupBy("seniority")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    # One row per seniority label (eight at most), so a single-partition window is bounded.
    return _small_rank(counts, [F.col("count").desc(), F.col("seniority").asc()]).select("seniority", "count", "rank")


def role_options(gold: DataFrame) -> DataFrame:
    """Distinct non-null roles: the values the role filter offers."""
    return gold.where(F.col("role").isNotNull()).select("role").distinct()


def job_explorer(gold: DataFrame, roles: Sequence[str] = (), n: int = 50) -> DataFrame:
    """The first n gold rows, newest run date first, then job_id, role, tech (nulls first)."""
    order = [
        F.col("run_date").desc_nulls_last(),
        F.col("job_id").asc_nulls_first(),
        F.col("role").asc_nulls_first(),
        F.col("tech").asc_nulls_first(),
    ]
    cols = ["run_date", "company", "location", "role", "tech", "description"]
    top = filter_roles(gold, roles).orderBy(*order).limit(n)
    return _small_rank(top, order).select(F.col("rank").cast("int"), *cols)


def company_counts(silver: DataFrame) -> DataFrame:
    """Posts per extracted company (compared exactly), ranked by count then name."""
    counts = silver.groupBy("company").agg(F.count(F.lit(1)).alias("count"))
    return dense_order_rank(counts, [F.col("count").desc(), F.col("company").asc_nulls_first()]).select(
        "company", "count", "rank"
    )


def work_mode_counts(silver: DataFrame) -> DataFrame:
    """Posts per work mode."""
    return silver.groupBy("location").agg(F.count(F.lit(1)).alias("count"))


def tech_post_counts(silver: DataFrame, roles: Sequence[str] = ("Data Engineer",)) -> DataFrame:
    """Posts per technology among posts listing one of the roles (all posts when the list is empty)."""
    roles = list(roles)
    posts = silver
    if roles:
        wanted = F.array(*[F.lit(r) for r in roles])
        posts = silver.where(F.arrays_overlap(F.coalesce("roles", F.array().cast("array<string>")), wanted))
    techs = posts.select("id", F.explode("tech_stack").alias("tech"))
    # Silver ids are unique and each tech_stack is distinct, so rows are posts.
    return techs.groupBy("tech").agg(F.count(F.lit(1)).alias("posts"))


def seniority_post_counts(silver: DataFrame) -> DataFrame:
    """Posts per seniority level (posts without roles are not counted), ranked largest first."""
    counts = silver.where(F.col("seniority").isNotNull()).groupBy("seniority").agg(F.count(F.lit(1)).alias("posts"))
    return _small_rank(counts, [F.col("posts").desc(), F.col("seniority").asc()]).select("seniority", "posts", "rank")


def run_dates(silver: DataFrame) -> DataFrame:
    """Distinct run dates (null counts as one)."""
    return silver.select("run_date").distinct()


def extraction_preview(silver: DataFrame, n: int = 50) -> DataFrame:
    """The n posts with the smallest ids, with their extracted fields, for review."""
    return silver.orderBy(F.col("id").asc()).limit(n).select("id", "company", "location", "roles", "seniority", "text")
