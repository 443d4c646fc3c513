"""Which companies hire month after month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiring_signals.functions.extract import company
from hiring_signals.functions.times import utc_date


def longest_run(months: Column) -> Column:
    """Length of the longest run of consecutive numbers in a sorted array of distinct ones."""
    start = F.struct(F.lit(None).cast("int").alias("last"), F.lit(0).alias("run"), F.lit(0).alias("best"))

    def step(state: Column, month: Column) -> Column:
        run = F.when(month == state["last"] + 1, state["run"] + 1).otherwise(1)
        return F.struct(month.alias("last"), run.alias("run"), F.greatest(state["best"], run).alias("best"))

    return F.aggregate(months, start, step, lambda state: state["best"])


def company_hiring_history(posts: DataFrame) -> DataFrame:
    """Per company: posts, different texts, and the calendar months in which it hires.

    ``posts`` has one row for each post id.  Companies and texts are compared in lower case;
    posts without a company or a time are left out.  A company has at most one entry for each
    month in its list, however often it posts.
    """
    day = utc_date(F.col("created_at"))
    named = posts.where(F.col("created_at").isNotNull()).select(
        F.lower(company(F.col("text"))).alias("company"),
        F.sha2(F.lower("text"), 256).alias("text"),
        (F.year(day) * 12 + F.month(day) - 1).cast("int").alias("month"),
    )
    known = named.where(~F.col("company").isin("", "unknown") & ~F.col("company").startswith("[unknown]"))
    counts = known.groupBy("company").agg(
        F.count("*").alias("posts"), F.count_distinct("text").alias("texts"), F.array_sort(F.collect_set("month")).alias("months")
    )
    first_day = lambda month: F.make_date(F.floor(month / 12).cast("int"), month % 12 + 1, F.lit(1))
    return counts.select(
        "company", "posts", "texts",
        first_day(F.element_at("months", 1)).alias("first_month"),
        first_day(F.element_at("months", -1)).alias("last_month"),
        F.size("months").cast("long").alias("months"),
        longest_run(F.col("months")).cast("long").alias("longest_run"),
    )
