"""Silver: one enriched row per distinct post.

Daily runs deduplicate within one day's batches; the backfill deduplicates
across all history and takes each row's run date from its batch file name.

Plan shape: bronze -> drop null texts -> one row per id (shuffle on id) ->
one row per text (shuffle on comment_key) -> row-local extractors ->
technology matching keyed by comment_key, which reuses the comment_key
partitioning, so only the small (comment_key, technology) pairs move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiring_signals.functions import extract
from hiring_signals.operators.dedup import content_key, dedup_id, dedup_text, non_null_text, with_run_date_from_file
from hiring_signals.operators.dictionary import attach_stacks, candidates
from hiring_signals.schemas import SILVER_COLUMNS
from hiring_signals.sources.bronze import for_day


def enrich(
    posts: DataFrame,
    dictionary: DataFrame,
    boundary: str = "word",
    texts: DataFrame | None = None,
) -> DataFrame:
    """Adds original_id, text_clean and the five extracted fields to deduplicated posts.

    ``posts`` needs id, author, text, created_at, run_date and comment_key.
    ``texts`` (comment_key, text) may name a superset of the posts' texts to
    match technologies on; by default the posts themselves.
    """
    text = F.col("text")
    role_list = extract.roles(text)
    enriched = posts.select(
        "id",
        "author",
        "text",
        "created_at",
        F.col("id").alias("original_id"),
        "comment_key",
        F.lower(text).alias("text_clean"),
        extract.company(text).alias("company"),
        extract.work_mode(text).alias("location"),
        role_list.alias("roles"),
        "run_date",
    ).withColumn("seniority", extract.seniority(F.col("roles")))
    if texts is None:
        texts = posts.select("comment_key", "text")
    found = candidates(texts, dictionary, key="comment_key", boundary=boundary)
    return attach_stacks(enriched, found, "comment_key", F.col("text_clean")).select(*SILVER_COLUMNS)


def silver_from(bronze: DataFrame, dictionary: DataFrame, within: tuple[str, ...] = (), **kw) -> DataFrame:
    """Dedup (id, then text) and enrich bronze rows that already carry run_date.

    ``within=("run_date",)`` deduplicates each day separately, as daily runs do.
    """
    by_id = dedup_id(non_null_text(bronze), within)
    # Technologies depend on the text alone: matching the per-id rows lets that branch
    # reuse the id shuffle, and only the words and what they may mean are shuffled again.
    texts = by_id.select(content_key().alias("comment_key"), "text")
    return enrich(dedup_text(by_id, within), dictionary, texts=texts, **kw)


def silver_daily(bronze: DataFrame, dictionary: DataFrame, day: str, **kw) -> DataFrame:
    """Silver rows of one day: that day's batches, deduplicated among themselves, stamped with the day."""
    todays = for_day(bronze, day).withColumn("run_date", F.lit(day).cast("date"))
    return silver_from(todays, dictionary, **kw)


def silver_days(bronze: DataFrame, dictionary: DataFrame, days: list[str], **kw) -> DataFrame:
    """silver_daily for several days at once, in one plan (each day deduplicated on its own)."""
    prefixes = [f"jobs_{d}" for d in days]
    picked = bronze.where(F.substring("file_name", 1, len("jobs_YYYY-MM-DD")).isin(prefixes))
    dated = picked.withColumn("run_date", F.try_to_date(F.substring("file_name", len("jobs_") + 1, 10), "yyyy-MM-dd"))
    return silver_from(dated, dictionary, within=("run_date",), **kw)


def silver_backfill(bronze: DataFrame, dictionary: DataFrame, **kw) -> DataFrame:
    """Silver rows of all history, deduplicated across days; run_date from each kept row's file name."""
    return silver_from(with_run_date_from_file(bronze), dictionary, **kw)
