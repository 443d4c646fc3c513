"""Ready-to-run jobs over a folder of tables, one per query, each taking (spark, tables_dir).

``tables_dir`` holds one Parquet file or folder per table, named
``<table>.parquet``: stories, comments, checkpoints, tech_aliases,
bronze_posts, search_pages, thread_items and model_replies.  Jobs that write
(bronze batches, silver, gold, exports) write to a fresh folder under the
session's checkpoint directory and return what they read back, so a result
is the stored table, not a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiring_signals.functions import extract
from hiring_signals.functions.text import html_to_text as clean_html
from hiring_signals.functions.text import word_count
from hiring_signals.functions.times import batch_label as batch_label_of
from hiring_signals.functions.times import epoch_to_timestamp as epoch_ts
from hiring_signals.functions.times import month_start as month_start_of
from hiring_signals.functions.times import run_date_from_file as run_date_of
from hiring_signals.operators import dedup as D
from hiring_signals.operators import dictionary as Dict
from hiring_signals.operators import gold as G
from hiring_signals.operators import reports as R
from hiring_signals.operators import threads as T
from hiring_signals.operators import trends as Trends
from hiring_signals.operators.companies import company_hiring_history as hiring_history
from hiring_signals.operators.discussion import post_discussion as discussion
from hiring_signals.operators.matches import job_matches as best_matches
from hiring_signals.operators.matches import introductions, with_stacks
from hiring_signals.operators.replies import audit_models, parse_replies, with_model_fields
from hiring_signals.plans import coverage as Coverage
from hiring_signals.plans import ingest as I
from hiring_signals.plans import silver as S
from hiring_signals.plans import silver_history as History
from hiring_signals.plans.gold import gold_rows
from hiring_signals.sources import bronze as B
from hiring_signals.sources import lake
from hiring_signals.sources import search
from hiring_signals.sources.storage import fresh_dir
from hiring_signals.sources.thread_tree import tree_children
from hiring_signals.streaming import comment_store as Store

AS_OF = T.DEFAULT_AS_OF
DAY = "2025-03-03"
DAY_BEFORE = "2025-03-02"
FORUM_SOURCE = "hackernews"
FORUM_ITEM_URL = "https://news.ycombinator.com/item?id="
DEFAULT_FILTER_ROLES = ("Senior Backend Engineer", "Data Engineer")
DEFAULT_POST_ROLES = ("Data Engineer",)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _dictionary(spark, d):
    return Dict.load_dictionary(table(spark, d, "tech_aliases"))


def _bronze(spark, d):
    return table(spark, d, "bronze_posts")


def _silver(spark, d) -> DataFrame:
    return S.silver_backfill(_bronze(spark, d), _dictionary(spark, d))


def _gold(spark, d) -> DataFrame:
    return gold_rows(_silver(spark, d))


# --- raw responses and snapshots -------------------------------------------------


def response_hits(spark, d):
    return search.response_hits(table(spark, d, "search_pages"))


def search_page_ingest(spark, d):
    return search.page_posts(search.response_hits(table(spark, d, "search_pages")))


def thread_tree_children(spark, d):
    return tree_children(table(spark, d, "thread_items"))


# --- bronze --------------------------------------------------------------------


def _ingest_inputs(spark, d):
    return table(spark, d, "stories"), table(spark, d, "comments"), table(spark, d, "checkpoints")


def bronze_write(spark, d, as_of=AS_OF):
    stories, comments, checkpoints = _ingest_inputs(spark, d)
    lookup = T.checkpoint_lookup(T.latest_thread(stories, as_of), checkpoints, as_of)
    rows = I.new_posts(comments, lookup, as_of).drop("thread_id")
    root = fresh_dir(spark, "bronze")
    run_date, batch = B.write_batch(rows, root, as_of)
    return B.read_batch(spark, root, run_date, batch).select("run_date", "batch", *B.BRONZE_COLUMNS)


def bronze_read_day(spark, d, day=DAY):
    return B.for_day(_bronze(spark, d), day).select("id", "author", "text", "created_at", "file_name")


def bronze_read_all(spark, d):
    return _bronze(spark, d).select("id", "author", "text", "created_at", "file_name")


def run_date_from_file(spark, d):
    names = _bronze(spark, d).select("file_name").distinct()
    return names.select("file_name", run_date_of(F.col("file_name")).alias("run_date"))


def non_null_text(spark, d):
    return D.non_null_text(bronze_read_all(spark, d))


def _dedup_id(spark, d):
    return D.dedup_id(D.with_run_date_from_file(D.non_null_text(_bronze(spark, d))))


def dedup_id(spark, d):
    return _dedup_id(spark, d).select("id", "author", "text", "created_at", "run_date")


def content_key(spark, d):
    return D.non_null_text(_bronze(spark, d)).select("id", "file_name", D.content_key().alias("comment_key"))


def dedup_text(spark, d):
    return D.dedup_text(_dedup_id(spark, d)).select("id", "author", "text", "created_at", "run_date", "comment_key")


def normalized_columns(spark, d):
    rows = D.non_null_text(_bronze(spark, d))
    return rows.select("id", F.col("id").alias("original_id"), "text", F.lower("text").alias("text_clean"))


# --- extractors ----------------------------------------------------------------


def dictionary_load(spark, d):
    """The dictionary, after writing it and, beside it, the aliases it rejects."""
    root, aliases = fresh_dir(spark, "dictionary"), table(spark, d, "tech_aliases")
    Dict.load_dictionary(aliases).write.parquet(f"{root}/aliases")
    Dict.rejected_aliases(aliases).write.parquet(f"{root}/rejected")
    return spark.read.parquet(f"{root}/aliases")


def company(spark, d):
    return _bronze(spark, d).select("id", "file_name", extract.company(F.col("text")).alias("company"))


def work_mode(spark, d):
    return _bronze(spark, d).select("id", "file_name", extract.work_mode(F.col("text")).alias("location"))


def roles(spark, d):
    return _bronze(spark, d).select("id", "file_name", extract.roles(F.col("text")).alias("roles"))


def seniority(spark, d):
    return _bronze(spark, d).select("id", "file_name", extract.seniority(extract.roles(F.col("text"))).alias("seniority"))


def _tech_stack(spark, d, boundary):
    rows = _bronze(spark, d).select("id", "file_name", "text", D.content_key().alias("_k"))
    stacked = Dict.with_tech_stack(rows, _dictionary(spark, d), key="_k", boundary=boundary, repeated_keys=True)
    return stacked.select("id", "file_name", "tech_stack")


def tech_stack(spark, d):
    return _tech_stack(spark, d, "word")


def tech_stack_symbol(spark, d):
    return _tech_stack(spark, d, "symbol")


def dictionary_matches(spark, d):
    posts = D.dedup_text(_dedup_id(spark, d)).select("id", "text")
    return Dict.match_pairs(posts, _dictionary(spark, d), key="id")


# --- silver ----------------------------------------------------------------------


def stamp_run_date(spark, d, day=DAY):
    return B.for_day(_bronze(spark, d), day).select("id", "file_name", F.lit(day).cast("date").alias("run_date"))


def silver_daily(spark, d, day=DAY):
    root = fresh_dir(spark, "silver")
    lake.write_days(S.silver_daily(_bronze(spark, d), _dictionary(spark, d), day), root, [day])
    return lake.read_silver(spark, root)


def silver_backfill(spark, d):
    root = fresh_dir(spark, "silver")
    lake.write_table(_silver(spark, d), root)
    return lake.read_silver(spark, root)


def silver_write(spark, d, first=DAY_BEFORE, second=DAY):
    root = fresh_dir(spark, "silver")
    bronze, dictionary = _bronze(spark, d), _dictionary(spark, d)
    for day in (first, second, first):
        lake.write_partitions(S.silver_daily(bronze, dictionary, day), root)
    return lake.read_silver(spark, root)


def partitioned_read(spark, d):
    root = fresh_dir(spark, "silver")
    lake.write_table(_silver(spark, d), root)
    return lake.read_silver(spark, root)


def run_dates(spark, d):
    return R.run_dates(_silver(spark, d))


def extraction_preview(spark, d, n=50):
    return R.extraction_preview(_silver(spark, d), n)


# --- gold ------------------------------------------------------------------------


def gold_columns(spark, d):
    return G.gold_columns(_silver(spark, d))


def gold_unnest(spark, d):
    return G.unnest_zip(G.gold_columns(_silver(spark, d)))


def gold_cross_pairs(spark, d):
    return gold_rows(_silver(spark, d), pairing="cross")


def gold_build(spark, d, day=None):
    root = fresh_dir(spark, "gold")
    rows = gold_rows(_silver(spark, d), day)
    if day:
        lake.write_days(rows, root, [day])
    else:
        lake.write_table(rows, root)
    return lake.read_gold(spark, root)


def gold_write(spark, d, first_day=DAY):
    root = fresh_dir(spark, "gold")
    bronze, dictionary = _bronze(spark, d), _dictionary(spark, d)
    lake.write_partitions(gold_rows(S.silver_daily(bronze, dictionary, first_day)), root)
    lake.write_partitions(gold_rows(S.silver_backfill(bronze, dictionary)), root)
    return lake.read_gold(spark, root)


# --- reports -----------------------------------------------------------------------


def role_options(spark, d):
    # Every role of silver stands in gold, whatever technologies it is paired with.
    return R.role_options(_silver(spark, d).select(F.explode("roles").alias("role")))


def filter_roles(spark, d, roles=DEFAULT_FILTER_ROLES):
    return G.filter_roles(_gold(spark, d), roles)


def tech_counts(spark, d, roles=()):
    return R.tech_counts(_gold(spark, d), roles)


def top_technologies(spark, d, roles=()):
    return R.top_technologies(_gold(spark, d), roles)


def seniority_distribution(spark, d, roles=()):
    return R.seniority_distribution(_gold(spark, d), roles)


def job_explorer(spark, d, roles=()):
    return R.job_explorer(_gold(spark, d), roles)


def company_counts(spark, d):
    return R.company_counts(_silver(spark, d))


def work_mode_counts(spark, d):
    return R.work_mode_counts(_silver(spark, d))


def tech_post_counts(spark, d, roles=DEFAULT_POST_ROLES):
    return R.tech_post_counts(_silver(spark, d), roles)


def seniority_post_counts(spark, d):
    return R.seniority_post_counts(_silver(spark, d))


# --- threads, checkpoints and comments ------------------------------------------------


def hiring_threads(spark, d):
    return T.hiring_threads(table(spark, d, "stories")).select("objectID", "title", "author", "created_at_i")


def latest_thread(spark, d, as_of=AS_OF):
    return T.latest_thread(table(spark, d, "stories"), as_of).select("objectID", "title", "created_at_i")


def thread_records(spark, d, source=FORUM_SOURCE, url_prefix=FORUM_ITEM_URL):
    return T.thread_records(table(spark, d, "stories"), source, url_prefix)


def checkpoint_to_epoch(spark, d, as_of=AS_OF):
    return T.checkpoint_values(table(spark, d, "checkpoints"), as_of)


def month_start(spark, d):
    cps = table(spark, d, "checkpoints")
    return cps.select("thread_id", "saved_at", month_start_of(F.col("saved_at")).alias("month_start"))


def checkpoint_lookup(spark, d, as_of=AS_OF):
    threads = T.hiring_threads(table(spark, d, "stories"))
    return T.checkpoint_lookup(threads, table(spark, d, "checkpoints"), as_of)


def thread_comments(spark, d, as_of=AS_OF):
    thread = T.latest_thread(table(spark, d, "stories"), as_of).select(F.col("objectID").alias("thread_id"))
    return T.thread_comments(table(spark, d, "comments"), thread)


def since_checkpoint(spark, d, as_of=AS_OF):
    lookup = checkpoint_lookup(spark, d, as_of)
    kept = T.since_checkpoint(table(spark, d, "comments"), lookup)
    return kept.select("objectID", "story_id", "parent_id", "created_at_i", "fetched_at")


def top_level_comments(spark, d):
    kept = T.top_level_comments(table(spark, d, "comments"))
    return kept.select("objectID", "story_id", "parent_id", "author", "created_at_i", "fetched_at")


def comment_body(spark, d):
    return T.with_body(table(spark, d, "comments")).select("objectID", "fetched_at", "body")


def html_to_text(spark, d):
    bodies = comment_body(spark, d)
    return bodies.select("objectID", "fetched_at", clean_html(F.col("body")).alias("clean"))


def min_words(spark, d, n=T.MIN_WORDS):
    cleaned = html_to_text(spark, d).withColumn("words", word_count(F.col("clean")))
    return cleaned.where(F.col("words") > n)


def epoch_to_timestamp(spark, d):
    comments = table(spark, d, "comments")
    return comments.select("objectID", "created_at_i", epoch_ts(F.col("created_at_i")).alias("created_at_ts"))


def bronze_records(spark, d):
    rows = T.with_body(table(spark, d, "comments")).withColumn("clean", clean_html(F.col("body")))
    return T.as_bronze(rows)


def batch_label(spark, d):
    times = table(spark, d, "comments").select("fetched_at").distinct()
    return times.select("fetched_at", batch_label_of(F.col("fetched_at")).alias("batch"))


# --- ingest runs ---------------------------------------------------------------------


def _run(spark, d, as_of=AS_OF, all_threads=False) -> I.IngestRun:
    stories, comments, checkpoints = _ingest_inputs(spark, d)
    work = fresh_dir(spark, "ingest")
    return I.run(
        spark, stories, comments, checkpoints, f"{work}/bronze", f"{work}/checkpoints", as_of, all_threads=all_threads
    )


def incremental_ingest(spark, d, as_of=AS_OF):
    return _run(spark, d, as_of).rows.select(*B.BRONZE_COLUMNS)


def history_ingest(spark, d, as_of=AS_OF):
    return _run(spark, d, as_of, all_threads=True).rows.select("thread_id", *B.BRONZE_COLUMNS)


def checkpoint_advance(spark, d, as_of=AS_OF):
    result = _run(spark, d, as_of)
    every_thread = checkpoint_lookup(spark, d, as_of)
    return I.advance(every_thread, result.rows)


def batch_summary(spark, d, as_of=AS_OF):
    result = _run(spark, d, as_of)
    thread = T.latest_thread(table(spark, d, "stories"), as_of).select(F.col("objectID").alias("thread_id"))
    one = spark.range(1).join(thread, how="left")
    return one.select(
        "thread_id", F.lit(result.landed).cast("long").alias("landed"), F.lit(result.has_data).alias("has_data")
    )


def incremental_replay(spark, d, first_day="2025-03-02", last_day="2025-03-31"):
    stories, comments, checkpoints = _ingest_inputs(spark, d)
    work = fresh_dir(spark, "replay")
    return I.replay(spark, stories, comments, checkpoints, f"{work}/bronze", f"{work}/checkpoints", first_day, last_day)


# --- model replies ---------------------------------------------------------------------


def llm_reply_parse(spark, d):
    return parse_replies(table(spark, d, "model_replies"))


def model_reply_audit(spark, d):
    return audit_models(table(spark, d, "model_replies"), _dedup_id(spark, d))


def dictionary_gaps(spark, d):
    """Good replies are stored first, as parsing them runs in Python and names are read several times."""
    path = fresh_dir(spark, "listed-technologies")
    parse_replies(table(spark, d, "model_replies")).where("ok").select("tech_stack").write.parquet(path)
    posts = D.dedup_text(_dedup_id(spark, d)).select("id", "text")
    return Dict.dictionary_gaps(spark.read.parquet(path), posts, _dictionary(spark, d))


def silver_from_replies(spark, d):
    root = fresh_dir(spark, "silver-from-replies")
    enriched = with_model_fields(_silver(spark, d), table(spark, d, "model_replies"), _dictionary(spark, d))
    lake.write_table(enriched, root)
    return spark.read.schema(enriched.schema).parquet(root).select(enriched.columns)


# --- pay and trends ----------------------------------------------------------------


def post_pay(spark, d):
    return Trends.post_pay(_silver(spark, d))


def pay_by_seniority(spark, d):
    return Trends.pay_by_seniority(_silver(spark, d))


def pay_estimates(spark, d):
    """Stated pay and what it depends on are stored first, as they are read for learning and for estimating."""
    path = fresh_dir(spark, "comparable-pay")
    Trends.comparable_pay(_silver(spark, d)).write.parquet(path)
    return Trends.pay_estimates(spark.read.parquet(path))


def tech_pairs(spark, d):
    """The lists of technologies are stored first, as they are read three times."""
    path = fresh_dir(spark, "tech-stacks")
    _silver(spark, d).select("tech_stack").write.parquet(path)
    return Trends.tech_pairs(spark.read.parquet(path))


def _monthly_posts(spark, d, **chosen):
    """Stored, as the trends read the cleaned posts more than once."""
    path = fresh_dir(spark, "monthly-posts")
    Trends.monthly_posts(table(spark, d, "stories"), table(spark, d, "comments"), **chosen).write.parquet(path)
    return spark.read.parquet(path)


def tech_trend_by_month(spark, d):
    return Trends.tech_trend_by_month(_monthly_posts(spark, d), _dictionary(spark, d))


def skill_supply_demand(spark, d):
    """Job seekers introduce themselves briefly, so their posts count however short."""
    offered = _monthly_posts(spark, d, min_words=0, prefix=T.SEEKER_PREFIX)
    return Trends.skill_supply_demand(_monthly_posts(spark, d), offered, _dictionary(spark, d))


def hiring_trend_by_month(spark, d):
    return Trends.hiring_trend_by_month(_monthly_posts(spark, d))


def dashboard_parts(gold, roles=()) -> dict[str, DataFrame]:
    """All that the dashboard shows, each part read from the same stored gold table."""
    techs = R.top_technologies(gold, roles).select(F.lit("technology").alias("panel"), F.col("tech").alias("label"), "count", "rank")
    levels = R.seniority_distribution(gold, roles).select(F.lit("seniority").alias("panel"), F.col("seniority").alias("label"), "count", "rank")
    return {"charts": techs.unionByName(levels), "role_options": R.role_options(gold), "job_explorer": R.job_explorer(gold, roles)}


def market_dashboard(spark, d, roles=()):
    """Bars and slices of the dashboard's charts, after storing every part of the dashboard."""
    root = fresh_dir(spark, "dashboard")
    for name, part in dashboard_parts(gold_build(spark, d), roles).items():
        part.write.parquet(f"{root}/{name}")
    return spark.read.parquet(f"{root}/charts")


# --- coverage of daily ingest ---------------------------------------------------------


def thread_coverage(spark, d):
    stories, comments, checkpoints = _ingest_inputs(spark, d)
    return Coverage.thread_coverage(stories, Coverage.judged_comments(stories, comments, checkpoints))


def missed_post_ingest(spark, d, as_of=AS_OF):
    """The missed posts, landed beside what daily ingest has landed; a second run adds none."""
    missed = Coverage.missed_posts(Coverage.judged_comments(*_ingest_inputs(spark, d)))
    return Coverage.land_missed(spark, missed, fresh_dir(spark, "recovered"), as_of)


# --- tables kept up to date ------------------------------------------------------------


def comment_store(spark, d):
    """All comments in their latest version, built from the stream of fetches; a second start adds nothing."""
    work = fresh_dir(spark, "comment-store")
    schema = table(spark, d, "comments").schema
    for _ in range(2):
        fetched = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1000).parquet(f"{d.rstrip('/')}/comments.parquet*")
        Store.follow(spark, fetched, f"{work}/comments", f"{work}/progress")
    return Store.comments(spark, f"{work}/comments")


def post_discussion(spark, d):
    """Read from the stored comments, so that only the narrow columns of their latest versions are used."""
    work = fresh_dir(spark, "discussed-comments")
    Store.update(spark, table(spark, d, "comments"), f"{work}/comments", f"{work}/staged")
    return discussion(table(spark, d, "stories"), Store.comments(spark, f"{work}/comments"))


def job_matches(spark, d, n=10):
    """Texts and technologies are stored, as cleaning runs in Python and both are read twice.

    Job seekers introduce themselves briefly, so their posts count however short.
    """
    work = fresh_dir(spark, "job-matches")
    Store.update(spark, table(spark, d, "comments"), f"{work}/comments", f"{work}/staged")
    stories, comments, dictionary = table(spark, d, "stories"), Store.comments(spark, f"{work}/comments"), _dictionary(spark, d)
    for side, chosen in {"posts": {}, "seekers": {"min_words": 0, "prefix": T.SEEKER_PREFIX}}.items():
        introductions(stories, comments, **chosen).write.parquet(f"{work}/{side}-texts")
        with_stacks(spark.read.parquet(f"{work}/{side}-texts"), dictionary).write.parquet(f"{work}/{side}")
    return best_matches(spark.read.parquet(f"{work}/seekers"), spark.read.parquet(f"{work}/posts"), n)


def silver_merge_day(spark, d, day=DAY):
    """What one day's batches change in silver, merged into the history before that day."""
    bronze, dictionary = D.with_run_date_from_file(_bronze(spark, d)), _dictionary(spark, d)
    root = fresh_dir(spark, "silver-history")
    date = F.lit(day).cast("date")
    History.start_history(bronze.where(F.col("run_date").isNull() | (F.col("run_date") < date)), dictionary, root)
    return History.merge_day(spark, bronze.where(F.col("run_date") == date), dictionary, root, f"{root}/merge-{day}")


def company_hiring_history(spark, d):
    return hiring_history(_dedup_id(spark, d))
