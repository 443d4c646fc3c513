"""Coverage of ingest, recovered posts, and tables that are updated instead of rebuilt.

All threads, comments, posts and replies here are made up for the tests.
"""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hiring_signals import jobs
from hiring_signals.functions.times import run_date_from_file
from hiring_signals.operators import dictionary as Dict
from hiring_signals.operators import replies as Replies
from hiring_signals.operators import threads as T
from hiring_signals.operators.companies import company_hiring_history
from hiring_signals.plans import coverage, ingest, silver_history
from hiring_signals.plans.silver import silver_backfill
from hiring_signals.sources import bronze as B
from hiring_signals.sources import lake
from hiring_signals.streaming import comment_store

STORIES = "objectID string, title string, author string, created_at string, created_at_i long"
COMMENTS = (
    "objectID string, story_id long, parent_id long, author string, text string, comment_text string, "
    "created_at_i long, fetched_at timestamp"
)
BRONZE = "id string, author string, text string, created_at timestamp, file_name string"
MARCH = int(dt.datetime(2025, 3, 1, 0, 30, tzinfo=dt.timezone.utc).timestamp())
LONG = "word " * 60


def at(hours):
    return dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hours)


def epoch(hours):
    return int(at(hours).timestamp())


def stories(spark):
    rows = [("10", T.HIRING_PREFIX + " (March)", T.HIRING_ACCOUNT, None, MARCH), ("11", T.HIRING_PREFIX + " (April)", T.HIRING_ACCOUNT, None, MARCH + 32 * 86400)]
    return spark.createDataFrame(rows, STORIES)


def comments(spark, *rows):
    """Rows (id, hour created or None, hour fetched), with fields to replace."""
    made = []
    for number, created, fetched, *other in rows:
        row = dict(story_id=10, parent_id=10, author="a", text=LONG, comment_text=None, created_at_i=created and epoch(created))
        row |= other[0] if other else {}
        made.append((number, *(row[x] for x in ("story_id", "parent_id", "author", "text", "comment_text", "created_at_i")), at(fetched)))
    return spark.createDataFrame(made, COMMENTS)


def checkpoints(spark, *rows):
    return spark.createDataFrame([("10", value, at(saved)) for value, saved in rows], "thread_id string, checkpoint string, saved_at timestamp")


def rows_of(table, *columns):
    return sorted((tuple(row) for row in table.select(*(columns or table.columns)).collect()), key=repr)


# --- coverage ------------------------------------------------------------------------


def test_comments_meet_the_checkpoint_in_force_when_fetched(spark):
    saved = checkpoints(spark, ("2025-03-01T05:00:00", 10), ("2025-03-01T12:00:00", 20), ("2025-03-01T11:00:00", 20), ("junk", 30))
    fetched = comments(spark, ("before", 1, 9), ("same", 1, 10), ("after", 1, 11), ("tied", 1, 21), ("malformed", 1, 31))
    histories = T.checkpoint_histories(stories(spark), saved)
    since = {row.objectID: row.since for row in T.since_when_fetched(fetched, histories).collect()}
    # A checkpoint saved at the very moment of the fetch does not count yet.
    assert since == {"before": epoch(0), "same": epoch(0), "after": epoch(5), "tied": epoch(12), "malformed": epoch(0)}


def covered(spark):
    fetched = comments(
        spark,
        ("1", 6, 11), ("1", 1, 12), ("2", 4, 11), ("3", 5, 11), ("4", None, 11), ("5", 0, 11, {"created_at_i": 0}),
        ("6", 8, 11, {"text": "short"}), ("7", 8, 11, {"text": ""}), ("8", 8, 11, {"parent_id": 1}), ("9", 8, 11, {"parent_id": None}),
        ("10", 8, 11, {"text": None, "comment_text": LONG}), ("11", 8, 11, {"story_id": 99, "parent_id": 99}),
    )
    return coverage.judged_comments(stories(spark), fetched, checkpoints(spark, ("2025-03-01T05:00:00", 10)))


def test_every_top_level_comment_has_one_outcome(spark):
    found = rows_of(coverage.thread_coverage(stories(spark), covered(spark)))
    # thread, seen, top-level, no body, short, missed, landed
    assert found == [("10", 10, 8, 1, 1, 4, 2), ("11", 0, 0, 0, 0, 0, 0)]


def test_missed_posts_land_once_and_change_nothing_else(spark, workdir):
    root = f"{workdir}/bronze"
    missed = coverage.missed_posts(covered(spark))
    assert rows_of(missed, "thread_id", "id") == [("10", "2"), ("10", "3"), ("10", "4"), ("10", "5")]
    B.write_batch(missed.where("id = '2'"), root, "2025-03-02T06:30:00Z")
    earlier = rows_of(B.read_batches(spark, root))
    for _ in range(2):
        landed = coverage.land_missed(spark, missed, root, "2025-03-03T06:30:00Z")
        assert rows_of(landed, "id") == [("3",), ("4",), ("5",)]
    assert coverage.land_missed(spark, missed, root, "2025-03-04T06:30:00Z").count() == 0
    assert rows_of(B.read_batches(spark, root).where("batch = '2025-03-02-06-30-00'")) == earlier


def test_missed_posts_of_the_tables_equal_the_coverage(spark, tables):
    counts = {row.thread_id: row for row in jobs.thread_coverage(spark, tables).collect()}
    missed = jobs.missed_post_ingest(spark, tables).groupBy("thread_id").count().collect()
    assert {row.thread_id: row["count"] for row in missed} == {i: row.missed for i, row in counts.items() if row.missed}
    assert all(row.top_level == row.no_body + row.short + row.missed + row.landed for row in counts.values())


# --- ingest runs -----------------------------------------------------------------------


def test_runs_at_one_time_share_a_batch_and_lose_nothing(spark, workdir):
    both = comments(spark, ("1", 6, 11), ("2", 7, 11)).union(comments(spark, ("3", 8, 11, {"story_id": 12, "parent_id": 12})))
    threads = stories(spark).union(spark.createDataFrame([("12", T.HIRING_PREFIX, T.HIRING_ACCOUNT, None, MARCH - 86400)], STORIES))
    saved, paths, time = checkpoints(spark, ("2025-03-01T05:00:00", 10)), (f"{workdir}/bronze", f"{workdir}/saved"), "2025-03-02T06:30:00Z"
    daily = ingest.run(spark, threads, both, saved, *paths, time)
    history = ingest.run(spark, threads, both, saved, *paths, time, all_threads=True)
    again = ingest.run(spark, threads, both, saved, *paths, time)
    assert rows_of(daily.rows, "id") == rows_of(again.rows, "id") == [("1",), ("2",)]
    assert rows_of(history.rows, "id") == rows_of(B.read_batches(spark, paths[0]), "id") == [("1",), ("2",), ("3",)]
    assert (daily.landed, history.landed) == (2, 3)
    none = ingest.run(spark, threads, both, checkpoints(spark, ("2025-03-01T09:00:00", 10)), *paths, "2025-03-03T06:30:00Z")
    assert not none.has_data and not none.checkpoints.where("changed").count()


def test_runs_over_new_fetches_equal_runs_over_all(spark, tables, workdir):
    read = lambda name: spark.read.parquet(os.path.join(tables, f"{name}.parquet"))
    threads, fetches = read("stories"), read("comments")
    saved = read("checkpoints").select("thread_id", "checkpoint", "saved_at").where("saved_at < '2025-03-01'")
    times = ["2025-03-02T06:30:00Z", "2025-03-03T06:30:00Z", "2025-03-05T06:30:00Z", "2025-04-02T06:30:00Z"]
    history, last = {"all": saved, "new": saved}, "1970-01-01T00:00:00Z"
    for i, time in enumerate(times):
        paths = {kind: (f"{workdir}/{kind}-bronze", f"{workdir}/{kind}-saved") for kind in history}
        new = fetches.where((F.col("fetched_at") > F.lit(last).cast("timestamp")) & (F.col("fetched_at") <= F.lit(time).cast("timestamp")))
        every = ingest.run(spark, threads, fetches, history["all"], *paths["all"], time)
        only = ingest.run_new_fetches(spark, threads, new, history["new"], f"{workdir}/store", f"{workdir}/stage-{i}", *paths["new"], time)
        assert rows_of(only.rows) == rows_of(every.rows) and rows_of(only.checkpoints) == rows_of(every.checkpoints)
        for kind, done in (("all", every), ("new", only)):
            if done.landed:
                history[kind] = saved.union(spark.read.parquet(paths[kind][1]))
        last = time


def test_current_checkpoint_is_the_last_saved_even_if_malformed(spark):
    saved = checkpoints(spark, ("2025-03-01T05:00:00", 10), ("2025-03-01T04:00:00", 10), ("None", 11), ("2025-03-01T09:00:00", 99))
    look = lambda time: {row.thread_id: (row.checkpoint, row.since) for row in T.checkpoint_lookup(stories(spark), saved, time).collect()}
    assert look(at(10)) == {"10": ("2025-03-01T05:00:00", epoch(5)), "11": (None, epoch(0))}
    assert look(at(12)) == {"10": ("None", epoch(0)), "11": (None, epoch(0))}


# --- comment store ---------------------------------------------------------------------


def plain_store(fetches):
    """Latest version, edits and deletions of each comment, from all its fetches."""
    lowest = lambda value: (value is not None, value if value is not None else 0)
    versions, found = defaultdict(list), set()
    for row in fetches:
        versions[row.objectID].append(row)
    for number, rows in versions.items():
        body = lambda row: row.text or row.comment_text or None
        last = max(rows, key=lambda row: [lowest(row[x]) if x != "fetched_at" else row[x] for x in comment_store.VERSION])
        bodies, times = {body(row) for row in rows} - {None}, [row.fetched_at for row in rows]
        found.add((number, last.story_id, last.parent_id, last.author, last.created_at_i, body(last), min(times), max(times), len(bodies) > 1, body(last) is None and bool(bodies)))
    return found


def test_comment_store_equals_all_fetches(spark, tables):
    fetches = spark.read.parquet(os.path.join(tables, "comments.parquet"))
    stored = jobs.comment_store(spark, tables).collect()
    assert {tuple(row) for row in stored} == plain_store(fetches.collect()) and len({row.objectID for row in stored}) == len(stored)


def test_comment_store_takes_fetches_in_any_order(spark, workdir, monkeypatch):
    monkeypatch.setattr(comment_store, "BUCKET_IDS", 3)
    draw = random.Random(2)
    rows = [(str(draw.randint(0, 9)), 5, draw.randint(6, 12), {"text": draw.choice([None, "", "old", "new"]), "author": draw.choice(["a", None])}) for _ in range(60)]
    rows += [("x1", 5, 6)]
    for i, part in enumerate([rows[:20], rows[10:40], rows[40:], rows[:5], rows[:5]]):
        comment_store.update(spark, comments(spark, *part), f"{workdir}/store", f"{workdir}/stage-{min(i, 3)}")
    stored = comment_store.comments(spark, f"{workdir}/store").collect()
    assert {tuple(row) for row in stored} == plain_store(comments(spark, *rows).collect())


def test_interrupted_replacement_goes_on_from_its_stage(spark, workdir):
    table = lambda *rows: spark.createDataFrame(rows, "id int, day string")
    root, stage = f"{workdir}/table", f"{workdir}/stage"
    lake.replace_partitions(table((1, "a"), (2, "b"), (3, "c")), root, f"{workdir}/first", by="day")
    stored = spark.read.schema("id int, day string").parquet(root)
    new = stored.where("day != 'c'").union(table((4, "a")))
    lake.replace_partitions(new.where("day = 'a'"), root, stage, by="day", values=["a", "c"])
    # Repeated, as after a failure: the new state does not come from the table, which holds it already.
    lake.replace_partitions(new.where("day = 'a'"), root, stage, by="day", values=["a", "c"])
    assert rows_of(spark.read.schema("id int, day string").parquet(root)) == [(1, "a"), (2, "b"), (4, "a")]


# --- silver history --------------------------------------------------------------------


def test_merging_days_equals_a_full_rebuild(spark, workdir):
    draw = random.Random(7)
    posts = []
    for day in range(1, 6):
        for _ in range(25):
            text = f"Firm {draw.randint(1, 12)} | Go Engineer"
            created = None if draw.random() < 0.1 else dt.datetime(2025, 3, draw.randint(1, 5))
            posts.append((str(draw.randint(1, 40)), draw.choice(["a", None]), draw.choice([text, text, None]), created, f"jobs_2025-03-0{day}-06-00-00.json"))
    bronze = spark.createDataFrame([*posts, ("1", "a", "undated", None, "jobs_.json")], BRONZE)
    dictionary = spark.createDataFrame([("go", "Go")], "alias string, standard_name string")
    day_of = run_date_from_file(F.col("file_name"))
    until = lambda day: bronze.where(day_of.isNull() | (day_of <= f"2025-03-0{day}"))
    silver_history.start_history(until(1), dictionary, workdir)
    for day in range(2, 6):
        before = {row.id: tuple(row) for row in lake.read_silver(spark, f"{workdir}/silver").collect()}
        batches = bronze.where(day_of == f"2025-03-0{day}")
        changes = silver_history.merge_day(spark, batches, dictionary, workdir, f"{workdir}/merge-{day}").collect()
        want = {row.id: tuple(row) for row in silver_backfill(until(day), dictionary).collect()}
        assert {row.id: tuple(row) for row in lake.read_silver(spark, f"{workdir}/silver").collect()} == want
        kinds = {i: "added" if i not in before else "removed" if i not in want else "updated" for i in before | want if before.get(i) != want.get(i)}
        assert {row.id: row.change for row in changes} == kinds
        assert all(tuple(row)[1:] == want.get(row.id, before.get(row.id)) for row in changes)
    assert silver_history.merge_day(spark, batches, dictionary, workdir, f"{workdir}/again").count() == 0


# --- companies, replies and reports -------------------------------------------------------


def test_hiring_months_run_over_the_turn_of_the_year(spark):
    months = [(2024, 11), (2024, 12), (2024, 12), (2025, 1), (2025, 3), (2025, 4)]
    posts = [(f"ACME | role {i % 3}" if i % 2 else f"acme | role {i % 3}", dt.datetime(y, m, 28, 23)) for i, (y, m) in enumerate(months)]
    posts += [("acme | role 0", None), ("no header here", dt.datetime(2025, 1, 1)), ("| x", dt.datetime(2025, 1, 1)), ("Solo | x", dt.datetime(2025, 1, 31, 23, 59))]
    found = rows_of(company_hiring_history(spark.createDataFrame(posts, "text string, created_at timestamp")))
    day = lambda y, m: dt.date(y, m, 1)
    assert found == [("acme", 6, 3, day(2024, 11), day(2025, 4), 5, 3), ("solo", 1, 1, day(2025, 1), day(2025, 1), 1, 1)]


REPLIES = "reply_id long, post_id string, model string, requested_at timestamp, reply string, error string"


def test_models_are_audited_against_the_posts(spark):
    posts = spark.createDataFrame([("1", "Acme | C++ Engineer\nc++ and go, c#"), ("2", None)], "id string, text string")
    good = '{"roles": ["C++ Engineer", "Boss", " "], "tech_stack": ["C++", "C", "go", "go", "Go", "Rust"]}'
    replies = [("1", good), ("1", f"Here: {good}"), ("2", good), ("9", f"\n{good} "), ("1", "{"), ("1", None), ("1", "[1]")]
    table = spark.createDataFrame([(i, post, "m", at(i), reply, None) for i, (post, reply) in enumerate(replies)], REPLIES)
    # model, replies, bare, failed, roles, invented roles, technologies, invented technologies
    assert rows_of(Replies.audit_models(table, posts)) == [("m", 7, 3, 3, 4, 2, 10, 4)]


def test_model_fields_come_before_rules(spark):
    columns = "id string, run_date date, text string, company string, location string, roles array<string>, tech_stack array<string>"
    silver = [(str(i), dt.date(2025, 3, 1), "pays $100k", "Rule", "Remote", ["Senior Engineer"], ["Go"]) for i in range(3)]
    replies = [
        (1, "0", "m", at(1), '{"company": "Old", "roles": ["Intern"]}', None),
        (2, "0", "m", at(2), '{"roles": [], "tech_stack": ["GOLANG", "Zig", "go"], "location": "Oslo"}', None),
        (3, "0", "m", at(3), "broken", None),
        (4, "1", "m", at(1), '{"company": "Model", "roles": null, "tech_stack": []}', None),
        (5, "7", "m", at(1), "{}", None),
    ]
    dictionary = spark.createDataFrame([("go", "Go"), ("golang", "Go")], "alias string, standard_name string")
    found = Replies.with_model_fields(spark.createDataFrame(silver, columns), spark.createDataFrame(replies, REPLIES), dictionary)
    assert rows_of(found, "id", "from_model", "company", "place", "roles", "seniority", "tech_stack", "pay_min") == [
        ("0", True, "Rule", "Oslo", [], None, ["Go", "Zig"], 100_000),
        ("1", True, "Model", None, ["Senior Engineer"], "Senior", [], 100_000),
        ("2", False, "Rule", None, ["Senior Engineer"], "Senior", ["Go"], 100_000),
    ]


def test_dashboard_parts_come_from_one_gold_table(spark, tables):
    gold = jobs.gold_build(spark, tables)
    parts = jobs.dashboard_parts(gold)
    assert rows_of(parts["charts"].where("panel = 'technology'"), "label", "count", "rank") == rows_of(jobs.top_technologies(spark, tables))
    assert rows_of(parts["charts"].where("panel = 'seniority'"), "label", "count", "rank") == rows_of(jobs.seniority_distribution(spark, tables))
    assert rows_of(parts["role_options"]) == rows_of(jobs.role_options(spark, tables))
    assert rows_of(parts["job_explorer"]) == rows_of(jobs.job_explorer(spark, tables))


def test_records_and_summary_of_a_run(spark, tables):
    landed = jobs.incremental_ingest(spark, tables).count()
    latest = T.latest_thread(spark.read.parquet(os.path.join(tables, "stories.parquet"))).first()
    assert rows_of(jobs.batch_summary(spark, tables)) == [(latest and latest["objectID"], landed, landed > 0)]
    records = rows_of(jobs.bronze_records(spark, tables))
    fetches = spark.read.parquet(os.path.join(tables, "comments.parquet")).where("coalesce(nullif(text, ''), nullif(comment_text, '')) is not null")
    assert [row[:2] for row in records] == sorted((tuple(row) for row in fetches.select("objectID", "author").collect()), key=repr)
