"""Search pages, replies, snapshots and ingest runs, on small made-up rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from hiring_signals.functions.text import word_count
from hiring_signals.functions.times import checkpoint_epoch
from hiring_signals.operators import threads as T
from hiring_signals.operators.replies import ask_model, parse_replies
from hiring_signals.plans import ingest as I
from hiring_signals.sources import bronze as B
from hiring_signals.sources import search
from hiring_signals.sources.thread_tree import tree_children

STORY = "objectID string, title string, author string, created_at string, created_at_i long"
COMMENT = (
    "objectID string, story_id long, parent_id long, author string, text string, comment_text string, "
    "created_at_i long, fetched_at timestamp"
)
MARCH = 1740787200  # 2025-03-01T00:00:00Z


def words(n, word="word"):
    return " ".join([word] * n)


def at(day, hour=0):
    return dt.datetime(2025, 3, day, hour, tzinfo=dt.timezone.utc)


def test_only_one_json_object_is_a_response(spark):
    body = json.dumps({"hits": [{"objectID": "1", "parent_id": 7}, {"objectID": "2"}], "nbPages": 1})
    bodies = [(200, body), (200, body + " junk"), (200, body + body), (200, body[:-3]), (500, None), (429, "{}"), (200, f" {body}\n")]
    pages = spark.createDataFrame([(i, "7", 0, s, b) for i, (s, b) in enumerate(bodies)], "page_id long, thread_id string, page int, status int, body string")
    got = [(r["page_id"], r["position"], r["objectID"]) for r in search.response_hits(pages).collect()]
    assert sorted(got) == [(0, 0, "1"), (0, 1, "2"), (6, 0, "1"), (6, 1, "2")]


def test_page_posts_need_51_words_and_take_the_newest_page(spark):
    def page(number, hits):
        return (number, "7", 0, 200, json.dumps({"hits": hits}))

    hit = {"objectID": "a", "parent_id": 7, "text": words(51, "old"), "created_at_i": 0}
    pages = [
        page(1, [hit, hit | {"objectID": "b", "text": words(50)}, hit | {"objectID": "c", "parent_id": 8}]),
        page(2, [hit | {"text": words(51, "new")}]),
    ]
    hits = search.response_hits(spark.createDataFrame(pages, "page_id long, thread_id string, page int, status int, body string"))
    (row,) = search.page_posts(hits).collect()
    assert (row["id"], row["text"].split()[0], row["created_at"]) == ("a", "new", None)


def test_fetching_stops_after_the_last_or_an_empty_page(spark):
    def service():
        return lambda thread, since, page, size: (200, json.dumps({"hits": [1] if page < 2 else [], "nbPages": 2 if thread == "a" else 9}))

    asked = spark.createDataFrame([("a", 0), ("b", 0)], "thread_id string, since long")
    got = sorted((r["thread_id"], r["page"]) for r in search.paged_fetch(asked, service).collect())
    assert got == [("a", 0), ("a", 1), ("b", 0), ("b", 1), ("b", 2)]


def test_replies_are_parsed_strictly(spark):
    fence = "`" * 3
    replies = {
        "plain": '{"roles": ["Dev"], "company": "A", "location": 3}',
        "fenced": f'{fence}json\n{{"company": "A"}}\n{fence}',
        "glued": f'{fence}json\n{{"company": "A"}}{fence}',
        "deep": "[" * 100_000,
        "constant": '{"company": NaN}',
        "surrogate": '{"company": "\\ud83d"}',
        "none": None,
        "empty": "",
    }
    rows = [(i, "p", reply, "down" if reply is None else None) for i, reply in enumerate(replies.values())]
    got = parse_replies(spark.createDataFrame(rows, "reply_id long, post_id string, reply string, error string")).collect()
    by_name = dict(zip(replies, sorted(got, key=lambda r: r["reply_id"])))
    assert {name for name, r in by_name.items() if r["ok"]} == {"plain", "fenced", "surrogate"}
    assert (by_name["plain"]["roles"], by_name["plain"]["location"]) == (["Dev"], None)
    assert by_name["surrogate"]["company"] == "�" and by_name["none"]["error"] == "down"
    assert by_name["deep"]["error"]


def test_thread_children_need_more_than_30_words(spark):
    child = {"id": 1, "type": "comment", "author": "a", "text": words(31), "created_at_i": MARCH, "parent_id": 9, "children": []}
    body = json.dumps({"id": 9, "children": [child, child | {"id": 2, "text": words(30)}, child | {"id": 3, "text": None}]})
    items = spark.createDataFrame([(1, 9, at(1), body)], "snapshot_id long, item_id long, fetched_at timestamp, body string")
    assert [str(r["id"]) for r in tree_children(items).collect()] == ["1"]


@pytest.mark.parametrize("value,valid", [("2024-02-10", True), ("2024-02-10\n", False), ("junk", False), (None, False)])
def test_checkpoint_text(spark, value, valid):
    row = spark.createDataFrame([(value,)], "c string").select(checkpoint_epoch(F.col("c")).alias("e")).first()
    assert (row["e"] is not None) == valid


def test_since_excludes_its_own_second_and_words_are_counted(spark):
    comments = spark.createDataFrame([("a", 7, 100), ("b", 7, 101), ("c", 7, None), ("d", 8, 500)], "objectID string, story_id long, created_at_i long")
    lookup = spark.createDataFrame([("7", 100)], "thread_id string, since long")
    assert [r["objectID"] for r in T.since_checkpoint(comments, lookup).collect()] == ["b"]
    text = spark.createDataFrame([(words(50),), (words(51),), (None,)], "t string")
    assert [r[0] for r in text.select(word_count(F.col("t"))).collect()] == [50, 51, 0]


@pytest.fixture
def forum(spark):
    stories = spark.createDataFrame([("7", "Ask HN: Who is hiring? (March 2025)", "hiring_desk", None, MARCH)], STORY)
    day = 86400

    def comment(name, created, fetched, text=words(60), parent=7):
        return (name, 7, parent, "x", text, None, created, fetched)

    comments = spark.createDataFrame(
        [
            comment("a", MARCH + 10, at(1, 1)),
            comment("short", MARCH + 11, at(1, 1), words(50)),
            comment("reply", MARCH + 12, at(1, 1), parent=1),
            comment("b", MARCH + day + 10, at(2, 1)),
            comment("late", MARCH + 5, at(3, 1)),
            comment("b", MARCH + day + 10, at(3, 2), words(70)),
        ],
        COMMENT,
    )
    checkpoints = spark.createDataFrame([], "thread_id string, checkpoint string, saved_at timestamp")
    return stories, comments, checkpoints


def test_repeated_run_replaces_its_own_batch(spark, forum, workdir):
    stories, comments, checkpoints = forum
    bronze = f"{workdir}/bronze"
    first = I.run(spark, stories, comments, checkpoints, bronze, f"{workdir}/saved", at(1, 6))
    assert first.landed == 1
    for attempt in range(2):  # as when the checkpoint of the first attempt was not saved
        I.run(spark, stories, comments, spark.read.parquet(f"{workdir}/saved"), bronze, f"{workdir}/lost-{attempt}", at(2, 6))
    assert sorted(r["id"] for r in B.read_batches(spark, bronze).collect()) == ["a", "b"]


def test_replay_lands_each_post_on_its_day(spark, forum, workdir):
    stories, comments, checkpoints = forum
    rows = I.replay(spark, stories, comments, checkpoints, f"{workdir}/b", f"{workdir}/c", "2025-03-01", "2025-03-03").collect()
    assert sorted((str(r["run_date"]), r["id"], len(r["text"].split())) for r in rows) == [("2025-03-01", "a", 60), ("2025-03-02", "b", 60)]


def test_each_post_is_asked_once(spark):
    def client():
        return lambda model, prompt: "{}"

    posts = spark.createDataFrame([("1", "x"), ("2", "y")], "id string, text string")
    replies = ask_model(posts, client, "m").collect()
    assert sorted(r["post_id"] for r in replies) == ["1", "2"]
