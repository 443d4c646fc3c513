"""Discussion, supply and demand, and dictionary gaps on small made-up rows."""

import datetime as dt

from hiring_signals import jobs
from hiring_signals.operators.dictionary import dictionary_gaps
from hiring_signals.operators.discussion import post_discussion

STORIES = "objectID string, title string, author string"
COMMENTS = "objectID string, story_id long, parent_id long, author string"


def test_replies_lead_to_their_post(spark):
    stories = spark.createDataFrame([("1", "Ask HN: Who is hiring? (May 2025)", "hiring_desk"), ("2", "Other", "x")], STORIES)
    chain = [(str(i), 1, i - 1, "boss" if i % 2 else "guest") for i in range(11, 31)]  # twenty steps below post 10
    rows = [
        ("10", 1, 1, "boss"), *chain,
        ("40", 1, 1, None), ("41", 1, 40, None), ("42", 2, 40, "a"), ("43", 1, 40, "a"), ("44", 1, 42, "b"),
        ("50", 1, 1, "quiet"),
        ("60", 2, 2, "x"), ("61", 1, 60, "y"),  # under a post of another thread
        ("70", 1, 71, "c"), ("71", 1, 70, "c"), ("72", 1, 71, "c"), ("73", 1, 73, "c"),  # circles
        ("80", 1, None, "d"), ("81", 1, 80, "d"), ("90", 1, 999, "e"), ("91", 1, 90, "e"), ("92", 1, 91, "e"),
    ]
    got = {tuple(row) for row in post_discussion(stories, spark.createDataFrame(rows, COMMENTS)).collect()}
    assert got == {("10", "1", 20, 20, 10, 1), ("40", "1", 4, 2, 0, 2), ("50", "1", 0, 0, 0, 0)}
    assert post_discussion(stories, spark.createDataFrame([], COMMENTS)).collect() == []


def test_demand_equals_the_monthly_trend(spark, tables):
    trend = {(row.month, row.tech): (row.posts, row.share) for row in jobs.tech_trend_by_month(spark, tables).collect()}
    both = jobs.skill_supply_demand(spark, tables).collect()
    assert {(row.month, row.tech): (row.asked, row.asked_share) for row in both if row.asked} == trend
    assert all(row.asked or row.offered for row in both)


def test_gaps(spark):
    listed = [["Spring Boot ", "spring boot", "Go"], ["spring boot", " ", None], ["C++", "zig", "!!"], ["both js"], None]
    posts = [("1", "Spring Boot and C++"), ("2", "spring booting c++11 bothjs"), ("3", "spring boot !! both js"), ("4", None)]
    aliases = [("go", "Go"), ("spring-boot", "Spring"), ("both-js", "A"), ("both.js", "B"), ("--", "Dash")]
    got = dictionary_gaps(
        spark.createDataFrame([(x,) for x in listed], "tech_stack array<string>"),
        spark.createDataFrame(posts, "id string, text string"),
        spark.createDataFrame(aliases, "alias string, standard_name string"),
    )
    want = {("spring boot", 2, 2, "Spring"), ("c++", 1, 1, None), ("!!", 1, 1, None), ("both js", 1, 1, None)}
    assert {tuple(row) for row in got.collect()} == want


def test_gaps_over_tables(spark, tables):
    rows = jobs.dictionary_gaps(spark, tables).collect()
    known = {row.alias for row in jobs.dictionary_load(spark, tables).collect()}
    assert len({row.name for row in rows}) == len(rows) and not known & {row.name for row in rows}
    assert all(row.posts > 0 and row.replies > 0 for row in rows)
