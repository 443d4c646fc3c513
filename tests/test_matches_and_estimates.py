"""Job matches against brute force, and pay estimates, on small made-up rows and on the tables."""

import datetime as dt
import random
from collections import defaultdict

from hiring_signals import jobs
from hiring_signals.operators.matches import introductions, job_matches, with_stacks

STACKS = "month date, id string, key string, tech_stack array<string>"
PAID = "id string, stated double, seniority string, work_mode string"


def by_hand(seekers, posts, n):
    once = defaultdict(list)
    for month, post, key, stack in posts:
        once[month, key].append((post, stack))
    want = set()
    for month, seeker, _, own in seekers:
        fits = []
        for (when, _), same in once.items():
            post, stack = min(same)
            shared, lacking = sorted(set(own) & set(stack)), sorted(set(stack) - set(own))
            if when == month and shared:
                fits.append((-len(shared), len(lacking), post, tuple(shared), tuple(lacking)))
        want |= {(seeker, rank, post, shared, lacking) for rank, (_, _, post, shared, lacking) in enumerate(sorted(fits)[:n], 1)}
    return want


def as_set(matches):
    return {(row.seeker, row.rank, row.post, tuple(row.shared), tuple(row.lacking)) for row in matches.collect()}


def test_matches_equal_brute_force(spark):
    dice = random.Random(5)
    months = [dt.date(2025, 5, 1), dt.date(2025, 6, 1)]
    stack = lambda: sorted(dice.sample(["Ada", "C", "Go", "Rust", "Zig", "Ökonom"], dice.randint(1, 4)))
    posts = [(dice.choice(months), str(i), f"text {i}", stack()) for i in range(8, 140)]
    posts += [(month, f"{9 + i}0", key, techs) for i, (month, _, key, techs) in enumerate(posts[:30])]  # the same text again
    seekers = [(dice.choice(months), f"s{i}", f"own {i}", stack()) for i in range(40)] + [(months[0], "odd", "x", ["Cobol"])]
    for n in (1, 3, 10):
        got = job_matches(spark.createDataFrame(seekers, STACKS), spark.createDataFrame(posts, STACKS), n)
        assert as_set(got) == by_hand(seekers, posts, n)
    nobody = spark.createDataFrame([], STACKS)
    assert job_matches(nobody, spark.createDataFrame(posts, STACKS)).collect() == []
    assert job_matches(spark.createDataFrame(seekers, STACKS), nobody).collect() == []


def test_pairs_of_sets_are_not_stored(spark):
    """A month has far more pairs of seekers and posts than posts, so only the best may be sorted or moved."""
    month, techs = dt.date(2025, 5, 1), ["Ada", "C", "Go", "Rust", "Zig"]
    posts = [(month, f"{i:03}", f"text {i}", sorted({techs[i % 5], techs[i % 3], techs[i % 4]})) for i in range(60)]
    seekers = [(month, f"s{i}", f"own {i}", sorted({techs[i % 5], techs[i % 2]})) for i in range(20)]
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, 4)  # the posts of a month come in many batches
    try:
        got = job_matches(spark.createDataFrame(seekers, STACKS), spark.createDataFrame(posts, STACKS), 3)
        assert as_set(got) == by_hand(seekers, posts, 3)
    finally:
        spark.conf.set(batch, before)
    assert "explode(offered" not in got._jdf.queryExecution().optimizedPlan().toString()


def test_which_posts_take_part(spark):
    stories = [("1", "Ask HN: Who is hiring? (May 2025)", "hiring_desk", 1746057600), ("2", "Ask HN: Who is hiring?", "other", 1746057600)]
    comments = [("10", 1, 1, "<p>Go dev</p>"), ("11", 1, 10, "Go reply"), ("12", 2, 2, "Go there"), ("13", 1, 1, None), ("14", 1, 1, "cook wanted"), ("15", 1, 1, "Go")]
    posts = introductions(
        spark.createDataFrame(stories, "objectID string, title string, author string, created_at_i long"),
        spark.createDataFrame(comments, "objectID string, story_id long, parent_id long, body string"),
        min_words=1,
    )
    got = with_stacks(posts, spark.createDataFrame([("go", "Go")], "alias string, standard_name string"))
    assert [(row.month, row.id, row.tech_stack) for row in got.collect()] == [(dt.date(2025, 5, 1), "10", ["Go"])]


def test_matches_over_tables(spark, tables):
    ranks = defaultdict(list)
    for row in jobs.job_matches(spark, tables).collect():
        assert row.shared and row.shared == sorted(row.shared) and not set(row.shared) & set(row.lacking)
        ranks[row.seeker].append((row.rank, -len(row.shared), len(row.lacking), row.post))
    for rows in ranks.values():
        assert [row[0] for row in sorted(rows)] == list(range(1, len(rows) + 1)) and len(rows) <= 10
        assert [row[1:] for row in sorted(rows)] == sorted(row[1:] for row in rows)


def test_estimates_over_tables(spark, tables):
    rows = jobs.pay_estimates(spark, tables).collect()
    stated = {row.id: row.pay_min for row in jobs.post_pay(spark, tables).collect() if (row.currency, row.period) == ("USD", "year")}
    assert {row.id: row.stated for row in rows if row.stated is not None} == stated
    assert len({row.id for row in rows}) == len(rows) and all(row.estimate > 0 for row in rows)
