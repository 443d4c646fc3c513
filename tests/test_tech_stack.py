"""Technology matching: hand cases and a brute-force regex scan over the stored posts."""

import os

import pytest
from pyspark.sql import functions as F

from hiring_signals.operators import dictionary as D

# A small dictionary for the hand cases: alias=canonical name.
TEST_DICTIONARY = [
    ("python", "Python"), ("postgres", "PostgreSQL"), ("postgresql", "PostgreSQL"), ("k8s", "Kubernetes"),
    ("kubernetes", "Kubernetes"), ("go", "Go"), ("c", "C"), ("c++", "C++"), ("r", "R"), ("java", "Java"),
    ("javascript", "JavaScript"), ("react", "React"), ("react native", "React Native"), ("node.js", "Node.js"),
    ("sql", "SQL"), ("sql server", "Microsoft SQL Server"), ("spring-boot", "Spring Boot"), ("rust", "Rust"),
    ("c#", "C#"), (".net", ".NET"),
]

WORD_CASES = [
    ("Postgres and PostgreSQL on k8s", ["Kubernetes", "PostgreSQL"]),
    ("C++ and C# devs", ["C"]),
    ("C++17", ["C", "C++"]),
    ("JavaScript only", ["JavaScript"]),
    ("React Native, Node.js", ["Node.js", "React", "React Native"]),
    ("SQL Server", ["Microsoft SQL Server", "SQL"]),
    ("Spring Boot", []),
    ("go to our R&D lab", ["Go", "R"]),
    ("égo", []),
    ("we use asp.net", [".NET"]),
    (None, []),
]

SYMBOL_CASES = [
    ("c++ and c# devs", ["C#", "C++"]),
    ("c++17", []),
    ("we use .net daily", [".NET"]),
    ("go_lang and go", ["Go"]),
]


def _stacks(spark, texts, aliases, boundary):
    posts = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "id string, text string")
    dictionary = spark.createDataFrame(list(aliases.items()) if isinstance(aliases, dict) else aliases, "alias string, standard_name string")
    out = D.with_tech_stack(posts, dictionary, key="id", boundary=boundary)
    return {int(r["id"]): list(r["tech_stack"]) for r in out.collect()}


@pytest.mark.parametrize("boundary,cases", [("word", WORD_CASES), ("symbol", SYMBOL_CASES)])
def test_hand_cases(spark, boundary, cases):
    got = _stacks(spark, [c[0] for c in cases], TEST_DICTIONARY, boundary)
    for i, (text, want) in enumerate(cases):
        assert got[i] == want, text


def test_alias_with_line_feed_is_not_its_bare_word(spark):
    for boundary in ("word", "symbol"):
        got = _stacks(spark, ["we run kafka here", "kafka\nand more"], [("kafka\n", "Kafka")], boundary)
        assert got[0] == []
    assert _stacks(spark, ["kafka\n, x"], [("kafka\n", "Kafka")], "symbol") == {0: ["Kafka"]}


def test_no_shuffle_carries_text_with_words(spark, data_root):
    """Without broadcasts, only keys and words are dealt out before the join with the dictionary."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        posts = spark.read.parquet(os.path.join(data_root, "sf0.001", "bronze_posts.parquet"))
        dictionary = spark.createDataFrame(TEST_DICTIONARY, "alias string, standard_name string")
        plan = D.with_tech_stack(posts, dictionary, key="id")._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    generated = next(line for line in plan.splitlines() if "Generate explode" in line)
    assert "text" not in generated.split("false,")[-1]


def test_symbol_only_alias(spark):
    got = _stacks(spark, ["a++b and c", "x ++ y"], [("++", "Incr"), ("c", "C")], "word")
    assert got == {0: ["C", "Incr"], 1: []}


def test_dictionary_load(spark, tables):
    raw = spark.read.parquet(os.path.join(tables, "tech_aliases.parquet"))
    got = {r["alias"]: r["standard_name"] for r in D.load_dictionary(raw).collect()}
    names = {}
    for r in raw.where("standard_name is not null").collect():
        names.setdefault(r["name_stack"].lower(), set()).add(r["standard_name"])
    assert got == {alias: min(found) for alias, found in names.items() if len(found) == 1}
    rejected = {r["alias"] for r in D.rejected_aliases(raw).collect()}
    assert rejected.isdisjoint(got)


def test_match_pairs_equal_stacks(spark, tables):
    dictionary = D.load_dictionary(spark.read.parquet(os.path.join(tables, "tech_aliases.parquet")))
    bronze = spark.read.parquet(os.path.join(tables, "bronze_posts.parquet"))
    posts = bronze.select(F.sha2("text", 256).alias("k"), "text").where("text is not null").dropDuplicates(["k"])
    pairs = {(r["k"], r["standard_name"]) for r in D.match_pairs(posts, dictionary, key="k").collect()}
    stacks = D.with_tech_stack(posts, dictionary, key="k").collect()
    assert pairs == {(r["k"], t) for r in stacks for t in r["tech_stack"]}


def test_a_text_gives_each_key_once(spark):
    text = spark.createDataFrame([("go, Go and C++ 東京🚀",)], "text string")
    keys = text.select(D._tokens(F.lower("text"), "word")).first()[0]
    assert sorted(keys) == sorted([" ", "go", ",", "and", "c", "+", "東京", "🚀"])


def test_aliases_that_begin_with_a_space(spark):
    aliases = spark.createDataFrame([(" - ", "Dash"), (" ", "Space")], "alias string, standard_name string")
    posts = spark.createDataFrame([("1", "a - b"), ("2", "a b"), ("3", "a-b")], "id string, text string")
    got = {(row.id, row.standard_name) for row in D.match_pairs(posts, aliases).collect()}
    assert got == {("1", "Dash"), ("2", "Space")}
