"""Deduplication, gold unnesting and reports against brute-force Python over the stored posts."""

import hashlib
import os
from collections import Counter

from pyspark.sql import functions as F

from hiring_signals.functions.times import run_date_from_file
from hiring_signals.operators import dedup as D
from hiring_signals.operators import dictionary as Dict
from hiring_signals.operators import gold as G
from hiring_signals.operators import reports as R
from hiring_signals.plans import silver as S
from hiring_signals.plans.gold import gold_rows


def _key_nulls_last(v):
    return (v is None, v if v is not None else 0)


def _first(rows, group, order):
    best = {}
    for r in rows:
        k = group(r)
        if k not in best or order(r) < order(best[k]):
            best[k] = r
    return best


def _bronze(spark, tables):
    return spark.read.parquet(os.path.join(tables, "bronze_posts.parquet"))


def _model_dedup(spark, tables):
    rows = [r.asDict() for r in D.with_run_date_from_file(_bronze(spark, tables)).collect() if r["text"] is not None]
    by_id = _first(
        rows,
        lambda r: r["id"],
        lambda r: (_key_nulls_last(r["created_at"]), r["text"], _key_nulls_last(r["author"]), _key_nulls_last(r["run_date"])),
    )
    by_text = _first(
        by_id.values(),
        lambda r: r["text"],
        lambda r: (_key_nulls_last(r["created_at"]), r["id"], _key_nulls_last(r["run_date"])),
    )
    return by_id, by_text


def _tuples(rows, cols):
    return sorted(tuple(r[c] for c in cols) for r in rows)


def test_dedup_matches_brute_force(spark, tables):
    by_id, by_text = _model_dedup(spark, tables)
    bronze = D.with_run_date_from_file(D.non_null_text(_bronze(spark, tables)))
    cols = ["id", "author", "text", "created_at", "run_date"]
    got_id = D.dedup_id(bronze).collect()
    assert _tuples(got_id, cols) == _tuples(by_id.values(), cols)
    got_text = D.dedup_text(D.dedup_id(bronze)).collect()
    assert _tuples(got_text, cols) == _tuples(by_text.values(), cols)
    assert all(r["comment_key"] == hashlib.sha256(r["text"].encode()).hexdigest() for r in got_text)


def test_dedup_ignores_partitioning(spark, tables):
    bronze = D.with_run_date_from_file(D.non_null_text(_bronze(spark, tables)))
    a = D.dedup_text(D.dedup_id(bronze.repartition(1))).collect()
    b = D.dedup_text(D.dedup_id(bronze.repartition(7, "text"))).collect()
    cols = ["id", "author", "text", "created_at", "run_date", "comment_key"]
    assert _tuples(a, cols) == _tuples(b, cols)


def test_unnest_cases(spark):
    rows = [("1", ["a", "b"], ["x", "y", "z"]), ("2", [], ["x"]), ("3", ["a"], []), ("4", [], [])]
    df = spark.createDataFrame(rows, "id string, roles array<string>, tech_stack array<string>").select(
        F.lit(None).cast("date").alias("run_date"), "id", F.lit("c").alias("company"), F.lit("l").alias("location"),
        F.lit(None).cast("string").alias("seniority"), F.lit("d").alias("text_clean"), "roles", "tech_stack",
    )
    cols = G.gold_columns(df)
    zipped = sorted((r["job_id"], r["role"] or "", r["tech"] or "") for r in G.unnest_zip(cols).collect())
    assert zipped == [("1", "", "z"), ("1", "a", "x"), ("1", "b", "y"), ("2", "", "x"), ("3", "a", "")]
    crossed = sorted((r["job_id"], r["role"] or "", r["tech"] or "") for r in G.unnest_cross(cols).collect())
    assert crossed == sorted(
        [("1", a, t) for a in "ab" for t in "xyz"] + [("2", "", "x"), ("3", "a", "")]
    )


def test_gold_and_reports_match_brute_force(spark, tables):
    dictionary = Dict.load_dictionary(spark.read.parquet(os.path.join(tables, "tech_aliases.parquet")))
    silver = S.silver_backfill(_bronze(spark, tables), dictionary).cache()
    srows = silver.collect()
    _, by_text = _model_dedup(spark, tables)
    assert sorted(r["id"] for r in srows) == sorted(r["id"] for r in by_text.values())
    want_gold = []
    for r in srows:
        rl, ts = list(r["roles"]), list(r["tech_stack"])
        for i in range(max(len(rl), len(ts))):
            want_gold.append((r["id"], rl[i] if i < len(rl) else None, ts[i] if i < len(ts) else None, r["seniority"]))
    gold = gold_rows(silver).cache()
    got_gold = [(r["job_id"], r["role"], r["tech"], r["seniority"]) for r in gold.collect()]
    def key(t):
        return tuple("" if v is None else v for v in t)

    assert sorted(got_gold, key=key) == sorted(want_gold, key=key)

    techs = Counter(t for _, _, t, _ in want_gold if t is not None)
    assert {r["tech"]: r["count"] for r in R.tech_counts(gold).collect()} == dict(techs)
    top = sorted(techs.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [(r["tech"], r["count"], r["rank"]) for r in R.top_technologies(gold).collect()] == [
        (t, c, i + 1) for i, (t, c) in enumerate(top)
    ]
    sen = Counter(s for _, _, _, s in want_gold if s is not None)
    got_sen = sorted((r["rank"], r["seniority"], r["count"]) for r in R.seniority_distribution(gold).collect())
    assert got_sen == [(i + 1, s, c) for i, (s, c) in enumerate(sorted(sen.items(), key=lambda kv: (-kv[1], kv[0])))]
    companies = Counter(r["company"] for r in srows)
    got_co = sorted((r["rank"], r["company"], r["count"]) for r in R.company_counts(silver).collect())
    assert got_co == [
        (i + 1, c, n) for i, (c, n) in enumerate(sorted(companies.items(), key=lambda kv: (-kv[1], kv[0])))
    ]
    chosen = ["Senior Backend Engineer", "Data Engineer"]
    filtered = G.filter_roles(gold, chosen).collect()
    assert len(filtered) == sum(1 for g in want_gold if g[1] in chosen)
    assert G.filter_roles(gold, []).count() == len(want_gold)
    posts = Counter(t for r in srows if "Data Engineer" in r["roles"] for t in r["tech_stack"])
    assert {r["tech"]: r["posts"] for r in R.tech_post_counts(silver).collect()} == dict(posts)


def test_dense_order_rank_is_exact(spark):
    df = spark.createDataFrame([(i % 7, f"k{i:04d}") for i in range(500)], "n int, k string")
    ranked = R.dense_order_rank(df.repartition(5), [F.col("n").desc(), F.col("k").asc()]).collect()
    want = sorted(((-n, k) for n, k in ((r["n"], r["k"]) for r in df.collect())))
    assert [(-r["n"], r["k"]) for r in sorted(ranked, key=lambda r: r["rank"])] == want
    assert sorted(r["rank"] for r in ranked) == list(range(1, 501))


def test_run_date_column_type(spark, tables):
    df = _bronze(spark, tables).select(run_date_from_file(F.col("file_name")).alias("d"))
    assert dict(df.dtypes)["d"] == "date"
