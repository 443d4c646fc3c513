"""Each query with DuckDB SQL beside its code must return the same rows (as a multiset) as that SQL."""

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from hiring_signals import jobs
from hiring_signals.oracles import oracle_queries

ORACLES = oracle_queries()
TABLES = ["stories", "comments", "checkpoints", "tech_aliases", "bronze_posts", "search_pages", "thread_items", "model_replies"]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _duck(tables, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def test_every_oracle_names_a_job():
    assert ORACLES, "no oracle SQL found"
    assert all(hasattr(jobs, name) for name in ORACLES)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_sql(spark, tables, name):
    cols, want = _duck(tables, ORACLES[name])
    df = getattr(jobs, name)(spark, tables)
    assert df.columns == cols
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    diff_missing = Counter(want) - Counter(got)
    diff_extra = Counter(got) - Counter(want)
    assert not diff_missing and not diff_extra, (list(diff_missing)[:3], list(diff_extra)[:3])
