"""Extractors against hand-derived cases and against the plain-Python rules on the stored posts."""

import os

import pytest
from pyspark.sql import functions as F

from hiring_signals.functions import extract

CASES = [
    ("Acme (YC W21) | Senior Backend Engineer | Remote", "Acme", "Remote", ["Senior Backend Engineer"], "Senior"),
    ("Acme | Staff Engineer | Product Manager - Growth | Hybrid or remote", "Acme", "Hybrid", ["Staff Engineer", "Product Manager"], "Staff"),
    ("Acme | https://acme.example/lead | Data Scientist | Remote, no onsite", "Acme", "Onsite", [], None),
    ("Acme | SRE Engineer | in person", "Acme", "Not Mentioned", ["SRE Engineer"], "Senior"),
    ("Acme | Internal Tools Developer | WFH", "Acme", "Remote", ["Internal Tools Developer"], "Intern"),
    ("Acme | Berlin - Senior Engineer", "Acme", "Not Mentioned", ["Berlin"], "Mid"),
    ("Acme | - Lead Engineer | Engineering", "Acme", "Not Mentioned", [], None),
    ("Acme - Labs — Architect", "Acme - Labs", "Not Mentioned", [], None),
    ("Acme (EU) - Developer - anywhere", "Acme", "Remote", [], None),
    ("At Acme we build\nTools", "acme we build\ntools", "Not Mentioned", [], None),
    ("We are hiring\nin office", "[UNKNOWN]We are", "Onsite", [], None),
    ("Hello all\nAcme | Engineer", "Hello all\nAcme", "Not Mentioned", [], None),
    ("(Stealth) | Jr Developer | Principal Architect", "", "Not Mentioned", ["Jr Developer", "Principal Architect"], "Principal"),
    ("Acme | Junior SWE | Junior SWE", "Acme", "Not Mentioned", ["Junior SWE", "Junior SWE"], "Junior"),
    ("Acme | Team Lead | Engineering Manager", "Acme", "Not Mentioned", ["Team Lead", "Engineering Manager"], "Lead"),
    ("Acme | Senior Manager", "Acme", "Not Mentioned", ["Senior Manager"], "Manager"),
    ("", "Unknown", "Not Mentioned", [], None),
    (None, "Unknown", "Not Mentioned", [], None),
    # Odd white space: a no-break space and padded fields.
    (" Æther GmbH  |  Staff Engineer  | Zürich", "Æther GmbH", "Not Mentioned", ["Staff Engineer"], "Staff"),
    ("ACME | LEAD_ENGINEER | lead-engineer", "ACME", "Not Mentioned", ["lead-engineer"], "Lead"),
]


def _extract(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    out = df.select(
        "i",
        extract.company(F.col("text")).alias("company"),
        extract.work_mode(F.col("text")).alias("location"),
        extract.roles(F.col("text")).alias("roles"),
        extract.seniority(extract.roles(F.col("text"))).alias("seniority"),
    )
    return {r["i"]: r for r in out.collect()}


def test_hand_cases(spark):
    got = _extract(spark, [c[0] for c in CASES])
    for i, (text, comp, loc, rl, sen) in enumerate(CASES):
        row = got[i]
        assert (row["company"], row["location"], list(row["roles"]), row["seniority"]) == (comp, loc, rl, sen), text


def test_stored_posts_keep_the_laws(spark, tables):
    """Whatever a post says, its fields come from its own text and fit together."""
    bronze = spark.read.parquet(os.path.join(tables, "bronze_posts.parquet")).select("text").distinct()
    texts = [r["text"] for r in bronze.collect()]
    got = _extract(spark, texts)
    for i, text in enumerate(texts):
        row, header = got[i], (text or "").split("\n")[0]
        assert all(role in header and role == role.strip() for role in row["roles"])
        assert (row["seniority"] is None) == (not row["roles"])
        assert row["location"] in {"Onsite", "Hybrid", "Remote", "Not Mentioned"}
        if "|" in header:
            assert header.strip().startswith(row["company"])


@pytest.mark.parametrize(
    "text,company,roles",
    [("Acme\u00a0| x", "Acme", []), ("a | Lead\u2003", "a", ["Lead"]), ("\u3000Co\u3000| Staff", "Co", ["Staff"])],
)
def test_unicode_white_space_is_stripped(spark, text, company, roles):
    got = _extract(spark, [text])[0]
    assert (got["company"], list(got["roles"])) == (company, roles)
