"""Filter audit, token alignment and product search, against plain restatements.

All texts, labels and vectors here are made up for the tests.
"""

import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hiring_signals.llm import filter_audit, largest_products, token_alignment

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
DOCS = "doc_id long, text string, source string"


def odd_texts(n, seed=1):
    """Texts of short words, white space, symbols and characters of one to four bytes."""
    draw = random.Random(seed)
    parts = [*"ab é東😀\n\t.'s,1▁|>ñﬁA#", " ", " ", " the", " word", "<s>", "<|endoftext|>", "\u0085", " ", "\x00"]
    return [None, "", " ", *("".join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(n))]


# --- filter audit ------------------------------------------------------------------


def plain_failures(rows):
    """Failed filters of each row, by the first occurrence of each text in id order."""
    seen, failed = set(), {}
    for number, text, source in sorted(rows, key=lambda row: row[0]):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed[number] = "".join(
            name
            for name, fails in {
                "A": len(words) < 200,
                "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                "D": re.search(r"[#$%&*|]", text) is not None,
                "E": text in seen,
            }.items()
            if fails
        )
        seen.add(text)
    return failed


def audited_rows(spark, partitions=3):
    draw = random.Random(4)
    texts = odd_texts(60) + [" ".join(f"w{draw.randint(0, k)}" for _ in range(230)) for k in (20, 90, 400, 4000) for _ in range(4)]
    texts += draw.choices(texts, k=80) + ["copied text"] * 50 + ["copied text of one prefix" + "x" * i for i in range(80)]
    rows = [(i, text, draw.choice(["a", "b", None, ""])) for i, text in enumerate(texts)]
    draw.shuffle(rows)
    return rows, spark.createDataFrame(rows, DOCS).repartition(partitions)


def test_texts_are_marked_in_one_pass(spark):
    """Dealing them by ranges would read and mark every text once more, only to find the ranges."""
    failures = filter_audit.filter_failures(audited_rows(spark)[1], "doc_id", "source")
    assert "rangepartitioning" not in failures._jdf.queryExecution().executedPlan().toString().lower()


def test_failed_filters_equal_a_plain_search(spark):
    rows, table = audited_rows(spark)
    found = filter_audit.filter_failures(table, "doc_id", "source").collect()
    masks = {row.id: "".join(x for i, x in enumerate("ABCDE") if row.mask >> i & 1) for row in found}
    assert len(found) == len(rows) and masks == plain_failures(rows)


@pytest.mark.parametrize("limit", [0, 100, 1 << 20])
def test_copies_are_found_whatever_the_size_of_a_trie(spark, monkeypatch, limit):
    monkeypatch.setattr(filter_audit, "LOCAL_BYTES", limit)
    monkeypatch.setattr(filter_audit, "TRIE_BYTES", limit)
    rows, table = audited_rows(spark, 5)
    found = filter_audit.filter_failures(table, "doc_id", "source").where("mask >= 16").collect()
    assert {row.id for row in found} == {number for number, failed in plain_failures(rows).items() if "E" in failed}


def test_every_order_of_filters_equals_a_plain_run(spark):
    rows, table = audited_rows(spark)
    labels = {i: (i % 3 == 0, i % 5 == 0) for i in range(0, len(rows), 2)}
    labelled = spark.createDataFrame([(i, int(g), int(t)) for i, (g, t) in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(table, labelled, "doc_id", "source").collect()
    failed, expected, shapley = plain_failures(rows), {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in ("a", "b", ""):
            for step in range(1, 6):
                expected[part, order, step] = Counter()
        for number, _, source in rows:
            good, toxic = labels.get(number, (False, False))
            for step, name in enumerate(order, 1):
                count = expected[source or "", order, step]
                before = any(x in failed[number] for x in order[: step - 1])
                removed = name in failed[number] and not before
                count["kept"] += not removed and not before
                count["removed"] += removed
                count["redundant"] += name in failed[number] and before
                count["unique_fails"] += failed[number] == name
                count["good_lost"] += removed and good
                count["toxic_lost"] += removed and toxic
                shapley[source or "", name] += removed
    assert len(found) == len(expected)
    for row in found:
        count = expected[row.part, row.filter_order, row.step]
        assert [row[x] for x in filter_audit.RESULT[:6]] == [count[x] for x in filter_audit.RESULT[:6]]
        assert row.shapley == shapley[row.part, row.filter_order[row.step - 1]]


def test_audit_of_odd_rows(spark):
    """Null ids rank last, repeated rows count one by one, clashing columns play no part."""
    rows = [(None, "same"), (1, "same"), (1, "same"), (2, None), (3, ""), (4, "long words " * 100_000)]
    table = spark.createDataFrame([(i, text, None, 1, "x") for i, text in rows], DOCS + ", mask int, part string")
    found = filter_audit.filter_failures(table, "doc_id", "source").collect()
    assert sorted((row.id or 9, row.mask >> 4) for row in found) == [(1, 0), (1, 1), (2, 0), (3, 1), (4, 0), (9, 1)]
    labels = spark.createDataFrame([(1, None, 1), (1, 1, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(table, labels, "doc_id", "source").count() == 600
    assert filter_audit.audit_filters(table.where("false"), labels, "doc_id", "source").count() == 0


# --- token alignment ---------------------------------------------------------------


def plain_alignment(texts):
    """Totals, groups and counts of each text, from whole texts and decoded bytes alone."""
    first, second = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    aligner = token_alignment.Aligner(open(BYTE_LEVEL).read(), open(PIECES, "rb").read())
    found = []
    for text in texts:
        ids = [first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)] if text else [[], []]
        parts = [[decoded[i] for i in x] for decoded, x in zip((aligner.bytes_a, aligner.bytes_b), ids)]
        if not text or any(b"".join(x) != (" " + text).encode() for x in parts):
            found.append((0, 0, "", []))
            continue
        ends = [np.cumsum([*map(len, x)]).tolist() for x in parts]
        groups, links, since = [], [], (0, 0)
        for end in sorted(set(ends[0]) & set(ends[1])):
            until = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append("|".join(",".join(map(str, x[a:b])) for x, a, b in zip(ids, since, until)))
            links.append((ids[0][until[0] - 1], ids[1][until[1] - 1]))
            since = until
        found.append((len(ids[0]), len(ids[1]), ";".join(groups), links))
    counts, best = Counter(link for *_, links in found for link in links), defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [
        (n_a, n_b, len(links), len(links), groups, sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
        for n_a, n_b, groups, links in found
    ]


@pytest.mark.parametrize("fragments", [5, 600_000])
def test_alignment_equals_decoding_whole_texts(spark, monkeypatch, fragments):
    monkeypatch.setattr(token_alignment, "CHUNK_FRAGMENTS", fragments)
    texts = odd_texts(400) + ["plain words, again and again"] * 20
    table = spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], DOCS).repartition(4)
    rows = token_alignment.align_tokens(table, BYTE_LEVEL, PIECES).collect()
    found = {row.doc_id: tuple(row[x] for x in (*token_alignment.TOTALS, "groups", "n_best", "count_sum")) for row in rows}
    assert len(rows) == len(texts) and [found[i] for i in range(len(texts))] == plain_alignment(texts)


def test_alignment_of_odd_rows(spark):
    rows = [(None, "some text"), (1, "some text"), (1, "some text"), (2, None), (3, "long words " * 50_000), (4, "x" * 50_000)]
    table = spark.createDataFrame([(i, text, None, 1, 2, 3) for i, text in rows], DOCS + ", N_A int, chunk int, pairs int")
    found = token_alignment.align_tokens(table, BYTE_LEVEL, PIECES, digest=True).collect()
    assert len(found) == len(rows) and sum(row.n_a == 0 for row in found) == 1
    assert token_alignment.align_tokens(table.where("false"), BYTE_LEVEL, PIECES).collect() == []


# --- product search ----------------------------------------------------------------


def plain_search(rows, most):
    """The best products of every third id, by multiplying all vectors."""
    whole = {i: [int(np.floor(256 * float(x))) for x in vector] for i, vector in rows}
    best = set()
    for query in whole:
        if query % 3 == 0:
            scores = [(-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query and len(v) == len(whole[query])]
            best |= {(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:most], 1)}
    return best


@pytest.mark.parametrize("scale, block", [(1.0, 1 << 20), (0.01, 600), (2e4, 2000)])
def test_products_equal_a_plain_search(spark, monkeypatch, scale, block):
    """With ties, zero vectors, several lengths, and products beyond what a double holds exactly."""
    monkeypatch.setattr(largest_products, "BLOCK_BYTES", block)
    monkeypatch.setattr(largest_products, "HEAD", 10)
    monkeypatch.setattr(largest_products, "SLICE", 16)
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(150, 6)) * scale * draw.lognormal(size=(150, 1))
    rows = [(i, x.tolist()) for i, x in enumerate(np.concatenate([vectors, vectors[:20], np.zeros((5, 6))]))]
    rows += [(i + 500, x.tolist()) for i, x in enumerate(draw.normal(size=(4, 3)))]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>").repartition(3)
    found = largest_products.largest_products(table, "vec_id", "vector", F.col("vec_id") % 3 == 0, 4).collect()
    assert len(found) == len(set(found)) and {tuple(row) for row in found} == plain_search(rows, 4)


def test_search_leaves_odd_vectors_out(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (1, [1.0, 1.0]), (2, None), (3, []), (4, [1.0, None]), (5, [float("nan"), 1.0]), (None, [1.0, 1.0]), (6, [1e30, 1.0]), (7, [float("inf"), 0.0])]
    table = spark.createDataFrame([(*row, 1, 2) for row in rows], "vec_id long, vector array<double>, score int, node int")
    found = largest_products.largest_products(table, "vec_id", "vector", F.lit(True)).collect()
    assert sorted((row.query_id, row.vec_id) for row in found) == [(a, b) for a in (0, 1, 6) for b in (0, 1, 6) if a != b]
    assert largest_products.largest_products(table.where("false"), "vec_id", "vector", F.lit(True)).collect() == []


def test_offsets_in_both_arrays():
    first, second = np.array([3, 1, 3, 9]), np.array([9, 3, 4, 9, 12])
    assert token_alignment.in_both(first, second).tolist() == [3, 9]
    assert token_alignment.in_both(first[:0], second).tolist() == []
