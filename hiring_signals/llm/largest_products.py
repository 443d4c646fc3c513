"""Exact search for the vectors with the largest inner products.

Vectors are taken in order of their length, the longest first, since no product can
exceed the product of two lengths.  Inside a block all vectors are rotated so that
their first coordinates hold most of what they are (the singular vectors of the
block).  A product is then bounded by its sum over these coordinates plus, by the
Cauchy-Schwarz inequality, the lengths of the two remainders.  Only candidates whose
bound reaches a query's worst result so far are multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiring_signals.sources.storage import fresh_dir

SCALE = 256
RESULTS = 5
HEAD = 1024  # longest vectors, from which each query gets its first bound
BLOCK_BYTES = 16 << 20  # of the vectors of one block, as doubles
SLICE = 1024  # candidates and queries multiplied at once
ENERGY = 0.8  # share of the squared lengths that the first coordinates hold
LEAST = np.iinfo(np.int64).min

FOUND = "query long, node long, score long"


def finite(vector: Column) -> Column:
    """Whether a vector has components, all of them finite."""
    each = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(each & (F.size(vector) > 0), F.lit(False))


def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole-numbered vectors with their length, and the quarter of a power of two that it lies in."""
    for batch in batches:
        vectors, counts = batch.column("vector"), batch.column("size").to_numpy()
        if not len(batch):
            continue
        values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
        starts = np.cumsum(counts) - counts
        largest = np.maximum(np.maximum.reduceat(np.abs(values), starts), 1)  # squares stay in range
        norms = largest * np.sqrt(np.add.reduceat((values / np.repeat(largest, counts)) ** 2, starts))
        level = np.floor(4 * np.log2(np.maximum(norms, 0.5))).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), pa.array(values))
        columns = [batch.column("node"), batch.column("asks"), batch.column("size"), pa.array(level), pa.array(norms), lists]
        yield pa.RecordBatch.from_arrays(columns, names=["node", "asks", "size", "level", "norm", "vector"])


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered rows, exact up to the range of a long and cut off there."""
    most = np.abs(a).max() * np.abs(b).max() * a.shape[1]
    if most < 2**53:
        return (a @ b.T).astype(np.int64)
    exact = np.vectorize(int, otypes=[object])
    return np.clip(exact(a) @ exact(b).T, LEAST, np.iinfo(np.int64).max).astype(np.int64)


def best_of(query: np.ndarray, node: np.ndarray, score: np.ndarray, most: int) -> np.ndarray:
    """Places of the best ``most`` results of each query, ordered by query, score and id."""
    order = np.lexsort((node, ~score, query))  # the complement turns the order round, without overflow
    sorted_query = query[order]
    rank = np.arange(len(order)) - np.searchsorted(sorted_query, sorted_query)
    return order[rank < most]


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def search_block(most: int):
    """The best results of some queries among the vectors of one block."""

    def work(queries: pa.Table, block: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0), np.int64)]
        if len(queries) and len(block):
            block = block.take(np.argsort(-block.column("norm").to_numpy(), kind="stable"))
            rows, node, norm = matrix(block.column("vector")), block.column("node").to_numpy(), block.column("norm").to_numpy()
            scaled = rows / max(1.0, norm[0])
            energy, axes = np.linalg.eigh(scaled.T @ scaled)
            axes = axes[:, ::-1]
            width = 1 + int(np.searchsorted(np.cumsum(energy[::-1]), ENERGY * energy.sum()))
            parts = [(rows @ axes[:, :width]), np.linalg.norm(rows @ axes[:, width:], axis=1)]
            for start in range(0, len(queries), SLICE):
                found.append(_search(queries.slice(start, SLICE), rows, node, norm, axes, parts, most))
        query, node, score = np.concatenate(found, axis=1)
        return pa.table({"query": query, "node": node, "score": score})

    return work


def _search(queries: pa.Table, rows, node, norm, axes, parts, most: int) -> np.ndarray:
    asked, own = matrix(queries.column("vector")), queries.column("node").to_numpy()
    length, least = queries.column("norm").to_numpy(), queries.column("least").to_numpy().copy()
    (first, rest), width = parts, parts[0].shape[1]
    asked_first, asked_rest = asked @ axes[:, :width], np.linalg.norm(asked @ axes[:, width:], axis=1)
    best = np.zeros((3, 0), np.int64)  # place of the query, candidate, score
    for start in range(0, len(rows), SLICE):
        part = slice(start, start + SLICE)
        slack = 1e-9 * length * norm[start] + 0.5  # for rounding; products are whole numbers
        alive = np.flatnonzero(length * norm[start] + slack >= least)
        if not len(alive):
            break  # all later vectors are shorter
        bound = asked_first[alive] @ first[part].T + np.outer(asked_rest[alive], rest[part])
        i, j = np.nonzero((bound + slack[alive][:, None] >= least[alive][:, None]) & (own[alive][:, None] != node[part][None, :]))
        if not len(i):
            continue
        some_i, at_i = np.unique(i, return_inverse=True)
        some_j, at_j = np.unique(j, return_inverse=True)
        score = products(asked[alive[some_i]], rows[part][some_j])[at_i, at_j]
        new = np.stack([alive[i], node[part][j], score])
        best = np.concatenate([best, new[:, score >= least[alive[i]]]], axis=1)
        best = best[:, best_of(*best, most)]
        full = np.flatnonzero(np.bincount(best[0], minlength=len(own)) == most)
        worst = np.searchsorted(best[0], full, "right") - 1
        least[full] = np.maximum(least[full], best[2][worst])
    return np.stack([own[best[0]], best[1], best[2]])


def largest_products(rows: DataFrame, vector_id: str, vector: str, is_query: Column, most: int = RESULTS) -> DataFrame:
    """The ``most`` rows with the largest inner products for each query, exactly.

    Components are multiplied by ``SCALE`` and rounded down first, so products are whole
    numbers.  Returns ``query_id``, ``rank`` (from 1), the found row's ``vector_id`` and ``score``;
    ties go to the smaller id.  ``is_query`` marks the queries among the rows; a row does not
    find itself.  Vectors that are null, empty, or hold null or non-finite components take no
    part, nor do rows with a null id, and only vectors with equally many components meet.
    Rows that repeat an id do not find each other and count as one, with their best score.

    Every query first meets the longest vectors, which gives it a least score.  Then it is
    sent to those blocks only whose lengths can reach that score.  Blocks have a bounded
    size: vectors of similar length, divided further by a hash where there are many.
    """
    spark, root = rows.sparkSession, fresh_dir(rows.sparkSession, "largest-products")
    given = rows.where(finite(F.col(vector)) & F.col(vector_id).isNotNull()).select(
        F.col(vector_id).cast("long").alias("node"), F.coalesce(is_query, F.lit(False)).alias("asks"),
        F.size(vector).alias("size"), F.col(vector).alias("vector"),
    )
    schema = "node long, asks boolean, size int, level int, norm double, vector array<double>"
    given.mapInArrow(measured, schema).write.parquet(f"{root}/vectors")
    vectors, asked = (spark.read.schema(schema).parquet(f"{root}/vectors") for _ in range(2))
    asked = asked.where("asks").drop("asks")

    in_block = F.greatest(F.lit(1), F.floor(BLOCK_BYTES / (8 * F.col("size"))))
    parts = F.ceil(F.count("*") / F.first(in_block)).cast("int")
    blocks = vectors.groupBy("size", "level").agg(parts.alias("parts"))
    asking = asked.groupBy("size").agg(parts.alias("sets"))
    share = lambda of, seed: F.pmod(F.xxhash64("node", F.lit(seed)), F.col(of)).cast("int")
    queries = asked.drop("level").join(asking, "size").withColumn("set", share("sets", 1)).drop("sets")

    def searched(queries: DataFrame, held: DataFrame, keys: list[str]) -> DataFrame:
        return queries.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(search_block(most), FOUND)

    longest = F.row_number().over(Window.partitionBy("size").orderBy(F.desc("norm"), "node"))
    head = vectors.withColumn("place", longest).where(F.col("place") <= HEAD).join(asking, "size")
    head = head.withColumn("set", F.explode(F.sequence(F.lit(0), F.col("sets") - 1)))
    first = searched(queries.withColumn("least", F.lit(int(LEAST))), head.select("size", "set", "node", "norm", "vector"), ["size", "set"])
    least = first.groupBy("query").agg(F.when(F.count("*") == most, F.min("score")).alias("least"))
    queries = queries.join(least.withColumnRenamed("query", "node"), "node", "left").fillna({"least": int(LEAST)})

    reach = F.col("norm") * F.pow(F.lit(2.0), (F.col("level") + 1) / 4) * (1 + 1e-9) + 1
    sent = queries.join(blocks, "size").where(reach >= F.col("least")).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    held = vectors.join(blocks, ["size", "level"]).withColumn("part", share("parts", 2)).join(asking, "size")
    held = held.withColumn("set", F.explode(F.sequence(F.lit(0), F.col("sets") - 1)))
    keys = ["size", "set", "level", "part"]
    found = searched(sent.select(*keys, "node", "norm", "vector", "least"), held.select(*keys, "node", "norm", "vector"), keys)

    once = found.groupBy("query", "node").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "node"))
    ranked = once.withColumn("rank", rank).where(F.col("rank") <= most)
    return ranked.select(F.col("query").alias("query_id"), "rank", F.col("node").alias(vector_id), "score")
