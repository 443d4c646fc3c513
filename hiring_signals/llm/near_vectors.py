"""Links between near-equal vectors by NN-descent.

Each vector keeps a list of its nearest neighbours found so far.  The neighbours
of one vector are likely neighbours of each other, so they are compared with each
other in turn, and the lists improve until hardly any changes.  Pairs above the
threshold are links as soon as they are compared, whether or not they find a place
in a list.  Vectors whose lists hold nothing but links are then compared with those
of other components, and an audit of some vectors against all others tells whether
another pass is needed.
"""

from __future__ import annotations

from itertools import count
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiring_signals.llm.columns import without
from hiring_signals.llm.components import connected_components
from hiring_signals.sources.storage import fresh_dir

SIMILARITY = 0.95
NEIGHBOURS = 10
LEAF = 32  # vectors compared at once to start the lists
TABLES = 6  # random divisions of the vectors to start from
ROUNDS = 4
BLOCK = 512  # vectors of one component compared at once
AUDITED = 200  # vectors compared with all others to measure recall
RECALL = 0.98


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def unit_rows(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares stay in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def codes(size: int, bits: int, tables: int, seed: int):
    """The side of random planes on which each vector lies, one number for each table."""
    planes = np.random.default_rng(seed).standard_normal((size, tables * bits))

    def work(batches):
        for batch in batches:
            side = (unit_rows(batch.column("vector")) @ planes > 0).reshape(batch.num_rows, tables, bits)
            code = side @ (1 << np.arange(bits))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array(code.tolist(), pa.list_(pa.int64()))], names=["node", "codes"]
            )

    return work


def lowest_reached(linked: np.ndarray) -> np.ndarray:
    """The lowest index that each row reaches by links."""
    lowest = np.arange(len(linked))
    while True:
        lower = np.minimum(lowest, np.where(linked, lowest, len(linked)).min(axis=1))
        if (lower == lowest).all():
            return lowest
        lowest = lower


def compare_groups(most: int, link: float):
    """Compare the vectors of each group with each other, but not inside one ``component``.

    Gives the best ``most`` of each vector that beat its list and, as ``linked``, one
    pair for each vector that reaches another by links.
    """

    def work(table: pa.Table) -> pa.Table:
        group, node = table.column("group").to_numpy(), table.column("node").to_numpy()
        least, rows = table.column("least").to_numpy(), unit_rows(table.column("vector"))
        component = table.column("component").to_numpy()
        order = np.argsort(group, kind="stable")
        found = []
        for part in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            if len(part) < 2:
                continue
            near = rows[part] @ rows[part].T
            near[component[part][:, None] == component[part][None, :]] = -2
            lowest = lowest_reached(near >= link)
            moved = np.flatnonzero(lowest != np.arange(len(part)))
            found.append((node[part][moved], node[part][lowest[moved]], np.full(len(moved), link), np.ones(len(moved), bool)))
            best = np.argsort(-near, axis=1)[:, :most]
            value = np.take_along_axis(near, best, axis=1)
            a, b = np.nonzero((value > least[part][:, None]) & (value > -2))
            found.append((node[part][a], node[part][best[a, b]], value[a, b], np.zeros(len(a), bool)))
        columns = map(np.concatenate, zip(*found)) if found else ([], [], [], [])
        kinds = {"a": pa.int64(), "b": pa.int64(), "near": pa.float64(), "linked": pa.bool_()}
        return pa.table({name: pa.array(values, kind) for (name, kind), values in zip(kinds.items(), columns)})

    return work


def compared(grouped: DataFrame, most: int, link: float) -> DataFrame:
    """Candidates from all groups; several groups share one call."""
    sets = F.pmod(F.col("group"), F.lit(1 << 12))
    return grouped.groupBy(sets.alias("set")).applyInArrow(compare_groups(most, link), "a long, b long, near double, linked boolean")


def best_lists(pairs: DataFrame, most: int) -> DataFrame:
    """The ``most`` nearest neighbours of each vector."""
    pairs = pairs.groupBy("a", "b").agg(F.max("near").alias("near"))
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("near"), "b"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= most)


def salted(rows: DataFrame, keys: list[str], most: int) -> DataFrame:
    """Add ``group``: rows of equal keys, divided at random into groups of about ``most``."""
    sizes = rows.groupBy(*keys).agg(F.ceil(F.count("*") / most).alias("parts"))
    part = F.pmod(F.xxhash64("node", F.lit(5)), F.col("parts"))
    return rows.join(sizes, keys).withColumn("group", F.xxhash64(*keys, part)).drop("parts")


def in_blocks(vectors: DataFrame, groups: DataFrame) -> DataFrame:
    """Vectors with links, their ``component``, its number of ``blocks`` and their ``block``."""
    within = vectors.join(groups, "node")
    blocks = within.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    return within.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))


def link_between(least: float):
    """One link between a block of one component and a block of another, if there is any."""

    def work(table: pa.Table) -> pa.Table:
        rows, node, second = unit_rows(table.column("vector")), table.column("node").to_numpy(), table.column("second").to_numpy(zero_copy_only=False)
        a, b = np.flatnonzero(~second), np.flatnonzero(second)
        i, j = np.nonzero(rows[a] @ rows[b].T >= least)
        return pa.table({"a": pa.array(node[a[i[:1]]], pa.int64()), "b": pa.array(node[b[j[:1]]], pa.int64())})

    return work


def links_between(vectors: DataFrame, groups: DataFrame, neighbours: DataFrame, least: float) -> DataFrame:
    """Links between neighbouring components (``first`` and ``second``), every block compared with every other."""
    dealt = in_blocks(vectors, groups)
    sizes = dealt.select("component", "blocks").distinct()
    sides = []
    for own, other in (("first", "second"), ("second", "first")):
        pairs = neighbours.join(sizes.select(F.col("component").alias(other), F.col("blocks").alias("others")), other)
        held = dealt.join(pairs.withColumn("component", F.col(own)), "component")
        held = held.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
        low, high = ("block", "other") if own == "first" else ("other", "block")
        keys = [F.col("first").alias("c"), F.col("second").alias("d"), F.col(low).alias("low"), F.col(high).alias("high")]
        sides.append(held.select(*keys, "node", "vector", F.lit(own == "second").alias("second")))
    return sides[0].union(sides[1]).groupBy("c", "d", "low", "high").applyInArrow(link_between(least), "a long, b long")


def component_links(least: float):
    """Count the links between two blocks of one component."""

    def work(key: tuple, table: pa.Table) -> pa.Table:
        rows, node = unit_rows(table.column("vector")), table.column("node").to_numpy()
        copies, block = table.column("copies").to_numpy(), table.column("block").to_numpy()
        low, high = key[1].as_py(), key[2].as_py()
        a, b = np.flatnonzero(block == low), np.flatnonzero(block == high)
        linked = (rows[a] @ rows[b].T >= least) & (node[a][:, None] != node[b][None, :])
        links = [(node[a], linked @ copies[b])]
        if low != high:
            links.append((node[b], copies[a] @ linked))
        nodes, counts = map(np.concatenate, zip(*links))
        return pa.table({"node": pa.array(nodes, pa.int64()), "links": pa.array(counts.astype(np.int64))})

    return work


def near_vector_groups(
    rows: DataFrame, vector_id: str, vector: str, least: float = SIMILARITY, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Link vectors whose cosine is ``least`` or more, whatever their other columns.

    Adds ``n_links`` (other rows linked directly), ``component_id`` (smallest id
    reachable by links, the row's own included), ``kept`` (the id is that smallest
    one) and ``audit_recall``; columns of these names are replaced.  Vectors that
    are null or zero, or hold null or non-finite components, link with nothing.  Vectors
    of each length are searched by themselves.  Equal vectors are compared once
    and counted as often as they occur; rows with a null id are left out of links.

    ``audit_recall`` is the share of links of ``AUDITED`` vectors, checked against
    all others, that the search has found, or null if they have none; while it is below
    ``RECALL``, the search goes on with longer lists and new divisions.
    """
    spark, root = rows.sparkSession, fresh_dir(rows.sparkSession, "near-vectors")
    kept = without(rows, ["n_links", "component_id", "kept", "audit_recall", "_vector"])
    good = rows.where(usable(F.col(vector)) & F.col(vector_id).isNotNull())
    distinct = good.groupBy(F.col(vector).alias("vector")).agg(F.min(vector_id).cast("long").alias("node"), F.count("*").alias("copies"))
    distinct.withColumn("size", F.size("vector")).write.partitionBy("size").parquet(f"{root}/vectors")
    kind = distinct.schema["vector"].dataType.simpleString()
    stored = spark.read.schema(f"vector {kind}, node long, copies long, size int").parquet(f"{root}/vectors")
    result = spark.createDataFrame([], f"_vector {kind}, n_links long, component_id long, audit_recall double")
    for size, n in sorted(tuple(row) for row in stored.groupBy("size").count().collect()):
        vectors = spark.read.parquet(f"{root}/vectors/size={size}")
        result = result.union(_linked(vectors, size, n, f"{root}/{size}", least, neighbours))
    own = F.when(usable(F.col(vector)) & F.col(vector_id).isNotNull(), F.col(vector))
    joined = rows.select(*kept).join(result, own == F.col("_vector"), "left")
    component = F.coalesce("component_id", F.col(vector_id).cast("long"))
    return joined.select(
        *kept,
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col(vector_id), F.lit(True)).alias("kept"),
        "audit_recall",
    )


def _linked(vectors: DataFrame, size: int, n: int, root: str, least: float, neighbours: int) -> DataFrame:
    """Links and components of ``n`` different vectors with ``size`` components each."""

    bits = max(1, ceil(log2(max(2, n / LEAF))))
    sample = vectors.orderBy(F.xxhash64("node")).limit(AUDITED).select("node", "vector").toArrow()
    truth = _audit(vectors, sample, least)
    lists, links = None, None
    for attempt in count():
        most = neighbours << attempt
        coded = vectors.mapInArrow(codes(size, bits, TABLES, attempt), "node long, codes array<long>")
        start = salted(coded.select("node", F.posexplode("codes").alias("table", "code")), ["table", "code"], LEAF)
        held = vectors.withColumns({"least": F.lit(-2.0), "component": F.col("node")})
        pairs = _stored(compared(start.join(held, "node"), most, least), f"{root}/start-{attempt}")
        tied = pairs.where("linked").select("a", "b")
        links = tied if links is None else links.union(tied)
        pairs = pairs.where("not linked").drop("linked")
        lists = _stored(best_lists(pairs if lists is None else pairs.union(lists.drop("rank")), most), f"{root}/lists-{attempt}")
        for number in range(ROUNDS):
            worst = lists.groupBy("a").agg(F.when(F.count("*") == most, F.min("near")).otherwise(-2.0).alias("least"))
            around = lists.select(F.col("a").alias("at"), F.col("b").alias("node")).union(
                lists.select(F.col("b").alias("at"), F.col("a").alias("node"))
            )
            grouped = salted(around.distinct(), ["at"], 2 * most)
            held = vectors.join(worst.withColumnRenamed("a", "node"), "node", "left").fillna(-2.0, ["least"])
            new = compared(grouped.join(held.withColumn("component", F.col("node")), "node"), most, least)
            known = lists.select("a", "b", F.lit(False).alias("linked"))
            new = _stored(new.join(known, ["a", "b", "linked"], "left_anti"), f"{root}/new-{attempt}-{number}")
            links = links.union(new.where("linked").select("a", "b"))
            new = new.where("not linked").select("a", "b", "near")
            changed = new.where(F.col("near") >= least).count()
            lists = _stored(best_lists(lists.drop("rank").union(new), most), f"{root}/lists-{attempt}-{number}")
            if changed == 0:
                break
        links = links.union(lists.where(F.col("near") >= least).select("a", "b"))
        groups = connected_components(links)

        # A link that no list shows has two ends whose lists are full of nearer ones.
        full = lists.groupBy("a").agg(F.count("*").alias("n"), F.min("near").alias("last"))
        full = full.where((F.col("n") == most) & (F.col("last") >= least)).select(F.col("a").alias("node"))
        while not full.isEmpty():
            apart = full.join(groups, "node").join(vectors, "node").withColumn("least", F.lit(2 * least - 1))
            start = salted(coded.select("node", F.posexplode("codes").alias("table", "code")).join(full, "node"), ["table", "code"], LEAF)
            near = compared(start.join(apart, "node"), 1, least).select("a", "b")
            ends = [groups.select(F.col("node").alias(x), F.col("component").alias(f"of_{x}")) for x in "ab"]
            near = near.join(ends[0], "a").join(ends[1], "b").where("of_a != of_b")
            near = near.select(F.least("of_a", "of_b").alias("first"), F.greatest("of_a", "of_b").alias("second")).distinct()
            found = links_between(vectors, groups, near.checkpoint(), least).checkpoint()
            if found.isEmpty():
                break
            links = links.union(found)
            groups = connected_components(links)
        recall = _recall(truth, groups)
        if recall is None or recall >= RECALL:
            break

    dealt = in_blocks(vectors, groups)
    others = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    counted = (
        others.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .select("component", "low", "high", "node", "vector", "copies", "block")
        .groupBy("component", "low", "high")
        .applyInArrow(component_links(least), "node long, links long")
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )
    result = vectors.join(counted, "node", "left").join(groups, "node", "left")
    return _stored(result, f"{root}/result").select(
        F.col("vector").alias("_vector"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
        F.lit(recall).cast("double").alias("audit_recall"),
    )


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _audit(vectors: DataFrame, sample: pa.Table, least: float) -> DataFrame:
    """All links of the sampled vectors, by comparing them with every vector."""
    nodes, rows = sample.column("node").to_numpy(), unit_rows(sample.column("vector"))

    def work(batches):
        for batch in batches:
            node = batch.column("node").to_numpy()
            a, b = np.nonzero((unit_rows(batch.column("vector")) @ rows.T >= least) & (node[:, None] != nodes[None, :]))
            yield pa.RecordBatch.from_arrays([pa.array(node[a], pa.int64()), pa.array(nodes[b], pa.int64())], names=["a", "b"])

    return vectors.select("node", "vector").mapInArrow(work, "a long, b long").checkpoint()


def _recall(truth: DataFrame, groups: DataFrame) -> float | None:
    """Share of the links whose ends are in one component; None without a link."""
    a, b = (groups.select(F.col("node").alias(x), F.col("component").alias(f"of_{x}")) for x in "ab")
    same = F.coalesce(F.col("of_a") == F.col("of_b"), F.lit(False)).cast("int")
    return truth.join(a, "a", "left").join(b, "b", "left").agg(F.avg(same)).first()[0]
