"""Job posts that fit what job seekers offer."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiring_signals.functions.text import html_to_text, word_count
from hiring_signals.functions.times import utc_date
from hiring_signals.operators import threads as T
from hiring_signals.operators.dictionary import with_tech_stack


def introductions(stories: DataFrame, comments: DataFrame, min_words: int = T.MIN_WORDS, prefix: str = T.HIRING_PREFIX) -> DataFrame:
    """Top-level posts of more than ``min_words`` words: the UTC month of their thread, id, and cleaned text.

    ``comments`` has one row for each objectID, with its ``body``.
    """
    threads = T.hiring_threads(stories, prefix=prefix).select(
        F.col("objectID").alias("thread_id"), F.trunc(utc_date(F.timestamp_seconds("created_at_i")), "month").alias("month")
    )
    posts = T.top_level_comments(comments).where("body is not null")
    joined = posts.join(threads, posts["story_id"].cast("string") == threads["thread_id"])
    cleaned = joined.select("month", F.col("objectID").alias("id"), html_to_text(F.col("body")).alias("text"))
    return cleaned.where(word_count(F.col("text")) > min_words)


def with_stacks(posts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Those :func:`introductions` that name a technology: month, id, tech_stack and the text's fingerprint ``key``."""
    stacked = with_tech_stack(posts.withColumn("key", F.sha2("text", 256)), dictionary, "key", repeated_keys=True)
    return stacked.where(F.size("tech_stack") > 0).select("month", "id", "key", "tech_stack")


PARTS = 4  # into which the job seekers of a month are dealt; each part meets all posts of the month


class BestSets:
    """The ``n`` best sets of each job seeker in one part of a month.

    Sets arrive by size and then by post, so of those that share as many technologies
    the earlier ones are better, and a later one must share more to come in.
    """

    def __init__(self, n: int) -> None:
        self.n, self.offered, self.best, self.names, self.wanted = n, [], [], None, []

    def add_seekers(self, offered: pa.Array) -> None:
        self.offered += offered.to_pylist()

    def add_posts(self, asked: pa.Array, posts: pa.Array) -> None:
        if self.names is None:
            self.names = pa.array(sorted({name for own in self.offered for name in own}), pa.string())
            codes = {name: code for code, name in enumerate(self.names.to_pylist())}
            self.wanted = [[codes[name] for name in own] for own in self.offered]
            self.best = [[] for _ in self.offered]
        named = pc.fill_null(pc.index_in(asked.flatten(), value_set=self.names), -1).to_numpy(zero_copy_only=False)
        order = np.argsort(named, kind="stable")
        owners = np.repeat(np.arange(len(asked)), pc.list_value_length(asked).to_numpy(zero_copy_only=False))[order]
        cuts = np.searchsorted(named[order], np.arange(len(self.names) + 1))
        naming = [owners[start:stop] for start, stop in zip(cuts, cuts[1:])]  # the sets that name each technology
        for i, wanted in enumerate(self.wanted):
            best = self.best[i]
            shared = np.bincount(np.concatenate([naming[code] for code in wanted]), minlength=len(asked))
            found = np.flatnonzero(shared > (best[-1][0] if len(best) == self.n else 0))
            if len(found):
                found = found[np.argsort(-shared[found], kind="stable")[: self.n]].tolist()
                best += [(int(shared[j]), asked[j].as_py(), posts[j].as_py()) for j in found]
                self.best[i] = sorted(best, key=lambda entry: -entry[0])[: self.n]

    def rows(self) -> Iterator[tuple]:
        for offered, best in zip(self.offered, self.best):
            for _, asked, posts in best:
                yield offered, asked, posts


def _best_sets(n: int, names: list[str]):
    """Go through sorted parts of months, job seekers before posts, and return the best sets of each."""

    def batch(month, best: BestSets, kinds: pa.Schema) -> Iterator[pa.RecordBatch]:
        rows = [*best.rows()]
        for start in range(0, len(rows), 10_000):
            offered, asked, posts = zip(*rows[start : start + 10_000])
            values = {"month": [month] * len(offered), "offered": offered, "asked": asked, "posts": posts}
            yield pa.RecordBatch.from_arrays([pa.array(values[name], kinds.field(name).type) for name in names], names=names)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, best, kinds = None, BestSets(n), None
        for given in batches:
            kinds, keys = given.schema, [*zip(*(given.column(x).to_pylist() for x in ("month", "part", "is_post")))]
            cuts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
            for start, stop in zip(cuts, cuts[1:]):
                if start == stop:
                    continue
                month, part, is_post = keys[start]
                if (month, part) != group:
                    if group:
                        yield from batch(group[0], best, kinds)
                    group, best = (month, part), BestSets(n)
                rows = given.slice(start, stop - start)
                if not is_post:
                    best.add_seekers(rows.column("offered"))
                elif best.offered:
                    best.add_posts(rows.column("asked"), rows.column("posts"))
        if group:
            yield from batch(group[0], best, kinds)

    return work


def job_matches(seekers: DataFrame, posts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` posts of the same month that fit each job seeker best: seeker, rank, post, shared, lacking.

    Both inputs are :func:`with_stacks`.  Most ``shared`` technologies come first, then
    fewest ``lacking`` (named by the post alone), then the smallest id.  Posts of a month with
    the same text count once, under the smallest id.

    Sets of technologies are matched, not people: seekers with the same set get the same
    posts, and of posts with the same set only the ``n`` smallest ids can be among the best.
    """
    distinct = posts.groupBy("month", "key").agg(F.min("id").alias("post"), F.any_value("tech_stack").alias("asked"))
    same_set = Window.partitionBy("month", "asked").orderBy("post")
    first = distinct.withColumn("at", F.row_number().over(same_set)).where(F.col("at") <= n)
    asked = first.groupBy("month", "asked").agg(F.sort_array(F.collect_list("post")).alias("posts"))
    offered = seekers.select("month", F.col("tech_stack").alias("offered")).distinct()

    # Pairs of sets are compared where they meet and never stored: there are far more of them than posts.
    part = F.pmod(F.xxhash64("offered"), F.lit(PARTS)).cast("int").alias("part")
    every_part = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")
    met = offered.select("month", part, F.lit(False).alias("is_post"), "offered").unionByName(
        asked.select("month", every_part, F.lit(True).alias("is_post"), "asked", "posts"), allowMissingColumns=True
    )
    by_size = [F.size("asked"), F.get("posts", F.lit(0))]
    met = met.repartition("month", "part").sortWithinPartitions("month", "part", "is_post", *by_size)
    names = ["month", "offered", "asked", "posts"]
    sets = met.mapInArrow(_best_sets(n, names), met.select(*names).schema)

    shared, lacking = F.array_intersect("offered", "asked").alias("shared"), F.array_except("asked", "offered").alias("lacking")
    fits = sets.select("month", "offered", shared, lacking, F.explode("posts").alias("post"))
    best = Window.partitionBy("month", "offered").orderBy(F.size("shared").desc(), F.size("lacking"), "post")
    ranked = fits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    people = seekers.select("month", F.col("tech_stack").alias("offered"), F.col("id").alias("seeker"))
    return people.join(ranked, ["month", "offered"]).select("seeker", "rank", "post", "shared", "lacking")
