"""Search-service responses: stored pages flattened into hits, and paged fetching.

A response page is JSON: a ``hits`` array of comment hits plus paging fields
(``nbPages``, ``page``).  Pages are parsed with a declared schema; a page
counts only when its status is 200 and its body is one well-formed JSON object.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiring_signals.functions.text import html_to_text, word_count
from hiring_signals.functions.times import epoch_to_timestamp
from hiring_signals.operators.threads import MIN_WORDS, comment_body
from hiring_signals.schemas import HIT, SEARCH_RESPONSE

HIT_FIELDS = HIT.fieldNames()


def response_hits(pages: DataFrame) -> DataFrame:
    """One row per hit of each valid page: page_id, position, thread_id and the hit's fields."""
    # The reader ignores text behind a JSON object; as a list item such a body is malformed or several items.
    alone = F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit("]"))) == 1
    well_formed = F.json_object_keys(F.col("body")).isNotNull() & alone
    parsed = pages.where((F.col("status") == 200) & well_formed).select(
        "page_id", "thread_id", F.from_json("body", SEARCH_RESPONSE).alias("r")
    )
    hits = parsed.select("page_id", "thread_id", F.posexplode(F.col("r.hits")).alias("position", "hit"))
    return hits.select(
        "page_id",
        F.col("position").cast("int"),
        "thread_id",
        *[F.col(f"hit.{f}").alias(f) for f in HIT_FIELDS],
    )


def page_posts(hits: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Landable posts from flattened hits: top-level posts of the page's thread with a long enough cleaned body.

    One row per objectID, from the greatest page_id that holds it.
    Columns: thread_id, id, author, text, created_at.
    """
    top = hits.where(F.col("parent_id").cast("string") == F.col("thread_id"))
    with_body = top.withColumn("body", comment_body()).where(F.col("body").isNotNull())
    cleaned = with_body.withColumn("clean", html_to_text(F.col("body")))
    long_enough = cleaned.where(word_count(F.col("clean")) > min_words)
    newest_page = Window.partitionBy("objectID").orderBy(F.col("page_id").desc(), F.col("position").desc())
    latest = long_enough.withColumn("_rn", F.row_number().over(newest_page)).where("_rn = 1")
    return latest.select(
        "thread_id",
        F.col("objectID").alias("id"),
        "author",
        F.col("clean").alias("text"),
        epoch_to_timestamp(F.col("created_at_i")).alias("created_at"),
    )


# ---------------------------------------------------------------------------
# Paged fetching.  The transport is supplied by the caller: a factory that
# returns a callable (thread_id, since, page, hits_per_page) -> (status, body).
# Each task builds one transport and walks its threads' pages in order.
# ---------------------------------------------------------------------------

FETCH_SCHEMA = "thread_id string, page int, status int, body string"

Transport = Callable[[str, int, int, int], "tuple[int, str | None]"]


class FetchError(RuntimeError):
    """A page request failed; the run must not advance its checkpoint."""


def _pages_of(transport: Transport, thread_id: str, since: int, hits_per_page: int) -> Iterator[tuple]:
    page = 0
    while True:
        status, body = transport(thread_id, since, page, hits_per_page)
        if status != 200 or body is None:
            raise FetchError(f"thread {thread_id} page {page}: status {status}")
        try:
            payload = json.loads(body)
        except ValueError as err:
            raise FetchError(f"thread {thread_id} page {page}: unreadable body") from err
        yield (thread_id, page, status, body)
        hits = payload.get("hits") or []
        if not hits or page >= int(payload.get("nbPages") or 0) - 1:
            return
        page += 1


def paged_fetch(
    requests: DataFrame,
    transport_factory: Callable[[], Transport],
    hits_per_page: int = 1000,
    parallelism: int | None = None,
) -> DataFrame:
    """Fetches every page of every requested thread; one row per page (thread_id, page, status, body).

    ``requests`` has thread_id and since (epoch seconds; the service returns
    only newer comments).  Paging stops after an empty page or the last page.
    A failed request fails the task, so a retried task refetches its threads
    from page 0; persist the pages before parsing them.  ``parallelism`` caps
    the number of concurrent fetching tasks.
    """
    reqs = requests.select(F.col("thread_id").cast("string"), F.col("since").cast("long"))
    if parallelism:
        reqs = reqs.repartition(parallelism, "thread_id")

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for batch in batches:
            for thread_id, since in zip(batch["thread_id"], batch["since"]):
                for page in _pages_of(transport, thread_id, int(since), hits_per_page):
                    yield pd.DataFrame([page], columns=["thread_id", "page", "status", "body"])

    return reqs.mapInPandas(fetch, FETCH_SCHEMA)
