"""How much discussion each job post draws."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiring_signals.operators.threads import hiring_threads, top_level_comments


def reply_roots(comments: DataFrame) -> DataFrame:
    """The top-level comment above each reply: ``reply``, ``root`` and the ``steps`` between them.

    ``comments`` has one row for each objectID.  Every pass doubles how far each reply looks
    up, so the number of passes grows with the logarithm of the deepest chain.  Replies whose
    chain breaks off or runs in a circle are left out.  Each pass is kept by ``checkpoint()``.
    """
    top = top_level_comments(comments).select("objectID", F.col("objectID").alias("above"), F.lit(0).alias("steps"), F.lit(True).alias("done"))
    replies = comments.where(~F.coalesce(F.col("parent_id") == F.col("story_id"), F.lit(False)))
    below = replies.select("objectID", F.col("parent_id").cast("string").alias("above"), F.lit(1).alias("steps"), F.lit(False).alias("done"))
    chains = top.union(below.where("above is not null")).checkpoint()
    waiting = chains.where("not done").count()
    while waiting:
        higher = chains.select(F.col("objectID").alias("above"), F.col("above").alias("next"), F.col("steps").alias("more"), F.col("done").alias("ends"))
        moved = chains.where("not done").join(higher, "above")
        moved = moved.select("objectID", F.col("next").alias("above"), (F.col("steps") + F.col("more")).alias("steps"), F.col("ends").alias("done"))
        chains = chains.where("done").union(moved).checkpoint()
        before, waiting = waiting, chains.where("not done").count()
        if waiting == before:  # a pass settles some reply unless all that are left lead into circles
            break
    return chains.where("done and steps > 0").select(F.col("objectID").alias("reply"), F.col("above").alias("root"), "steps")


def post_discussion(stories: DataFrame, comments: DataFrame) -> DataFrame:
    """Replies to each job post, at any depth: their number, depth, and who wrote them.

    ``comments`` has one row for each objectID.  ``answers`` counts the replies by the post's
    own author, ``people`` the different authors of the others; unknown authors equal nobody
    and are not counted as people.  Replies are counted by author first, so that a post with
    very many of them reaches its task as one row for each author.
    """
    threads = hiring_threads(stories).select(F.col("objectID").alias("thread_id"))
    posts = top_level_comments(comments).select(
        F.col("objectID").alias("post_id"), F.col("story_id").cast("string").alias("thread_id"), F.col("author").alias("poster")
    )
    authors = comments.select(F.col("objectID").alias("reply"), "author")
    counts = (
        reply_roots(comments)
        .join(authors, "reply")
        .groupBy(F.col("root").alias("post_id"), "author")
        .agg(F.count("*").alias("n"), F.max("steps").alias("steps"))
    )
    own = F.coalesce(F.col("author") == F.col("poster"), F.lit(False))
    return (
        posts.join(threads, "thread_id", "left_semi")
        .join(counts, "post_id", "left")
        .groupBy("post_id", "thread_id")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("replies"),
            F.coalesce(F.max("steps"), F.lit(0)).cast("int").alias("depth"),
            F.coalesce(F.sum(F.when(own, F.col("n"))), F.lit(0)).cast("long").alias("answers"),
            F.count_if(F.col("author").isNotNull() & ~own).alias("people"),
        )
    )
