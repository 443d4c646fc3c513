"""Declared schemas for every stored layer and for the JSON payloads read from raw responses."""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S = StringType()

BRONZE = StructType(
    [
        StructField("id", S),
        StructField("author", S),
        StructField("text", S),
        StructField("created_at", TimestampType()),
    ]
)

SILVER_COLUMNS = [
    "id",
    "author",
    "text",
    "created_at",
    "original_id",
    "comment_key",
    "text_clean",
    "company",
    "location",
    "roles",
    "seniority",
    "tech_stack",
    "run_date",
]

SILVER = StructType(
    [
        StructField("id", S),
        StructField("author", S),
        StructField("text", S),
        StructField("created_at", TimestampType()),
        StructField("original_id", S),
        StructField("comment_key", S),
        StructField("text_clean", S),
        StructField("company", S),
        StructField("location", S),
        StructField("roles", ArrayType(S)),
        StructField("seniority", S),
        StructField("tech_stack", ArrayType(S)),
        StructField("run_date", DateType()),
    ]
)

GOLD_COLUMNS = ["run_date", "job_id", "company", "location", "seniority", "description", "role", "tech"]

GOLD = StructType(
    [
        StructField("run_date", DateType()),
        StructField("job_id", S),
        StructField("company", S),
        StructField("location", S),
        StructField("seniority", S),
        StructField("description", S),
        StructField("role", S),
        StructField("tech", S),
    ]
)

# One comment as the search service returns it; every field may be absent.
HIT = StructType(
    [
        StructField("objectID", S),
        StructField("story_id", LongType()),
        StructField("parent_id", LongType()),
        StructField("author", S),
        StructField("text", S),
        StructField("comment_text", S),
        StructField("created_at_i", LongType()),
    ]
)

SEARCH_RESPONSE = StructType(
    [
        StructField("hits", ArrayType(HIT)),
        StructField("nbHits", LongType()),
        StructField("page", IntegerType()),
        StructField("nbPages", IntegerType()),
        StructField("hitsPerPage", IntegerType()),
    ]
)

# A thread snapshot: the story with its direct children (nested children are not read).
THREAD_CHILD = StructType(
    [
        StructField("id", LongType()),
        StructField("author", S),
        StructField("text", S),
        StructField("created_at_i", LongType()),
        StructField("parent_id", LongType()),
    ]
)

THREAD_TREE = StructType([StructField("id", LongType()), StructField("children", ArrayType(THREAD_CHILD))])

# Fields a chat model is asked to return for one post.
MODEL_REPLY = StructType(
    [
        StructField("roles", ArrayType(S)),
        StructField("tech_stack", ArrayType(S)),
        StructField("location", S),
        StructField("company", S),
        StructField("roles_category", ArrayType(S)),
    ]
)
