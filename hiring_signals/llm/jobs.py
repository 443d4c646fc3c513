"""Ready-made corpus jobs over a folder of tables, each ``(spark, tables_dir) -> DataFrame``.

They read ``<tables_dir>/<table>.parquet``: ``documents`` (doc_id, text, lang,
source), ``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding), ``benchmark``
(item_id, text) and ``labels`` (doc_id, quality, toxic).  Every job covers all rows and
whole texts; most return one row for each.
"""

from __future__ import annotations

import os
import secrets as random_secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiring_signals.llm import (
    bpe,
    decontaminate,
    filter_audit,
    language,
    largest_products,
    lines,
    main_text,
    near_texts,
    near_vectors,
    pseudonyms,
    secrets,
    shards,
    token_alignment,
)
from hiring_signals.sources.storage import fresh_dir

TOKENIZER = "word_bpe_49k.json"
ALIGNED = ("byte_bpe_50k.json", "piece_bpe_32k.model")
QUERY_SHARE = 50  # every so many ids, one vector is searched for
KEY_SETTING = "spark.pseudonyms.key"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def sha256(value) -> F.Column:
    return F.sha2(value, 256)


def extracted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page, with its length in code points."""
    pages = table(spark, tables_dir, "pages")
    texts = main_text.with_main_text(pages.select("page_id", "url", "html"), main_text.learn_labeller(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def pseudonym_key(spark: SparkSession) -> bytes:
    """The secret key of the session, or a new one that links values within this run only."""
    return (spark.conf.get(KEY_SETTING, None) or random_secrets.token_hex(32)).encode()[:64]


def pseudonymous_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with pseudonyms for personal numbers, dates and addresses."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonyms.with_pseudonyms(documents, pseudonym_key(spark)).withColumn("n_replaced", F.size("replaced"))


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of near-equal vectors of each vector, and the group that they form."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return near_vectors.near_vector_groups(vectors, "vec_id", "embedding").drop("embedding")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-equal documents of each document, named by its smallest doc_id."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_texts.near_duplicates(documents, "doc_id").select("doc_id", "class_id", "kept")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random shard and place of each document, after writing all of them in this order."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    written = shards.write_shards(documents, fresh_dir(spark, "shards"), size)
    return written.select(
        "doc_id",
        size.alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learnt from those that are not held out."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    profiles = language.learn_profiles(documents.where(~language.held_out()))
    predicted = language.with_language(documents.select("doc_id", "text"), profiles)
    return predicted.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that stand in benchmark passages, and the items they come from."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = decontaminate.mark_benchmark_words(documents, table(spark, tables_dir, "benchmark"))
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        decontaminate.contaminated().alias("contaminated"),
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines and sentences that an earlier document holds."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(documents, "doc_id").withColumn("n_removed", F.size("removed"))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Number and digest of each document's tokens, and digest of the text they decode to."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = bpe.with_tokens(documents, tokenizer or tokenizer_path())
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        sha256("ids").alias("ids_sha256"),
        sha256("decoded").alias("decoded_sha256"),
    )


def documents_with_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document, by kind and place."""
    found = secrets.with_secrets(table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("known", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind, *_ in secrets.PATTERNS],
        sha256(secrets.joined("known")).alias("base_sha256"),
        secrets.joined("spans").alias("spans"),
    )


def aligned_documents(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece tokenizer line up in each document."""
    files = (os.path.join(folder or os.environ["TOKENIZER_DIR"], name) for name in ALIGNED)
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_alignment.align_tokens(documents, *files, digest=True)


def audited_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order."""
    documents, labels = (table(spark, tables_dir, name) for name in ("documents", "labels"))
    return filter_audit.audit_filters(documents, labels, "doc_id", "source")


def nearest_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the largest inner products for every fiftieth id."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return largest_products.largest_products(vectors, "vec_id", "embedding", F.col("vec_id") % QUERY_SHARE == 0)
