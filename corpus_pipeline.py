"""From raw documents to tokens: the stages that prepare a corpus for training.

Each stage takes what the one before has kept.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiring_signals.llm import bpe, decontaminate, jobs, language, near_texts, pseudonyms
from hiring_signals.sources.storage import fresh_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those that are far from every known language.

    The languages are learnt from the documents that name theirs.  Where none does,
    all documents with letters stay.
    """
    profiles = language.learn_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return language.with_language(docs, profiles).where(F.col("score") >= language.LEAST_SCORE).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_texts.near_duplicates(docs, "doc_id").where("kept").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more."""
    marked = decontaminate.mark_benchmark_words(docs, jobs.table(spark, sf_dir, "benchmark"))
    return marked.where(~decontaminate.contaminated()).select(docs.columns)


def without_identities(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal numbers, dates and addresses."""
    replaced = pseudonyms.with_pseudonyms(docs, jobs.pseudonym_key(spark))
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts, and decode them again to show what a model will see."""
    return bpe.with_tokens(docs, jobs.tokenizer_path()).drop("text")


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("pseudonyms", without_identities),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, writing the result of each."""
    docs = jobs.table(spark, sf_dir, "documents")
    root = fresh_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
