"""Prepare a text corpus for training: label, deduplicate, decontaminate, mask secrets, pack.

Every stage takes any table with ``doc_id``, ``text``, ``lang`` and ``source`` and gives back all of its
columns, whatever their names.  Stages decide on rows, not on ids: null and repeated ids with different
texts are documents of their own.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginflow.llm import decontaminate, language, packing, secrets, simhash
from marginflow.llm.common import materialize, read


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language: those with a null text or without a letter.  Repeated rows stay.

    Without labelled documents to learn from, every text with a letter stays.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text", "lang")
    model = language.train(rows)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return language.identify(rows, model).where(F.col("lang_pred") != language.UNDETERMINED).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the first in the table; of repeated rows, one.

    Null and empty texts have one fingerprint, so one of them stays.
    """
    # Rows are numbered once and written, so that a number means the same row even if an executor is lost.
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("number"), F.struct(*docs.columns).alias("row")))
    groups = simhash.near_duplicates(rows.select(F.col("number").alias("doc_id"), F.col("row.text").alias("text")), words=3, radius=2)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("number"))
    return rows.join(first, "number", "left_semi").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, and their copies; null and empty texts stay."""
    return decontaminate.without_leaks(docs, read(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask live-looking credentials and keep all documents; null texts stay null, repeated rows are masked alike."""
    return secrets.mask_live(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in sequences of 1,024 tokens; a null text counts as empty, repeated rows are packed each."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each works on the written result of the one before."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
