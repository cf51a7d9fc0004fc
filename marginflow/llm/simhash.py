"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginflow.llm.common import materialize, read
from marginflow.llm.components import connected_components

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 18


def shingle_hashes(text: bytes, words: int) -> np.ndarray:
    """XXH64 of every run of ``words`` words in lower-cased text (shorter texts: one run of all words)."""
    found = text.lower().split()  # of bytes: A-Z only, and ASCII white space only
    if not found:
        return np.empty(0, np.uint64)
    runs = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found]
    return np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs), np.uint64)


def fingerprint(text: bytes | None, words: int) -> int:
    """Signed 64-bit fingerprint: a bit is set if more than half of the shingle hashes have it."""
    hashes = shingle_hashes(text or b"", words)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), SHINGLES_AT_ONCE):
        part = hashes[at : at + SHINGLES_AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which at least one misses any ``radius`` differing bits.

    Bit i gets a non-zero code of radius+1 binary digits.  The mask of a non-zero vector v keeps the
    bits whose code has an odd product with v.  The codes of ``radius`` bits always leave such a v
    with even products only, so two values that differ in those bits agree under its mask.
    """
    size = 1 << (radius + 1)
    codes = [i % (size - 1) + 1 for i in range(64)]
    masks = [sum(1 << i for i, code in enumerate(codes) if (code & v).bit_count() % 2) for v in range(1, size)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def with_fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and ``fp`` (signed long) of every row; a text without words has fingerprint 0."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(text.as_py(), words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.int64())], ["doc_id", "fp"])

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return source.mapInArrow(compute, "doc_id long, fp long")


def linked_fingerprints(marks: DataFrame, radius: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of different fingerprints (column ``fp``, distinct) that differ in at most ``radius`` bits."""
    tables = F.array(*(F.struct(F.lit(t).alias("t"), F.col("fp").bitwiseAND(F.lit(m)).alias("key")) for t, m in enumerate(covering_masks(radius))))
    keyed = marks.select("fp", F.explode(tables).alias("at")).select("fp", "at.t", "at.key")
    left, right = keyed.withColumnRenamed("fp", "a"), keyed.withColumnRenamed("fp", "b")
    near = (left.t == right.t) & (left.key == right.key) & (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)
    return left.join(right, near).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns one row per input row: ``doc_id``, ``fp`` and ``component_id``, the smallest doc_id of the
    group.  Equal fingerprints are merged first, so thousands of copies count as one node.  Null and
    empty texts have fingerprint 0 and form a group like any other; a null doc_id never names a group
    unless the group has no other.  An empty table gives an empty result.
    """
    marks = materialize(with_fingerprints(docs, words))
    nodes = marks.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    parts = connected_components(linked_fingerprints(nodes.select("fp"), radius))
    nodes = nodes.join(parts.withColumnRenamed("node", "fp"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    named = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marks.join(nodes.join(named, "component").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, up to two differing bits."""
    found = near_duplicates(read(spark, folder, "documents"), words=3, radius=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
