"""Pack tokenized documents into sequences of a fixed number of tokens.

Documents longer than a sequence are cut into full pieces, with the shorter piece first.  Which pieces
share a sequence depends on lengths alone, so the plan is made on the counts per length: never more than
``capacity`` numbers, however large the corpus.  The plan first fixes dominating sets of pieces, in the
manner of Martello and Toth, and packs what is left by best fit.  Pieces then look up their places.
"""

from __future__ import annotations

import base64
import os
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marginflow.llm.common import materialize, read

CAPACITY = 1024
END_OF_DOCUMENT = 2
#: How a byte-level BPE of this kind splits text before it merges.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 400_000
PIECES_PER_GROUP = 50_000
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordTokens(dict):
    """Token ids of a text as little-endian 32-bit bytes, remembered per word.

    A byte-level BPE with the usual split pattern never joins what stands before a single space to what
    follows, so a text is the concatenation of its words, each with its leading space.  A word that ends
    in white space, as where several spaces follow each other, may join the next: such texts are encoded whole.
    New words are encoded with the same vocabulary in rank form, which takes a fraction of the time.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        with open(os.path.splitext(tokenizer_file)[0] + ".tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.words = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode_word(self, word: str) -> bytes:
        if "<|" in word:  # may hold a special token
            return self.encode(word)
        ids = self.words.encode_ordinary(word)
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        if not word or word[-1].isspace():
            raise LookupError(word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids = self.encode_word(" " + word)
        return ids

    def of(self, text: str) -> bytes:
        first, _, rest = text.partition(" ")
        if not rest or first[-1:].isspace() or not first:
            return self.encode(text)
        try:
            return self.encode_word(first) + b"".join(map(self.__getitem__, rest.split(" ")))
        except LookupError:
            return self.encode(text)


_tokens: dict[str, WordTokens] = {}


def pieces_of(ids: bytes, capacity: int) -> Iterator[tuple[int, int, int, int]]:
    """(piece, start, length, checksum) of a document's ids; only the first piece may be short."""
    total = len(ids) // 4
    start, end = 0, total % capacity or min(total, capacity)
    piece = 0
    while start < total:
        yield piece, start, end - start, zlib.crc32(memoryview(ids)[4 * start : 4 * end])
        piece, start, end = piece + 1, end, end + capacity


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut every document, with an end mark, into pieces of at most ``capacity`` tokens.

    A null text counts as empty and gives one piece that holds the end mark only.
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if tokenizer_file not in _tokens:
            _tokens[tokenizer_file] = WordTokens(tokenizer_file)
        tokens = _tokens[tokenizer_file]
        for batch in batches:
            rows = [(doc, *piece) for doc, text in zip(batch["doc_id"], batch["text"]) for piece in pieces_of(tokens.of(text or "") + end, capacity)]
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(cut, PIECE_SCHEMA)


@dataclass
class Pattern:
    """``count`` sequences alike: ``parts`` are (length, how many) and ``left`` is the free room of each."""

    count: int
    parts: list[tuple[int, int]]
    left: int


def dominating_sets(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Fix sets that some best packing must contain, and take them out of ``counts`` (pieces per length).

    For the largest piece left, let ``mate`` be the largest that fits beside it.  The set is fixed if no
    piece fits, if the mate fills the sequence, or if no two pieces fit beside the large one: then whatever
    another packing puts there can be swapped with the mate without need of more room.
    """
    fixed: list[Pattern] = []
    for size in range(capacity, 0, -1):
        while counts[size]:
            counts[size] -= 1
            room = capacity - size
            mates = np.flatnonzero(counts[: room + 1])
            if not len(mates):
                counts[size] += 1
                alone = int(counts[size]) if 2 * size > capacity else 1
                fixed.append(Pattern(alone, [(size, 1)], room))
                counts[size] -= alone
                continue
            mate, least = int(mates[-1]), int(mates[0])
            second = least if counts[least] > 1 else int(mates[1]) if len(mates) > 1 else capacity
            if mate != room and least + second <= room:
                counts[size] += 1
                break
            counts[size] += 1
            if mate == size:
                times, parts = int(counts[size]) // 2, [(size, 2)]
                counts[size] -= 2 * times
            else:
                # The least two may change once the mate runs low, so an inexact set is fixed at most until then.
                times = int(min(counts[size], counts[mate] - (0 if mate == room or mate > second else 2)))
                times, parts = max(1, times), [(size, 1), (mate, 1)]
                counts[size] -= times
                counts[mate] -= times
            fixed.append(Pattern(times, parts, room - mate))
    return fixed


def best_fit(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Pack the pieces by best fit, longest first; sequences that are alike are handled together."""
    made: list[Pattern] = []
    for size in range(capacity, 0, -1):
        todo = int(counts[size])
        while todo:
            open_ones = [p for p in made if p.left >= size]
            if open_ones:
                best = min(open_ones, key=lambda p: p.left)
            else:
                best = Pattern(-(-todo // (capacity // size)), [], capacity)
                made.append(best)
            each = best.left // size
            filled = min(best.count, todo // each)
            if filled:
                if filled < best.count:
                    made.append(Pattern(best.count - filled, list(best.parts), best.left))
                    best.count = filled
                best.parts.append((size, each))
                best.left -= each * size
                todo -= each * filled
            else:
                if best.count > 1:
                    made.append(Pattern(best.count - 1, list(best.parts), best.left))
                    best.count = 1
                best.parts.append((size, todo))
                best.left -= todo * size
                todo = 0
    return made


def plan(lengths: dict[int, int], capacity: int) -> list[Pattern]:
    """Sequences for the given number of pieces per length."""
    counts = np.zeros(capacity + 1, np.int64)
    for size, count in lengths.items():
        counts[size] = count
    return dominating_sets(counts, capacity) + best_fit(counts, capacity)


def places(patterns: list[Pattern]) -> pd.DataFrame:
    """Where the pieces of each length go: the one of rank r (from 0), first_rank <= r < end_rank, is number
    r - first_rank among ``each`` to a sequence, from sequence ``first_sequence`` on, at ``offset``."""
    rows, used, sequence = [], {}, 0
    for pattern in patterns:
        offset = 0
        for size, each in pattern.parts:
            rank = used.get(size, 0)
            used[size] = rank + each * pattern.count
            rows.append((size, rank, used[size], each, sequence, offset))
            offset += size * each
        sequence += pattern.count
    return pd.DataFrame(rows, columns=["length", "first_rank", "end_rank", "each", "first_sequence", "offset"], dtype="int64")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    ``pieces`` must be a written table, so that it reads the same each time.  The places table has a
    few rows per length, for any number of pieces, which bounds what is broadcast.
    """
    spark = pieces.sparkSession
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if not lengths:
        return pieces.select("*", F.lit(None).cast("long").alias("sequence_id"), F.lit(None).cast("long").alias("offset"))
    groups = max(16, sum(lengths.values()) // PIECES_PER_GROUP)
    order = [c for c in ("doc_id", "piece", "ids_crc32") if c in pieces.columns]
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = grouped.groupBy("length", "_group").count().select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    ranked = grouped.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_group").orderBy(*order)) - 1)
    ranked = ranked.join(starts, ["length", "_group"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
    table = spark.createDataFrame(places(plan(lengths, capacity))).withColumnRenamed("length", "_length")
    here = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("first_rank")) & (F.col("_rank") < F.col("end_rank"))
    nth = F.col("_rank") - F.col("first_rank")
    return ranked.join(F.broadcast(table), here).select(
        *pieces.columns,
        (F.col("first_sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("offset") + nth % F.col("each") * F.col("length")).alias("offset"),
    )


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize, cut and pack documents; one row per piece with its sequence and the place in it.

    The tokenizer file, and beside it the same vocabulary as ``.tiktoken`` ranks, must be readable on every
    executor under the same path.  Repeated rows are packed
    as often as they occur, and an empty table gives an empty result.
    """
    return pack(materialize(tokenized_pieces(docs, tokenizer_file or default_tokenizer(), capacity)), capacity)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in sequences of 1,024 tokens."""
    return pack_documents(read(spark, folder, "documents"))
