"""Turn documents into fill-in-the-middle examples: a passage from the middle moves to the end.

Documents are cut into pieces of whole lines, keyed by document and place in the output.  One shuffle
brings each document's pieces together, sorted, so that they stream through a task one by one and no
whole text is ever put together there unless it is asked for.  Sorted once more by place in the
original, the same pieces give the text back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginflow.llm.common import read

#: What opens each section of an example, in the order of the original text.
MARKS = {"prefix": "<P>", "middle": "<M>", "suffix": "<S>"}
#: Sections in the order in which each form gives them.
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
PLAIN = "plain"
#: A piece holds whole lines of up to this many characters together; a longer line is split.
PIECE_CHARS = 4096
PIECES_AT_ONCE = 4096
CHARS_AT_ONCE = 1 << 23

#: What is known of a document, in every table on the way.
FACTS = "doc_id long, n long, form string, prefix_chars long, middle_chars long"
FACT_TYPES = [("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())]
EXAMPLE = pa.schema([*FACT_TYPES, ("text", pa.string())])


def after_lines(text: str, lines: int) -> int:
    """Where the first ``lines`` lines of a text end."""
    parts = text.split("\n", lines)
    return len(text) - len(parts[lines]) if len(parts) > lines else len(text)


def split_document(doc_id: int | None, text: str, rate: int, spm: int, seed: int) -> tuple[int, str, dict[str, str]]:
    """Number of lines, form and sections of a document; a plain one has a single section.

    The draws depend on ``seed`` and the id alone.  ``rate`` and ``spm`` are percentages: of documents to
    transform, and of those that begin with the suffix.
    """
    draw = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, chosen, order = (int(draw[i : i + 8], 16) for i in range(0, 32, 8))
    lines = text.count("\n") + (not text.endswith("\n")) if text else 0
    if not text or chosen % 100 >= rate or any(mark in text for mark in MARKS.values()):
        return lines, PLAIN, {PLAIN: text}
    begin, end = (after_lines(text, cut) for cut in sorted((first % (lines + 1), second % (lines + 1))))
    return lines, "spm" if order % 100 < spm else "psm", {"prefix": text[:begin], "middle": text[begin:end], "suffix": text[end:]}


def pieces_of(text: str) -> Iterator[str]:
    at = 0
    while at < len(text):
        end = at + PIECE_CHARS
        end = end if end >= len(text) else text.rfind("\n", at, end) + 1 or end
        yield text[at:end]
        at = end


def output_pieces(docs: DataFrame, rate: int = 100, spm: int = 50, seed: int = 7) -> DataFrame:
    """The examples in pieces, each document's together in one partition and in order of output.

    ``key`` stands for a document's id and text, so that it is the same if a task runs again.  Rows equal
    in both bring every piece several times.  ``place`` counts a document's pieces, from 0.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("key", pa.binary()), ("place", pa.int32()), *FACT_TYPES, ("piece", pa.binary())])
        rows: list[tuple] = []
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                doc_id, text = doc_id.as_py(), text.as_py() or ""
                key = hashlib.sha256(f"{doc_id}:{text}".encode()).digest()[:16]
                n, form, sections = split_document(doc_id, text, rate, spm, seed)
                chars = [len(sections[name]) if name in sections else None for name in ("prefix", "middle")]
                place = 0
                for name in FORMS.get(form, (PLAIN,)):
                    mark = MARKS.get(name, "")
                    for piece in pieces_of(sections[name]) if sections[name] else ("",):
                        rows.append((key, place, doc_id, n, form, *chars, (mark + piece).encode()))
                        place, mark = place + 1, ""
                        if len(rows) >= PIECES_AT_ONCE:
                            yield batch_of(rows, schema)
                            rows.clear()
        if rows:
            yield batch_of(rows, schema)

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(cut, f"key binary, place int, {FACTS}, piece binary").repartition("key").sortWithinPartitions("key", "place")


def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def examples(docs: DataFrame, rate: int = 100, spm: int = 50, seed: int = 7) -> DataFrame:
    """The documents as training texts: ``doc_id``, ``n`` lines, ``form``, ``prefix_chars``, ``middle_chars``, ``text``.

    A null text counts as empty.  Empty texts and those that contain a mark stay plain, with null
    lengths.  A repeated row gives a repeated example; a null id draws like an id of no digits.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, chars = [], 0
        for _, rows in groupby(rows_of(batches), key=lambda row: row[0]):
            parts, copies, facts, last = [], 0, (), -1
            for _, place, *facts, piece in rows:
                copies += place == 0
                if place != last:
                    parts.append(piece)
                last = place
            text = b"".join(parts).decode()
            for _ in range(copies):
                out.append((*facts, text))
                chars += len(text)
                if chars >= CHARS_AT_ONCE or len(out) >= PIECES_AT_ONCE:
                    yield batch_of(out, EXAMPLE)
                    out, chars = [], 0
        if out:
            yield batch_of(out, EXAMPLE)

    return output_pieces(docs, rate, spm, seed).mapInArrow(join, f"{FACTS}, text string")


def digests(docs: DataFrame, rate: int = 100, spm: int = 50, seed: int = 7) -> DataFrame:
    """SHA-256 of every example and of the text restored from it, with the facts that ``examples`` gives.

    Both digests grow piece by piece.  The first pass reads an example as it would be stored: a mark at
    the head of a piece tells the section.  The pieces then only need sorting by section and place within
    their partition, and the second pass reads the original order.
    """
    sections = {mark.encode(): number for number, mark in enumerate(MARKS.values())}
    closing = len(sections)
    parted = pa.schema([("key", pa.binary()), ("section", pa.int32()), ("place", pa.int32()), ("copies", pa.int32()), *FACT_TYPES,
                        ("output_sha256", pa.string()), ("piece", pa.binary())])
    restored = pa.schema([*FACT_TYPES, ("output_sha256", pa.string()), ("restored_sha256", pa.string())])

    def read_output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for key, rows in groupby(rows_of(batches), key=lambda row: row[0]):
            digest, section, copies, last, about = hashlib.sha256(), 0, 0, -1, ()
            for _, place, *about, piece in rows:
                copies += place == 0
                if place == last:
                    continue
                last = place
                digest.update(piece)
                if about[2] != PLAIN and piece[:3] in sections:
                    section, piece = sections[piece[:3]], piece[3:]
                out.append((key, section, place, None, *[None] * len(FACT_TYPES), None, piece))
                if len(out) >= PIECES_AT_ONCE:
                    yield batch_of(out, parted)
                    out.clear()
            out.append((key, closing, 0, copies, *about, digest.hexdigest(), None))
        if out:
            yield batch_of(out, parted)

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        digest = hashlib.sha256()
        for _, section, _, copies, *about, piece in rows_of(batches):
            if section < closing:
                digest.update(piece)
                continue
            for _ in range(copies):
                out.append((*about, digest.hexdigest()))
                if len(out) >= PIECES_AT_ONCE:
                    yield batch_of(out, restored)
                    out.clear()
            digest = hashlib.sha256()
        if out:
            yield batch_of(out, restored)

    read_once = output_pieces(docs, rate, spm, seed).mapInArrow(
        read_output, f"key binary, section int, place int, copies int, {FACTS}, output_sha256 string, piece binary"
    )
    # Tasks pass on the pieces of whole documents, so this sort needs no shuffle.
    return read_once.sortWithinPartitions("key", "section", "place").mapInArrow(restore, f"{FACTS}, output_sha256 string, restored_sha256 string")


def infill_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents as fill-in-the-middle examples, and of the texts restored from them."""
    return digests(read(spark, folder, "documents"))
