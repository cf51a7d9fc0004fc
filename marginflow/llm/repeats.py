"""Remove passages that earlier documents already hold, found with enhanced suffix arrays.

Every string of ``least`` bytes is sent to a task by the smallest hash among its short grams.  Neighbouring
strings mostly agree on that gram, so a text travels as a few overlapping segments, and equal strings always
meet.  Each task builds a suffix array over its different segments, scans it with a stack for intervals of
common prefixes, and keeps those whose occurrences differ on their left: the maximal repeats.

Most text repeats nothing.  So the grams alone are compared first, and only segments whose gram stands in
several documents are sent with their bytes.
"""

from __future__ import annotations

import pickle
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginflow.llm.common import materialize, read

GRAM = 16
LONGEST_RUN = 64
PACK_BYTES = 8 << 20
TASK_BYTES = 12 << 20
CHUNK = 1 << 20
SAMPLE_DOCS = 4_000
FREQUENT_DOCS = 8
SUFFIXES_AT_ONCE = 300_000
#: Of compression.  Shuffled texts take most of the disk, and time is less scarce.
LEVEL = 7
BYTE_HASHES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
MIX = np.uint64(0x9E3779B97F4A7C15)
RECORD = np.dtype([("doc", "<i8"), ("mark", "<i4"), ("start", "<i4"), ("size", "<i4"), ("value", "<u4")])
SPANS = "doc_id long, mark int, first int, last int"


def least_grams(data: np.ndarray, least: int) -> np.ndarray:
    """For every string of ``least`` bytes, the smallest hash of a gram in it."""
    grams = BYTE_HASHES[data]
    width = 1
    while width < GRAM:
        grams = grams[:-width] * (MIX + np.uint64(2 * width)) + grams[width:]
        width *= 2
    grams = (grams ^ (grams >> np.uint64(29))) * MIX
    count, width = least - GRAM + 1, 1
    while 2 * width <= count:
        grams = np.minimum(grams[:-width], grams[width:])
        width *= 2
    return np.minimum(grams[: len(grams) - (count - width)], grams[count - width :])


def segments(texts: list[bytes], least: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of string starts with the same smallest gram: (text, first start, number of starts, gram hash).

    Short texts are hashed together, since calls for each would take longer than the work in them.
    """
    pieces, held = [], 0
    for which, text in enumerate(texts):
        for at in range(0, len(text) - least + 1, CHUNK):
            pieces.append((which, at, text[at : at + CHUNK + least - 1]))
            held += len(pieces[-1][2])
            if held >= CHUNK:
                yield _runs(pieces, least)
                pieces, held = [], 0
    if pieces:
        yield _runs(pieces, least)


def _runs(pieces: list[tuple[int, int, bytes]], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Segments of pieces of texts: (text, place in it, bytes)."""
    which, at = np.array([piece[:2] for piece in pieces], np.int64).T
    ends = np.cumsum([len(piece[2]) for piece in pieces])
    begins = np.append(0, ends[:-1])
    values = least_grams(np.frombuffer(b"".join(piece[2] for piece in pieces), np.uint8), least)
    new = np.append(True, values[1:] != values[:-1])
    new[begins] = True
    new[ends[:-1] - least + 1] = True  # strings from here on would reach into the next piece
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(values)))
    piece = np.searchsorted(ends, first, side="right")
    whole = first + least <= ends[piece]
    first, count, piece = first[whole], count[whole], piece[whole]
    value = values[first]
    first = first - begins[piece] + at[piece]
    times = -(-count // LONGEST_RUN)
    if (times > 1).any():  # of periodic text
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        first, count = np.repeat(first, times) + nth * LONGEST_RUN, np.minimum(np.repeat(count, times) - nth * LONGEST_RUN, LONGEST_RUN)
        piece, value = np.repeat(piece, times), np.repeat(value, times)
    return which[piece], first, count, value


def among(values: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Which of the values are in ``chosen``, a sorted array."""
    if not len(chosen):
        return np.zeros(len(values), bool)
    return chosen[np.minimum(np.searchsorted(chosen, values), len(chosen) - 1)] == values


def different(values: np.ndarray) -> np.ndarray:
    """The different values, sorted."""
    ordered = np.sort(values)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])] if len(ordered) else ordered


def suffix_array(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes [start, end) and the common prefix length of each with the one before."""
    sizes = ends - starts
    longest = int(sizes.max())
    eight = np.concatenate([text, np.zeros(longest + 16, np.uint8)]).astype(np.uint64)  # eight bytes from each place on
    for width in (1, 2, 4):
        eight = (eight[:-width] << np.uint64(8 * width)) | eight[width:]
    # Bytes behind a suffix's end count as zero.
    masks = np.array([0, *((1 << 64) - (1 << 8 * (8 - n)) for n in range(1, 9))], np.uint64)
    words = [eight[starts + at] & masks[np.clip(sizes - at, 0, 8)] for at in range(0, longest, 8)]
    order = np.lexsort(words[::-1])
    common = np.zeros(len(order), np.int64)
    limits = np.array([1 << 8 * n for n in range(8)], np.uint64)
    still = np.arange(1, len(order))  # suffixes that equal the one before so far
    for word in words:
        equal = 8 - np.searchsorted(limits, word[order[still]] ^ word[order[still - 1]], side="right")
        common[still] += equal
        still = still[equal == 8]
    lengths = sizes[order]
    common[1:] = np.minimum(common[1:], np.minimum(lengths[1:], lengths[:-1]))
    return order, common


def maximal_repeats(common: np.ndarray, left: np.ndarray, least: int) -> np.ndarray:
    """Intervals of the suffix array that share at least ``least`` bytes and differ on their left.

    ``common`` has the prefix shared with the suffix before, ``left`` the byte before each suffix (-1: none
    is known, which differs from all).  Returns rows of (shared length, first place, last place).
    """
    depths = np.append(np.where(common >= least, common, 0), 0)
    places = np.flatnonzero(depths[1:] != depths[:-1]) + 1  # intervals begin and end only there
    stack: list[tuple[int, int]] = []  # (shared length, first place) of the open intervals
    found = []
    for place, depth in zip(places.tolist(), depths[places].tolist()):
        first = place - 1
        while stack and stack[-1][0] > depth:
            length, first = stack.pop()
            found.append((length, first, place - 1))
        if depth and (not stack or stack[-1][0] < depth):
            stack.append((depth, first))
    groups = np.array(found, np.int64).reshape(-1, 3)
    _, first, last = groups.T
    changes = np.cumsum(np.append(False, (left[1:] != left[:-1]) | (left[1:] < 0)))  # of the left byte, up to each place
    return groups[(changes[last] != changes[first]) | (left[first] < 0)]


def repeated_parts(text: np.ndarray, begins: np.ndarray, sizes: np.ndarray, docs: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What segments of different documents share: segments, and offset and length of the repeat in each, for
    all documents but the first to hold a repeat."""
    runs = sizes - least + 1
    owner = np.repeat(np.arange(len(begins)), runs)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
    starts = begins[owner] + offset
    order, common = suffix_array(text, starts, (begins + sizes)[owner])
    left = np.where(offset > 0, text[starts - 1].astype(np.int64), -1)[order]
    groups = maximal_repeats(common, left, least)
    if not len(groups):
        return owner[:0], offset[:0], offset[:0]
    length, first, last = groups.T
    holders = np.append(docs[owner][order], 0)
    earliest = np.minimum.reduceat(holders, np.stack([first, last + 1], axis=1).ravel())[::2]
    size = last - first + 1
    places = np.arange(size.sum()) + np.repeat(first - (np.cumsum(size) - size), size)
    later = holders[places] > np.repeat(earliest, size)
    found = order[places[later]]
    return owner[found], offset[found], np.repeat(length, size)[later]


def pack_records(records: np.ndarray) -> bytes:
    """Records column by column as differences, which compress well."""
    return zstandard.ZstdCompressor(level=LEVEL).compress(b"".join(np.diff(records[name], prepend=records[name].dtype.type(0)).tobytes() for name in RECORD.names))


def unpack_records(data: bytes) -> np.ndarray:
    raw = zstandard.ZstdDecompressor().decompress(data)
    records = np.empty(len(raw) // RECORD.itemsize, RECORD)
    at = 0
    for name in RECORD.names:
        kind = RECORD[name]
        records[name] = np.cumsum(np.frombuffer(raw, kind, len(records), at), dtype=kind)
        at += kind.itemsize * len(records)
    return records


def _first_holders(records: np.ndarray, contents: list[bytes]) -> tuple[list[int], list[int]]:
    """Split records, sorted by document, into those to keep and those equal to one of an earlier document."""
    seen: dict[bytes, int] = {}
    kept, covered = [], []
    for i, (content, doc) in enumerate(zip(contents, records["doc"].tolist())):
        (kept if seen.setdefault(content, doc) == doc else covered).append(i)
    return kept, covered


def _joined(covered: np.ndarray) -> np.ndarray:
    """Records as spans: those of a document that touch are joined."""
    rows = covered[np.lexsort([covered["start"], covered["mark"], covered["doc"]])]
    first, last = rows["start"].astype(np.int64), rows["start"].astype(np.int64) + rows["size"]
    if not len(rows):
        return rows
    other = np.concatenate([[True], (rows["doc"][1:] != rows["doc"][:-1]) | (rows["mark"][1:] != rows["mark"][:-1])])
    shift = np.cumsum(other) * (1 << 32)  # keeps the running maximum within a document
    reach = np.maximum.accumulate(last + shift)
    new = np.flatnonzero(np.concatenate([[True], (first + shift)[1:] > reach[:-1]]))
    out = rows[new]
    out["size"] = np.maximum.reduceat(last, new) - first[new]
    return out


def _cut(batch: list[tuple[int, int, bytes]], least: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Segments of some documents, sorted by document, as records and full gram hashes."""
    tables, values = [np.empty(0, RECORD)], [np.empty(0, np.uint64)]
    docs, marks = np.array([row[:2] for row in batch], np.int64).reshape(-1, 2).T
    texts = [row[2] for row in batch]
    for which, first, count, value in segments(texts, least):
        common = among(value, frequent)
        if common.any():  # strings around a very common gram travel alone, each by its own hash
            times = np.where(common, count, 1)
            nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            alone = np.repeat(common, times)
            which, first, value = np.repeat(which, times), np.repeat(first, times) + nth, np.repeat(value, times)
            count = np.where(alone, 1, np.repeat(count, times))
            value[alone] = [zlib.crc32(texts[i][s : s + least]) * 0x1_0000_0001 for i, s in zip(which[alone].tolist(), first[alone].tolist())]
        table = np.zeros(len(first), RECORD)
        table["doc"], table["mark"], table["start"], table["size"], table["value"] = docs[which], marks[which], first, count + least - 1, value >> np.uint64(32)
        tables.append(table)
        values.append(value)
    return np.concatenate(tables), np.concatenate(values)


def _grams_by_task(values: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Sorted different gram hashes of each task."""
    found = different(values)
    task = found % np.uint64(parts)
    order = np.argsort(task, kind="stable")
    bounds = np.searchsorted(task[order], np.arange(parts + 1, dtype=np.uint64))
    for part in range(parts):
        if bounds[part] < bounds[part + 1]:
            yield part, found[order[bounds[part] : bounds[part + 1]]]


def _several_docs(records: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Gram hashes that more than one of these documents has."""
    order = np.argsort(values, kind="stable")  # records are sorted by document
    value, doc = values[order], records["doc"][order]
    return different(value[1:][(value[1:] == value[:-1]) & (doc[1:] != doc[:-1])])


def _shared_grams(group: pa.Table) -> pa.Table:
    """Which of the gram hashes that packs have sent to one task stand in several documents, as bits per pack."""
    packs = group["pack"].to_pylist()
    grams = [np.frombuffer(data, "<u4") for data in group["grams"].to_pylist()]
    several = [np.unpackbits(np.frombuffer(data, np.uint8), count=len(own)).astype(bool) for data, own in zip(group["several"].to_pylist(), grams)]
    found = np.sort(np.concatenate([*map(different, grams), *(np.repeat(own[many], 2) for own, many in zip(grams, several))]))
    shared = different(found[1:][found[1:] == found[:-1]])
    bits = [np.packbits(among(own, shared)).tobytes() for own in grams]
    return pa.table([pa.array(packs, pa.string()), group["part"].combine_chunks(), pa.array(bits, pa.binary())], ["pack", "part", "shared"])


def _send(batch: list[tuple[int, int, bytes]], records: np.ndarray, values: np.ndarray, parts: int) -> Iterator[tuple[int, bytes, bytes]]:
    """Segments per task: (task, records, compressed contents).  Of equal segments only those of the first
    document are sent; for the others, records without contents say that they are covered."""
    texts = {(doc, mark): text for doc, mark, text in batch}
    places = zip(records["doc"].tolist(), records["mark"].tolist(), records["start"].tolist(), records["size"].tolist())
    contents = [texts[doc, mark][start : start + size] for doc, mark, start, size in places]
    kept, covered = _first_holders(records, contents)
    squeeze = zstandard.ZstdCompressor(level=LEVEL).compress
    task = values[kept] % np.uint64(parts)
    order = np.argsort(task, kind="stable")
    bounds = np.searchsorted(task[order], np.arange(parts + 1, dtype=np.uint64))
    for part in range(parts):
        own = [kept[i] for i in order[bounds[part] : bounds[part + 1]].tolist()]
        if own:
            yield part, pack_records(records[own]), squeeze(b"".join([contents[i] for i in own]))
    if covered:
        spans = _joined(records[covered])
        task = spans["doc"] % parts
        for part in np.unique(task).tolist():
            yield part, pack_records(spans[task == part]), b""


def _compare(group: pa.Table, least: int) -> np.ndarray:
    """Spans that earlier documents hold, from all segments sent to one task."""
    expand = zstandard.ZstdDecompressor().decompress
    spans, tables, texts = [], [], []
    for records, contents in zip(group["records"].to_pylist(), group["contents"].to_pylist()):
        table = unpack_records(records)
        if contents:
            tables.append(table)
            texts.append(expand(contents))
        else:
            spans.append(table)
    if tables:
        records, text = np.concatenate(tables), b"".join(texts)
        begins = np.cumsum(records["size"], dtype=np.int64) - records["size"]
        ordered = np.sort(records["value"])
        shared = np.flatnonzero(among(records["value"], different(ordered[1:][ordered[1:] == ordered[:-1]])))
        shared = shared[np.lexsort([records["start"][shared], records["doc"][shared]])]
        records, begins = records[shared], begins[shared]
        contents = [text[b : b + n] for b, n in zip(begins.tolist(), records["size"].tolist())]
        kept, covered = _first_holders(records, contents)
        spans.append(records[covered])
        kept = np.array(kept, np.int64)
        kept = kept[np.argsort(records["value"][kept], kind="stable")]
        spans += _compare_different(np.frombuffer(text, np.uint8), records[kept], begins[kept], least)
    return _joined(np.concatenate(spans)) if spans else np.empty(0, RECORD)


def _compare_different(text: np.ndarray, records: np.ndarray, begins: np.ndarray, least: int) -> Iterator[np.ndarray]:
    """The same for segments sorted by gram, of which none equals one of another document."""
    if not len(records):
        return
    first = np.flatnonzero(np.concatenate([[True], records["value"][1:] != records["value"][:-1]]))
    ends = np.append(first[1:], len(records))
    several = records["doc"][first] != np.maximum.reduceat(records["doc"], first)
    several |= np.minimum.reduceat(records["doc"], first) != records["doc"][first]
    block, size = [], 0
    for begin, end, mixed in [*zip(first.tolist(), ends.tolist(), several.tolist()), (0, 0, True)]:
        if mixed:
            block.append(np.arange(begin, end))
            size += int((records["size"][begin:end] - least + 1).sum())
        if block and (size >= SUFFIXES_AT_ONCE or end == 0):
            rows = np.concatenate(block)
            block, size = [], 0
            if len(rows):
                some = records[rows]
                sizes = some["size"].astype(np.int64)
                places = np.cumsum(sizes) - sizes
                own = text[np.arange(sizes.sum()) + np.repeat(begins[rows] - places, sizes)]
                owner, offset, length = repeated_parts(own, places, sizes, some["doc"], least)
                found = some[owner]
                found["start"] += offset.astype(np.int32)
                found["size"] = length
                yield _joined(found)


def _frequent_grams(docs: DataFrame, total: int, least: int) -> np.ndarray:
    """Gram hashes in at least a few of a bounded sample of documents.  They only decide which task compares what."""

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text in batch["text"]:
                found = [value for *_, value in segments([text], least)]
                yield pd.DataFrame({"value": different(np.concatenate(found)).view(np.int64) if found else []}, dtype="int64")

    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(min(1.0, SAMPLE_DOCS / total) * (1 << 30))
    sample = docs.where(drawn).dropDuplicates(["text"]).select("text").mapInPandas(grams, "value long")
    rows = sample.groupBy("value").count().where(F.col("count") >= FREQUENT_DOCS).select("value").toPandas()
    return np.sort(rows["value"].to_numpy(np.int64).view(np.uint64))


def repeated_spans(docs: DataFrame, least: int = 50) -> DataFrame:
    """Spans of bytes that lie in a repeat of ``least`` bytes or more that a document with a smaller id also has.

    ``docs`` has ``doc_id``, ``mark`` (an int that tells rows with equal ids apart) and ``text`` (binary).
    Returns ``doc_id``, ``mark``, ``first`` and ``last`` (exclusive); spans of a row may overlap.
    """
    usable = docs.where(F.col("doc_id").isNotNull() & (F.length("text") >= least))
    size = usable.agg(F.count("*"), F.sum(F.length("text"))).first()
    parts = max(8, -(-(size[1] or 0) // TASK_BYTES))
    frequent = _frequent_grams(usable, max(1, size[0]), least)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                waiting.append(row)
                held += len(row[2])
                if held >= PACK_BYTES:
                    yield packed(waiting)
                    waiting, held = [], 0
        if waiting:
            yield packed(waiting)

    def packed(rows: list) -> pa.RecordBatch:
        data = zstandard.ZstdCompressor(level=LEVEL).compress(pickle.dumps(sorted(rows)))
        return pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().hex]), pa.array([data], pa.binary())], ["pack", "data"])

    def unpacked(data: bytes) -> list[tuple[int, int, bytes]]:
        return pickle.loads(zstandard.ZstdDecompressor().decompress(data))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch["pack"].to_pylist(), batch["data"].to_pylist()):
                records, values = _cut(unpacked(data), least, frequent)
                several = _several_docs(records, values)
                rows = [(name, part, (own >> np.uint64(32)).astype("<u4").tobytes(), np.packbits(among(own, several)).tobytes()) for part, own in _grams_by_task(values, parts)]
                yield pa.RecordBatch.from_pydict(dict(zip(("pack", "part", "grams", "several"), zip(*rows))), schema=gram_schema)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, answers in zip(batch["data"].to_pylist(), batch["answers"].to_pylist()):
                rows = unpacked(data)
                records, values = _cut(rows, least, frequent)
                bits = {answer["part"]: np.frombuffer(answer["shared"], np.uint8) for answer in answers}
                shared = [own[np.unpackbits(bits[part], count=len(own)).astype(bool)] for part, own in _grams_by_task(values, parts)]
                live = among(values, np.sort(np.concatenate(shared)))
                for part, told, contents in _send(rows, records[live], values[live], parts):
                    yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([told], pa.binary()), pa.array([contents], pa.binary())], ["part", "records", "contents"])

    def compare(group: pa.Table) -> pa.Table:
        found = _compare(group, least)
        columns = (found["doc"], found["mark"], found["start"], found["start"] + found["size"])
        return pa.table([pa.array(np.ascontiguousarray(column)) for column in columns], ["doc_id", "mark", "first", "last"])

    gram_schema = pa.schema([("pack", pa.string()), ("part", pa.int32()), ("grams", pa.binary()), ("several", pa.binary())])
    packs = materialize(usable.select("doc_id", "mark", "text").mapInArrow(pack, "pack string, data binary"))
    asked = packs.mapInArrow(grams, "pack string, part int, grams binary, several binary")
    shared = asked.groupBy("part").applyInArrow(_shared_grams, "pack string, part int, shared binary")
    answers = shared.groupBy("pack").agg(F.collect_list(F.struct("part", "shared")).alias("answers"))
    sent = packs.join(answers, "pack").mapInArrow(send, "part int, records binary, contents binary")
    return sent.groupBy("part").applyInArrow(compare, SPANS)


def remove_repeats(docs: DataFrame, least: int = 50) -> DataFrame:
    """Cut from every document what documents with smaller ids already hold.

    Texts are UTF-8 bytes, a null one empty.  A byte goes if a string of ``least`` bytes around it also
    starts in a document with a smaller id; all strings are judged on the texts as given.  Rows with equal
    ids never shorten each other, and rows without an id stay whole.  Returns one row per input row:
    ``doc_id``, ``n_bytes``, ``spans`` (the removed runs as first and exclusive last byte) and ``kept``
    (binary).
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("mark"), text.alias("text"))
    spans = repeated_spans(rows, least)
    own = spans.groupBy("doc_id", "mark").agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("found"))

    def squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small = zstandard.ZstdCompressor(level=LEVEL).compress
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([small(text.as_py()) for text in batch.column(2)], pa.binary())], ["doc_id", "mark", "text"])

    joined = rows.mapInArrow(squeeze, "doc_id long, mark int, text binary").join(own, ["doc_id", "mark"], "left").select("doc_id", "text", F.col("found.first").alias("first"), F.col("found.last").alias("last"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            out = []
            for doc, text, first, last in zip(*(column.to_pylist() for column in batch.columns)):
                text = expand(text) if text else b""
                runs: list[dict] = []
                for begin, end in zip(first or (), last or ()):
                    if runs and begin <= runs[-1]["last"]:
                        runs[-1]["last"] = max(end, runs[-1]["last"])
                    else:
                        runs.append({"first": begin, "last": end})
                edges = [0, *(edge for run in runs for edge in run.values()), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append({"doc_id": doc, "n_bytes": len(text), "spans": runs, "kept": kept})
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))), ("kept", pa.binary())])
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, spans array<struct<first:int,last:int>>, kept binary")


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats an earlier one in strings of 50 bytes, and a digest of the rest."""
    cut = remove_repeats(read(spark, folder, "documents"), least=50)
    removed = F.col("n_bytes") - F.length("kept")
    return cut.select("doc_id", "n_bytes", removed.cast("long").alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
