"""Repeated passages and near-duplicates against plain versions, on rows made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from marginflow.llm import repeats, simhash
from marginflow.llm.components import connected_components

DOCS = "doc_id long, text string, fp string"  # with an extra column whose name also occurs inside the operators


def removed_by_hand(docs, least):
    """(id, bytes removed, runs, digest of the rest), from a table of every string and its first holder."""
    first = {}
    for doc, text in sorted((d, t or "") for d, t in docs):
        data = text.encode()
        for i in range(len(data) - least + 1):
            first.setdefault(data[i : i + least], doc)
    out = []
    for doc, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - least + 1):
            if first[data[i : i + least]] < doc:
                gone[i : i + least] = b"\1" * least
        runs = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(data)))
        out.append((doc, sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest()))
    return sorted(out)


def test_segments_hold_every_string_once(monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK", 100)  # long texts are cut, short ones hashed together
    texts = [b"", b"short", bytes(range(50)), bytes(range(256)) * 3, b"a" * 333, bytes(range(49)), bytes(range(80))]
    found = []
    for segment in repeats.segments(texts, 50):
        for which, first, count, value in zip(*(column.tolist() for column in segment)):
            found += [(which, start, value) for start in range(first, first + count)]
    alone = [repeats.least_grams(np.frombuffer(text, np.uint8), 50).tolist() if len(text) >= 50 else [] for text in texts]
    assert sorted(found) == [(which, start, value) for which, values in enumerate(alone) for start, value in enumerate(values)]


@pytest.mark.parametrize("common", [10**9, 2])
def test_repeats_match_a_table_of_all_strings(spark, monkeypatch, common):
    monkeypatch.setattr(repeats, "FREQUENT_DOCS", common)  # both ways to share out the work
    monkeypatch.setattr(repeats, "SUFFIXES_AT_ONCE", 2000)
    draw = random.Random(5)
    pool = ["".join(draw.choice("abé ") for _ in range(300)) for _ in range(4)]
    docs = [(500, None), (501, ""), (502, "a" * 400), (503, "a" * 90), (504, "ab" * 100), (505, pool[0]), (506, pool[0])]
    for doc in draw.sample(range(400), 120):
        cuts = [(draw.choice(pool), draw.randint(0, 200), draw.randint(0, 200)) for _ in range(draw.randint(1, 4))]
        docs.append((doc, "x".join(text[at : at + size] for text, at, size in cuts)))
    table = spark.createDataFrame([(*d, "extra") for d in docs], DOCS).repartition(3)
    cut = repeats.remove_repeats(table, 50)
    found = cut.select("doc_id", F.col("n_bytes") - F.length("kept"), F.size("spans"), F.sha2("kept", 256)).collect()
    assert sorted(map(tuple, found)) == removed_by_hand(docs, 50)


def test_rows_without_an_id_or_with_equal_ids_stay_whole(spark):
    text = "the same long passage stands in each of these rows, word for word"
    rows = spark.createDataFrame([(None, text, ""), (7, text, ""), (7, text + "!", "")], DOCS)
    assert [bytes(r.kept).decode() for r in repeats.remove_repeats(rows).orderBy(F.length("kept")).collect()] == [text, text, text + "!"]
    assert repeats.remove_repeats(rows.limit(0)).count() == 0


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_groups_match_all_pairs(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text")
    texts = {r.doc_id: r.text for r in docs.collect()}
    marks = {doc: plain_fingerprint(text) for doc, text in texts.items()}
    group = {doc: doc for doc in marks}
    changed = True
    while changed:
        changed = False
        for a in sorted(marks):
            low = min(group[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 2)
            if low < group[a]:
                group[a], changed = low, True
    found = simhash.near_duplicates(docs.withColumn("component", F.lit(1))).distinct().collect()
    assert {(r.doc_id, r.fp % (1 << 64), r.component_id) for r in found} == {(d, marks[d], group[d]) for d in marks}


def test_masks_cover_every_pair_within_the_radius(spark):
    draw = random.Random(1)
    masks = simhash.covering_masks(2)
    for _ in range(3000):
        differing = sum(1 << bit for bit in draw.sample(range(64), draw.randint(0, 2)))
        assert any(differing & mask == 0 for mask in masks)
    base = 0x123456789ABCDEF
    values = [base, base ^ 3, base ^ 15, base ^ (1 << 62), ~base]
    pairs = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long"), 2).distinct().collect()
    want = {(min(a, b), max(a, b)) for a in values for b in values if a != b and ((a ^ b) % (1 << 64)).bit_count() <= 2}
    assert {(r.a, r.b) for r in pairs} == want


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
