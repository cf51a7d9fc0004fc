"""Packing round trips, exact search and the whole pipeline."""

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from marginflow.llm import nearest, packing


@pytest.mark.parametrize("seed", range(40))
def test_plans_hold_every_piece_and_no_more_than_fits(seed):
    draw = random.Random(seed)
    capacity = draw.randint(5, 60)
    lengths = Counter(draw.randint(1, capacity if seed % 2 else capacity // 3 + 1) for _ in range(draw.randint(0, 300)))
    patterns = packing.plan(dict(lengths), capacity)
    held = Counter()
    for pattern in patterns:
        assert sum(size * each for size, each in pattern.parts) + pattern.left == capacity and pattern.left >= 0
        held.update({size: each * pattern.count for size, each in pattern.parts})
    assert held == lengths
    least = -(-sum(size * n for size, n in lengths.items()) // capacity)
    assert least <= sum(p.count for p in patterns) <= 1.25 * least + 1


def test_words_encode_like_whole_texts():
    tokens = packing.WordTokens(packing.default_tokenizer())
    for text in ["", " ", "a  b", " a", "a ", "a\n b", "a \n b", "x   y", "a <|endoftext|> b", "it's 12 o'clock,\tisn't it?", "né à　b c", "a" * 3000]:
        assert tokens.of(text) == tokens.encode(text), text


def test_packed_pieces_fill_sequences_without_gaps(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    rows = packing.pack_documents(docs).toPandas().sort_values(["sequence_id", "offset"])
    assert (rows.offset == rows.groupby("sequence_id").length.cumsum() - rows.length).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 1024
    assert rows.sequence_id.nunique() <= 1.01 * -(-rows.length.sum() // 1024) + 1
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    lengths = rows.groupby("doc_id").length.sum()
    for r in docs.limit(50).collect():
        assert lengths[r.doc_id] == len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_search_finds_the_best_of_all_rows(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 150)
    monkeypatch.setattr(nearest, "LEAF_ROWS", 8)
    draw = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in draw.normal(size=5).round(1)]) for i in range(500)]  # rounded, so that scores tie
    broken = [(1000, None), (1001, [1.0, None, 1.0, 1.0, 1.0]), (1002, [float("nan")] * 5), (1003, [float("inf")] * 5), (1004, []), (1005, [1.0])]
    table = spark.createDataFrame(vectors + broken, "vec_id long, embedding array<float>")
    found = nearest.top_k(table, table.where("vec_id % 50 = 0"), k=7)
    whole = {i: np.floor(np.float32(v).astype(float) * 1024) for i, v in vectors}
    want = set()
    for q in range(0, 500, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        want |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == want
    assert nearest.top_k(table.limit(0), table.limit(0)).count() == 0


def test_pipeline_keeps_clean_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, f"{data_root}/odd")
        assert docs.columns == columns, name
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    packed = {r.doc_id for r in corpus_pipeline.run(spark, f"{data_root}/odd").select("doc_id").collect()}
    assert packed == kept and len(kept) > 800
