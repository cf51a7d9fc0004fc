"""Whitening, fill-in-the-middle examples and source mixing against plain versions, on rows made up for the tests."""

import hashlib
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marginflow.llm import infill, mixing, whitening

VECTORS = "vec_id long, embedding array<float>, v string"  # with an extra column whose name also occurs inside the operator


@pytest.mark.parametrize("case", ["spread", "equal", "diagonal", "flat", "one"])
def test_leading_components_are_those_of_a_full_solver(case):
    draw = np.random.default_rng(3)
    turn = np.linalg.qr(draw.standard_normal((30, 30)))[0]
    values = {
        "spread": np.geomspace(1e6, 1e-3, 30), "equal": np.array([5.0] * 4 + [5 - 1e-9] + [2.0] * 25), "diagonal": np.arange(30.0), "flat": np.zeros(30), "one": np.ones(1)
    }[case]
    matrix = np.diag(values) if case in ("diagonal", "one") else (turn * values) @ turn.T
    found, vectors = whitening.leading_components((matrix + matrix.T) / 2, 8)
    size = max(values.max(), 1e-300)
    assert np.allclose(found / size, np.sort(values)[::-1][:8] / size, atol=1e-14)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-12 * size


def test_whitened_vectors_match_a_plain_version(spark):
    draw = np.random.default_rng(1)
    points = (draw.standard_normal((400, 12)) * np.linspace(0.1, 2, 12) + 3).astype(np.float32)
    points[200:] = points[200]  # half of all rows are copies
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    odd = [(900, None, ""), (901, [], ""), (902, [1.0] * 11 + [None], ""), (903, [math.nan] * 12, ""), (904, [math.inf] * 12, ""), (905, [1.0, 2.0], ""), (906, [3e38] * 12, "")]
    table = spark.createDataFrame(rows + odd, VECTORS).repartition(5)
    model = whitening.fit(table)
    found = {r.vec_id: r for r in whitening.whiten(table, model).collect()}
    x = np.floor(points.astype(float) * 1024).astype(int) + 100_000
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert sorted(found) == list(range(400)) and model.n == 400
    assert np.allclose(model.values, values[::-1][:8])
    assert [found[i].deviation for i in range(400)] == [sum((400 * a - b) ** 2 for a, b in zip(map(int, p), map(int, x.sum(axis=0)))) for p in x]
    wanted = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    got = np.array([found[i].whitened for i in range(400)])
    assert np.allclose(np.abs(got), np.abs(wanted), atol=1e-8)
    assert whitening.identity_error(whitening.whiten(table, model), model) < 1e-9


def test_vectors_without_variance_have_no_components(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], "") for i in range(3)], VECTORS)
    assert len(whitening.fit(same).values) == 0
    assert whitening.fit(same.limit(0)) is None
    line = spark.createDataFrame([(i, [float(i), 2.0 * i], "") for i in range(3)], VECTORS)
    assert len(whitening.fit(line).values) == 1


TEXTS = [None, "", "one line", "a\nb\nc\n", "\n\n\n", "with <S> inside\nb\n", "é" * 9000 + "\nend", "x\r\ny\x0bz\n" * 3000, "<\nP>\n<\nM>", "last\nwithout end"]


def example_by_hand(doc_id, text):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    draw = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(draw[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return doc_id, len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 50:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_and_their_restoration_match_a_plain_version(spark):
    docs = [(i * len(TEXTS) + j, text, "x") for i in range(12) for j, text in enumerate(TEXTS)]
    docs += [(None, "no id\nat all\n", "x"), (5, "the same id\n", "x"), (3, TEXTS[3], "x"), (3, TEXTS[3], "x")]
    table = spark.createDataFrame(docs, "doc_id long, text string, key string").repartition(4)
    wanted = [example_by_hand(doc_id, text) for doc_id, text, _ in docs]
    assert {row[2] for row in wanted} == {"plain", "psm", "spm"}
    order = lambda rows: sorted(rows, key=str)
    assert order(map(tuple, infill.examples(table).collect())) == order(wanted)
    sha = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    assert order(map(tuple, infill.digests(table).collect())) == order((*row[:5], sha(row[5]), sha(doc[1])) for row, doc in zip(wanted, docs))
    assert infill.digests(table.limit(0)).count() == 0


def targets_by_hand(sizes, weights, most):
    total, fixed = sum(sizes), {}
    while True:
        open_ = [i for i in range(len(sizes)) if i not in fixed]
        each = (total - sum(fixed.values())) / (sum(weights[i] for i in open_) or 1)
        above = {i: most * sizes[i] for i in open_ if each * weights[i] > most * sizes[i]}
        if not above:
            return [fixed.get(i, each * weights[i]) for i in range(len(sizes))]
        fixed.update(above)


def test_mixed_sources_come_near_their_targets(spark):
    words = {"b": 4000, "a": 300, "Z": 2500, "é": 900, None: 700, "zero": 0, "\U0001f600": 40}
    docs = [(i * 7 + j, "w " * (1 + i % 9) if source != "zero" else " \t", source, 5) for j, source in enumerate(words) for i in range(words[source] or 3)]
    table = spark.createDataFrame(docs + [(None, None, "a", 5)], "doc_id long, text string, source string, size int").repartition(5)
    found = mixing.repetitions(table)
    assert found.columns == ["doc_id", "text", "source", "size", "source_size", "target", "copies"]
    rows = found.collect()
    assert len(rows) == len(docs) + 1
    per = {s: [r for r in rows if r.source == s] for s in words}
    order = sorted((s for s in words if s is not None), key=lambda s: [ord(c) for c in s]) + [None]
    sizes = [sum(len((r.text or "").split()) for r in per[s]) for s in order]
    wanted = targets_by_hand(sizes, [(5, 2, 1)[i % 3] for i in range(len(order))], 3)
    for source, size, target in zip(order, sizes, wanted):
        assert {(r.source_size, round(r.target, 6)) for r in per[source]} == {(size, round(target, 6))}
        assert abs(sum(r.size * r.copies for r in per[source]) - target) <= 0.02 * target + 5
        low = math.floor(target / size) if size else 0
        assert {r.copies for r in per[source]} <= {low, low + 1} and all(r.copies <= 3 for r in per[source])
    again = mixing.repetitions(table.repartition(2))
    assert sorted((str(r.doc_id), r.copies) for r in again.collect()) == sorted((str(r.doc_id), r.copies) for r in rows)
    mixed = mixing.mix(table)
    assert mixed.columns == table.columns and mixed.count() == sum(r.copies for r in rows)
    assert mixing.repetitions(table.limit(0)).count() == 0 and mixing.repetitions(table.where(F.col("source") == "zero")).agg(F.sum("copies")).first()[0] == 0
