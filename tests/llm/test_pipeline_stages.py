"""Stages of the corpus pipeline on odd tables made up for the tests."""

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

CLASHING = ("text_hash", "_id", "_live", "_found", "lang_pred", "row", "found", "live", "masked", "number", "doc", "hash", "component_id", "key")
QUESTION = "A train leaves the old station at 40 km and later a second train leaves the same station at 40 km again"
FILLER = "the {} miller went down to the {} river because nobody else would carry the {} grain home before winter"


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def table(spark, rows):
    columns = ", ".join(f"`{c}` string" for c in CLASHING)
    rows = [(doc_id, text, "en", "web", len(text or ""), *CLASHING) for doc_id, text in rows]
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {columns}")


def test_stages_keep_columns_of_any_name_and_decide_on_rows(spark, folder):
    clean = [FILLER.format(*words) for words in (("old", "wide", "last"), ("young", "cold", "wet"), ("tired", "slow", "rye"))]
    secret = f"{clean[2]} with password=mine4567 inside"  # made up
    docs = table(spark, [(None, QUESTION), (None, clean[0]), (7, QUESTION), (7, clean[1]), (7, clean[1]), (None, secret), (8, None), (9, "")])
    want = {
        "language": [QUESTION, clean[0], QUESTION, clean[1], clean[1], secret],
        "near_duplicates": [QUESTION, clean[0], clean[1], secret, None],
        "decontamination": [clean[0], clean[1], clean[1], secret, None, ""],
        "secrets": [QUESTION, clean[0], QUESTION, clean[1], clean[1], f"{clean[2]} with [SECRET] inside", None, ""],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns, name
        rows = out.collect()
        assert sorted((r.text or "") for r in rows) == sorted((t or "") for t in want[name]), name
        assert {tuple(r)[5:] for r in rows} == {CLASHING} and all(r.n_chars == len(r.text or "") for r in rows), name
        assert stage(spark, docs.limit(0), folder).count() == 0, name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.where("piece = 0").count() == docs.count()


def test_long_lists_of_keys_take_time_in_proportion(spark):
    import random
    import time

    from marginflow.llm import secrets

    draw = random.Random(1)

    def seconds(keys):
        text = " ".join(f"{draw.getrandbits(128):032x}" for _ in range(keys))
        docs = spark.createDataFrame([(1, text, "s")], "doc_id long, text string, source string")
        began = time.monotonic()
        assert secrets.scan(docs).selectExpr("size(found)").first()[0] == keys
        return time.monotonic() - began

    seconds(100)
    assert seconds(16000) < 30  # a search of the whole text at every match takes minutes
