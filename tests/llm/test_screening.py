"""Secrets, benchmark questions, licenses, languages and web lists on rows made up for the tests."""

import datetime as dt
import random
import re
import textwrap

from pyspark.sql import functions as F

from marginflow.llm import decontaminate, language, licenses, revisits, secrets, url_lists
from marginflow.llm.urls import canonical

KEY = "0123456789abcdef01234567"  # made up, like all credentials here


def test_known_secrets_have_the_places_that_a_plain_search_gives(spark):
    texts = [
        f"😀 Token = '{KEY}' and secret=abc then password: hunter22.", "AKIA" + "Q7" * 10 + " AKIASHORT", f"x{KEY}ff", None, "", "token:secret:longvalue",
        "api-key apikey=ABCDEF api_key=\"ABCDE\" PASSWD  :  zzzzzzz", "é" * 5000 + f" secret={KEY}",
    ]
    patterns = {"assign": (secrets.VALUE, 1, 6), "access": ("AKIA[A-Z0-9]+", 0, 20), "hex": ("[0-9a-f]+", 0, 24)}
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(texts)], "doc_id long, text string, source string, found string")
    for row in secrets.find_secrets(docs).collect():
        want = {(kind, m.start(), m.end()) for kind, (p, g, least) in patterns.items() for m in re.finditer(p, texts[row.doc_id] or "") if len(m[g]) >= least}
        assert {(s.kind, s.start, s.end) for s in row.found if s.kind != "opaque"} == want


def test_widely_held_values_are_examples_and_the_others_are_masked(spark):
    rows = [(i, f"password=example123 in text {i}", f"owner{i}") for i in range(6)]
    rows += [(10, "my password=mine4567 here", "owner1"), (11, "my password=mine4567 here", "owner1"), (12, "plain", None), (None, "secret=alone99", None), (13, None, "owner2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n_chars", F.length("text"))
    masked = {r.doc_id: (r.text, r.n_chars) for r in secrets.mask_live(docs).collect()}
    assert masked[3] == ("password=example123 in text 3", 29) and masked[13] == (None, None) and masked[12] == ("plain", 5)
    assert masked[10] == masked[11] == ("my [SECRET] here", 16) and masked[None][0] == "[SECRET]"
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_addresses_and_paths_are_not_masked(spark):
    clean = [
        "see https://en.wikipedia.org/wiki/2022_FIFA_World_Cup_qualification for more", "open /home/ann/Projects/2024/Report_Final_Version.txt",
        "at https://docs.example.org/d/1aB2cD3eF4gH5iJ6kL7mN8oP9/edit", "in Reports_2024/Annual_Summary_Of_Sales now", "class AbstractSingletonProxyFactoryBean2 here",
    ]
    keys = ["wJ4lrXUt7FEMI/K7MDENG/bPxRf9CYzQ3mT8vLk2", "q7Rz2LmX9vTb4KcW8sNd3HyP"]  # made up
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(clean + [f"use {k} here" for k in keys])], "doc_id long, text string, source string")
    masked = [r.text for r in secrets.mask_live(docs).orderBy("doc_id").collect()]
    assert masked == clean + ["use [SECRET] here"] * 2


def test_questions_with_new_values_are_found_if_the_slots_agree(spark):
    question = "A train leaves the old station at 40 km and later a second train leaves the same station at 40 km again"
    docs = [
        (1, f"Some words before. {question}. Some words after it."),
        (2, question.replace("40", "75")),
        (3, question.replace("40", "75", 1)),  # one value became two
        (4, "A train of thought leaves the old ideas at home and later a second one"),
        (5, None), (6, ""), (7, "1 2 3 4 5 6 7 8 9"),
    ]
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, hash int")
    items = spark.createDataFrame([(1, question), (2, None), (3, ""), (4, "10 20 30 40 50 60")], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.same_values) for r in decontaminate.find_leaks(table, items).collect()}
    assert found[1] == (1, 1.0) and found[2][0] == 1 and found[2][1] < 1 and set(found) == {1, 2}
    assert decontaminate.find_leaks(table.limit(0), items).count() == 0


def test_one_wrong_value_does_not_hide_a_near_copy(spark):
    filler = "the old town had a bridge and a mill where many people met each week to trade cloth and grain"
    passage = f"In 1815 {filler} until the war of 1815 ended and {filler.replace('old', 'new')} again as before"
    docs = spark.createDataFrame([(1, passage.replace("of 1815", "of 1816"))], "doc_id long, text string")
    found = decontaminate.find_leaks(docs, spark.createDataFrame([(1, passage)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.same_values) for r in found] == [(1, 1.0)] and 0.8 < found[0].containment < 1


def test_questions_shorter_than_a_window_are_found_in_long_texts(spark):
    docs = [(1, "At the end of the lesson the teacher asked: Who wrote Hamlet? Nobody knew."), (2, "Who wrote Hamlet?"), (3, "Nobody in the class knew who had written it."), (4, "Who wrote")]
    items = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "Nobody knew the right answer then")], "item_id long, text string")
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id, r.containment, r.same_values) for r in found) == [(1, 1, 1.0, 1.0), (2, 1, 1.0, 1.0)]


def test_names_that_open_sentences_may_change(spark):
    question = "Tom has 12 red apples in a bag. Tom gives 3 of them to his sister. Tom eats 2 more on the way home. How many apples are left?"
    docs = [(1, question.replace("Tom", "Anna")), (2, question.lower()), (3, "Berlin is the capital of Germany."), (4, question)]
    items = spark.createDataFrame([(1, question), (2, "What is the capital of France?")], "item_id long, text string")
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id, r.containment, r.same_values == 1) for r in found) == [(1, 1, 1.0, False), (2, 1, 1.0, True), (4, 1, 1.0, True)]


def test_licenses_are_found_inside_long_texts_and_with_small_changes(spark):
    long_notice = next(n for name, n in licenses.NOTICES if name == "GPL-3.0" and len(n) > 100)
    docs = [
        (1, "word " * 3000 + "Released under the MIT License."),
        (2, "Preface. " + long_notice.replace("free software", "libre software").upper() + " The end."),
        (3, "This text mentions a license and nothing else of it."), (4, None), (5, ""),
    ]
    templates = spark.createDataFrame(licenses.NOTICES, "license string, notice string")
    table = spark.createDataFrame(docs + docs[:1], "doc_id long, text string")
    found = licenses.find_licenses(table, templates).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(1, "MIT"), (2, "GPL-3.0")]
    assert all(r.containment >= 0.8 for r in found)


def test_every_text_with_enough_of_a_notice_is_found(spark):
    # Notices of every length inside other words, with words cut off or replaced, against a search without an index.
    draw = random.Random(5)
    docs = []
    for name, notice in licenses.NOTICES:
        for cut in (0, 1, 2, 5):
            words = notice.split()
            kept = words[cut // 2 : len(words) - (cut - cut // 2)]
            if cut == 5:
                kept = words[:]
                kept[draw.randrange(len(kept))] = "changed"
            before = [f"w{draw.randrange(1000)}" for _ in range(draw.randrange(40))]
            docs.append((len(docs), " ".join([*before, *kept, "and", "more"])))

    def parts(text):
        words = re.sub(r"[.,;:!?\"'()\[\]*]", "", text.lower()).split()
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}

    want = {(i, name, notice) for i, text in docs for name, notice in licenses.NOTICES if len(parts(notice) & parts(text)) >= 0.8 * len(parts(notice))}
    templates = spark.createDataFrame(licenses.NOTICES, "license string, notice string")
    found = {(r.doc_id, r.license, r.notice) for r in licenses.find_licenses(spark.createDataFrame(docs, "doc_id long, text string"), templates).collect()}
    # Other versions of a license that the text has for certain are left out on purpose.
    told = {(i, re.sub(r"-[0-9.]+$", "", name)) for i, name, _ in found}
    assert found <= want and all((i, re.sub(r"-[0-9.]+$", "", name)) in told for i, name, _ in want)
    assert len(found) > 2 * len(licenses.NOTICES)


def test_licenses_in_source_comments_are_found_with_their_version(spark):
    def comment(notice, mark):
        return f"{mark}\n" + "\n".join(f"{mark} {line}" for line in textwrap.wrap(notice, 60)) + "\nimport os\n"

    docs, want = [], set()
    for i, (name, notice) in enumerate(n for n in licenses.NOTICES if len(n[1]) > 100):
        docs += [(10 * i + k, comment(notice, mark)) for k, mark in enumerate(("#", "//", " *", "--"))]
        want |= {(10 * i + k, name) for k in range(4)}
    templates = spark.createDataFrame(licenses.NOTICES, "license string, notice string")
    found = licenses.find_licenses(spark.createDataFrame(docs, "doc_id long, text string"), templates).collect()
    assert {(r.doc_id, r.license) for r in found} == want and {name for _, name in want} >= {"GPL-2.0", "GPL-3.0", "MIT", "BSD"}


def test_held_out_documents_get_their_language(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = language.learn_and_identify(docs.select("doc_id", "text", "lang")).where(language.held_out()).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found) > 200
    odd = spark.createDataFrame([(1, None, "en"), (2, "", "en"), (3, "12 ... !", None)], "doc_id long, text string, lang string")
    assert {(r.lang_pred, r.lang_score) for r in language.identify(odd, language.train(docs)).collect()} == {("und", 0.0)}
    assert {r.lang_pred for r in language.learn_and_identify(odd).collect()} == {"und"}


def test_languages_that_consist_of_copies_are_learned(spark):
    # Invented sentences; each stands in the table hundreds of times.
    texts = {"en": "the cat sat on the mat with the other cats", "de": "der Hund schläft heute unter dem großen Tisch", "fr": "les enfants jouent dans le jardin de la maison", "es": "los niños comen manzanas en la cocina grande", "it": "gli amici mangiano una pizza nella piazza", "nl": "het meisje fietst morgen naar het strand"}
    docs = spark.createDataFrame([(text, lang) for lang, text in texts.items()], "text string, lang string").crossJoin(spark.range(2000).select())
    model = language.train(docs, texts_each=20)
    assert model.languages == sorted(texts) and model.landmarks.shape[1] == len(texts)
    assert model.predict(list(texts.values()))[0] == list(texts)


def test_revisits_resolve_to_the_latest_earlier_response(spark):
    day = dt.datetime(2026, 1, 1)
    rows = [
        (1, "http://a.org/x/?utm_source=q", 0, 200, {"ETag": '"1"', "Content-Length": "9", "X": "old"}),
        (2, "https://A.org/x#top", 5, 200, {"ETag": '"2"', "Content-Length": "8"}),
        (3, "http://a.org/x", 3, 304, {"etag": 'W/"1"', "Content-Length": "0", "x": "new"}),
        (4, "http://a.org/x", 9, 304, {"ETag": '"1"'}),
        (5, "http://a.org/x", 9, 304, {"Date": "now"}),
        (6, "http://b.org/", 9, 304, None), (7, None, 9, 304, None), (8, "http://a.org/x", 9, 404, {}), (9, "http://a.org/x", None, 304, {}),
    ]
    table = spark.createDataFrame([(i, u, t if t is None else day + dt.timedelta(days=t), s, h) for i, u, t, s, h in rows], "capture_id long, url string, fetched_at timestamp, status int, headers map<string,string>")
    found = {r.capture_id: r for r in revisits.resolve_revisits(table).collect()}
    assert {i: (r.outcome, r.response_id) for i, r in found.items()} == {
        1: ("full", 1), 2: ("full", 2), 3: ("etag", 1), 4: ("changed", None), 5: ("unvalidated", 2),
        6: ("no response", None), 7: ("no response", None), 8: ("other", None), 9: ("no response", None),
    }
    assert found[3].headers == {"etag": 'W/"1"', "content-length": "9", "x": "new"}


def test_lists_apply_as_they_stood(spark):
    def day(n):
        return dt.datetime(2026, 1, n)

    entries = [("block", "b.org", "add", day(2)), ("block", "b.org", "add", day(3)), ("block", "b.org", "remove", day(5)), ("allow", "b.org/ok/", "add", day(4)), ("block", None, "add", day(1)), ("block", "c.org", "remove", day(1))]
    seen = [(1, "http://www.b.org/", 1), (2, "http://www.b.org/", 2), (3, "http://b.org/ok/page", 4), (4, "http://b.org/", 5), (5, "http://ab.org/", 3), (6, None, 3), (7, "nonsense", 3)]
    captures = spark.createDataFrame([(i, u, day(n)) for i, u, n in seen], "capture_id long, url string, fetched_at timestamp")
    table = spark.createDataFrame(entries, "list string, pattern string, action string, changed_at timestamp")
    found = {r.capture_id: (r.lists, r.blocked) for r in url_lists.apply_lists(captures, table).collect()}
    none = ([], False)
    assert found == {1: none, 2: (["block"], True), 3: (["allow", "block"], False), 4: none, 5: none, 6: none, 7: none}


def test_addresses_of_one_page_agree(spark):
    same = ["http://A.org:80/p/?b=2&a=1", "https://a.org/p?a=1&b=2&utm_medium=x#y", " //a.org/p?a=1&b=2"]
    rows = spark.createDataFrame([(u,) for u in same], "url string").select(canonical(F.col("url")).alias("c"))
    assert {r.c for r in rows.collect()} == {"a.org/p?a=1&b=2"}
