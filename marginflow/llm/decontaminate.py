"""Find benchmark questions in a corpus, also with other numbers, names and units in them.

Texts become templates: numbers, units after numbers and names turn into typed placeholders.  Windows
of template words are joined by hash, first the few rarest of every question: a document without any of
them cannot hold enough of it.  The pairs that remain are compared window by window.  A window with the
question's own words counts as it is, one with other values only if its slots agree: what stands for one
value in the question must be one value in the document.
All work is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginflow.llm.common import materialize, read, whole_text

UNITS = "km|cm|mm|m|kg|g|mg|lb|lbs|oz|ml|l|s|sec|seconds?|min|minutes?|h|hours?|days?|weeks?|months?|years?|miles?|meters?|metres?|feet|foot|inch|inches|grams?|liters?|litres?|dollars?|euros?|cents?|percent|mph|kmh"
MARKS = ".,;:!?\"'()[]{}*$%&#«»¿¡"
NAME, NUMBER, UNIT = "\x01", "\x02", "\x03"
#: Stands before a capitalised word that may be a name or just open a sentence.
OPENER = "\x04"


def words_and_template(text: Column) -> tuple[Column, Column]:
    """The text without punctuation, and the same with values replaced by placeholders.

    In both, words that open a sentence with a capital letter follow an ``OPENER``.
    """
    marked = F.regexp_replace(text, r"(?<=[\p{Ll},;] )(?=\p{Lu}\p{Ll})", NAME)
    marked = F.regexp_replace(marked, r"(?<![^\s\"'(\[*«¿¡])(?=\p{Lu}\p{Ll})", OPENER)
    plain = F.lower(F.trim(F.regexp_replace(F.translate(marked, MARKS, ""), r"\s+", " ")))
    slots = F.regexp_replace(plain, rf"{NAME}\S+", NAME)
    slots = F.regexp_replace(slots, rf"(?<![^ ])[-+]?\d+(?:{UNITS})?(?![^ ])", NUMBER)
    slots = F.regexp_replace(slots, rf"(?<={NUMBER} ){OPENER}?(?:{UNITS})(?![^ ])", UNIT)
    return plain, slots


def opening_names(words: Column, slots: Column) -> Column:
    """The template of a question with a placeholder for each name that opens a sentence.

    Such a word is a name if the question also has it capitalised within a sentence, or opens several
    sentences with it and never has it in lower case.
    """

    def slot(word: Column) -> Column:
        bare = F.translate(word, OPENER, "")
        often = F.size(F.filter(words, lambda w: w == word)) > 1
        name = F.array_contains(words, F.concat(F.lit(NAME), bare)) | (often & ~F.array_contains(words, bare))
        return F.when(word.startswith(OPENER) & name, F.lit(NAME)).otherwise(bare)

    return F.transform(slots, slot)


def templates(rows: DataFrame, *keys: str, question: bool = False) -> DataFrame:
    """Word arrays of every text: ``plain``, its template in ``slots``, and ``named``.

    In ``named``, placeholders also stand for words that open a sentence: for the names among them in a
    ``question``, for all of them in other texts.
    """
    plain, slots = words_and_template(whole_text())
    texts = rows.select(*keys, F.split(plain, " ").alias("plain"), slots.alias("slots"))
    named = opening_names(F.col("plain"), F.split("slots", " ")) if question else F.split(F.regexp_replace("slots", rf"{OPENER}\S+", NAME), " ")
    return texts.select(*keys, "plain", F.split(F.translate("slots", OPENER, ""), " ").alias("slots"), named.alias("named"))


def run_starts(length: int) -> Column:
    return F.sequence(F.lit(0), F.greatest(F.size("slots") - length, F.lit(0)))


def words_at(column: str, i: Column, length: int, width: int) -> list[Column]:
    """A run of ``length`` words, filled up to ``width`` with nulls.  Words are read one by one, since slice copies the array."""
    return [F.get(column, i + k) if k < length else F.lit(None).cast("string") for k in range(width)]


def window_hashes(rows: DataFrame, key: str, lengths: tuple[int, ...]) -> DataFrame:
    """The different ``hash`` values that ``template_windows`` gives for each text, and nothing else of them."""
    width = max(lengths)

    def hashes(column: str, length: int) -> Column:
        return F.transform(run_starts(length), lambda i: F.xxhash64(*words_at(column, i, length, width)))

    found = F.array_distinct(F.concat(*(hashes(c, length) for length in lengths for c in ("slots", "named"))))
    return templates(rows, key).select(key, F.explode(found).alias("hash"))


def template_windows(rows: DataFrame, key: str, width: int, question: bool = False, shorter: tuple[int, ...] = ()) -> DataFrame:
    """Every run of ``width`` template words: ``key``, ``pos``, ``window``, ``hash``, the plain ``words`` and their ``mark``.

    ``window`` is the hash of the template in which words that open a sentence stay as they are.  A run with
    such words comes a second time with placeholders for them; a ``question`` also gets the ``template``.
    ``mark`` is what then stands for an ``OPENER`` in the words.  A text with fewer words gives one run,
    filled up with nulls.  For each length in ``shorter`` there are also all runs of that many words, filled
    up likewise; nulls do not change the hash.
    """
    texts = templates(rows, key, question=question)

    def runs(length: int) -> Column:
        def window(i: Column) -> Column:
            slots, named, words = (words_at(c, i, length, width) for c in ("slots", "named", "plain"))
            fields = [i.alias("pos"), F.xxhash64(*slots).alias("window"), F.xxhash64(*named).alias("named"), F.array(*words).alias("words")]
            return F.struct(*fields, *([F.array(*slots).alias("template"), F.array(*named).alias("named_template")] if question else []))

        return F.transform(run_starts(length), window)

    windows = F.concat(runs(width), *map(runs, shorter)) if shorter else runs(width)
    found = texts.select(key, F.explode(windows).alias("w")).select(key, "w.*")

    def form(value: str, mark: str, template: str) -> Column:
        return F.struct(F.col(value).alias("hash"), F.lit(mark).alias("mark"), *([F.col(template).alias("template")] if question else []))

    literal = form("window", "", "template")
    forms = F.when(F.col("window") == F.col("named"), F.array(literal)).otherwise(F.array(literal, form("named", NAME, "named_template")))
    return found.select(key, "pos", "window", "words", F.explode(forms).alias("f")).select(key, "pos", "window", "words", "f.*")


def marked_words() -> Column:
    """The ``words`` of a window as its ``mark`` says."""
    return F.transform("words", lambda w: F.replace(w, F.lit(OPENER), F.col("mark")))


def item_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Windows to look for: ``item_id``, ``item_pos``, ``item_window``, ``hash``, ``item_values`` and their ``length`` in words.

    ``item_values`` are the plain words if the run has a placeholder, else null.  Runs of placeholders
    alone say nothing and are left out.
    """
    kinds = F.array(*map(F.lit, (NAME, NUMBER, UNIT)))
    windows = template_windows(benchmark, "item_id", width, question=True).withColumn("template", F.array_compact("template"))
    windows = windows.where(F.size(F.array_except("template", kinds)) > 0)
    values = F.when(F.arrays_overlap("template", kinds), marked_words())
    return windows.select("item_id", F.col("pos").alias("item_pos"), F.col("window").alias("item_window"), "hash", values.alias("item_values"), F.size("template").alias("length"))


def rarest_windows(asked: DataFrame, least: float) -> DataFrame:
    """Hashes of the windows of each item of which a document needs at least one: ``item_id`` and ``hash``.

    Of n different windows a match holds ``least`` * n or more, so it misses fewer than the rest and one
    more.  Windows that few items share are taken first; windows of one template are thus seldom looked for.
    """
    shared = asked.groupBy("hash").agg(F.count_distinct("item_id").alias("items"))
    windows = asked.join(shared, "hash").groupBy("item_id", "item_window").agg(F.max("items").alias("items"), F.collect_set("hash").alias("hashes"))
    of_item = Window.partitionBy("item_id")
    place = F.row_number().over(of_item.orderBy("items", "item_window"))
    total = F.count("*").over(of_item)
    # A hair less than the threshold, since products of fractions may round up.
    needed = total - F.ceil(total * F.lit(least - 1e-9)) + 1
    chosen = windows.select("item_id", "hashes", place.alias("place"), needed.alias("needed")).where("place <= needed")
    return chosen.select("item_id", F.explode("hashes").alias("hash")).distinct()


def matching_rows(docs: DataFrame, benchmark: DataFrame, width: int = 5, least: float = 0.8) -> DataFrame:
    """As ``find_leaks``, with the document as ``doc``: a struct of ``doc_id`` and ``text_hash``, which tells rows apart."""
    asked = materialize(item_windows(benchmark.where("trim(text) <> ''"), width))
    sizes = asked.groupBy("item_id").agg(F.countDistinct("item_window").alias("windows"))
    shorter = tuple(sorted(r["length"] for r in asked.where(F.col("length") < width).select("length").distinct().collect()))
    texts = docs.where("trim(text) <> ''").select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc"), "text")
    rare = materialize(rarest_windows(asked, least))
    pairs = materialize(window_hashes(texts, "doc", (width, *shorter)).join(rare, "hash").select("doc", "item_id").distinct())
    # Only documents that may hold an item are cut into windows with their words, and compared with that item alone.
    near = texts.join(pairs.select("doc").distinct(), "doc", "left_semi").dropDuplicates(["doc"])
    found = template_windows(near, "doc", width, shorter=shorter).join(pairs.join(asked, "item_id"), ["doc", "hash"])
    values = F.when(F.col("item_values").isNotNull(), marked_words()).alias("values")
    hits = materialize(found.select("doc", "item_id", "item_window", (F.col("pos") - F.col("item_pos")).alias("shift"), "item_values", values))
    pair = ["doc", "item_id", "shift"]
    hits = hits.withColumn("same", F.coalesce(F.col("values") == F.col("item_values"), F.lit(True)))
    slots = hits.where("item_values is not null").select(*pair, F.explode(F.arrays_zip("item_values", "values")).alias("v")).distinct()
    torn = slots.groupBy(*pair, "v.item_values").count().where("count > 1").groupBy(*pair).agg(F.collect_list("item_values").alias("torn"))
    changed = F.filter(F.arrays_zip("item_values", "values"), lambda v: ~v["item_values"].eqNullSafe(v["values"]))
    agree = F.col("torn").isNull() | ~F.arrays_overlap(F.transform(changed, lambda v: v["item_values"]), "torn")
    kept = hits.where("same").unionByName(hits.where("not same").join(torn, pair, "left").where(agree).select(*hits.columns))
    found = kept.groupBy("doc", "item_id", "item_window").agg(F.max("same").alias("same")).groupBy("doc", "item_id")
    found = found.agg(F.count("*").alias("matched"), F.avg(F.col("same").cast("int")).alias("same_values")).join(sizes, "item_id")
    return found.withColumn("containment", F.col("matched") / F.col("windows")).where(F.col("containment") >= least).select("doc", "item_id", "containment", "same_values")


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 5, least: float = 0.8) -> DataFrame:
    """Pairs of document and benchmark item whose template it holds.

    Returns ``doc_id``, ``item_id``, ``containment`` (share of the item's different windows that the
    document has, at least ``least``) and ``same_values`` (share of the matched windows whose slots hold
    the item's own values: 1 for a plain copy, less for a question with new values).  A window with a new
    value counts only if the value it replaces has no other one at that shift between document and item.
    An item of fewer than ``width`` words is looked for as a whole.  Null and empty texts on either side
    match nothing.  Rows equal in id and text are one document; others are apart, whatever their ids.
    """
    return matching_rows(docs, benchmark, width, least).select("doc.doc_id", "item_id", "containment", "same_values")


def without_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 5, least: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item; null and empty texts stay."""
    leaks = matching_rows(docs, benchmark, width, least).select("doc").distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    key = F.struct(F.col("row.doc_id").alias("doc_id"), F.xxhash64("row.text").alias("text_hash"))
    return rows.join(leaks, key == leaks["doc"], "left_anti").select("row.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item and how much of it."""
    return find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
