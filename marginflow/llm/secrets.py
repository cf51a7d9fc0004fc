"""Find secrets in text and tell examples from live-looking credentials by who has them.

Candidates are matched with regular expressions.  Each value is then counted over the whole corpus: one
that many owners hold is a copied example, one that few hold looks live.  All work is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginflow.llm.common import let, materialize, read, whole_text

VALUE = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in the order in which spans with equal starts are listed, with pattern, the group that holds the
#: value and its least length.  Runs with a lower bound in the pattern match as longer runs do.
KINDS = (
    ("assign", VALUE, 1, 6),
    ("access", "AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", "[0-9a-f]{24,}", 0, 24),
)
#: Keys of unknown form: long runs that mix cases and digits.  They count as secrets only if they look live.
#: Runs that start with a folder name or lie in a web address before its query are parts of a path.
OPAQUE = (
    "opaque",
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z0-9+/_-]{24})"
    r"(?!/?[a-z]{3,}/)(?<!://[^\s\"'<>?#]{0,2000})[A-Za-z0-9+/_-]{24,}",
    0,
    24,
)
#: Where letters and digits change kind.  A capital before small letters starts a word and is no change.
CHANGE = r"(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])"
#: Matches whose places are added up together.
BLOCK = 128
SPAN = "array<struct<start:long,kind_no:int,end:long,kind:string,value:string>>"


def _spans(text: Column, number: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches of one kind as spans in code points, end exclusive."""
    # The three arrays are bound once per text; inside the loop they would be searched for again at every match.
    parts = F.struct(*(F.regexp_extract_all(text, F.lit(pattern), F.lit(g)).alias(name) for name, g in (("whole", 0), ("value", group))), F.split(text, pattern, -1).alias("gaps"))
    # The last gap is the rest of the text and has no match.
    lengths = let(parts, lambda m: F.transform(F.arrays_zip(m["whole"], m["value"], m["gaps"]), lambda s: F.struct(F.length(s["gaps"]).alias("gap"), F.length(s["whole"]).alias("size"), s["value"].alias("value"))))
    blocks = let(F.filter(lengths, lambda m: m["size"].isNotNull()), lambda m: F.transform(F.sequence(F.lit(0), F.greatest(F.size(m) - 1, F.lit(0)), F.lit(BLOCK)), lambda i: F.slice(m, i + 1, BLOCK)))

    def place(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]
        end = start + m["size"]
        span = F.struct(start.alias("start"), F.lit(number).alias("kind_no"), end.alias("end"), F.lit(kind).alias("kind"), m["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).cast(SPAN).alias("spans"))

    def measure(state: Column, block: Column) -> Column:
        end = F.aggregate(block, state["at"], lambda at, m: at + m["gap"] + m["size"])
        return F.struct(end.alias("at"), F.array_append(state["starts"], state["at"]).cast("array<long>").alias("starts"))

    # Appending copies an array.  So that long lists of matches take no quadratic time, each block grows its own.
    origin = F.lit(0).cast("long")
    starts = lambda b: F.aggregate(b, F.struct(origin.alias("at"), F.array().cast("array<long>").alias("starts")), measure, lambda state: state["starts"])
    empty = F.array().cast(SPAN)
    found = let(blocks, lambda b: F.flatten(F.zip_with(b, starts(b), lambda block, at: F.aggregate(block, F.struct(at.alias("at"), empty.alias("spans")), place, lambda state: state["spans"]))))
    return F.when(text.rlike(pattern), F.filter(found, lambda s: F.length(s["value"]) >= least)).otherwise(empty)


def _random(value: Column) -> Column:
    """Whether a run changes between small letters, capitals and digits as often as keys do, not as names do."""
    return (F.length(F.regexp_replace(value, CHANGE, " ")) - F.length(value)) * 5 >= F.length(value)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """Candidates of every row: ``doc_id``, a row number, a text hash, owner, repository and sorted ``found`` spans."""
    text = whole_text()
    parts = [_spans(text, i, *kind) for i, kind in enumerate(KINDS)]
    parts.append(F.filter(_spans(text, len(KINDS), *OPAQUE), lambda s: _random(s["value"])))
    return docs.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        F.xxhash64("text").alias("text_hash"),
        F.col(owner).cast("string").alias("owner"),
        F.col(repository).cast("string").alias("repository"),
        F.array_sort(F.concat(*parts)).alias("found"),
    )


def judge(scanned: DataFrame, example_owners: int = 5, example_repositories: int = 50) -> DataFrame:
    """Add to each row of a written ``scan`` the ``spans`` that hold secrets and how widely each is held.

    A value that ``example_owners`` owners or ``example_repositories`` repositories hold is a copied example,
    ``live`` is true for the others.
    Patterns of known kinds stay either way; opaque runs stay only if live.  Rows with a null owner or
    repository count as one more of each.  Values are compared by hash, and counted in two steps: per
    owner and repository first, so that one value in a third of all rows is no burden to any task.
    """
    each = scanned.where(F.size("found") > 0).select("row", F.coalesce("owner", F.lit("")).alias("owner"), F.coalesce("repository", F.lit("")).alias("repository"), F.explode("found").alias("span"))
    each = each.withColumn("value_hash", F.sha2("span.value", 256))
    held = each.groupBy("value_hash", "owner", "repository").agg(F.lit(1).alias("one")).groupBy("value_hash", "owner").agg(F.count("*").alias("repositories"))
    # A repository belongs to one owner, so its counts add up.
    held = held.groupBy("value_hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    marked = each.join(held, "value_hash").withColumn("live", (F.col("owners") < example_owners) & (F.col("repositories") < example_repositories))
    marked = marked.where((F.col("span.kind") != OPAQUE[0]) | F.col("live"))
    span = F.struct("span.start", "span.kind_no", "span.end", "span.kind", "value_hash", "owners", "repositories", "live")
    spans = marked.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    return scanned.join(spans, "row", "left")


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", example_owners: int = 5, example_repositories: int = 50) -> DataFrame:
    """Secrets of every document: ``doc_id``, ``found`` (all candidates) and ``spans`` (secrets; null if none).

    A null text counts as empty.  Repeated rows are judged alike.
    """
    return judge(materialize(scan(docs, owner, repository)), example_owners, example_repositories)


def mask_live(docs: DataFrame, mask: str = "[SECRET]", owner: str = "source", repository: str = "doc_id", example_owners: int = 5, example_repositories: int = 50) -> DataFrame:
    """The documents with every live-looking secret replaced by ``mask``; copied examples stay.

    ``docs`` is read twice.  ``n_chars``, where there is one, follows the text.  Rows are told apart by id
    and text, so null and repeated ids do no harm.
    """
    found = find_secrets(docs, owner, repository, example_owners, example_repositories).where(F.exists("spans", lambda s: s["live"]))
    live = found.select("doc_id", "text_hash", F.filter("spans", lambda s: s["live"]).alias("live")).dropDuplicates(["doc_id", "text_hash"])
    # The documents' own columns stay in one struct, so that none of them can clash with those of the join.
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    text = F.col("row.text")
    first = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        begin = F.greatest(span["start"], state["at"])
        gap = F.substring(text, (state["at"] + 1).cast("int"), (begin - state["at"]).cast("int"))
        joined = F.when(span["end"] <= state["at"], state["out"]).when((span["start"] < state["at"]) & (state["at"] > 0), state["out"]).otherwise(F.concat(state["out"], gap, F.lit(mask)))
        return F.struct(F.greatest(span["end"], state["at"]).alias("at"), joined.alias("out"))

    masked = F.aggregate("live", first, step, lambda s: F.concat(s["out"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))
    joined = rows.join(live, F.col("row.doc_id").eqNullSafe(live["doc_id"]) & (F.xxhash64("row.text") == live["text_hash"]), "left")
    out = joined.select("row", F.when(F.col("live").isNull(), text).otherwise(masked).alias("masked"))
    changed = {"text": F.col("masked"), "n_chars": F.when(text.eqNullSafe(F.col("masked")), F.col("row.n_chars")).otherwise(F.length("masked")) if "n_chars" in docs.columns else None}
    return out.select(*(changed[c].alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, counted per kind, with digests of their places."""
    found = find_secrets(read(spark, folder, "documents"))
    base = F.filter("found", lambda s: s["kind"] != OPAQUE[0])
    counts = [F.size(F.array_remove(F.transform("found", lambda s: s["kind"] != name), True)).cast("long").alias(f"n_{name}") for name, *_ in KINDS]
    spans = F.coalesce(_listed(F.col("spans")), F.lit(""))
    live = F.coalesce(F.size(F.filter("spans", lambda s: s["live"])), F.lit(0)).cast("long")
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), spans.alias("spans"), live.alias("n_live"))
