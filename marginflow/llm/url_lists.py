"""Judge web captures by dated allow and block lists, as the lists stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginflow.llm.common import materialize
from marginflow.llm.urls import host, path


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated list changes into spans of time in which an entry is in force.

    ``entries`` has ``list``, ``pattern`` (a domain, or host and path such as ``a.org/docs``), ``action``
    (``add`` or ``remove``) and ``changed_at``.  An entry holds from an addition until the next removal.
    Of changes at one time, removals come first.  Rows with a null or another action are ignored.
    """
    known = entries.where("list is not null and pattern is not null and changed_at is not null and action in ('add', 'remove')")
    clean = F.regexp_replace(F.lower(F.trim("pattern")), r"^\.|/+$", "")
    each = Window.partitionBy("list", "pattern").orderBy("changed_at", F.desc("action"))
    changes = known.select("list", clean.alias("pattern"), "action", "changed_at").distinct()
    turns = changes.withColumn("before", F.lag("action").over(each)).where("before is null or before <> action")
    spans = turns.withColumn("until", F.lead("changed_at").over(each))
    return spans.where("action = 'add' and (until is null or until > changed_at)").select("list", "pattern", F.col("changed_at").alias("since"), "until")


def patterns_for(url: Column) -> Column:
    """All list patterns that could cover an address: its host, every parent domain, and host with each leading path."""
    labels = F.split(host(url), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.filter(F.split(F.lower(path(url)), "/"), lambda s: s != "")
    paths = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.concat(host(url), F.lit("/"), F.array_join(F.slice(steps, 1, i), "/")))
    return F.array_distinct(F.when(F.size(steps) > 0, F.concat(domains, paths)).otherwise(domains))


def apply_lists(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Evaluate every capture against the entries in force at its ``fetched_at``.

    Returns ``capture_id``, ``url``, ``fetched_at``, ``lists`` (those with a match, sorted), ``patterns``
    (likewise) and ``blocked``: on the ``block`` list and not on the ``allow`` list.  Captures without an
    address or a time match nothing.  Spans of one entry never overlap, so a capture meets it once; a
    host with a large share of all captures is split by the engine, as the list side has few rows for it.
    """
    rows = materialize(captures.select(F.monotonically_increasing_id().alias("row"), "capture_id", "url", "fetched_at"))
    asked = rows.where("fetched_at is not null").select("row", "fetched_at", F.explode(patterns_for(F.col("url"))).alias("pattern"))
    spans = validity_intervals(entries)
    active = (F.col("fetched_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    hits = asked.join(spans, "pattern").where(active).groupBy("row")
    hits = hits.agg(F.array_sort(F.collect_set("list")).alias("lists"), F.array_sort(F.collect_set("pattern")).alias("patterns"))
    none = F.array().cast("array<string>")
    out = rows.join(hits, "row", "left").withColumn("lists", F.coalesce("lists", none)).withColumn("patterns", F.coalesce("patterns", none))
    blocked = F.array_contains("lists", "block") & ~F.array_contains("lists", "allow")
    return out.select("capture_id", "url", "fetched_at", "lists", "patterns", blocked.alias("blocked"))
