"""Resolve "not modified" captures of a web archive to the response they confirm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginflow.llm.urls import canonical

#: Headers that a 304 answer may not change in the stored response: they describe the body or one connection.
FIXED_HEADERS = [
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
]


def _lowered(headers: Column) -> Column:
    """Header names in lower case; of names that then repeat, the last value stays."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.element_at(F.filter(entries, lambda e: F.lower(e["key"]) == n), -1)["value"]))


def resolve_revisits(captures: DataFrame, slice_seconds: int = 86_400) -> DataFrame:
    """Give every 304 capture the latest earlier full response for its canonical address.

    ``captures`` has ``capture_id``, ``url``, ``fetched_at``, ``status`` and ``headers`` (a map).  Returns one
    row per capture: its id, canonical address, time and status; ``response_id``, the capture whose body
    holds (its own for a full response); ``outcome``; and the ``headers`` that then apply.  Outcomes:

    - ``full``: a 200 response.
    - ``etag`` or ``last-modified``: that validator agrees; an ETag decides alone, compared weakly.
    - ``unvalidated``: the 304 names no validator that the response has too.
    - ``changed``: the validators differ, so the response is not the one meant.
    - ``no response``: no earlier full response, or the capture has no address or time.
    - ``other``: any other status, or none.

    Of captures with equal times, the one with the smaller id is earlier; repeated rows count each.
    The join looks back within slices of time first and then over one row per address and slice, so one
    address with very many captures is spread over as many tasks as it has slices.
    """
    headers = _lowered(F.col("headers"))
    base = captures.select(
        "capture_id", canonical(F.col("url")).alias("address"), "fetched_at", "status", headers.alias("headers"),
        F.floor(F.col("fetched_at").cast("double") / slice_seconds).alias("slice"),
    )
    whole = (F.col("status") == 200) & F.col("address").isNotNull() & F.col("fetched_at").isNotNull()
    response = F.when(whole, F.struct("capture_id", "headers"))
    within = Window.partitionBy("address", "slice").orderBy("fetched_at", "capture_id").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("address").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    near = base.withColumn("near", F.last(response, ignorenulls=True).over(within))
    ends = base.where(whole).groupBy("address", "slice").agg(F.max_by(F.struct("capture_id", "headers"), F.struct("fetched_at", "capture_id")).alias("last"))
    slices = base.where("status = 304").select("address", "slice").distinct().join(ends, ["address", "slice"], "full")
    carried = slices.select("address", "slice", F.last("last", ignorenulls=True).over(across).alias("carried")).where("carried is not null")
    found = near.join(carried, ["address", "slice"], "left").withColumn("r", F.coalesce("near", "carried"))

    def value(side: str, name: str) -> Column:
        return F.element_at(F.col(side), name)

    tag, stored_tag = (F.regexp_replace(value(side, "etag"), "^W/", "") for side in ("headers", "r.headers"))
    date, stored_date = value("headers", "last-modified"), value("r.headers", "last-modified")
    outcome = (
        F.when(F.col("status") == 200, "full")
        .when(F.col("status").isNull() | (F.col("status") != 304), "other")
        .when(F.col("r").isNull() | F.col("address").isNull() | F.col("fetched_at").isNull(), "no response")
        .when(tag == stored_tag, "etag").when(tag != stored_tag, "changed")
        .when(date == stored_date, "last-modified").when(date != stored_date, "changed")
        .otherwise("unvalidated")
    )
    resolved = F.col("outcome").isin("etag", "last-modified", "unvalidated")
    news = F.map_filter("headers", lambda name, _: ~name.isin(FIXED_HEADERS))
    merged = F.map_concat(F.map_filter("r.headers", lambda name, _: ~F.array_contains(F.map_keys(news), name)), news)
    return found.withColumn("outcome", outcome).select(
        "capture_id", "address", "fetched_at", "status", "outcome",
        F.when(F.col("outcome") == "full", F.col("capture_id")).when(resolved, F.col("r.capture_id")).alias("response_id"),
        F.when(resolved, merged).otherwise(F.col("headers")).alias("headers"),
    )
