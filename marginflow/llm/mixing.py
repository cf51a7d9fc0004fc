"""Mix the sources of a corpus in given proportions by repeating some documents and leaving out others.

Every source has a target number of words.  Target over size is its rate: each document is taken the
whole part of that many times, and once more with the fraction as probability.  All work is column
expressions; what is known per source is one row each, joined to the documents by plain joins, so Spark
decides from its written size whether to broadcast it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginflow.llm.common import materialize, read, whole_text

WORD = r"[^\x20\x09-\x0D]+"
#: Draws tried per source; the one that comes nearest to its target is used.
DRAWS = 8


def word_count(column: str = "text") -> Column:
    return F.regexp_count(whole_text(column), F.lit(WORD)).cast("long")


def in_order(sources: DataFrame) -> DataFrame:
    """Add ``rank``: the place of each source by code points, from 0, a null one last.

    Sources are sorted in ranges; only the size of each range goes through one task.
    """
    last = F.col("source").asc_nulls_last()
    ranged = materialize(sources.repartitionByRange(last).withColumn("range", F.spark_partition_id()))
    ahead = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("ahead"))
    within = F.row_number().over(Window.partitionBy("range").orderBy(last))
    return ranged.join(ranges, "range").select(*sources.columns, (F.col("ahead") + within - 1).alias("rank"))


def with_targets(sources: DataFrame, most: float) -> DataFrame:
    """Add each source's ``target``: its share by ``weight`` of all words, at most ``most`` times its size.

    What a full source cannot take goes to the others by weight.  In the end every open source has the
    same number of words per weight, so that level is raised until no further source is full.
    """
    limit = F.col("source_size") * most
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        open_ = F.col("weight") * level < limit
        now = sources.agg(
            F.sum(F.when(open_, F.col("weight"))).alias("weight"), F.sum(F.when(~open_, limit)).alias("taken"), F.count_if(~open_).alias("full")
        ).first()
        if now["full"] == full or not now["weight"]:
            return sources.withColumn("target", F.least(F.col("weight") * level, limit).cast("double"))
        level, full = (total - (now["taken"] or 0)) / now["weight"], now["full"]


def copies_drawn(draw: Column) -> Column:
    """How often a document is taken under a draw: a hash of its id and text, spread over 0 to 1, decides on the fraction."""
    spread = F.shiftrightunsigned(F.xxhash64(draw.cast("long"), "doc_id", "text"), 11) * F.lit(2.0**-53)
    whole = F.floor("rate")
    return (whole + F.when(spread < F.col("rate") - whole, 1).otherwise(0)).cast("int")


def repetitions(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """How often each document goes into the mix.

    Returns the columns of ``docs`` and ``size`` in words, ``source_size``, ``target`` (both of its source)
    and ``copies``; columns of these names are replaced.  Sources take ``weights`` in turn, by code points,
    null last.  A source of no words gets none.  Equal draws come from equal ids and texts only, so
    repeated rows are taken alike; runs on the same rows agree.
    """
    added = ("size", "source_size", "target", "copies")
    kept = [c for c in docs.columns if c not in added]
    # The row's own columns stay in one struct, apart from what is computed here.
    rows = docs.select(F.struct(*kept).alias("row"), "doc_id", "text", "source", word_count().alias("size"))
    sources = in_order(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    turn = F.get(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights)).cast("int"))
    sources = materialize(with_targets(materialize(sources.withColumn("weight", turn)), most))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    known = sources.select(F.col("source").alias("of"), "source_size", "target", rate.alias("rate"))

    def joined(about: DataFrame) -> DataFrame:
        return rows.join(about, rows["source"].eqNullSafe(about["of"]))

    tried = joined(known).groupBy("of").agg(
        F.first("target").alias("aim"), *(F.sum(F.col("size") * copies_drawn(F.lit(i))).alias(f"taken{i}") for i in range(DRAWS))
    )
    nearest = F.array_min(F.array(*(F.struct(F.abs(F.col(f"taken{i}") - F.col("aim")).alias("off"), F.lit(i).alias("draw")) for i in range(DRAWS))))
    best = tried.select(F.col("of").alias("_of"), nearest["draw"].alias("draw"))
    chosen = materialize(known.join(best, known["of"].eqNullSafe(best["_of"])).drop("_of"))
    return joined(chosen).select("row.*", "size", "source_size", "target", copies_drawn(F.col("draw")).alias("copies"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as ``repetitions`` says."""
    taken = repetitions(docs, weights, most)
    return taken.withColumn("copies", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(*docs.columns)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2 and 1 in turn, takes from every document."""
    rows = repetitions(read(spark, folder, "documents"))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
