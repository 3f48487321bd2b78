"""Mixing sources to target weights along a training curriculum.

Each source has a weight that changes over the course of training. The
integral of its weight schedule says how much of the source is wanted up to
any moment; inverting that demand gives every document the moment at which its
words are due. Documents sorted by that position follow the schedules.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.storage import stored
from meterline.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WORD_STARTS = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"


class Curriculum(NamedTuple):
    """How much of each source to take, and when.

    Sources in code-point order, null last, take ``weights`` and ``drifts`` in
    turn. At moment t of 0 to 1 a source's weight is its weight times
    ``1 + drift * (2 t - 1)``, with drifts between -1 and 1. All sources together
    give ``volume`` times their words; none gives more than ``most_passes``
    times its own, and what it cannot give is shared out among the others.
    ``volume`` may not exceed ``most_passes``.
    """

    weights: tuple[float, ...] = (3, 1, 2)
    drifts: tuple[float, ...] = (-0.5, 0.5, 0.0)
    volume: float = 1.5
    most_passes: float = 2.0


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Add ``target`` and ``drift`` to ``sizes(source, source_size)``, one row for each source.

    Every target is the smaller of the source's limit and its weight times one
    common level. If the sources before k (by limit over weight) are at their
    limits, the rest share what is left; the common level is the highest that any
    k gives.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = lambda values: F.element_at(F.array(*map(F.lit, map(float, values))), (place % len(values) + 1).cast("int"))
    limits = sizes.select("*", listed(curriculum.weights).alias("_weight"), listed(curriculum.drifts).alias("drift"),
                          (F.col("source_size") * curriculum.most_passes).alias("_limit"))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * curriculum.volume - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    sharing = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    levels = limits.withColumn("_level", left / sharing)
    return levels.select("source", "source_size", "drift",
                         F.least("_limit", F.col("_weight") * F.max("_level").over(everything)).alias("target"))


def moment_due(share: Column, drift: Column) -> Column:
    """The moment by which ``share`` of a source is wanted: the inverse of t + drift * (t * t - t)."""
    below = 1 - drift + F.sqrt((1 - drift) * (1 - drift) + 4 * drift * share)
    return F.when(below > 0, 2 * share / below).otherwise(0.0)


def plan_mix(rows: DataFrame, curriculum: Curriculum = Curriculum()) -> DataFrame:
    """Decide for each row how many of its words the mix takes, and when.

    ``rows`` holds ``doc_id``, ``source``, ``size`` (words) and anything else. Adds
    ``source_size``, ``target``, ``taken`` and ``copies``: one ``(words, position)``
    for each time the row is used. A source is gone through in an order fixed by
    a hash of ``doc_id``; whole passes first, then as much of another as the
    target needs, where at most one document is used in part. Rows of size 0
    are never taken.

    Running sums are taken in bins of each source, about as many as the square
    root of the number of rows, and then over the bins, so a source that holds
    much of the corpus is spread over many tasks.
    """
    bins = int(rows.count() ** 0.5) + 1
    key = F.xxhash64(F.col("doc_id"), F.lit("mix"))
    dealt = (rows.withColumn("_name", F.coalesce("source", F.lit(""))).withColumn("_none", F.col("source").isNull())
             .withColumn("_key", key).withColumn("_bin", F.pmod("_key", F.lit(bins))))
    bin_key = ["_name", "_none", "_bin"]
    sums = dealt.groupBy(*bin_key).agg(F.sum("size").alias("_bin_size"))
    totals = sums.groupBy("_name", "_none").agg(F.sum("_bin_size").alias("source_size")).withColumn(
        "source", F.when(~F.col("_none"), F.col("_name")))
    targets = source_targets(totals.select("source", "source_size"), curriculum).select(
        F.coalesce("source", F.lit("")).alias("_name"), F.col("source").isNull().alias("_none"),
        "source_size", "target", "drift")
    earlier = Window.partitionBy("_name", "_none").orderBy("_bin")
    sums = (sums.withColumn("_bins_before", F.sum("_bin_size").over(earlier) - F.col("_bin_size"))
            .join(targets, ["_name", "_none"]).drop("_bin_size"))
    inside = Window.partitionBy(*bin_key).orderBy("_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    before = F.col("_bins_before") + F.col("_in_bin") - F.col("size")
    placed = (dealt.withColumn("_in_bin", F.sum("size").over(inside)).join(sums, bin_key)
              .withColumn("_before", before).withColumn("_goal", F.round("target").cast("long")))
    passes = F.sequence(F.lit(0), F.lit(int(curriculum.most_passes)))
    begins = lambda k: k * F.col("source_size") + F.col("_before")
    copies = F.filter(F.transform(passes, lambda k: F.struct(
        F.least(F.col("size"), F.greatest(F.lit(0), F.col("_goal") - begins(k))).alias("words"),
        moment_due(begins(k) / F.col("_goal"), F.col("drift")).alias("position"))), lambda c: c["words"] > 0)
    copies = F.when((F.col("size") > 0) & (F.col("_goal") > 0), copies).otherwise(F.slice(copies, 1, 0))
    added = placed.withColumn("copies", copies).withColumn(
        "taken", F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"]))
    return added.select(*rows.columns, "source_size", "target", "taken", "copies")


def first_words(text: Column, words: Column) -> Column:
    """``text`` up to its word number ``words``, white space kept."""
    parts = F.split(text, WORD_STARTS)
    blank = F.when(F.regexp_count(parts[0], F.lit(WORD)) == 0, 1).otherwise(0)
    return F.array_join(F.slice(parts, F.lit(1), (words + blank).cast("int")), "")


def mix_documents(docs: DataFrame, curriculum: Curriculum = Curriculum()) -> DataFrame:
    """The training mix itself: the rows of ``docs`` in training order, repeated as often as they are used.

    Columns stay as they are. A document used in part keeps its first words.
    Texts without words are left out.
    """
    own = ("doc_id", "source", "text")
    others = {c: f"_document_{k}" for k, c in enumerate(docs.columns) if c not in own}  # names that nothing else uses
    sized = docs.select(*own, word_count(F.col("text")).alias("size"), *(docs[c].alias(o) for c, o in others.items()))
    used = plan_mix(sized, curriculum).withColumn("copy", F.explode("copies"))
    words = F.col("copy.words")
    text = F.when(words < F.col("size"), first_words(F.col("text"), words)).otherwise(F.col("text"))
    ordered = used.withColumn("text", text).orderBy("copy.position", "doc_id")
    return ordered.select(*(F.col(others.get(c, c)).alias(c) for c in docs.columns))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the default curriculum takes, in training order.

    ``position`` is the moment of first use; unused documents come last without one.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mix = plan_mix(stored(docs, "document-sizes")).withColumn("position", F.array_min("copies.position"))
    return (stored(mix.select("doc_id", "size", "source_size", "target", "taken", "position"), "document-mix")
            .orderBy(F.col("position").asc_nulls_last(), "doc_id"))
