"""The trie of all beginnings that conversations share, with totals over its subtrees.

A node stands for one sequence of first turns. It is known by two hashes of that
sequence, so equal beginnings meet without any node being compared turn by turn.
Subtree totals are rolled up by bands of depths: within a band of fixed height every
node adds to its few ancestors there; the sums of whole bands are then rolled up the
same way, with the bands' top nodes as the nodes of a trie that is a band's height
times less deep; completed totals of top nodes are handed to the band above. A very
deep trie so takes a number of steps that grows with the logarithm of its depth, and no
node is ever repeated more than a band's height.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.storage import stored

BAND = 8
TURNS_IN_BLOCK = 1024
WORD = r"[^\x20\x09-\x0D]+"


class Trie(NamedTuple):
    """``nodes`` of the trie and ``ends``, the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def _before_blocks(rows: DataFrame, total, *columns: str) -> DataFrame:
    """For blocks that are not the first of their conversation, ``total`` of each column over all earlier ones.

    Few conversations have more than one block, so this table is small.
    """
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.groupBy("conv_id", "block").agg(*(total(c).alias(c) for c in columns))
            .select("conv_id", "block", *(total(c).over(earlier).alias(f"earlier_{c}") for c in columns))
            .where(f"earlier_{columns[0]} is not null"))


def _beginnings(turns: DataFrame) -> DataFrame:
    """One row for each turn of each conversation: ``conv_id, depth, node, parent, words``.

    A conversation is numbered and hashed in blocks of its turns, so a very long one is spread over tasks.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digests = stored(turns.select(
        "conv_id", "turn", F.coalesce(F.floor(F.col("turn") / TURNS_IN_BLOCK), F.lit(-(1 << 60))).alias("block"),
        F.xxhash64(role, text).alias("one"), F.xxhash64(F.lit("two"), text, role).alias("two"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")), "turns")
    in_order = (Window.partitionBy("conv_id", "block").orderBy(F.asc_nulls_first("turn"), "one", "two", "words")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = _before_blocks(digests.withColumn("n", F.lit(1)), F.sum, "n")
    numbered = stored(digests.withColumn("inside", F.row_number().over(in_order))
                      .join(before, ["conv_id", "block"], "left")
                      .withColumn("depth", F.coalesce("earlier_n", F.lit(0)) + F.col("inside"))
                      .select("conv_id", "block", "depth", "words", F.xxhash64("depth", "one", "two").alias("one"),
                              F.xxhash64("two", "depth", "one").alias("two")), "turns")
    in_order = in_order.orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = _before_blocks(numbered, F.bit_xor, "one", "two")
    so_far = lambda c: F.bit_xor(c).over(in_order).bitwiseXOR(F.coalesce(f"earlier_{c}", F.lit(0).cast("long")))
    hashed = (numbered.join(before, ["conv_id", "block"], "left")
              .withColumns({"to_one": so_far("one"), "to_two": so_far("two")}))
    pair = lambda a, b: F.struct(a.alias("one"), b.alias("two"))
    return stored(hashed.select(
        "conv_id", "depth", pair(F.col("to_one"), F.col("to_two")).alias("node"),
        pair(F.col("to_one").bitwiseXOR(F.col("one")), F.col("to_two").bitwiseXOR(F.col("two"))).alias("parent"),
        "words"), "beginnings")


def _lines(beginnings: DataFrame, step: int) -> DataFrame:
    """For the nodes at every ``step``-th depth, the nodes of their band from its top down to them.

    ``crossing`` lines lead from the top of the next band through this one.
    """
    place = F.expr(f"(depth - 1) div {step}")
    band = F.expr(f"place div {BAND}")
    line = Window.partitionBy("conv_id", "band").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bands = F.when((F.col("place") % BAND == 0) & (F.col("place") > 0), F.array(band, band - 1)).otherwise(F.array(band))
    return (beginnings.where((F.col("depth") - 1) % step == 0).select("conv_id", "node", place.alias("place"))
            .select("conv_id", "node", "place", F.explode(bands).alias("band"))
            .withColumn("line", F.collect_list("node").over(line))
            .withColumn("crossing", F.expr(f"place div {BAND} <> band"))
            .groupBy("node", "crossing").agg(F.first("line").alias("line")))


def subtree_totals(beginnings: DataFrame, own: DataFrame, values: list[str], deepest: int, step: int = 1) -> DataFrame:
    """``node`` and the sum of each of ``values`` over its subtree, for the nodes at every ``step``-th depth.

    ``own`` has each node's own values.
    """
    sums = [F.sum(v).alias(v) for v in values]
    lines = stored(_lines(beginnings, step), "lines")
    inside = lines.where("not crossing").join(own, "node")
    given = inside.select("line", *values)
    if deepest > step * BAND:
        bands = stored(inside.groupBy(F.col("line")[0].alias("node")).agg(*sums), "bands")
        tops = subtree_totals(beginnings, bands, values, deepest, step * BAND)
        through = lines.where("crossing").join(tops, "node")
        given = given.unionByName(through.select(F.slice("line", 1, F.size("line") - 1).alias("line"), *values))
    return stored(given.select(F.explode("line").alias("node"), *values).groupBy("node").agg(*sums), "totals")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The prefix trie of ``turns(conv_id, turn, role, text)``.

    ``conversations(conv_id)`` may name further conversations, without turns; they only belong to
    the root. Turns are ordered by ``turn``, nulls first, ties by content; null roles and texts are
    empty; repeated rows are turns of their own; a null ``conv_id`` belongs to no conversation; other
    columns play no part. Without any conversation there is no node.

    ``nodes``: ``node`` (its hashes, null for the root), ``conv_id`` (the smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens``, the words that need
    not be repeated if all members share the subtree's turns. ``ends``: ``conv_id, node``.
    """
    beginnings = _beginnings(turns.where("conv_id is not null").select("conv_id", "turn", "role", "text"))
    found = (beginnings.groupBy("node", "parent", "depth")
             .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words")))
    found = stored(found, "nodes")
    below = found.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    counted = stored(found.join(below, "node", "left").fillna(0, ["n_children"]), "nodes")
    own = counted.select("node", F.expr("bigint(n_children = 0)").alias("n_leaves"),
                         ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    deepest = counted.agg(F.max("depth")).first()[0] or 0
    totals = subtree_totals(beginnings, own, ["n_leaves", "saved_tokens"], deepest)

    ids = beginnings.select("conv_id").where("depth = 1")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id").where("conv_id is not null"))
    ids = stored(ids.distinct(), "conversations")
    members = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    smallest = members.first()[0]
    nodes = counted.join(totals, "node")
    tops = nodes.where("depth = 1").agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
                                        F.sum("saved_tokens").alias("saved_tokens")).first()
    result = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    null = lambda name: F.lit(None).cast(nodes.schema[name].dataType)
    root = members.where("n_convs > 0").select(
        null("node").alias("node"), "conv_id", F.lit(0).cast("long").alias("depth"),
        null("conv_id").alias("parent_conv_id"), "n_convs", F.lit(tops["n_children"]).alias("n_children"),
        F.lit(tops["n_leaves"] or 1).cast("long").alias("n_leaves"),
        F.lit(tops["saved_tokens"] or 0).cast("long").alias("saved_tokens"))
    parents = counted.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below_root = nodes.where("depth = 1").withColumn("parent_conv_id", F.lit(smallest).cast("long"))
    deeper = nodes.where("depth > 1").join(parents, "parent")
    every = root.unionByName(below_root.select(result)).unionByName(deeper.select(result))

    last = lambda part: F.max_by(F.col("node")[part], "depth").alias(part)
    ended = (beginnings.groupBy("conv_id").agg(last("one"), last("two"))
             .select("conv_id", F.struct("one", "two").alias("node")))
    return Trie(every, ids.join(ended, "conv_id", "left"))


def joined_ids(ends: DataFrame, block_ids: int = 4096) -> DataFrame:
    """The ids that end at each node, as ``node, block, ids``: comma-joined texts of at most ``block_ids`` each.

    A node's texts follow each other by ``block``; no text holds an unbounded group.
    """
    block = F.floor(F.col("conv_id") / block_ids).alias("block")
    in_order = F.array_sort(F.collect_list("conv_id")).cast("array<string>")
    return ends.groupBy("node", block).agg(F.array_join(in_order, ",").alias("ids"))
