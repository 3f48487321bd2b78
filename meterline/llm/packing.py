"""Packing documents into training sequences of a fixed length.

Best-fit packing looks for the fullest sequence that still has room for a
piece. Pieces of one length are interchangeable, so the search runs over how
many pieces there are of each length, at most one count per possible length,
instead of over documents. The pieces then take the planned places by their
rank among the pieces of their length.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.storage import stored
from meterline.llm.tokens import ID_BYTES, tokenizer_file, worker_encoder
from meterline.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
ROWS_AT_ONCE = 1000  # documents whose ids a task holds at the same time


def token_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """The token ids of every document, cut into pieces of at most ``length``.

    Takes ``doc_id`` and ``text`` from ``docs``, whatever else it holds. Each
    document ends with the id 0, so a null or empty text is one piece of one
    id. Only documents over ``length`` are cut; their first piece takes the
    remainder, the others are full. Returns ``doc_id, piece, start, length,
    ids`` (little-endian 32-bit ids).
    """
    end = END_OF_TEXT.to_bytes(ID_BYTES, "little")

    def cut(batches):
        import pandas as pd

        encoder = worker_encoder(tokenizer)
        parts = (batch[k:k + ROWS_AT_ONCE] for batch in batches for k in range(0, len(batch), ROWS_AT_ONCE))
        for batch in parts:
            rows = []
            for doc, ids in zip(batch["doc_id"].array, encoder.encode_all(batch["text"])):
                ids += end
                total = len(ids) // ID_BYTES
                start, stop = 0, (total - 1) % length + 1
                piece = 0
                while start < total:
                    rows.append((doc, piece, start, stop - start, ids[start * ID_BYTES:stop * ID_BYTES]))
                    start, stop, piece = stop, stop + length, piece + 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids binary")


class Run(NamedTuple):
    """Places for the pieces of one length whose rank is in ``[rank, end)``.

    Each sequence from ``sequence`` on takes ``each`` of them, side by side from ``offset``.
    """

    length: int
    rank: int
    end: int
    sequence: int
    each: int
    offset: int


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[Run]:
    """Best-fit decreasing over counts of pieces by length; returns the places in rank order.

    Equal sequences stay together as ``(first sequence, how many)`` under the
    room that they have left, so the work depends on the number of lengths and
    not on the number of pieces.
    """
    room: dict[int, list[tuple[int, int]]] = {}
    made, runs = 0, []
    for length in sorted(counts, reverse=True):
        if not 0 < length <= size:
            raise ValueError(f"a piece of {length} tokens does not fit a sequence of {size}")
        rank, total = 0, counts[length]
        while rank < total:
            left = min((r for r in room if r >= length), default=None)
            if left is None:
                left, each = size, size // length
                first, many = made, -(-(total - rank) // each)
                made += many
            else:
                first, many = room[left].pop()
                if not room[left]:
                    del room[left]
                each = left // length
            full = min(many, (total - rank) // each)
            offset = size - left
            if full:
                runs.append(Run(length, rank, rank + full * each, first, each, offset))
                rank += full * each
                if left - each * length:
                    room.setdefault(left - each * length, []).append((first, full))
                first, many = first + full, many - full
            rest = total - rank
            if many and 0 < rest < each:
                runs.append(Run(length, rank, total, first, rest, offset))
                rank = total
                room.setdefault(left - rest * length, []).append((first, 1))
                first, many = first + 1, many - 1
            if many:
                room.setdefault(left, []).append((first, many))
    return runs


def assign_sequences(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which holds ``doc_id, piece, length``.

    ``pieces`` is read three times, so pass a stored table. Ranks within a
    length are counted in shards, about as many as the square root of the number of
    pieces, so a length that very many pieces share is spread over many tasks.
    """
    total = pieces.count()
    shards = int(total ** 0.5) + 1
    rest = [c for c in pieces.columns if c not in ("doc_id", "piece", "length")]
    dealt = pieces.withColumn("_shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))
    shares = stored(dealt.groupBy("length", "_shard").agg(F.count("*").alias("_n")), "length-counts")
    before = shares.select(
        "length", "_shard",
        (F.sum("_n").over(Window.partitionBy("length").orderBy("_shard")) - F.col("_n")).alias("_before"))
    counts = {r["length"]: r["n"] for r in shares.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    runs = plan_sequences(counts, size)
    order = Window.partitionBy("length", "_shard").orderBy("doc_id", "piece", *rest)
    ranked = (dealt.withColumn("_place", F.row_number().over(order) - 1)
              .join(before, ["length", "_shard"])
              .withColumn("_rank", F.col("_before") + F.col("_place"))
              .select(*pieces.columns, "_rank"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInPandas(_take_places(runs), f"{schema}, sequence_id long, offset long")


def _take_places(runs: Iterable[Run]):
    import numpy as np

    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, len(Run._fields))
    rank_bits = 48
    keys = (table[:, 0] << rank_bits) + table[:, 1]

    def take(batches):
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["_rank"].to_numpy()
            run = table[np.searchsorted(keys, (length << rank_bits) + rank, side="right") - 1]
            place = rank - run[:, 1]
            batch["sequence_id"] = run[:, 3] + place // run[:, 4]
            batch["offset"] = run[:, 5] + place % run[:, 4] * length
            yield batch.drop(columns="_rank")

    return take


def pack_documents(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of every document with its sequence and its offset there.

    Holds ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``; join
    ``token_pieces`` on document and piece for the ids themselves. Sequences are
    filled from offset 0 without gaps. An empty table gives no rows; rows that
    repeat a ``doc_id`` are packed separately.
    """
    pieces = token_pieces(docs, tokenizer, length).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return assign_sequences(stored(pieces, "pieces"), length)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_file())
