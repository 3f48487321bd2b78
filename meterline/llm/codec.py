"""Compressed token files: range asymmetric numeral systems over interleaved lanes.

A file row is a *segment*: consecutive documents of about four million tokens,
one table of token frequencies, and blocks that are coded independently with
that table. Inside a block, neighbouring tokens go to different lanes, each
with a coder state of its own, so a step codes one token of every lane at once.
Every few steps a checkpoint keeps the lanes' states, where decoding can start.
Blocks carry a checksum of their tokens.
"""

from __future__ import annotations

import zlib
from typing import TYPE_CHECKING, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.storage import stored
from meterline.llm.tokens import tokenizer_file, worker_encoder
from meterline.sources.tables import read_table

if TYPE_CHECKING:
    import numpy as np

FREQUENCY_BITS = 18
LANES = 4096
CHECKPOINT_STEPS = 128
BLOCK_TOKENS = 1 << 20
SEGMENT_TOKENS = 1 << 22
LOWEST_STATE = 1 << 31
END_OF_TEXT = 0

BLOCK_TYPE = "struct<n_tokens: long, checksum: long, words: binary, checkpoints: binary, word_starts: array<long>>"
SEGMENT_SCHEMA = (
    "part int, segment int, tokens_before long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    f"frequencies binary, blocks array<{BLOCK_TYPE}>")


class Block(NamedTuple):
    n_tokens: int
    checksum: int
    words: bytes
    checkpoints: bytes
    word_starts: list[int]


class FrequencyTable:
    """Token frequencies scaled to a power of two, every token that occurs keeping at least one."""

    def __init__(self, symbols: np.ndarray, scaled: np.ndarray):
        import numpy as np

        self.symbols, self.scaled = symbols, scaled
        starts = np.cumsum(scaled) - scaled
        size = int(symbols.max()) + 1
        self.width, self.start = np.zeros(size, np.uint64), np.zeros(size, np.uint64)
        self.width[symbols], self.start[symbols] = scaled, starts

    @classmethod
    def of(cls, ids: np.ndarray) -> FrequencyTable:
        import numpy as np

        counts = np.bincount(ids)
        symbols = np.flatnonzero(counts)
        counts, slots = counts[symbols], 1 << FREQUENCY_BITS
        if len(symbols) > slots:
            raise ValueError(f"{len(symbols)} different tokens exceed the table's {slots} slots")
        scaled = np.maximum(1, counts * slots // counts.sum())
        spare = slots - int(scaled.sum())
        for k in np.argsort(-scaled, kind="stable"):
            change = max(spare, 1 - int(scaled[k]))
            scaled[k] += change
            spare -= change
            if not spare:
                break
        return cls(symbols.astype(np.int64), scaled.astype(np.int64))

    def to_bytes(self) -> bytes:
        import numpy as np

        gaps = np.diff(self.symbols, prepend=0)
        return zlib.compress(np.concatenate([gaps, self.scaled]).astype("<u4").tobytes(), 1)

    @classmethod
    def from_bytes(cls, data: bytes) -> FrequencyTable:
        import numpy as np

        gaps, scaled = np.frombuffer(zlib.decompress(data), "<u4").astype(np.int64).reshape(2, -1)
        return cls(np.cumsum(gaps), scaled)

    def slots(self) -> np.ndarray:
        """The token of every slot, for decoding."""
        import numpy as np

        return np.repeat(self.symbols, self.scaled).astype(np.uint32)


def encode_block(ids: np.ndarray, table: FrequencyTable) -> Block:
    """Code ``ids`` from the last step to the first, so that decoding runs forwards."""
    import numpy as np

    slots, word = np.uint64(1 << FREQUENCY_BITS), np.uint64(32)
    most = np.uint64(LOWEST_STATE >> FREQUENCY_BITS << 32)
    state = np.full(LANES, LOWEST_STATE, np.uint64)
    steps = -(-len(ids) // LANES)
    written, states, sizes = [], [], []
    for step in reversed(range(steps)):
        token = ids[step * LANES:(step + 1) * LANES]
        now = state[:len(token)]
        width = table.width[token]
        full = now >= most * width
        out = now[full]
        written.append(out.astype("<u4"))
        sizes.append(len(out))
        now[full] = out >> word
        state[:len(token)] = now + now // width * (slots - width) + table.start[token]
        if step % CHECKPOINT_STEPS == 0:
            states.append(state.astype("<u8").tobytes())
    sizes.reverse()
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    return Block(len(ids), zlib.crc32(ids.astype("<u4").tobytes()),
                 b"".join(w.tobytes() for w in reversed(written)), b"".join(reversed(states)),
                 ends[:-1][::CHECKPOINT_STEPS].tolist())


def decode_block(block: Block, table: FrequencyTable, slots: np.ndarray, checkpoint: int = 0,
                 checkpoints: int | None = None) -> np.ndarray:
    """The tokens from a checkpoint on, up to ``checkpoints`` of them or the block's end.

    A whole block is held against its checksum.
    """
    import numpy as np

    bits, mask = np.uint64(FREQUENCY_BITS), np.uint64((1 << FREQUENCY_BITS) - 1)
    words = np.frombuffer(block.words, "<u4").astype(np.uint64)
    state = np.frombuffer(block.checkpoints, "<u8", LANES, checkpoint * LANES * 8).copy()
    first = checkpoint * CHECKPOINT_STEPS
    last = -(-block.n_tokens // LANES)
    if checkpoints is not None:
        last = min(last, first + checkpoints * CHECKPOINT_STEPS)
    out = np.empty(min(block.n_tokens, last * LANES) - first * LANES, np.uint32)
    read = int(block.word_starts[checkpoint])
    for step in range(first, last):
        place = out[(step - first) * LANES:(step - first + 1) * LANES]
        now = state[:len(place)]
        slot = now & mask
        token = slots[slot]
        place[:] = token
        now = table.width[token] * (now >> bits) + slot - table.start[token]
        low = np.flatnonzero(now < LOWEST_STATE)
        now[low] = (now[low] << np.uint64(32)) | words[read:read + len(low)]
        read += len(low)
        state[:len(place)] = now
    if len(out) == block.n_tokens and zlib.crc32(out.astype("<u4").tobytes()) != block.checksum:
        raise ValueError("a block's tokens do not match its checksum")
    return out


def write_token_segments(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every text, end each document with the id 0 and write compressed segments.

    Takes ``doc_id`` and ``text``; null texts are empty. Documents are dealt out
    by ranges of ``doc_id``, so segments in order of ``part`` and ``segment``
    hold the documents in ascending order. A segment holds whole documents; one
    of over four million tokens has a segment of its own. Returns the written
    table, read back.
    """
    def encode(batches):
        import numpy as np
        import pandas as pd
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        encoder, end = worker_encoder(tokenizer), END_OF_TEXT.to_bytes(4, "little")
        held, docs_held, waiting, number, before = [], [], 0, 0, 0

        def segment():
            ids = np.frombuffer(b"".join(held), "<u4")
            table = FrequencyTable.of(ids)
            blocks = [encode_block(ids[i:i + BLOCK_TOKENS], table)._asdict()
                      for i in range(0, len(ids), BLOCK_TOKENS)]
            return pd.DataFrame({
                "part": [part], "segment": [number], "tokens_before": [before], "n_tokens": [len(ids)],
                "doc_ids": [docs_held], "doc_tokens": [[len(h) // 4 for h in held]],
                "frequencies": [table.to_bytes()], "blocks": [blocks]})

        for batch in batches:
            for doc, found in zip(batch["doc_id"].array, encoder.encode_all(batch["text"])):
                held.append(found + end)
                docs_held.append(None if pd.isna(doc) else int(doc))
                waiting += len(held[-1]) // 4
                if waiting >= SEGMENT_TOKENS:
                    yield segment()
                    held, docs_held, waiting, number, before = [], [], 0, number + 1, before + waiting
        if held:
            yield segment()

    dealt = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
             .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    return stored(dealt.mapInPandas(encode, SEGMENT_SCHEMA), "token-segments")


def read_token_segments(segments: DataFrame) -> DataFrame:
    """Every document's ids from written segments: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it. Only one total per
    written part, as many as there were tasks, passes through the driver.
    """
    totals = {r["part"]: r["n"] for r in segments.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()}
    starts, running = {}, 0
    for part in sorted(totals):
        starts[part], running = running, running + totals[part]

    def decode(batches):
        import numpy as np
        import pandas as pd

        for batch in batches:
            for row in batch.itertuples(index=False):
                table = FrequencyTable.from_bytes(row.frequencies)
                slots = table.slots()
                blocks = [Block(**b) if isinstance(b, dict) else Block(*b) for b in row.blocks]
                ids = np.concatenate([decode_block(b, table, slots) for b in blocks]).astype("<u4").tobytes()
                ends = np.cumsum(np.asarray(row.doc_tokens, np.int64))
                begins = ends - row.doc_tokens
                yield pd.DataFrame({
                    "doc_id": pd.array(row.doc_ids, "Int64"), "start": begins + row.tokens_before + starts[row.part],
                    "n_tokens": ends - begins, "ids": [ids[a * 4:b * 4] for a, b in zip(begins, ends)]})

    return segments.mapInPandas(decode, "doc_id long, start long, n_tokens long, ids binary")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents written as compressed token segments and read back, with each one's checksum."""
    segments = write_token_segments(read_table(spark, root, "documents"), tokenizer_file())
    return read_token_segments(segments).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
