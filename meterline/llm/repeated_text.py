"""Removing byte strings that the corpus holds more than once, by prefix-free parsing.

A suffix array of the whole corpus would show repeats as neighbours, but has an
entry for every byte. Prefix-free parsing sorts far less: a rolling hash picks
triggers that depend on the text alone, triggers cut documents into phrases, and
copies are cut alike. The *parse* is the corpus as a sequence of phrases, the
*dictionary* is the distinct phrases.

Repeats of ``SPAN`` bytes are wanted, so order matters only up to that depth.
Each string of ``SPAN`` bytes belongs to the phrase of its trigger, the least
hash of the short grams inside it, and phrases overlap by ``SPAN - 1`` bytes, so
no string crosses phrases. The order of the dictionary's suffixes, each taken as
often as the parse holds its phrase, is therefore the order of the corpus:

1. Parse: a phrase that occurs twice repeats all its strings, however often.
2. Dictionary: distinct phrases with a common trigger can share strings only in
   part. A suffix array of such phrases shows these as neighbours that agree on
   ``SPAN`` bytes.
3. Both verdicts meet by document, and covered bytes are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import TYPE_CHECKING, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterline.llm.grouping import group_bounds, whole_groups
from meterline.llm.storage import stored
from meterline.sources.tables import read_table

if TYPE_CHECKING:
    import numpy as np

SPAN = 200
TRIGGER = 40
CHUNK = 1 << 20
# A task sorts the suffixes of one trigger's phrases in about 300 MB up to this many bytes. Spark counts the
# strings of larger groups one by one, which any group size allows but takes a row for each string.
BYTES_IN_TASK = 1 << 23
BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _weights(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the hash base, of its inverse, and a random value for each byte."""
    import numpy as np

    powers = np.full(size, BASE, np.uint64)
    inverse = np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
    powers[0] = inverse[0] = 1
    values = np.random.default_rng(11).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    return np.cumprod(powers), np.cumprod(inverse), values


class RollingHash:
    """Hashes of any substring of ``data`` in constant time."""

    def __init__(self, data: np.ndarray):
        import numpy as np

        size = max(4096, 1 << (len(data) + 1).bit_length())
        powers, self.inverse, values = _weights(size)
        self.prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers[:len(data)], out=self.prefix[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._mixed((self.prefix[ends] - self.prefix[starts]) * self.inverse[starts])

    def all(self, length: int) -> np.ndarray:
        """The hash of the substring of ``length`` from every position."""
        many = len(self.prefix) - length
        return self._mixed((self.prefix[length:] - self.prefix[:many]) * self.inverse[:many])

    @staticmethod
    def _mixed(values):
        import numpy as np

        return (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours, by running minima from both ends of blocks."""
    import numpy as np

    many = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:many], ahead[width - 1:width - 1 + many])


class Phrases(NamedTuple):
    """Phrase k holds the strings that start at ``start`` to ``start + strings - 1``."""

    start: np.ndarray
    strings: np.ndarray
    trigger: np.ndarray
    phrase: np.ndarray
    periodic: np.ndarray


def parse(data: np.ndarray) -> Phrases:
    """Cut ``data`` (at least ``SPAN`` bytes) into phrases.

    ``periodic`` marks phrases whose trigger the text holds again nearby; only
    those can repeat a string within themselves.
    """
    import numpy as np

    hashes = RollingHash(data)
    grams = hashes.all(TRIGGER)
    width = SPAN - TRIGGER + 1
    least = sliding_least(grams, width)
    start = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    end = np.append(start[1:], len(least))
    around = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    highest = ~sliding_least(~around, width)
    places = grams[grams == highest]
    known, times = np.unique(places, return_counts=True)
    again = known[times > 1]
    trigger = least[start]
    periodic = np.isin(trigger, again) if len(again) else np.zeros(len(start), bool)
    return Phrases(start, end - start, trigger, hashes.of(start, end + SPAN - 1), periodic)


def _bytes(text) -> np.ndarray:
    import numpy as np

    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def parse_documents(docs: DataFrame) -> DataFrame:
    """The parse of every text: ``doc_key, start, strings, trigger, phrase, periodic``.

    Very long texts are parsed in chunks; a phrase cut by a chunk's end is
    compared through the dictionary like any other.
    """
    def cut(batches):
        import numpy as np
        import pandas as pd

        for batch in batches:
            ids, parts = [], []
            for doc, text in zip(batch["doc_key"].to_numpy(), batch["text"]):
                data = _bytes(text)
                for begin in range(0, len(data) - SPAN + 1, CHUNK):
                    found = parse(data[begin:begin + CHUNK + SPAN - 1])
                    parts.append(found._replace(start=found.start + begin))
                    ids.append(np.full(len(found.start), doc))
            if parts:
                columns = [np.concatenate(c) for c in zip(*parts)]
                yield pd.DataFrame({
                    "doc_key": np.concatenate(ids), "start": columns[0], "strings": columns[1],
                    "trigger": columns[2].view(np.int64), "phrase": columns[3].view(np.int64), "periodic": columns[4]})

    return docs.select("doc_key", "text").mapInPandas(
        cut, "doc_key long, start long, strings int, trigger long, phrase long, periodic boolean")


def _fetch_phrases(batches):
    """The bytes of the phrases listed for each document."""
    import pandas as pd

    for batch in batches:
        rows = []
        for doc, text, phrases in zip(batch["doc_key"], batch["text"], batch["phrases"]):
            data = _bytes(text)
            rows.extend((doc, p["start"], p["strings"], p["trigger"], p["known"], p["group_bytes"],
                         data[p["start"]:p["start"] + p["strings"] + SPAN - 1].tobytes()) for p in phrases)
        yield pd.DataFrame(rows, columns=["doc_key", "start", "strings", "trigger", "known", "group_bytes", "bytes"])


def _strings(frame):
    """The hash of every string of ``SPAN`` bytes in the frame's phrases, and its phrase and place there."""
    import numpy as np

    hashes = [RollingHash(np.frombuffer(b, np.uint8)).all(SPAN) for b in frame["bytes"]]
    sizes = frame["strings"].to_numpy()
    row = np.repeat(np.arange(len(frame)), sizes)
    return np.concatenate(hashes), row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _runs(row, place, doc, start):
    """Consecutive repeated strings as byte ranges ``doc_key, first, end``; ``row, place`` ascend."""
    import numpy as np
    import pandas as pd

    if not len(row):
        return pd.DataFrame({"doc_key": doc[:0], "first": start[:0], "end": start[:0]})
    fresh = np.flatnonzero((np.diff(row) != 0) | (np.diff(place) != 1)) + 1
    a, b = np.concatenate([[0], fresh]), np.append(fresh, len(row)) - 1
    return pd.DataFrame({"doc_key": doc[row[a]], "first": start[row[a]] + place[a],
                         "end": start[row[b]] + place[b] + SPAN})


def suffix_ranks(data: np.ndarray) -> np.ndarray:
    """The rank of the suffix at every byte of ``data`` in the order of their first ``SPAN`` bytes.

    Suffixes that agree so far share a rank. Eight bytes are compared as one number; ranks of
    neighbouring pieces then order pieces of twice the length, and two pieces that overlap the last ones.
    """
    import numpy as np

    def ranked(keys):
        order = np.argsort(keys)
        ordered = keys[order]
        ranks = np.empty(len(keys), np.uint32)
        ranks[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        return ranks

    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    keys = np.zeros(len(data), np.uint64)
    for k in range(8):
        keys = (keys << np.uint64(8)) | padded[k:k + len(data)]
    ranks, depth = ranked(keys), 8
    while depth < SPAN:
        step = min(depth, SPAN - depth)
        keys = ranks.astype(np.uint64) << np.uint64(32)
        keys[:-step] |= ranks[step:]
        ranks, depth = ranked(keys), depth + step
    return ranks


def _slices(sizes: np.ndarray, groups: list[tuple[int, int]], most: int) -> Iterator[tuple[int, int]]:
    """Neighbouring ``groups`` of rows put together up to a total size of ``most``; a larger group stays alone."""
    start, total = 0, 0
    for a, b in groups:
        size = int(sizes[a:b].sum())
        if total and total + size > most:
            yield start, a
            start, total = a, 0
        total += size
    yield start, groups[-1][1]


def _sort_dictionary(batches):
    """Build the suffix array of phrases with a common trigger and report neighbours that agree on ``SPAN`` bytes."""
    import numpy as np

    for whole in whole_groups(batches, "trigger"):
        lengths = whole["bytes"].str.len().to_numpy()
        for a, b in _slices(lengths, group_bounds(whole["trigger"].to_numpy()), BYTES_IN_TASK):
            frame, size, strings = whole.iloc[a:b], lengths[a:b], whole["strings"].to_numpy()[a:b]
            row = np.repeat(np.arange(b - a), strings)
            place = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
            ranks = suffix_ranks(np.frombuffer(b"".join(frame["bytes"]), np.uint8))[(np.cumsum(size) - size)[row] + place]
            # An interval of equal ranks in the suffix array; suffixes that leave their phrase are not in ``ranks``.
            repeated = (np.bincount(ranks)[ranks] > 1) & ~frame["known"].to_numpy()[row]
            yield _runs(row[repeated], place[repeated], frame["doc_key"].to_numpy(), frame["start"].to_numpy())


def _list_strings(batches):
    import numpy as np
    import pandas as pd

    for frame in batches:
        each = [(k, k + 1) for k in range(len(frame))]
        for a, b in _slices(frame["strings"].to_numpy(), each, 1 << 16) if each else ():
            part = frame.iloc[a:b]
            hashes, row, place = _strings(part)
            yield pd.DataFrame({"doc_key": part["doc_key"].to_numpy()[row], "first": part["start"].to_numpy()[row] + place,
                                "string": hashes.view(np.int64), "known": part["known"].to_numpy()[row]})


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Byte ranges ``doc_key, first, end`` that together cover every repeated string of ``SPAN`` bytes.

    Ranges of one document may touch or overlap. ``docs`` holds ``doc_key`` and
    ``text``; only copies may share a key. A string repeats if it starts anywhere else, in the same
    document or another.
    """
    parsed = stored(parse_documents(docs), "parse")
    shared = stored(parsed.groupBy("trigger").agg(F.count("*").alias("n"), F.max("periodic").alias("periodic"))
                    .where("n > 1 or periodic").select("trigger"), "shared-triggers")
    candidates = stored(parsed.join(shared, "trigger", "left_semi"), "shared-phrases")
    phrases = stored(candidates.groupBy("trigger", "phrase").agg(
        F.count("*").alias("times"), F.max("periodic").alias("periodic"),
        F.min(F.struct("doc_key", "start", "strings")).alias("at")), "dictionary")

    whole = (candidates.join(phrases.where("times > 1").select("trigger", "phrase"), ["trigger", "phrase"], "left_semi")
             .select("doc_key", F.col("start").alias("first"), (F.col("start") + F.col("strings") + SPAN - 1).alias("end")))

    groups = stored(phrases.groupBy("trigger").agg(F.count("*").alias("n"), F.max("periodic").alias("periodic"),
                                                     F.sum(F.col("at.strings") + SPAN - 1).alias("group_bytes"))
                    .where("n > 1 or periodic").select("trigger", "group_bytes"), "trigger-groups")
    partial = phrases.join(groups, "trigger").select(
        "at.*", "trigger", (F.col("times") > 1).alias("known"), "group_bytes")
    listed = partial.groupBy("doc_key").agg(
        F.collect_list(F.struct("start", "strings", "trigger", "known", "group_bytes")).alias("phrases"))
    fetched = stored(docs.select("doc_key", "text").join(listed, "doc_key").mapInPandas(
        _fetch_phrases, "doc_key long, start long, strings int, trigger long, known boolean, group_bytes long, bytes binary"),
        "dictionary-text")
    schema = "doc_key long, first long, end long"
    small = (fetched.where(F.col("group_bytes") <= BYTES_IN_TASK).repartition("trigger")
             .sortWithinPartitions("trigger").mapInPandas(_sort_dictionary, schema))
    strings = stored(fetched.where(F.col("group_bytes") > BYTES_IN_TASK).mapInPandas(
        _list_strings, "doc_key long, first long, string long, known boolean"), "common-strings")
    twice = stored(strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string"), "repeated-strings")
    large = (strings.where("not known").join(twice, "string", "left_semi")
             .select("doc_key", "first", (F.col("first") + SPAN).alias("end")))
    return whole.unionByName(small).unionByName(large)


def _covered(ranges) -> list[tuple[int, int]]:
    """The union of ``ranges`` as maximal runs in order."""
    merged: list[tuple[int, int]] = []
    for first, end in sorted((r["first"], r["end"]) for r in ranges):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((first, end))
    return merged


def _free_name(name: str, taken: list[str]) -> str:
    """``name``, with underscores added until no column has it."""
    while name in {column.lower() for column in taken}:
        name += "_"
    return name


def _cut(docs: DataFrame, finish, columns: str) -> DataFrame:
    """``docs`` with more ``columns``, which ``finish`` adds to a batch from its texts' bytes and removed ranges."""
    key, found_in = (_free_name(name, docs.columns) for name in ("_doc_key", "_ranges"))
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    texts = keyed.select(F.col(key).alias("doc_key"), "text")
    ranges = stored(repeated_ranges(texts), "repeated-ranges").groupBy(F.col("doc_key").alias(key)).agg(
        F.collect_list(F.struct("first", "end")).alias(found_in))

    def cut(batches):
        for batch in batches:
            data = [_bytes(text).tobytes() for text in batch["text"]]
            removed = [_covered(found if found is not None else ()) for found in batch[found_in]]
            kept = []
            for whole, runs in zip(data, removed):
                edges = [0, *(edge for run in runs for edge in run), len(whole)]
                kept.append(b"".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield finish(batch.drop(columns=found_in), removed, kept)

    schema = StructType([*docs.schema.fields, *(StructType.fromDDL(columns).fields if columns else ())])
    return keyed.join(ranges, key, "left").drop(key).mapInPandas(cut, schema)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every document without its repeated strings: ``doc_id, n_bytes, removed, kept``.

    Takes ``doc_id`` and ``text``. ``removed`` lists the maximal removed byte ranges,
    ``kept`` is what remains, as bytes: a cut may fall inside a character. A null text
    is empty. All copies of a repeated string go, the first one too, and repeated rows
    are copies.
    """
    def finish(batch, removed, kept):
        sizes = [len(rest) + sum(end - first for first, end in runs) for runs, rest in zip(removed, kept)]
        return batch.assign(n_bytes=sizes, removed=[[{"first": a, "end": b} for a, b in runs] for runs in removed], kept=kept)

    return _cut(docs.select("doc_id", "text"), finish,
                "n_bytes long, removed array<struct<first: long, end: long>>, kept binary").drop("text")


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated strings cut out of ``text``; characters cut in two go whole.

    Rows and other columns stay as they are, also where nothing of the text is left.
    """
    return _cut(docs, lambda batch, removed, kept: batch.assign(text=[k.decode("utf-8", "ignore") for k in kept]), "")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated 200-byte strings does to each document of the corpus."""
    cut = without_repeats(read_table(spark, root, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["first"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
