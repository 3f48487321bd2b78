"""Near-duplicate texts: a Jaccard join on five-word runs with Bayesian pruning.

1. Texts with the same set of runs form a class; one representative goes on.
2. Representatives with the same values in a MinHash band share a bucket, and
   buckets with common members make a cluster. Each cluster is compared as a
   whole or bucket by bucket, whichever takes less work: a large cluster is
   either one family of copies, or many texts that only few others resemble.
3. Pairs compare their MinHash values a few at a time. A pair is dropped once,
   given the agreements so far, the similarity reaches the threshold with a
   probability below the tolerance.
4. The pairs that are left are verified on the runs themselves. A pair that
   shares several buckets counts in the first of them only.

Groups are dealt out as pairs of blocks, so a task never holds a whole large
group, and a task returns counts and a spanning forest instead of pairs.
"""

from __future__ import annotations

import math
import re
from typing import TYPE_CHECKING, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.graph import connected_components
from meterline.llm.grouping import block_pairs, group_bounds, whole_groups
from meterline.llm.storage import stored
from meterline.sources.tables import read_table

if TYPE_CHECKING:
    import numpy as np

RUN_WORDS = 5
BAND_ROWS = 6
BANDS = 28
BLOCK_ROWS = 1024
HASHES_AT_ONCE = 12
WHOLE = -1  # stands for the band where a cluster is compared as a whole
PAIRS_A_ROW = 1000  # sending a text to one more task costs about as much as comparing so many pairs
WORD = re.compile(r"\w+")


class Similarity(NamedTuple):
    """Texts are near duplicates from a Jaccard similarity of ``threshold`` on.

    ``tolerance`` is the probability below which a pair can no longer be one.
    """

    threshold: float = 0.8
    tolerance: float = 1e-6


def word_runs(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of five words, lower-cased, signs ignored.

    A text of fewer words is one run; a text without words has none.
    """
    import numpy as np
    import pandas as pd

    words = WORD.findall((text or "").lower())
    if not words:
        return np.empty(0, np.uint64)
    codes, distinct = pd.factorize(np.array(words, dtype=object))
    hashed = pd.util.hash_array(distinct, categorize=False)[codes]
    width = min(RUN_WORDS, len(hashed))
    mixed = np.full(len(hashed) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashed[k:k + len(mixed)]
    return np.unique(mixed)


def minhash(runs: np.ndarray) -> np.ndarray:
    """The least value of each of the ``BANDS * BAND_ROWS`` hash functions over ``runs``."""
    import numpy as np

    rng = np.random.default_rng(20)
    factors = rng.integers(0, 1 << 32, BANDS * BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
    folded = (runs ^ (runs >> np.uint64(32))).astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    factors, shifts = factors.astype(np.uint32), rng.integers(0, 1 << 32, len(factors), np.uint32)
    for start in range(0, len(folded), 4096):
        part = folded[start:start + 4096]
        mixed = part[None, :] * factors[:, None] + shifts[:, None]
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x85EBCA6B)
        np.minimum(least, mixed.min(axis=1), out=least)
    return least


def least_agreements(compared: int, similarity: Similarity) -> int:
    """Fewest agreements among ``compared`` values that keep a pair.

    With every similarity equally likely beforehand, the probability of
    reaching the threshold t after m agreements of n is that of at most m
    successes in n + 1 trials of probability t.
    """
    reached = 0.0
    for m in range(compared + 1):
        n, t = compared + 1, similarity.threshold
        reached += math.comb(n, m) * t ** m * (1 - t) ** (n - m)
        if reached >= similarity.tolerance:
            return m
    return compared


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, runs_key, bands``: a digest of each text's set of runs and its band keys."""
    def sketch(batches):
        import hashlib

        import numpy as np
        import pandas as pd

        for batch in batches:
            keys, bands = [], []
            for text in batch["text"]:
                runs = word_runs(text)
                keys.append(hashlib.blake2b(runs.tobytes(), digest_size=16).digest() if len(runs) else None)
                rows = minhash(runs).reshape(BANDS, BAND_ROWS)
                mixed = np.arange(BANDS, dtype=np.uint64)
                for k in range(BAND_ROWS):
                    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + rows[:, k]
                bands.append(mixed.astype(np.int64))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "runs_key": keys, "bands": bands})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        sketch, "doc_id long, runs_key binary, bands array<long>")


def first_shared_band(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The first band in which each pair of signatures agrees."""
    return (left == right).reshape(-1, BANDS, BAND_ROWS).all(axis=2).argmax(axis=1)


def similar_pairs(first: np.ndarray, second: np.ndarray | None, signatures: np.ndarray, runs: list[np.ndarray],
                  similarity: Similarity, band: int = WHOLE) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows at or above the threshold, between ``first`` and ``second`` or inside ``first``.

    With a ``band``, only those that share no earlier one.
    """
    import numpy as np

    inside = second is None
    second = first if inside else second
    agree = np.zeros((len(first), len(second)), np.uint8)
    for k in range(HASHES_AT_ONCE):
        agree += signatures[first, k][:, None] == signatures[second, k][None, :]
    left, right = np.nonzero(agree >= least_agreements(HASHES_AT_ONCE, similarity))
    if inside:
        left, right = left[left < right], right[left < right]
    agreed = agree[left, right].astype(np.int32)
    left, right = first[left], second[right]
    for start in range(HASHES_AT_ONCE, signatures.shape[1], HASHES_AT_ONCE):
        if not len(left):
            break
        for k in range(start, start + HASHES_AT_ONCE):
            agreed += signatures[left, k] == signatures[right, k]
        stay = agreed >= least_agreements(start + HASHES_AT_ONCE, similarity)
        left, right, agreed = left[stay], right[stay], agreed[stay]
    if band != WHOLE and len(left):
        once = np.concatenate([first_shared_band(signatures[left[k:k + 4096]], signatures[right[k:k + 4096]]) == band
                               for k in range(0, len(left), 4096)])
        left, right = left[once], right[once]
    return _verified(left, right, runs, similarity.threshold)


def _verified(left, right, runs, threshold):
    """Keep the pairs whose exact Jaccard similarity reaches ``threshold``; ``left`` is sorted."""
    import numpy as np

    kept = np.zeros(len(left), bool)
    if len(left):
        used = np.unique(np.concatenate([left, right]))
        sizes = np.array([len(r) for r in runs])
        distinct, codes = np.unique(np.concatenate([runs[i] for i in used]), return_inverse=True)
        coded = dict(zip(used.tolist(), np.split(codes, np.cumsum(sizes[used])[:-1])))
        mark = np.zeros(len(distinct), bool)
        for a, b in group_bounds(left):
            own = coded[int(left[a])]
            mark[own] = True
            for start in range(a, b, 256):
                others = right[start:min(b, start + 256)]
                hits = mark[np.concatenate([coded[int(i)] for i in others])]
                starts = np.cumsum(sizes[others]) - sizes[others]
                common = np.add.reduceat(hits.astype(np.int64), starts)
                union = len(own) + sizes[others] - common
                kept[start:start + len(others)] = common >= threshold * union
            mark[own] = False
    return left[kept], right[kept]


def spanning_links(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches through the given pairs of rows."""
    import numpy as np

    least = ids.copy()
    while True:
        low = np.minimum(least[left], least[right])
        new = least.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        if (new == least).all():
            return least
        least = new


def _compare_groups(similarity: Similarity):
    def compare(batches):
        import numpy as np
        import pandas as pd

        for frame in whole_groups(batches, "part"):
            ids, copies = frame["doc_id"].to_numpy(), frame["copies"].to_numpy()
            links = np.zeros(len(frame), np.int64)
            reached = ids.copy()
            for a, b in group_bounds(frame["part"].to_numpy()):
                if b - a < 2:
                    continue
                runs = [np.frombuffer(r, "<u8") for r in frame["runs"].iloc[a:b]]
                signatures = np.frombuffer(b"".join(frame["signature"].iloc[a:b]), np.uint32).reshape(b - a, -1)
                own, alone = frame["first"].to_numpy()[a:b], frame["alone"].to_numpy()[a:b].all()
                rows = np.arange(b - a)
                left, right = similar_pairs(*((rows, None) if alone else (rows[own], rows[~own])),
                                            signatures, runs, similarity, int(frame["band"].iloc[a]))
                np.add.at(links, a + left, copies[a + right])
                np.add.at(links, a + right, copies[a + left])
                reached[a:b] = spanning_links(ids[a:b], left, right)
            found = links > 0
            yield pd.DataFrame({"doc_id": ids[found], "links": links[found], "reached": reached[found]})

    return compare


def _work(rows):
    """What comparing a group of ``rows`` takes, counted in pairs."""
    return rows * F.ceil(rows / BLOCK_ROWS) * PAIRS_A_ROW + rows * (rows - 1) / 2


def comparison_groups(texts: DataFrame) -> DataFrame:
    """The groups in which each text meets all that may be similar: ``first_id, groups``.

    Takes ``first_id`` and ``bands``. A group is a whole cluster, or one bucket of a cluster
    whose buckets take less work together. Texts that share no bucket are left out.
    """
    buckets = texts.select("first_id", F.posexplode("bands").alias("band", "key"))
    shared = stored(buckets.groupBy("band", "key").agg(F.min("first_id").alias("a"), F.count("*").alias("n")).where("n > 1"), "buckets")
    entered = buckets.join(shared, ["band", "key"])
    clusters = connected_components(entered.select("a", F.col("first_id").alias("b")))
    whole = clusters.groupBy("component").agg(_work(F.count("*")).alias("whole"))
    apart = (shared.join(clusters, F.col("a") == F.col("node")).groupBy("component").agg(F.sum(_work(F.col("n"))).alias("apart"))
             .join(whole, "component").where("apart < whole").select("component"))
    apart = stored(apart, "loose-clusters")
    group = lambda key, band: F.struct(key.alias("group"), band.cast("int").alias("band"))
    as_one = clusters.join(apart, "component", "left_anti").select(
        F.col("node").alias("first_id"), F.array(group(F.col("component"), F.lit(WHOLE))).alias("groups"))
    loose = clusters.join(apart, "component", "left_semi").select(F.col("node").alias("first_id"))
    by_bucket = (entered.join(loose, "first_id", "left_semi").groupBy("first_id")
                 .agg(F.collect_list(group(F.xxhash64("band", "key"), F.col("band"))).alias("groups")))
    return as_one.unionByName(by_bucket)


def near_duplicates(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Every document's near-duplicate class and links: ``doc_id, class_id, n_links, kept``.

    Takes ``doc_id`` and ``text``. ``n_links`` counts the other documents whose
    similarity reaches the threshold, exact copies included; ``class_id`` is the
    smallest document that can be reached by links, and that document alone is
    ``kept``. A text without words links with nothing. Rows that repeat a
    ``doc_id`` count as copies of it; a null ``doc_id`` is left out.
    """
    docs = docs.where("doc_id is not null")
    sketched = stored(sketches(docs), "sketches")
    classes = stored(sketched.where("runs_key is not null").groupBy("runs_key").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("bands").alias("bands")), "text-classes")

    def prepare(batches):
        for batch in batches:
            runs = [word_runs(text) for text in batch["text"]]
            batch["runs"] = [r.tobytes() for r in runs]
            batch["signature"] = [minhash(r).tobytes() for r in runs]
            yield batch.drop(columns="text")

    members = comparison_groups(classes.select("first_id", "bands")).join(classes.select("first_id", "copies"), "first_id")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    groups = "array<struct<group: long, band: int>>"
    prepared = stored(members.withColumnRenamed("first_id", "doc_id").join(texts, "doc_id").dropDuplicates(["doc_id"]).mapInPandas(
        prepare, f"doc_id long, groups {groups}, copies long, runs binary, signature binary"), "cluster-runs")
    entered = prepared.select("doc_id", "copies", "runs", "signature", F.inline("groups"))
    parts = block_pairs(entered, "group", "doc_id", BLOCK_ROWS)
    linked = stored(parts.repartition("part").sortWithinPartitions("part").mapInPandas(
        _compare_groups(similarity), "doc_id long, links long, reached long"), "links")

    reached = connected_components(linked.select(F.col("doc_id").alias("a"), F.col("reached").alias("b")))
    links = linked.groupBy("doc_id").agg(F.sum("links").alias("links"))
    found = (classes.select("runs_key", "first_id", "copies")
             .join(links.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
             .join(reached.withColumnRenamed("node", "first_id"), "first_id", "left")
             .select("runs_key", F.coalesce("component", "first_id").alias("class_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return _with_classes(sketched.select("doc_id", "runs_key"), found)


def _with_classes(docs: DataFrame, found: DataFrame) -> DataFrame:
    class_id = F.coalesce("class_id", "doc_id")
    return docs.join(found, "runs_key", "left").select(
        "doc_id", class_id.alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        (class_id == F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """The rows of ``docs`` that are the first of their class, columns unchanged.

    One row stays of those that repeat a ``doc_id``; rows without one stay all.
    """
    first = near_duplicates(docs, similarity).where("kept").select("doc_id").distinct()
    named = docs.where("doc_id is not null")
    return (named.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
            .unionByName(docs.where("doc_id is null")))


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of all documents of the corpus."""
    return near_duplicates(read_table(spark, root, "documents"))
