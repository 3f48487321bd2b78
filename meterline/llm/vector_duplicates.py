"""Near-duplicate embeddings by cross-polytope hashing.

A vector is turned by fast Hadamard rotations with random signs, and the
nearest signed axis is its hash. Two such hashes make a bucket; each vector also
enters the buckets of its next-best axes (multiprobe), in several tables. Vectors
that share a bucket are compared exactly, in double precision.
"""

from __future__ import annotations

from typing import TYPE_CHECKING, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.graph import connected_components
from meterline.llm.grouping import block_pairs, group_bounds, whole_groups
from meterline.llm.near_duplicates import spanning_links
from meterline.llm.storage import stored
from meterline.sources.tables import read_table

if TYPE_CHECKING:
    import numpy as np

BLOCK_ROWS = 2048
SMALL_GROUP = 12


class PolytopeIndex(NamedTuple):
    """``tables`` hash tables with ``hashes`` axes to a bucket and ``probes`` choices for each axis.

    The defaults find about 99.8% of the pairs whose cosine is exactly 0.93 in
    64 dimensions, and more of closer ones.
    """

    tables: int = 3
    hashes: int = 2
    probes: int = 3
    seed: int = 7


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of random signs and the fast Walsh-Hadamard transform; row lengths keep their ratio."""
    import numpy as np

    turned = vectors
    for flip in signs:
        turned = turned * flip
        step = 1
        while step < turned.shape[1]:
            halves = turned.reshape(len(turned), -1, 2, step)
            turned = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]],
                              axis=2).reshape(len(turned), -1)
            step *= 2
    return turned


def bucket_keys(vectors: np.ndarray, index: PolytopeIndex) -> np.ndarray:
    """All buckets of each row, one column for each table and probe; a key names its table too."""
    import numpy as np

    rng = np.random.default_rng(index.seed)
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    padded = np.zeros((len(vectors), width))
    padded[:, :vectors.shape[1]] = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    keys = []
    for table in range(index.tables):
        axes = []
        for _ in range(index.hashes):
            turned = rotate(padded, rng.choice([-1.0, 1.0], (3, width)))
            best = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :index.probes]
            axes.append(best * 2 + (np.take_along_axis(turned, best, axis=1) > 0))
        first = [a[:, 0] for a in axes]
        choices = [first] + [[*first[:k], axes[k][:, p], *first[k + 1:]]
                             for k in range(index.hashes) for p in range(1, axes[k].shape[1])]
        for choice in choices:
            key = np.full(len(vectors), table, np.int64)
            for axis in choice:
                key = key * (2 * width) + axis
            keys.append(key)
    return np.stack(keys, axis=1)


def _usable(vector) -> bytes | None:
    """The vector as doubles, or None if it is null, zero or has a missing or non-finite component."""
    import numpy as np

    if vector is None:
        return None
    values = np.asarray([np.nan if v is None else v for v in vector], np.float64) + 0.0
    return values.tobytes() if len(values) and np.isfinite(values).all() and values.any() else None


def _pairs(parts, first, alone):
    """What to compare: ``(left, right, True)`` for listed pairs, else every row of one side with the other.

    All small groups give one list for each distance between their rows; a
    larger group is a matrix, with its own rows if it is alone.
    """
    import numpy as np

    bounds = group_bounds(parts)
    sizes = np.array([b - a for a, b in bounds])
    small = np.repeat((sizes <= SMALL_GROUP), sizes)
    for gap in range(1, SMALL_GROUP):
        left = np.flatnonzero((parts[:-gap] == parts[gap:]) & small[:-gap])
        if not len(left):
            break
        apart = alone[left] | (first[left] != first[left + gap])
        yield left[apart], left[apart] + gap, True
    for (a, b), size in zip(bounds, sizes):
        if size > SMALL_GROUP:
            rows = np.arange(a, b)
            yield (rows, rows, False) if alone[a] else (rows[first[a:b]], rows[~first[a:b]], False)


def _compare_buckets(threshold: float, index: PolytopeIndex):
    def linked(vectors, norms, left, right, listed):
        """The pairs at or above the threshold."""
        import numpy as np

        if listed:
            cosine = np.einsum("ij,ij->i", vectors[left], vectors[right]) / (norms[left] * norms[right])
            near = cosine >= threshold
            return left[near], right[near]
        cosine = vectors[left] @ vectors[right].T / (norms[left][:, None] * norms[right][None, :])
        a, b = np.nonzero(cosine >= threshold)
        a, b = left[a], right[b]
        return (a[a < b], b[a < b]) if left is right else (a, b)

    def compare(batches):
        import numpy as np
        import pandas as pd

        for frame in whole_groups(batches, "part"):
            ids, copies = frame["vec_id"].to_numpy(), frame["copies"].to_numpy()
            links = np.zeros(len(frame), np.int64)
            reached = ids.copy()
            lengths = frame["vector"].str.len().to_numpy()
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                vectors = np.frombuffer(b"".join(frame["vector"].iloc[own]), np.float64).reshape(len(own), -1)
                norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
                keys = bucket_keys(vectors, index)
                parts, here = frame["part"].to_numpy()[own], frame["bucket"].to_numpy()[own]
                labels = frame["label"].to_numpy()[own]
                found = [linked(vectors, norms, *pairs) for pairs in _pairs(
                    parts, frame["first"].to_numpy()[own], frame["alone"].to_numpy()[own])]
                left = np.concatenate([p[0] for p in found] or [np.empty(0, np.int64)])
                right = np.concatenate([p[1] for p in found] or [np.empty(0, np.int64)])
                lowest = np.full(len(left), np.iinfo(np.int64).max)
                for k in range(keys.shape[1]):
                    shared = (keys[left, k][:, None] == keys[right]).any(axis=1)
                    lowest[shared] = np.minimum(lowest[shared], keys[left[shared], k])
                once = (lowest == here[left]) & (labels[left] == labels[right])
                left, right = own[left[once]], own[right[once]]
                np.add.at(links, left, copies[right])
                np.add.at(links, right, copies[left])
                reached = np.minimum(reached, spanning_links(ids, left, right))
            found = links > 0
            yield pd.DataFrame({"vec_id": ids[found], "links": links[found], "reached": reached[found]})

    return compare


def vector_duplicates(embeddings: DataFrame, threshold: float = 0.93,
                      index: PolytopeIndex = PolytopeIndex()) -> DataFrame:
    """Links and components of near-duplicate vectors: ``vec_id, n_links, component_id, kept``.

    Takes ``vec_id``, ``embedding`` and ``label``. Vectors link if their labels are
    equal and not null, their dimensions agree and their cosine is at least
    ``threshold``. Vectors that are null, zero or hold a null or non-finite component
    link with nothing. Equal vectors count as copies of one. A pair that shares
    several buckets is counted in the lowest of them only.
    """
    def prepare(batches):
        for batch in batches:
            batch["vector"] = [_usable(v) for v in batch["embedding"]]
            yield batch.drop(columns="embedding")

    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("string"),
                             F.col("embedding").cast("array<double>"))
    usable = (F.col("vector").isNotNull() & F.col("label").isNotNull())
    keyed = rows.mapInPandas(prepare, "vec_id long, label string, vector binary").withColumn(
        "copy_key", F.when(usable, F.concat_ws(":", F.md5("vector"), "label")))
    keyed = stored(keyed, "vectors")
    distinct = stored(keyed.where("copy_key is not null").groupBy("copy_key").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("label").alias("label"),
        F.first("vector").alias("vector")), "distinct-vectors")

    def enter(batches):
        import numpy as np

        for batch in batches:
            buckets = [None] * len(batch)
            lengths = batch["vector"].str.len().to_numpy()
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                vectors = np.frombuffer(b"".join(batch["vector"].iloc[own]), np.float64).reshape(len(own), -1)
                for row, keys in zip(own, bucket_keys(vectors, index)):
                    buckets[row] = np.unique(keys)
            batch["buckets"] = buckets
            yield batch[["vec_id", "copies", "label", "vector", "buckets"]]

    entered = (distinct.select("vec_id", "copies", "label", "vector")
               .mapInPandas(enter, "vec_id long, copies long, label string, vector binary, buckets array<long>")
               .withColumn("bucket", F.explode("buckets")).drop("buckets")
               .withColumn("group", F.xxhash64("label", "bucket", F.length("vector"))))
    parts = block_pairs(entered, "group", "vec_id", BLOCK_ROWS)
    linked = stored(parts.repartition("part").sortWithinPartitions("part").mapInPandas(
        _compare_buckets(threshold, index), "vec_id long, links long, reached long"), "vector-links")
    components = connected_components(linked.select(F.col("vec_id").alias("a"), F.col("reached").alias("b")))
    links = linked.groupBy("vec_id").agg(F.sum("links").alias("links"))
    found = (distinct.select("copy_key", "vec_id", "copies").join(links, "vec_id", "left")
             .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
             .select("copy_key", F.coalesce("component", "vec_id").alias("component"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    component = F.coalesce("component", "vec_id")
    return keyed.select("vec_id", "copy_key").join(found, "copy_key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"))


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links of all embeddings that share a label."""
    return vector_duplicates(read_table(spark, root, "embeddings"))
