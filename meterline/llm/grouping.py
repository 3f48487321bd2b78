"""Comparing the rows of groups of any size in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(rows: DataFrame, group: str, member: str, block_rows: int) -> DataFrame:
    """Deal the rows of each group of two or more out as pairs of blocks.

    A group of n rows is cut into about n / ``block_rows`` blocks by a hash of
    ``member``. Every pair of blocks, and every block with itself, becomes one
    ``part``; rows of one group meet in exactly one part when ``first`` (true
    for the lower block of the pair) is compared with the rest, so no task ever
    holds more than two blocks. Sort a part's rows together by ``part``.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("_n")).where("_n > 1")
    dealt = (rows.join(sizes, group)
             .withColumn("_blocks", F.ceil(F.col("_n") / block_rows).cast("int"))
             .withColumn("_own", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))))
    low, high = F.least("_own", "_other"), F.greatest("_own", "_other")
    part = F.xxhash64(group, low, high)
    return (dealt.withColumn("part", part).withColumn("alone", F.col("_own") == F.col("_other"))
            .withColumn("first", F.col("_own") <= F.col("_other"))
            .drop("_n", "_blocks", "_own", "_other"))


def whole_groups(batches: Iterable, key: str) -> Iterator:
    """Regroup pandas batches that are sorted by ``key`` so that no group crosses a batch.

    Many small groups arrive in one frame, so a caller can treat them together.
    """
    import pandas as pd

    held = None
    for batch in batches:
        if held is not None and len(held):
            batch = pd.concat([held, batch], ignore_index=True)
        if not len(batch):
            continue
        last = int((batch[key] == batch[key].iloc[-1]).to_numpy().argmax())
        held = batch.iloc[last:]
        if last:
            yield batch.iloc[:last].reset_index(drop=True)
    if held is not None and len(held):
        yield held.reset_index(drop=True)


def group_bounds(keys) -> list[tuple[int, int]]:
    """Start and end of each run of equal values."""
    import numpy as np

    cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    edges = [0, *cuts.tolist(), len(keys)]
    return list(zip(edges[:-1], edges[1:]))
