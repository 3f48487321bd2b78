"""Trips without the copies that repeated deliveries bring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_trips(trips: DataFrame, **kept: Column) -> DataFrame:
    """The columns ``kept`` of every distinct row of ``trips``; rows are equal if all their columns are, NULL with NULL.

    Only the kept columns and two hashes of the whole row are shuffled, 128 bits that tell any two
    different rows apart in practice.
    """
    # Hashes skip NULLs, so which columns are NULL is hashed as well.
    nulls = F.concat(*(F.when(F.col(c).isNull(), "1").otherwise("0") for c in trips.columns))
    hashes = {"__one": F.xxhash64(nulls, *trips.columns), "__two": F.xxhash64(F.lit("two"), *trips.columns[::-1], nulls)}
    return trips.select(*(c.alias(name) for name, c in (kept | hashes).items())).distinct().drop(*hashes)
