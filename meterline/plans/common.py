"""Shared loading steps for the report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.feeds import FeedSpec
from meterline.functions import columns as C
from meterline.operators.cleaning import report_columns
from meterline.sources.tables import read_table


def raw_trips(spark: SparkSession, root: str, spec: FeedSpec, year: int | None = None) -> DataFrame:
    """The feed's raw trip table, optionally kept to pickups in ``year``.

    The year test is a range on the stored pickup column, so it reaches the
    Parquet scan as a pushed filter (row groups outside the year are skipped).
    """
    df = read_table(spark, root, spec.raw_table)
    if year is not None:
        dtype = dict(df.dtypes)[spec.pickup]
        df = df.where(C.in_year(spec.pickup, year, dtype))
    return df


def cleaned_columns(spark: SparkSession, root: str, spec: FeedSpec, columns: list[str],
                    year: int | None = None) -> DataFrame:
    """Row-local cleaned values of ``columns`` (times parsed, amounts cast to float)."""
    return report_columns(raw_trips(spark, root, spec, year), spec, columns)


def feed_frame(spark: SparkSession, root: str, spec: FeedSpec, year: int | None = None,
               *, cleaned: bool = False, **named: str | None) -> DataFrame:
    """A feed's trips as ``feed`` plus canonical columns.

    ``named`` maps an output name to the feed's column (or None for a NULL
    column), e.g. ``pickup=spec.pickup, fare=spec.fare``. With ``cleaned``,
    values are as the cleaning recipe leaves them (amounts cast to float);
    otherwise as stored, with times read as timestamps.
    """
    wanted = [c for c in named.values() if c]
    if cleaned:
        base = cleaned_columns(spark, root, spec, sorted(set(wanted)), year)
    else:
        base = raw_trips(spark, root, spec, year)
    types = dict(base.dtypes)
    cols = [F.lit(spec.name).alias("feed")]
    for out, src in named.items():
        if src is None:
            cols.append(F.lit(None).cast("double").alias(out))
        elif types[src] == "timestamp_ntz":
            cols.append(F.col(src).cast("timestamp").alias(out))
        else:
            cols.append(F.col(src).alias(out))
    return base.select(*cols)


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out
