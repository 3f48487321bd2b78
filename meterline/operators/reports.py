"""Grouped trip reports over cleaned (or raw) trip frames.

Each report is scan -> optional year filter -> key -> partial aggregate ->
shuffle of the partial results -> final aggregate -> sort. The group keys
are calendar parts, zones or licensees, so the shuffled data is bounded by
the number of groups, not by the number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def trips_and_mean(df: DataFrame, keys: list, value: str | None, mean_name: str = "average_fare") -> DataFrame:
    """Rows per group and the mean of the non-NULL ``value`` (as double).

    ``value=None`` gives a NULL mean, for feeds that carry no such column.
    """
    mean = F.avg(F.col(value).cast("double")) if value else F.lit(None).cast("double")
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("total_trips"), mean.alias(mean_name))


def with_share(df: DataFrame, count_col: str, within: list[str], share_col: str = "share") -> DataFrame:
    """Add ``count / sum(count) over the groups sharing ``within``.

    Runs on an aggregated frame (one row per group), so the window sees few rows.
    """
    w = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    total = F.sum(count_col).over(w)
    return df.withColumn(share_col, F.col(count_col) / total)


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Order a report by its group keys, ascending, NULL first."""
    return df.orderBy(*[F.asc_nulls_first(k) for k in keys])


def sort_by_measure(df: DataFrame, measure: str, *keys: str) -> DataFrame:
    """Order a report by a measure, descending; ties by the keys ascending, NULL first."""
    return df.orderBy(F.desc(measure), *[F.asc_nulls_first(k) for k in keys])


def daily_trips_fare(df: DataFrame, pickup: str, fare: str | None, keys: tuple = ()) -> DataFrame:
    """Trips and mean fare per pickup date (plus ``keys``), by keys then date."""
    out = trips_and_mean(df, [*keys, F.to_date(pickup).alias("trip_date")], fare)
    return sort_by_key(out, *keys, "trip_date")


def monthly_trips_fare(df: DataFrame, pickup: str, fare: str | None, keys: tuple = ()) -> DataFrame:
    """Trips and mean fare per pickup month 1-12 (plus ``keys``), by keys then month."""
    out = trips_and_mean(df, [*keys, F.month(pickup).alias("month")], fare)
    return sort_by_key(out, *keys, "month")


def hourly_trips(df: DataFrame, pickup: str) -> DataFrame:
    """Trips per wall-clock pickup hour, busiest first, ties by hour (NULL first)."""
    out = df.groupBy(F.hour(pickup).alias("hour")).agg(F.count(F.lit(1)).alias("total_trips"))
    return sort_by_measure(out, "total_trips", "hour")


def fare_by_passengers(df: DataFrame, passengers: str, fare: str) -> DataFrame:
    """Mean fare and trips per passenger count, by count with NULL first."""
    out = df.groupBy(passengers).agg(
        F.avg(F.col(fare).cast("double")).alias("average_fare"),
        F.count(F.lit(1)).alias("total_trips"),
    )
    return sort_by_key(out, passengers)


def hourly_share_by(df: DataFrame, key: str, pickup: str) -> DataFrame:
    """Trips per ``key`` and pickup hour, with the share of the key's rows."""
    out = df.groupBy(key, F.hour(pickup).alias("hour")).agg(F.count(F.lit(1)).alias("total_trips"))
    return with_share(out, "total_trips", [key])


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int, spread_by: list[str],
                    buckets: int = 64, rank_col: str = "rank") -> DataFrame:
    """The ``k`` first rows of each group under ``order``, ranked 1..k.

    Two phases so that no group is sorted whole in one task: rows are spread
    over ``buckets`` by a hash of ``spread_by``, each (group, bucket) keeps its
    own top ``k``, then the group ranks only those survivors. ``order`` must
    break all ties for the ranking to be deterministic.
    """
    spread = F.pmod(F.xxhash64(*spread_by), F.lit(buckets))
    local = Window.partitionBy(*group, "__bucket").orderBy(*order)
    survivors = (df.withColumn("__bucket", spread)
                 .withColumn("__local", F.row_number().over(local))
                 .where(F.col("__local") <= k)
                 .drop("__bucket", "__local"))
    final = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
