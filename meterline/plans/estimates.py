"""Approximate aggregates for dashboards at scale; each job takes ``(spark, root)``.

Quantiles use Spark's ``percentile_approx`` (a mergeable Greenwald-Khanna
summary per group, built map-side): with accuracy 10,000 the rank error is
at most n/10,000, well inside the one-percent band these reports allow, and
the returned value is always one present in the data. Distinct counts use
HyperLogLog++ (``approx_count_distinct``) at 1% relative standard deviation.
Both keep a fixed-size state per group, so no group is ever gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.feeds import FHV, FHVHV, GREEN, YELLOW
from meterline.functions import columns as C
from meterline.plans.common import raw_trips, union_all
from meterline.plans.trip_reports import normalised_base
from meterline.session import cut_lineage

YEAR = 2019
ACCURACY = 10_000
RSD = 0.01


def fare_quantiles_monthly_yellow_2019(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of yellow fares per pickup month of 2019."""
    df = raw_trips(spark, root, YELLOW, YEAR).where(~C.is_missing("fare_amount", "double"))
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], ACCURACY)
    out = df.groupBy(F.month(YELLOW.pickup).alias("month")).agg(
        F.count(F.lit(1)).alias("fares"), q.alias("q"))
    return out.select("month", "fares", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def duration_median_by_zone_fhvhv_2019(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median trip minutes per high-volume pickup zone in 2019."""
    df = raw_trips(spark, root, FHVHV, YEAR).where(F.col(FHVHV.dropoff).isNotNull())
    minutes = C.epoch_minutes(F.col(FHVHV.pickup).cast("timestamp"), F.col(FHVHV.dropoff).cast("timestamp"))
    return df.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx(minutes, 0.5, ACCURACY).alias("median_minutes"),
    )


def wait_time_quantiles_by_license_2019(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of request-to-pickup wait per licensee, 2019."""
    df = raw_trips(spark, root, FHVHV, YEAR).where(F.col("request_datetime").isNotNull())
    wait = C.ntz_seconds_between("request_datetime", FHVHV.pickup)
    out = df.groupBy("hvfhs_license_num").agg(
        F.count(F.lit(1)).alias("requests"), F.percentile_approx(wait, [0.5, 0.9], ACCURACY).alias("q"))
    return out.select("hvfhs_license_num", "requests",
                      F.col("q")[0].alias("p50_wait"), F.col("q")[1].alias("p90_wait"))


def distinct_zone_pairs_monthly_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct pickup/drop-off zone pairs per metered feed and month of 2019."""
    frames = []
    for spec in (YELLOW, GREEN, FHVHV):
        df = raw_trips(spark, root, spec, YEAR).where(
            F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
        frames.append(df.select(F.lit(spec.name).alias("feed"), F.month(spec.pickup).alias("month"),
                                F.struct("PULocationID", "DOLocationID").alias("pair")))
    return union_all(frames).groupBy("feed", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct("pair", RSD).alias("distinct_pairs"),
    )


def distinct_active_bases_monthly_fhv(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct normalised dispatching bases per pickup month of 2019 (fhv)."""
    df = raw_trips(spark, root, FHV, YEAR)
    return df.groupBy(F.month(FHV.pickup).alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(normalised_base("dispatching_base_num"), RSD).alias("active_bases"),
    )


def heavy_pickup_zones_fhvhv_2019(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """High-volume pickup zones holding at least ``share`` of all 2019 trips.

    Counts per zone are exact: the partial aggregate already reduces the
    trips to one row per zone before the shuffle, so a sketch would save
    nothing. The per-zone counts are materialised once; the total is a
    single number summed from them.
    """
    df = raw_trips(spark, root, FHVHV, YEAR).where(F.col("PULocationID").isNotNull())
    per_zone = cut_lineage(df.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("estimated_trips")))
    n = per_zone.agg(F.sum("estimated_trips")).first()[0] or 0
    return per_zone.where(F.col("estimated_trips") >= F.lit(share * n))


def hourly_speed_quantiles_yellow_2019(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of yellow trip speed (mph) per pickup hour, 2019.

    A trip counts when both times are present, its whole-second duration is
    over 0 and at most 180 minutes, and its distance is over 0 and at most
    100 miles; speed = distance / (minutes / 60). Shows the daily congestion
    cycle that meters and dispatch plans feel.
    """
    df = raw_trips(spark, root, YELLOW, YEAR)
    p, d = F.col(YELLOW.pickup).cast("timestamp"), F.col(YELLOW.dropoff).cast("timestamp")
    minutes = C.epoch_minutes(p, d)
    ok = (d.isNotNull() & (minutes > 0) & (minutes <= 180)
          & (F.col("trip_distance") > 0) & (F.col("trip_distance") <= 100))
    mph = F.col("trip_distance") / (minutes / F.lit(60.0))
    out = df.where(ok).groupBy(F.hour(p).alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.percentile_approx(mph, [0.5, 0.9], ACCURACY).alias("q"))
    return out.select("hour", "trips", F.col("q")[0].alias("p50_mph"), F.col("q")[1].alias("p90_mph"))


# -- reference SQL (DuckDB dialect), used by the tests ----------------------------

HEAVY_PICKUP_ZONES_FHVHV_2019_SQL = """
WITH z AS (SELECT PULocationID, COUNT(*) AS estimated_trips FROM fhvhv_trips
           WHERE pickup_datetime >= TIMESTAMP '2019-01-01' AND pickup_datetime < TIMESTAMP '2020-01-01'
             AND PULocationID IS NOT NULL GROUP BY 1)
SELECT PULocationID, estimated_trips FROM z
WHERE estimated_trips >= 0.01 * (SELECT SUM(estimated_trips) FROM z)
"""
