"""Jobs on how trips lie in time: how many run at once, and which could share a ride or a vehicle.

All work in slices of time, so a busy feed, zone or zone pair is spread over many tasks, and
all first count trips by instant, so no slice holds more rows than it has instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.feeds import FEEDS, FHVHV, GREEN, YELLOW, FeedSpec
from meterline.operators.distinct import distinct_trips
from meterline.plans.common import raw_trips, union_all
from meterline.session import cut_lineage
from meterline.sources.tables import read_table

YEAR = 2019
SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR
POOLING_WAIT = 300 * SECOND
REUSE_WAIT = 900 * SECOND


def _micros(column: str):
    return F.unix_micros(F.col(column).cast("timestamp"))


def _timely_trips(spark: SparkSession, root: str, spec: FeedSpec, year: int) -> DataFrame:
    """``feed, start, end`` of distinct trips of up to 24 hours that may touch ``year``, in microseconds."""
    trips = read_table(spark, root, spec.raw_table)
    kind = dict(trips.dtypes)[spec.pickup]
    day = lambda text: F.lit(text).cast(kind)
    trips = trips.where((F.col(spec.pickup) >= day(f"{year - 1}-12-31")) & (F.col(spec.pickup) < day(f"{year + 1}-01-01")))
    lasts = _micros(spec.dropoff) - _micros(spec.pickup)
    return distinct_trips(trips.where((lasts > 0) & (lasts <= DAY)), feed=F.lit(spec.name),
                          start=_micros(spec.pickup), end=_micros(spec.dropoff))


def most_under_way(trips: DataFrame) -> DataFrame:
    """Per feed and date, the most of ``trips(feed, start, end)`` under way at once, and when first.

    A trip is under way from its start to just before its end, in microseconds of UTC. Each hour is swept by
    itself: trips that began earlier enter it at its first instant. Dates without trips have no row.
    """
    hours = trips.withColumn("hour", F.explode(F.sequence(F.expr(f"start div {HOUR}"), F.expr(f"(end - 1) div {HOUR}"))))
    begins = F.greatest("start", F.col("hour") * HOUR)
    ends = F.when(F.col("end") < (F.col("hour") + 1) * HOUR, F.col("end"))
    changes = (hours.select("feed", "hour", F.inline(F.array(
        F.struct(begins.alias("instant"), F.lit(1).alias("change")), F.struct(ends.alias("instant"), F.lit(-1).alias("change")))))
        .where("instant is not null").groupBy("feed", "hour", "instant").agg(F.sum("change").alias("change")))
    so_far = Window.partitionBy("feed", "hour").orderBy("instant").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = changes.withColumn("running", F.sum("change").over(so_far))
    most = F.max(F.struct("running", (-F.col("instant")).alias("early"))).alias("most")
    return (running.groupBy("feed", F.to_date(F.timestamp_micros(F.col("hour") * HOUR)).alias("trip_date")).agg(most)
            .select("feed", "trip_date", F.col("most.running").alias("peak_trips"),
                    F.timestamp_micros(-F.col("most.early")).alias("peak_time")))


def peak_trips_under_way_daily(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    """Per feed and date of 2019, the most trips under way at the same time and when that was first."""
    trips = union_all([_timely_trips(spark, root, spec, year) for spec in FEEDS])
    return most_under_way(trips).where(F.year("trip_date") == year)


def near_in_time(trips: DataFrame, keys: list[str], wait: int) -> DataFrame:
    """``trips`` counted by ``keys`` and ``instant``, with ``near``: whether another of the same keys is at most ``wait`` away.

    Days are looked at one by one, each with the trips up to ``wait`` before and after it. The nearest
    instants before and after tell whether any trip is near.
    """
    counted = trips.groupBy(*keys, "instant").agg(F.count("*").alias("trips"))
    days = F.array_distinct(F.transform(F.array(F.lit(0), F.lit(-wait), F.lit(wait)), lambda w: F.floor((F.col("instant") + w) / DAY)))
    in_order = Window.partitionBy(*keys, "day").orderBy("instant")
    gap = F.least(F.col("instant") - F.lag("instant").over(in_order), F.lead("instant").over(in_order) - F.col("instant"))
    return (counted.withColumn("day", F.explode(days))
            .withColumn("near", (F.col("trips") > 1) | F.coalesce(gap <= wait, F.lit(False)))
            .where(F.col("day") == F.floor(F.col("instant") / DAY)).drop("day"))


def poolable_trips_monthly_2019(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    """Per metered feed and pickup month of 2019, trips that could have shared a ride.

    Such a trip has another one between the same zones picked up within five minutes.
    """
    trips = union_all([
        distinct_trips(raw_trips(spark, root, spec, year).where("PULocationID is not null and DOLocationID is not null"),
                       feed=F.lit(spec.name), pickup_zone=F.col("PULocationID"), dropoff_zone=F.col("DOLocationID"),
                       instant=_micros(spec.pickup))
        for spec in (YELLOW, GREEN, FHVHV)])
    near = near_in_time(trips, ["feed", "pickup_zone", "dropoff_zone"], POOLING_WAIT)
    return (near.groupBy("feed", F.month(F.timestamp_micros("instant")).alias("month"))
            .agg(F.sum("trips").alias("total_trips"), F.sum(F.when(F.col("near"), F.col("trips")).otherwise(0)).alias("poolable_trips"))
            .withColumn("share", F.col("poolable_trips") / F.col("total_trips")))


def _served(taken, step):
    """Vehicles gone after ``step``, if ``taken`` were gone before: the oldest that still waits goes first."""
    return F.least(F.greatest(taken, step["expired"]) + step["pickups"], step["freed"])


def reused_vehicles(trips: DataFrame, wait: int = REUSE_WAIT) -> DataFrame:
    """Per feed, zone and day (since 1970), pickups and how many of them took a vehicle that waited in the zone.

    Takes distinct ``trips(feed, pickup_zone, dropoff_zone, start, end)`` in microseconds. A vehicle waits
    where it dropped off, for ``wait`` at most, and the one that waited longest is taken first.

    So those gone are always the earliest freed, and one number, how many are gone, is the whole state of a
    zone. A day turns the number it starts with into the one it ends with by adding its pickups and
    clamping the sum between two bounds. Days work these bounds out side by side, each zone then
    passes the number from day to day, and the days count their reuses side by side again.
    """
    here = trips.select("feed", F.inline(F.array(
        F.struct(F.col("pickup_zone").alias("zone"), F.col("start").alias("instant"), F.lit(1).alias("pickups"), F.lit(0).alias("freed")),
        F.struct(F.col("dropoff_zone").alias("zone"), F.col("end").alias("instant"), F.lit(0).alias("pickups"), F.lit(1).alias("freed")))))
    counted = here.groupBy("feed", "zone", "instant").agg(F.sum("pickups").alias("pickups"), F.sum("freed").alias("freed"))

    own_day, last_day = F.expr(f"instant div {DAY}"), F.expr(f"(instant + {wait}) div {DAY}")
    daily = (counted.withColumn("day", F.explode(F.when(F.col("freed") > 0, F.sequence(own_day, last_day)).otherwise(F.array(own_day))))
             .withColumn("waiting", F.when(F.col("day") > own_day, F.col("freed")).otherwise(0))
             .withColumn("pickups", F.when(F.col("day") == own_day, F.col("pickups")).otherwise(0)))
    in_order = Window.partitionBy("feed", "zone", "day").orderBy("instant")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    too_old = in_order.rangeBetween(Window.unboundedPreceding, -wait - 1)
    step = F.struct("instant", "pickups", F.coalesce(F.sum("freed").over(too_old), F.lit(0)).alias("expired"),
                    F.sum("freed").over(so_far).alias("so_far"))
    days = cut_lineage(daily.withColumn("step", step).groupBy("feed", "zone", "day").agg(
        F.sum("pickups").alias("pickups"), F.sum("freed").alias("freed"), F.sum("waiting").alias("waiting"),
        F.sort_array(F.collect_list(F.when(F.col("pickups") > 0, F.struct(
            "step.instant", "step.pickups", "step.expired", F.col("step.so_far").alias("freed"))))).alias("steps")))

    bounds = days.select("feed", "zone", F.struct(
        "day", "pickups", "freed", "waiting", F.aggregate("steps", F.lit(0).cast("long"), _served).alias("low"),
        F.aggregate("steps", F.col("waiting"), _served).alias("high")).alias("day"))

    def next_day(state, day):
        # Of the vehicles freed the day before, the last ``waiting`` ones may still wait.
        gone = F.greatest(state["left"] + day["waiting"], F.lit(0).cast("long"))
        ends = F.least(F.greatest(gone + day["pickups"], day["low"]), day["high"])
        return F.struct((ends - day["freed"]).alias("left"), F.concat(state["days"], F.array(F.struct(
            day["day"].alias("day"), gone.alias("gone")))).alias("days"))

    nothing = F.struct(F.lit(0).cast("long").alias("left"), F.expr("cast(array() as array<struct<day: bigint, gone: bigint>>)").alias("days"))
    starts = (bounds.groupBy("feed", "zone").agg(F.sort_array(F.collect_list("day")).alias("days"))
              .select("feed", "zone", F.inline(F.aggregate("days", nothing, next_day, lambda state: state["days"]))))

    def count(state, step):
        gone = _served(state["gone"], step)
        return F.struct(gone.alias("gone"), (state["reused"] + gone - F.greatest(state["gone"], step["expired"])).alias("reused"))

    begin = F.struct("gone", F.lit(0).cast("long").alias("reused"))
    return (days.where("pickups > 0").join(starts, ["feed", "zone", "day"])
            .select("feed", "zone", "day", "pickups", F.aggregate("steps", begin, count, lambda state: state["reused"]).alias("reused")))


def vehicle_reuse_monthly_2019(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    """Per metered feed and pickup month of 2019, trips that a vehicle just freed in the same zone could take over.

    Trips of all years take part, as vehicles may be handed on without a break; only months of 2019 are returned.
    """
    def timely(spec: FeedSpec) -> DataFrame:
        lasts = _micros(spec.dropoff) - _micros(spec.pickup)
        trips = raw_trips(spark, root, spec).where((lasts > 0) & (lasts <= DAY) & F.col("PULocationID").isNotNull()
                                                   & F.col("DOLocationID").isNotNull())
        return distinct_trips(trips, feed=F.lit(spec.name), pickup_zone=F.col("PULocationID"), dropoff_zone=F.col("DOLocationID"),
                              start=_micros(spec.pickup), end=_micros(spec.dropoff))

    days = reused_vehicles(union_all([timely(spec) for spec in (YELLOW, GREEN, FHVHV)]))
    date = F.date_from_unix_date(F.col("day").cast("int"))
    return (days.where(F.year(date) == year).groupBy("feed", F.month(date).alias("month"))
            .agg(F.sum("pickups").alias("total_trips"), F.sum("reused").alias("reused_trips"))
            .withColumn("new_vehicles", F.col("total_trips") - F.col("reused_trips")))


# -- reference SQL (DuckDB dialect), used by the tests ---------------------------

_TIMELY = " UNION ALL ".join(f"""
SELECT '{spec.name}' AS feed, {spec.pickup} AS p, {spec.dropoff} AS d FROM (SELECT DISTINCT * FROM {spec.raw_table})
WHERE {spec.dropoff} > {spec.pickup} AND {spec.dropoff} <= {spec.pickup} + INTERVAL 24 HOUR""" for spec in FEEDS)

# All trips are compared with every instant at which the number can rise.
PEAK_TRIPS_UNDER_WAY_DAILY_SQL = f"""
WITH trips AS ({_TIMELY}),
instants AS (SELECT DISTINCT feed, p AS t FROM trips UNION SELECT DISTINCT feed, date_trunc('day', d) FROM trips),
counted AS (SELECT i.feed, i.t, COUNT(*) AS n FROM instants i JOIN trips t ON t.feed = i.feed AND t.p <= i.t AND t.d > i.t
            GROUP BY ALL)
SELECT feed, CAST(t AS DATE) AS trip_date, MAX(n) AS peak_trips, arg_min(t, (-n, t)) AS peak_time
FROM counted WHERE year(t) = 2019 GROUP BY 1, 2
"""

POOLABLE_TRIPS_MONTHLY_2019_SQL = " UNION ALL ".join(f"""
SELECT '{spec.name}' AS feed, CAST(month(t) AS INT) AS month, COUNT(*) AS total_trips,
       COUNT(*) FILTER (WHERE near > 1) AS poolable_trips, COUNT(*) FILTER (WHERE near > 1) / COUNT(*) AS share
FROM (SELECT {spec.pickup} AS t, COUNT(*) OVER (
        PARTITION BY PULocationID, DOLocationID ORDER BY {spec.pickup}
        RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING AND INTERVAL 5 MINUTE FOLLOWING) AS near
      FROM (SELECT DISTINCT * FROM {spec.raw_table})
      WHERE year({spec.pickup}) = 2019 AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL)
GROUP BY 2""" for spec in (YELLOW, GREEN, FHVHV))
