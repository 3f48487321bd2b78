"""Report jobs over the trip tables; each takes ``(spark, root)``.

``root`` is the folder holding the tables as ``<name>.parquet``. Reports that
the cleaning recipe defines ("over the cleaned table") read amounts as the
recipe leaves them (cast to float); the others read values as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.feeds import FEEDS, FHV, FHVHV, GREEN, YELLOW
from meterline.functions import columns as C
from meterline.operators import reports as R
from meterline.operators.cleaning import checked_broadcast, report_columns
from meterline.plans.common import feed_frame, raw_trips, union_all
from meterline.sources.tables import read_table

YEAR = 2019
METERED = (YELLOW, GREEN, FHVHV)


# -- the four reports over the cleaned yellow table ---------------------------

def daily_trips_fare_2019(spark: SparkSession, root: str) -> DataFrame:
    """Trips and mean fare per pickup date of 2019 (cleaned yellow), by date."""
    df = feed_frame(spark, root, YELLOW, YEAR, cleaned=True, pickup=YELLOW.pickup, fare=YELLOW.fare)
    return R.daily_trips_fare(df, "pickup", "fare")


def hourly_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips per pickup hour over all years (cleaned yellow), busiest first."""
    df = feed_frame(spark, root, YELLOW, cleaned=True, pickup=YELLOW.pickup)
    return R.hourly_trips(df, "pickup")


def fare_by_passengers(spark: SparkSession, root: str) -> DataFrame:
    """Mean fare and trips per passenger count after per-file imputation."""
    trips = report_columns(raw_trips(spark, root, YELLOW), YELLOW, [YELLOW.source, YELLOW.passenger, YELLOW.fare])
    unknown = C.is_missing(YELLOW.passenger, "float")
    counts = F.when(~unknown, F.col(YELLOW.passenger).cast("double"))
    means = trips.groupBy(F.col(YELLOW.source).alias("file")).agg(F.avg(counts).cast("long").alias("fill"))
    filled = trips.join(checked_broadcast(means), F.col(YELLOW.source).eqNullSafe(F.col("file")), "left").withColumn(
        YELLOW.passenger, F.when(unknown, F.col("fill").cast("float")).otherwise(F.col(YELLOW.passenger)))
    return R.fare_by_passengers(filled, YELLOW.passenger, YELLOW.fare)


def monthly_trips_fare_2019(spark: SparkSession, root: str) -> DataFrame:
    """Trips and mean fare per pickup month of 2019 (cleaned yellow), by month."""
    df = feed_frame(spark, root, YELLOW, YEAR, cleaned=True, pickup=YELLOW.pickup, fare=YELLOW.fare)
    return R.monthly_trips_fare(df, "pickup", "fare")


# -- the same reports across the four feeds ------------------------------------

def _all_feeds(spark: SparkSession, root: str, year: int | None, cleaned: bool, fare: bool) -> DataFrame:
    return union_all([
        feed_frame(spark, root, spec, year, cleaned=cleaned, pickup=spec.pickup,
                   **({"fare": spec.fare} if fare else {}))
        for spec in FEEDS
    ])


def daily_trips_fare_by_feed_2019(spark: SparkSession, root: str) -> DataFrame:
    """Trips and mean fare per feed and pickup date of 2019; fhv has no fare."""
    df = _all_feeds(spark, root, YEAR, cleaned=True, fare=True)
    return R.daily_trips_fare(df, "pickup", "fare", keys=("feed",))


def monthly_trips_fare_by_feed_2019(spark: SparkSession, root: str) -> DataFrame:
    """Trips and mean fare per feed and pickup month of 2019; fhv has no fare."""
    df = _all_feeds(spark, root, YEAR, cleaned=True, fare=True)
    return R.monthly_trips_fare(df, "pickup", "fare", keys=("feed",))


def hourly_trips_by_feed(spark: SparkSession, root: str) -> DataFrame:
    """Trips per feed and pickup hour, all years, with the share of the feed's rows."""
    df = _all_feeds(spark, root, None, cleaned=False, fare=False)
    return R.hourly_share_by(df, "feed", "pickup")


def weekday_hour_trips_2019(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips and mean fare per weekday (1 Monday .. 7 Sunday) and hour of 2019."""
    df = feed_frame(spark, root, YELLOW, YEAR, cleaned=True, pickup=YELLOW.pickup, fare=YELLOW.fare)
    keys = [(F.weekday("pickup") + F.lit(1)).alias("weekday"), F.hour("pickup").alias("hour")]
    return R.trips_and_mean(df, keys, "fare")


def monthly_amount_totals_by_feed_2019(spark: SparkSession, root: str) -> DataFrame:
    """Monthly fare and tip sums per metered feed in 2019, refunds included."""
    df = union_all([
        feed_frame(spark, root, spec, YEAR, cleaned=True, pickup=spec.pickup, fare=spec.fare, tip=spec.tip)
        for spec in METERED
    ])
    return df.groupBy("feed", F.month("pickup").alias("month")).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum(F.col("fare").cast("double")).alias("fare_total"),
        F.sum(F.col("tip").cast("double")).alias("tip_total"),
    )


def payment_mix_monthly_2019(spark: SparkSession, root: str) -> DataFrame:
    """Share of yellow trips by payment type per pickup month of 2019."""
    df = raw_trips(spark, root, YELLOW, YEAR)
    out = df.groupBy(F.month(YELLOW.pickup).alias("month"), "payment_type").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.avg(F.col("tip_amount").cast("double")).alias("average_tip"),
    )
    return R.with_share(out, "total_trips", ["month"]).select(
        "month", "payment_type", "total_trips", "share", "average_tip")


def duration_histogram_by_feed(spark: SparkSession, root: str) -> DataFrame:
    """Trips per feed and five-minute duration bin, clipped to [-5, 120], all years."""
    df = union_all([
        feed_frame(spark, root, spec, pickup=spec.pickup, dropoff=spec.dropoff) for spec in FEEDS
    ])
    return df.groupBy("feed", C.duration_bin("pickup", "dropoff").alias("bin_start")).agg(
        F.count(F.lit(1)).alias("total_trips"))


# -- zones ---------------------------------------------------------------------

def pickup_zone_trips_2019(spark: SparkSession, root: str) -> DataFrame:
    """Trips, share of the feed and mean stored fare per feed and pickup zone, 2019."""
    df = union_all([
        feed_frame(spark, root, spec, YEAR, zone="PULocationID", fare=spec.fare) for spec in METERED
    ])
    out = df.groupBy("feed", F.col("zone").alias("PULocationID")).agg(
        F.count(F.lit(1)).alias("total_trips"), F.avg("fare").alias("average_fare"))
    return R.with_share(out, "total_trips", ["feed"]).select(
        "feed", "PULocationID", "total_trips", "share", "average_fare")


def zone_pair_trips_yellow_2019(spark: SparkSession, root: str) -> DataFrame:
    """Yellow origin-destination matrix of 2019: trips, mean distance and fare per pair."""
    df = raw_trips(spark, root, YELLOW, YEAR)
    return df.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.avg("trip_distance").alias("average_distance"),
        F.avg("fare_amount").alias("average_fare"),
    )


def top_zone_pairs_monthly_yellow_2019(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ``top`` busiest yellow zone pairs of each pickup month of 2019."""
    df = raw_trips(spark, root, YELLOW, YEAR).where(
        F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    pairs = df.groupBy(F.month(YELLOW.pickup).alias("month"), "PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("total_trips"))
    order = [F.desc("total_trips"), F.asc("PULocationID"), F.asc("DOLocationID")]
    ranked = R.top_k_per_group(pairs, ["month"], order, top, spread_by=["PULocationID", "DOLocationID"])
    return ranked.select("month", "rank", "PULocationID", "DOLocationID", "total_trips")


def busiest_pickup_zone_by_hour_fhvhv_2019(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup hour, the high-volume zone with most 2019 trips and its share of the hour."""
    df = raw_trips(spark, root, FHVHV, YEAR).where(F.col("PULocationID").isNotNull())
    per_zone = df.groupBy(F.hour(FHVHV.pickup).alias("hour"), "PULocationID").agg(
        F.count(F.lit(1)).alias("n"))
    # The largest (count, -zone) is the busiest zone, ties to the smallest number.
    best = per_zone.groupBy("hour").agg(
        F.max(F.struct(F.col("n"), (-F.col("PULocationID")).alias("neg_zone"))).alias("best"),
        F.sum("n").alias("hour_trips"),
    )
    return best.select(
        "hour",
        (-F.col("best.neg_zone")).alias("PULocationID"),
        F.col("best.n").alias("total_trips"),
        (F.col("best.n") / F.col("hour_trips")).alias("share"),
    )


# -- high-volume licensees -------------------------------------------------------

def _fhvhv_2019(spark: SparkSession, root: str) -> DataFrame:
    df = raw_trips(spark, root, FHVHV, YEAR)
    return df.withColumn("month", F.month(FHVHV.pickup))


def licensee_monthly_share_2019(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trips, market share and mean miles per high-volume licensee, 2019."""
    out = _fhvhv_2019(spark, root).groupBy("month", "hvfhs_license_num").agg(
        F.count(F.lit(1)).alias("total_trips"), F.avg("trip_miles").alias("average_miles"))
    return R.with_share(out, "total_trips", ["month"]).select(
        "month", "hvfhs_license_num", "total_trips", "share", "average_miles")


def driver_pay_ratio_monthly_2019(spark: SparkSession, root: str) -> DataFrame:
    """Share of passenger fares paid to drivers, per licensee and month of 2019."""
    df = _fhvhv_2019(spark, root)
    both = F.col("driver_pay").isNotNull() & F.col("base_passenger_fare").isNotNull()
    out = df.groupBy("hvfhs_license_num", "month").agg(
        C.count_if(both).alias("trips"),
        F.sum(F.when(both, F.col("base_passenger_fare"))).alias("fare_total"),
        F.sum(F.when(both, F.col("driver_pay"))).alias("pay_total"),
    )
    return out.withColumn("pay_ratio", F.try_divide("pay_total", "fare_total"))


def wait_times_by_license_2019(spark: SparkSession, root: str) -> DataFrame:
    """Mean request-to-pickup and request-to-arrival waits per licensee and month."""
    df = _fhvhv_2019(spark, root)
    wait = C.ntz_seconds_between("request_datetime", FHVHV.pickup)
    on_scene = C.ntz_seconds_between("request_datetime", "on_scene_datetime")
    return df.groupBy("hvfhs_license_num", "month").agg(
        F.count("request_datetime").alias("requests"),
        F.avg(wait).alias("mean_wait_seconds"),
        F.count("on_scene_datetime").alias("on_scene_rows"),
        F.avg(on_scene).alias("mean_on_scene_seconds"),
    )


def shared_and_wav_fulfilment_2019(spark: SparkSession, root: str) -> DataFrame:
    """Shared-ride and wheelchair-accessible requests and matches per licensee and month."""
    df = _fhvhv_2019(spark, root)
    shared_req = C.flag_yes("shared_request_flag")
    wav_req = C.flag_yes("wav_request_flag")
    out = df.groupBy("hvfhs_license_num", "month").agg(
        C.count_if(shared_req).alias("shared_requests"),
        C.count_if(shared_req & C.flag_yes("shared_match_flag")).alias("shared_matched"),
        C.count_if(wav_req).alias("wav_requests"),
        C.count_if(wav_req & C.flag_yes("wav_match_flag")).alias("wav_matched"),
    )
    return out.select(
        "hvfhs_license_num", "month", "shared_requests", "shared_matched",
        F.try_divide(F.col("shared_matched").cast("double"), F.col("shared_requests")).alias("shared_rate"),
        "wav_requests", "wav_matched",
        F.try_divide(F.col("wav_matched").cast("double"), F.col("wav_requests")).alias("wav_rate"),
    )


def normalised_base(c: str) -> F.Column:
    """Base licence code with outer white space removed and letters upper-cased."""
    return F.upper(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def fhv_base_monthly_trips_2019(spark: SparkSession, root: str) -> DataFrame:
    """Trips, share of the month and shared rides per normalised fhv base and month."""
    df = raw_trips(spark, root, FHV, YEAR)
    out = df.groupBy(normalised_base("dispatching_base_num").alias("base"),
                     F.month(FHV.pickup).alias("month")).agg(
        F.count(F.lit(1)).alias("total_trips"),
        C.count_if(F.col("SR_Flag") == F.lit(1)).alias("shared_trips"),
    )
    return R.with_share(out, "total_trips", ["month"]).select(
        "base", "month", "total_trips", "share", "shared_trips")


def trip_time_consistency_fhvhv(spark: SparkSession, root: str) -> DataFrame:
    """How often reported trip_time disagrees with the stamps by over 60 s, per licensee and month."""
    df = _fhvhv_2019(spark, root)
    stamps = C.epoch_seconds_between(F.col(FHVHV.pickup).cast("timestamp"),
                                     F.col(FHVHV.dropoff).cast("timestamp"))
    gap = F.col("trip_time") - stamps
    checked = F.col(FHVHV.pickup).isNotNull() & F.col(FHVHV.dropoff).isNotNull() & F.col("trip_time").isNotNull()
    out = df.groupBy("hvfhs_license_num", "month").agg(
        C.count_if(checked).alias("checked"),
        C.count_if(checked & (F.abs(gap) > F.lit(60))).alias("mismatched"),
        F.avg(F.when(checked, gap).cast("double")).alias("mean_gap_seconds"),
    )
    return out.select(
        "hvfhs_license_num", "month", "checked", "mismatched",
        F.try_divide(F.col("mismatched").cast("double"), F.col("checked")).alias("mismatch_share"),
        "mean_gap_seconds",
    )


# -- surcharges and feed competition ---------------------------------------------

def congestion_surcharge_monthly_2019(spark: SparkSession, root: str) -> DataFrame:
    """Per metered feed and pickup month of 2019: trips charged the congestion surcharge.

    ``charged_trips`` counts rows with a surcharge above zero; ``charged_share``
    is their share of the month's trips; ``surcharge_total`` sums the stored
    surcharges (NULL when none is present). The surcharge started in 2019, so
    this shows its roll-out per feed.
    """
    df = union_all([
        feed_frame(spark, root, spec, YEAR, pickup=spec.pickup, surcharge="congestion_surcharge")
        for spec in METERED
    ])
    out = df.groupBy("feed", F.month("pickup").alias("month")).agg(
        F.count(F.lit(1)).alias("total_trips"),
        C.count_if(F.col("surcharge") > 0).alias("charged_trips"),
        F.sum("surcharge").alias("surcharge_total"),
    )
    return out.select("feed", "month", "total_trips", "charged_trips",
                      (F.col("charged_trips") / F.col("total_trips")).alias("charged_share"),
                      "surcharge_total")


def zone_feed_share_2019(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup zone, each metered feed's 2019 trips and its share of the zone's pickups."""
    df = union_all([
        feed_frame(spark, root, spec, YEAR, zone="PULocationID") for spec in METERED
    ]).where(F.col("zone").isNotNull())
    out = df.groupBy(F.col("zone").alias("PULocationID"), "feed").agg(F.count(F.lit(1)).alias("total_trips"))
    return R.with_share(out, "total_trips", ["PULocationID"]).select(
        "PULocationID", "feed", "total_trips", "share")


def borough_flows_monthly_2019(spark: SparkSession, root: str) -> DataFrame:
    """Trips and mean fare between boroughs per metered feed and pickup month of 2019.

    Zones without a known borough count as Unknown. Trips are summed by zone pair first, so only
    those few rows look up their boroughs.
    """
    trips = union_all([
        feed_frame(spark, root, spec, YEAR, pickup=spec.pickup, fare=spec.fare, origin="PULocationID",
                   destination="DOLocationID") for spec in METERED])
    pairs = trips.groupBy("feed", F.month("pickup").alias("month"), "origin", "destination").agg(
        F.count("*").alias("trips"), F.count("fare").alias("fares"), F.sum("fare").alias("fare_sum"))
    boroughs = read_table(spark, root, "taxi_zones").select("LocationID", "borough")
    for end, name in (("origin", "pickup_borough"), ("destination", "dropoff_borough")):
        pairs = (pairs.join(boroughs, F.col(end) == F.col("LocationID"), "left")
                 .withColumn(name, F.coalesce("borough", F.lit("Unknown"))).drop("LocationID", "borough"))
    return (pairs.groupBy("feed", "month", "pickup_borough", "dropoff_borough")
            .agg(F.sum("trips").alias("total_trips"), F.try_divide(F.sum("fare_sum"), F.sum("fares")).alias("average_fare")))


def monthly_report_revisions_2019(spark: SparkSession, root: str) -> DataFrame:
    """The monthly yellow report of 2019 after the release of each monthly file of that year.

    ``added_trips`` is what the release brought to a month; ``final`` says that no later one adds to it.
    The trips are summed by file and pickup month once; releases are running totals over those sums.
    """
    df = feed_frame(spark, root, YELLOW, YEAR, cleaned=True, pickup=YELLOW.pickup, fare=YELLOW.fare, file=YELLOW.source)
    released = F.regexp_extract("file", rf"_{YEAR}-(0[1-9]|1[0-2])\.parquet$", 1)
    by_file = (df.groupBy(F.when(released != "", released.cast("int")).alias("first"), F.month("pickup").alias("month"))
               .agg(F.count("*").alias("trips"), F.count("fare").alias("fares"),
                    F.sum(F.col("fare").cast("double")).alias("fare_sum")).where("first is not null"))
    totals = (by_file.withColumn("release", F.explode(F.sequence("first", F.lit(12)))).groupBy("release", "month")
              .agg(F.sum("trips").alias("total_trips"),
                   F.try_divide(F.sum("fare_sum"), F.sum("fares")).alias("average_fare")))
    in_order = Window.partitionBy("month").orderBy("release")
    last = F.max("total_trips").over(Window.partitionBy("month"))
    return totals.select("release", "month", "total_trips", "average_fare",
                         (F.col("total_trips") - F.lag("total_trips", 1, 0).over(in_order)).alias("added_trips"),
                         (F.col("total_trips") == last).alias("final"))


# -- reference SQL (DuckDB dialect) over the raw tables, used by the tests ------

_IN_2019 = "{ts} >= TIMESTAMP '2019-01-01' AND {ts} < TIMESTAMP '2020-01-01'"
_FLOAT = "CAST(CAST({c} AS FLOAT) AS DOUBLE)"
_SECS = "floor(epoch_us({ts}) / 1000000.0)"

DAILY_TRIPS_FARE_2019_SQL = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, COUNT(*) AS total_trips,
       AVG({_FLOAT.format(c='fare_amount')}) AS average_fare
FROM yellow_trips WHERE {_IN_2019.format(ts='tpep_pickup_datetime')}
GROUP BY 1 ORDER BY 1
"""

HOURLY_TRIPS_SQL = """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, COUNT(*) AS total_trips
FROM yellow_trips GROUP BY 1 ORDER BY total_trips DESC, hour ASC NULLS FIRST
"""

FARE_BY_PASSENGERS_SQL = f"""
WITH fills AS (
  SELECT source_file,
         CAST(trunc(AVG(CASE WHEN NOT isnan(passenger_count) THEN passenger_count END)) AS BIGINT) AS fill
  FROM yellow_trips GROUP BY source_file)
SELECT CAST(CASE WHEN y.passenger_count IS NULL OR isnan(y.passenger_count) THEN f.fill
                 ELSE y.passenger_count END AS FLOAT) AS passenger_count,
       AVG({_FLOAT.format(c='y.fare_amount')}) AS average_fare, COUNT(*) AS total_trips
FROM yellow_trips y LEFT JOIN fills f ON y.source_file IS NOT DISTINCT FROM f.source_file
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

MONTHLY_TRIPS_FARE_2019_SQL = f"""
SELECT CAST(month(tpep_pickup_datetime) AS INTEGER) AS month, COUNT(*) AS total_trips,
       AVG({_FLOAT.format(c='fare_amount')}) AS average_fare
FROM yellow_trips WHERE {_IN_2019.format(ts='tpep_pickup_datetime')}
GROUP BY 1 ORDER BY 1
"""

_FEEDS_UNION = f"""
  SELECT 'yellow' AS feed, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d,
         {_FLOAT.format(c='fare_amount')} AS fare FROM yellow_trips
  UNION ALL SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime,
         {_FLOAT.format(c='fare_amount')} FROM green_trips
  UNION ALL SELECT 'fhv', pickup_datetime, dropOff_datetime, CAST(NULL AS DOUBLE) FROM fhv_trips
  UNION ALL SELECT 'fhvhv', pickup_datetime, dropoff_datetime,
         {_FLOAT.format(c='base_passenger_fare')} FROM fhvhv_trips
"""

DAILY_TRIPS_FARE_BY_FEED_2019_SQL = f"""
SELECT feed, CAST(p AS DATE) AS trip_date, COUNT(*) AS total_trips, AVG(fare) AS average_fare
FROM ({_FEEDS_UNION}) t WHERE {_IN_2019.format(ts='p')}
GROUP BY 1, 2 ORDER BY 1, 2
"""

MONTHLY_TRIPS_FARE_BY_FEED_2019_SQL = f"""
SELECT feed, CAST(month(p) AS INTEGER) AS month, COUNT(*) AS total_trips, AVG(fare) AS average_fare
FROM ({_FEEDS_UNION}) t WHERE {_IN_2019.format(ts='p')}
GROUP BY 1, 2 ORDER BY 1, 2
"""

HOURLY_TRIPS_BY_FEED_SQL = f"""
SELECT feed, hour, total_trips, total_trips / SUM(total_trips) OVER (PARTITION BY feed) AS share
FROM (SELECT feed, CAST(hour(p) AS INTEGER) AS hour, COUNT(*) AS total_trips
      FROM ({_FEEDS_UNION}) t GROUP BY 1, 2) g
"""

WEEKDAY_HOUR_TRIPS_2019_SQL = f"""
SELECT CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS weekday,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, COUNT(*) AS total_trips,
       AVG({_FLOAT.format(c='fare_amount')}) AS average_fare
FROM yellow_trips WHERE {_IN_2019.format(ts='tpep_pickup_datetime')}
GROUP BY 1, 2
"""

MONTHLY_AMOUNT_TOTALS_BY_FEED_2019_SQL = f"""
SELECT feed, CAST(month(p) AS INTEGER) AS month, COUNT(*) AS total_trips,
       SUM(fare) AS fare_total, SUM(tip) AS tip_total
FROM (
  SELECT 'yellow' AS feed, tpep_pickup_datetime AS p, {_FLOAT.format(c='fare_amount')} AS fare,
         {_FLOAT.format(c='tip_amount')} AS tip FROM yellow_trips
  UNION ALL SELECT 'green', lpep_pickup_datetime, {_FLOAT.format(c='fare_amount')},
         {_FLOAT.format(c='tip_amount')} FROM green_trips
  UNION ALL SELECT 'fhvhv', pickup_datetime, {_FLOAT.format(c='base_passenger_fare')},
         {_FLOAT.format(c='tips')} FROM fhvhv_trips) t
WHERE {_IN_2019.format(ts='p')}
GROUP BY 1, 2
"""

PAYMENT_MIX_MONTHLY_2019_SQL = f"""
SELECT month, payment_type, total_trips,
       total_trips / SUM(total_trips) OVER (PARTITION BY month) AS share, average_tip
FROM (SELECT CAST(month(tpep_pickup_datetime) AS INTEGER) AS month, payment_type,
             COUNT(*) AS total_trips, AVG(tip_amount) AS average_tip
      FROM yellow_trips WHERE {_IN_2019.format(ts='tpep_pickup_datetime')} GROUP BY 1, 2) g
"""

DURATION_HISTOGRAM_BY_FEED_SQL = f"""
SELECT feed, CAST(CASE WHEN b < -5 THEN -5 WHEN b > 120 THEN 120 ELSE b END AS INTEGER) AS bin_start,
       COUNT(*) AS total_trips
FROM (SELECT feed, floor((({_SECS.format(ts='d')}) - ({_SECS.format(ts='p')})) / 60.0 / 5) * 5 AS b
      FROM ({_FEEDS_UNION}) t) x
GROUP BY 1, 2
"""

PICKUP_ZONE_TRIPS_2019_SQL = f"""
SELECT feed, PULocationID, total_trips,
       total_trips / SUM(total_trips) OVER (PARTITION BY feed) AS share, average_fare
FROM (SELECT feed, PULocationID, COUNT(*) AS total_trips, AVG(fare) AS average_fare
      FROM (SELECT 'yellow' AS feed, tpep_pickup_datetime AS p, PULocationID, fare_amount AS fare FROM yellow_trips
            UNION ALL SELECT 'green', lpep_pickup_datetime, PULocationID, fare_amount FROM green_trips
            UNION ALL SELECT 'fhvhv', pickup_datetime, PULocationID, base_passenger_fare FROM fhvhv_trips) t
      WHERE {_IN_2019.format(ts='p')} GROUP BY 1, 2) g
"""

ZONE_PAIR_TRIPS_YELLOW_2019_SQL = f"""
SELECT PULocationID, DOLocationID, COUNT(*) AS total_trips,
       AVG(trip_distance) AS average_distance, AVG(fare_amount) AS average_fare
FROM yellow_trips WHERE {_IN_2019.format(ts='tpep_pickup_datetime')}
GROUP BY 1, 2
"""

TOP_ZONE_PAIRS_MONTHLY_YELLOW_2019_SQL = f"""
SELECT month, CAST(rank AS INTEGER) AS rank, PULocationID, DOLocationID, total_trips FROM (
  SELECT month, PULocationID, DOLocationID, total_trips,
         row_number() OVER (PARTITION BY month ORDER BY total_trips DESC, PULocationID, DOLocationID) AS rank
  FROM (SELECT CAST(month(tpep_pickup_datetime) AS INTEGER) AS month, PULocationID, DOLocationID,
               COUNT(*) AS total_trips
        FROM yellow_trips
        WHERE {_IN_2019.format(ts='tpep_pickup_datetime')}
          AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
        GROUP BY 1, 2, 3) g) r
WHERE rank <= 10
"""

BUSIEST_PICKUP_ZONE_BY_HOUR_FHVHV_2019_SQL = f"""
SELECT hour, PULocationID, n AS total_trips, n / hour_trips AS share FROM (
  SELECT hour, PULocationID, n, SUM(n) OVER (PARTITION BY hour) AS hour_trips,
         row_number() OVER (PARTITION BY hour ORDER BY n DESC, PULocationID) AS r
  FROM (SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour, PULocationID, COUNT(*) AS n
        FROM fhvhv_trips
        WHERE {_IN_2019.format(ts='pickup_datetime')} AND PULocationID IS NOT NULL
        GROUP BY 1, 2) g) x
WHERE r = 1
"""

_FHVHV_2019 = f"""
(SELECT *, CAST(month(pickup_datetime) AS INTEGER) AS month FROM fhvhv_trips
 WHERE {_IN_2019.format(ts='pickup_datetime')}) h
"""

LICENSEE_MONTHLY_SHARE_2019_SQL = f"""
SELECT month, hvfhs_license_num, total_trips,
       total_trips / SUM(total_trips) OVER (PARTITION BY month) AS share, average_miles
FROM (SELECT month, hvfhs_license_num, COUNT(*) AS total_trips, AVG(trip_miles) AS average_miles
      FROM {_FHVHV_2019} GROUP BY 1, 2) g
"""

DRIVER_PAY_RATIO_MONTHLY_2019_SQL = f"""
SELECT hvfhs_license_num, month, trips, fare_total, pay_total,
       CASE WHEN fare_total = 0 THEN NULL ELSE pay_total / fare_total END AS pay_ratio
FROM (SELECT hvfhs_license_num, month,
             COUNT(*) FILTER (WHERE driver_pay IS NOT NULL AND base_passenger_fare IS NOT NULL) AS trips,
             SUM(base_passenger_fare) FILTER (WHERE driver_pay IS NOT NULL AND base_passenger_fare IS NOT NULL) AS fare_total,
             SUM(driver_pay) FILTER (WHERE driver_pay IS NOT NULL AND base_passenger_fare IS NOT NULL) AS pay_total
      FROM {_FHVHV_2019} GROUP BY 1, 2) g
"""

WAIT_TIMES_BY_LICENSE_2019_SQL = f"""
SELECT hvfhs_license_num, month, COUNT(request_datetime) AS requests,
       AVG((epoch_us(pickup_datetime) - epoch_us(request_datetime)) / 1000000.0) AS mean_wait_seconds,
       COUNT(on_scene_datetime) AS on_scene_rows,
       AVG((epoch_us(on_scene_datetime) - epoch_us(request_datetime)) / 1000000.0) AS mean_on_scene_seconds
FROM {_FHVHV_2019} GROUP BY 1, 2
"""

SHARED_AND_WAV_FULFILMENT_2019_SQL = f"""
SELECT hvfhs_license_num, month, shared_requests, shared_matched,
       CASE WHEN shared_requests = 0 THEN NULL ELSE shared_matched / shared_requests END AS shared_rate,
       wav_requests, wav_matched,
       CASE WHEN wav_requests = 0 THEN NULL ELSE wav_matched / wav_requests END AS wav_rate
FROM (SELECT hvfhs_license_num, month,
             COUNT(*) FILTER (WHERE shared_request_flag = 'Y') AS shared_requests,
             COUNT(*) FILTER (WHERE shared_request_flag = 'Y' AND shared_match_flag = 'Y') AS shared_matched,
             COUNT(*) FILTER (WHERE wav_request_flag = 'Y') AS wav_requests,
             COUNT(*) FILTER (WHERE wav_request_flag = 'Y' AND wav_match_flag = 'Y') AS wav_matched
      FROM {_FHVHV_2019} GROUP BY 1, 2) g
"""

FHV_BASE_MONTHLY_TRIPS_2019_SQL = f"""
SELECT base, month, total_trips, total_trips / SUM(total_trips) OVER (PARTITION BY month) AS share,
       shared_trips
FROM (SELECT upper(regexp_replace(dispatching_base_num, '^\\s+|\\s+$', '', 'g')) AS base,
             CAST(month(pickup_datetime) AS INTEGER) AS month, COUNT(*) AS total_trips,
             COUNT(*) FILTER (WHERE SR_Flag = 1) AS shared_trips
      FROM fhv_trips WHERE {_IN_2019.format(ts='pickup_datetime')} GROUP BY 1, 2) g
"""

TRIP_TIME_CONSISTENCY_FHVHV_SQL = f"""
SELECT hvfhs_license_num, month, checked, mismatched,
       CASE WHEN checked = 0 THEN NULL ELSE mismatched / checked END AS mismatch_share, mean_gap_seconds
FROM (SELECT hvfhs_license_num, month,
             COUNT(*) FILTER (WHERE ok) AS checked,
             COUNT(*) FILTER (WHERE ok AND abs(gap) > 60) AS mismatched,
             AVG(CASE WHEN ok THEN gap END) AS mean_gap_seconds
      FROM (SELECT *, pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
                      AND trip_time IS NOT NULL AS ok,
                   trip_time - ({_SECS.format(ts='dropoff_datetime')} - {_SECS.format(ts='pickup_datetime')}) AS gap
            FROM {_FHVHV_2019}) x
      GROUP BY 1, 2) g
"""

CONGESTION_SURCHARGE_MONTHLY_2019_SQL = f"""
SELECT feed, month, total_trips, charged_trips, charged_trips / total_trips AS charged_share, surcharge_total
FROM (SELECT feed, CAST(month(p) AS INTEGER) AS month, COUNT(*) AS total_trips,
             COUNT(*) FILTER (WHERE s > 0) AS charged_trips, SUM(s) AS surcharge_total
      FROM (SELECT 'yellow' AS feed, tpep_pickup_datetime AS p, congestion_surcharge AS s FROM yellow_trips
            UNION ALL SELECT 'green', lpep_pickup_datetime, congestion_surcharge FROM green_trips
            UNION ALL SELECT 'fhvhv', pickup_datetime, congestion_surcharge FROM fhvhv_trips) t
      WHERE {_IN_2019.format(ts='p')} GROUP BY 1, 2) g
"""

ZONE_FEED_SHARE_2019_SQL = f"""
SELECT PULocationID, feed, total_trips, total_trips / SUM(total_trips) OVER (PARTITION BY PULocationID) AS share
FROM (SELECT PULocationID, feed, COUNT(*) AS total_trips
      FROM (SELECT 'yellow' AS feed, tpep_pickup_datetime AS p, PULocationID FROM yellow_trips
            UNION ALL SELECT 'green', lpep_pickup_datetime, PULocationID FROM green_trips
            UNION ALL SELECT 'fhvhv', pickup_datetime, PULocationID FROM fhvhv_trips) t
      WHERE {_IN_2019.format(ts='p')} AND PULocationID IS NOT NULL GROUP BY 1, 2) g
"""

BOROUGH_FLOWS_MONTHLY_2019_SQL = f"""
SELECT feed, CAST(month(t) AS INT) AS month, coalesce(p.borough, 'Unknown') AS pickup_borough,
       coalesce(d.borough, 'Unknown') AS dropoff_borough, COUNT(*) AS total_trips, AVG(fare) AS average_fare
FROM ({" UNION ALL ".join(f"SELECT '{spec.name}' AS feed, {spec.pickup} AS t, PULocationID AS a, DOLocationID AS b, "
                          f"{spec.fare} AS fare FROM {spec.raw_table}" for spec in METERED)}) trips
LEFT JOIN taxi_zones p ON a = p.LocationID LEFT JOIN taxi_zones d ON b = d.LocationID
WHERE year(t) = 2019 GROUP BY ALL
"""

# Each release is counted anew from all files that it has.
MONTHLY_REPORT_REVISIONS_2019_SQL = f"""
WITH report AS (
  SELECT r.release, CAST(month(tpep_pickup_datetime) AS INT) AS month, COUNT(*) AS total_trips,
         AVG({_FLOAT.format(c='fare_amount')}) AS average_fare
  FROM (SELECT CAST(unnest(range(1, 13)) AS INT) AS release) r
  JOIN yellow_trips ON regexp_matches(source_file, '_2019-(0[1-9]|1[0-2])\\.parquet$')
       AND CAST(source_file[-10:-9] AS INT) <= r.release
  WHERE {_IN_2019.format(ts='tpep_pickup_datetime')} GROUP BY ALL)
SELECT a.*, a.total_trips - coalesce(b.total_trips, 0) AS added_trips,
       NOT EXISTS (SELECT 1 FROM report c WHERE c.month = a.month AND c.release > a.release AND c.total_trips > a.total_trips) AS final
FROM report a LEFT JOIN report b ON b.month = a.month AND b.release = a.release - 1
"""
