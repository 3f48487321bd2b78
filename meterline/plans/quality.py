"""Data-quality jobs over the raw trip tables; each takes ``(spark, root)``.

Defect counts are conditional counts in one partial aggregate per file.
Exact repeated rows need one shuffle keyed by the whole row; the map-side
combine collapses copies before they travel, so a heavily repeated row costs
no more than a single one.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from meterline.feeds import FEEDS, FHVHV, GREEN, RAW_SCHEMAS, YELLOW, FeedSpec
from meterline.functions import columns as C
from meterline.operators.cleaning import file_means, missing_columns, prepare_trips
from meterline.plans.common import raw_trips, union_all
from meterline.session import scratch_path
from meterline.sources.tables import read_table

YEAR = 2019


def zoned_times(df: DataFrame) -> DataFrame:
    """Zone-less timestamp columns read as session-zone timestamps (same wall clock)."""
    fixes = {c: F.col(c).cast("timestamp") for c, t in df.dtypes if t == "timestamp_ntz"}
    return df.withColumns(fixes) if fixes else df


def profile_by_file(df: DataFrame, counts: dict[str, F.Column], source: str = "source_file") -> DataFrame:
    """Per-file conditional counts plus repeated rows, from one scan and one shuffle.

    Rows are first collapsed to distinct rows with their number of copies (the
    map-side combine merges copies before the shuffle); every per-row
    condition is a function of the distinct row, so each count is a sum of
    copies over the distinct rows where it holds.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    n = F.col("__copies")
    aggs = [F.sum(n).alias("rows")]
    aggs += [F.sum(F.when(F.coalesce(cond, F.lit(False)), n).otherwise(F.lit(0))).alias(name)
             for name, cond in counts.items()]
    aggs.append(F.sum(n - F.lit(1)).alias("repeated_rows"))
    out = copies.groupBy(source).agg(*aggs)
    return out.withColumn("file_month", C.file_month(source))


def yellow_quality_profile(df: DataFrame) -> DataFrame:
    """Per yellow source file, counts of the defects the cleaning meets."""
    p, d = F.col(YELLOW.pickup).cast("timestamp"), F.col(YELLOW.dropoff).cast("timestamp")
    secs = C.epoch_seconds_between(p, d)
    both = p.isNotNull() & d.isNotNull()
    month = C.file_month("source_file")
    profile = profile_by_file(df, {
        "missing_times": p.isNull() | d.isNull(),
        "zero_durations": both & (secs == 0),
        "negative_durations": both & (secs < 0),
        "zero_distances": F.col("trip_distance") == 0,
        "missing_passengers": C.is_missing("passenger_count", "double"),
        "negative_fares": F.col("fare_amount") < 0,
        "outside_file_month": p.isNotNull() & (C.year_month(p) != month),
    })
    return profile.select(*YELLOW_PROFILE_COLUMNS)


YELLOW_PROFILE_COLUMNS = (
    "source_file", "file_month", "rows", "missing_times", "zero_durations", "negative_durations",
    "zero_distances", "missing_passengers", "negative_fares", "outside_file_month", "repeated_rows")


def file_quality_profile_yellow(spark: SparkSession, root: str) -> DataFrame:
    """Per monthly yellow file, counts of the defects the cleaning meets."""
    return yellow_quality_profile(raw_trips(spark, root, YELLOW))


def file_quality_profile_fhvhv(spark: SparkSession, root: str) -> DataFrame:
    """Per monthly high-volume file: missing times, bad durations, trip-time mismatches and more."""
    df = raw_trips(spark, root, FHVHV)
    p, d = F.col(FHVHV.pickup).cast("timestamp"), F.col(FHVHV.dropoff).cast("timestamp")
    secs = C.epoch_seconds_between(p, d)
    both = p.isNotNull() & d.isNotNull()
    month = C.file_month("source_file")
    profile = profile_by_file(df, {
        "missing_request": F.col("request_datetime").isNull(),
        "zero_durations": both & (secs == 0),
        "negative_durations": both & (secs < 0),
        "trip_time_mismatch": both & F.col("trip_time").isNotNull() & (F.abs(F.col("trip_time") - secs) > 60),
        "negative_fares": F.col("base_passenger_fare") < 0,
        "outside_file_month": p.isNotNull() & (C.year_month(p) != month),
    })
    return profile.select(
        "source_file", "file_month", "rows", "missing_request", "zero_durations", "negative_durations",
        "trip_time_mismatch", "negative_fares", "outside_file_month", "repeated_rows")


def misdated_trips_by_file(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    """Per feed and monthly file, pickups dated outside the file's month and outside ``year``."""
    frames = []
    for spec in FEEDS:
        df = raw_trips(spark, root, spec)
        p = F.col(spec.pickup).cast("timestamp")
        month = C.file_month("source_file")
        frames.append(df.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("rows"),
            C.count_if(p.isNull()).alias("null_pickups"),
            C.count_if(p.isNotNull() & (C.year_month(p) != month)).alias("outside_month"),
            C.count_if(p.isNotNull() & (F.year(p) != year)).alias("outside_year"),
            F.min(p).alias("first_pickup"),
            F.max(p).alias("last_pickup"),
        ).select(F.lit(spec.name).alias("feed"), "source_file", month.alias("file_month"), "rows",
                 "null_pickups", "outside_month", "outside_year", "first_pickup", "last_pickup"))
    return union_all(frames)


QUARANTINE_REASONS = ("missing_time", "misdated", "non_positive_duration", "negative_amount")


def quarantine_reason(spec: FeedSpec, year: int = YEAR) -> F.Column:
    """The first reason a raw yellow row fails, in order; NULL for a valid row."""
    p, d = F.col(spec.pickup).cast("timestamp"), F.col(spec.dropoff).cast("timestamp")
    return (F.when(p.isNull() | d.isNull(), F.lit("missing_time"))
            .when(F.year(p) != year, F.lit("misdated"))
            .when(C.epoch_seconds_between(p, d) <= 0, F.lit("non_positive_duration"))
            .when((F.col("fare_amount") < 0) | (F.col("total_amount") < 0), F.lit("negative_amount")))


def split_quarantine(spark: SparkSession, df: DataFrame, out: str, spec: FeedSpec = YELLOW) -> DataFrame:
    """Write valid and quarantined rows in one pass; return the quarantined rows.

    The output is one Parquet table partitioned by source file, whose ``reason`` is NULL in valid
    rows. Both sides of a file lie in one partition, so a delivery that comes again replaces both,
    also where one of them is now empty.
    """
    tagged = zoned_times(df).withColumn("reason", quarantine_reason(spec))
    (tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(spec.source).parquet(out))
    return spark.read.schema(tagged.schema).parquet(out).where("reason is not null").select(*tagged.columns)


def quarantine_invalid_yellow(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined yellow rows with the first reason each fails."""
    return split_quarantine(spark, raw_trips(spark, root, YELLOW), scratch_path(spark, "quarantine"))


def distinct_yellow_trips(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct yellow row with the number of copies that arrived."""
    df = zoned_times(raw_trips(spark, root, YELLOW))
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def imputation_values_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per yellow and green file, the fill values the cleaning uses and how many rows take them."""
    frames = []
    for spec in (YELLOW, GREEN):
        means = file_means(prepare_trips(raw_trips(spark, root, spec), spec), spec)
        frames.append(means.select(
            F.lit(spec.name).alias("feed"),
            F.col("__file").alias("source_file"),
            F.col("__speed_fill").alias("speed_fill"),
            F.when(F.col("__speed_fill").isNotNull(), F.col("speed_missing")).otherwise(F.lit(0))
             .cast("long").alias("speed_filled"),
            F.col("__passenger_fill").alias("passenger_fill"),
            F.col("passengers_missing").cast("long").alias("passengers_filled"),
        ))
    return union_all(frames)


def null_rates_by_column(spark: SparkSession, root: str) -> DataFrame:
    """Share of NULLs per table, monthly file and column (NaN is not NULL)."""
    frames = []
    for spec in FEEDS:
        df = read_table(spark, root, spec.raw_table)
        cols = [c for c in df.columns if c != "source_file"]
        counts = df.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
        )
        pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(cols))
        long = counts.selectExpr("source_file", "rows", f"stack({len(cols)}, {pairs}) AS (column_name, nulls)")
        frames.append(long.select(
            F.lit(spec.raw_table).alias("table_name"), "source_file", "column_name", "rows",
            F.col("nulls").cast("long").alias("nulls"),
            (F.col("nulls") / F.col("rows")).alias("null_share"),
        ))
    return union_all(frames)


MISSING_SCHEMA = StructType([StructField("table_name", StringType()), StructField("column_name", StringType())])


def missing_required_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per trip table, the recipe's required columns it lacks (names match ignoring case)."""
    rows = []
    for spec in FEEDS:
        cols = read_table(spark, root, spec.raw_table).columns
        rows += [(spec.raw_table, c) for c in missing_columns(cols, spec)]
    return spark.createDataFrame(rows, MISSING_SCHEMA)


def load_period_files(spark: SparkSession, root: str, year: int = YEAR, months: tuple = (2, 3)) -> DataFrame:
    """Yellow rows of the monthly files of chosen months, by file name; pickups play no part."""
    names = [f"{YELLOW.folder}_{year:04d}-{m:02d}.parquet" for m in months]
    df = read_table(spark, root, YELLOW.raw_table)
    source = F.col("source_file")
    # Equality and endings reach the Parquet scan; a cut-out file name would not.
    wanted = reduce(or_, [(source == name) | source.endswith(f"/{name}") for name in names], F.lit(False))
    return zoned_times(df.where(wanted))


# -- reference SQL (DuckDB dialect) over the raw tables, used by the tests ------

_SECS = "(floor(epoch_us({d}) / 1000000.0) - floor(epoch_us({p}) / 1000000.0))"
_FILE_MONTH = "nullif(regexp_extract(string_split(source_file, '/')[-1], '_(\\d{4}-\\d{2})\\.parquet$', 1), '')"
_REPEATS = """(SELECT source_file, SUM(c - 1) AS repeated_rows
   FROM (SELECT *, COUNT(*) AS c FROM {t} GROUP BY ALL) g GROUP BY source_file)"""

FILE_QUALITY_PROFILE_YELLOW_SQL = f"""
SELECT p.source_file, file_month, rows, missing_times, zero_durations, negative_durations,
       zero_distances, missing_passengers, negative_fares, outside_file_month, r.repeated_rows
FROM (SELECT source_file, {_FILE_MONTH} AS file_month, COUNT(*) AS rows,
             COUNT(*) FILTER (WHERE tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL) AS missing_times,
             COUNT(*) FILTER (WHERE {_SECS.format(p='tpep_pickup_datetime', d='tpep_dropoff_datetime')} = 0) AS zero_durations,
             COUNT(*) FILTER (WHERE {_SECS.format(p='tpep_pickup_datetime', d='tpep_dropoff_datetime')} < 0) AS negative_durations,
             COUNT(*) FILTER (WHERE trip_distance = 0) AS zero_distances,
             COUNT(*) FILTER (WHERE passenger_count IS NULL OR isnan(passenger_count)) AS missing_passengers,
             COUNT(*) FILTER (WHERE fare_amount < 0) AS negative_fares,
             COUNT(*) FILTER (WHERE strftime(tpep_pickup_datetime, '%Y-%m') <> {_FILE_MONTH}) AS outside_file_month
      FROM yellow_trips GROUP BY source_file) p
JOIN {_REPEATS.format(t='yellow_trips')} r ON p.source_file = r.source_file
"""

FILE_QUALITY_PROFILE_FHVHV_SQL = f"""
SELECT p.source_file, file_month, rows, missing_request, zero_durations, negative_durations,
       trip_time_mismatch, negative_fares, outside_file_month, r.repeated_rows
FROM (SELECT source_file, {_FILE_MONTH} AS file_month, COUNT(*) AS rows,
             COUNT(*) FILTER (WHERE request_datetime IS NULL) AS missing_request,
             COUNT(*) FILTER (WHERE {_SECS.format(p='pickup_datetime', d='dropoff_datetime')} = 0) AS zero_durations,
             COUNT(*) FILTER (WHERE {_SECS.format(p='pickup_datetime', d='dropoff_datetime')} < 0) AS negative_durations,
             COUNT(*) FILTER (WHERE abs(trip_time - {_SECS.format(p='pickup_datetime', d='dropoff_datetime')}) > 60)
               AS trip_time_mismatch,
             COUNT(*) FILTER (WHERE base_passenger_fare < 0) AS negative_fares,
             COUNT(*) FILTER (WHERE strftime(pickup_datetime, '%Y-%m') <> {_FILE_MONTH}) AS outside_file_month
      FROM fhvhv_trips GROUP BY source_file) p
JOIN {_REPEATS.format(t='fhvhv_trips')} r ON p.source_file = r.source_file
"""

MISDATED_TRIPS_BY_FILE_SQL = " UNION ALL ".join(f"""
SELECT '{spec.name}' AS feed, source_file, {_FILE_MONTH} AS file_month, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE {spec.pickup} IS NULL) AS null_pickups,
       COUNT(*) FILTER (WHERE strftime({spec.pickup}, '%Y-%m') <> {_FILE_MONTH}) AS outside_month,
       COUNT(*) FILTER (WHERE year({spec.pickup}) <> 2019) AS outside_year,
       MIN({spec.pickup}) AS first_pickup, MAX({spec.pickup}) AS last_pickup
FROM {spec.raw_table} GROUP BY source_file
""" for spec in FEEDS)

QUARANTINE_INVALID_YELLOW_SQL = f"""
SELECT * FROM (
  SELECT *, CASE
    WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'missing_time'
    WHEN year(tpep_pickup_datetime) <> 2019 THEN 'misdated'
    WHEN {_SECS.format(p='tpep_pickup_datetime', d='tpep_dropoff_datetime')} <= 0 THEN 'non_positive_duration'
    WHEN fare_amount < 0 OR total_amount < 0 THEN 'negative_amount' END AS reason
  FROM yellow_trips) t
WHERE reason IS NOT NULL
"""

DISTINCT_YELLOW_TRIPS_SQL = "SELECT *, COUNT(*) AS copies FROM yellow_trips GROUP BY ALL"

IMPUTATION_VALUES_BY_FILE_SQL = " UNION ALL ".join(f"""
SELECT '{spec.name}' AS feed, source_file, sfill AS speed_fill,
       CASE WHEN sfill IS NULL THEN 0 ELSE speed_missing END AS speed_filled,
       pfill AS passenger_fill, passengers_missing AS passengers_filled
FROM (SELECT source_file,
             AVG(CASE WHEN NOT isnan(spd) THEN spd END) AS sfill,
             COUNT(*) FILTER (WHERE spd IS NULL OR isnan(spd)) AS speed_missing,
             CAST(trunc(AVG(CASE WHEN NOT isnan(passenger_count) THEN passenger_count END)) AS BIGINT) AS pfill,
             COUNT(*) FILTER (WHERE passenger_count IS NULL OR isnan(passenger_count)) AS passengers_missing
      FROM (SELECT *, nullif(trip_distance / nullif({_SECS.format(p=spec.pickup, d=spec.dropoff)} / 60.0, 0), 0) AS spd
            FROM {spec.raw_table}) s
      GROUP BY source_file) m
""" for spec in (YELLOW, GREEN))

LOAD_PERIOD_FILES_SQL = """
SELECT * FROM yellow_trips
WHERE string_split(source_file, '/')[-1] IN ('yellow_tripdata_2019-02.parquet', 'yellow_tripdata_2019-03.parquet')
"""


def _null_rates_sql(table: str, columns: list[str]) -> str:
    counts = ", ".join(f'COUNT(*) - COUNT("{c}") AS "{c}"' for c in columns)
    names = ", ".join(f'"{c}"' for c in columns)
    return f"""
SELECT '{table}' AS table_name, source_file, column_name, rows, nulls, nulls / rows AS null_share
FROM (SELECT source_file, COUNT(*) AS rows, {counts} FROM {table} GROUP BY source_file) c
UNPIVOT (nulls FOR column_name IN ({names}))
"""


NULL_RATES_BY_COLUMN_SQL = " UNION ALL ".join(
    _null_rates_sql(spec.raw_table, [f.split(" ")[0] for f in RAW_SCHEMAS[spec.name].split(", ")
                                     if f.split(" ")[0] != "source_file"])
    for spec in FEEDS)
