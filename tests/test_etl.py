"""The cleaning recipes and the publishing jobs."""

from __future__ import annotations

import datetime as dt
import glob
import os
import time

import pytest
from pyspark.sql import functions as F

from meterline.feeds import FHV, FHVHV, GREEN, YELLOW
from meterline.operators.cleaning import MissingColumnsError, clean_trips
from meterline.plans import etl
from tests.oracle_util import assert_same_rows, duck, rows_of_spark, rows_of_sql

D = dt.datetime
YELLOW_SCHEMA = (
    "trip_id long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "trip_distance double, passenger_count double, fare_amount double, VendorID long, RatecodeID long, "
    "PULocationID long, DOLocationID long, payment_type long, extra double, mta_tax double, "
    "tip_amount double, tolls_amount double, improvement_surcharge double, total_amount double, "
    "congestion_surcharge double, airport_fee double, source_file string"
)


def hand_rows(spark):
    """Seven hand-made trips in two monthly files, with known cleaned values."""
    jan, feb = "yellow_tripdata/yellow_tripdata_2019-01.parquet", "yellow_tripdata/yellow_tripdata_2019-02.parquet"
    base = [
        (1, D(2019, 1, 1, 8, 0), D(2019, 1, 1, 8, 10), 5.0, 1.0, 10.0, jan),
        (2, D(2019, 1, 1, 8, 30), D(2019, 1, 1, 8, 30), 2.0, 2.0, 20.0, jan),
        (3, D(2019, 1, 2, 9, 0), D(2019, 1, 2, 9, 20), 0.0, None, None, jan),
        (4, D(2019, 1, 2, 8, 10), D(2019, 1, 2, 8, 6), 1.0, 4.0, -5.0, jan),
        (5, D(2018, 12, 31, 23, 59), D(2019, 1, 1, 0, 0, 30), 3.0, 0.0, 7.0, jan),
        (6, D(2019, 2, 1, 9, 0), D(2019, 2, 1, 9, 8), 2.0, 5.0, 12.0, feb),
        (7, D(2019, 2, 1, 8, 0), None, 4.0, None, 18.0, feb),
    ]
    rows = [(i, p, d, dist, pc, fare, 1, 1, 1, 1, 1, 0.5, 0.5, 0.0, 0.0, 0.3, 1.0, None, None, src)
            for (i, p, d, dist, pc, fare, src) in base]
    return spark.createDataFrame(rows, YELLOW_SCHEMA)


def test_hand_computed_yellow(spark):
    out = {r.trip_id: r for r in clean_trips(hand_rows(spark), YELLOW).collect()}
    expect = {1: (10, 0.5, 1), 2: (None, 0.75, 2), 3: (20, 0.75, 1), 4: (-4, -0.25, 4),
              5: (1.5, 2, 0), 6: (8, 0.25, 5), 7: (None, 0.25, 5)}
    for tid, (dur, spd, pc) in expect.items():
        r = out[tid]
        assert (r.trip_duration is None) == (dur is None)
        if dur is not None:
            assert r.trip_duration == pytest.approx(dur)
        assert r.average_speed == pytest.approx(spd)
        assert r.passenger_count == pc
        assert r.congestion_surcharge == 0.0 and r.airport_fee == 0.0
    assert len(out) == 7


def test_sub_second_duration_and_bad_text(spark):
    df = spark.createDataFrame(
        [("2019-01-01 00:00:00.9", "2019-01-01 00:00:01.1"), ("junk", "2019-01-01 00:00:00")],
        "pickup_datetime string, dropOff_datetime string",
    ).withColumns({"PUlocationID": F.lit(None).cast("double"), "DOlocationID": F.lit(1.0),
                   "SR_Flag": F.lit(None).cast("int"), "source_file": F.lit("f")})
    rows = clean_trips(df, FHV).collect()
    assert rows[0].trip_duration == pytest.approx(1 / 60)
    assert rows[1].pickup_datetime is None and rows[1].trip_duration is None
    assert rows[0].PUlocationID == 0.0 and rows[0].SR_Flag == 0.0


def test_nan_passenger_is_missing(spark):
    df = hand_rows(spark).where("trip_id IN (1, 2, 4)").withColumn(
        "passenger_count", F.when(F.col("trip_id") == 4, F.lit(float("nan"))).otherwise(
            F.when(F.col("trip_id") == 1, F.lit(1.0)).otherwise(F.lit(3.0))))
    got = sorted((r.trip_id, r.passenger_count) for r in clean_trips(df, YELLOW).collect())
    assert got == [(1, 1.0), (2, 3.0), (4, 2.0)]


def test_column_spelling_and_missing_columns(spark):
    df = hand_rows(spark).withColumnRenamed("airport_fee", "Airport_fee")
    assert "airport_fee" in clean_trips(df, YELLOW).columns
    with pytest.raises(MissingColumnsError, match="airport_fee"):
        clean_trips(hand_rows(spark).drop("airport_fee"), YELLOW)


@pytest.mark.parametrize("name", ["etl_yellow_files", "etl_green_files", "etl_fhv_files", "etl_fhvhv_files"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_etl_matches_reference_sql(spark, name, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    actual = rows_of_spark(getattr(etl, name)(spark, root))
    expected = rows_of_sql(duck(root), getattr(etl, f"{name.upper()}_SQL"))
    assert_same_rows(actual, expected, rel=1e-6)


def test_cleaning_runs_no_python(spark, sf001):
    df = clean_trips(spark.read.parquet(f"{sf001}/green_trips.parquet"), GREEN, broadcast_means=False)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def _csv_files(folder):
    return sorted(glob.glob(os.path.join(folder, "*", "*", "*.csv")))


def test_publish_replaces_by_file(spark, tmp_dir):
    raw = hand_rows(spark)
    layout = etl.Layout(tmp_dir)
    schema = etl.publish_feed(spark, raw, YELLOW, layout)
    jan = raw.where(F.col("source_file").endswith("2019-01.parquet"))
    etl.publish_feed(spark, jan, YELLOW, layout, files=["yellow_tripdata/yellow_tripdata_2019-01.parquet"])
    table = spark.read.schema(schema).parquet(layout.table(YELLOW))
    assert table.count() == 7
    files = _csv_files(layout.csv(YELLOW.csv_folder))
    assert len(files) == 2
    counts = sorted(spark.read.option("header", True).csv(f).count() for f in files)
    assert counts == [2, 5]
    header = open(files[0]).readline().strip().split(",")
    assert "source_file" not in header and header[-1] == "average_speed"


def test_fhvhv_flag_cast(spark, sf001):
    df = spark.read.parquet(f"{sf001}/fhvhv_trips.parquet").limit(3).withColumn(
        "wav_match_flag", F.element_at(F.array(F.lit("Y"), F.lit("1"), F.lit("N")),
                                       (F.monotonically_increasing_id() % 3 + 1).cast("int")))
    vals = {r.wav_match_flag for r in clean_trips(df, FHVHV).collect()}
    assert vals <= {None, 1.0}


def test_exports_of_files_with_one_name_stay_apart(spark, tmp_dir):
    from meterline.sinks.files import count_csv_rows, write_csv_per_file
    rows = spark.createDataFrame([(1, "a/2019-01.parquet"), (2, "b/2019-01.parquet"), (3, "b/2019-01.parquet")],
                                 "n int, source_file string")
    write_csv_per_file(rows, tmp_dir)
    write_csv_per_file(rows.where("n = 2"), tmp_dir)  # replaces b's export only
    assert sorted(map(tuple, count_csv_rows(spark, tmp_dir).collect())) == [("a", "2019-01", 1), ("b", "2019-01", 1)]
    assert len(glob.glob(os.path.join(tmp_dir, "folder=b", "file=2019-01", "*.csv"))) == 1


def test_table_of_files_with_drifting_types_is_cleaned_like_one_table(spark, tmp_dir):
    from meterline.plans.etl import etl_yellow_files
    rows = hand_rows(spark)
    rows.write.parquet(os.path.join(tmp_dir, "plain", "yellow_trips.parquet"))
    first = F.col("source_file").endswith("01.parquet")
    drifted = os.path.join(tmp_dir, "drifted", "yellow_trips.parquet")
    rows.where(first).withColumn("VendorID", F.col("VendorID").cast("double")).write.parquet(drifted)
    rows.where(~first).withColumn("passenger_count", F.col("passenger_count").try_cast("long")).write.mode(
        "append").parquet(drifted)
    plain, drifted = ([str(r) for r in etl_yellow_files(spark, os.path.join(tmp_dir, name)).orderBy("trip_id").collect()]
                      for name in ("plain", "drifted"))
    assert plain == drifted and plain


def test_transform_operators(spark):
    from meterline.operators import transforms as X
    from meterline.functions import columns as C
    df = spark.createDataFrame(
        [("a", 1.0, "2019-03-10 01:50:00", "x/y/f.tar.gz"), ("a", None, "junk", "g"),
         ("a", float("nan"), None, "h/"), ("b", 0.0, "2019-03-10 03:10:00", "k.parquet?v=1.2")],
        "g string, v double, t string, p string")
    assert [r.v for r in X.fill_constants(df, {"v": 7}).collect()] == [1.0, 7.0, 7.0, 0.0]
    assert [r.v for r in X.zero_to_null(df, ["v"]).collect()][3] is None
    parsed = X.parse_timestamps(df, ["t"]).collect()
    assert parsed[1].t is None and parsed[0].t.hour == 1
    parts = [tuple(r) for r in df.select(C.file_name("p"), C.file_stem(C.file_name("p"))).collect()]
    assert parts == [("f.tar.gz", "f.tar"), ("g", "g"), ("", ""), ("k.parquet?v=1.2", "k.parquet?v=1")]
    assert [r.g for r in X.cast_columns(df, ["g"]).collect()] == [None] * 4


def test_text_is_cast_as_spark_casts_it(spark):
    from meterline.operators import transforms as X
    texts = ["1", " 2.5 ", "-1e3", ".5f", "0x1p3", "NaN", "-Infinity", "+inf", "Y", "N", "", "info", "e", "-", "\t7\n", None]
    df = spark.createDataFrame([(t, t) for t in texts], "cast string, plain string")
    found = X.cast_columns(df, ["cast"]).selectExpr("cast", "try_cast(plain as float) plain").collect()
    assert [str(r["cast"]) for r in found] == [str(r["plain"]) for r in found]


def test_flags_are_cast_as_fast_as_numbers(spark):
    from meterline.operators import transforms as X
    def seconds(text: str) -> float:
        df = X.cast_columns(spark.range(0, 1_000_000, 1, 1).selectExpr(f"left(concat('{text}', id), 1) c"), ["c"])
        start = time.perf_counter()
        df.write.format("noop").mode("overwrite").save()
        return time.perf_counter() - start

    seconds("1")
    assert min(seconds("N") for _ in range(2)) < 4 * max(seconds("1") for _ in range(2))


def test_duration_ignores_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    df = spark.createDataFrame([("2019-03-10 01:50:00", "2019-03-10 03:10:00")],
                               "pickup_datetime string, dropOff_datetime string").withColumns(
        {"PUlocationID": F.lit(1.0), "DOlocationID": F.lit(1.0), "SR_Flag": F.lit(1), "source_file": F.lit("f")})
    assert clean_trips(df, FHV).collect()[0].trip_duration == 80.0


@pytest.mark.parametrize("path,by_name,by_url", [
    ("d/fhv_tripdata_2019-02.parquet", "fhv", "fhv_tripdata"),
    ("d/fhvhv_tripdata_2019-02.parquet", "fhvhv", "fhvhv_tripdata"),
    ("d/green_yellow.parquet", "yellow", None),
    ("green_tripdata/zones.parquet", None, "green_tripdata"),
    ("d/Yellow_tripdata_2019-01.parquet", None, None),
])
def test_two_classifiers(spark, path, by_name, by_url):
    from meterline.feeds import route_file_name
    from meterline.functions import columns as C
    row = spark.createDataFrame([(path,)], "p string").select(
        C.route_feed(C.file_name("p")).alias("feed"), C.classify_url("p").alias("folder")).collect()[0]
    assert (row.feed, row.folder) == (by_name, by_url)
    spec = route_file_name(path.split("/")[-1])
    assert (spec.name if spec else None) == by_name


def test_hand_computed_reports(spark):
    from meterline.operators import reports as R
    cleaned = clean_trips(hand_rows(spark), YELLOW)
    in_2019 = cleaned.where(F.year("tpep_pickup_datetime") == 2019)
    daily = [(str(r.trip_date), r.total_trips, r.average_fare)
             for r in R.daily_trips_fare(in_2019, "tpep_pickup_datetime", "fare_amount").collect()]
    assert daily == [("2019-01-01", 2, 15.0), ("2019-01-02", 2, -5.0), ("2019-02-01", 2, 15.0)]
    hourly = [tuple(r) for r in R.hourly_trips(cleaned, "tpep_pickup_datetime").collect()]
    assert hourly == [(8, 4), (9, 2), (23, 1)]
    by_count = [tuple(r) for r in R.fare_by_passengers(cleaned, "passenger_count", "fare_amount").collect()]
    assert by_count == [(0.0, 7.0, 1), (1.0, 10.0, 2), (2.0, 20.0, 1), (4.0, -5.0, 1), (5.0, 15.0, 2)]
    monthly = [(r.month, r.total_trips, round(r.average_fare, 6))
               for r in R.monthly_trips_fare(in_2019, "tpep_pickup_datetime", "fare_amount").collect()]
    assert monthly == [(1, 4, 8.333333), (2, 2, 15.0)]


def test_broadcast_only_within_the_size_limit(spark):
    from meterline.operators.cleaning import checked_broadcast
    small = spark.range(3).withColumnRenamed("id", "k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    hinted = big.join(checked_broadcast(small, max_rows=5), "k")
    plain = big.join(checked_broadcast(small, max_rows=2), "k")
    assert "broadcast" in hinted._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in plain._jdf.queryExecution().analyzed().toString().lower()
    assert hinted.count() == plain.count() == 3
