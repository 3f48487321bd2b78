"""Trip reports against their DuckDB reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from meterline.plans import trip_reports as T
from tests.oracle_util import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = {
    "daily_trips_fare_2019": True,
    "hourly_trips": True,
    "fare_by_passengers": True,
    "monthly_trips_fare_2019": True,
    "daily_trips_fare_by_feed_2019": True,
    "monthly_trips_fare_by_feed_2019": True,
    "hourly_trips_by_feed": False,
    "weekday_hour_trips_2019": False,
    "monthly_amount_totals_by_feed_2019": False,
    "payment_mix_monthly_2019": False,
    "duration_histogram_by_feed": False,
    "pickup_zone_trips_2019": False,
    "zone_pair_trips_yellow_2019": False,
    "top_zone_pairs_monthly_yellow_2019": False,
    "busiest_pickup_zone_by_hour_fhvhv_2019": False,
    "licensee_monthly_share_2019": False,
    "driver_pay_ratio_monthly_2019": False,
    "wait_times_by_license_2019": False,
    "shared_and_wav_fulfilment_2019": False,
    "fhv_base_monthly_trips_2019": False,
    "trip_time_consistency_fhvhv": False,
    "congestion_surcharge_monthly_2019": False,
    "zone_feed_share_2019": False,
    "borough_flows_monthly_2019": False,
    "monthly_report_revisions_2019": False,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, sf001, name):
    job = getattr(T, name)
    sql = getattr(T, f"{name.upper()}_SQL")
    actual = rows_of_spark(job(spark, sf001))
    expected = rows_of_sql(duck(sf001), sql)
    assert_same_rows(actual, expected, ordered=CASES[name])


@pytest.mark.parametrize("name", ["hourly_trips", "fare_by_passengers", "daily_trips_fare_2019"])
def test_report_on_odd_rows(spark, name):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    job = getattr(T, name)
    sql = getattr(T, f"{name.upper()}_SQL")
    assert_same_rows(rows_of_spark(job(spark, odd)), rows_of_sql(duck(odd), sql), ordered=True)


def test_hourly_counts_sum_to_table(spark, sf001):
    total = sum(r.total_trips for r in T.hourly_trips(spark, sf001).collect())
    assert total == spark.read.parquet(f"{sf001}/yellow_trips.parquet").count()


def test_year_filter_reaches_the_scan(spark, sf001):
    plan = T.monthly_trips_fare_2019(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(tpep_pickup_datetime" in plan


def test_top_k_per_group_brute_force(spark):
    import random

    from pyspark.sql import functions as F

    from meterline.operators.reports import top_k_per_group
    rnd = random.Random(11)
    rows = [(rnd.randint(1, 3), rnd.randint(1, 40), rnd.randint(1, 40), rnd.randint(1, 6)) for _ in range(600)]
    df = spark.createDataFrame(rows, "g int, a int, b int, n int").dropDuplicates(["g", "a", "b"])
    got = top_k_per_group(df, ["g"], [F.desc("n"), F.asc("a"), F.asc("b")], 5, ["a", "b"], buckets=7)
    got = sorted((r.g, r.rank, r.a, r.b) for r in got.collect())
    expect = []
    data = {(r.g, r.a, r.b): r.n for r in df.collect()}
    for g in sorted({k[0] for k in data}):
        best = sorted((k for k in data if k[0] == g), key=lambda k: (-data[k], k[1], k[2]))[:5]
        expect += [(g, i + 1, a, b) for i, (_, a, b) in enumerate(best)]
    assert got == sorted(expect)
