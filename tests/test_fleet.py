"""Trips under way and poolable trips against reference SQL and hand-made edge cases."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict, deque

import pandas as pd
import pytest

from meterline.operators.distinct import distinct_trips
from meterline.plans import fleet
from tests.conftest import data_dir
from tests.oracle_util import assert_same_rows, duck, rows_of_spark, rows_of_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["peak_trips_under_way_daily", "poolable_trips_monthly_2019"])
def test_job_matches_reference_sql(spark, folder, name):
    root = data_dir(folder)
    got = rows_of_spark(getattr(fleet, name)(spark, root))
    assert_same_rows(got, rows_of_sql(duck(root), getattr(fleet, f"{name.upper()}_SQL")))


def micros(text: str) -> int:
    moment = dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    return (moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def test_sweep_over_midnight_and_touching_trips(spark):
    trips = [("a", "2019-05-01 23:50:00", "2019-05-02 00:20:00"), ("a", "2019-05-01 23:55:00", "2019-05-02 00:00:00"),
             ("a", "2019-05-02 00:20:00", "2019-05-02 00:30:00"), ("a", "2019-05-02 10:59:59.999999", "2019-05-02 11:00:00"),
             ("b", "2019-05-01 00:00:00", "2019-05-02 00:00:00")]
    rows = [(feed, micros(start), micros(end)) for feed, start, end in trips]
    got = fleet.most_under_way(spark.createDataFrame(rows, "feed string, start long, end long")).collect()
    assert {(r.feed, str(r.trip_date), r.peak_trips, str(r.peak_time)) for r in got} == {
        ("a", "2019-05-01", 2, "2019-05-01 23:55:00"), ("a", "2019-05-02", 1, "2019-05-02 00:00:00"),
        ("b", "2019-05-01", 1, "2019-05-01 00:00:00")}


def test_five_minutes_are_near_and_a_microsecond_more_is_not(spark):
    starts = ["2019-03-01 23:57:00", "2019-03-02 00:02:00", "2019-03-02 00:07:00.000001", "2019-03-03 12:00:00", "2019-03-03 12:00:00"]
    rows = spark.createDataFrame([(1, micros(t)) for t in starts] + [(2, micros(starts[0]))], "zone int, instant long")
    got = {(r.zone, r.instant): (r.trips, r.near) for r in fleet.near_in_time(rows, ["zone"], fleet.POOLING_WAIT).collect()}
    assert got == {(1, micros(starts[0])): (1, True), (1, micros(starts[1])): (1, True), (1, micros(starts[2])): (1, False),
                   (1, micros(starts[3])): (2, True), (2, micros(starts[0])): (1, False)}


def test_rows_are_equal_only_if_their_nulls_stand_alike(spark):
    rows = spark.createDataFrame([(1, None, 2.0), (None, 1, 2.0), (1, None, 2.0), (None, None, None), (1, 1, 2.0)],
                                 "a int, b int, c double")
    assert distinct_trips(rows, c=rows.c).count() == 4


def hand_on_vehicles(trips, wait):
    """Pickups and reuses per feed, zone and day, one instant after another."""
    events = defaultdict(list)
    for feed, pickup_zone, dropoff_zone, start, end in trips:
        events[feed, pickup_zone].append((start, 1))
        events[feed, dropoff_zone].append((end, 0))
    pickups, reused = Counter(), Counter()
    for (feed, zone), moments in events.items():
        free = deque()
        for instant, is_pickup in sorted(moments):
            if not is_pickup:
                free.append(instant)
                continue
            while free and free[0] < instant - wait:
                free.popleft()
            pickups[feed, zone, instant // fleet.DAY] += 1
            if free:
                free.popleft()
                reused[feed, zone, instant // fleet.DAY] += 1
    return {key: (n, reused[key]) for key, n in pickups.items()}


@pytest.mark.parametrize("gap", [20, 300, 4000])
def test_vehicles_are_handed_on_across_days(spark, gap):
    rng = random.Random(gap)
    trips, start = [], micros("2018-12-31 20:00:00")
    for _ in range(3000):
        start += rng.choice([0, 1, 60, 2 * gap]) * fleet.SECOND
        trips.append(("a", rng.choice([1, 1, 2]), rng.choice([1, 2, 2]), start, start + rng.choice([60, 900, 901, 30000]) * fleet.SECOND))
    rows = spark.createDataFrame(trips, "feed string, pickup_zone long, dropoff_zone long, start long, end long")
    got = {(r.feed, r.zone, r.day): (r.pickups, r.reused) for r in fleet.reused_vehicles(rows).collect()}
    assert got == hand_on_vehicles(trips, fleet.REUSE_WAIT)


def test_fifteen_minutes_are_enough_and_a_microsecond_more_is_not(spark):
    freed = micros("2019-03-01 23:50:00")
    for late, reused in ((0, 1), (1, 0)):
        trips = [("a", 7, 1, freed - fleet.SECOND, freed), ("a", 1, 8, freed + fleet.REUSE_WAIT + late, freed + fleet.HOUR)]
        rows = spark.createDataFrame(trips, "feed string, pickup_zone long, dropoff_zone long, start long, end long")
        assert [r.reused for r in fleet.reused_vehicles(rows).where("zone = 1").collect()] == [reused]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vehicle_reuse_equals_a_sweep_over_all_trips(spark, folder):
    root, trips = data_dir(folder), []
    for spec in (fleet.YELLOW, fleet.GREEN, fleet.FHVHV):
        rows = pd.read_parquet(f"{root}/{spec.raw_table}.parquet").drop_duplicates()
        rows = rows.dropna(subset=[spec.pickup, spec.dropoff, "PULocationID", "DOLocationID"])
        start, end = (rows[c].astype("datetime64[us]").astype("int64") for c in (spec.pickup, spec.dropoff))
        timely = (end > start) & (end - start <= fleet.DAY)
        trips += [(spec.name, *trip) for trip in zip(*(c[timely].tolist() for c in (rows.PULocationID, rows.DOLocationID, start, end)))]
    total, reused = Counter(), Counter()
    for (feed, _, day), (pickups, again) in hand_on_vehicles(trips, fleet.REUSE_WAIT).items():
        date = dt.date(1970, 1, 1) + dt.timedelta(days=day)
        if date.year == 2019:
            total[feed, date.month] += pickups
            reused[feed, date.month] += again
    got = fleet.vehicle_reuse_monthly_2019(spark, root).collect()
    assert {(r.feed, r.month): (r.total_trips, r.reused_trips, r.new_vehicles) for r in got} == {
        key: (n, reused[key], n - reused[key]) for key, n in total.items()}
