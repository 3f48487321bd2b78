"""Approximate aggregates and models against brute-force computations in pandas/numpy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from meterline.plans import estimates as E


def _yellow_2019(root):
    y = pd.read_parquet(f"{root}/yellow_trips.parquet")
    p = y.tpep_pickup_datetime
    return y[(p >= "2019-01-01") & (p < "2020-01-01")]


def _rank_ok(vals, q, v, n):
    vals = sorted(vals)
    ranks = [i + 1 for i, x in enumerate(vals) if x == v]
    return ranks and any(abs(k - q * n) <= 0.01 * n + 1e-9 for k in ranks)


def test_fare_quantiles(spark, sf001):
    y = _yellow_2019(sf001)
    y = y[y.fare_amount.notna()]
    for r in E.fare_quantiles_monthly_yellow_2019(spark, sf001).collect():
        vals = list(y[y.tpep_pickup_datetime.dt.month == r.month].fare_amount)
        assert r.fares == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, q, v, len(vals))


def test_wait_quantiles(spark, sf001):
    h = pd.read_parquet(f"{sf001}/fhvhv_trips.parquet")
    p = h.pickup_datetime
    h = h[(p >= "2019-01-01") & (p < "2020-01-01") & h.request_datetime.notna()]
    h = h.assign(wait=(h.pickup_datetime - h.request_datetime).dt.total_seconds())
    for r in E.wait_time_quantiles_by_license_2019(spark, sf001).collect():
        vals = list(h[h.hvfhs_license_num == r.hvfhs_license_num].wait)
        assert r.requests == len(vals)
        assert _rank_ok(vals, 0.5, r.p50_wait, len(vals)) and _rank_ok(vals, 0.9, r.p90_wait, len(vals))


def test_distinct_pairs_within_five_percent(spark, sf001):
    y = _yellow_2019(sf001)
    y = y[y.PULocationID.notna() & y.DOLocationID.notna()]
    exact = y.groupby(y.tpep_pickup_datetime.dt.month).apply(
        lambda g: len(set(zip(g.PULocationID, g.DOLocationID))))
    for r in E.distinct_zone_pairs_monthly_approx(spark, sf001).where("feed = 'yellow'").collect():
        assert abs(r.distinct_pairs - exact[r.month]) <= 0.05 * exact[r.month]


def test_heavy_zones_exact_band(spark, sf001):
    h = pd.read_parquet(f"{sf001}/fhvhv_trips.parquet")
    p = h.pickup_datetime
    h = h[(p >= "2019-01-01") & (p < "2020-01-01") & h.PULocationID.notna()]
    counts = h.PULocationID.value_counts()
    n = len(h)
    got = {r.PULocationID: r.estimated_trips for r in E.heavy_pickup_zones_fhvhv_2019(spark, sf001).collect()}
    assert {z for z, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[z] >= 0.009 * n and abs(c - counts[z]) <= 0.001 * n for z, c in got.items())


def test_duration_medians(spark, sf001):
    h = pd.read_parquet(f"{sf001}/fhvhv_trips.parquet", columns=["pickup_datetime", "dropoff_datetime", "PULocationID"])
    h = h[(h.pickup_datetime >= "2019-01-01") & (h.pickup_datetime < "2020-01-01") & h.dropoff_datetime.notna()]
    secs = [h[c].values.astype("datetime64[s]").astype("int64") for c in ("dropoff_datetime", "pickup_datetime")]
    zones = h.assign(minutes=(secs[0] - secs[1]) / 60).groupby("PULocationID", dropna=False).minutes
    rows = E.duration_median_by_zone_fhvhv_2019(spark, sf001).collect()
    assert len(rows) == len(zones)
    for r in rows:
        if r.PULocationID is not None:
            minutes = sorted(zones.get_group(r.PULocationID))
            middle = minutes[max(0, int(0.49 * len(minutes)) - 1):int(0.51 * len(minutes)) + 2]
            assert r.trips == len(minutes) and r.median_minutes in middle


def test_active_bases(spark, sf001):
    f = pd.read_parquet(f"{sf001}/fhv_trips.parquet", columns=["pickup_datetime", "dispatching_base_num"])
    f = f[(f.pickup_datetime >= "2019-01-01") & (f.pickup_datetime < "2020-01-01")]
    exact = f.groupby(f.pickup_datetime.dt.month).dispatching_base_num.apply(
        lambda b: b.str.strip().str.upper().replace("", None).nunique())
    for r in E.distinct_active_bases_monthly_fhv(spark, sf001).collect():
        assert abs(r.active_bases - exact[r.month]) <= max(1, 0.05 * exact[r.month])


def test_hourly_speed_quantiles(spark, sf001):
    y = _yellow_2019(sf001)
    secs = y.tpep_dropoff_datetime.values.astype("datetime64[s]").astype("int64") - \
        y.tpep_pickup_datetime.values.astype("datetime64[s]").astype("int64")
    y = y.assign(minutes=secs / 60)
    y = y[y.tpep_dropoff_datetime.notna() & (y.minutes > 0) & (y.minutes <= 180)
          & (y.trip_distance > 0) & (y.trip_distance <= 100)]
    y = y.assign(mph=y.trip_distance / (y.minutes / 60))
    for r in E.hourly_speed_quantiles_yellow_2019(spark, sf001).collect():
        vals = list(y[y.tpep_pickup_datetime.dt.hour == r.hour].mph)
        assert r.trips == len(vals)
        assert _rank_ok(vals, 0.5, r.p50_mph, len(vals)) and _rank_ok(vals, 0.9, r.p90_mph, len(vals))
