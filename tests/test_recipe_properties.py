"""Property tests: the yellow recipe against a plain-Python statement of it.

Rows are generated (NULLs, NaN, zeros, negatives, sub-second stamps) across
three files; the Spark result must match row for row whatever the
partitioning, and keep the row count.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterline.feeds import YELLOW
from meterline.operators.cleaning import clean_trips

SCHEMA = (
    "trip_id long, VendorID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, RatecodeID long, store_and_fwd_flag string, "
    "PULocationID long, DOLocationID long, payment_type long, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double, airport_fee double, source_file string"
)
BASE = dt.datetime(2019, 3, 1, 12, 0, 0)
FILES = ["yellow_tripdata/yellow_tripdata_2019-01.parquet", "yellow_tripdata/yellow_tripdata_2019-02.parquet",
         "yellow_tripdata/yellow_tripdata_2019-03.parquet"]

maybe_float = st.one_of(st.none(), st.just(float("nan")), st.just(0.0),
                        st.floats(min_value=-50, max_value=50, allow_nan=False).map(lambda x: round(x, 2)))
stamp = st.one_of(st.none(), st.integers(min_value=-7200, max_value=7200).map(
    lambda s: BASE + dt.timedelta(seconds=s / 2)))
row = st.tuples(stamp, stamp, maybe_float, maybe_float, st.sampled_from(FILES), maybe_float)


def whole_seconds(t: dt.datetime) -> int:
    return math.floor((t - dt.datetime(1970, 1, 1)).total_seconds())


def missing(x) -> bool:
    return x is None or (isinstance(x, float) and math.isnan(x))


def expected(rows):
    """The recipe, stated plainly: duration, speed, per-file means, fills, float casts."""
    prepared = []
    for i, (p, d, dist, pc, src, fee) in enumerate(rows):
        dur = None if p is None or d is None else (whole_seconds(d) - whole_seconds(p)) / 60
        if dur == 0:
            dur = None
        speed = None if dur is None or dist is None else dist / dur
        if speed is not None and not math.isnan(speed) and speed == 0:
            speed = None
        prepared.append((i, src, dur, speed, pc, fee))
    means = {}
    for f in FILES:
        speeds = [s for (_, src, _, s, _, _) in prepared if src == f and not missing(s)]
        counts = [c for (_, src, _, _, c, _) in prepared if src == f and not missing(c)]
        means[f] = (sum(speeds) / len(speeds) if speeds else None,
                    math.trunc(sum(counts) / len(counts)) if counts else None)
    out = {}
    for i, src, dur, speed, pc, fee in prepared:
        sfill, pfill = means[src]
        speed = sfill if missing(speed) else speed
        pc = pfill if missing(pc) else pc
        fee = 0.0 if missing(fee) else fee
        out[i] = tuple(None if v is None else float(np.float32(v)) for v in (dur, speed, pc, fee))
    return out


def same(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=30), parts=st.integers(min_value=1, max_value=4))
def test_recipe_matches_plain_statement(spark, rows, parts):
    data = [(i, 1, p, d, pc, dist, 1, "N", 1, 1, 1, 10.0, 0.0, 0.5, 0.0, 0.0, 0.3, 11.0, fee, None, src)
            for i, (p, d, dist, pc, src, fee) in enumerate(rows)]
    df = spark.createDataFrame(data, SCHEMA).repartition(parts)
    got = {r.trip_id: (r.trip_duration, r.average_speed, r.passenger_count, r.congestion_surcharge)
           for r in clean_trips(df, YELLOW).collect()}
    want = expected(rows)
    assert len(got) == len(rows)
    for i, values in want.items():
        assert all(same(a, b) for a, b in zip(got[i], values)), (i, got[i], values)
