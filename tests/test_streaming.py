"""Streams end equal to the batch jobs, across many micro-batches and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterline.feeds import FHV, FHVHV, GREEN, YELLOW
from meterline.operators.cleaning import clean_trips
from meterline.plans import quality as Q
from meterline.streaming import arrivals as A
from meterline.streaming import reports as SR


def split_by_file(root: str, table: str, folder: str, files: list[str] | None = None) -> list[str]:
    """Write a table's rows as one Parquet file per source file; returns the source files written."""
    t = pq.read_table(f"{root}/{table}.parquet")
    df = t.to_pandas()
    written = []
    for i, (src, part) in enumerate(sorted(df.groupby("source_file"), key=lambda kv: kv[0])):
        if files is not None and src not in files:
            continue
        pq.write_table(t.take(part.index.values), os.path.join(folder, f"part-{i:03d}.parquet"))
        written.append(src)
    return written


def same_rows(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def land_pickups(folder, files):
    """Write for-hire files with the given pickups, in landing order; the trips are made up for the test."""
    schema = pq.read_schema(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "fhv_trips.parquet"))
    os.makedirs(folder)
    for i, (name, source, pickups) in enumerate(files):
        pdf = pd.DataFrame({"dispatching_base_num": "B00001", "pickup_datetime": pickups,
                            "dropOff_datetime": pickups, "PUlocationID": 1.0, "DOlocationID": 1.0,
                            "SR_Flag": pd.array([None] * len(pickups), dtype="Int32"),
                            "Affiliated_base_number": None, "source_file": source})
        path = os.path.join(folder, name)
        pq.write_table(pa.Table.from_pandas(pdf, schema=schema, preserve_index=False), path, coerce_timestamps="us")
        stamp = dt.datetime.now().timestamp() - 1000 + 100 * i  # the file source takes files oldest first
        os.utime(path, (stamp, stamp))


def test_hourly_stream_equals_batch(spark, sf001):
    from meterline.plans.trip_reports import hourly_trips_by_feed
    same_rows(SR.stream_hourly_trips_by_feed(spark, sf001), hourly_trips_by_feed(spark, sf001))


@pytest.fixture(scope="module")
def folder_tables(spark, sf001):
    """The tables of ``sf001``, each as a folder of several files."""
    root = tempfile.mkdtemp(prefix="meterline-folders-")
    for name in ("yellow_trips", "green_trips", "fhv_trips", "fhvhv_trips", "listing_pages", "stored_objects", "object_events"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("feed", [YELLOW, GREEN, FHV, FHVHV], ids=lambda feed: feed.name)
def test_arrivals_from_a_table_of_several_files(spark, folder_tables, feed):
    got = A.stream_feed_table(spark, folder_tables, feed.name)
    same_rows(got, clean_trips(spark.read.parquet(f"{folder_tables}/{feed.raw_table}.parquet"), feed))


def test_daily_report_from_a_table_of_several_files(spark, folder_tables):
    from meterline.plans.trip_reports import daily_trips_fare_2019
    same_rows(SR.stream_daily_trips_fare_2019(spark, folder_tables), daily_trips_fare_2019(spark, folder_tables))


def test_hourly_report_from_tables_of_several_files(spark, folder_tables):
    from meterline.plans.trip_reports import hourly_trips_by_feed
    same_rows(SR.stream_hourly_trips_by_feed(spark, folder_tables), hourly_trips_by_feed(spark, folder_tables))


def test_quality_profile_from_a_table_of_several_files(spark, folder_tables):
    same_rows(SR.stream_file_quality_profile_yellow(spark, folder_tables), Q.file_quality_profile_yellow(spark, folder_tables))


def test_continuous_trigger_catches_up_and_stops(spark, sf001, tmp_dir):
    land = os.path.join(tmp_dir, "landing")
    os.makedirs(land)
    split_by_file(sf001, "fhvhv_trips", land)
    from meterline.feeds import FHVHV
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    query = A.publish_arrivals(spark, land, "part-*.parquet", FHVHV, out, ckpt, max_files=4,
                               available_now=False, interval="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    same_rows(A.published_table(spark, out, FHVHV),
              clean_trips(spark.read.parquet(f"{sf001}/fhvhv_trips.parquet"), FHVHV))
