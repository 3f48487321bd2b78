"""The whole way from a listing page to loaded tables, run again, and continued when more is published."""

from __future__ import annotations

import glob
import os
import shutil
import uuid

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from meterline.feeds import YELLOW
from meterline.plans import ingest
from meterline.plans.ingest import ingest_year, released_month
from meterline.plans.etl import Layout
from tests.test_files import land, write_plan

JANUARY, FEBRUARY = (f"yellow_tripdata/yellow_tripdata_2019-0{m}.parquet" for m in (1, 2))


def page(spark, *names):
    """A made-up listing page with one month that links to the given files."""
    links = "".join(f'<li><a href="https://site.example/d/{name}">file</a></li>' for name in names)
    return spark.createDataFrame([(1, f'<div id="faq2019"><p>Month</p><ul>{links}</ul></div>')], "page_id long, html string")


def files_and_times(folder):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{folder}/**/*.*", recursive=True)}


def test_files_are_fetched_without_sorting_their_rows(spark, tmp_dir, monkeypatch):
    site, home, session = os.path.join(tmp_dir, "site"), os.path.join(tmp_dir, "home"), spark.newSession()
    land(spark, site)
    plans, fetch = [], ingest.fetch_files

    def noted(*args):
        plans.append(write_plan(session))
        fetch(*args)

    monkeypatch.setattr(ingest, "fetch_files", noted)
    pages = page(session, "yellow_tripdata_2019-01.parquet", "yellow_tripdata_2019-02.parquet")
    stored = session.createDataFrame([], "bucket string, object_key string")
    loaded = ingest_year(session, pages, stored, site, home, f"ingest_{uuid.uuid4().hex[:8]}").collect()
    assert sum(r.loaded_rows for r in loaded) == 7
    assert len(plans) == 1 and "Sort " not in plans[0]


def test_months_of_stored_files(spark):
    keys = {JANUARY: 1, f"{JANUARY}.tmp": 1, "green_tripdata/yellow_tripdata_2019-01.parquet": None, f"old/{JANUARY}": None,
            "fhvhv_tripdata/fhvhv_tripdata_2019-01.parquet": None, "fhvhv_tripdata/fhvhv_tripdata_2019-12.parquet": 12,
            "fhv_tripdata/fhv_tripdata_2019-13.parquet": None, "fhv_tripdata/fhv_tripdata_2018-03.parquet": None}
    rows = spark.createDataFrame([(k,) for k in keys], "key string").select("key", released_month(F.col("key"), 2019).alias("month"))
    assert {r.key: r.month for r in rows.collect()} == keys
