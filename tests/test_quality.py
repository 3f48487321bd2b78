"""Data-quality jobs against reference SQL and brute-force checks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from meterline.feeds import YELLOW
from meterline.plans import quality as Q
from meterline.plans.common import raw_trips
from tests.oracle_util import assert_same_rows, duck, rows_of_spark, rows_of_sql

SQL_CASES = ["file_quality_profile_yellow", "file_quality_profile_fhvhv", "misdated_trips_by_file",
             "quarantine_invalid_yellow", "distinct_yellow_trips", "imputation_values_by_file",
             "load_period_files", "null_rates_by_column"]


@pytest.mark.parametrize("name", SQL_CASES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quality_matches_reference_sql(spark, name, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    actual = rows_of_spark(getattr(Q, name)(spark, root))
    expected = rows_of_sql(duck(root), getattr(Q, f"{name.upper()}_SQL"))
    assert_same_rows(actual, expected)


def test_null_rates_brute_force(spark, sf001):
    import pyarrow.parquet as pq
    got = {(r.table_name, r.source_file, r.column_name): (r.rows, r.nulls)
           for r in Q.null_rates_by_column(spark, sf001).collect()}
    for table in ("yellow_trips", "fhv_trips"):
        pdf = pq.read_table(f"{sf001}/{table}.parquet").to_pandas()
        for src, part in pdf.groupby("source_file"):
            for c in pdf.columns:
                if c == "source_file":
                    continue
                nulls = int(part[c].isna().sum()) if part[c].dtype == object else int(
                    part[c].isna().sum() - (part[c] != part[c]).sum() + (part[c] != part[c]).sum())
                assert got[(table, src, c)][0] == len(part)
                assert got[(table, src, c)][1] == nulls


def test_missing_required_columns(spark, sf001, tmp_dir):
    assert Q.missing_required_columns(spark, sf001).count() == 0
    df = spark.read.parquet(f"{sf001}/yellow_trips.parquet").drop("airport_fee")
    for t in ("yellow_trips", "green_trips", "fhv_trips", "fhvhv_trips"):
        src = spark.read.parquet(f"{sf001}/{t}.parquet") if t != "yellow_trips" else df
        src.write.parquet(f"{tmp_dir}/{t}.parquet")
    rows = [tuple(r) for r in Q.missing_required_columns(spark, tmp_dir).collect()]
    assert rows == [("yellow_trips", "airport_fee")]


def test_quarantine_plus_valid_is_input(spark, sf001, tmp_dir):
    raw = spark.read.parquet(f"{sf001}/yellow_trips.parquet")
    quarantined = Q.split_quarantine(spark, raw, f"{tmp_dir}/q")
    valid = spark.read.parquet(f"{tmp_dir}/q").where("reason is null")
    assert quarantined.count() + valid.count() == raw.count()


def test_corrected_file_leaves_the_quarantine(spark, sf001, tmp_dir):
    raw = raw_trips(spark, sf001, YELLOW)
    one, *others = sorted(r.source_file for r in Q.split_quarantine(spark, raw, tmp_dir).select("source_file").distinct().collect())
    sound = raw.where((raw.source_file == one) & Q.quarantine_reason(YELLOW).isNull())
    assert Q.split_quarantine(spark, sound, tmp_dir).where(F.col("source_file") == one).count() == 0
    kept = spark.read.parquet(tmp_dir)
    assert kept.where(F.col("source_file") == one).count() == sound.count()
    assert {r.source_file for r in kept.where("reason is not null").select("source_file").distinct().collect()} == set(others)
