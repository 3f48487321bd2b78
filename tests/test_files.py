"""File sources and sinks: drifting types, period reads, appends, replays and stray files."""

from __future__ import annotations

import glob
import os
import shutil
import threading
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterline.feeds import RAW_SCHEMAS, YELLOW
from meterline.operators.cleaning import MissingColumnsError
from meterline.plans import etl
from meterline.plans.etl import Layout, clean_files, run_etl
from meterline.sinks.files import csv_key, write_source_files, write_table
from meterline.sources.tables import read_trip_files, source_key
from tests.test_etl import hand_rows


def land(spark, root, passenger_type=None):
    """Write the seven hand-made rows as two monthly yellow files under ``root``."""
    pdf = hand_rows(spark).drop("trip_id").toPandas()
    paths = []
    for month, part in pdf.groupby(pdf.source_file.str[-10:-8]):
        table = pa.Table.from_pandas(part.drop(columns=["source_file"]), preserve_index=False)
        if passenger_type is not None and month == "01":
            table = table.set_column(table.schema.get_field_index("passenger_count"), "passenger_count",
                                     table.column("passenger_count").cast(passenger_type))
        path = os.path.join(root, "yellow_tripdata", f"yellow_tripdata_2019-{month}.parquet")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pq.write_table(table, path, coerce_timestamps="us")
        paths.append(path)
    return sorted(paths)


def write_plan(session):
    """How the session would write rows to a table that has a partition for each source file."""
    name = f"written_{uuid.uuid4().hex[:8]}"
    session.sql(f"CREATE TABLE {name} (trip long, source_file string) USING parquet PARTITIONED BY (source_file)")
    return session.sql(f"EXPLAIN INSERT INTO {name} SELECT id, string(id % 3) FROM range(9)").first()[0]


def test_drifting_types_read_together(spark, tmp_dir):
    paths = land(spark, tmp_dir, passenger_type=pa.int64())
    df = read_trip_files(spark, paths)
    assert df.count() == 7
    assert dict(df.dtypes)["passenger_count"] == "double"
    assert {r.source_file for r in df.select("source_file").distinct().collect()} == {
        "yellow_tripdata/yellow_tripdata_2019-01.parquet", "yellow_tripdata/yellow_tripdata_2019-02.parquet"}
    cleaned = {r.passenger_count for r in clean_files(spark, paths, YELLOW).collect()}
    assert cleaned == {0.0, 1.0, 2.0, 4.0, 5.0}


def test_missing_column_names_the_files(spark, tmp_dir):
    paths = land(spark, tmp_dir)
    t = pq.read_table(paths[0]).drop(["airport_fee"])
    pq.write_table(t, paths[0])
    with pytest.raises(MissingColumnsError, match="airport_fee") as err:
        clean_files(spark, paths, YELLOW)
    assert "2019-01" in str(err.value)


def test_append_and_replace(spark, tmp_dir):
    jan = hand_rows(spark).where(F.col("source_file").endswith("01.parquet"))
    path = os.path.join(tmp_dir, "table")
    write_table(jan, path, replace_source=False)
    write_table(jan, path, replace_source=False)
    assert spark.read.parquet(path).count() == 10
    write_table(jan, path, replace_source=True)
    assert spark.read.parquet(path).count() == 5


def test_stray_file_goes_to_unknown(spark, tmp_dir):
    paths = land(spark, tmp_dir)
    stray = os.path.join(tmp_dir, "green_tripdata", "zones.parquet")
    os.makedirs(os.path.dirname(stray))
    pq.write_table(pq.read_table(paths[1]), stray)
    out = os.path.join(tmp_dir, "out")
    report = {(r.target, r.kind, r.source_file): r.rows for r in run_etl(spark, [*paths, stray], out).collect()}
    assert report[("unknown", "csv", "green_tripdata/zones.parquet")] == 2
    assert report[("YellowTaxi", "table", "yellow_tripdata/yellow_tripdata_2019-01.parquet")] == 5
    assert not os.path.exists(Layout(out).table(YELLOW).replace("YellowTaxi", "GreenTaxi"))
    assert len(glob.glob(os.path.join(out, "csv", "unknown", "folder=green_tripdata", "file=zones", "*.csv"))) == 1


def test_catalog_table_append_and_replace(spark):
    from meterline.sinks.files import write_catalog_table
    name = "yellow_taxi_catalog_case"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    rows = hand_rows(spark)
    write_catalog_table(rows, name)
    jan = rows.where(F.col("source_file").endswith("01.parquet"))
    write_catalog_table(jan, name, replace_source=False)
    assert spark.table(name).count() == 12
    write_catalog_table(jan, name)
    assert spark.table(name).count() == 7
    spark.sql(f"DROP TABLE {name}")


def test_failed_export_raises(spark, tmp_dir):
    paths = land(spark, os.path.join(tmp_dir, "land"))
    out = os.path.join(tmp_dir, "pub")
    # A plain file where the CSV folder should go makes the export fail after the table write.
    os.makedirs(os.path.join(out, "csv"))
    open(os.path.join(out, "csv", "YelloTaxi"), "w").close()
    with pytest.raises(Exception):
        run_etl(spark, paths, out)
    assert spark.read.parquet(os.path.join(out, "tables", "YellowTaxi")).count() == 7


def test_year_range_and_storage_root(spark):
    from meterline.functions.columns import in_year, storage_key
    rows = hand_rows(spark)
    assert rows.where(in_year("tpep_pickup_datetime", 2019)).count() == 6
    key = rows.select(storage_key(F.lit("yellow_tripdata"), F.lit("f.parquet"), "gs://raw/").alias("k")).first().k
    assert key == "gs://raw/yellow_tripdata/f.parquet"


def test_files_are_grouped_by_their_schemas(spark, tmp_dir):
    from meterline.sources.tables import schema_groups
    paths = land(spark, tmp_dir, passenger_type=pa.int64())
    assert list(schema_groups(spark, paths).values()) == [[paths[0]], [paths[1]]]


def test_two_strays_with_one_name_are_both_exported(spark, tmp_dir):
    paths = land(spark, tmp_dir)
    strays = [os.path.join(tmp_dir, folder, "zones.parquet") for folder in ("a", "b")]
    for path, rows in zip(strays, (3, 5)):
        os.makedirs(os.path.dirname(path))
        pq.write_table(pa.table({f"column_{rows}": list(range(rows))}), path)
    report = {r.source_file: r.rows for r in run_etl(spark, [*paths, *strays], os.path.join(tmp_dir, "out")).collect()
              if r.target == "unknown"}
    assert report == {"a/zones.parquet": 3, "b/zones.parquet": 5}


def test_source_file_keeps_spaces_and_plus_signs(spark, tmp_dir):
    paths = land(spark, tmp_dir)
    odd = os.path.join(tmp_dir, "yellow_tripdata", "yellow_tripdata_2019-01 +copy.parquet")
    shutil.copyfile(paths[0], odd)
    keys = {r.source_file for r in read_trip_files(spark, [odd, paths[1]]).select("source_file").distinct().collect()}
    assert keys == {"yellow_tripdata/yellow_tripdata_2019-01 +copy.parquet",
                    "yellow_tripdata/yellow_tripdata_2019-02.parquet"}


def test_one_file_each_after_a_join_by_source_file(spark, tmp_dir):
    """Spark splits the rows of a join whose other side turns out small; each file still comes out whole."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.range(0, 300_000, 1, 4).selectExpr("concat('x/', id % 3, '.parquet') source_file", "id").write.parquet(f"{tmp_dir}/rows")
    rows = session.read.parquet(f"{tmp_dir}/rows")
    kinds = rows.groupBy("source_file").agg((F.count("id") > 0).alias("filled"))
    joined = rows.join(kinds.where("filled"), "source_file", "left_semi")
    paths = write_source_files(joined, f"{tmp_dir}/landing")
    assert [spark.read.parquet(path).count() for path in paths] == [100_000] * 3


def test_source_key_is_the_end_of_the_path(spark):
    paths = ["file:/a/b%20c/x+y%2B.parquet", "s3://store/landing/f/2019 (1).parquet", "f/x.parquet"]
    got = spark.createDataFrame([(p,) for p in paths], "p string").select(source_key("p")).collect()
    assert [r[0] for r in got] == ["b c/x+y+.parquet", "f/2019 (1).parquet", "f/x.parquet"]


def test_feeds_are_published_side_by_side(spark, tmp_dir, monkeypatch):
    yellow = hand_rows(spark)
    write_source_files(yellow, f"{tmp_dir}/landing")
    paths = sorted(glob.glob(f"{tmp_dir}/landing/*/*.parquet"))
    fhv = os.path.join(tmp_dir, "landing", "fhv_tripdata", "fhv_tripdata_2019-01.parquet")
    trips = spark.createDataFrame([("B1", "fhv_tripdata/fhv_tripdata_2019-01.parquet")], "dispatching_base_num string, source_file string")
    empty = spark.createDataFrame([], RAW_SCHEMAS["fhv"]).drop("dispatching_base_num", "source_file")
    write_source_files(trips.join(empty, F.lit(False), "left"), f"{tmp_dir}/landing")
    both, publish = threading.Barrier(2, timeout=60), etl.publish_feed

    def wait_for_the_other(*args, **kwargs):
        both.wait()
        return publish(*args, **kwargs)

    monkeypatch.setattr(etl, "publish_feed", wait_for_the_other)
    report = run_etl(spark, [*paths, fhv], os.path.join(tmp_dir, "out")).collect()
    assert {r.target: r.rows for r in report if r.kind == "table" and r.source_file.startswith("fhv")} == {"HiredTaxi": 1}
    assert sum(r.rows for r in report if r.target == "YellowTaxi" and r.kind == "table") == yellow.count()


def test_export_names_of_source_files(spark):
    names = {"a/b_1.parquet": ("a", "b_1"), "b.c.parquet": (".", "b.c"), "x/y/z": ("x/y", "z"), "é/ü.p": ("é", "ü"),
             "/k.": (".", "k"), "": (".", ""), "a/": ("a", ""), "v.1/k": ("v.1", "k"), None: (".", None)}
    rows = spark.createDataFrame([(n,) for n in names], "n string").withColumns(csv_key(F.col("n"))).collect()
    assert {r.n: (r.folder, r.file) for r in rows} == names


def test_files_are_loaded_without_sorting_their_rows(spark, tmp_dir):
    session = spark.newSession()
    assert "Sort " in write_plan(session)
    run_etl(session, land(spark, tmp_dir), os.path.join(tmp_dir, "out"))
    assert "Sort " not in write_plan(session)


@pytest.mark.parametrize("open_files", [1, 3, 32])
def test_more_files_than_a_task_keeps_open(spark, tmp_dir, open_files):
    """Each file comes out whole and once, with its repeated rows and missing values, next to an empty file."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", open_files)
    session.conf.set("spark.sql.shuffle.partitions", 1)
    first, second = land(spark, tmp_dir)
    rows = pq.read_table(first)
    paths = [first, second]
    for month in range(3, 9):
        paths.append(first.replace("-01.", f"-{month:02d}."))
        pq.write_table(pa.concat_tables([rows] * (month % 3)) if month % 3 else rows.slice(0, 0), paths[-1], coerce_timestamps="us")
    out = os.path.join(tmp_dir, "out")
    report = run_etl(session, paths, out).collect()
    counts = {p: pq.read_metadata(p).num_rows for p in paths}
    filled = {"/".join(p.split("/")[-2:]): n for p, n in counts.items() if n}
    assert {r.source_file: r.rows for r in report if r.kind == "table"} == filled
    assert {r.source_file: r.rows for r in report if r.kind == "csv"} == filled
    assert len(glob.glob(f"{out}/csv/**/*.csv", recursive=True)) == len(filled)
    cleaned = clean_files(spark, paths, YELLOW)
    published = spark.read.schema(cleaned.schema).parquet(Layout(out).table(YELLOW)).select(*cleaned.columns)
    assert published.exceptAll(cleaned).isEmpty() and cleaned.exceptAll(published).isEmpty()
