"""The cleaning jobs: route files to feeds, clean, publish the table and the CSV.

One plan per feed covers all of that feed's files. The table is written
first, partitioned by ``source_file`` with dynamic overwrite, so reloading a
file replaces only its rows; the CSV export is then read from the rows just
published, so the two outputs agree and a rerun after a failure between them
converges to one copy of each file.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from meterline.feeds import FEEDS, UNKNOWN_FOLDER, FeedSpec, route_file_name
from meterline.operators.cleaning import (MissingColumnsError, checked_broadcast, clean_trips, file_means,
                                         finish_trips, missing_columns, prepare_trips)
from meterline.session import scratch_path, side_by_side, use_utc, write_without_sorting
from meterline.sinks.files import count_csv_rows, csv_key, read_published, write_csv_per_file, write_table
from meterline.sources.tables import literal_path, read_drifting_table, read_table, read_trip_files, schema_groups


@dataclass(frozen=True)
class Layout:
    """Where a run publishes: ``<root>/tables/<table>`` and ``<root>/csv/<folder>``."""

    root: str

    def table(self, spec: FeedSpec) -> str:
        return f"{self.root}/tables/{spec.table}"

    def csv(self, folder: str) -> str:
        return f"{self.root}/csv/{folder}"


def _timestamps_as_micros(spark: SparkSession) -> None:
    # Parquet INT96 is deprecated and carries no statistics; write int64 micros.
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def publish_feed(spark: SparkSession, raw: DataFrame, spec: FeedSpec, layout: Layout,
                 files: list[str] | DataFrame | None = None, export: bool = True,
                 batch: int | None = None) -> StructType:
    """Clean ``raw`` by the feed's recipe, replace its files' rows in the table, export CSV.

    ``files`` names the source files being published, as a list or as a
    one-column DataFrame (None: all of the table). ``batch`` numbers a delivery
    that brings only part of its files' rows (see ``write_table``). Returns the
    cleaned schema.
    """
    _timestamps_as_micros(spark)
    prepared = prepare_trips(raw, spec)
    means = checked_broadcast(file_means(prepared, spec)) if spec.impute else None
    cleaned = finish_trips(prepared, spec, means)
    write_table(cleaned, layout.table(spec), spec.source, batch=batch)
    if export:
        export_feed_csv(spark, spec, layout, cleaned.schema, files)
    return cleaned.schema


def export_feed_csv(spark: SparkSession, spec: FeedSpec, layout: Layout, schema: StructType,
                    files: list[str] | DataFrame | None = None) -> None:
    """Export the published rows of ``files`` (all if None) as one CSV per file."""
    table = read_published(spark, layout.table(spec), schema)
    if isinstance(files, list):
        files = _file_list(spark, files)
    if files is not None:
        table = table.join(files.select(spec.source), spec.source, "left_semi")
    write_csv_per_file(table, layout.csv(spec.csv_folder), spec.source)


def _file_list(spark: SparkSession, files: list[str]) -> DataFrame:
    """File names to join with; broadcast, so that the trips are not shuffled for it."""
    return F.broadcast(spark.createDataFrame([(f,) for f in files], "source_file string"))


def etl_table(spark: SparkSession, root: str, spec: FeedSpec, out: str | None = None) -> DataFrame:
    """Clean a feed's raw table, publish it and its CSV, and return the published table."""
    raw = read_drifting_table(spark, root, spec.raw_table)
    layout = Layout(out or scratch_path(spark, f"etl-{spec.name}"))
    schema = publish_feed(spark, raw, spec, layout)
    return read_published(spark, layout.table(spec), schema)


def etl_yellow_files(spark: SparkSession, root: str) -> DataFrame:
    """Clean every monthly yellow file, publish it to the yellow table and CSV."""
    return etl_table(spark, root, FEEDS[0])


def etl_green_files(spark: SparkSession, root: str) -> DataFrame:
    """Clean every monthly green file, publish it to the green table and CSV."""
    return etl_table(spark, root, FEEDS[1])


def etl_fhv_files(spark: SparkSession, root: str) -> DataFrame:
    """Clean every monthly for-hire file, publish it to the for-hire table and CSV."""
    return etl_table(spark, root, FEEDS[2])


def etl_fhvhv_files(spark: SparkSession, root: str) -> DataFrame:
    """Clean every monthly high-volume file, publish it to the high-volume table and CSV."""
    return etl_table(spark, root, FEEDS[3])


def clean_files(spark: SparkSession, paths: list[str], spec: FeedSpec) -> DataFrame:
    """Clean landed files of one feed whose types may drift between months.

    Files are read in groups of like schema and combined by column name; a
    group missing a recipe column fails the run, naming its files.
    """
    groups = schema_groups(spark, paths)
    _check_groups(spark, {spec: groups})
    return clean_trips(read_trip_files(spark, paths, groups=groups), spec)


def _check_groups(spark: SparkSession, plans: dict[FeedSpec, dict[str, list[str]]]) -> None:
    missing: dict[str, list[str]] = {}
    for spec, groups in plans.items():
        for group in groups.values():
            cols = spark.read.parquet(literal_path(group[0])).columns + [spec.source]
            absent = missing_columns(cols, spec)
            if absent:
                missing[f"{spec.name} files {', '.join(group)}"] = absent
    if missing:
        raise MissingColumnsError(missing)


RUN_REPORT_SCHEMA = StructType([
    StructField("target", StringType()),
    StructField("kind", StringType()),
    StructField("source_file", StringType()),
    StructField("rows", LongType()),
])


def run_etl(spark: SparkSession, paths: list[str], out: str) -> DataFrame:
    """The batch entry point over a mixed delivery of landed files.

    Files route by base name (first of yellow, green, fhv_trip, fhvhv_trip).
    Every feed's files are checked for missing recipe columns before anything
    is written. Each feed is cleaned in one plan, appended to its table
    (replacing reloaded files) and exported as one CSV per file. Files that no
    feed claims are exported uncleaned under ``unknown``. Returns one row per
    written target and source file with the rows written there.
    """
    use_utc(spark)
    write_without_sorting(spark)
    layout = Layout(out)
    routed: dict[FeedSpec, list[str]] = {}
    unknown: list[str] = []
    for p in paths:
        spec = route_file_name(posixpath.basename(p))
        (routed.setdefault(spec, []) if spec else unknown).append(p)
    plans = {spec: schema_groups(spark, ps) for spec, ps in routed.items()}
    _check_groups(spark, plans)

    def publish(spec: FeedSpec) -> list[DataFrame]:
        ps = routed[spec]
        raw = read_trip_files(spark, ps, groups=plans[spec])
        files = sorted({source_name(p) for p in ps})
        schema = publish_feed(spark, raw, spec, layout, files)
        counts = (read_published(spark, layout.table(spec), schema)
                  .join(_file_list(spark, files), "source_file", "left_semi")
                  .groupBy(spec.source).agg(F.count(F.lit(1)).alias("rows")))
        return [counts.select(F.lit(spec.table).alias("target"), F.lit("table").alias("kind"),
                              F.col(spec.source).alias("source_file"), "rows"),
                _csv_report(spark, layout, spec.csv_folder, files)]

    reports = [report for of_feed in side_by_side(publish, plans) for report in of_feed]
    if unknown:
        for schema, ps in schema_groups(spark, unknown).items():  # each stray keeps its own columns
            write_csv_per_file(read_trip_files(spark, ps, groups={schema: ps}), layout.csv(UNKNOWN_FOLDER))
        reports.append(_csv_report(spark, layout, UNKNOWN_FOLDER, [source_name(p) for p in unknown]))
    if not reports:
        return spark.createDataFrame([], RUN_REPORT_SCHEMA)
    out_df = reports[0]
    for r in reports[1:]:
        out_df = out_df.unionByName(r)
    return out_df


def source_name(path: str) -> str:
    """The last two parts of a landed file's path, its ``source_file``."""
    return "/".join(path.rstrip("/").split("/")[-2:])


def _csv_report(spark: SparkSession, layout: Layout, folder: str, files: list[str]) -> DataFrame:
    """The rows that the CSVs of ``files`` hold, counted in the CSVs."""
    written = count_csv_rows(spark, layout.csv(folder))
    named = _file_list(spark, sorted(set(files))).withColumns(csv_key(F.col("source_file")))
    return named.join(written, ["folder", "file"]).select(
        F.lit(folder).alias("target"), F.lit("csv").alias("kind"), "source_file", "rows")


# -- reference SQL (DuckDB dialect) for the cleaned tables, used by the tests ---

def _clean_sql(spec: FeedSpec) -> str:
    """The recipe of ``spec`` over its raw table, written as one DuckDB query."""
    def secs(c: str) -> str:
        return f"floor(epoch_us({c}) / 1000000.0)"

    def missing(c: str) -> str:
        return f"({c} IS NULL OR isnan({c}))"

    duration = f"({secs(spec.dropoff)} - {secs(spec.pickup)}) / 60.0"
    if spec.zero_duration_is_null:
        duration = f"nullif({duration}, 0)"
    replace = {c: f"CASE WHEN {missing(c)} THEN 0 ELSE {c} END" for c in spec.fill_zero}
    tail = ["TRY_CAST(__dur AS FLOAT) AS trip_duration"]
    if spec.impute:
        p = spec.passenger
        replace[p] = f"CASE WHEN {missing(p)} THEN __pfill ELSE {p} END"
        tail.append("TRY_CAST(CASE WHEN __spd IS NULL OR isnan(__spd) THEN __sfill ELSE __spd END AS FLOAT)"
                    " AS average_speed")
    casts = [c for c in spec.cast_float if c not in spec.derived]
    items = [f"TRY_CAST({replace.get(c, c)} AS FLOAT) AS {c}" for c in casts]
    items += [f"{expr} AS {c}" for c, expr in replace.items() if c not in casts]
    speed = f"nullif({spec.distance} / __dur, 0)" if spec.impute else "NULL"
    means = ""
    join = ""
    extra = "__dur, __spd"
    if spec.impute:
        p = spec.passenger
        means = f""",
  m AS (SELECT source_file AS __f, AVG(CASE WHEN NOT isnan(__spd) THEN __spd END) AS __sfill,
               CAST(trunc(AVG(CASE WHEN NOT isnan({p}) THEN {p} END)) AS BIGINT) AS __pfill
        FROM u GROUP BY 1)"""
        join = "LEFT JOIN m ON u.source_file IS NOT DISTINCT FROM m.__f"
        extra += ", __f, __sfill, __pfill"
    return f"""
WITH t AS (SELECT *, {duration} AS __dur FROM {spec.raw_table}),
  u AS (SELECT *, {speed} AS __spd FROM t){means}
SELECT * EXCLUDE ({extra}) REPLACE ({', '.join(items)}), {', '.join(tail)}
FROM u {join}
"""


ETL_YELLOW_FILES_SQL = _clean_sql(FEEDS[0])
ETL_GREEN_FILES_SQL = _clean_sql(FEEDS[1])
ETL_FHV_FILES_SQL = _clean_sql(FEEDS[2])
ETL_FHVHV_FILES_SQL = _clean_sql(FEEDS[3])


def export_csv_per_file(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export each feed's cleaned monthly files as one headed CSV per file; list what was written.

    Every file's export replaces an earlier export of the same file and no
    other. The result is read back from the CSV folders: one row per feed
    folder and file stem with the data rows its CSV holds.
    """
    base = out or scratch_path(spark, "export")
    layout = Layout(base)
    frames = []
    for spec in FEEDS:
        cleaned = clean_trips(read_table(spark, root, spec.raw_table), spec)
        write_csv_per_file(cleaned, layout.csv(spec.csv_folder), spec.source)
        frames.append(count_csv_rows(spark, layout.csv(spec.csv_folder))
                      .select(F.lit(spec.csv_folder).alias("folder"), "file", "rows"))
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


def landed_paths(landed: DataFrame, landing_root: str) -> list[str]:
    """Local or cluster paths of landed objects under ``landing_root`` (one per object).

    The list holds file names only (one per landed object), the unit of work
    the cleaning run is started with.
    """
    keys = landed.select("object_name").distinct().orderBy("object_name")
    return [f"{landing_root.rstrip('/')}/{r.object_name}" for r in keys.toLocalIterator()]


def process_landed(spark: SparkSession, landed: DataFrame, landing_root: str, out: str) -> DataFrame:
    """Start one cleaning run over the landed files listed by the dispatcher."""
    return run_etl(spark, landed_paths(landed, landing_root), out)
