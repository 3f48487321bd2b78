"""Reports kept current while trip files stream in.

Aggregates whose groups are few (dates, feed-hours) run as Structured
Streaming aggregations: the per-group state (a count, a sum, a mean) lives in
the checkpointed state store, so a restart resumes exactly; there is no
watermark, so late and misdated rows update their group whenever they arrive.
Each trigger rewrites the small complete result as the report table.

The per-file quality profile also needs repeated rows across batches, which
no fixed-size state can count; it indexes which landed files carry each
source file and recomputes the profile of the touched files only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.feeds import FEEDS, RAW_SCHEMAS, YELLOW
from meterline.functions import columns as C
from meterline.operators import reports as R
from meterline.plans.quality import YELLOW_PROFILE_COLUMNS, yellow_quality_profile
from meterline.session import scratch_path
from meterline.sinks.versions import read_newest, retire_version, write_version
from meterline.streaming.runner import (index_batch, read_stream, run, start_batches, table_files, touched_rows,
                                        use_rocksdb_state, with_landed_path)

YEAR = 2019


def _publish(path: str, finish=None):
    """Write each trigger's complete result as a new version folder of the report.

    Readers keep seeing the previous version until the new one is committed
    (see ``read_report``); a replayed trigger rewrites its own version. Of the
    versions this run wrote, the last two stay: one may still be being read.
    """
    written: list[int] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_version(finish(batch) if finish else batch, path, batch_id)
        written.append(batch_id)
        if len(written) > 2:
            retire_version(batch.sparkSession, path, written.pop(0))
    return handle


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The newest committed version of a streamed report."""
    report = read_newest(spark, path)
    if report is None:
        raise FileNotFoundError(f"no committed report at {path}")
    return report


def daily_report_stream(spark: SparkSession, folder: str, file_glob: str, out: str, checkpoint: str,
                        max_files: int | None = None):
    """Daily yellow trips and mean float fare of 2019, as a stateful streaming aggregate."""
    use_rocksdb_state(spark)
    trips = read_stream(spark, folder, file_glob, RAW_SCHEMAS["yellow"], max_files)
    pickup = F.col(YELLOW.pickup).cast("timestamp")
    kept = trips.where(C.in_year(pickup, YEAR)).select(
        F.to_date(pickup).alias("trip_date"), F.col("fare_amount").cast("float").alias("fare"))
    agg = R.trips_and_mean(kept, ["trip_date"], "fare")
    return start_batches(agg, _publish(out), checkpoint, output_mode="complete")


def stream_daily_trips_fare_2019(spark: SparkSession, root: str) -> DataFrame:
    """The daily trips-and-fare report of 2019, maintained from the yellow stream."""
    out = scratch_path(spark, "stream-daily")
    run(daily_report_stream(spark, *table_files(spark, root, YELLOW.raw_table), f"{out}/report", f"{out}/_checkpoint"))
    return read_report(spark, f"{out}/report").orderBy("trip_date")


def hourly_by_feed_stream(spark: SparkSession, folder: str, out: str, checkpoint: str,
                          globs: dict[str, str] | None = None, max_files: int | None = None):
    """Trips per feed and pickup hour over the four feed streams; share is added per trigger."""
    use_rocksdb_state(spark)
    parts = []
    for spec in FEEDS:
        source = (folder, globs[spec.name]) if spec.name in (globs or {}) else table_files(spark, folder, spec.raw_table)
        s = read_stream(spark, *source, RAW_SCHEMAS[spec.name], max_files)
        parts.append(s.select(F.lit(spec.name).alias("feed"),
                              F.hour(F.col(spec.pickup).cast("timestamp")).alias("hour")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = union.groupBy("feed", "hour").agg(F.count(F.lit(1)).alias("total_trips"))

    def with_share(batch: DataFrame) -> DataFrame:
        return R.with_share(batch, "total_trips", ["feed"])

    return start_batches(counts, _publish(out, with_share), checkpoint, output_mode="complete")


def stream_hourly_trips_by_feed(spark: SparkSession, root: str) -> DataFrame:
    """Hourly demand profiles of the four feeds, maintained from their streams."""
    out = scratch_path(spark, "stream-hourly")
    run(hourly_by_feed_stream(spark, root, f"{out}/report", f"{out}/_checkpoint"))
    return read_report(spark, f"{out}/report")


def quality_profile_stream(spark: SparkSession, folder: str, file_glob: str, out: str, checkpoint: str,
                           max_files: int | None = None):
    """Per-file yellow defect profile, recomputed for the files each batch touches."""
    schema = RAW_SCHEMAS["yellow"]
    index = f"{out}/index"
    table = f"{out}/profile"

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = index_batch(batch, batch_id, index)
        rows = touched_rows(batch.sparkSession, index, schema, touched)
        profile = yellow_quality_profile(rows)
        (profile.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("source_file").parquet(table))

    stream = with_landed_path(read_stream(spark, folder, file_glob, schema, max_files))
    return start_batches(stream, handle, checkpoint)


def read_profile(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/profile").select(*YELLOW_PROFILE_COLUMNS)


def stream_file_quality_profile_yellow(spark: SparkSession, root: str) -> DataFrame:
    """The per-file yellow defect profile, maintained from the yellow stream."""
    out = scratch_path(spark, "stream-profile")
    run(quality_profile_stream(spark, *table_files(spark, root, YELLOW.raw_table), out, f"{out}/_checkpoint"))
    return read_profile(spark, out)
