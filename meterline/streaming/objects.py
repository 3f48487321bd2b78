"""Streams of object notifications and listing-page snapshots.

- Deduplication keeps every seen ``event_id`` in the state store (no
  watermark: a copy is dropped however late it comes) and appends each new
  event once to a Parquet sink, whose commit log makes the append exactly-once.
- The stored-object listing and the download manifest are keyed logs: each
  micro-batch appends only its own records (a replay overwrites its own
  partition), readers take the latest record per key, and the log is
  compacted every few batches. The log keeps the latest record per key
  (deletes included), so an older write arriving late never overrides a
  newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.feeds import FEEDS, LISTING_PAGES_SCHEMA, OBJECT_EVENTS_SCHEMA, RAW_SCHEMAS, FeedSpec
from meterline.functions import columns as C
from meterline.operators.links import classified_links, extract_links, link_order
from meterline.plans.common import union_all
from meterline.plans.objects import ARCHIVE_BUCKET, event_records, latest_per_key, live_objects, stored_records
from meterline.session import scratch_path, use_utc
from meterline.sources.tables import read_table
from meterline.streaming.keyed_log import KeyedLog
from meterline.streaming.runner import (read_stream, run, start_batches, table_files, use_rocksdb_state,
                                        with_source_key)

RECORD_SCHEMA = ("bucket string, object_key string, generation bigint, time timestamp, is_event int, "
                 "event_id bigint, event_type string, size_bytes bigint")
MANIFEST_STATE_SCHEMA = "dest_key string, feed string, url string, page_id bigint, label_pos int, link_pos int"


# -- exactly-once notifications ------------------------------------------------------

def dedupe_events_stream(spark: SparkSession, folder: str, file_glob: str, out: str, checkpoint: str,
                         max_files: int | None = None):
    """Append each distinct notification once to the Parquet sink at ``out``."""
    use_rocksdb_state(spark)
    events = read_stream(spark, folder, file_glob, OBJECT_EVENTS_SCHEMA, max_files)
    distinct = events.dropDuplicates(["event_id"])
    return (distinct.writeStream.format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(availableNow=True).start())


def stream_dedupe_object_events(spark: SparkSession, root: str) -> DataFrame:
    """Each object notification exactly once, from a stream that repeats some."""
    out = scratch_path(spark, "stream-events")
    run(dedupe_events_stream(spark, *table_files(spark, root, "object_events"), f"{out}/events", f"{out}/_checkpoint"))
    return spark.read.schema(OBJECT_EVENTS_SCHEMA).parquet(f"{out}/events").select(
        "event_id", "bucket", "object_name", "generation", "size_bytes", "event_type",
        F.col("event_time").cast("timestamp").alias("event_time"),
        F.col("publish_time").cast("timestamp").alias("publish_time"))


# -- merged listings -------------------------------------------------------------------

def object_log(path: str, stored: DataFrame, compact_every: int = 10) -> KeyedLog:
    """Latest records per object (deletes kept), starting from the stored listing."""
    return KeyedLog(path, RECORD_SCHEMA, latest_per_key, stored_records(stored), compact_every)


def current_objects_stream(spark: SparkSession, stored: DataFrame, folder: str, file_glob: str, out: str,
                           checkpoint: str, max_files: int | None = None, compact_every: int = 10):
    """Merge notifications into the object log at ``out`` as they stream in."""
    log = object_log(out, stored, compact_every)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.append(event_records(batch), batch_id)

    use_utc(spark)
    events = read_stream(spark, folder, file_glob, OBJECT_EVENTS_SCHEMA, max_files)
    return start_batches(events, handle, checkpoint)


def stream_current_objects(spark: SparkSession, root: str) -> DataFrame:
    """The stored-object listing kept current from the notification stream."""
    out = scratch_path(spark, "stream-objects")
    stored = read_table(spark, root, "stored_objects")
    run(current_objects_stream(spark, stored, *table_files(spark, root, "object_events"), f"{out}/log", f"{out}/_checkpoint"))
    return live_objects(object_log(f"{out}/log", stored).read(spark))


def first_link_per_key(links: DataFrame) -> DataFrame:
    """Per storage key, the link first in (page_id, label_pos, link_pos) order."""
    best = links.groupBy("dest_key").agg(
        F.min_by(F.struct("feed", "url", "page_id", "label_pos", "link_pos"), link_order()).alias("w"))
    return best.select("dest_key", "w.*")


def manifest_log(path: str, compact_every: int = 10) -> KeyedLog:
    return KeyedLog(path, MANIFEST_STATE_SCHEMA, first_link_per_key, None, compact_every)


def manifest_stream(spark: SparkSession, stored: DataFrame, folder: str, file_glob: str, out: str,
                    checkpoint: str, year: int = 2019, max_files: int | None = None, compact_every: int = 10):
    """Keep, per storage key, the first link in page order over all pages seen so far."""
    log = manifest_log(out, compact_every)

    def handle(batch: DataFrame, batch_id: int) -> None:
        links = classified_links(extract_links(batch, year)).select(
            "dest_key", "feed", F.col("href").alias("url"), "page_id", "label_pos", "link_pos")
        log.append(first_link_per_key(links), batch_id)

    pages = read_stream(spark, folder, file_glob, LISTING_PAGES_SCHEMA, max_files)
    return start_batches(pages, handle, checkpoint)


def pending_manifest(state: DataFrame, stored: DataFrame, bucket: str = ARCHIVE_BUCKET) -> DataFrame:
    have = stored.where(F.col("bucket") == bucket).select(F.col("object_key").alias("dest_key"))
    return state.join(have, "dest_key", "left_anti").select("feed", "url", "dest_key")


def stream_download_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The 2019 download manifest refreshed from the listing-page stream."""
    out = scratch_path(spark, "stream-manifest")
    stored = read_table(spark, root, "stored_objects")
    run(manifest_stream(spark, stored, *table_files(spark, root, "listing_pages"), f"{out}/log", f"{out}/_checkpoint"))
    return pending_manifest(manifest_log(f"{out}/log").read(spark), stored)


# -- watermarked windows --------------------------------------------------------------

PICKUP_DELAY = "62 days"
WINDOW_SCHEMA = "feed string, window_start timestamp, window_end timestamp, pickups bigint"


def _pickups(spark: SparkSession, spec: FeedSpec, folder: str, file_glob: str, max_files: int | None) -> DataFrame:
    """Streamed pickups with ``misdated``: more than a month away from the month that names the file."""
    trips = with_source_key(read_stream(spark, folder, file_glob, RAW_SCHEMAS[spec.name], max_files), spec.source)
    pickup = F.col(spec.pickup).cast("timestamp")
    month = F.to_date(F.concat(C.file_month(spec.source), F.lit("-01")))
    apart = (F.year(pickup) - F.year(month)) * 12 + F.month(pickup) - F.month(month)
    return trips.where(pickup.isNotNull()).select(
        F.lit(spec.name).alias("feed"), F.col(spec.source).alias("source_file"), pickup.alias("pickup"),
        F.coalesce(F.abs(apart) > 1, F.lit(False)).alias("misdated"))


def windowed_pickups_stream(spark: SparkSession, spec: FeedSpec, folder: str, file_glob: str, out: str,
                            checkpoint: str, delay: str = PICKUP_DELAY, max_files: int | None = None):
    """Hourly pickups of one feed in event-time windows, each window emitted once.

    The watermark trails the feed's latest pickup by ``delay``; a window is
    appended to the sink once, when the watermark passes its end, and its
    state is then dropped. Rows older than the watermark of the previous
    trigger come too late and are discarded. A monthly file also holds pickups
    of the months beside its own, so files landing in month order need a delay
    of two months. Misdated pickups would push the watermark past everything
    that follows, so they stay out of it (see ``misdated_pickups_stream``).
    Each feed has its own stream: a feed that stands still holds up no other.
    """
    use_rocksdb_state(spark)
    dated = _pickups(spark, spec, folder, file_glob, max_files).where(~F.col("misdated"))
    counts = (dated.withWatermark("pickup", delay)
              .groupBy("feed", F.window("pickup", "1 hour")).agg(F.count(F.lit(1)).alias("pickups")))
    out_cols = counts.select("feed", F.col("window.start").alias("window_start"),
                             F.col("window.end").alias("window_end"), "pickups")
    return (out_cols.writeStream.format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(availableNow=True).start())


def misdated_pickups_stream(spark: SparkSession, spec: FeedSpec, folder: str, file_glob: str, out: str,
                            checkpoint: str, max_files: int | None = None):
    """Count, per batch and source file, the pickups that ``windowed_pickups_stream`` leaves out."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("feed", "source_file").agg(F.count(F.lit(1)).alias("pickups"))
        counts.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")  # a replay replaces its own

    misdated = _pickups(spark, spec, folder, file_glob, max_files).where("misdated")
    return start_batches(misdated, handle, checkpoint)


def stream_windowed_pickups_watermarked(spark: SparkSession, root: str) -> DataFrame:
    """Hourly pickup counts per feed, each window emitted once, behind a watermark of two months."""
    out = scratch_path(spark, "stream-windows")
    queries = []
    for spec in FEEDS:
        source = (spec, *table_files(spark, root, spec.raw_table))
        queries.append(windowed_pickups_stream(spark, *source, f"{out}/windows/{spec.name}",
                                               f"{out}/_checkpoint/windows-{spec.name}"))
        queries.append(misdated_pickups_stream(spark, *source, f"{out}/misdated/{spec.name}",
                                               f"{out}/_checkpoint/misdated-{spec.name}"))
    for query in queries:
        run(query)
    return union_all([spark.read.schema(WINDOW_SCHEMA).parquet(f"{out}/windows/{spec.name}") for spec in FEEDS])


# -- reference SQL (DuckDB dialect), used by the tests ----------------------------

STREAM_DEDUPE_OBJECT_EVENTS_SQL = """
SELECT DISTINCT event_id, bucket, object_name, generation, size_bytes, event_type, event_time, publish_time
FROM object_events
"""
