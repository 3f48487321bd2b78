"""Clean and publish trip files continuously as they land.

Each micro-batch records which landed files carry which source files. Feeds
whose recipe fills values from per-file means re-clean every source file the
batch touched from all of its rows (re-read from the landed files), so the
means cover the whole file whichever batches carried it, and rows published
earlier are corrected. The other feeds clean only the batch's own rows and
publish them beside those of earlier batches. Either way a replayed batch
replaces what it wrote (dynamic partition overwrite), so a restart neither
loses nor repeats rows. The CSV of each touched file is rebuilt from the
table. No watermark is used: late and misdated rows are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.feeds import RAW_SCHEMAS, FeedSpec, feed
from meterline.operators.cleaning import clean_trips
from meterline.plans.etl import Layout, publish_feed
from meterline.session import scratch_path
from meterline.sinks.files import read_published
from meterline.streaming.runner import (PATH_COLUMN, index_batch, read_stream, run, start_batches, table_files,
                                        touched_rows, with_landed_path)


def publish_arrivals(spark: SparkSession, folder: str, file_glob: str, spec: FeedSpec, out: str,
                     checkpoint: str, max_files: int | None = None, available_now: bool = True,
                     interval: str | None = None):
    """Start the arrival stream of one feed; returns the StreamingQuery."""
    schema = RAW_SCHEMAS[spec.name]
    layout = Layout(out)
    index = f"{out}/index/{spec.name}"

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = index_batch(batch, batch_id, index, spec.source)
        if spec.impute:
            rows = touched_rows(batch.sparkSession, index, schema, touched, spec.source)
            publish_feed(batch.sparkSession, rows, spec, layout, files=touched)
        else:
            publish_feed(batch.sparkSession, batch.drop(PATH_COLUMN), spec, layout, files=touched, batch=batch_id)

    stream = with_landed_path(read_stream(spark, folder, file_glob, schema, max_files), spec.source)
    return start_batches(stream, handle, checkpoint, available_now, interval)


def published_table(spark: SparkSession, out: str, spec: FeedSpec) -> DataFrame:
    """The cleaned table a stream has published under ``out``."""
    empty = spark.createDataFrame([], RAW_SCHEMAS[spec.name])
    schema = clean_trips(empty, spec, broadcast_means=False).schema
    return read_published(spark, Layout(out).table(spec), schema)


def stream_feed_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Run the arrival stream of feed ``name`` over ``root`` until caught up; return the table."""
    spec = feed(name)
    out = scratch_path(spark, f"stream-{name}")
    run(publish_arrivals(spark, *table_files(spark, root, spec.raw_table), spec, out, f"{out}/_checkpoint"))
    return published_table(spark, out, spec)


def stream_yellow_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Yellow files cleaned and published as they land; the final published table."""
    return stream_feed_table(spark, root, "yellow")


def stream_green_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Green files cleaned and published as they land; the final published table."""
    return stream_feed_table(spark, root, "green")


def stream_fhv_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """For-hire files cleaned and published as they land; the final published table."""
    return stream_feed_table(spark, root, "fhv")


def stream_fhvhv_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """High-volume files cleaned and published as they land; the final published table."""
    return stream_feed_table(spark, root, "fhvhv")

