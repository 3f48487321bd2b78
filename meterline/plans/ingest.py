"""From listing pages to tables that can be queried: find, fetch, release, clean and load a year's files.

Each stage leaves its result at a fixed place below ``home``, where the next one and every later
run find it:

- ``manifest``: the files still to fetch, as listed by the pages;
- ``archive``: the fetched files, and in ``archived`` what has been fetched;
- ``landing``: the list of released files, month by month;
- ``tables``, ``csv`` and ``loaded``: the published rows, their exports, and which files they come from.

A run that was cut off is simply started again: it fetches and loads what is still missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.feeds import FEEDS
from meterline.functions import columns as C
from meterline.plans.listing import ARCHIVE_BUCKET, download_manifest
from meterline.plans.warehouse import load_tables, open_tables, table_contents
from meterline.session import side_by_side, use_utc, write_without_sorting
from meterline.sinks.files import write_source_files
from meterline.sinks.versions import read_newest, write_version
from meterline.sources.tables import read_trip_files, schema_groups, source_key

# Months for which a feed has no file of its own.
NEVER_PUBLISHED = {("fhvhv", 2019, 1)}


def released_month(key: str | Column, year: int) -> Column:
    """The month of ``year`` with whose release a stored file lands; NULL for all other files.

    A file belongs to a month by the beginning of its key, so a copy under a longer name lands with it.
    """
    month = None
    for spec in FEEDS:
        start = f"{spec.folder}/{spec.folder}_{year:04d}-"
        number = F.regexp_extract(key, rf"^{start}(0[1-9]|1[0-2])\.parquet", 1)
        skipped = [m for feed, y, m in NEVER_PUBLISHED if (feed, y) == (spec.name, year)]
        number = F.when((number != "") & ~number.cast("int").isin(skipped), number.cast("int"))
        month = number if month is None else F.coalesce(month, number)
    return month


def listed_files(spark: SparkSession, folder: str) -> DataFrame:
    """``object_key, path`` of all files below ``folder``; none is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(source_key("_metadata.file_path").alias("object_key"), "path")


def fetch_files(spark: SparkSession, manifest: DataFrame, site: str, archive: str) -> None:
    """Bring the files of ``manifest`` from ``site`` into the archive, each under its key.

    Files of like schema are fetched together, one task for each file, so no data pass through the driver.
    """
    wanted = listed_files(spark, site).join(manifest.select(F.col("dest_key").alias("object_key")), "object_key", "left_semi")
    paths = [row.path for row in wanted.select("path").orderBy("path").toLocalIterator()]
    side_by_side(lambda group: write_source_files(read_trip_files(spark, group, groups={"": group}), archive),
                 schema_groups(spark, paths).values())


def ingest_year(spark: SparkSession, pages: DataFrame, stored: DataFrame, site: str, home: str, database: str,
                year: int = 2019) -> DataFrame:
    """Load all files of ``year`` that the listing pages name or the archive already holds.

    ``site`` is the folder where the published files can be read under their storage keys; ``home/archive``
    holds those that ``stored`` lists. A further run fetches and loads only what is new. Returns one row
    for each released file: ``feed, month, object_key, downloaded, loaded_rows, trip_minutes``.
    """
    use_utc(spark)
    write_without_sorting(spark)
    in_archive = stored.where(F.col("bucket") == ARCHIVE_BUCKET).select("object_key").distinct()
    fetched = read_newest(spark, f"{home}/archived")
    known = stored if fetched is None else stored.select("bucket", "object_key").unionByName(
        fetched.select(F.lit(ARCHIVE_BUCKET).alias("bucket"), "object_key"))
    manifest = write_version(download_manifest(pages, known, year), f"{home}/manifest")
    if not manifest.isEmpty():
        fetch_files(spark, manifest, site, f"{home}/archive")
        new = manifest.select(F.col("dest_key").alias("object_key"))
        fetched = write_version(new if fetched is None else fetched.unionByName(new), f"{home}/archived")

    archive = in_archive.withColumn("downloaded", F.lit(False))
    if fetched is not None:
        archive = archive.unionByName(fetched.withColumn("downloaded", F.lit(True)))
    landing = write_version(
        archive.select(C.route_feed(C.file_name("object_key")).alias("feed"), released_month("object_key", year).alias("month"),
                       "object_key", "downloaded").where("month is not null"), f"{home}/landing")

    loaded = read_newest(spark, f"{home}/loaded")
    due = landing.select("object_key") if loaded is None else landing.select("object_key").join(loaded, "object_key", "left_anti")
    # A fetched file without rows has nothing to load; file names only reach the driver.
    there = listed_files(spark, f"{home}/archive").join(due, "object_key", "left_semi")
    paths = [row.path for row in there.select("path").orderBy("path").toLocalIterator()]
    if paths:
        load_tables(spark, paths, home, database)
        write_version(landing.select("object_key"), f"{home}/loaded")
    else:
        open_tables(spark, home, database)
    contents = table_contents(spark, database).withColumnsRenamed({"object_name": "object_key", "table_rows": "loaded_rows"})
    return landing.join(contents, ["feed", "object_key"], "left").select(
        "feed", "month", "object_key", "downloaded", F.coalesce("loaded_rows", F.lit(0)).alias("loaded_rows"), "trip_minutes")
