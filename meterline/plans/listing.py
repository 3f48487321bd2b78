"""Jobs over listing pages: links, manifests, catalogues and audits.

Each takes ``(spark, root)`` with ``root`` holding ``listing_pages.parquet``
and, where needed, ``stored_objects.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.feeds import URL_FEED_TOKENS
from meterline.functions import columns as C
from meterline.operators.links import classified_links, extract_links, link_order, links_and_sections
from meterline.session import cut_lineage, scratch_path
from meterline.sinks.versions import write_version
from meterline.sources.tables import read_table

YEAR = 2019
ARCHIVE_BUCKET = "trip-raw-archive"


def pages_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listing_pages")


def extract_section_links(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    """Every month label of each page's ``year`` section with the links of its list."""
    links = extract_links(pages_table(spark, root), year)
    return links.select("page_id", "label", "label_pos", "link_pos", "href")


def urls_by_feed(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    """Per page and each of the four feeds, the page's links of that feed in page order."""
    pages = pages_table(spark, root)
    links = classified_links(extract_links(pages, year))
    grouped = links.groupBy("page_id", "feed").agg(
        F.array_sort(F.collect_list(F.struct("label_pos", "link_pos", "href"))).alias("ordered"))
    grouped = grouped.select("page_id", "feed", F.transform("ordered", lambda s: s["href"]).alias("urls"))
    # Every page gets all four feeds: explode a literal list, no cross join.
    grid = pages.select("page_id", F.explode(F.array(*[F.lit(t) for t in URL_FEED_TOKENS])).alias("feed"))
    empty = F.array().cast("array<string>")
    return (grid.join(grouped, ["page_id", "feed"], "left")
            .select("page_id", "feed", F.coalesce("urls", empty).alias("urls")))


def download_manifest(pages: DataFrame, stored: DataFrame, year: int = YEAR,
                      bucket: str = ARCHIVE_BUCKET) -> DataFrame:
    """Files of ``year`` still to download: one row per storage key not yet stored.

    Among links sharing a key the first in (page_id, label_pos, link_pos)
    order wins. Keys are compared with the archive's object keys as exact
    strings (left anti join).
    """
    links = classified_links(extract_links(pages, year))
    first = links.groupBy("dest_key").agg(
        F.min_by(F.struct("feed", "href"), link_order()).alias("w"))
    have = stored.where(F.col("bucket") == bucket).select(F.col("object_key").alias("dest_key"))
    return (first.join(have, "dest_key", "left_anti")
            .select(F.col("w.feed").alias("feed"), F.col("w.href").alias("url"), "dest_key"))


def build_download_manifest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the 2019 download manifest as a table and return it.

    ``target`` is the folder where the download step looks for the newest
    manifest (``sinks.versions.read_newest``); without one the run makes its own.
    """
    manifest = download_manifest(pages_table(spark, root), read_table(spark, root, "stored_objects"))
    return write_version(manifest, target or scratch_path(spark, "manifest"))


def published_file_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every trip file the pages list, all years, with the number of pages listing it."""
    links = classified_links(extract_links(pages_table(spark, root), None))
    return links.groupBy("year", "feed", "file_name").agg(
        F.countDistinct("page_id").alias("pages"),
        F.min_by("href", link_order()).alias("first_url"),
    )


def listing_page_audit(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    """Per page: the section's presence, its labels, links and trip-file links, and copies."""
    pages = pages_table(spark, root)
    parsed = links_and_sections(pages, year)
    is_link = F.col("label").isNotNull()
    per_page = parsed.groupBy("page_id").agg(
        F.lit(True).alias("has_section"),
        F.countDistinct(F.when(is_link, F.col("label_pos"))).alias("labels"),
        C.count_if(is_link).alias("links"),
        C.count_if(is_link & C.classify_url("href").isNotNull()).alias("feed_links"),
    )
    digest = F.sha2(F.col("html"), 256)
    copies = pages.groupBy(digest.alias("digest")).agg(F.count(F.lit(1)).alias("same_html_pages"))
    base = pages.select("page_id", digest.alias("digest"))
    zero = F.lit(0).cast("long")
    return (base.join(copies, "digest")
            .join(per_page, "page_id", "left")
            .select("page_id",
                    F.coalesce("has_section", F.lit(False)).alias("has_section"),
                    F.coalesce("labels", zero).alias("labels"),
                    F.coalesce("links", zero).alias("links"),
                    F.coalesce("feed_links", zero).alias("feed_links"),
                    "same_html_pages"))


def listing_changes_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The trip files that each snapshot of the listing adds or withdraws, compared with the one before.

    Snapshots are taken in order of fetching; those that list no file are passed over. Each snapshot meets the
    one before it within its day, and the first of a day the last of the nearest earlier day, so the
    snapshots are never sorted in one task; only the days are.
    """
    links = classified_links(extract_links(pages_table(spark, root), None))
    listed = links.groupBy("page_id").agg(F.collect_set(F.struct("year", "feed", "file_name")).alias("files"))
    when = F.col("fetched_at").cast("timestamp")
    snapshots = cut_lineage(pages_table(spark, root).select("page_id", when.alias("fetched_at")).join(listed, "page_id")
                            .withColumn("day", F.to_date("fetched_at")))
    order = F.struct("fetched_at", "page_id")
    days = snapshots.groupBy("day").agg(F.max(order)["page_id"].alias("last"))
    days = days.select("day", F.lag("last").over(Window.orderBy("day")).alias("last_before"))
    in_day = F.lag("page_id").over(Window.partitionBy("day").orderBy("fetched_at", "page_id"))
    newer = (snapshots.select("page_id", "fetched_at", "day", "files", in_day.alias("in_day")).join(days, "day")
             .withColumn("before", F.coalesce("in_day", "last_before")))
    older = snapshots.select(F.col("page_id").alias("before"), F.col("files").alias("old_files"))
    changes = lambda files, others, change: F.transform(
        F.array_except(files, F.coalesce(others, F.array().cast(listed.schema["files"].dataType))),
        lambda f: F.struct(f["year"].alias("year"), f["feed"].alias("feed"), f["file_name"].alias("file_name"),
                           F.lit(change).alias("change")))
    compared = newer.join(older, "before", "left").select("page_id", "fetched_at", F.inline(F.concat(
        changes(F.col("files"), F.col("old_files"), "added"),
        changes(F.coalesce("old_files", F.col("files")), F.col("files"), "withdrawn"))))
    return compared.select("page_id", "fetched_at", "year", "feed", "file_name", "change")
