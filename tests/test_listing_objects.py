"""Listing-page links, manifests, and the object-notification jobs."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterline.operators.links import section_links
from meterline.plans import listing as L

# A made-up listing page: two sections, a repeated label, a PDF link.
PAGE = """<div id="faq2020"><p>January</p><ul><li><a href="/d/yellow_tripdata_2020-01.parquet">x</a></li></ul></div>
<div id="faq2019">
  <p> <b>January</b> </p>
  <ul><li><a href="/old/green_tripdata_2019-01.parquet">x</a></li></ul>
  <p>February</p>
  <ul><li><a href="/d/fhvhv_tripdata_2019-02.parquet">x</a></li><li><a href="/d/notes.pdf">x</a></li></ul>
  <p>January</p>
  <ul><li><a href="/d/yellow_tripdata_2019-01.parquet">x</a></li><li><a href="/m/yellow_tripdata_2019-01.parquet">x</a></li></ul>
</div>"""


def test_fixture_page_links():
    found, rows = section_links(PAGE, {2019})
    assert found == [2019]
    assert rows == [
        (2019, "January", 0, 0, "/d/yellow_tripdata_2019-01.parquet"),
        (2019, "January", 0, 1, "/m/yellow_tripdata_2019-01.parquet"),
        (2019, "February", 1, 0, "/d/fhvhv_tripdata_2019-02.parquet"),
        (2019, "February", 1, 1, "/d/notes.pdf"),
    ]


def test_odd_markup():
    # Made-up markup: padded labels with no-break spaces, an anchor without
    # href, an entity in a link, a stray label with no list after it, a list
    # after the section that still belongs to the last label.
    html = ('<div id="faq2019"><p>&nbsp; <strong>Mar</strong>ch \n</p><ul><li><a>no link</a></li>'
            '<li><a href=" /a/yellow_tripdata_2019-03.parquet?x=1&amp;y=2 ">x</a></li></ul>'
            '<p>April</p></div><ul><li><a href="/b/green_tripdata_2019-04.parquet">x</a></li></ul>'
            '<div id="faq2019"><p>May</p><ul><li><a href="/c.parquet">x</a></li></ul></div>')
    _, rows = section_links(html, {2019})
    assert rows == [(2019, "March", 0, 0, " /a/yellow_tripdata_2019-03.parquet?x=1&y=2 "),
                    (2019, "April", 1, 0, "/b/green_tripdata_2019-04.parquet")]
    assert section_links("<html><p>January</p></html>", {2019}) == ([], [])
    assert section_links('<div id="faq2019"><p>Late</p></div>', {2019}) == ([2019], [])


def test_manifest_on_fixture(spark):
    pages = spark.createDataFrame([(1, "u", PAGE)], "page_id long, url string, html string")
    stored = spark.createDataFrame([("fhvhv_tripdata/fhvhv_tripdata_2019-02.parquet", "trip-raw-archive")],
                                   "object_key string, bucket string")
    rows = [tuple(r) for r in L.download_manifest(pages, stored).collect()]
    # The second January list replaces the first, so the green link is gone.
    assert rows == [
        ("yellow_tripdata", "/d/yellow_tripdata_2019-01.parquet", "yellow_tripdata/yellow_tripdata_2019-01.parquet"),
    ]


def test_urls_by_feed_has_all_feeds(spark, sf001):
    df = L.urls_by_feed(spark, sf001)
    pages = spark.read.parquet(f"{sf001}/listing_pages.parquet").count()
    assert df.count() == 4 * pages
    got = {(r.page_id, r.feed): r.urls for r in df.collect()}
    links = L.extract_section_links(spark, sf001).toPandas()
    for (page_id, feed), urls in got.items():
        part = links[links.page_id == page_id].sort_values(["label_pos", "link_pos"])
        expect = []
        for h in part.href:
            first = next((t for t in ("yellow_tripdata", "green_tripdata", "fhv_tripdata", "fhvhv_tripdata")
                          if t in h), None)
            if first == feed:
                expect.append(h)
        assert list(urls) == expect


def test_manifest_brute_force(spark, sf001):
    links = L.extract_section_links(spark, sf001).toPandas()
    stored = pd.read_parquet(f"{sf001}/stored_objects.parquet")
    have = set(stored[stored.bucket == "trip-raw-archive"].object_key)
    best = {}
    for r in links.sort_values(["page_id", "label_pos", "link_pos"]).itertuples():
        feed = next((t for t in ("yellow_tripdata", "green_tripdata", "fhv_tripdata", "fhvhv_tripdata")
                     if t in r.href), None)
        if feed is None:
            continue
        key = feed + "/" + r.href.split("/")[-1]
        best.setdefault(key, (feed, r.href, key))
    expect = sorted(v for k, v in best.items() if k not in have)
    got = sorted(tuple(r) for r in L.build_download_manifest(spark, sf001).collect())
    assert got == expect


FEED_TOKENS = ("yellow_tripdata", "green_tripdata", "fhv_tripdata", "fhvhv_tripdata")


def _feed_of(href):
    return next((t for t in FEED_TOKENS if t in href), None)


def test_catalog_brute_force(spark, sf001):
    from meterline.operators.links import extract_links
    links = extract_links(spark.read.parquet(f"{sf001}/listing_pages.parquet"), None).toPandas()
    links["feed"] = links.href.map(_feed_of)
    links = links[links.feed.notna()].copy()
    links["file_name"] = links.href.str.split("/").str[-1]
    expect = {}
    for key, g in links.sort_values(["page_id", "label_pos", "link_pos"]).groupby(["year", "feed", "file_name"]):
        expect[key] = (g.page_id.nunique(), g.href.iloc[0])
    got = {(r.year, r.feed, r.file_name): (r.pages, r.first_url)
           for r in L.published_file_catalog(spark, sf001).collect()}
    assert got == expect


def test_audit_brute_force(spark, sf001):
    pages = pd.read_parquet(f"{sf001}/listing_pages.parquet")
    links = L.extract_section_links(spark, sf001).toPandas()
    got = {r.page_id: r for r in L.listing_page_audit(spark, sf001).collect()}
    assert set(got) == set(pages.page_id)
    copies = pages.html.value_counts()
    for p in pages.itertuples():
        part = links[links.page_id == p.page_id]
        r = got[p.page_id]
        assert r.has_section == (section_links(p.html, {2019})[0] == [2019])
        assert (r.labels, r.links) == (part.label_pos.nunique(), len(part))
        assert r.feed_links == sum(_feed_of(h) is not None for h in part.href)
        assert r.same_html_pages == copies[p.html]


def test_changes_between_snapshots(spark, tmp_dir):
    """Each snapshot against the one before it that lists any file, one pair at a time."""
    page = lambda *months: "".join(f'<div id="faq2019"><p>{m}</p><ul>' + "".join(
        f'<li><a href="/d/green_tripdata_2019-{n}.parquet">x</a></li>' for n in months) + "</ul></div>" for m in ["all"])
    # Made-up snapshots: (id, time, page); two at one moment, error pages in between, and days without any.
    pages = [(5, "2024-06-01 10:00:00", page("01")), (3, "2024-06-01 10:00:00", page("01", "02")), (9, "2024-06-01 11:00:00", "busy"),
             (1, "2024-06-04 09:00:00", page("02", "02")), (2, "2024-06-04 09:30:00", page("02")), (4, "2024-06-09 00:00:00", page("01"))]
    spark.createDataFrame(pages, "page_id long, fetched_at string, html string").selectExpr(
        "page_id", "'u' url", "to_timestamp_ntz(fetched_at) fetched_at", "html").write.parquet(f"{tmp_dir}/listing_pages.parquet")
    got = sorted((r.page_id, r.year, r.feed, r.file_name[-10:-8], r.change) for r in L.listing_changes_by_snapshot(spark, tmp_dir).collect())
    assert got == sorted([(3, 2019, "green_tripdata", "01", "added"), (3, 2019, "green_tripdata", "02", "added"),
                          (5, 2019, "green_tripdata", "02", "withdrawn"), (1, 2019, "green_tripdata", "02", "added"),
                          (1, 2019, "green_tripdata", "01", "withdrawn"), (4, 2019, "green_tripdata", "01", "added"),
                          (4, 2019, "green_tripdata", "02", "withdrawn")])


def test_pages_are_parsed_by_several_tasks(spark):
    from meterline.operators.links import extract_links
    html = '<div id="faq2019"><p>May</p><ul><a href="x">x</a></ul></div>'
    pages = spark.createDataFrame([(n, html) for n in range(40)], "page_id long, html string").coalesce(1)
    found = extract_links(pages, 2019).withColumn("task", F.spark_partition_id()).collect()
    assert len(found) == 40 and len({r.task for r in found}) > 4
