"""Judging URLs by listed sites: a blocked Bloom filter first, an exact join for what it lets through.

A listed site is a host and the beginning of a path, such as ``example.com/en/``; it
covers the host, all its subdomains and all that lies below the path. Every URL is
looked up under each site that could cover it. The Bloom filter holds all listed
sites in a table of bounded size, so most look-ups end where the URL was read; only
possible hits are joined to the list itself, which removes the false ones.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"

SITES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}

# A block of the filter is four words of 64 bits; each site sets one bit in every word of its block.
FILTER_WORDS = 4
SITES_PER_BLOCK = 16
MOST_BLOCKS = 1 << 19  # 16 MB of bits; a longer list only lets more false hits through to the exact join


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between ``://`` and the path, with A-Z in small letters, and the path up to ``?`` or ``#``.

    Both are empty for a null URL and for one without ``://``.
    """
    part = lambda k: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def canonical(host: Column, path: Column) -> tuple[Column, Column]:
    """The same address in its plainest spelling.

    The host loses user names, port and closing dots; the path has its percent signs decoded and
    doubled slashes joined, and is ``/`` if it was empty.
    """
    plain_host = F.regexp_replace(F.regexp_replace(host, r"^.*@|:[0-9]*$", ""), r"\.+$", "")
    decoded = F.coalesce(F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path)
    joined = F.regexp_replace(decoded, "/+", "/")
    return plain_host, F.when(joined == "", "/").otherwise(joined)


def covering_sites(host: Column, path: Column, labels: int, folders: int) -> Column:
    """All sites of up to ``labels`` host parts and ``folders`` path parts that would cover an address."""
    count = lambda text, sign: F.length(text) - F.length(F.replace(text, F.lit(sign), F.lit("")))
    up_to = lambda most, n: F.slice(F.sequence(F.lit(0), F.lit(most)), 2, F.least(F.lit(most), n))
    hosts = F.transform(up_to(labels, count(host, ".") + 1),
                        lambda k: F.call_function("substring_index", host, F.lit("."), -k))
    folder = lambda k: F.concat(F.call_function("substring_index", path, F.lit("/"), k), F.lit("/"))
    paths = F.array_distinct(F.concat(F.transform(up_to(folders, count(path, "/")), folder), F.array(path)))
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))


def filter_words(site: Column) -> dict[str, Column]:
    """The bit that a site sets in each word of its block."""
    bits = F.xxhash64(F.lit("bits"), site)
    return {f"word_{k}": F.call_function("shiftleft", F.lit(1).cast("long"),
                                         F.shiftright(bits, 6 * k).bitwiseAND(63).cast("int"))
            for k in range(FILTER_WORDS)}


def listed_sites(spark: SparkSession, sites: dict[str, str]) -> DataFrame:
    """A short list of sites as ``site, verdict``."""
    rows = F.array(*(F.struct(F.lit(site).alias("site"), F.lit(verdict).alias("verdict"))
                     for site, verdict in sites.items()))
    return spark.range(1).select(F.inline(rows))


def judge_urls(pages: DataFrame, sites: DataFrame) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` for their ``url``.

    ``sites(site, verdict)`` may be long. ``rule`` is the longest site that covers the address as it is
    written, else null. Without one, the longest site that covers its canonical spelling gives the
    verdict, and an address that no site covers is allowed. Of a site listed with both verdicts, ``block``
    stands. Null URLs and those without ``://`` are allowed; repeated rows are judged alike; other
    columns stay, earlier ones with the names of the results are replaced. Sites without a ``/`` are
    taken as whole hosts; null ones cover nothing.
    """
    listed = (sites.where("site is not null and verdict is not null")
              .select(F.when(F.contains("site", F.lit("/")), F.col("site")).otherwise(F.concat("site", F.lit("/")))
                      .alias("site"), "verdict")
              .groupBy("site").agg(F.max("verdict").alias("verdict")))
    parts = lambda sign, part: F.max(F.size(F.split(F.substring_index("site", "/", 1) if part else F.col("site"), sign)))
    n_sites, labels, slashes = listed.agg(F.count("*"), parts(r"\.", True), parts("/", False)).first()
    blocks = min(MOST_BLOCKS, 1 << max(0, math.ceil(math.log2(max(1, n_sites) / SITES_PER_BLOCK))))
    block = F.pmod(F.xxhash64("site"), F.lit(blocks)).alias("block")
    words = filter_words(F.col("site"))
    bloom = (listed.select(block, *(word.alias(name) for name, word in words.items()))
             .groupBy("block").agg(*(F.bit_or(name).alias(f"set_{name}") for name in words)))

    host, path = host_and_path(F.col("url"))
    plain_host, plain_path = canonical(F.col("host"), F.col("path"))
    look_up = lambda h, p: covering_sites(h, p, labels or 1, (slashes or 2) - 1)
    urls = (pages.select("url").where(F.contains("url", F.lit("://"))).distinct()
            .select("url", host.alias("host"), path.alias("path"))
            .select("url", "host", "path", plain_host.alias("plain_host"), plain_path.alias("plain_path"))
            .select("url", look_up(F.col("host"), F.col("path")).alias("written"),
                    look_up(F.col("plain_host"), F.col("plain_path")).alias("plain")))
    as_found = lambda name, written: F.transform(name, lambda s: F.struct(s.alias("site"), F.lit(written).alias("written")))
    asked = urls.select("url", F.inline(F.concat(as_found("written", True),
                                                 as_found(F.array_except("plain", "written"), False))))
    possible = (asked.select("*", block, *(word.alias(name) for name, word in words.items()))
                .join(F.broadcast(bloom), "block")
                .where(" and ".join(f"{name} & set_{name} <> 0" for name in words))
                .select("url", "site", "written"))
    longest = F.max(F.struct(F.col("written"), F.length("site").alias("length"), "site", "verdict"))
    verdicts = (possible.join(listed, "site").groupBy("url").agg(longest.alias("best"))
                .select("url", F.when(F.col("best.written"), F.col("best.site")).alias("rule"), "best.verdict"))
    judged = pages.drop("host", "path", "rule", "verdict").join(verdicts, "url", "left")
    return judged.select(*(c for c in judged.columns if c not in ("rule", "verdict")),
                         host.alias("host"), path.alias("path"), "rule",
                         F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the page filter allows or blocks the URL of every page, and the rule that says so."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, listed_sites(spark, SITES)).select("page_id", "host", "path", "rule", "verdict")
