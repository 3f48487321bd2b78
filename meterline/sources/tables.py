"""Readers for the trip tables and for landed trip files.

Tables live as ``<root>/<name>.parquet``. Landed files are Parquet files whose
path ends in ``<folder>/<file name>``; that relative path is their
``source_file``.
"""

from __future__ import annotations

import re
from collections import OrderedDict
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions import columns as C
from meterline.session import use_utc

TRIP_TABLES = ("yellow_trips", "green_trips", "fhv_trips", "fhvhv_trips")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of ``root``; also pins the session zone to UTC."""
    use_utc(spark)
    return spark.read.parquet(table_path(root, name))


def source_key(path_col) -> "F.Column":
    """The last two segments of a file path, ``<folder>/<file name>``, percent-decoded.

    File paths from the reader are URI-encoded (a space reads ``%20``); the
    key is decoded back to the stored name, keeping a literal ``+``. It is worked
    out for every row, so the path is cut by plain search, not by a pattern, and
    only names with an encoded sign are decoded.
    """
    tail = F.substring_index(C.col(path_col), "/", -2)
    decoded = F.url_decode(F.replace(tail, F.lit("+"), F.lit("%2B")))
    return F.when(tail.contains("%"), decoded).otherwise(tail)


def literal_path(path: str) -> str:
    """``path`` with the signs escaped that Spark's readers would take as a pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


FOOTER_READERS = 16


def schema_groups(spark: SparkSession, paths: list[str]) -> "OrderedDict[str, list[str]]":
    """Group files by the schema in their footers (footers only, no rows scanned).

    Spark's own reader opens every footer, so any store that Spark reads will
    do; the reads wait on storage, so some run at a time. Groups keep the order
    of ``paths``.
    """
    with ThreadPoolExecutor(max_workers=FOOTER_READERS) as pool:
        schemas = list(pool.map(lambda p: spark.read.parquet(literal_path(p)).schema.simpleString(), paths))
    groups: OrderedDict[str, list[str]] = OrderedDict()
    for p, schema in zip(paths, schemas):
        groups.setdefault(schema, []).append(p)
    return groups


def read_trip_files(spark: SparkSession, paths: list[str], source: str = "source_file",
                    groups: "OrderedDict[str, list[str]] | None" = None, keep_source: bool = False) -> DataFrame:
    """Read landed trip files whose column types may drift between files.

    Files of like schema are read together; the groups are combined by column
    name, widening numeric types (a ``long`` month and a ``double`` month give
    ``double``). ``source_file`` is set from each row's file path, or with
    ``keep_source`` only where the file stores none.
    """
    use_utc(spark)
    frames = []
    for group in (groups or schema_groups(spark, paths)).values():
        df = spark.read.parquet(*map(literal_path, group))
        from_path = source_key(F.col("_metadata.file_path"))
        if keep_source and source in df.columns:
            df = df.withColumn(source, F.coalesce(source, from_path))
        else:
            df = df.drop(source).withColumn(source, from_path)
        frames.append(df)
    if not frames:
        raise ValueError("no input files")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def read_drifting_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A trip table that may consist of monthly files whose column types differ."""
    files = [unquote(path) for path in read_table(spark, root, name).inputFiles()]
    return read_trip_files(spark, sorted(files), keep_source=True)
