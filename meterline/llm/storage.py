"""Intermediate tables in the shared folder, so that lost executors cost no finished work."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterline.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and return the written table.

    The result has no lineage: every later step reads the files, and only the
    columns that it needs.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
