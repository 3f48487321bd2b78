"""A keyed table kept current from a stream by appending deltas and merging on read.

Each micro-batch appends only its own records, as the partition of its batch
id (a replay overwrites that partition, never adds to it). Readers take the
latest record per key over the last compacted base plus the newer deltas;
every ``compact_every`` batches the current view is written as a new base.
A batch therefore costs work proportional to the batch, and reading costs the
base plus a bounded number of deltas.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch"
VERSION = "version"


class KeyedLog:
    """Latest record per key, from an initial table plus streamed records."""

    def __init__(self, path: str, schema: str, latest: Callable[[DataFrame], DataFrame],
                 initial: DataFrame | None = None, compact_every: int = 10):
        self.path = path.rstrip("/")
        self.schema = schema
        self.latest = latest
        self.initial = initial
        self.compact_every = compact_every

    def _read_partitioned(self, spark: SparkSession, sub: str, column: str) -> DataFrame | None:
        try:
            df = spark.read.schema(f"{self.schema}, {column} bigint").parquet(f"{self.path}/{sub}")
            df.schema  # resolves the path
            return df
        except Exception as err:  # nothing written yet
            if "PATH_NOT_FOUND" in str(err):
                return None
            raise

    def _base(self, spark: SparkSession, upto: int | None) -> tuple[DataFrame, int]:
        bases = self._read_partitioned(spark, "base", VERSION)
        if bases is not None:
            if upto is not None:
                bases = bases.where(F.col(VERSION) <= upto)
            newest = bases.agg(F.max(VERSION)).first()[0]
            if newest is not None:
                return bases.where(F.col(VERSION) == newest).drop(VERSION), newest
        initial = self.initial if self.initial is not None else spark.createDataFrame([], self.schema)
        return initial, -1

    def read(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The latest record per key after batch ``upto`` (all batches if None)."""
        base, since = self._base(spark, upto)
        deltas = self._read_partitioned(spark, "deltas", BATCH)
        if deltas is None:
            return self.latest(base)
        deltas = deltas.where(F.col(BATCH) > since)
        if upto is not None:
            deltas = deltas.where(F.col(BATCH) <= upto)
        return self.latest(base.unionByName(deltas.drop(BATCH)))

    def append(self, records: DataFrame, batch_id: int) -> None:
        """Record one micro-batch; compact when the batch count calls for it."""
        (records.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(f"{self.path}/deltas"))
        if (batch_id + 1) % self.compact_every == 0:
            current = self.read(records.sparkSession, upto=batch_id)
            current.write.mode("overwrite").parquet(f"{self.path}/base/{VERSION}={batch_id}")
