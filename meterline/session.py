"""Session helpers: time zone, shared scratch folders and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"
JOBS_AT_ONCE = 8

# With its default settings Spark gives one task at most 32 small files to read.
OPEN_FILES = 32
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

Item, Result = TypeVar("Item"), TypeVar("Result")


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC so zone-less trip times keep their wall clock.

    Trip files store local wall-clock times without a zone. Every calendar part
    (date, hour, month, year) and every epoch difference is taken in UTC so a
    timestamp reads the same in every job and on every cluster.
    """
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def write_without_sorting(spark: SparkSession) -> None:
    """Let a task keep the files it writes open instead of sorting all of its rows by file first.

    A task that writes trips has the rows of few source files, often of a single large one, which
    the sort would hold in memory as a whole or spill. Where a task meets more than ``OPEN_FILES``
    files, Spark sorts what is left. A setting of the session's own is kept. It is not taken back
    after a write, as one planned without the sort at the same time would still rely on it.
    """
    if int(spark.conf.get(OPEN_FILES_SETTING)) == 0:
        spark.conf.set(OPEN_FILES_SETTING, str(OPEN_FILES))


def side_by_side(job: Callable[[Item], Result], items: Iterable[Item]) -> list[Result]:
    """The results of ``job`` for each item, in their order; the jobs run at the same time.

    For jobs that do not depend on each other: while the last tasks of one are busy with its largest
    files, the others use the rest of the cluster. The first failure is raised once all have ended.
    """
    with ThreadPoolExecutor(JOBS_AT_ONCE) as pool:
        return list(pool.map(job, items))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names for checkpoints.

    It comes from the SparkContext (``spark.checkpoint.dir``). A local session
    without one takes a fresh local folder; a cluster, whose machines would not
    see that folder, must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured and not sc.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        current = configured or tempfile.mkdtemp(prefix="meterline-ckpt-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/meterline/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used for intermediate results (per-file means, iterative state) that are
    read several times; reliable checkpoints survive executor loss. The plan
    is cached while the checkpoint is written, so it is computed once rather
    than once for the eager count and again for the checkpoint files.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
