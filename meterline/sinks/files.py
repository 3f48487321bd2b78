"""Writers that replace by source file, so a rerun leaves exactly one copy.

The cleaned table is Parquet partitioned by ``source_file``; a write replaces
only the partitions of the files it carries (dynamic partition overwrite) and
never the whole table. The CSV export is one headed CSV per source file under
the feed's folder, replaced the same way.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterline.functions import columns as C
from meterline.session import scratch_path

CSV_FOLDER_COLUMN = "folder"
CSV_FILE_COLUMN = "file"
BATCH_COLUMN = "batch_id"


def write_table(df: DataFrame, path: str, source: str = "source_file", replace_source: bool = True,
                batch: int | None = None) -> None:
    """Append ``df`` to the Parquet table at ``path``, partitioned by source file.

    With ``replace_source`` the partitions of the files in ``df`` are replaced
    (a reload or a retried batch leaves one copy); without it rows are appended.
    A table filled in numbered batches keeps each batch's rows of a file apart,
    so that a repeated batch replaces only its own.
    """
    keys = [source]
    if batch is not None:
        df, keys = df.withColumn(BATCH_COLUMN, F.lit(batch)), [source, BATCH_COLUMN]
    writer = df.write.format("parquet").partitionBy(*keys)
    if replace_source:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.save(path)


def write_catalog_table(df: DataFrame, table: str, source: str = "source_file", replace_source: bool = True) -> None:
    """Append ``df`` to the catalog table ``table``, creating it (partitioned by source file) if needed.

    An existing table is written with ``insertInto``, which matches columns by
    position, so ``df`` is first put in the table's column order; with
    ``replace_source`` the session's partition overwrite mode is dynamic for
    the write, so only the partitions of the files in ``df`` are replaced.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        df.write.format("parquet").partitionBy(source).saveAsTable(table)
        return
    ordered = df.select(*spark.table(table).columns)
    if not replace_source:
        ordered.write.insertInto(table)
        return
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        ordered.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, previous)


def read_published(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a published table back with its declared schema and column order."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*schema.fieldNames())


def write_source_files(df: DataFrame, folder: str, source: str = "source_file") -> list[str]:
    """Write each source file's rows as one Parquet file at ``<folder>/<source_file>``; return the paths, sorted.

    ``source_file`` itself is not stored in the file: it is the file's path. Spark writes the files; they
    are then renamed within the shared file system, which moves no data and shows a file only when it
    is whole. A file that an earlier try has already put in its place is left there.
    """
    spark = df.sparkSession
    stage = scratch_path(spark, "stage")
    # Had a join already dealt the rows out by the column itself, Spark would not do so again, and might
    # since have split a file among tasks; dealt out by its hash, each file surely comes to one task.
    df.repartition(F.xxhash64(source)).write.partitionBy(source).parquet(stage)
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(stage).getFileSystem(spark._jsc.hadoopConfiguration())
    paths = []
    for part_folder in files.listStatus(path(stage)):
        key, _, name = part_folder.getPath().getName().partition("=")
        if key != source:
            continue
        (part,) = [f.getPath() for f in files.listStatus(part_folder.getPath())]  # one task wrote all of its rows
        target = path(f"{folder}/{unquote(name)}")
        files.mkdirs(target.getParent())
        if not files.exists(target) and not files.rename(part, target):
            raise OSError(f"cannot move {part} to {target}")
        paths.append(f"{folder}/{unquote(name)}")
    return sorted(paths)


def csv_key(source) -> dict:
    """The partition columns that name a source file's export: its folder and its stem.

    They are worked out for every row, so the name is cut by plain search, not by patterns.
    """
    name = C.file_name(source)
    folder = C.without_last(source, name)
    return {CSV_FOLDER_COLUMN: F.when(folder != "", folder).otherwise("."), CSV_FILE_COLUMN: C.file_stem(name)}


def write_csv_per_file(df: DataFrame, folder_path: str, source: str = "source_file") -> None:
    """One headed CSV per source file under ``folder_path/folder=<folder>/file=<stem>/``.

    Rows of one file are gathered into one task so that each file's export is a
    single CSV; different files are written in parallel. An earlier export of
    the same file is replaced, others are left untouched, also those of files
    with the same name in another folder. ``source`` itself is not exported.
    """
    keys = csv_key(F.col(source))
    (df.withColumns(keys).drop(source).repartition(*keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", "true")
        .partitionBy(*keys)
        .csv(folder_path))


def count_csv_rows(spark: SparkSession, folder_path: str) -> DataFrame:
    """``folder, file, rows``: the data rows that each exported CSV under ``folder_path`` holds."""
    schema = f"value string, {CSV_FOLDER_COLUMN} string, {CSV_FILE_COLUMN} string"
    return (spark.read.schema(schema).text(folder_path).groupBy(CSV_FOLDER_COLUMN, CSV_FILE_COLUMN)
            .agg((F.count(F.lit(1)) - F.count_distinct("_metadata.file_path")).alias("rows")))
