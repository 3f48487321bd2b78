"""Command line: publish landed files, or run a job and save its result.

    python -m meterline.cli etl --out /warehouse/run-7 /landing/yellow_tripdata/*.parquet
    python -m meterline.cli etl --out /warehouse --database trips /landing/yellow_tripdata/*.parquet
    python -m meterline.cli sync --out /warehouse --database trips /data/trips /landing
    spark-submit --py-files meterline.zip meterline/cli.py job daily_trips_fare_2019 /data/trips /reports/daily

``etl`` routes, cleans, publishes and exports the given landed files and prints
what went where; with ``--database`` the tables also get their names there. ``sync``
reads the notifications in a folder of tables and brings the named tables in step with the
landing area. ``job`` runs one of the jobs below over the tables in a
folder and writes its result as Parquet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from meterline.plans import estimates, etl, fleet, listing, models, objects, quality, trip_reports, warehouse
from meterline.sources.tables import read_table

# Table readers that share the (spark, root) signature but are not jobs.
NOT_JOBS = {"pages_table", "loaded_source_files"}

# Every function of the job modules that takes (spark, root), by name.
JOBS = {
    name: getattr(module, name)
    for module in (trip_reports, fleet, quality, estimates, models, listing, objects, warehouse)
    for name in dir(module)
    if not name.startswith("_") and name not in NOT_JOBS and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
    and getattr(module, name).__code__.co_varnames[:2] == ("spark", "root")
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="meterline")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("etl", help="publish landed trip files")
    run.add_argument("--out", required=True, help="folder for tables and CSV exports")
    run.add_argument("--database", help="catalog database that names the tables")
    run.add_argument("paths", nargs="+", help="landed Parquet files")
    sync = sub.add_parser("sync", help="load new landed files and remove those that are gone")
    sync.add_argument("--out", required=True, help="folder for tables and CSV exports")
    sync.add_argument("--database", required=True, help="catalog database that names the tables")
    sync.add_argument("root", help="folder holding object_events.parquet")
    sync.add_argument("landing", help="folder of the landed files")
    job = sub.add_parser("job", help="run a job over a folder of tables and save the result")
    job.add_argument("name", choices=sorted(JOBS))
    job.add_argument("root", help="folder holding <table>.parquet")
    job.add_argument("out", help="where to write the result as Parquet")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"meterline-{args.command}").getOrCreate()
    if args.command == "etl":
        load = warehouse.load_tables if args.database else etl.run_etl
        load(spark, args.paths, args.out, *filter(None, [args.database])).show(truncate=False)
    elif args.command == "sync":
        events = read_table(spark, args.root, "object_events")
        warehouse.sync_tables(spark, events, args.landing, args.out, args.database).show(truncate=False)
    else:
        JOBS[args.name](spark, args.root).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
