"""The cleaning recipe, interpreted from a ``FeedSpec``.

``clean_trips`` keeps every row. Its only cross-row values are the per-file
means used to fill missing speeds and passenger counts (yellow and green). A
file is all rows sharing ``source_file``; the means are one small aggregate
(one row per file) joined back to the trips. The join is broadcast only after
the aggregate is materialised and its row count checked, so the large side is
never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.feeds import FeedSpec
from meterline.functions import columns as C
from meterline.operators.transforms import cast_columns, fill_constants, parse_timestamps
from meterline.session import cut_lineage, use_utc

# The per-file means table has one row per source file. Above this many rows it
# is joined by shuffle instead of broadcast.
BROADCAST_MAX_ROWS = 200_000

SPEED_FILL = "__speed_fill"
PASSENGER_FILL = "__passenger_fill"
FILE_KEY = "__file"


class MissingColumnsError(ValueError):
    """Raised before anything is written when inputs lack recipe columns."""

    def __init__(self, missing: dict[str, list[str]]):
        self.missing = missing
        detail = "; ".join(f"{where}: {', '.join(cols)}" for where, cols in missing.items())
        super().__init__(f"missing required columns -- {detail}")


def missing_columns(columns: list[str], spec: FeedSpec) -> list[str]:
    """Recipe columns absent from ``columns``; names match ignoring case."""
    present = {c.lower() for c in columns}
    return [c for c in spec.required if c.lower() not in present]


def conform_columns(df: DataFrame, spec: FeedSpec, where: str = "input") -> DataFrame:
    """Rename recipe columns to the recipe's spelling; raise if any is absent."""
    missing = missing_columns(df.columns, spec)
    if missing:
        raise MissingColumnsError({where: missing})
    wanted = {c.lower(): c for c in (*spec.required, *spec.derived)}
    renames = {c: wanted[c.lower()] for c in df.columns if c.lower() in wanted and wanted[c.lower()] != c}
    return df.withColumnsRenamed(renames) if renames else df


def prepare_trips(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Row-local part of the recipe: parse times, fill zeros, derive duration and speed.

    No cross-row value is used; the result has the input's columns followed by
    ``trip_duration`` and, for imputing feeds, ``average_speed``, all before
    the float cast. The session zone is pinned to UTC first: zone-less trip
    times are wall-clock times, and a zone with daylight saving would stretch
    or shrink durations across its clock changes.
    """
    use_utc(df.sparkSession)
    df = conform_columns(df, spec)
    df = parse_timestamps(df, list(spec.timestamps))
    df = fill_constants(df, {c: 0 for c in spec.fill_zero})
    duration = C.epoch_minutes(spec.pickup, spec.dropoff)
    if spec.zero_duration_is_null:
        duration = C.zero_to_null(duration)
    df = df.withColumn("trip_duration", duration)
    if spec.impute:
        df = df.withColumn("average_speed", C.zero_to_null(C.speed(spec.distance, "trip_duration")))
    return df


def file_means(prepared: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row per source file: the speed and truncated passenger means it fills in.

    NaN is treated as missing. A file without a usable value gets NULL.
    Also counts the rows each fill reaches.
    """
    types = dict(prepared.dtypes)
    speed_missing = C.is_missing("average_speed", types["average_speed"])
    pass_missing = C.is_missing(spec.passenger, types[spec.passenger])
    speed_value = F.when(~speed_missing, F.col("average_speed"))
    pass_value = F.when(~pass_missing, F.col(spec.passenger).cast("double"))
    return prepared.groupBy(F.col(spec.source).alias(FILE_KEY)).agg(
        F.avg(speed_value).alias(SPEED_FILL),
        F.avg(pass_value).cast("long").alias(PASSENGER_FILL),
        F.count(F.lit(1)).alias("rows"),
        C.count_if(speed_missing).alias("speed_missing"),
        C.count_if(pass_missing).alias("passengers_missing"),
    )


def checked_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Materialise ``small`` and mark it for broadcast only if its row count allows."""
    return broadcast_if_small(cut_lineage(small), max_rows)


def broadcast_if_small(materialised: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark an already materialised frame for broadcast only if its row count allows."""
    return F.broadcast(materialised) if materialised.count() <= max_rows else materialised


def finish_trips(prepared: DataFrame, spec: FeedSpec, means: DataFrame | None = None) -> DataFrame:
    """Fill from per-file means (imputing feeds) and cast to the published types."""
    out_cols = [c for c in prepared.columns]
    df = prepared
    if spec.impute:
        if means is None:
            means = file_means(prepared, spec)
        means = means.select(FILE_KEY, SPEED_FILL, PASSENGER_FILL)
        df = df.join(means, df[spec.source].eqNullSafe(means[FILE_KEY]), "left")
        types = dict(prepared.dtypes)
        df = df.withColumns({
            "average_speed": F.when(C.is_missing("average_speed", "double"), F.col(SPEED_FILL))
                              .otherwise(F.col("average_speed")),
            spec.passenger: F.when(C.is_missing(spec.passenger, types[spec.passenger]),
                                   F.col(PASSENGER_FILL).cast(types[spec.passenger]))
                             .otherwise(F.col(spec.passenger)),
        })
    df = cast_columns(df, list(spec.cast_float), "float")
    return df.select(*out_cols)


def clean_trips(df: DataFrame, spec: FeedSpec, *, broadcast_means: bool = True) -> DataFrame:
    """The full recipe for one feed: one output row per input row.

    With ``broadcast_means`` the per-file means are computed first (a scan of
    four columns), checked for size and broadcast; otherwise they stay lazy and
    the optimizer chooses the join.
    """
    prepared = prepare_trips(df, spec)
    means = None
    if spec.impute and broadcast_means:
        means = checked_broadcast(file_means(prepared, spec))
    return finish_trips(prepared, spec, means)


def report_columns(df: DataFrame, spec: FeedSpec, columns: list[str]) -> DataFrame:
    """Cleaned values of row-local columns only (times parsed, casts applied).

    Reports that read only times and amounts need none of the per-file means,
    so they skip that aggregate entirely. Values equal ``clean_trips``'s.
    """
    prepared = prepare_trips(df, spec)
    return cast_columns(prepared, [c for c in columns if c in spec.cast_float], "float").select(*columns)
