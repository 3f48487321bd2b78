"""Column expressions shared by the cleaning recipes, reports and file jobs.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``, so it
stays inside whole-stage code generation and starts no job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterline.feeds import FEEDS, URL_FEED_TOKENS


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_timestamp(c: str | Column, dtype: str) -> Column:
    """Convert a column of type ``dtype`` to a session-zone timestamp.

    Zone-less times keep their wall clock (the session zone is UTC); text is
    parsed without a format and malformed text becomes NULL.
    """
    c = col(c)
    if dtype == "timestamp":
        return c
    if dtype == "string":
        return F.try_to_timestamp(c)
    return c.try_cast("timestamp")


def epoch_minutes(start: str | Column, end: str | Column) -> Column:
    """Signed minutes between two timestamps, each end cut to whole seconds.

    ``00:00:00.9`` to ``00:00:01.1`` is one second. NULL if either end is NULL.
    """
    return (F.unix_seconds(col(end)) - F.unix_seconds(col(start))) / F.lit(60)


def epoch_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole-second difference ``end - start`` as a long."""
    return F.unix_seconds(col(end)) - F.unix_seconds(col(start))


def fractional_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Difference ``end - start`` in seconds with its fraction kept, as a double."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(1_000_000.0)


def ntz_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Fractional seconds between two zone-less or zoned timestamps."""
    return fractional_seconds_between(col(start).cast("timestamp"), col(end).cast("timestamp"))


def speed(distance: str | Column, minutes: str | Column) -> Column:
    """Distance per minute; NULL when the duration is NULL or zero."""
    return F.try_divide(col(distance), col(minutes))


def zero_to_null(c: str | Column) -> Column:
    """An exact 0 becomes NULL; negatives, NaN and NULL stay as they are."""
    c = col(c)
    return F.when(c != F.lit(0), c)


def is_missing(c: str | Column, dtype: str) -> Column:
    """NULL, or NaN for floating columns."""
    c = col(c)
    if dtype in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def fill_missing(c: str, dtype: str, value) -> Column:
    """Replace NULL (and NaN for floating columns) of a numeric column by ``value``.

    Text and other non-numeric columns are left untouched, as a typed fill
    leaves them.
    """
    numeric = dtype in ("double", "float", "bigint", "int", "smallint", "tinyint") or dtype.startswith("decimal")
    if not numeric:
        return F.col(c)
    return F.when(is_missing(c, dtype), F.lit(value).cast(dtype)).otherwise(F.col(c))


def in_year(ts: str | Column, year: int, dtype: str = "timestamp") -> Column:
    """``ts`` lies in calendar ``year``, written as a range so Parquet pushes it down.

    ``dtype`` is the column's type (``timestamp`` or ``timestamp_ntz``); the
    bounds are literals of that type so no cast wraps the column.
    """
    lo = F.lit(f"{year:04d}-01-01 00:00:00").cast(dtype)
    hi = F.lit(f"{year + 1:04d}-01-01 00:00:00").cast(dtype)
    ts = col(ts)
    return (ts >= lo) & (ts < hi)


def file_name(path: str | Column) -> Column:
    """Text after the last ``/`` (all of it when there is none), query text included."""
    return F.substring_index(col(path), "/", -1)


def without_last(text: str | Column, last: str | Column) -> Column:
    """``text`` less its last part ``last`` and the one sign before it; empty if ``last`` is all of it."""
    return F.left(col(text), F.length(col(text)) - F.length(col(last)) - F.lit(1))


def file_stem(name: str | Column) -> Column:
    """File name less its last ``.`` and what follows; the name itself without a ``.``."""
    name = col(name)
    return F.when(name.contains("."), without_last(name, F.substring_index(name, ".", -1))).otherwise(name)


def storage_key(folder: str | Column, name: str | Column, root: str | None = None) -> Column:
    """``<folder>/<file name>``, the key a file is stored under, optionally below ``root``."""
    key = F.concat(col(folder), F.lit("/"), col(name))
    return F.concat(F.lit(root.rstrip("/") + "/"), key) if root else key


def file_month(path: str | Column) -> Column:
    """``YYYY-MM`` from a file name ending in ``_YYYY-MM.parquet``; NULL otherwise."""
    m = F.regexp_extract(file_name(path), r"_(\d{4}-\d{2})\.parquet$", 1)
    return F.when(m != F.lit(""), m)


def year_month(ts: str | Column) -> Column:
    """``YYYY-MM`` of a timestamp's wall clock."""
    return F.date_format(col(ts), "yyyy-MM")


def route_feed(name: str | Column) -> Column:
    """Feed of a file from its base name: first of yellow, green, fhv_trip, fhvhv_trip.

    Case-sensitive substring test; NULL when no token occurs.
    """
    name = col(name)
    expr = None
    for spec in FEEDS:
        cond = name.contains(spec.route_token)
        expr = F.when(cond, F.lit(spec.name)) if expr is None else expr.when(cond, F.lit(spec.name))
    return expr


def classify_url(url: str | Column) -> Column:
    """Feed folder of a link: first of the four ``<feed>_tripdata`` tokens it contains."""
    url = col(url)
    expr = None
    for token in URL_FEED_TOKENS:
        cond = url.contains(token)
        expr = F.when(cond, F.lit(token)) if expr is None else expr.when(cond, F.lit(token))
    return expr


def flag_yes(c: str | Column) -> Column:
    """A Y/N flag counts as yes only when it is exactly ``Y``."""
    return F.coalesce(col(c) == F.lit("Y"), F.lit(False))


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def duration_bin(pickup: str | Column, dropoff: str | Column, width: int = 5,
                 low: int = -5, high: int = 120) -> Column:
    """Start of the ``width``-minute bin of the whole-second duration.

    Clipped to ``[low, high]``: every negative duration falls in ``low`` and
    every duration of ``high`` minutes or more in ``high``. NULL stays NULL.
    """
    minutes = epoch_minutes(pickup, dropoff)
    start = F.floor(minutes / F.lit(width)) * F.lit(width)
    clipped = F.when(start < F.lit(low), F.lit(low)).when(start > F.lit(high), F.lit(high)).otherwise(start)
    return clipped.cast("int")
