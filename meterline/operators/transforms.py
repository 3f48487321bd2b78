"""Row-local DataFrame transforms the cleaning recipes are built from.

Each returns a new DataFrame with one ``withColumns`` projection (no job, no
shuffle) and keeps every row. Column names are matched as given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions import columns as C


def parse_timestamps(df: DataFrame, cols: list[str]) -> DataFrame:
    """Convert columns to session timestamps in place, with no format string.

    Zone-less times keep their wall clock; malformed text becomes NULL.
    """
    types = dict(df.dtypes)
    return df.withColumns({c: C.as_timestamp(c, types[c]) for c in cols}) if cols else df


def fill_constants(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace NULL (and NaN in floating columns) of numeric columns by constants."""
    types = dict(df.dtypes)
    return df.withColumns({c: C.fill_missing(c, types[c], v) for c, v in values.items()}) if values else df


def zero_to_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """An exact 0 becomes NULL in each column; negatives stay."""
    return df.withColumns({c: C.zero_to_null(c) for c in cols}) if cols else df


# All text that Spark reads as a floating-point number has a digit or one of these names.
MAYBE_NUMBER = "(?i)[0-9]|nan|inf"


def cast_columns(df: DataFrame, cols: list[str], to: str = "float") -> DataFrame:
    """Cast columns in place; text that is not a number becomes NULL.

    Each failed attempt to read text as a number raises and catches an error inside Spark, which takes
    longer than the rest of a row's cleaning, so flags such as Y and N are not tried.
    """
    types = dict(df.dtypes)

    def cast(c: str) -> Column:
        if types.get(c) == "string" and to in ("float", "double"):
            return F.when(F.col(c).rlike(MAYBE_NUMBER), F.col(c).try_cast(to))
        return F.col(c).try_cast(to)

    return df.withColumns({c: cast(c) for c in cols}) if cols else df
