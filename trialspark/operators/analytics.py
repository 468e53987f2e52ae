"""Summaries and row selections used by the demographics report and its relatives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.masks import SHIFT_DAYS
from ..functions.textdates import iso_prefix_date


def as_number(df: DataFrame, column: str):
    """The column itself, or for text the number it holds; other text, such as an age band, gives NULL."""
    c = F.col(column)
    return c.try_cast("double") if isinstance(df.schema[column].dataType, T.StringType) else c


def mean_by(df: DataFrame, by: str | Sequence[str] = "race", value: str = "age",
            alias: str = "avg_age") -> DataFrame:
    """Mean of ``value`` per group; NULL values are ignored and a NULL key is its own group."""
    keys = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*keys).agg(F.avg(as_number(df, value)).alias(alias))


def total(df: DataFrame, value: str = "age", alias: str = "total_age") -> DataFrame:
    """Global sum as one row; an empty input gives one NULL row."""
    return df.agg(F.sum(as_number(df, value)).cast("bigint").alias(alias))


def cohort(df: DataFrame, older_than: int = 70, race: str = "Asian",
           age_col: str = "age", race_col: str = "race") -> DataFrame:
    """Rows with ``age > older_than`` and race exactly ``race``; NULLs are out.

    A plain conjunction of comparisons, so both predicates reach the Parquet scan.
    """
    return df.where((as_number(df, age_col) > older_than) & (F.col(race_col) == race))


def shift_dates(df: DataFrame, column: str, days: int = SHIFT_DAYS) -> DataFrame:
    """Move a date column ``days`` later in place; NULL stays NULL."""
    return df.withColumn(column, F.date_add(F.col(column), days))


def as_date(df: DataFrame, column: str):
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, T.DateType):
        return c
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(c)
    return iso_prefix_date(c.cast("string"))


def days_between(df: DataFrame, start: str = "rfstdtc", end: str = "rfendtc",
                 alias: str = "date_diff") -> DataFrame:
    """Append ``end - start`` in days (negative when end is earlier; no +1).

    Text is read as ISO: yyyy-mm-dd with any time of day ignored, or yyyy-mm as the 1st of
    the month; anything else gives NULL.
    """
    return df.withColumn(alias, F.datediff(as_date(df, end), as_date(df, start)))


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` the result is repeatable (a top-n, not a sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep each row of a Parquet table with probability ``fraction``; same seed, same files, same rows.

    The choice is a hash of the seed, the file's name and the row's number in the file.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return df.where(F.pmod(place, F.lit(1_000_000)) < fraction * 1_000_000)
