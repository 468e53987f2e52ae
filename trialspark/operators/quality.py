"""Data-quality measures: value checks, text-date layout profiles and strict-mode guards.

Every check is an aggregate computed by Spark over the whole table; only counts come back
to the driver, never cell values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.masks import is_bad_code
from ..functions.textdates import is_bad_text_date, text_date_layout


class DataQualityError(RuntimeError):
    """A strict check found values it refuses; the message carries counts only."""


def unpivot_columns(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, value) rows for the given text columns, in one scan."""
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    return df.select(F.lit(table).alias("table_name"), F.inline(F.array(*pairs)))


def layout_profile(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Rows per (table, column, layout) of text-date columns."""
    cells = unpivot_columns(df, table, columns)
    return (cells.groupBy("table_name", "column_name", text_date_layout(F.col("value")).alias("layout"))
            .agg(F.count(F.lit(1)).alias("n")))


def text_date_check(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Per column: rows and those whose non-empty text is in no recognised date layout."""
    bad = [F.count_if(is_bad_text_date(F.col(c).cast("string"))).alias(f"_{i}") for i, c in enumerate(columns)]
    counts = df.agg(F.count(F.lit(1)).alias("n_rows"), *bad)
    each = [F.struct(F.lit(c).alias("column_name"), F.col("n_rows"), F.col(f"_{i}").alias("n_bad")) for i, c in enumerate(columns)]
    return (counts.select(F.lit(table).alias("table_name"), F.inline(F.array(*each)))
            .withColumn("passed", F.col("n_bad") == 0))


def code_check(df: DataFrame, table: str, column: str) -> DataFrame:
    """Rows and those whose code is not exactly 'M' or 'F' (NULL and '' included)."""
    return (df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(is_bad_code(F.col(column))).alias("n_bad"))
            .select(F.lit(table).alias("table_name"), "n_rows", "n_bad", (F.col("n_bad") == 0).alias("passed")))


def enforce(report: DataFrame, what: str) -> DataFrame:
    """Fail when any row of a check report has ``passed`` false; the message lists counts only."""
    failed = report.where(~F.col("passed")).collect()
    if failed:
        detail = "; ".join(", ".join(f"{k}={v}" for k, v in r.asDict().items() if k != "passed") for r in failed)
        raise DataQualityError(f"{what} failed: {detail}")
    return report
