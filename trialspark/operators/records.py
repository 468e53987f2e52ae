"""Record-level operators: current versions, exact copies and distinct rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def latest_by(df: DataFrame, keys: Sequence[str], order_col: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``, restricted to ``columns``.

    Written as a ``max_by`` aggregate rather than a ranking window so Spark reduces each
    key map-side before the shuffle; a key holding a large share of the rows then costs
    one partial result per map task instead of one oversized sort partition.  Only the
    keys and ``columns`` (default: all) enter the aggregate, so the scan reads nothing
    else.  Rows equal in the keys and ``order_col`` must be identical for the choice to be
    deterministic.
    """
    out_cols = list(columns) if columns else list(df.columns)
    keep = [c for c in out_cols if c not in keys]
    order = F.col(order_col)
    ranked = F.max_by(F.struct(*[F.col(c) for c in keep]), F.struct(order.isNotNull(), order))
    latest = df.groupBy(*keys).agg(ranked.alias("_row"))
    return latest.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in out_cols])


def row_digest(df: DataFrame):
    """SHA-256 of a row's canonical JSON form: equal rows (NULL equal to NULL) give equal digests.

    Floating columns have -0.0 folded into 0.0 first, as Spark's own grouping does.
    """
    def canonical(field):
        c = F.col(field.name)
        if isinstance(field.dataType, T.TimestampType):  # JSON would cut it to milliseconds
            return F.unix_micros(c).alias(field.name)
        return (c + F.lit(0.0)).alias(field.name) if isinstance(field.dataType, (T.FloatType, T.DoubleType)) else c

    return F.sha2(F.to_json(F.struct(*[canonical(f) for f in df.schema.fields])), 256)


def duplicate_stats(df: DataFrame) -> DataFrame:
    """``n_rows`` and ``n_distinct`` (all columns compared, NULL equal to NULL) in one shuffle.

    Rows are grouped by their digest, so the shuffle moves 32 bytes per row rather than
    whole rows (long free-text columns included).
    """
    per_row = df.groupBy(row_digest(df).alias("_d")).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
                       F.count(F.lit(1)).cast("bigint").alias("n_distinct"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact duplicate rows collapsed to one."""
    return df.distinct()

