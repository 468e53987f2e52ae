"""Casts that never fail the job: a value that cannot be cast becomes NULL.

Spark 4 runs with ANSI mode on, where a plain ``cast`` of bad text raises; these helpers
use guards and ``try_`` functions instead of changing the caller's session.  Text is
stripped of surrounding white space before numbers and dates are read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .textdates import strict_iso_date, strip_ws

# A decimal number as text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# A whole number as text: optional sign and digits only.
WHOLE_TEXT = r"^[+-]?\d+\z"


def text_to_decimal(c: Column) -> Column:
    """Text read as a decimal number (double); NULL when it is not one."""
    t = strip_ws(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def text_to_whole(c: Column, dtype: str = "int") -> Column:
    """Text read as a whole number ('0207' gives 207); NULL for anything else or on overflow."""
    t = strip_ws(c)
    return F.when(t.rlike(WHOLE_TEXT), t.try_cast(dtype))


def _is_numeric(t: T.DataType) -> bool:
    return isinstance(t, T.NumericType)


def _is_integral(t: T.DataType) -> bool:
    return isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))


def safe_cast(c: Column, src: T.DataType, dst: T.DataType) -> Column:
    """Cast ``c`` from ``src`` to ``dst``; values (or whole type pairs) that cannot be cast give NULL.

    * text to integers: whole numbers only; text to fractional types: decimal numbers
    * text to date: exactly yyyy-mm-dd; text to timestamp: Spark's own text form
    * fractional to integers truncate toward zero; date to timestamp gives midnight
    * anything to text uses Spark's text form (booleans give 'true'/'false')
    """
    if src == dst:
        return c
    if isinstance(dst, T.StringType):
        return c.cast("string")
    if isinstance(src, T.StringType):
        if _is_integral(dst):
            return text_to_whole(c, dst.simpleString())
        if _is_numeric(dst):
            return text_to_decimal(c).try_cast(dst)
        if isinstance(dst, T.DateType):
            return strict_iso_date(c)
        if isinstance(dst, (T.TimestampType, T.TimestampNTZType)):
            return strip_ws(c).try_cast(dst)
        if isinstance(dst, T.BooleanType):
            return strip_ws(c).try_cast(dst)
        return F.lit(None).cast(dst)
    if _is_numeric(src) and _is_numeric(dst):
        return c.try_cast(dst)
    if isinstance(src, T.BooleanType) and _is_numeric(dst):
        return c.try_cast(dst)
    if isinstance(src, T.DateType) and isinstance(dst, T.TimestampType):
        # Midnight UTC of the date, whatever the session time zone.
        return F.timestamp_seconds(F.unix_date(c).cast("bigint") * 86400)
    if isinstance(src, T.DateType) and isinstance(dst, T.TimestampNTZType):
        return c.cast(dst)
    if isinstance(src, (T.TimestampType, T.TimestampNTZType)) and isinstance(dst, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return c.cast(dst)
    return F.lit(None).cast(dst)


def cast_fails(c: Column, src: T.DataType, dst: T.DataType) -> Column:
    """True when a non-NULL value becomes NULL under :func:`safe_cast`."""
    return c.isNotNull() & safe_cast(c, src, dst).isNull()
