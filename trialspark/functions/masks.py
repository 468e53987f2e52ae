"""The five de-identification masks as native column expressions.

``encrypt``     lower-case hex SHA-256 of the value's text; NULL and '' give NULL
``skew``        dates move a fixed number of days; text dates keep their layout
``generalize``  a number becomes its ten-year band, 47 -> '40-49'
``redact``      any non-NULL value becomes ''; NULL stays NULL
``recode``      'M' -> 'Male', 'F' -> 'Female', anything else NULL

The hash is unsalted, so equal ids hash equally and masked tables still join; that also
means a short id can be guessed.  A constant shift can be undone.  These masks reduce
exposure; they do not by themselves make data anonymous.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .casts import text_to_decimal
from .textdates import is_bad_text_date, parse_text_date, shift_text_date

# What a rule name does to a column of a given type, where it differs from the plain masks.
Masks = Mapping[str, Callable[[Column, T.DataType], Column]]

# The rule names a masking rules table may use, exactly as written there.
KNOWN_MASKS = ("encrypt", "skew", "generalize", "redact", "recode")

# Sex codes the recode mask understands, and what they become.
SEX_CODES = {"M": "Male", "F": "Female"}

SHIFT_DAYS = 5
BAND_WIDTH = 10


def hash_text(c: Column) -> Column:
    """Lower-case hex SHA-256 of the value's UTF-8 text; NULL for NULL or ''."""
    return F.sha2(F.nullif(c.cast("string"), F.lit("")), 256)


def redact(c: Column) -> Column:
    """'' for any non-NULL value, NULL for NULL; always a string."""
    return F.when(c.isNotNull(), F.lit(""))


def recode(c: Column, mapping: dict[str, str] | None = None) -> Column:
    """Map codes exactly (case and spaces matter); anything else, NULL included, gives NULL."""
    mapping = mapping or SEX_CODES
    text = c.cast("string")
    expr = None
    for code, label in mapping.items():
        expr = (F.when(text == code, F.lit(label)) if expr is None
                else expr.when(text == code, F.lit(label)))
    return expr


def is_bad_code(c: Column, mapping: dict[str, str] | None = None) -> Column:
    """True when ``c`` is not exactly one of the codes (NULL included)."""
    mapping = mapping or SEX_CODES
    return F.coalesce(~c.cast("string").isin(list(mapping)), F.lit(True))


def truncated_integer(c: Column, dtype: T.DataType) -> Column:
    """The value as a whole number truncated toward zero; text is read as a decimal number."""
    if isinstance(dtype, T.StringType):
        return text_to_decimal(c).try_cast("bigint")
    if isinstance(dtype, (T.NumericType, T.BooleanType)):
        return c.try_cast("bigint")
    return F.lit(None).cast("bigint")


def band(c: Column, dtype: T.DataType = T.LongType(), width: int = BAND_WIDTH) -> Column:
    """Band label 'lo-hi' with lo = floor(t / width) * width and hi = lo + width - 1.

    ``t`` is the value truncated toward zero, so 49.9 gives '40-49', -5 gives '-10--1'
    and 105 gives '100-109'.  NULL and unreadable values give NULL.
    """
    # As decimals, the bounds of the last bands do not overflow.
    t = truncated_integer(c, dtype).cast("decimal(20,0)")
    lo = t - F.pmod(t, F.lit(width).cast("decimal(20,0)"))
    return F.concat(lo.cast("string"), F.lit("-"), (lo + F.lit(width - 1)).cast("string"))


def shift(c: Column, dtype: T.DataType, days: int = SHIFT_DAYS) -> Column:
    """Move a date, timestamp or text date ``days`` later; typed dates stay dates."""
    if isinstance(dtype, T.DateType):
        return F.date_add(c, days)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.timestamp_add("DAY", F.lit(days), c)
    text = c if isinstance(dtype, T.StringType) else c.cast("string")
    return shift_text_date(text, days)


def result_type(rule: str, dtype: T.DataType) -> T.DataType:
    """The type a column has after a mask."""
    if rule == "skew" and isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return dtype
    return T.StringType()


def keyed_hash(c: Column, key: str) -> Column:
    """Lower-case hex HMAC-SHA-256 of the value's UTF-8 text under ``key``; NULL for NULL.

    Without the key, ids cannot be guessed by hashing all possible ones. The key's padded
    forms are constants of the query plan, so do not publish plans.
    """
    block = key.encode()
    block = (block if len(block) <= 64 else hashlib.sha256(block).digest()).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in block)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, c.cast("string").cast("binary")), 256))), 256)


def secret_days(subject: Column, key: str) -> Column:
    """A subject's own number of days, 1 to 365, which only the holder of ``key`` can work out."""
    return 1 + F.conv(F.substring(keyed_hash(subject, key), 1, 8), 16, 10).cast("long") % 365


def move_earlier(c: Column, dtype: T.DataType, days: Column) -> Column:
    """Move dates and timestamps ``days`` earlier; text dates become ISO text, and other text NULL.

    Unreadable text is not kept, as it could show the true date.
    """
    if isinstance(dtype, T.DateType):
        return F.date_sub(c, days.cast("int"))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.timestamp_add("DAY", -days, c)
    return F.date_sub(parse_text_date(c.cast("string")), days.cast("int")).cast("string")


def keyed_masks(id_key: str, days: Column) -> Masks:
    """``encrypt`` as a keyed hash ('' gives NULL) and ``skew`` by ``days`` that differ from subject to subject."""
    return {"encrypt": lambda c, dtype: keyed_hash(F.nullif(c.cast("string"), F.lit("")), id_key),
            "skew": lambda c, dtype: move_earlier(c, dtype, days)}


def apply_mask(rule: str, c: Column, dtype: T.DataType, masks: Masks | None = None) -> Column:
    """Apply the named mask, or what ``masks`` has for it, to a column of type ``dtype``."""
    if masks and rule in masks:
        return masks[rule](c, dtype)
    if rule == "encrypt":
        return hash_text(c)
    if rule == "skew":
        return shift(c, dtype)
    if rule == "generalize":
        return band(c, dtype)
    if rule == "redact":
        return redact(c)
    if rule == "recode":
        return recode(c)
    raise ValueError(f"unknown mask {rule!r}")


def bad_input(rule: str, c: Column, dtype: T.DataType) -> Column | None:
    """Predicate for values the strict form of a mask refuses, or None when it refuses nothing.

    recode refuses anything but exactly 'M' or 'F' (NULL included); skew on text refuses
    non-empty text in no recognised layout.
    """
    if rule == "recode":
        return is_bad_code(c)
    if rule == "skew" and not isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        text = c if isinstance(dtype, T.StringType) else c.cast("string")
        return is_bad_text_date(text)
    return None

