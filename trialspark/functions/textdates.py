"""Dates held as text in three layouts, recognised and shifted with native expressions.

A value is recognised when the whole text is a real calendar date in one of the layouts
below, tried in order.  The layout that read a value also prints the shifted result, so
day and month come out zero-padded and month names title-cased.  Two-digit years 69-99
mean 19yy and 00-68 mean 20yy.  The day may carry one leading space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text-date layouts, in the order they are tried: (name, whole-value guard as a Java
# regex, Spark parse pattern, Spark print pattern).  The guards keep Spark's parser to
# exactly the inputs the layouts allow (no four-digit years with slashes, no year 0000,
# no trailing text); ``\z`` anchors at the very end of the value.
TEXT_DATE_LAYOUTS = (
    ("dmy2", r"^( [1-9]|\d{1,2})/\d{1,2}/\d\d\z", "d/M/yy", "dd/MM/yy"),
    ("iso", r"^(?!0000)\d{4}-\d{1,2}-( [1-9]|\d{1,2})\z", "yyyy-M-d", "yyyy-MM-dd"),
    ("dmon", r"^( [1-9]|\d{1,2})-[A-Za-z]{3}-(?!0000)\d{4}\z", "d-MMM-yyyy", "dd-MMM-yyyy"),
)

# Two-digit years from this one upward belong to the previous century (69 -> 1969).
PIVOT_YEAR = 2069


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (no-break spaces included)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def _without_day_space(c: Column) -> Column:
    return F.regexp_replace(c, r"^ ", "")


def parse_layout(c: Column, layout: tuple) -> Column:
    """The date ``c`` denotes in one layout, or NULL when it is not a real date in it."""
    name, guard, parse, _ = layout
    d = F.try_to_date(_without_day_space(c), parse)
    if name == "dmy2":
        d = F.when(F.year(d) >= PIVOT_YEAR, F.add_months(d, -1200)).otherwise(d)
    return F.when(c.rlike(guard), d)


def parse_text_date(c: Column) -> Column:
    """The date a recognised text value denotes; NULL for NULL, '' and unrecognised text."""
    return F.coalesce(*[parse_layout(c, layout) for layout in TEXT_DATE_LAYOUTS])


def text_date_layout(c: Column) -> Column:
    """Layout label of a value: 'null', 'empty', 'dmy2', 'iso', 'dmon' or 'other'."""
    expr = F.when(c.isNull(), F.lit("null")).when(c == "", F.lit("empty"))
    for layout in TEXT_DATE_LAYOUTS:
        expr = expr.when(parse_layout(c, layout).isNotNull(), F.lit(layout[0]))
    return expr.otherwise(F.lit("other"))


def is_recognised(c: Column) -> Column:
    """True when the text is a real date in one of the layouts (NULL for NULL input)."""
    return parse_text_date(c).isNotNull()


def is_bad_text_date(c: Column) -> Column:
    """True for non-NULL, non-empty text that the shift cannot read (never NULL)."""
    return F.coalesce(c.isNotNull() & (c != "") & ~is_recognised(c), F.lit(False))


def _shift_checked(c: Column, days: int) -> Column:
    """The shift with an explicit check that the result stays within years 1-9999."""
    shifted = []
    for layout in TEXT_DATE_LAYOUTS:
        moved = F.date_add(parse_layout(c, layout), days)
        ok = (F.year(moved) >= 1) & (F.year(moved) <= 9999)
        shifted.append(F.when(ok, F.date_format(moved, layout[3])))
    return F.coalesce(*shifted, c)


def shift_text_date(c: Column, days: int = 5) -> Column:
    """Move a text date ``days`` later, keeping its layout.

    NULL and '' give NULL.  Unrecognised text, and dates that would leave years 1-9999,
    are returned unchanged.  Each layout parses a value at most once; only values naming
    year 9999 or 0001 (the only ones a shift can push out of range) take the checked path.
    """
    fast = F.coalesce(*[F.date_format(F.date_add(parse_layout(c, layout), days), layout[3])
                        for layout in TEXT_DATE_LAYOUTS], c)
    edge = c.rlike(r"(^|\D)(9999|0001)(\D|$)")
    return (F.when(c.isNull() | (c == ""), F.lit(None).cast("string"))
            .when(edge, _shift_checked(c, days)).otherwise(fast))


def iso_prefix_date(c: Column) -> Column:
    """Date of ISO text that starts with yyyy-mm-dd (time of day ignored) or is exactly yyyy-mm.

    Anything else, including impossible days, gives NULL.
    """
    full = F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}"), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))
    month = F.when(c.rlike(r"^\d{4}-\d{2}\z"), F.try_to_date(F.concat(c, F.lit("-01")), "yyyy-MM-dd"))
    return F.coalesce(full, month)


def strict_iso_date(c: Column) -> Column:
    """Date of text that is exactly yyyy-mm-dd after trimming white space; NULL otherwise."""
    t = strip_ws(c)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(t, "yyyy-MM-dd"))
