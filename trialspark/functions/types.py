"""Choosing one Spark type for a column from the database type names it has across tables.

The ladder is a precedence order, not lossless widening: the first step whose names the
set contains decides, so integer beats double precision and date beats text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spellings mapped to the ladder's own names before resolution, when aliasing is on.
TYPE_ALIASES = {
    "character varying": "text",
    "varchar": "text",
    "timestamp without time zone": "timestamp",
    "timestamp with time zone": "timestamp",
}

# The ladder: (type names that trigger the step, resulting Spark type), first match wins;
# a set matching no step resolves to string.
TYPE_LADDER = (
    (("timestamp",), "timestamp"),
    (("date",), "date"),
    (("varchar", "text"), "string"),
    (("integer",), "int"),
    (("double precision", "numeric"), "double"),
)
LADDER_FALLBACK = "string"

SPARK_TYPES = {"timestamp": T.TimestampType(), "date": T.DateType(), "string": T.StringType(),
               "int": T.IntegerType(), "double": T.DoubleType()}


def alias_type(c: Column) -> Column:
    """Map database spellings onto the ladder's names; other names pass unchanged."""
    expr = None
    for name, alias in TYPE_ALIASES.items():
        expr = F.when(c == name, F.lit(alias)) if expr is None else expr.when(c == name, F.lit(alias))
    return expr.otherwise(c)


def _member_of(names):
    return lambda t: t.isin(list(names))


def resolve_type(types: Column) -> Column:
    """Spark type name chosen by the ladder for an array of type names (whole names, exact)."""
    expr = None
    for names, result in TYPE_LADDER:
        hit = F.exists(types, _member_of(names))
        expr = F.when(hit, F.lit(result)) if expr is None else expr.when(hit, F.lit(result))
    return expr.otherwise(F.lit(LADDER_FALLBACK))


def lossy(types: Column, spark_type: Column) -> Column:
    """True when the chosen type can lose values: fractions forced to int, or text to a date/timestamp."""
    fractional = F.exists(types, lambda t: t.isin("double precision", "numeric"))
    textual = F.exists(types, lambda t: t.isin("text", "varchar"))
    return ((fractional & (spark_type == "int"))
            | (textual & spark_type.isin("date", "timestamp")))


def resolve_type_name(types, aliases: bool = False) -> str:
    """The ladder's choice for a collection of type names already on the driver (metadata)."""
    names = {TYPE_ALIASES.get(t, t) if aliases else t for t in types}
    for step, result in TYPE_LADDER:
        if names & set(step):
            return result
    return LADDER_FALLBACK
