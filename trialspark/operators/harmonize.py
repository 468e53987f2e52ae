"""Stacking tables of one domain whose column names, order and types differ.

Two ways to pick the output schema:

* **fixed**: a declared schema; every input must hold all its columns (names matched
  ignoring case), extra columns are dropped;
* **inferred**: the union of the inputs' columns as a catalog lists them, one type per
  column chosen by the type ladder, absent columns padded with typed NULLs.

Each input is cast to the output schema *before* the union, so no implicit coercion
happens in between, and the union itself is a narrow ``Union`` with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.casts import cast_fails, safe_cast
from ..functions.types import SPARK_TYPES, alias_type, lossy, resolve_type
from ..sources.catalog import collect_metadata

# The unified demographics schema: one row per subject record of any study.
DEMOGRAPHICS_SCHEMA = T.StructType([
    T.StructField("USUBJID", T.StringType()),
    T.StructField("SEX", T.StringType()),
    T.StructField("AGE", T.FloatType()),
    T.StructField("AGEU", T.StringType()),
    T.StructField("DTHDT", T.DateType()),
    T.StructField("DTHFL", T.StringType()),
    T.StructField("ARM", T.StringType()),
    T.StructField("ARMCD", T.StringType()),
    T.StructField("SITEID", T.IntegerType()),
])


def match_columns(df: DataFrame, names: Sequence[str], required: bool = True) -> dict[str, str | None]:
    """Map each wanted name to the frame's column of that name ignoring case."""
    by_lower: dict[str, str] = {}
    for c in df.columns:
        by_lower.setdefault(c.lower(), c)
    found = {n: by_lower.get(n.lower()) for n in names}
    missing = [n for n, c in found.items() if c is None]
    if required and missing:
        raise ValueError(f"input lacks required columns {missing}; it has {df.columns}")
    return found


def project_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the named columns in the given order, renamed to the given spelling."""
    found = match_columns(df, names)
    return df.select(*[F.col(found[n]).alias(n) for n in names])


def cast_to_schema(df: DataFrame, schema: T.StructType, pad: bool = False) -> DataFrame:
    """Select ``schema``'s columns from ``df`` (names ignoring case), cast to its types.

    Values that cannot be cast become NULL; with ``pad`` absent columns become typed NULLs,
    otherwise a missing column is an error.
    """
    found = match_columns(df, schema.names, required=not pad)
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for field in schema.fields:
        src = found[field.name]
        expr = (F.lit(None).cast(field.dataType) if src is None
                else safe_cast(F.col(src), types[src], field.dataType))
        out.append(expr.alias(field.name))
    return df.select(*out)


def pad_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Align ``df`` to ``schema``: its own columns cast, absent ones typed NULLs."""
    return cast_to_schema(df, schema, pad=True)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """N-way UNION ALL matched on column names; duplicates kept, no source column added."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def unify_fixed(dfs: Sequence[DataFrame], schema: T.StructType = DEMOGRAPHICS_SCHEMA) -> DataFrame:
    """Stack inputs into a declared schema; each must hold every column."""
    return union_all([cast_to_schema(df, schema) for df in dfs])


def cast_failures(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Per schema column: non-NULL values and those a cast to the schema type turns NULL.

    One aggregate over the table; returns ``column_name, n_values, n_failed``.
    """
    found = match_columns(df, schema.names)
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs, names = [], []
    for i, field in enumerate(schema.fields):
        c = F.col(found[field.name])
        aggs += [F.count(c).alias(f"v{i}"),
                 F.count_if(cast_fails(c, types[found[field.name]], field.dataType)).alias(f"f{i}")]
        names.append(field.name)
    wide = df.agg(*aggs)
    pairs = [F.struct(F.lit(n).alias("column_name"), F.col(f"v{i}").cast("bigint").alias("n_values"),
                      F.col(f"f{i}").cast("bigint").alias("n_failed")) for i, n in enumerate(names)]
    return wide.select(F.inline(F.array(*pairs)))


def common_text_columns(dfs: Sequence[DataFrame]) -> list[str]:
    """Lower-cased names of the columns every input holds as text, in the first input's order."""
    def text_cols(df):
        return {f.name.lower() for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    shared = set.intersection(*[text_cols(df) for df in dfs])
    return [f.name.lower() for f in dfs[0].schema.fields if f.name.lower() in shared]


def union_shared_text(dfs: Sequence[DataFrame]) -> DataFrame:
    """Stack the text columns all inputs share, by name, keeping every row."""
    names = common_text_columns(dfs)
    return union_all([project_columns(df, names) for df in dfs])


# ---------------------------------------------------------------- catalog-driven schemas

def type_sets(columns: DataFrame, aliases: bool = False) -> DataFrame:
    """Per column name: its distinct type names across the tables, sorted ascending."""
    dtype = alias_type(F.col("data_type")) if aliases else F.col("data_type")
    return columns.groupBy("column_name").agg(F.array_sort(F.collect_set(dtype)).alias("types"))


def resolve_types(sets: DataFrame) -> DataFrame:
    """Per column: the Spark type name the ladder picks from its type set."""
    return sets.select("column_name", resolve_type(F.col("types")).alias("spark_type"))


def type_conflicts(columns: DataFrame) -> DataFrame:
    """Columns with more than one (aliased) type, the ladder's choice and whether it can lose values."""
    sets = type_sets(columns, aliases=True).where(F.size("types") > 1)
    chosen = resolve_type(F.col("types"))
    return sets.select("column_name", "types", chosen.alias("spark_type"),
                       lossy(F.col("types"), chosen).alias("lossy"))


def inferred_schema(columns: DataFrame, tables: Sequence[str], aliases: bool = True) -> T.StructType:
    """Unified schema of ``tables``: every column in order of first appearance, typed by the ladder.

    ``columns`` holds catalog rows (table_name, column_name, data_type, ordinal_position)
    of one schema.  Order is by table (as listed) and then ordinal position.  Names that
    differ only in case are one column, spelled as where it appears first.
    """
    order = F.array_position(F.array(*[F.lit(t) for t in tables]), F.col("table_name"))
    rows = columns.where(F.col("table_name").isin(list(tables))).select(
        "column_name", "data_type", (order * 1_000_000 + F.col("ordinal_position")).alias("_pos"))
    dtype = alias_type(F.col("data_type")) if aliases else F.col("data_type")
    per_col = (rows.groupBy(F.lower("column_name").alias("_name"))
               .agg(F.min(F.struct("_pos", "column_name")).alias("_first"), F.collect_set(dtype).alias("types"))
               .select("_first.column_name", "_first._pos", resolve_type(F.col("types")).alias("spark_type")))
    collected = collect_metadata(per_col.orderBy("_pos"))
    return T.StructType([T.StructField(r["column_name"], SPARK_TYPES[r["spark_type"]]) for r in collected])


def unify_inferred(dfs: Sequence[DataFrame], schema: T.StructType) -> DataFrame:
    """Stack inputs over a unified schema, padding absent columns with typed NULLs."""
    return union_all([pad_to_schema(df, schema) for df in dfs])
