"""Column catalogs: which tables a namespace holds, and their columns and database types.

A catalog is a small DataFrame with ``table_schema, table_name, column_name, data_type,
ordinal_position`` as a database's information schema returns it.  For file sources the
same rows are built from the files' own schemas.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .files import Namespace

# Database type names (as an information schema spells them) and the Spark types they load as.
DATABASE_TYPES = {
    "text": T.StringType(),
    "character varying": T.StringType(),
    "varchar": T.StringType(),
    "character": T.StringType(),
    "char": T.StringType(),
    "smallint": T.ShortType(),
    "integer": T.IntegerType(),
    "bigint": T.LongType(),
    "real": T.FloatType(),
    "double precision": T.DoubleType(),
    "numeric": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp without time zone": T.TimestampType(),
    "timestamp with time zone": T.TimestampType(),
}


def source_tables(catalog: DataFrame, schema: str = "newdata") -> DataFrame:
    """Distinct table names listed under ``schema`` (exact match), as stored."""
    return catalog.where(F.col("table_schema") == schema).select("table_name").distinct()


def table_columns(catalog: DataFrame, tables: Sequence[str] | None = None,
                  schema: str = "newdata") -> DataFrame:
    """Catalog rows of one schema, optionally for the given tables only."""
    rows = catalog.where(F.col("table_schema") == schema)
    if tables is not None:
        rows = rows.where(F.col("table_name").isin(list(tables)))
    return rows.select("table_name", "column_name", "data_type", "ordinal_position")


def collect_metadata(df: DataFrame) -> list:
    """Rules or catalog rows on the driver, which plans a job from them; their number follows the columns, not the data."""
    return df.collect()


def declared_schema(catalog: DataFrame | list, table: str, schema: str = "newdata") -> T.StructType:
    """The table's declared Spark schema from the catalog, by ordinal position.

    ``catalog`` is a catalog DataFrame, or catalog rows of one schema already collected.
    """
    if isinstance(catalog, DataFrame):
        rows = collect_metadata(table_columns(catalog, [table], schema).orderBy("ordinal_position"))
    else:
        rows = sorted((r for r in catalog if r["table_name"] == table), key=lambda r: r["ordinal_position"])
    if not rows:
        raise ValueError(f"catalog lists no columns for {schema}.{table}")
    fields = []
    for r in rows:
        dtype = DATABASE_TYPES.get(r["data_type"])
        if dtype is None:
            raise ValueError(f"unsupported database type {r['data_type']!r} for {table}.{r['column_name']}")
        fields.append(T.StructField(r["column_name"], dtype, True))
    return T.StructType(fields)


def spark_type_name(dtype: T.DataType) -> str:
    """Short type name: string, int, bigint, double, date, timestamp, boolean, ..."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    return dtype.simpleString()


def catalog_from_schemas(spark: SparkSession, namespace: Namespace, tables: Sequence[str]) -> DataFrame:
    """Catalog rows built from each table's own file schema (footers only, values never read)."""
    rows = []
    for table in tables:
        for pos, field in enumerate(namespace.schema(spark, table).fields, start=1):
            rows.append((table, field.name, spark_type_name(field.dataType), pos))
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, "
                                       "ordinal_position int")
