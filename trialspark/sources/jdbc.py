"""JDBC tables, queries, catalogs and overwrites.

Connection details (url, user, password, driver, ...) always come from the caller as a
plain options mapping; nothing is embedded here.  Reads can be split across executors by
giving ``partition_column`` with its bounds, so a large table is not pulled through a
single task and connection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _reader(spark: SparkSession, conn: Mapping[str, str], fetch_size: int | None):
    reader = spark.read.format("jdbc").options(**dict(conn))
    if fetch_size:
        reader = reader.option("fetchsize", str(fetch_size))
    return reader


def read_table(spark: SparkSession, conn: Mapping[str, str], table: str, *,
               partition_column: str | None = None, lower_bound: int | str | None = None,
               upper_bound: int | str | None = None, num_partitions: int | None = None,
               fetch_size: int | None = 10_000) -> DataFrame:
    """Read a whole (optionally schema-qualified) table.

    With ``partition_column`` (numeric, date or timestamp) and its bounds, Spark issues
    ``num_partitions`` range queries in parallel; rows outside the bounds are still read.
    """
    reader = _reader(spark, conn, fetch_size).option("dbtable", table)
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("partition_column needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def read_query(spark: SparkSession, conn: Mapping[str, str], sql: str, *,
               fetch_size: int | None = 10_000) -> DataFrame:
    """Read the result of SQL that the database runs (one task; keep it to metadata-sized results)."""
    return _reader(spark, conn, fetch_size).option("query", sql).load()


def list_tables(spark: SparkSession, conn: Mapping[str, str], schema: str) -> DataFrame:
    """Tables and views of one schema, from the standard information schema."""
    cat = read_query(spark, conn, "SELECT table_schema, table_name FROM information_schema.tables")
    return cat.where(F.col("table_schema") == schema).select("table_name")


def list_columns(spark: SparkSession, conn: Mapping[str, str], tables: Sequence[str],
                 schema: str | None = None) -> DataFrame:
    """Column names, type names and positions of the given tables, optionally in one schema."""
    cat = read_query(spark, conn, "SELECT table_schema, table_name, column_name, data_type, "
                                  "ordinal_position FROM information_schema.columns")
    cat = cat.where(F.col("table_name").isin(list(tables)))
    if schema is not None:
        cat = cat.where(F.col("table_schema") == schema)
    return cat


def write_table(df: DataFrame, conn: Mapping[str, str], table: str, *, source_tables: Sequence[str] = (),
                batch_size: int = 10_000, num_partitions: int | None = None) -> None:
    """Replace ``table`` with ``df``.

    A target equal to one of the tables the DataFrame reads is rejected: the overwrite would
    empty the source before it is read.  ``num_partitions`` caps concurrent connections.
    """
    if any(t.lower() == table.lower() for t in source_tables):
        raise ValueError(f"target {table} is also a source of the data being written")
    out = df.coalesce(num_partitions) if num_partitions else df
    (out.write.format("jdbc").options(**dict(conn)).option("dbtable", table)
     .option("batchsize", str(batch_size)).mode("overwrite").save())


class JdbcNamespace:
    """A database schema as a namespace of tables to read and write, for the jobs in ``trialspark.plans``.

    ``partitions`` optionally maps a table name to ``(column, lower, upper, n)`` for a
    parallel read; other tables are read by one task.  The column catalog comes from the
    database's information schema.  Schemas are fetched with an empty query, not by
    reading rows.
    """

    files = False

    def __init__(self, conn: Mapping[str, str], schema: str, partitions: Mapping[str, tuple] | None = None,
                 fetch_size: int | None = 10_000):
        self.conn = dict(conn)
        self.db_schema = schema
        self.partitions = dict(partitions or {})
        self.fetch_size = fetch_size

    def read(self, spark: SparkSession, name: str, schema=None) -> DataFrame:
        part = self.partitions.get(name)
        options = {}
        if part:
            column, lower, upper, n = part
            options = {"partition_column": column, "lower_bound": lower, "upper_bound": upper, "num_partitions": n}
        return read_table(spark, self.conn, f"{self.db_schema}.{name}", fetch_size=self.fetch_size, **options)

    def write(self, df: DataFrame, name: str) -> None:
        """Replace the table ``name`` of this schema, which ``df`` must not read."""
        write_table(df, self.conn, f"{self.db_schema}.{name}")

    def schema(self, spark: SparkSession, name: str):
        return self.read(spark, name).schema

    def catalog(self, spark: SparkSession) -> DataFrame:
        """Catalog rows of every table of the schema, from the information schema."""
        cat = read_query(spark, self.conn, "SELECT table_schema, table_name, column_name, data_type, "
                                           "ordinal_position FROM information_schema.columns")
        return cat.where(F.col("table_schema") == self.db_schema)
