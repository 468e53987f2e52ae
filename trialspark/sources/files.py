"""File namespaces: a folder holding one Parquet table per name.

A namespace plays the role a database schema plays for JDBC sources: tables are read
by name, and writes replace a whole table.  Reads go through ``spark.read.parquet`` so
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import path_join


@dataclass(frozen=True)
class Namespace:
    """A folder of Parquet tables addressed by name.

    Deliveries are named ``<name>.parquet``; what the jobs write has no suffix, so read a
    job's target with ``suffix=""``.
    """

    root: str
    suffix: str = ".parquet"
    files = True

    def path(self, name: str) -> str:
        return path_join(self.root, f"{name}{self.suffix}")

    def write(self, df: DataFrame, name: str) -> None:
        """Replace the table ``name`` with ``df``."""
        write_table(df, self.path(name))

    def read(self, spark: SparkSession, name: str, schema: StructType | None = None) -> DataFrame:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def schema(self, spark: SparkSession, name: str) -> StructType:
        """The table's declared schema, taken from file footers only; no rows are read."""
        return spark.read.parquet(self.path(name)).schema


def _resolved(spark: SparkSession, path: str) -> str:
    """The path as its file system names it: absolute, decoded and without ``..``."""
    made = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = made.getFileSystem(spark._jsc.hadoopConfiguration())
    whole = system.makeQualified(made).toUri().normalize()
    return f"{whole.getScheme()}://{whole.getAuthority() or ''}{whole.getPath().rstrip('/')}"


def source_roots(df: DataFrame) -> set[str]:
    """The files and folders that ``df`` was told to read; their contents are not listed."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    found = set()
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() == "LogicalRelation" and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
            roots = leaf.relation().location().rootPaths()
            found |= {_resolved(df.sparkSession, roots.apply(j).toString()) for j in range(roots.size())}
    return found


def write_table(df: DataFrame, path: str, *, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet at ``path``, replacing any previous table there.

    Overwriting a table that the DataFrame itself reads would delete the input before it is
    read, so a target equal to, inside or around a source is rejected up front.
    """
    target = _resolved(df.sparkSession, path)
    for source in source_roots(df):
        if source == target or source.startswith(target + "/") or target.startswith(source + "/"):
            raise ValueError(f"target {path} is also a source of the data being written")
    df.write.mode(mode).parquet(path)


def read_if_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """Read a table, or return None when nothing has been written at ``path``."""
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException:
        return None


# ---------------------------------------------------------------- commit markers
#
# A job that writes many tables records, next to them, a one-row marker table per table:
# ``started`` before the data is replaced and ``done`` after, both with a fingerprint of
# what is being written.  A restarted job trusts a target only when its marker says
# ``done`` with the same fingerprint; everything else is rewritten whole.

def _marker_path(target_root: str, table: str) -> str:
    return path_join(target_root, "_commits", table)


def write_marker(spark: SparkSession, target_root: str, table: str, state: str, fingerprint: str,
                 rows: int | None = None) -> None:
    marker = spark.createDataFrame([(table, state, fingerprint, rows)],
                                   "table string, state string, fingerprint string, rows bigint")
    marker.write.mode("overwrite").parquet(_marker_path(target_root, table))


def read_marker(spark: SparkSession, target_root: str, table: str) -> dict | None:
    df = read_if_exists(spark, _marker_path(target_root, table))
    if df is None:
        return None
    rows = df.limit(1).collect()
    return rows[0].asDict() if rows else None


def committed(spark: SparkSession, target_root: str, table: str, fingerprint: str) -> bool:
    """True when ``table`` under ``target_root`` was completely written with ``fingerprint``.

    The ``started`` marker replaces ``done`` before the data is touched, so a ``done``
    marker always describes a finished write.
    """
    marker = read_marker(spark, target_root, table)
    if not marker or marker.get("state") != "done" or marker.get("fingerprint") != fingerprint:
        return False
    return read_if_exists(spark, path_join(target_root, table)) is not None


def write_committed(df: DataFrame, target_root: str, table: str, fingerprint: str) -> str:
    """Replace ``target_root/table`` with ``df`` between a ``started`` and a ``done`` marker."""
    spark = df.sparkSession
    write_marker(spark, target_root, table, "started", fingerprint)
    path = path_join(target_root, table)
    write_table(df, path)
    write_marker(spark, target_root, table, "done", fingerprint)
    return path


def count_tables(spark: SparkSession, paths: dict[str, str], label: str = "table_name",
                 schema: StructType | None = None) -> DataFrame:
    """One row per written table: its name and row count, computed by Spark from the files.

    Give ``schema`` where a table may have no files yet.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    parts = [reader.parquet(p).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias(label), "rows") for name, p in paths.items()]
    if not parts:
        return spark.createDataFrame([], f"{label} string, rows bigint")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
