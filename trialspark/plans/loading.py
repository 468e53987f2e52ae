"""Loading raw extracts with declared schemas, exact copies, and latest-record merges."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.textdates import strip_ws
from ..session import path_join, run_dir
from ..sources.files import write_table
from ..sources.merged import merge_latest, read_merged
from .study import DATA_TABLES, SUBJECT_ID, Study

log = logging.getLogger(__name__)

INGEST_SCHEMA = "table_name string, rows_read bigint, rows_loaded bigint, rows_quarantined bigint"


def schemas_match(declared: T.StructType, actual: T.StructType) -> bool:
    """Same column names, order and types (nullability ignored)."""
    return ([(f.name, f.dataType) for f in declared.fields] == [(f.name, f.dataType) for f in actual.fields])


def matching_files(study: Study, table: str) -> tuple[list[str], list[str]]:
    """The files of an extract whose columns are the declared ones, and those to reject.

    Each file's footer is read, as a delivery may mix files; an extract has few of them.
    """
    spark, declared = study.spark, study.declared_schema(table)
    files = [r["path"] for r in spark.read.format("binaryFile").load(study.path(table)).select("path").collect()]
    with ThreadPoolExecutor(max_workers=8) as pool:
        matches = list(pool.map(lambda f: schemas_match(declared, spark.read.parquet(f).schema), files))
    return [f for f, m in zip(files, matches) if m], [f for f, m in zip(files, matches) if not m]


def ingest_table(study: Study, table: str, staging_dir: str) -> tuple[int | None, int | None, int | None]:
    """Load one extract with its declared schema; returns (rows_read, rows_loaded, rows_quarantined).

    Rows without a subject id go to ``<staging>/quarantine/<table>``, the others to
    ``<staging>/<table>``, both with the extract's own columns.  A file whose schema differs
    from the declaration is rejected whole and the others are loaded; without any left, both
    tables are empty and the counts are None.
    """
    spark = study.spark
    declared = study.declared_schema(table)
    files, rejected = matching_files(study, table)
    df = spark.read.schema(declared).parquet(*files) if files else spark.createDataFrame([], declared)
    sid = F.col(SUBJECT_ID[table])
    missing = sid.isNull() | (strip_ws(sid) == "")
    counts = []
    for rows, target in ((df.where(~missing), path_join(staging_dir, table)),
                         (df.where(missing), path_join(staging_dir, "quarantine", table))):
        write_table(rows, target)
        counts.append(spark.read.schema(declared).parquet(target).count())
    if rejected:
        log.warning("rejected %d of %d files of %s: their columns are not the declared ones", len(rejected), len(files) + len(rejected), table)
    return (sum(counts), *counts) if files else (None, None, None)


def ingest_raw_extracts(spark: SparkSession, source_dir: str, staging_dir: str | None = None) -> DataFrame:
    """Load the six extracts into a staging namespace; one row per table with read, loaded and quarantined rows (NULL if rejected)."""
    study = Study(spark, source_dir)
    staging = staging_dir or run_dir(spark, "staging")
    study.catalog_rows  # collect the catalog once, before the tables are loaded concurrently
    with ThreadPoolExecutor(max_workers=len(DATA_TABLES)) as pool:
        counts = list(pool.map(lambda t: ingest_table(study, t, staging), DATA_TABLES))
    rows = [(t, *c) for t, c in zip(DATA_TABLES, counts)]
    return spark.createDataFrame(rows, INGEST_SCHEMA)


def copy_table(study: Study, table: str, target_dir: str) -> str:
    """Write an exact copy of a source table (declared schema) to the target namespace, replacing it."""
    if study.has_files:
        df = study.spark.read.schema(study.declared_schema(table)).parquet(study.path(table))
    else:
        df = study.table(table)
    target = path_join(target_dir, table)
    write_table(df, target)
    return target


def copy_source_table(spark: SparkSession, source_dir: str, target_dir: str | None = None,
                      table: str = "ae_b") -> DataFrame:
    """Copy the safety feed to a target namespace and return the copy as written."""
    target = copy_table(Study(spark, source_dir), table, target_dir or run_dir(spark, "copy"))
    return spark.read.parquet(target)


def upsert_latest_demographics(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Merge study A demographics into a subject table holding each subject's latest record."""
    root = target_dir or run_dir(spark, "subjects")
    merge_latest(Study(spark, source_dir).table("dm_a"), root, ["usubjid"], "updated_at")
    return read_merged(spark, root)


def merge_new_events_by_month(spark: SparkSession, source_dir: str, target_dir: str | None = None,
                              since: str = "2025-01-01 00:00:00 UTC") -> DataFrame:
    """Merge the safety events loaded ``since`` then into the stored current events; one row per onset month.

    The table is first built from the earlier rows. Only months that get, lose or replace an
    event are rewritten. A run that stopped is completed by running it again.
    """
    root = target_dir or run_dir(spark, "events_by_month")
    month = F.trunc(F.date_from_unix_date(F.floor(F.unix_micros("aestdt") / F.lit(86_400_000_000)).cast("int")), "month")
    events, late = Study(spark, source_dir).table("ae_b"), F.col("loaded_at") >= F.lit(since).cast("timestamp")
    merge = lambda rows: merge_latest(rows, root, ["usubjid", "aeseq"], "loaded_at", part=month)
    merge(events.where(~late))
    counted = lambda name: read_merged(spark, root).groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias(name))
    before = counted("n_before")
    changed = merge(events.where(late))
    months = before.join(counted("n_after"), "month", "full").na.fill(0, ["n_before", "n_after"])
    return months.withColumn("changed", F.col("month").cast("string").isin(sorted(changed)))


INGEST_RAW_EXTRACTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_read, "
    f"count(*) FILTER (WHERE NOT ({c} IS NULL OR trim({c}) = '')) AS rows_loaded, "
    f"count(*) FILTER (WHERE {c} IS NULL OR trim({c}) = '') AS rows_quarantined FROM {t}"
    for t, c in SUBJECT_ID.items())

COPY_SOURCE_TABLE_SQL = "SELECT * FROM ae_b"

MERGE_NEW_EVENTS_BY_MONTH_SQL = """
WITH e AS (SELECT *, CAST(date_trunc('month', aestdt AT TIME ZONE 'UTC') AS DATE) AS month, loaded_at < '2025-01-01 00:00:00+00' AS early FROM ae_b),
before AS (SELECT * FROM e WHERE early QUALIFY row_number() OVER (PARTITION BY usubjid, aeseq ORDER BY loaded_at DESC) = 1),
after AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY usubjid, aeseq ORDER BY loaded_at DESC) = 1),
new AS (SELECT usubjid, aeseq, month FROM after WHERE NOT early),
touched AS (SELECT month FROM new UNION SELECT b.month FROM before b JOIN new USING (usubjid, aeseq)),
months AS (SELECT month FROM before UNION SELECT month FROM after)
SELECT month, (SELECT count(*) FROM before b WHERE b.month = m.month) AS n_before,
       (SELECT count(*) FROM after a WHERE a.month = m.month) AS n_after, month IN (SELECT month FROM touched) AS changed
FROM months m
"""

UPSERT_LATEST_DEMOGRAPHICS_SQL = """
SELECT * FROM dm_a QUALIFY row_number() OVER (PARTITION BY usubjid ORDER BY updated_at DESC) = 1
"""
