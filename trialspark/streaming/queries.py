"""Streaming jobs over a study namespace, each returning what its targets hold afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from ..plans.harmonize import ae_schema
from ..plans.study import ADVERSE_EVENTS, Study
from ..session import path_join, run_dir
from ..sources.files import count_tables
from . import jobs


def study_feed(study: Study, table: str) -> jobs.Feed:
    """A table of the namespace as a streamed feed, with the schema the catalog declares for it."""
    return jobs.Feed(study.path(table), declared=study.declared_schema(table))


def stream_unify_adverse_events(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Append the three feeds to one unified table as they arrive; returns the table."""
    study = Study(spark, source_dir)
    work = work_dir or run_dir(spark, "stream_unify")
    feeds = {t: study_feed(study, t) for t in ADVERSE_EVENTS}
    target = jobs.stream_unified(spark, feeds, ae_schema(study), path_join(work, "table"),
                                 path_join(work, "checkpoint"))
    return spark.read.parquet(target)


def stream_daily_ae_counts(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running daily counts per coded term of the site-entered feed."""
    study = Study(spark, source_dir)
    work = work_dir or run_dir(spark, "stream_daily_counts")
    target = jobs.stream_daily_counts(spark, study_feed(study, "ae_a"), path_join(work, "table"),
                                      path_join(work, "checkpoint"))
    return jobs.read_daily_counts(spark, target)


def stream_quarantine_late_events(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                                  lag_days: int = 30) -> DataFrame:
    """Split the safety feed into clean and quarantined (late) rows; one row per target with its rows."""
    study = Study(spark, source_dir)
    work = work_dir or run_dir(spark, "stream_quarantine")
    feed = study_feed(study, "ae_b")
    paths = jobs.stream_quarantine(spark, feed, path_join(work, "tables"), path_join(work, "checkpoints"), lag_days)
    return count_tables(spark, paths, "target", feed.schema(spark))


def stream_dedup_vendor_events(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """The study C vendor feed with re-sent rows dropped, one row per vendor event id."""
    study = Study(spark, source_dir)
    work = work_dir or run_dir(spark, "stream_dedup")
    target = jobs.stream_dedup(spark, study_feed(study, "ae_c"), "aeid", path_join(work, "table"),
                               path_join(work, "checkpoint"))
    return spark.read.parquet(target)


# Expected-result SQL: what each target holds once its feed has been fully consumed.
STREAM_DEIDENTIFY_ADVERSE_EVENTS_SQL = """
SELECT 'ae_b' AS table_name, count(*) AS rows FROM ae_b UNION ALL SELECT 'ae_c', count(*) FROM ae_c
"""

STREAM_DAILY_AE_COUNTS_SQL = """
SELECT aestdt AS onset_date, aedecod, count(*) AS n_events FROM ae_a GROUP BY 1, 2
"""

STREAM_QUARANTINE_LATE_EVENTS_SQL = """
SELECT CASE WHEN loaded_at > aestdt + INTERVAL 30 DAY THEN 'quarantine' ELSE 'clean' END AS target, count(*) AS rows
FROM ae_b GROUP BY 1
"""

STREAM_DEDUP_VENDOR_EVENTS_SQL = """
SELECT DISTINCT * FROM ae_c
"""
