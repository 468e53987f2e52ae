"""The nightly refresh: masking, both unifications and the demographics report in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import path_join, run_dir
from ..sources.files import count_tables, write_table
from .deidentify import deidentify, plan_masking
from .harmonize import unified_adverse_events, unified_demographics
from .report import write_report_files
from .study import Study


def nightly_trial_refresh(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Run the four jobs in order, stopping at the first failure; one row per written table.

    Layout under ``target_dir``: ``deidentified/<table>``, ``unified/dm``, ``unified/ae`` and
    ``report/<output>``.  Each table replaces its previous version.
    """
    target = target_dir or run_dir(spark, "nightly")
    study = Study(spark, source_dir)
    # Build (and so analyse) every job's input before the first write: a missing column or
    # an impossible cast stops the run with nothing written.
    plan = plan_masking(study)
    unified_dm, unified_ae = unified_demographics(study), unified_adverse_events(study)
    report_input = study.table("dm_a")
    written = []
    masked = deidentify(study, path_join(target, "deidentified"), plan, resume=False)
    written.append(count_tables(spark, masked).select(F.lit("deidentify_study_tables").alias("job"), "*"))
    dm_path, ae_path = path_join(target, "unified", "dm"), path_join(target, "unified", "ae")
    write_table(unified_dm, dm_path)
    written.append(count_tables(spark, {"dm": dm_path}).select(F.lit("unify_demographics").alias("job"), "*"))
    write_table(unified_ae, ae_path)
    written.append(count_tables(spark, {"ae": ae_path}).select(F.lit("unify_adverse_events").alias("job"), "*"))
    report = write_report_files(report_input, path_join(target, "report"))
    written.append(count_tables(spark, report).select(F.lit("demographics_report").alias("job"), "*"))
    out = written[0]
    for part in written[1:]:
        out = out.unionByName(part)
    return out


NIGHTLY_TRIAL_REFRESH_SQL = """
SELECT 'deidentify_study_tables' AS job, t.table_name, t.rows FROM (
  SELECT 'dm_a' AS table_name, count(*) AS rows FROM dm_a UNION ALL SELECT 'dm_b', count(*) FROM dm_b
  UNION ALL SELECT 'dm_c', count(*) FROM dm_c UNION ALL SELECT 'ae_b', count(*) FROM ae_b
  UNION ALL SELECT 'ae_c', count(*) FROM ae_c) t
UNION ALL SELECT 'unify_demographics', 'dm', (SELECT count(*) FROM dm_a) + (SELECT count(*) FROM dm_b)
                                             + (SELECT count(*) FROM dm_c)
UNION ALL SELECT 'unify_adverse_events', 'ae', (SELECT count(*) FROM ae_a) + (SELECT count(*) FROM ae_b)
                                               + (SELECT count(*) FROM ae_c)
UNION ALL SELECT 'demographics_report', 'age_by_race',
  (SELECT count(DISTINCT race) + max(CASE WHEN race IS NULL THEN 1 ELSE 0 END) FROM dm_a)
UNION ALL SELECT 'demographics_report', 'cohort', (SELECT count(*) FROM dm_a WHERE age > 70 AND race = 'Asian')
UNION ALL SELECT 'demographics_report', 'durations', (SELECT count(*) FROM dm_a)
UNION ALL SELECT 'demographics_report', 'cohort_age_total', 1
"""
