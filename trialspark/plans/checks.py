"""Data-quality checks over the study tables: duplicates, codes, text dates and shared subjects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import code_check, enforce, layout_profile, text_date_check
from ..operators.records import duplicate_stats
from .masking import _duck_date, _duck_layout
from .study import DATA_TABLES, DEMOGRAPHICS, Study

# Text-date columns the masking rules shift, per table.
TEXT_DATE_COLUMNS = {"dm_a": ("visitdt", "rfstdtc"), "dm_b": ("dthdt",), "ae_c": ("aestdtc",)}
# Text-date columns profiled for layouts, per table.
PROFILED_DATE_COLUMNS = {"dm_a": ("visitdt", "rfstdtc", "rfendtc"), "dm_b": ("dthdt",), "ae_c": ("aestdtc",)}


def _union_sql(parts):
    return "\nUNION ALL\n".join(parts)


EXACT_DUPLICATE_ROWS_SQL = _union_sql(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows, count(*) AS n_distinct, "
    f"(SELECT count(*) FROM {t}) - count(*) AS n_extra FROM (SELECT DISTINCT * FROM {t})" for t in DATA_TABLES)

SUBJECTS_IN_MULTIPLE_STUDIES_SQL = """
SELECT usubjid, list_sort(list(DISTINCT t)) AS tables FROM (
  SELECT usubjid, 'dm_a' AS t FROM dm_a UNION ALL SELECT usubjid, 'dm_b' FROM dm_b UNION ALL SELECT USUBJID, 'dm_c' FROM dm_c)
WHERE usubjid IS NOT NULL GROUP BY 1 HAVING count(DISTINCT t) >= 2
"""

INVALID_SEX_BY_SITE_SQL = """
SELECT table_name, siteid, count(*) AS n_rows, count(*) FILTER (WHERE sex IS NULL OR sex NOT IN ('M', 'F')) AS n_invalid
FROM (SELECT 'dm_a' AS table_name, CAST(siteid AS BIGINT) AS siteid, sex FROM dm_a
      UNION ALL SELECT 'dm_c', SITEID, SEX FROM dm_c) GROUP BY 1, 2
"""

STRICT_RECODE_CHECK_SQL = """
SELECT table_name, count(*) AS n_rows, count(*) FILTER (WHERE sex IS NULL OR sex NOT IN ('M', 'F')) AS n_bad,
       count(*) FILTER (WHERE sex IS NULL OR sex NOT IN ('M', 'F')) = 0 AS passed
FROM (SELECT 'dm_a' AS table_name, sex FROM dm_a UNION ALL SELECT 'dm_c', SEX FROM dm_c) GROUP BY 1
"""

STRICT_TEXT_DATE_CHECK_SQL = _union_sql(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE {c} <> '' AND {_duck_date(c)} IS NULL) AS n_bad, "
    f"count(*) FILTER (WHERE {c} <> '' AND {_duck_date(c)} IS NULL) = 0 AS passed FROM {t}"
    for t, cols in TEXT_DATE_COLUMNS.items() for c in cols)

TEXT_DATE_LAYOUTS_SQL = _union_sql(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_duck_layout(c)} AS layout, count(*) AS n FROM {t} GROUP BY 3"
    for t, cols in PROFILED_DATE_COLUMNS.items() for c in cols)


def exact_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct rows and extra copies in each data table."""
    study = Study(spark, source_dir)
    parts = [duplicate_stats(study.table(t)).select(F.lit(t).alias("table_name"), "n_rows", "n_distinct",
                                                   (F.col("n_rows") - F.col("n_distinct")).alias("n_extra"))
             for t in DATA_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def subjects_in_multiple_studies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subject ids found in more than one study's demographics, with the tables holding them."""
    ids = Study(spark, source_dir).subject_ids(DEMOGRAPHICS).where(F.col("usubjid").isNotNull()).distinct()
    return (ids.groupBy("usubjid").agg(F.array_sort(F.collect_list("table_name")).alias("tables"))
            .where(F.size("tables") >= 2))


def invalid_sex_by_site(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and codes the recode mask cannot map, per study table and site."""
    study = Study(spark, source_dir)
    a = study.table("dm_a").select(F.lit("dm_a").alias("table_name"), F.col("siteid").cast("bigint").alias("siteid"),
                                   F.col("sex"))
    c = study.table("dm_c").select(F.lit("dm_c").alias("table_name"), F.col("SITEID").cast("bigint").alias("siteid"),
                                   F.col("SEX").alias("sex"))
    bad = F.coalesce(~F.col("sex").isin("M", "F"), F.lit(True))
    return (a.unionByName(c).groupBy("table_name", "siteid")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(bad).alias("n_invalid")))


def strict_recode_check(spark: SparkSession, source_dir: str, fail: bool = False) -> DataFrame:
    """Sex codes that are not exactly 'M' or 'F', per table; with ``fail`` any such code stops the run."""
    study = Study(spark, source_dir)
    report = code_check(study.table("dm_a"), "dm_a", "sex").unionByName(code_check(study.table("dm_c"), "dm_c", "SEX"))
    return enforce(report, "sex code check") if fail else report


def strict_text_date_check(spark: SparkSession, source_dir: str, fail: bool = False) -> DataFrame:
    """Text dates the shift cannot read, per column; with ``fail`` any such value stops the run."""
    study = Study(spark, source_dir)
    parts = [text_date_check(study.table(t).select(*cols), t, list(cols))
             for t, cols in TEXT_DATE_COLUMNS.items()]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return enforce(report, "text date check") if fail else report


def text_date_layouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per layout of each text-date column (one scan per table)."""
    study = Study(spark, source_dir)
    parts = [layout_profile(study.table(t).select(*cols), t, list(cols))
             for t, cols in PROFILED_DATE_COLUMNS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
