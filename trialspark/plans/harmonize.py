"""Unifying the studies' demographics and the three adverse-event feeds, and summaries over the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.types import SPARK_TYPES, resolve_type_name
from ..operators import harmonize as H
from ..session import run_dir
from ..sources.files import write_table
from .study import ADVERSE_EVENTS, DEMOGRAPHICS, Study

_AE_COLUMNS = """SELECT table_name, column_name, data_type, ordinal_position FROM column_catalog
WHERE table_schema = 'newdata' AND table_name IN ('ae_a', 'ae_b', 'ae_c')"""
_ALIASED = """CASE data_type WHEN 'character varying' THEN 'text' WHEN 'varchar' THEN 'text'
  WHEN 'timestamp without time zone' THEN 'timestamp' WHEN 'timestamp with time zone' THEN 'timestamp'
  ELSE data_type END"""


def _ladder(types: str) -> str:
    return f"""CASE WHEN list_contains({types}, 'timestamp') THEN 'timestamp'
  WHEN list_contains({types}, 'date') THEN 'date'
  WHEN list_contains({types}, 'varchar') OR list_contains({types}, 'text') THEN 'string'
  WHEN list_contains({types}, 'integer') THEN 'int'
  WHEN list_contains({types}, 'double precision') OR list_contains({types}, 'numeric') THEN 'double'
  ELSE 'string' END"""


COLUMN_TYPE_SETS_SQL = f"""
SELECT column_name, list_sort(list_distinct(list(data_type))) AS types FROM ({_AE_COLUMNS}) GROUP BY 1
"""

RESOLVE_COLUMN_TYPES_SQL = f"""
SELECT column_name, {_ladder('t')} AS spark_type FROM (SELECT column_name, list(data_type) AS t FROM ({_AE_COLUMNS}) GROUP BY 1)
"""

RESOLVE_COLUMN_TYPES_ALIASED_SQL = f"""
SELECT column_name, {_ladder('t')} AS spark_type FROM (SELECT column_name, list({_ALIASED}) AS t FROM ({_AE_COLUMNS}) GROUP BY 1)
"""

COLUMN_TYPE_CONFLICTS_SQL = f"""
SELECT column_name, t AS types, {_ladder('t')} AS spark_type,
       ((list_contains(t, 'double precision') OR list_contains(t, 'numeric')) AND {_ladder('t')} = 'int')
       OR (list_contains(t, 'text') AND {_ladder('t')} IN ('date', 'timestamp')) AS lossy
FROM (SELECT column_name, list_sort(list_distinct(list({_ALIASED}))) AS t FROM ({_AE_COLUMNS}) GROUP BY 1)
WHERE len(t) > 1
"""

PROJECT_DEMOGRAPHIC_COLUMNS_SQL = """
SELECT usubjid AS USUBJID, sex AS SEX, age AS AGE, ageu AS AGEU, dthdt AS DTHDT, dthfl AS DTHFL, arm AS ARM,
       armcd AS ARMCD, siteid AS SITEID FROM dm_b
"""

_DUCK_AGE = r"""CAST(CASE WHEN regexp_matches(trim(age), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
  THEN CAST(trim(age) AS DOUBLE) END AS FLOAT)"""
_DUCK_DTHDT = """CASE WHEN regexp_matches(trim(dthdt), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
  THEN CAST(try_strptime(trim(dthdt), '%Y-%m-%d') AS DATE) END"""
_DUCK_SITEID = """CASE WHEN regexp_matches(trim(siteid), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(siteid) AS INTEGER) END"""

CAST_DEMOGRAPHICS_SQL = f"""
SELECT usubjid AS USUBJID, sex AS SEX, {_DUCK_AGE} AS AGE, ageu AS AGEU, {_DUCK_DTHDT} AS DTHDT, dthfl AS DTHFL,
       arm AS ARM, armcd AS ARMCD, {_DUCK_SITEID} AS SITEID FROM dm_b
"""

UNIFIED_DEMOGRAPHICS_SQL = f"""
SELECT usubjid AS USUBJID, sex AS SEX, CAST(age AS FLOAT) AS AGE, ageu AS AGEU, dthdt AS DTHDT, dthfl AS DTHFL,
       arm AS ARM, armcd AS ARMCD, siteid AS SITEID FROM dm_a
UNION ALL
SELECT usubjid, sex, {_DUCK_AGE}, ageu, {_DUCK_DTHDT}, dthfl, arm, armcd, {_DUCK_SITEID} FROM dm_b
UNION ALL
SELECT USUBJID, SEX, CAST(AGE AS FLOAT), AGEU, DTHDT, CASE WHEN DTHFL THEN 'true' WHEN NOT DTHFL THEN 'false' END,
       ARM, ARMCD, TRY_CAST(SITEID AS INTEGER) FROM dm_c
"""

UNIFY_DEMOGRAPHICS_SQL = UNIFIED_DEMOGRAPHICS_SQL

CAST_FAILURES_BY_COLUMN_SQL = f"""
WITH b AS (SELECT * FROM dm_b)
SELECT 'dm_a' AS table_name, unnest(['USUBJID','SEX','AGE','AGEU','DTHDT','DTHFL','ARM','ARMCD','SITEID']) AS column_name,
       unnest([count(usubjid), count(sex), count(age), count(ageu), count(dthdt), count(dthfl), count(arm), count(armcd),
               count(siteid)]) AS n_values, 0 AS n_failed FROM dm_a
UNION ALL
SELECT 'dm_b', unnest(['USUBJID','SEX','AGE','AGEU','DTHDT','DTHFL','ARM','ARMCD','SITEID']),
       unnest([count(usubjid), count(sex), count(age), count(ageu), count(dthdt), count(dthfl), count(arm), count(armcd),
               count(siteid)]),
       unnest([0, 0, count(*) FILTER (WHERE age IS NOT NULL AND {_DUCK_AGE} IS NULL), 0,
               count(*) FILTER (WHERE dthdt IS NOT NULL AND {_DUCK_DTHDT} IS NULL), 0, 0, 0,
               count(*) FILTER (WHERE siteid IS NOT NULL AND {_DUCK_SITEID} IS NULL)]) FROM b
UNION ALL
SELECT 'dm_c', unnest(['USUBJID','SEX','AGE','AGEU','DTHDT','DTHFL','ARM','ARMCD','SITEID']),
       unnest([count(USUBJID), count(SEX), count(AGE), count(AGEU), count(DTHDT), count(DTHFL), count(ARM), count(ARMCD),
               count(SITEID)]),
       unnest([0, 0, 0, 0, 0, 0, 0, 0, count(*) FILTER (WHERE SITEID IS NOT NULL AND TRY_CAST(SITEID AS INTEGER) IS NULL)])
FROM dm_c
"""

UNION_DEMOGRAPHICS_BY_NAME_SQL = """
SELECT usubjid, sex, ageu, arm, armcd FROM dm_a UNION ALL
SELECT usubjid, sex, ageu, arm, armcd FROM dm_b UNION ALL
SELECT USUBJID, SEX, AGEU, ARM, ARMCD FROM dm_c
"""

UNIFIED_ADVERSE_EVENTS_SQL = """
SELECT usubjid, CAST(aeseq AS VARCHAR) AS aeseq, aeterm, aedecod, aesev, CAST(aestdt AS TIMESTAMPTZ) AS aestdt, aeendt,
       aedose, loaded_at, CAST(NULL AS VARCHAR) AS aeser, CAST(NULL AS VARCHAR) AS aecomment,
       CAST(NULL AS DOUBLE) AS aescore, CAST(NULL AS VARCHAR) AS aeid, CAST(NULL AS VARCHAR) AS aestdtc FROM ae_a
UNION ALL
SELECT usubjid, CAST(aeseq AS VARCHAR), aeterm, NULL, NULL, aestdt, NULL, CAST(trunc(aedose) AS INTEGER), loaded_at,
       CASE WHEN aeser THEN 'true' WHEN NOT aeser THEN 'false' END, aecomment, NULL, NULL, NULL FROM ae_b
UNION ALL
SELECT usubjid, aeseq, aeterm, NULL, NULL, NULL, NULL, NULL, loaded_at, NULL, NULL, aescore, CAST(aeid AS VARCHAR),
       aestdtc FROM ae_c
"""

UNIFY_ADVERSE_EVENTS_SQL = UNIFIED_ADVERSE_EVENTS_SQL

PAD_MISSING_AE_COLUMNS_SQL = """
SELECT usubjid, aeseq, aeterm, CAST(NULL AS VARCHAR) AS aedecod, CAST(NULL AS VARCHAR) AS aesev,
       CAST(NULL AS TIMESTAMPTZ) AS aestdt, CAST(NULL AS DATE) AS aeendt, CAST(NULL AS INTEGER) AS aedose, loaded_at,
       CAST(NULL AS VARCHAR) AS aeser, CAST(NULL AS VARCHAR) AS aecomment, aescore, CAST(aeid AS VARCHAR) AS aeid, aestdtc
FROM ae_c
"""

AGE_SUMMARY_BY_ARM_SQL = f"""
SELECT ARMCD, count(*) AS n_rows, count(AGE) AS n_age, CAST(min(AGE) AS DOUBLE) AS min_age,
       CAST(max(AGE) AS DOUBLE) AS max_age, avg(AGE) AS mean_age
FROM ({UNIFIED_DEMOGRAPHICS_SQL}) GROUP BY 1
"""

DEATHS_BY_ARM_SQL = f"""
SELECT ARMCD, count(DISTINCT USUBJID) AS n_subjects,
       count(DISTINCT USUBJID) FILTER (WHERE DTHDT IS NOT NULL OR upper(trim(DTHFL)) IN ('Y', 'TRUE')) AS n_deaths
FROM ({UNIFIED_DEMOGRAPHICS_SQL}) GROUP BY 1
"""

SUBJECTS_PER_SITE_SQL = f"""
SELECT SITEID, count(DISTINCT USUBJID) AS n_subjects, count(*) AS n_rows FROM ({UNIFIED_DEMOGRAPHICS_SQL}) GROUP BY 1
"""

AE_INCIDENCE_BY_ARM_SQL = f"""
WITH s AS (SELECT DISTINCT ARMCD, USUBJID FROM ({UNIFIED_DEMOGRAPHICS_SQL}) WHERE USUBJID IS NOT NULL),
     e AS (SELECT usubjid FROM ae_a UNION SELECT usubjid FROM ae_b UNION SELECT usubjid FROM ae_c)
SELECT ARMCD, count(*) AS n_subjects, count(e.usubjid) AS n_with_ae, count(e.usubjid) / count(*) AS share
FROM s LEFT JOIN e ON s.USUBJID = e.usubjid GROUP BY 1
"""


def _ae_columns(study: Study) -> DataFrame:
    return study.columns(list(ADVERSE_EVENTS))


def column_type_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct database type names per adverse-event column, as stored."""
    return H.type_sets(_ae_columns(Study(spark, source_dir)), aliases=False)


def resolve_column_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """One Spark type per adverse-event column by the literal ladder (no aliasing)."""
    return H.resolve_types(H.type_sets(_ae_columns(Study(spark, source_dir)), aliases=False))


def resolve_column_types_aliased(spark: SparkSession, source_dir: str) -> DataFrame:
    """One Spark type per adverse-event column after mapping database spellings to ladder names."""
    return H.resolve_types(H.type_sets(_ae_columns(Study(spark, source_dir)), aliases=True))


def column_type_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Adverse-event columns whose type differs between feeds, the ladder's pick and whether it is lossy."""
    return H.type_conflicts(_ae_columns(Study(spark, source_dir)))


def project_demographic_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Study B's nine unified demographic columns in the declared order, values unchanged."""
    return H.project_columns(Study(spark, source_dir).table("dm_b"), H.DEMOGRAPHICS_SCHEMA.names)


def cast_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Study B's demographics cast to the unified types; uncastable values become NULL."""
    return H.cast_to_schema(Study(spark, source_dir).table("dm_b"), H.DEMOGRAPHICS_SCHEMA)


def cast_failures_by_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per study table and unified column: non-NULL values and those the unification turns NULL."""
    study = Study(spark, source_dir)
    parts = [H.cast_failures(study.table(t), H.DEMOGRAPHICS_SCHEMA).select(F.lit(t).alias("table_name"), "*")
             for t in DEMOGRAPHICS]
    return H.union_all(parts)


def union_demographics_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """The text columns all three demographics tables share, stacked by name."""
    study = Study(spark, source_dir)
    return H.union_shared_text([study.table(t) for t in DEMOGRAPHICS])


def unified_demographics(study: Study) -> DataFrame:
    """All three studies' demographics in the fixed nine-column schema (duplicates kept)."""
    return H.unify_fixed([study.table(t) for t in DEMOGRAPHICS], H.DEMOGRAPHICS_SCHEMA)


def unify_demographics(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the unified demographics table, replacing it, and return it."""
    target = target_dir or run_dir(spark, "unified_dm")
    write_table(unified_demographics(Study(spark, source_dir)), target)
    return spark.read.parquet(target)


def ae_schema(study: Study):
    """Unified adverse-event schema from the source catalog (aliased ladder, first-appearance order).

    Resolved on the driver from the study's catalog rows, which are collected once.  Names
    that differ only in case are one column, spelled as where it appears first.
    """
    tables = list(ADVERSE_EVENTS)
    first, types = {}, {}
    for r in study.catalog_rows:
        if r["table_name"] in tables:
            name = r["column_name"].lower()
            place = (tables.index(r["table_name"]), r["ordinal_position"], r["column_name"])
            first[name] = min(first.get(name, place), place)
            types.setdefault(name, set()).add(r["data_type"])
    return T.StructType([T.StructField(first[name][-1], SPARK_TYPES[resolve_type_name(types[name], aliases=True)])
                         for name in sorted(first, key=first.get)])


def unified_adverse_events(study: Study) -> DataFrame:
    """The three feeds over the union of their columns, one catalog-chosen type per column."""
    schema = ae_schema(study)
    return H.unify_inferred([study.table(t) for t in ADVERSE_EVENTS], schema)


def unify_adverse_events(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the unified adverse-event table, replacing it, and return it."""
    target = target_dir or run_dir(spark, "unified_ae")
    write_table(unified_adverse_events(Study(spark, source_dir)), target)
    return spark.read.parquet(target)


def pad_missing_ae_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Study C's feed aligned to the unified adverse-event schema, absent columns typed NULLs."""
    study = Study(spark, source_dir)
    return H.pad_to_schema(study.table("ae_c"), ae_schema(study))


def age_summary_by_arm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and age statistics per arm code over the unified demographics."""
    u = unified_demographics(Study(spark, source_dir))
    return u.groupBy("ARMCD").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("AGE").alias("n_age"),
        F.min("AGE").cast("double").alias("min_age"), F.max("AGE").cast("double").alias("max_age"),
        F.avg("AGE").alias("mean_age"))


def deaths_by_arm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct subjects and distinct subjects with a recorded death, per arm code."""
    u = unified_demographics(Study(spark, source_dir))
    died = F.col("DTHDT").isNotNull() | F.upper(F.trim(F.col("DTHFL"))).isin("Y", "TRUE")
    return u.groupBy("ARMCD").agg(
        F.count_distinct("USUBJID").alias("n_subjects"),
        F.count_distinct(F.when(died, F.col("USUBJID"))).alias("n_deaths"))


def subjects_per_site(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct subjects and rows per site over the unified demographics."""
    u = unified_demographics(Study(spark, source_dir))
    return u.groupBy("SITEID").agg(F.count_distinct("USUBJID").alias("n_subjects"),
                                   F.count(F.lit(1)).alias("n_rows"))


def approx_distinct_subjects_by_site(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct subjects per site (relative error about ``rsd``)."""
    u = unified_demographics(Study(spark, source_dir))
    return u.groupBy("SITEID").agg(F.approx_count_distinct("USUBJID", rsd).cast("double").alias("n_subjects_approx"))


def ae_incidence_by_arm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each arm's subjects with at least one adverse event in any feed.

    Both sides are reduced to one row per subject before the join, so a subject with a
    huge number of events costs no more than any other.
    """
    study = Study(spark, source_dir)
    subjects = unified_demographics(study).where(F.col("USUBJID").isNotNull()).select("ARMCD", "USUBJID").distinct()
    with_ae = study.subject_ids(ADVERSE_EVENTS).select(F.col("usubjid").alias("USUBJID")).distinct()
    flagged = subjects.join(with_ae.withColumn("_ae", F.lit(1)), "USUBJID", "left")
    return (flagged.groupBy("ARMCD")
            .agg(F.count(F.lit(1)).alias("n_subjects"), F.count("_ae").alias("n_with_ae"))
            .withColumn("share", F.try_divide(F.col("n_with_ae").cast("double"), F.col("n_subjects"))))
