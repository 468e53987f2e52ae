"""Inspecting masking rules and the source catalog before a masking run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import rules as R
from ..sources.catalog import catalog_from_schemas
from .study import ADVERSE_EVENTS, DATA_TABLES, Study

_NORM = "SELECT rule_id, replace(table_name, 'sdtm.', '') AS table_name, lower(column_name) AS column_name, transformations FROM mask_rules"
_SOURCES = "SELECT DISTINCT table_name FROM column_catalog WHERE table_schema = 'newdata'"
_COLUMNS = "SELECT table_name, column_name FROM column_catalog WHERE table_schema = 'newdata'"
_KNOWN = "('encrypt', 'skew', 'generalize', 'redact', 'recode')"

NORMALIZE_RULES_SQL = _NORM

GROUP_RULES_SQL = f"""
SELECT table_name, transformations, min(rule_id) AS first_rule_id, list(column_name ORDER BY rule_id) AS columns
FROM ({_NORM}) GROUP BY 1, 2
"""

TABLES_WITH_RULES_SQL = f"""
SELECT table_name FROM ({_SOURCES}) WHERE table_name IN (SELECT table_name FROM ({_NORM}))
"""

RULES_FOR_ABSENT_TABLES_SQL = f"""
SELECT * FROM ({_NORM}) WHERE table_name NOT IN ({_SOURCES})
"""

RULES_MISSING_COLUMNS_SQL = f"""
SELECT r.* FROM ({_NORM}) r WHERE r.table_name IN ({_SOURCES})
  AND NOT EXISTS (SELECT 1 FROM ({_COLUMNS}) c WHERE c.table_name = r.table_name AND lower(c.column_name) = r.column_name)
"""

UNKNOWN_RULE_NAMES_SQL = f"""
SELECT * FROM mask_rules WHERE transformations NOT IN {_KNOWN}
"""

DUPLICATE_RULES_SQL = f"""
SELECT table_name, column_name, transformations, list(rule_id ORDER BY rule_id) AS rule_ids, count(*) AS n
FROM ({_NORM}) GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

RULE_COLUMN_CASE_MISMATCHES_SQL = f"""
SELECT r.rule_id, r.table_name, r.column_name AS rule_column, c.column_name AS table_column
FROM ({_NORM}) r JOIN ({_COLUMNS}) c ON c.table_name = r.table_name AND lower(c.column_name) = r.column_name
WHERE c.column_name <> r.column_name
  AND NOT EXISTS (SELECT 1 FROM ({_COLUMNS}) e WHERE e.table_name = r.table_name AND e.column_name = r.column_name)
"""

COLUMN_MASK_PLAN_SQL = f"""
SELECT c.table_name, c.column_name,
       coalesce(list(r.transformations ORDER BY r.rule_id) FILTER (WHERE r.rule_id IS NOT NULL), []) AS masks,
       count(r.rule_id) > 0 AS masked
FROM ({_COLUMNS}) c LEFT JOIN (SELECT * FROM ({_NORM}) WHERE transformations IN {_KNOWN}) r
  ON r.table_name = c.table_name AND r.column_name = lower(c.column_name)
GROUP BY 1, 2
"""

REQUIRE_RULES_AND_TABLES_SQL = f"""
SELECT (SELECT count(*) FROM mask_rules) AS n_rules, (SELECT count(*) FROM ({_SOURCES})) AS n_tables,
       (SELECT count(*) FROM mask_rules) > 0 AND (SELECT count(*) FROM ({_SOURCES})) > 0 AS ok
"""

LIST_SOURCE_TABLES_SQL = _SOURCES

LIST_TABLE_COLUMNS_SQL = """
SELECT table_name, column_name, data_type, ordinal_position FROM column_catalog
WHERE table_schema = 'newdata' AND table_name IN ('ae_a', 'ae_b', 'ae_c')
"""


class MaskingPrerequisiteError(RuntimeError):
    """There are no rules or no source tables, so a strict masking run cannot start."""


def normalize_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rules with 'sdtm.' removed from table names and column names lower-cased."""
    return Study(spark, source_dir).norm_rules


def group_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns each rule name masks per table, in rule_id order."""
    return R.group_rules(Study(spark, source_dir).norm_rules)


def tables_with_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source tables that at least one rule names."""
    study = Study(spark, source_dir)
    return R.tables_with_rules(study.source_tables, study.norm_rules)


def rules_for_absent_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rules whose table is not in the source namespace."""
    study = Study(spark, source_dir)
    return R.rules_for_absent_tables(study.norm_rules, study.source_tables)


def rules_missing_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rules naming a column their (existing) table lacks."""
    study = Study(spark, source_dir)
    return R.rules_missing_columns(study.norm_rules, study.columns())


def unknown_rule_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rules whose mask name is not one of the five known masks (exact case)."""
    return R.unknown_rule_names(Study(spark, source_dir).rules)


def duplicate_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rules that repeat and would mask a column twice."""
    return R.duplicate_rules(Study(spark, source_dir).norm_rules)


def rule_column_case_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rules that reach their column only when names are compared ignoring case."""
    study = Study(spark, source_dir)
    return R.rule_column_case_mismatches(study.norm_rules, study.columns())


def column_mask_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every source column with the masks that will apply to it."""
    study = Study(spark, source_dir)
    return R.column_mask_plan(study.norm_rules, study.columns())


def require_rules_and_tables(spark: SparkSession, source_dir: str, fail: bool = True) -> DataFrame:
    """Rule and source-table counts; with ``fail`` an empty side stops the run."""
    study = Study(spark, source_dir)
    n_rules = study.rules.agg(F.count(F.lit(1)).alias("n_rules"))
    n_tables = study.source_tables.agg(F.count(F.lit(1)).alias("n_tables"))
    both = (n_rules.select("n_rules", F.lit(None).cast("bigint").alias("n_tables"))
            .unionByName(n_tables.select(F.lit(None).cast("bigint").alias("n_rules"), "n_tables"))
            .agg(F.max("n_rules").alias("n_rules"), F.max("n_tables").alias("n_tables")))
    report = both.withColumn("ok", (F.col("n_rules") > 0) & (F.col("n_tables") > 0))
    if fail:
        row = report.collect()[0]
        if not row["ok"]:
            raise MaskingPrerequisiteError(f"masking needs rules and tables: n_rules={row['n_rules']}, "
                                           f"n_tables={row['n_tables']}")
    return report


def list_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tables of the source namespace as the catalog lists them."""
    return Study(spark, source_dir).source_tables


def list_table_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns and database types of the three adverse-event tables (source schema only)."""
    return Study(spark, source_dir).columns(list(ADVERSE_EVENTS))


def catalog_from_file_schemas(spark: SparkSession, source_dir: str) -> DataFrame:
    """A column catalog built from the six data tables' own file schemas."""
    study = Study(spark, source_dir)
    return catalog_from_schemas(spark, study.namespace, list(DATA_TABLES))
