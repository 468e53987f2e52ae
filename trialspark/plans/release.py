"""Releasing study A demographics so that nobody stands out.

A release generalises as little as it must: columns are blanked one after the other until
few enough subjects share their combination of attributes with fewer than k others, and
those few are left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.masks import band, hash_text, recode
from ..functions.textdates import strip_ws
from ..session import run_dir
from ..sources.files import write_table
from .study import Study

# Quasi-identifiers of a released subject; the last one is blanked first.
ATTRIBUTES = ("age_band", "sex", "race", "siteid")


def group_sizes(subjects: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Subjects per combination at every level of blanking: ``level``, the attributes and ``n``.

    Subjects are counted once, by all attributes; a rollup of these counts gives the levels.
    """
    counts = subjects.groupBy(*attributes).agg(F.count(F.lit(1)).alias("_n"))
    # One bit of the grouping id is set for each blanked attribute, from the last one on.
    return counts.rollup(*attributes).agg(F.bit_count(F.grouping_id()).cast("int").alias("level"), F.sum("_n").alias("n"))


def release_level(sizes: DataFrame, k: int, limit: float) -> int | None:
    """The lowest level at which at most ``limit`` of all subjects are in groups smaller than ``k``."""
    exposed = F.coalesce(F.sum(F.when(F.col("n") < k, F.col("n"))), F.lit(0))
    levels = sizes.groupBy("level").agg(exposed.alias("exposed"), F.sum("n").alias("subjects"))
    return levels.where(F.col("exposed") <= limit * F.col("subjects")).agg(F.min("level")).first()[0]


def k_anonymous(subjects: DataFrame, attributes: Sequence[str], k: int, limit: float) -> DataFrame:
    """``subjects`` with as many of the last ``attributes`` blanked as needed, plus ``level``, their number.

    Every combination that is left has ``k`` subjects or more. NULL is a value like any
    other. When even blanking everything exposes too many, nothing is released.
    """
    sizes = group_sizes(subjects, attributes)
    level = release_level(sizes, k, limit)
    if level is None:
        return subjects.withColumn("level", F.lit(0)).limit(0)
    blank = attributes[len(attributes) - level:]
    types = subjects.schema
    out = subjects.withColumns({c: F.lit(None).cast(types[c].dataType) for c in blank} | {"level": F.lit(level)})
    small = sizes.where((F.col("level") == level) & (F.col("n") < k)).select(*(F.col(c).alias(f"_{c}") for c in attributes))
    same = F.lit(True)
    for c in attributes:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return out.join(small, same, "left_anti")


def release_k_anonymous_demographics(spark: SparkSession, source_dir: str, target_dir: str | None = None,
                                     k: int = 5, limit: float = 0.05) -> DataFrame:
    """Write study A demographics so that at least ``k`` subjects share each published combination, and return them."""
    latest = Study(spark, source_dir).latest_dm_a(["age", "sex", "race", "siteid"])
    race = F.nullif(F.upper(strip_ws(F.col("race"))), F.lit(""))
    subjects = latest.select(hash_text(F.col("usubjid")).alias("pseudonym"), band(F.col("age")).alias("age_band"),
                             recode(F.col("sex")).alias("sex"), race.alias("race"), "siteid")
    target = target_dir or run_dir(spark, "k_anonymous_demographics")
    write_table(k_anonymous(subjects, ATTRIBUTES, k, limit), target)
    return spark.read.parquet(target)


RELEASE_K_ANONYMOUS_DEMOGRAPHICS_SQL = r"""
WITH s AS (
  SELECT CASE WHEN usubjid <> '' THEN sha256(usubjid) END AS pseudonym,
         CAST(floor(age / 10) * 10 AS BIGINT) || '-' || CAST(floor(age / 10) * 10 + 9 AS BIGINT) AS age_band,
         CASE sex WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' END AS sex,
         nullif(upper(regexp_replace(race, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), '') AS race, siteid
  FROM dm_a QUALIFY row_number() OVER (PARTITION BY usubjid ORDER BY updated_at DESC) = 1),
l AS (
  SELECT level, pseudonym, CASE WHEN level < 4 THEN age_band END AS age_band, CASE WHEN level < 3 THEN sex END AS sex,
         CASE WHEN level < 2 THEN race END AS race, CASE WHEN level < 1 THEN siteid END AS siteid
  FROM s, (SELECT unnest([0, 1, 2, 3, 4]) AS level)),
n AS (SELECT *, count(*) OVER (PARTITION BY level, age_band, sex, race, siteid) AS size FROM l),
best AS (SELECT min(level) AS level FROM
         (SELECT level FROM n GROUP BY level HAVING count(*) FILTER (WHERE size < 5) <= 0.05 * count(*)))
SELECT pseudonym, age_band, sex, race, siteid, level FROM n WHERE level = (SELECT level FROM best) AND size >= 5
"""
