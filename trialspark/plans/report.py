"""Study A demographics report and the subject-level summaries around it.

The report writes four tables: mean age by race, the Asian over-70 cohort with birth
dates shifted, participation durations, and the cohort's age total.  Means and durations
use the unshifted, unfiltered input; the total covers only the cohort.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.casts import strip_ws
from ..functions.masks import band, recode
from ..operators.analytics import cohort, days_between, mean_by, shift_dates, total
from ..session import run_dir
from ..sources.files import Namespace, count_tables
from .study import Study

MEAN_AGE_BY_RACE_SQL = """
SELECT race, avg(age) AS avg_age FROM dm_a GROUP BY race
"""

ASIAN_OVER_70_COHORT_SQL = """
SELECT usubjid, studyid, siteid, subjname, sex, age, ageu, race, brthdt + 5 AS brthdt, rfstdtc, rfendtc,
       visitdt, arm, armcd, dthdt, dthfl, updated_at
FROM dm_a WHERE age > 70 AND race = 'Asian'
"""

COHORT_TOTAL_AGE_SQL = """
SELECT CAST(sum(age) AS BIGINT) AS total_age FROM dm_a WHERE age > 70 AND race = 'Asian'
"""

# Text read as a date: yyyy-mm-dd prefix (time ignored) or exactly yyyy-mm (1st of the month).
ISO_DATE_SQL = """CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
       THEN CAST(try_strptime(substr({c}, 1, 10), '%Y-%m-%d') AS DATE)
     WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}$')
       THEN CAST(try_strptime({c} || '-01', '%Y-%m-%d') AS DATE) END"""

PARTICIPATION_DAYS_SQL = f"""
SELECT usubjid, updated_at, rfstdtc, rfendtc,
       CAST(date_diff('day', {ISO_DATE_SQL.format(c='rfstdtc')}, {ISO_DATE_SQL.format(c='rfendtc')}) AS INTEGER) AS date_diff
FROM dm_a
"""

SHIFT_BIRTH_DATES_SQL = """
SELECT usubjid, updated_at, brthdt + 5 AS brthdt FROM dm_a
"""

# One row per study A subject: its most recently updated record.
LATEST_DM_A_CTE = """
latest AS (SELECT * FROM dm_a QUALIFY row_number() OVER (PARTITION BY usubjid ORDER BY updated_at DESC) = 1)
"""

NEGATIVE_PARTICIPATION_DAYS_SQL = f"""
WITH {LATEST_DM_A_CTE}
SELECT * FROM (
  SELECT usubjid, siteid, rfstdtc, rfendtc,
         CAST(date_diff('day', {ISO_DATE_SQL.format(c='rfstdtc')}, {ISO_DATE_SQL.format(c='rfendtc')}) AS INTEGER) AS date_diff
  FROM latest) WHERE date_diff < 0
"""

MEAN_AGE_BY_RACE_NORMALIZED_SQL = f"""
WITH {LATEST_DM_A_CTE}
SELECT NULLIF(upper(trim(race)), '') AS race, count(*) AS n_subjects, avg(age) AS avg_age
FROM latest GROUP BY 1
"""

SITE_ENROLLMENT_BY_MONTH_SQL = f"""
WITH {LATEST_DM_A_CTE}
SELECT siteid, CASE WHEN regexp_matches(substr(rfstdtc, 1, 7), '^[0-9]{{4}}-[0-9]{{2}}$')
                    THEN substr(rfstdtc, 1, 7) END AS month,
       count(*) AS n_subjects
FROM latest GROUP BY 1, 2
"""

REIDENTIFICATION_RISK_SMALL_GROUPS_SQL = f"""
WITH {LATEST_DM_A_CTE}
SELECT age_band, sex, race, siteid, count(*) AS n_subjects FROM (
  SELECT CAST(floor(age / 10) * 10 AS BIGINT) || '-' || CAST(floor(age / 10) * 10 + 9 AS BIGINT) AS age_band,
         CASE sex WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' END AS sex, race, siteid
  FROM latest)
GROUP BY ALL HAVING count(*) < 5
"""


def mean_age_by_race(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean age per race exactly as stored (case and spaces matter), NULL race a group."""
    return mean_by(Study(spark, source_dir).table("dm_a"), "race", "age", "avg_age")


def asian_over_70_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Study A rows older than 70 and recorded as exactly 'Asian', birth dates moved 5 days."""
    return shift_dates(cohort(Study(spark, source_dir).table("dm_a")), "brthdt")


def cohort_total_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total age of the cohort, duplicate rows counted each time; NULL when nobody qualifies."""
    return total(cohort(Study(spark, source_dir).table("dm_a")), "age", "total_age")


def participation_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from participation start to end for every study A row."""
    dm = Study(spark, source_dir).table("dm_a").select("usubjid", "updated_at", "rfstdtc", "rfendtc")
    return days_between(dm, "rfstdtc", "rfendtc", "date_diff")


def shift_birth_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every study A birth date moved 5 days later."""
    dm = Study(spark, source_dir).table("dm_a").select("usubjid", "updated_at", "brthdt")
    return shift_dates(dm, "brthdt")


def negative_participation_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subjects (latest record each) whose participation ends before it starts."""
    latest = Study(spark, source_dir).latest_dm_a(["siteid", "rfstdtc", "rfendtc"])
    return days_between(latest, "rfstdtc", "rfendtc", "date_diff").where(F.col("date_diff") < 0)


def mean_age_by_race_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean age per race with race trimmed and upper-cased, each subject counted once."""
    latest = Study(spark, source_dir).latest_dm_a(["race", "age"])
    race = F.nullif(F.upper(strip_ws(F.col("race"))), F.lit(""))
    return latest.groupBy(race.alias("race")).agg(F.count(F.lit(1)).alias("n_subjects"), F.avg("age").alias("avg_age"))


def site_enrollment_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subjects starting participation per site and month (yyyy-mm of the start)."""
    latest = Study(spark, source_dir).latest_dm_a(["siteid", "rfstdtc"])
    prefix = F.substring("rfstdtc", 1, 7)
    month = F.when(prefix.rlike(r"^\d{4}-\d{2}\z"), prefix)
    return latest.groupBy("siteid", month.alias("month")).agg(F.count(F.lit(1)).alias("n_subjects"))


def approx_age_quantiles_by_race(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of age per race (rank error about 1/accuracy of n)."""
    dm = Study(spark, source_dir).table("dm_a").where(F.col("age").isNotNull())
    q = F.percentile_approx(F.col("age"), [0.5, 0.9], accuracy)
    return (dm.groupBy("race").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("race", "n", F.col("_q")[0].cast("double").alias("p50"), F.col("_q")[1].cast("double").alias("p90")))


def reidentification_risk_small_groups(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Masked quasi-identifier combinations (age band, recoded sex, race, site) held by fewer than k subjects."""
    latest = Study(spark, source_dir).latest_dm_a(["age", "sex", "race", "siteid"])
    quasi = latest.select(band(F.col("age")).alias("age_band"), recode(F.col("sex")).alias("sex"), "race", "siteid")
    return (quasi.groupBy("age_band", "sex", "race", "siteid").agg(F.count(F.lit(1)).alias("n_subjects"))
            .where(F.col("n_subjects") < k))


REPORT_OUTPUTS = ("age_by_race", "cohort", "durations", "cohort_age_total")


def write_report(dm: DataFrame, target) -> None:
    """Write the four report tables to the namespace ``target``, each replacing its previous version.

    The total is computed from the written cohort, so the source is scanned three times
    (not five), and the shifted full table is never kept.
    """
    durations = days_between(dm.select("usubjid", "updated_at", "rfstdtc", "rfendtc"), "rfstdtc", "rfendtc")
    first = {"age_by_race": mean_by(dm, "race", "age", "avg_age"),
             "cohort": shift_dates(cohort(dm), "brthdt"), "durations": durations}
    # The three tables read the source independently; write them as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(first)) as pool:
        list(pool.map(lambda name: target.write(first[name], name), first))
    target.write(total(target.read(dm.sparkSession, "cohort"), "age", "total_age").coalesce(1), "cohort_age_total")


def write_report_files(dm: DataFrame, target_dir: str) -> dict[str, str]:
    """Write the report tables under ``target_dir``; returns output -> written path."""
    target = Namespace(target_dir, suffix="")
    write_report(dm, target)
    return {name: target.path(name) for name in REPORT_OUTPUTS}


def demographics_report(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the study A report tables and return one row per output with its row count."""
    target_dir = target_dir or run_dir(spark, "demographics_report")
    paths = write_report_files(Study(spark, source_dir).table("dm_a"), target_dir)
    return count_tables(spark, paths, label="output")


DEMOGRAPHICS_REPORT_SQL = """
SELECT 'age_by_race' AS output, count(DISTINCT race) + max(CASE WHEN race IS NULL THEN 1 ELSE 0 END) AS rows FROM dm_a
UNION ALL SELECT 'cohort', count(*) FROM dm_a WHERE age > 70 AND race = 'Asian'
UNION ALL SELECT 'durations', count(*) FROM dm_a
UNION ALL SELECT 'cohort_age_total', 1
"""
