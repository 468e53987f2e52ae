"""Time from participation start to the first adverse event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.textdates import iso_prefix_date
from .report import ISO_DATE_SQL, LATEST_DM_A_CTE
from .study import Study

TIME_TO_FIRST_EVENT_BY_ARM_SQL = f"""
WITH {LATEST_DM_A_CTE},
     spans AS (SELECT usubjid, armcd, {ISO_DATE_SQL.format(c='rfstdtc')} AS s, {ISO_DATE_SQL.format(c='rfendtc')} AS e FROM latest),
     onsets AS (SELECT usubjid, aestdt AS onset FROM ae_a
                UNION SELECT usubjid, DATE '1970-01-01' + CAST(floor(epoch(aestdt) / 86400) AS INTEGER) FROM ae_b),
     times AS (SELECT armcd, min(onset) AS first, coalesce(min(onset), any_value(e)) - any_value(s) AS t
               FROM spans LEFT JOIN onsets ON spans.usubjid = onsets.usubjid AND onset BETWEEN s AND e
               WHERE s <= e GROUP BY spans.usubjid, armcd),
     days AS (SELECT armcd, t AS day, count(first) AS n_events FROM times GROUP BY ALL HAVING count(first) > 0),
     risk AS (SELECT d.armcd, d.day, count(*) AS n_at_risk, any_value(d.n_events) AS n_events
              FROM days d JOIN times ON times.armcd = d.armcd AND times.t >= d.day GROUP BY 1, 2)
SELECT armcd, CAST(day AS INTEGER) AS day, n_at_risk, n_events,
       product(1 - n_events / n_at_risk) OVER (PARTITION BY armcd ORDER BY day) AS survival
FROM risk
"""


def times_to_event(subjects: DataFrame, onsets: DataFrame) -> DataFrame:
    """Days until each subject's first event, or until its end when it has none (``had_event`` false).

    ``subjects`` has one row per ``usubjid`` with the dates ``start`` and ``end``; those that
    lack one, or end before they start, are left out. ``onsets`` (``usubjid``, ``onset``) count
    from start to end, both included. A subject's events are reduced to their days before the
    join, so one with very many events stays small.
    """
    spans = subjects.where(F.col("start") <= F.col("end"))
    days = onsets.select("usubjid", "onset").distinct()
    inside = spans.select("usubjid", "start", "end").join(days, "usubjid").where(F.col("onset").between(F.col("start"), F.col("end")))
    first = inside.groupBy("usubjid").agg(F.min("onset").alias("first"))
    return (spans.join(first, "usubjid", "left")
            .withColumn("time", F.datediff(F.coalesce("first", "end"), "start"))
            .withColumn("had_event", F.col("first").isNotNull()).drop("first"))


def survival_curve(times: DataFrame, by: str) -> DataFrame:
    """Kaplan-Meier estimate per group: one row for each ``day`` on which someone has the event.

    Subjects are counted per group and day first; the running totals see only these counts.
    """
    days = times.groupBy(by, F.col("time").alias("day")).agg(F.count(F.lit(1)).alias("n"), F.count_if("had_event").alias("n_events"))
    still = Window.partitionBy(by).orderBy(F.desc("day"))
    until = Window.partitionBy(by).orderBy("day")
    at_risk = days.withColumn("n_at_risk", F.sum("n").over(still)).where("n_events > 0")
    survival = F.product(1 - F.col("n_events") / F.col("n_at_risk")).over(until)
    return at_risk.select(by, "day", "n_at_risk", "n_events", survival.alias("survival"))


def time_to_first_event_by_arm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event-free survival per study A arm, from participation start to the first adverse event of either feed."""
    study = Study(spark, source_dir)
    subjects = study.latest_dm_a(["armcd", "rfstdtc", "rfendtc"]).select(
        "usubjid", "armcd", iso_prefix_date(F.col("rfstdtc")).alias("start"), iso_prefix_date(F.col("rfendtc")).alias("end"))
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("aestdt") / 86_400).cast("int"))
    onsets = study.table("ae_a").select("usubjid", F.col("aestdt").alias("onset")).unionByName(
        study.table("ae_b").select("usubjid", utc_day.alias("onset")))
    return survival_curve(times_to_event(subjects, onsets), "armcd")
