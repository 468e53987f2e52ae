"""Coding adverse-event terms, and reconciling the site's events with the safety database.

Sites code most of the terms they report. What they agree on serves as a coding list for
everything left uncoded. The list holds one row per spelling, so events find their code by
their text as it is; only spellings are normalised, not events.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.terms import normalize_term
from ..operators.records import latest_by
from ..session import shared_dir
from .study import ADVERSE_EVENTS, Study


def own_code() -> Column:
    """The coded term an event came with; '' counts as none."""
    return F.nullif(F.col("aedecod"), F.lit(""))


def spelling_codes(study: Study) -> DataFrame:
    """Each verbatim term (``spelling``) of the feeds with its normalised ``term`` and ``list_code``.

    The code is the one most site-entered rows give the normalised term, the first in
    code-point order among equals; NULL if none does. The table is stored once, so that
    joins can split a very common term's events over several tasks.
    """
    shared_dir(study.spark)
    coded = study.table("ae_a").groupBy("aeterm", own_code().alias("code")).agg(F.count(F.lit(1)).alias("n"))
    votes = coded.where("code IS NOT NULL").groupBy(normalize_term(F.col("aeterm")).alias("term"), "code").agg(F.sum("n").alias("n"))
    chosen = votes.groupBy("term").agg(F.min(F.struct((-F.col("n")).alias("n"), "code"))["code"].alias("list_code"))
    used = reduce(DataFrame.unionByName, (study.table(t).select("aeterm").distinct() for t in ADVERSE_EVENTS)).distinct()
    spellings = used.select(F.col("aeterm").alias("spelling"), normalize_term(F.col("aeterm")).alias("term"))
    return spellings.join(chosen, "term", "left").select("spelling", "term", "list_code").checkpoint()


def code_adverse_event_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every event of the three feeds with a coded term: its own, or the one sites give its verbatim term."""
    study = Study(spark, source_dir)
    codes = spelling_codes(study)
    parts = []
    for table in ADVERSE_EVENTS:
        events = study.table(table)
        if "aedecod" not in events.columns:
            events = events.withColumn("aedecod", F.lit(None).cast("string"))
        events = events.select(F.lit(table).alias("table_name"), "usubjid", F.col("aeseq").cast("string").alias("aeseq"), "loaded_at", "aeterm", own_code().alias("aedecod"))
        if table == "ae_a":  # coded events need no list
            parts.append(events.where("aedecod IS NOT NULL").withColumn("coded_by", F.lit("feed")))
            events = events.where("aedecod IS NULL")
        listed = events.join(codes, F.col("aeterm") == F.col("spelling"), "left")
        by = F.when(F.col("list_code").isNotNull(), "list").otherwise("none")
        parts.append(listed.select("table_name", "usubjid", "aeseq", "loaded_at", "aeterm", F.col("list_code").alias("aedecod"), by.alias("coded_by")))
    return reduce(DataFrame.unionByName, parts)


def reconcile_site_and_safety_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Study A's events by subject, onset day and term: how many the sites and the safety database each have.

    Both feeds are stacked and counted in one aggregate, so an event cannot be matched twice
    or lost, and a missing onset day is a value like any other.
    """
    study = Study(spark, source_dir)
    codes, subjects = spelling_codes(study), study.table("dm_a").select("usubjid")
    parts = []
    for table, code in (("ae_a", own_code()), ("ae_b", F.lit(None).cast("string"))):
        day = F.col("aestdt") if table == "ae_a" else F.date_from_unix_date(F.floor(F.unix_micros("aestdt") / F.lit(86_400_000_000)).cast("int"))
        events = study.table(table).join(subjects, "usubjid", "left_semi").select("usubjid", "aeseq", "loaded_at", "aeterm", code.alias("code"), day.alias("onset_date"))
        events = latest_by(events, ["usubjid", "aeseq"], "loaded_at", ["usubjid", "aeterm", "code", "onset_date"])
        # Events that agree in everything are counted before they meet the list.
        events = events.groupBy("usubjid", "onset_date", "aeterm", "code").agg(F.count(F.lit(1)).alias("n"))
        term = F.coalesce("code", "list_code", "term")
        events = events.join(codes, F.col("aeterm") == F.col("spelling"), "left").select("usubjid", "onset_date", term.alias("term"), "n")
        parts.append(events.select("usubjid", "onset_date", "term", *(
            F.when(F.lit(table == of), F.col("n")).otherwise(0).alias(name) for of, name in (("ae_a", "n_site"), ("ae_b", "n_safety")))))
    counts = parts[0].unionByName(parts[1]).groupBy("usubjid", "onset_date", "term").agg(F.sum("n_site").alias("n_site"), F.sum("n_safety").alias("n_safety"))
    status = F.when(F.col("n_safety") == 0, "site_only").when(F.col("n_site") == 0, "safety_only").otherwise("both")
    return counts.withColumn("status", status)


_TERM = r"upper(trim(regexp_replace(nfc_normalize(aeterm), '[\s\p{Z}\x{85}]+', ' ', 'g')))"
_CODED = f"""
WITH list AS (SELECT {_TERM} AS term, aedecod AS code FROM ae_a WHERE aedecod <> '' GROUP BY 1, 2
              QUALIFY row_number() OVER (PARTITION BY term ORDER BY count(*) DESC, aedecod) = 1),
events AS (
  SELECT 'ae_a' AS table_name, usubjid, CAST(aeseq AS VARCHAR) AS aeseq, loaded_at, aeterm, nullif(aedecod, '') AS own, aestdt AS onset_date FROM ae_a
  UNION ALL SELECT 'ae_b', usubjid, CAST(aeseq AS VARCHAR), loaded_at, aeterm, NULL, CAST(aestdt AT TIME ZONE 'UTC' AS DATE) FROM ae_b
  UNION ALL SELECT 'ae_c', usubjid, aeseq, loaded_at, aeterm, NULL, NULL FROM ae_c),
coded AS (SELECT events.*, {_TERM} AS plain, code FROM events LEFT JOIN list ON {_TERM} = term)
"""

CODE_ADVERSE_EVENT_TERMS_SQL = _CODED + """
SELECT table_name, usubjid, aeseq, loaded_at, aeterm, coalesce(own, code) AS aedecod,
       CASE WHEN own IS NOT NULL THEN 'feed' WHEN code IS NOT NULL THEN 'list' ELSE 'none' END AS coded_by FROM coded
"""

RECONCILE_SITE_AND_SAFETY_EVENTS_SQL = _CODED + """
, latest AS (SELECT * FROM coded WHERE table_name <> 'ae_c' AND usubjid IN (SELECT usubjid FROM dm_a)
             QUALIFY row_number() OVER (PARTITION BY table_name, usubjid, aeseq ORDER BY loaded_at DESC) = 1)
SELECT usubjid, onset_date, coalesce(own, code, plain) AS term, count(*) FILTER (WHERE table_name = 'ae_a') AS n_site,
       count(*) FILTER (WHERE table_name = 'ae_b') AS n_safety,
       CASE WHEN min(table_name) <> max(table_name) THEN 'both' WHEN min(table_name) = 'ae_a' THEN 'site_only' ELSE 'safety_only' END AS status
FROM latest GROUP BY 1, 2, 3
"""
