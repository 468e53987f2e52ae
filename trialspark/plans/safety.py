"""Adverse-event summaries over the three feeds.

One test subject can hold a large share of a feed's rows.  Every summary that meets a
per-subject table therefore reduces the events to one row per subject (or per subject
and group) *before* joining, so the join sees each subject once and map-side partial
aggregation absorbs the hot subject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.masks import band, recode
from ..functions.terms import normalize_term
from ..functions.textdates import iso_prefix_date, parse_text_date
from ..operators.records import latest_by
from .study import ADVERSE_EVENTS, DEMOGRAPHICS, Study

_LATEST_DM_A = "(SELECT * FROM dm_a QUALIFY row_number() OVER (PARTITION BY usubjid ORDER BY updated_at DESC) = 1)"
_LATEST_AE_B = ("(SELECT * FROM ae_b QUALIFY row_number() OVER (PARTITION BY usubjid, aeseq "
                "ORDER BY loaded_at DESC) = 1)")

AE_TERMS_BY_FREQUENCY_SQL = r"""
WITH t AS (SELECT aeterm, usubjid FROM ae_a UNION ALL SELECT aeterm, usubjid FROM ae_b
           UNION ALL SELECT aeterm, usubjid FROM ae_c)
SELECT upper(trim(regexp_replace(nfc_normalize(aeterm), '[\s\p{Z}\x{85}]+', ' ', 'g'))) AS term,
       count(*) AS n_rows, count(DISTINCT usubjid) AS n_subjects
FROM t GROUP BY 1
"""

AE_COUNTS_BY_AGE_BAND_AND_SEX_SQL = f"""
SELECT CAST(floor(d.age / 10) * 10 AS BIGINT) || '-' || CAST(floor(d.age / 10) * 10 + 9 AS BIGINT) AS age_band,
       CASE d.sex WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' END AS sex,
       count(*) AS n_events, count(DISTINCT d.usubjid) AS n_subjects
FROM ae_b e JOIN {_LATEST_DM_A} d ON e.usubjid = d.usubjid GROUP BY 1, 2
"""

AE_DURATION_BY_TERM_SQL = """
SELECT aedecod, count(*) AS n_events, count(aeendt - aestdt) AS n_with_duration,
       avg(aeendt - aestdt) AS avg_days, max(aeendt - aestdt) AS max_days
FROM (SELECT DISTINCT * FROM ae_a) GROUP BY 1
"""

AE_SEVERITY_BY_ARM_SQL = f"""
WITH ev AS (SELECT * FROM (SELECT DISTINCT * FROM ae_a)
            QUALIFY row_number() OVER (PARTITION BY usubjid, aeseq ORDER BY loaded_at DESC) = 1)
SELECT d.armcd, upper(trim(ev.aesev)) AS severity, count(*) AS n_events
FROM ev JOIN {_LATEST_DM_A} d ON ev.usubjid = d.usubjid GROUP BY 1, 2
"""

AE_END_BEFORE_START_SQL = """
SELECT usubjid, aeseq, loaded_at, aestdt, aeendt, CAST(aeendt - aestdt AS INTEGER) AS days
FROM (SELECT DISTINCT * FROM ae_a) WHERE aeendt < aestdt
"""

AE_PER_SUBJECT_COUNTS_SQL = """
WITH a AS (SELECT usubjid, count(*) AS n FROM (SELECT DISTINCT * FROM ae_a) GROUP BY 1),
     b AS (SELECT usubjid, count(*) AS n FROM (SELECT DISTINCT * FROM ae_b) GROUP BY 1),
     c AS (SELECT usubjid, count(*) AS n FROM (SELECT DISTINCT * FROM ae_c) GROUP BY 1),
     ids AS (SELECT usubjid FROM a UNION SELECT usubjid FROM b UNION SELECT usubjid FROM c)
SELECT ids.usubjid, coalesce(a.n, 0) AS n_ae_a, coalesce(b.n, 0) AS n_ae_b, coalesce(c.n, 0) AS n_ae_c,
       coalesce(a.n, 0) + coalesce(b.n, 0) + coalesce(c.n, 0) AS n_total
FROM ids LEFT JOIN a ON ids.usubjid IS NOT DISTINCT FROM a.usubjid
LEFT JOIN b ON ids.usubjid IS NOT DISTINCT FROM b.usubjid LEFT JOIN c ON ids.usubjid IS NOT DISTINCT FROM c.usubjid
"""

SERIOUS_AE_BY_SITE_SQL = f"""
SELECT d.siteid, count(*) AS n_events, count(*) FILTER (WHERE e.aeser) AS n_serious
FROM {_LATEST_AE_B} e JOIN {_LATEST_DM_A} d ON e.usubjid = d.usubjid GROUP BY 1
"""

ORPHAN_ADVERSE_EVENTS_SQL = """
WITH known AS (SELECT usubjid FROM dm_a UNION SELECT usubjid FROM dm_b UNION SELECT USUBJID FROM dm_c),
     f AS (SELECT 'ae_a' AS table_name, usubjid FROM ae_a UNION ALL SELECT 'ae_b', usubjid FROM ae_b
           UNION ALL SELECT 'ae_c', usubjid FROM ae_c)
SELECT table_name, count(*) AS n_rows,
       count(*) FILTER (WHERE usubjid NOT IN (SELECT usubjid FROM known WHERE usubjid IS NOT NULL)) AS n_orphan_rows,
       count(DISTINCT usubjid) FILTER (WHERE usubjid NOT IN (SELECT usubjid FROM known WHERE usubjid IS NOT NULL))
         AS n_orphan_subjects
FROM f GROUP BY 1
"""

DEDUP_ADVERSE_EVENTS_SQL = _LATEST_AE_B[1:-1]


AE_BEFORE_PARTICIPATION_START_SQL = f"""
WITH ev AS (SELECT usubjid, aeseq, aestdt FROM ae_a
            QUALIFY row_number() OVER (PARTITION BY usubjid, aeseq ORDER BY loaded_at DESC) = 1),
     s AS (SELECT usubjid, rfstdtc, CASE WHEN regexp_matches(rfstdtc, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN CAST(try_strptime(substr(rfstdtc, 1, 10), '%Y-%m-%d') AS DATE)
              WHEN regexp_matches(rfstdtc, '^[0-9]{{4}}-[0-9]{{2}}$')
                THEN CAST(try_strptime(rfstdtc || '-01', '%Y-%m-%d') AS DATE) END AS start_date
           FROM {_LATEST_DM_A})
SELECT ev.usubjid, ev.aeseq, ev.aestdt, s.rfstdtc, CAST(s.start_date - ev.aestdt AS INTEGER) AS days_before
FROM ev JOIN s ON ev.usubjid = s.usubjid WHERE ev.aestdt < s.start_date
"""

LATE_ADVERSE_EVENTS_SQL = """
WITH m AS (SELECT ['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'] AS months),
c AS (SELECT loaded_at, (CASE
  WHEN regexp_matches(aestdtc, '^( [1-9]|[0-9]{1,2})/[0-9]{1,2}/[0-9]{2}$') THEN try(make_date(
      CASE WHEN CAST(split_part(aestdtc, '/', 3) AS INT) >= 69 THEN 1900 ELSE 2000 END + CAST(split_part(aestdtc, '/', 3) AS INT),
      CAST(split_part(aestdtc, '/', 2) AS INT), CAST(trim(split_part(aestdtc, '/', 1)) AS INT)))
  WHEN regexp_matches(aestdtc, '^[0-9]{4}-[0-9]{1,2}-( [1-9]|[0-9]{1,2})$') AND aestdtc NOT LIKE '0000%' THEN try(make_date(
      CAST(split_part(aestdtc, '-', 1) AS INT), CAST(split_part(aestdtc, '-', 2) AS INT),
      CAST(trim(split_part(aestdtc, '-', 3)) AS INT)))
  WHEN regexp_matches(aestdtc, '^( [1-9]|[0-9]{1,2})-[A-Za-z]{3}-[0-9]{4}$') AND split_part(aestdtc, '-', 3) <> '0000'
       AND list_position(m.months, upper(split_part(aestdtc, '-', 2))) IS NOT NULL THEN try(make_date(
      CAST(split_part(aestdtc, '-', 3) AS INT), list_position(m.months, upper(split_part(aestdtc, '-', 2))),
      CAST(trim(split_part(aestdtc, '-', 1)) AS INT)))
END) AS onset FROM ae_c, m)
SELECT 'ae_a' AS table_name, count(*) AS n_rows, count(*) FILTER (WHERE aestdt IS NULL) AS n_no_onset,
       count(*) FILTER (WHERE loaded_at > CAST(aestdt AS TIMESTAMPTZ) + INTERVAL 30 DAY) AS n_late FROM ae_a
UNION ALL
SELECT 'ae_b', count(*), count(*) FILTER (WHERE aestdt IS NULL),
       count(*) FILTER (WHERE loaded_at > aestdt + INTERVAL 30 DAY) FROM ae_b
UNION ALL
SELECT 'ae_c', count(*), count(*) FILTER (WHERE onset IS NULL),
       count(*) FILTER (WHERE loaded_at > CAST(onset AS TIMESTAMPTZ) + INTERVAL 30 DAY) FROM c
"""


def ae_terms_by_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and distinct subjects per normalised verbatim term across the three feeds."""
    study = Study(spark, source_dir)
    terms = None
    for t in ADVERSE_EVENTS:
        part = study.table(t).select("aeterm", "usubjid")
        terms = part if terms is None else terms.unionByName(part)
    # Each spelling is normalised once for each subject that uses it, not once for each row.
    spellings = terms.groupBy("aeterm", "usubjid").agg(F.count(F.lit(1)).alias("_n"))
    return (spellings.groupBy(normalize_term(F.col("aeterm")).alias("term"))
            .agg(F.sum("_n").alias("n_rows"), F.count_distinct("usubjid").alias("n_subjects")))


def ae_counts_by_age_band_and_sex(spark: SparkSession, source_dir: str) -> DataFrame:
    """Safety-feed events and subjects per age band and recoded sex of study A subjects."""
    study = Study(spark, source_dir)
    per_subject = study.table("ae_b").groupBy("usubjid").agg(F.count(F.lit(1)).alias("_n"))
    subjects = study.latest_dm_a(["age", "sex"]).select("usubjid", band(F.col("age")).alias("age_band"),
                                                        recode(F.col("sex")).alias("sex"))
    joined = per_subject.join(subjects, "usubjid")
    return joined.groupBy("age_band", "sex").agg(F.sum("_n").cast("bigint").alias("n_events"),
                                                  F.count(F.lit(1)).alias("n_subjects"))


def ae_duration_by_term(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duration statistics (end minus start, days) per coded term over distinct site-entered events."""
    ae = Study(spark, source_dir).distinct_rows("ae_a", ["aedecod", "aestdt", "aeendt"])
    days = F.datediff("aeendt", "aestdt")
    return ae.groupBy("aedecod").agg(F.count(F.lit(1)).alias("n_events"), F.count(days).alias("n_with_duration"),
                                     F.avg(days).alias("avg_days"), F.max(days).alias("max_days"))


def current_site_events(study: Study, columns=None) -> DataFrame:
    """Site-entered events, the latest load per (subject, sequence number).

    Exact copies need no separate pass: rows equal in subject, sequence number and load
    time are identical, so keeping one per key already drops them.
    """
    return latest_by(study.table("ae_a"), ["usubjid", "aeseq"], "loaded_at", columns)


def ae_severity_by_arm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current study A events per arm and normalised severity."""
    study = Study(spark, source_dir)
    severity = F.upper(F.trim(F.col("aesev")))
    per_subject = (current_site_events(study, ["usubjid", "aeseq", "aesev"])
                   .groupBy("usubjid", severity.alias("severity"))
                   .agg(F.count(F.lit(1)).alias("_n")))
    arms = study.latest_dm_a(["armcd"])
    return (per_subject.join(arms, "usubjid").groupBy("armcd", "severity")
            .agg(F.sum("_n").cast("bigint").alias("n_events")))


def ae_end_before_start(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct site-entered events that end before they start, with the (negative) day count."""
    study = Study(spark, source_dir)
    ae = study.distinct_rows("ae_a", ["aestdt", "aeendt"]).where(F.col("aeendt") < F.col("aestdt"))
    return ae.select("usubjid", "aeseq", "loaded_at", "aestdt", "aeendt",
                     F.datediff("aeendt", "aestdt").alias("days"))


def ae_per_subject_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct events per subject in each feed and in total."""
    study = Study(spark, source_dir)
    parts = []
    for t in ADVERSE_EVENTS:
        counts = study.distinct_rows(t, ["usubjid"]).groupBy("usubjid").agg(F.count(F.lit(1)).alias("_n"))
        parts.append(counts.select("usubjid", *[(F.col("_n") if o == t else F.lit(0).cast("bigint")).alias(f"n_{o}")
                                                for o in ADVERSE_EVENTS]))
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    out = stacked.groupBy("usubjid").agg(*[F.sum(f"n_{t}").cast("bigint").alias(f"n_{t}") for t in ADVERSE_EVENTS])
    return out.withColumn("n_total", sum((F.col(f"n_{t}") for t in ADVERSE_EVENTS), F.lit(0)).cast("bigint"))


def ae_b_current(study: Study, columns=None) -> DataFrame:
    """Safety-feed events, the latest load per (subject, sequence number)."""
    return latest_by(study.table("ae_b"), ["usubjid", "aeseq"], "loaded_at", columns)


def dedup_adverse_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current record per safety-feed event."""
    return ae_b_current(Study(spark, source_dir))


def serious_ae_by_site(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current safety-feed events and serious ones per study A site."""
    study = Study(spark, source_dir)
    per_subject = (ae_b_current(study, ["usubjid", "aeseq", "aeser"]).groupBy("usubjid")
                   .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("aeser")).alias("_s")))
    sites = study.latest_dm_a(["siteid"])
    return (per_subject.join(sites, "usubjid").groupBy("siteid")
            .agg(F.sum("_n").cast("bigint").alias("n_events"), F.sum("_s").cast("bigint").alias("n_serious")))


def ae_before_participation_start(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current site-entered events whose onset is before the subject's participation start.

    An event before the start of participation is either pre-existing and miscoded or a
    date error; either way it needs review before safety analyses.  The start comes from
    the subject's latest study A record (ISO text, time ignored, yyyy-mm as the 1st).
    """
    study = Study(spark, source_dir)
    events = current_site_events(study, ["usubjid", "aeseq", "aestdt"])
    starts = study.latest_dm_a(["rfstdtc"]).withColumn("_start", iso_prefix_date(F.col("rfstdtc")))
    joined = events.join(starts, "usubjid")
    early = joined.where(F.col("aestdt") < F.col("_start"))
    return early.select("usubjid", "aeseq", "aestdt", "rfstdtc",
                        F.datediff(F.col("_start"), F.col("aestdt")).alias("days_before"))


def _onset_micros(df: DataFrame, table: str):
    """Onset as microseconds since the epoch (UTC midnight for dates), per feed."""
    if table == "ae_c":
        return F.unix_date(parse_text_date(F.col("aestdtc"))).cast("bigint") * 86_400_000_000
    if table == "ae_a":
        return F.unix_date(F.col("aestdt")).cast("bigint") * 86_400_000_000
    return F.unix_micros(F.col("aestdt"))


def late_adverse_events(spark: SparkSession, source_dir: str, lag_days: int = 30) -> DataFrame:
    """Per feed: rows, rows without a readable onset, and rows loaded more than ``lag_days`` after onset."""
    study = Study(spark, source_dir)
    parts = []
    for t in ADVERSE_EVENTS:
        df = study.table(t)
        onset = _onset_micros(df, t)
        late = F.unix_micros(F.col("loaded_at")) - onset > lag_days * 86_400_000_000
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(onset.isNull()).alias("n_no_onset"),
                            F.count_if(late).alias("n_late")).select(F.lit(t).alias("table_name"), "*"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def orphan_adverse_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed: rows, and rows and subjects whose id is in no demographics table."""
    study = Study(spark, source_dir)
    known = (study.subject_ids(DEMOGRAPHICS).select("usubjid").where(F.col("usubjid").isNotNull())
             .distinct().withColumn("_known", F.lit(True)))
    per_subject = (study.subject_ids(ADVERSE_EVENTS).groupBy("table_name", "usubjid")
                   .agg(F.count(F.lit(1)).alias("_n")))
    flagged = per_subject.join(known, "usubjid", "left")
    orphan = F.col("_known").isNull()
    feeds = spark.createDataFrame([(t,) for t in ADVERSE_EVENTS], "table_name string")
    return feeds.join(flagged.withColumn("_orphan", orphan), "table_name", "left").groupBy("table_name").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("_orphan"), F.col("_n"))), F.lit(0)).cast("bigint").alias("n_orphan_rows"),
        F.count(F.when(F.col("_orphan"), F.col("usubjid"))).alias("n_orphan_subjects"))


def approx_top_ae_terms(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent coded terms of the site-entered feed with their row counts.

    Counts are exact (a partial-aggregated group-by), which is within any approximation
    tolerance; the top-k is a bounded per-partition selection, not a full sort.
    """
    ae = Study(spark, source_dir).table("ae_a").where(F.col("aedecod").isNotNull())
    counts = ae.groupBy("aedecod").agg(F.count(F.lit(1)).cast("double").alias("n_approx"))
    return counts.orderBy(F.col("n_approx").desc(), F.col("aedecod")).limit(k)
