"""Command line: run one job over a source namespace.

    python -m trialspark deidentify /data/study /data/masked
    python -m trialspark deidentify-strict /data/study /data/masked   # exits non-zero on any problem
    python -m trialspark check-codes /data/study                        # exits non-zero on bad sex codes

The session comes from ``spark-submit`` (or a local one for a laptop); set
``spark.checkpoint.dir`` to a shared folder on a cluster.  The job's summary is printed.
"""

from __future__ import annotations

import argparse
import sys

from .plans import checks, deidentify, harmonize, loading, refresh, report, rulesets
from .session import build_session
from .streaming import queries as streams

# Jobs that write take (spark, source_dir, target_dir); checks take (spark, source_dir).
WRITE_JOBS = {
    "deidentify": deidentify.deidentify_study_tables,
    "deidentify-resume": deidentify.resume_deidentify_after_stop,
    "deidentify-strict": lambda spark, src, dst: deidentify.deidentify_study_tables_strict(spark, src, dst, fail=True),
    "unify-demographics": harmonize.unify_demographics,
    "unify-adverse-events": harmonize.unify_adverse_events,
    "report": report.demographics_report,
    "nightly": refresh.nightly_trial_refresh,
    "ingest": loading.ingest_raw_extracts,
    "copy": loading.copy_source_table,
    "upsert-demographics": loading.upsert_latest_demographics,
    "stream-deidentify": streams.stream_deidentify_adverse_events,
    "stream-unify": streams.stream_unify_adverse_events,
    "stream-daily-counts": streams.stream_daily_ae_counts,
    "stream-quarantine": streams.stream_quarantine_late_events,
    "stream-dedup": streams.stream_dedup_vendor_events,
}
CHECK_JOBS = {
    "require-rules": lambda spark, src: rulesets.require_rules_and_tables(spark, src, fail=True),
    "check-codes": lambda spark, src: checks.strict_recode_check(spark, src, fail=True),
    "check-text-dates": lambda spark, src: checks.strict_text_date_check(spark, src, fail=True),
    "validate": deidentify.validate_masking,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="trialspark", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(WRITE_JOBS) + sorted(CHECK_JOBS))
    parser.add_argument("source_dir")
    parser.add_argument("target_dir", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    try:
        if args.job in WRITE_JOBS:
            result = WRITE_JOBS[args.job](spark, args.source_dir, args.target_dir)
        else:
            result = CHECK_JOBS[args.job](spark, args.source_dir)
        result.show(100, truncate=False)
    except Exception as err:  # report and fail the run; messages carry counts, never cell values
        print(f"{args.job} failed: {err}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
