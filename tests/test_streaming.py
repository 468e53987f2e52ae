"""Streaming jobs: after any number of restarts every input row lands exactly once."""

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trialspark.plans.harmonize import ae_schema, unified_adverse_events
from trialspark.plans.study import Study
from trialspark.streaming import jobs

from .conftest import data_dir
from .oracle_util import rows


def _split(spark, table, folder, parts=3):
    """Write a table as ``parts`` files in the order rows arrived, returning the file paths to release."""
    df = spark.read.parquet(f"{data_dir('odd')}/{table}.parquet")
    ordered = df.withColumn("_k", F.ntile(parts).over(Window.orderBy("loaded_at")))
    out = []
    for i in range(1, parts + 1):
        path = f"{folder}/staging/{i}"
        ordered.where(F.col("_k") == i).drop("_k").coalesce(1).write.parquet(path)
        out.append(path)
    return df, out


def _release(spark, staged, feed_dir, i):
    """Deliver one staged file into the feed folder."""
    spark.read.parquet(staged).coalesce(1).write.mode("append").parquet(feed_dir)


def test_dedup_across_restarts(spark, scratch):
    df, staged = _split(spark, "ae_c", scratch)
    feed_dir, target, ckpt = f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ckpt"
    feed = jobs.Feed(feed_dir)
    for i, part in enumerate(staged):
        _release(spark, part, feed_dir, i)
        # Re-send an already delivered part: its rows must not be written twice.
        _release(spark, staged[0], feed_dir, i)
        jobs.stream_dedup(spark, feed, "aeid", target, ckpt)
    jobs.stream_dedup(spark, feed, "aeid", target, ckpt)
    assert rows(spark.read.parquet(target).collect()) == rows(df.distinct().collect())


def test_daily_counts_across_restarts(spark, scratch):
    df, staged = _split(spark, "ae_a", scratch)
    feed_dir, target, ckpt = f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ckpt"
    for i, part in enumerate(staged):
        _release(spark, part, feed_dir, i)
        jobs.stream_daily_counts(spark, jobs.Feed(feed_dir), target, ckpt)
    want = df.groupBy(F.col("aestdt").alias("onset_date"), "aedecod").agg(F.count(F.lit(1)).alias("n_events"))
    assert rows(jobs.read_daily_counts(spark, target).collect()) == rows(want.collect())


def test_quarantine_splits_every_row_once(spark, scratch):
    df, staged = _split(spark, "ae_b", scratch)
    feed_dir = f"{scratch}/feed"
    for i, part in enumerate(staged):
        _release(spark, part, feed_dir, i)
        paths = jobs.stream_quarantine(spark, jobs.Feed(feed_dir), f"{scratch}/out", f"{scratch}/ckpt")
    late = jobs.late_condition(30)
    assert rows(spark.read.parquet(paths["quarantine"]).collect()) == rows(df.where(late).collect())
    assert rows(spark.read.parquet(paths["clean"]).collect()) == rows(df.where(~late).collect())


def test_unified_stream_equals_batch(spark, scratch):
    study = Study(spark, data_dir("odd"))
    feeds = {}
    for t in ("ae_a", "ae_b", "ae_c"):
        _, staged = _split(spark, t, f"{scratch}/{t}", parts=2)
        feeds[t] = (jobs.Feed(f"{scratch}/{t}/feed"), staged)
    target, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    for i in range(2):
        for t, (feed, staged) in feeds.items():
            _release(spark, staged[i], feed.path, i)
        jobs.stream_unified(spark, {t: f for t, (f, _) in feeds.items()}, ae_schema(study), target, ckpt)
    assert rows(spark.read.parquet(target).collect()) == rows(unified_adverse_events(study).collect())


def test_streams_read_tables_stored_as_folders(spark, scratch):
    from trialspark.streaming import queries

    for name in ("ae_a", "ae_b", "ae_c", "mask_rules", "column_catalog"):
        spark.read.parquet(f"{data_dir('odd')}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/src/{name}.parquet")
    for query in (queries.stream_daily_ae_counts, queries.stream_quarantine_late_events, queries.stream_dedup_vendor_events):
        assert rows(query(spark, f"{scratch}/src").collect()) == rows(query(spark, data_dir("odd")).collect())
