"""Operators whose interesting paths the study data does not reach on its own."""

import pytest
from pyspark.sql import functions as F

from trialspark.functions.masks import band
from trialspark.operators.analytics import sample_rows
from trialspark.operators.quality import text_date_check
from trialspark.operators.records import duplicate_stats, latest_by
from trialspark.sources import jdbc

from .oracle_util import rows


def test_latest_by_keeps_requested_columns_and_newest_rows(spark):
    df = spark.createDataFrame([("a", 1, "old", "x"), ("a", 3, "new", "y"), ("b", 2, "only", "z"), ("b", None, "n", "w")],
                               "k string, t int, v string, w string")
    got = rows(latest_by(df, ["k"], "t", ["k", "v"]).collect())
    assert got == [("a", "new"), ("b", "only")]
    assert latest_by(df, ["k"], "t").columns == df.columns


def test_duplicate_stats_treat_nulls_as_equal(spark):
    df = spark.createDataFrame([(None, 1), (None, 1), ("a", None), ("a", None), ("a", 2)], "x string, y int")
    assert tuple(duplicate_stats(df).collect()[0]) == (5, 3)


def test_jdbc_arguments_are_checked_before_any_connection(spark):
    conn = {"url": "jdbc:none://unused"}
    with pytest.raises(ValueError):
        jdbc.read_table(spark, conn, "s.t", partition_column="id", num_partitions=4)
    df = spark.range(1).select(F.lit(1).alias("x"))
    with pytest.raises(ValueError):
        jdbc.write_table(df, conn, "newdata.DM", source_tables=["newdata.dm"])


def test_duplicate_stats_agree_with_distinct_on_floats(spark):
    df = spark.createDataFrame([(0.0, "a"), (-0.0, "a"), (float("nan"), None), (float("nan"), None), (None, "null")],
                               "x double, y string")
    assert tuple(duplicate_stats(df).collect()[0]) == (5, df.distinct().count())


def test_duplicate_stats_see_microseconds_and_empty_tables(spark):
    df = spark.sql("SELECT timestamp_micros(id) AS t FROM range(2)")
    assert tuple(duplicate_stats(df).collect()[0]) == (2, 2)
    assert tuple(duplicate_stats(df.limit(0)).collect()[0]) == (0, 0)


def test_sample_does_not_depend_on_partitions(spark, scratch):
    spark.range(20_000).repartition(8).write.parquet(f"{scratch}/t")
    kept = set()
    for size in ("1m", "4k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        kept.add(tuple(sorted(r["id"] for r in sample_rows(spark.read.parquet(f"{scratch}/t"), 0.02).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(kept) == 1 and 300 < len(kept.pop()) < 500


def test_checks_report_each_column_of_an_empty_table(spark):
    out = text_date_check(spark.createDataFrame([], "a string, b string"), "t", ["a", "b"]).collect()
    assert sorted(map(tuple, out)) == [("t", "a", 0, 0, True), ("t", "b", 0, 0, True)]


def test_bands_reach_both_ends_of_bigint(spark):
    df = spark.createDataFrame([(2**63 - 1,), (-(2**63),)], "v long")
    assert [r[0] for r in df.select(band(F.col("v"))).collect()] == ["9223372036854775800-9223372036854775809", "-9223372036854775810--9223372036854775801"]
