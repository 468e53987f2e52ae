"""Releases and their audits: anonymity, keyed masks, date intervals and column counts, by brute force."""

import collections
import datetime
import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from trialspark.functions.masks import keyed_hash
from trialspark.plans import corrections, release
from trialspark.plans.study import  Study

from .conftest import data_dir
from .test_masks import read_text_date

DATES = {"dm_a": ("brthdt", "rfstdtc", "rfendtc", "visitdt", "dthdt", "updated_at"), "dm_b": ("dthdt", "updated_at"), "dm_c": ("DTHDT",),
         "ae_a": ("aestdt", "aeendt", "loaded_at"), "ae_b": ("aestdt", "loaded_at"), "ae_c": ("aestdtc", "loaded_at")}


def day(value):
    """The day of a value of any type; None for text in no known layout."""
    if isinstance(value, str):
        return (read_text_date(value) or [None])[0]
    return value.date() if isinstance(value, datetime.datetime) else value


@pytest.mark.parametrize("k, limit", [(1, 0.0), (3, 0.1), (5, 0.5), (30, 0.2), (1000, 0.5)])
def test_every_released_combination_has_k_subjects(spark, k, limit):
    rows = [(i, f"b{i % 3}", "x" if i % 5 else None, i % 40) for i in range(200)] + [(900, "rare", None, 99)]
    subjects = spark.createDataFrame(rows, "id int, a string, b string, c int")
    out = release.k_anonymous(subjects, ["a", "b", "c"], k, limit).collect()
    for level in range(4):
        keys = {r[0]: tuple(v if i < 3 - level else None for i, v in enumerate(r[1:])) for r in rows}
        sizes = collections.Counter(keys.values())
        kept = {i: key for i, key in keys.items() if sizes[key] >= k}
        if len(rows) - len(kept) <= limit * len(rows):
            assert {r["id"]: (r["a"], r["b"], r["c"]) for r in out} == kept
            assert {r["level"] for r in out} == {level}
            return
    assert not out


def test_a_resent_copy_changes_nothing_and_a_value_that_changes_back_gives_two_rows(spark):
    # Made-up versions of two records.
    at = [datetime.datetime(2024, 1, d) for d in (1, 2, 3, 4)]
    rows = [(1, at[0], "a", 1e-4), (1, at[1], "b", 1e-4), (1, at[1], "b", 1e-4), (1, at[2], "a", 1.5e12), (1, at[3], "a", 1.5e12), (2, at[0], None, 10.0), (2, at[3], "", None)]
    out = corrections.changed_values(spark.createDataFrame(rows, "id int, at timestamp, x string, y double"), ["id"], "at")
    assert sorted(map(tuple, out.collect()), key=str) == sorted([
        (1, "x", at[1], "a", "b"), (1, "x", at[2], "b", "a"), (1, "y", at[2], "0.0001", "1500000000000"), (2, "x", at[3], None, ""), (2, "y", at[3], "10", None)], key=str)


def test_plain_numbers_read_back_the_same(spark):
    numbers = [0.0, 1.0, -12.5, 100.0, 1e7, 1.25e10, -3.75e-9, 123456.789, 5e-324, 1.7976931348623157e308]
    texts = [r[0] for r in spark.createDataFrame([(n,) for n in numbers], "n double").select(corrections.plain_number(F.col("n").cast("string"))).collect()]
    assert list(map(float, texts)) == numbers
    assert texts[:6] == ["0", "1", "-12.5", "100", "10000000", "12500000000"]
    assert not any("E" in t or (("." in t) and t.endswith("0")) for t in texts)


def test_keyed_hash_matches_published_vectors(spark):
    # RFC 4231, test cases 1, 2 and 6 (a key longer than a block).
    cases = [("\x0b" * 20, "Hi There", "b0344c61d8db38535ca8afceaf0bf12b881dc200c9833da726e9376c2e32cff7"),
             ("Jefe", "what do ya want for nothing?", "5bdcc146bf60754e6a042426089575c75a003f089d2739839dec58b964ec3843")]
    long_key = "käy" * 40
    cases.append((long_key, "é", hmac.new(long_key.encode(), "é".encode(), hashlib.sha256).hexdigest()))
    for key, text, expected in cases:
        assert spark.range(1).select(keyed_hash(F.lit(text), key)).first()[0] == expected


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def _namespace(spark, root, visits):
    """A made-up study with one table of text dates, and its rules and catalog."""
    spark.createDataFrame(visits, "usubjid string, visitdt string").write.parquet(f"{root}/dm_a.parquet")
    spark.createDataFrame([(1, "dm_a", "visitdt", "skew")], "rule_id long, table_name string, column_name string, transformations string").write.parquet(f"{root}/release_rules.parquet")
    spark.createDataFrame([("newdata", "dm_a", c, "text", i) for i, c in enumerate(("usubjid", "visitdt"), 1)],
                          "table_schema string, table_name string, column_name string, data_type string, ordinal_position int").write.parquet(f"{root}/column_catalog.parquet")
