"""Properties that must hold for any input, checked on generated rows."""

import datetime as dt
from itertools import combinations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialspark.functions.masks import hash_text
from trialspark.functions.textdates import parse_text_date, shift_text_date
from trialspark.functions.types import alias_type, resolve_type, resolve_type_name
from trialspark.operators.harmonize import DEMOGRAPHICS_SCHEMA, inferred_schema, unify_fixed
from trialspark.operators.rules import apply_rules, normalize_rules

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
texts = st.one_of(st.none(), st.text(alphabet="MFmf 0123456789/-abcJANjan", max_size=12))
dates = st.dates(min_value=dt.date(1970, 1, 1), max_value=dt.date(2060, 12, 31))
LAYOUTS = ("%d/%m/%y", "%Y-%m-%d", "%d-%b-%Y")


@SETTINGS
@given(st.lists(st.tuples(texts, texts, st.one_of(st.none(), st.integers(-200, 200))), max_size=20))
def test_masks_keep_rows_and_columns(spark, rows):
    df = spark.createDataFrame(rows, "usubjid string, sex string, age int")
    rules = spark.createDataFrame([(1, "dm", "usubjid", "encrypt"), (2, "dm", "sex", "recode"),
                                   (3, "dm", "age", "generalize"), (4, "dm", "sex", "redact")],
                                  "rule_id bigint, table_name string, column_name string, transformations string")
    out = apply_rules(df, normalize_rules(rules), "dm")
    assert out.columns == df.columns and out.count() == len(rows)


@SETTINGS
@given(st.lists(texts, max_size=15), st.lists(texts, max_size=15))
def test_equal_ids_hash_equally_and_unions_add_rows(spark, a, b):
    def frame(ids):
        return spark.createDataFrame([(i, "M", "45", "YEARS", None, None, "A", "A1", "7") for i in ids],
                                     "usubjid string, sex string, age string, ageu string, dthdt string, "
                                     "dthfl string, arm string, armcd string, siteid string")
    unified = unify_fixed([frame(a), frame(b)], DEMOGRAPHICS_SCHEMA)
    assert unified.count() == len(a) + len(b)
    hashed = unified.select("USUBJID", hash_text(F.col("USUBJID")).alias("h")).distinct().collect()
    by_id = {}
    for r in hashed:
        by_id.setdefault(r["USUBJID"], set()).add(r["h"])
    assert all(len(v) == 1 for v in by_id.values())
    assert len({r["h"] for r in hashed if r["h"] is not None}) == len({i for i in a + b if i})


@SETTINGS
@given(st.lists(st.tuples(dates, dates, st.sampled_from(LAYOUTS)), min_size=1, max_size=20))
def test_shift_keeps_intervals(spark, pairs):
    rows = [(x.strftime(f), y.strftime(f)) for x, y, f in pairs]
    df = spark.createDataFrame(rows, "a string, b string")
    before = F.datediff(parse_text_date(F.col("b")), parse_text_date(F.col("a")))
    after = F.datediff(parse_text_date(shift_text_date(F.col("b"))), parse_text_date(shift_text_date(F.col("a"))))
    assert all(r[0] == r[1] for r in df.select(before, after).collect())


@SETTINGS
@given(st.permutations([("ae_a", "x", "integer", 1), ("ae_b", "x", "double precision", 1),
                        ("ae_a", "y", "date", 2), ("ae_c", "y", "timestamp without time zone", 1),
                        ("ae_b", "z", "character varying", 2), ("ae_c", "z", "bigint", 2)]))
def test_resolved_types_ignore_row_order(spark, rows):
    cols = spark.createDataFrame(rows, "table_name string, column_name string, data_type string, ordinal_position int")
    schema = inferred_schema(cols, ["ae_a", "ae_b", "ae_c"])
    assert [(f.name, f.dataType) for f in schema.fields] == [
        ("x", T.IntegerType()), ("y", T.TimestampType()), ("z", T.StringType())]


def test_driver_and_spark_ladders_agree_on_every_type_set(spark):
    names = ["timestamp", "timestamp without time zone", "date", "text", "character varying", "varchar",
             "integer", "double precision", "numeric", "bigint"]
    sets = [list(c) for k in range(1, len(names) + 1) for c in combinations(names, k)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(sets)], "i int, types array<string>")
    aliased = F.transform(F.col("types"), alias_type)
    got = {r["i"]: (r["plain"], r["aliased"]) for r in
           df.select("i", resolve_type(F.col("types")).alias("plain"), resolve_type(aliased).alias("aliased")).collect()}
    assert all(got[i] == (resolve_type_name(s), resolve_type_name(s, aliases=True)) for i, s in enumerate(sets))
