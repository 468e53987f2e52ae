"""Whole jobs: rule stacking, strict refusal, resume after a stop, merges and plan shape."""

import json
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from trialspark.operators.rules import apply_rules, collect_rules, normalize_rules, plan_table
from trialspark.plans import loading as L
from trialspark.plans.study import Study

from .conftest import data_dir
from .oracle_util import rows

RULES = "rule_id bigint, table_name string, column_name string, transformations string"


def test_rules_stack_and_match_ignoring_case(spark):
    # Made-up rows and rules for this test.
    df = spark.createDataFrame([("28/12/99", "M", "a"), ("bad", None, None)], "VisitDt string, SEX string, x string")
    rules = spark.createDataFrame([(1, "sdtm.t", "VISITDT", "skew"), (2, "t", "visitdt", "skew"),
                                   (3, "t", "sex", "recode"), (4, "t", "sex", "recode"),
                                   (5, "t", "x", "shuffle"), (6, "t", "nope", "redact")], RULES)
    out = apply_rules(df, normalize_rules(rules), "t")
    assert out.columns == ["VisitDt", "SEX", "x"]
    got = [tuple(r) for r in out.collect()]
    # Two skews move the date ten days; a second recode sees 'Male' and gives NULL.
    assert got == [("07/01/00", None, "a"), ("bad", None, None)]
    steps, issues = plan_table(collect_rules(normalize_rules(rules)), "t", df.columns)
    assert [s.rule_id for s in steps] == [1, 2, 3, 4]
    assert {(i.rule_id, i.problem) for i in issues} == {(5, "unknown_rule"), (6, "missing_column")}


def test_null_rule_names_are_an_error(spark):
    rules = spark.createDataFrame([(1, None, "x", "redact")], RULES)
    with pytest.raises(ValueError):
        collect_rules(normalize_rules(rules))


def _clean_namespace(spark, root):
    # A made-up namespace whose rules and values all pass the strict checks.
    spark.createDataFrame([("S-1", "M", "05/01/20", 47), ("S-2", "F", "", 51), ("S-2", "F", "", 51)],
                          "usubjid string, sex string, visitdt string, age int").write.parquet(f"{root}/dm.parquet")
    spark.createDataFrame([(1, "sdtm.dm", "USUBJID", "encrypt"), (2, "dm", "sex", "recode"),
                           (3, "dm", "visitdt", "skew"), (4, "dm", "age", "generalize")], RULES
                          ).write.parquet(f"{root}/mask_rules.parquet")
    cat = [("newdata", "dm", c, t, i) for i, (c, t) in
           enumerate([("usubjid", "text"), ("sex", "text"), ("visitdt", "text"), ("age", "integer")], 1)]
    spark.createDataFrame(cat, "table_schema string, table_name string, column_name string, data_type string, "
                               "ordinal_position int").write.parquet(f"{root}/column_catalog.parquet")


def test_upsert_keeps_latest_in_any_batches(spark, scratch):
    dm = spark.read.parquet(f"{data_dir('odd')}/dm_a.parquet")
    want = rows(L.upsert_latest_demographics(spark, data_dir("odd"), f"{scratch}/one").collect())
    late, early = dm.where(F.col("updated_at") >= "2022-01-01"), dm.where(F.col("updated_at") < "2022-01-01")
    root = f"{scratch}/batches"
    for batch in (late, early, late, dm):
        L.merge_latest(batch, root, ["usubjid"], "updated_at")
    assert rows(L.read_merged(spark, root).collect()) == want
    assert len(want) == dm.select("usubjid").distinct().count()
    log = [json.loads(r[0])["version"] for r in spark.read.text(f"{root}/_log").collect()]
    assert sorted(log) == [1, 2, 3, 4]


@pytest.mark.parametrize("form", ["{0}/a b/t", "file:{0}/a b/t", "{0}/a b/x/../t", "{0}/a b", "relative"])
def test_overwrite_refuses_its_own_source(spark, scratch, form):
    from trialspark.sources.files import write_table
    spark.range(3).write.parquet(f"{scratch}/a b/t")
    target = os.path.relpath(f"{scratch}/a b/t") if form == "relative" else form.format(scratch)
    with pytest.raises(ValueError):
        write_table(spark.read.parquet(f"{scratch}/a b/t"), target)
    assert spark.read.parquet(f"{scratch}/a b/t").count() == 3


def test_command_line_fails_the_run_on_bad_codes():
    import subprocess
    import sys
    run = subprocess.run([sys.executable, "-m", "trialspark", "check-codes", data_dir("sf0.001"), "--master", "local[2]"],
                         capture_output=True, text=True, timeout=600,
                         cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    assert run.returncode == 1
    assert "n_bad=" in run.stderr and "STA-" not in run.stderr


def test_ingest_rejects_mismatched_files_and_quarantines_missing_ids(spark, scratch):
    src = f"{scratch}/src"
    # Made-up extracts: dm_a matches its declaration, dm_b declares age as integer but holds text.
    spark.createDataFrame([("S-1", 40), (" ", 41), (None, 42), ("S-2", 43)], "usubjid string, age int") \
        .write.parquet(f"{src}/dm_a.parquet")
    spark.createDataFrame([("S-3", "40")], "usubjid string, age string").write.parquet(f"{src}/dm_b.parquet")
    cat = [("newdata", t, c, d, i) for t in ("dm_a", "dm_b") for i, (c, d) in enumerate([("usubjid", "text"),
                                                                                          ("age", "integer")], 1)]
    spark.createDataFrame(cat, "table_schema string, table_name string, column_name string, data_type string, "
                               "ordinal_position int").write.parquet(f"{src}/column_catalog.parquet")
    study = Study(spark, src)
    staging = f"{scratch}/staging"
    assert L.ingest_table(study, "dm_a", staging) == (4, 2, 2)
    # Made-up copy of an earlier delivery, which a rejected file must not leave in place.
    spark.createDataFrame([("S-0", 1)], "usubjid string, age int").write.parquet(f"{staging}/dm_b")
    assert L.ingest_table(study, "dm_b", staging) == (None, None, None)
    assert spark.read.schema("usubjid string").parquet(f"{staging}/dm_b").count() == 0
    loaded = spark.read.parquet(f"{staging}/dm_a")
    assert loaded.columns == ["usubjid", "age"]
    assert sorted(r["usubjid"] for r in loaded.collect()) == ["S-1", "S-2"]


class _TablesInMemory:
    """A namespace whose tables are DataFrames already in hand (not files)."""

    files = False

    def __init__(self, tables):
        self.tables = tables

    def read(self, spark, name, schema=None):
        return self.tables[name]

    def schema(self, spark, name):
        return self.tables[name].schema

    def write(self, df, name):
        self.tables[name] = df


def test_columns_that_differ_in_case_are_unified(spark):
    from trialspark.operators.harmonize import inferred_schema
    from trialspark.plans.harmonize import ae_schema
    # A made-up catalog that spells one column in two ways.
    catalog = spark.createDataFrame([("newdata", "ae_a", "AETERM", "text", 1), ("newdata", "ae_b", "aeterm", "text", 2),
                                     ("newdata", "ae_b", "aeseq", "integer", 1)],
                                    "table_schema string, table_name string, column_name string, data_type string, ordinal_position int")
    study = Study(spark, data_dir("sf0.001"), catalog=catalog)
    assert ae_schema(study).names == ["AETERM", "aeseq"]
    assert inferred_schema(study.columns(), ("ae_a", "ae_b")) == ae_schema(study)


def test_command_line_strict_masking_refuses_and_writes_nothing(scratch):
    import subprocess
    import sys
    target = f"{scratch}/masked"
    run = subprocess.run([sys.executable, "-m", "trialspark", "deidentify-strict", data_dir("sf0.001"), target,
                          "--master", "local[2]"], capture_output=True, text=True, timeout=600,
                         cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    assert run.returncode == 1
    assert "unknown_rule" in run.stderr and not os.path.exists(target)


def test_nightly_refresh_fails_before_any_write(spark, scratch):
    from trialspark.plans import refresh
    src, target = f"{scratch}/src", f"{scratch}/nightly"
    for name in ("dm_a", "dm_c", "ae_a", "ae_b", "ae_c", "mask_rules", "column_catalog"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(f"{src}/{name}.parquet")
    # Study B delivered without its arm code column.
    spark.read.parquet(f"{data_dir('sf0.001')}/dm_b.parquet").drop("armcd").write.parquet(f"{src}/dm_b.parquet")
    with pytest.raises(ValueError):
        refresh.nightly_trial_refresh(spark, src, target)
    assert not os.path.exists(target)


def test_merge_rewrites_only_parts_that_change(spark, scratch):
    # Made-up events: a later version may move to another month.
    def load(rows):
        df = spark.createDataFrame(rows, "id int, month string, version int")
        return L.merge_latest(df, scratch, ["id"], "version", part=F.col("month"))

    def folders():
        log = [json.loads(r[0]) for r in spark.read.text(f"{scratch}/_log").collect()]
        return max(log, key=lambda entry: entry["version"])["parts"]

    assert load([(1, "a", 1), (2, "a", 1), (3, "b", 1), (4, "c", 1), (None, "d", 1)]) == {"a", "b", "c", "d"}
    before = folders()
    assert load([(3, "b", 1), (4, "c", 0), (None, "d", 1)]) == set()
    assert folders() == before
    assert load([(4, "a", 2), (5, "e", 1), (5, "e", 1)]) == {"a", "c", "e"}
    assert {p: f for p, f in folders().items() if f == before.get(p)} == {p: before[p] for p in "bd"}
    assert "c" not in folders()
    assert rows(L.read_merged(spark, scratch).collect()) == rows([(1, "a", 1), (2, "a", 1), (3, "b", 1), (4, "a", 2), (5, "e", 1), (None, "d", 1)])


def test_stopped_merge_leaves_the_old_version_readable(spark, scratch, monkeypatch):
    df = lambda v: spark.createDataFrame([(1, v)], "id int, version int")
    L.merge_latest(df(1), scratch, ["id"], "version")

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr("trialspark.sources.merged.json", SimpleNamespace(dumps=stop, loads=json.loads))
    with pytest.raises(RuntimeError):
        L.merge_latest(df(2), scratch, ["id"], "version")
    assert L.read_merged(spark, scratch).first()["version"] == 1
    monkeypatch.undo()
    L.merge_latest(df(2), scratch, ["id"], "version")
    assert L.read_merged(spark, scratch).first()["version"] == 2


def test_ingest_loads_the_matching_files_of_a_mixed_delivery(spark, scratch):
    source = spark.read.parquet(os.path.join(data_dir("sf0.001"), "dm_a.parquet"))
    spark.read.parquet(os.path.join(data_dir("sf0.001"), "column_catalog.parquet")).write.parquet(f"{scratch}/column_catalog.parquet")
    source.write.parquet(f"{scratch}/dm_a.parquet")
    source.drop("usubjid").write.mode("append").parquet(f"{scratch}/dm_a.parquet")
    read, loaded, quarantined = L.ingest_table(Study(spark, scratch), "dm_a", f"{scratch}/staging")
    assert read == source.count() == loaded + quarantined
