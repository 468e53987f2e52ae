"""Queries without exact SQL, checked against brute-force answers and their stated tolerances."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from trialspark.plans import harmonize, report, rulesets, safety

from .conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_approx_distinct_subjects_within_five_percent(spark, folder):
    unified = harmonize.unified_demographics(harmonize.Study(spark, folder))
    exact = {r["SITEID"]: r["n"] for r in
             unified.groupBy("SITEID").agg(F.count_distinct("USUBJID").alias("n")).collect()}
    approx = {r["SITEID"]: r["n_subjects_approx"] for r in harmonize.approx_distinct_subjects_by_site(spark, folder).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_quantiles_rank_within_one_percent(spark, folder):
    ages = pd.read_parquet(f"{folder}/dm_a.parquet", columns=["race", "age"]).dropna(subset=["age"])
    got = {r["race"]: r for r in report.approx_age_quantiles_by_race(spark, folder).collect()}
    groups = {None if pd.isna(k) else k: g["age"].sort_values().tolist()
              for k, g in ages.groupby(ages["race"].astype(object).where(ages["race"].notna(), None), dropna=False)}
    assert set(got) == set(groups)
    for race, values in groups.items():
        n = len(values)
        assert got[race]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[race][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n), (race, q)


def test_top_terms_are_the_most_frequent(spark, folder):
    counts = pd.read_parquet(f"{folder}/ae_a.parquet", columns=["aedecod"]).dropna()["aedecod"].value_counts()
    got = {r["aedecod"]: r["n_approx"] for r in safety.approx_top_ae_terms(spark, folder).collect()}
    assert len(got) == min(10, len(counts))
    tenth = counts.iloc[min(10, len(counts)) - 1]
    for term, n in got.items():
        assert abs(n - counts[term]) <= 0.01 * counts[term] and counts[term] >= 0.98 * tenth


def test_catalog_from_file_schemas_matches_files(spark, folder):
    rows = rulesets.catalog_from_file_schemas(spark, folder).collect()
    for table in ("dm_a", "dm_c", "ae_b"):
        fields = spark.read.parquet(f"{folder}/{table}.parquet").schema.fields
        mine = sorted((r["ordinal_position"], r["column_name"]) for r in rows if r["table_name"] == table)
        assert mine == [(i, f.name) for i, f in enumerate(fields, 1)]
    assert {r["data_type"] for r in rows} <= {"string", "int", "bigint", "double", "date", "timestamp", "boolean"}
