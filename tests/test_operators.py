"""Operators on small hand-made tables: worked examples, laws and
brute-force twins. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from cohortforge.functions import exprs as X
from cohortforge.operators import nearest as N
from cohortforge.operators import repair as R
from cohortforge.operators import sampling as S
from cohortforge.operators import utility as U
from cohortforge.operators.reports import pairwise_pearson
from cohortforge.plans import generate


def test_age_years_month_day_rule(spark):
    df = spark.createDataFrame(
        [(dt.date(2000, 2, 29), dt.date(2021, 2, 28)), (dt.date(2000, 2, 29), dt.date(2021, 3, 1)),
         (dt.date(1990, 6, 15), dt.date(2020, 6, 14)), (dt.date(2030, 1, 1), dt.date(2020, 1, 1))],
        "b date, r date")
    got = [r[0] for r in df.select(X.age_years("b", "r")).collect()]
    assert got == [20, 21, 29, 0]


def test_icd9_category_prefix_fallbacks(spark):
    df = spark.createDataFrame([("0389",), (" 4019",), ("25000 ",), ("oth",), (None,)], "c string")
    got = [r[0] for r in df.select(X.icd9_category(F.col("c"))).collect()]
    assert got[0] == "SEPSIS" and got[1] == "HYPERTENSION" and got[2] == "DIABETES"
    assert got[3] == "OTHER"


def test_parse_labels_handles_bad_text(spark):
    df = spark.createDataFrame([('["renal", " Diabetes "]',), ("",), (None,), ("[\"DIABETES\"",), ("[]",)], "t string")
    got = [r[0] for r in df.select(X.parse_labels("t")).collect()]
    assert got == [["DIABETES", "RENAL"], [], [], [], []]


def _synthetic_rows(spark):
    return spark.createDataFrame(
        [("b1", 17.5, None, -3.2, 4.0, 2.0, 0.7, 0.2, "severe", 0.9, 0.1, "DIABETES"),
         ("b1", 64.5, "f", 12.0, 75.0, 40.0, 0.2, 0.8, "low", 0.0, 0.0, "CANCER"),
         ("b2", 101.2, "m", 0.04, 0.0, 0.0, 0.0, 0.0, None, 0.0, 0.0, "nonsense")],
        "batch_id string, age double, gender string, num_procedures double, hospital_los_days double, "
        "icu_los_days double, has_icu_stay double, mortality double, risk_level string, has_diabetes double, "
        "has_renal double, primary_diagnosis string",
    ).select("*", *[F.lit(0.0).alias(c) for c in ("has_cardiovascular", "has_hypertension", "has_respiratory",
                                                  "has_sepsis", "has_neurological", "has_trauma", "has_cancer",
                                                  "has_other", "emergency_admission", "high_complexity",
                                                  "num_diagnoses", "num_medications", "comorbidity_score")])


def test_repair_ranges_and_idempotence(spark):
    raw = _synthetic_rows(spark)
    once = R.repair_synthetic(raw)
    rows = {r.age: r for r in once.collect()}
    assert sorted(rows) == [18, 64, 100]  # 64.5 rounds half to even
    young = rows[18]
    assert young.gender == "unknown" and young.risk_level == "medium" and young.num_procedures == 0
    assert young.diagnoses == ["DIABETES"] and young.has_icu_stay == 1
    mid = rows[64]
    assert mid.icu_los_days == 30.0 and mid.hospital_los_days == 60.0 and mid.diagnoses == ["CANCER"]
    assert rows[100].diagnoses == ["OTHER"]
    twice = R.repair_synthetic(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_sample_exact_is_exact_and_partition_free(spark):
    df = spark.range(5000).select(F.format_string("P%05d", "id").alias("patient_id"))
    a = S.sample_exact(df, 777, 7, ["patient_id"])
    b = S.sample_exact(df.repartition(13), 777, 7, ["patient_id"])
    ra = sorted(r[0] for r in a.collect())
    assert len(ra) == 777 and len(set(ra)) == 777
    assert ra == sorted(r[0] for r in b.collect())
    assert S.sample_exact(df, 10_000, 7, ["patient_id"]).count() == 5000


def test_shuffle_within_group_keeps_multisets(spark):
    rows = [(f"P{i}", g, a) for i, (g, a) in enumerate(
        [("x", 20), ("x", 21), ("x", 22), ("y", 70), ("y", 71), (None, 5), ("x", 22)])]
    df = spark.createDataFrame(rows, "patient_id string, age_group string, age int")
    out = S.shuffle_within_group(df, 3, "age_group", "age", "patient_id").collect()
    assert len(out) == len(rows)
    for g in ("x", "y"):
        assert sorted(r.age for r in out if r.age_group == g) == sorted(a for _, gg, a in rows if gg == g)
    assert [r.age for r in out if r.age_group is None] == [5]


def test_pairwise_pearson_matches_pandas(spark):
    pdf = pd.DataFrame({"a": [1.0, 2.0, None, 4.0, 5.0, 7.0], "b": [2.0, 1.0, 3.0, None, 9.0, 1.0],
                        "c": [3.0] * 6, "d": [1.0, float("nan"), 2.0, 3.0, 1.0, 8.0]})
    got = {(r.col_a, r.col_b): r for r in pairwise_pearson(spark.createDataFrame(pdf), list("abcd")).collect()}
    for (a, b), r in got.items():
        sub = pdf[[a, b]].dropna()
        assert r.n == len(sub)
        want = sub[a].corr(sub[b])
        if pd.isna(want):
            assert r.r is None
        else:
            assert r.r == pytest.approx(want)


@pytest.mark.parametrize("exact", [True, False])
def test_closest_record_against_brute_force(spark, exact, monkeypatch):
    monkeypatch.setattr(N, "CELL_ROWS", 40)
    monkeypatch.setattr(N, "QUERY_ROWS", 20)
    rng = np.random.default_rng(5)
    real = rng.normal(size=(300, 4))
    real[:, 3] = rng.integers(0, 2, 300)
    synth = np.vstack([rng.normal(size=(120, 4)), real[:5]])  # five exact copies
    cols = ["a", "b", "c", "d"]
    rdf = spark.createDataFrame([tuple(map(float, r)) for r in real], ", ".join(f"{c} double" for c in cols))
    sdf = spark.createDataFrame([tuple(map(float, r)) for r in synth], ", ".join(f"{c} double" for c in cols))
    got = N.closest_record(rdf, sdf, cols, exact=exact).first()
    m, s = real.mean(0), real.std(0)
    rz, sz = (real - m) / s, (synth - m) / s
    best = np.sqrt(((sz[:, None, :] - rz[None, :, :]) ** 2).sum(-1).min(1))
    assert got.n_synth == len(synth)
    if exact:
        assert got.dcr_mean == pytest.approx(best.mean())
        assert got.dcr_median == pytest.approx(np.median(best))
        assert got.dcr_std == pytest.approx(best.std(), abs=1e-9)
    else:
        assert got.dcr_mean >= best.mean() - 1e-9
        assert got.dcr_mean <= best.mean() * 1.1


def test_closest_record_compares_few_rows_when_most_columns_are_flags():
    rng = np.random.default_rng(7)
    flags = (rng.random((20_000, 12)) < 0.2) * 2.5
    real = np.hstack([rng.exponential(size=(20_000, 6)), flags])
    queries = real[:300] + rng.normal(scale=0.5, size=(300, 18))
    best, pairs = N.closest_in_cell(real, queries, np.full(300, np.inf))
    want = [((real - q) ** 2).sum(1).min() for q in queries]
    assert best == pytest.approx(want)
    assert pairs < 0.1 * len(real) * len(queries)


def test_an_audit_finds_copied_rows(spark, data_root):
    row = generate.membership_inference(spark, os.path.join(data_root, "sf0.001")).first()
    assert row.drawn == row.members and row.control_auc >= 0.95 and 0.3 < row.auc < row.control_auc


def test_forests_keep_the_nodes_of_their_rows(spark, monkeypatch):
    kept, fit = [], RandomForestClassifier.fit
    monkeypatch.setattr(RandomForestClassifier, "fit", lambda forest, rows: kept.append(forest.getCacheNodeIds()) or fit(forest, rows))
    old = F.col("id") % 2
    rows = spark.range(200).select(F.col("id").cast("string").alias("patient_id"), *[(old * 50).alias(c) for c in U.FEATURES], old.alias("mortality"))
    row = U.mortality_utility(rows, rows, trees=3, max_depth=2).first()
    assert (row.test_rows, row.real_accuracy, row.synth_accuracy, row.utility) == (60, 1.0, 1.0, 1.0)
    assert kept == [True, True]
