"""Treatment periods and admission episodes on made-up rows and against reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortforge.functions import vocab
from cohortforge.operators import repair, sampling
from cohortforge.plans import combine, episodes

from .conftest import assert_same_rows, duck_rows


def test_eras_merge_refills_and_ignore_short_rows_inside(spark):
    day = lambda m, d: dt.datetime(2024, m, d)
    rows = [("p", 1, day(1, 1), day(1, 10), 1.0), ("p", 1, day(1, 5), day(1, 6), 2.0), ("p", 1, day(2, 9), day(2, 20), 4.0), ("p", 1, day(2, 9), day(2, 20), 4.0), ("p", 1, day(3, 22), day(3, 1), 8.0)]
    df = spark.createDataFrame(rows, "patient string, code bigint, start timestamp, stop timestamp, total_cost double")
    got = sorted(tuple(r) for r in episodes.merge_eras(df).select("era_start", "era_end", "fills", "total_cost").collect())
    assert got == [(dt.date(2024, 1, 1), dt.date(2024, 2, 20), 3, 7.0), (dt.date(2024, 3, 22), dt.date(2024, 3, 22), 1, 8.0)]


def test_readmission_needs_a_later_admission_after_the_discharge(spark):
    day = lambda d: dt.datetime(2024, 1, 1) + dt.timedelta(days=d)
    rows = [(1, 1, day(0), day(5)), (2, 1, day(35), day(36)), (3, 1, day(70), None), (4, 2, day(0), day(0)), (5, 3, day(9), day(2)), (6, 3, day(20), day(21))]
    df = spark.createDataFrame(rows, "row_id int, subject_id int, admittime timestamp, dischtime timestamp")
    assert dict(episodes.readmitted(df).select("row_id", "readmitted").collect()) == {1: 1, 2: 0, 3: None, 4: 0, 5: 1, 6: 0}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_tables_equal_reference_sql(spark, folder, request):
    d = request.getfixturevalue(folder)
    want, _ = duck_rows(episodes.MEDICATION_ERAS_SQL, d, ["ehr_medications"])
    assert_same_rows(episodes.medication_eras(spark, d), want, 4)
    want, cols = duck_rows(episodes.ADMISSION_EPISODES_SQL, d, ["icu_admissions", "icu_procedures", "icu_prescriptions"])
    assert_same_rows(episodes.admission_episodes(spark, d).select(*cols), want)


def test_rebalancing_lowers_the_gap_from_the_target_mix(spark, data_root):
    from cohortforge.sources import extract as E

    rows = E.clean_rows(spark, f"{data_root}/sf0.01").cache()

    def gap(df):
        sets = {tuple(r[0] or ()): r[1] for r in df.groupBy("diagnoses").count().collect()}
        n = sum(sets.values())
        return sum(abs(sets.get(tuple(sorted(c)), 0) / n - share) for c, share in vocab.TARGET_MIX)

    assert gap(sampling.balance_to_target(rows, rows.count() // 2, 7)) < 0.8 * gap(rows)


def test_perturbing_leaves_the_request_size_alone(spark):
    df = spark.range(200).select(F.lit(111).alias("requested"), (F.col("id") % 60 + 20).cast("double").alias("age"), F.lit(5).alias("comorbidity_score"))
    rows = repair.perturb_numeric(df, 3).collect()
    assert {r["requested"] for r in rows} == {111}
    assert sum(r["comorbidity_score"] == 5 for r in rows) == 200  # small noise rounds back
