"""Patient scores, the ICU patient table and its reports, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cohortforge.functions import exprs as X
from cohortforge.functions import vocab
from cohortforge.operators import cohort, icu, reports, validate


def _values(spark, rows, schema, column):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(column).collect()]


def test_category_bits_find_their_label_once(spark):
    names = [*vocab.CATEGORIES, "UNKNOWN", None]
    want = [X.label_bit(c) if c in vocab.CATEGORIES else 0 for c in names]
    assert _values(spark, [(c,) for c in names], "label string", X.category_bit("label")) == want
    assert str(X.category_bit(F.col("costly_label"))).count("costly_label") == 1


def test_comorbidity_and_risk(spark):
    specific = [c for c in vocab.CATEGORIES if c != "OTHER"]
    sets = [([],), (["OTHER"],), (["CANCER", "SEPSIS"],), (specific,)]
    assert _values(spark, sets, "d array<string>", X.comorbidity_score("d")) == [0, 1, 4, 10]
    asked = [(39, ["CANCER", "SEPSIS"], 4), (40, ["CANCER", "SEPSIS"], 4), (80, ["CANCER", "SEPSIS"], 4), (64, ["RENAL"], 1), (65, ["RENAL"], 1)]
    schema = "a int, d array<string>, s int"
    assert _values(spark, asked, schema, X.risk_points("a", "d", "s")) == [9, 7, 10, 3, 4]
    assert _values(spark, asked, schema, X.risk_level("a", "d", "s")) == ["high", "high", "critical", "low", "medium"]


def test_utilization_and_complexity(spark):
    stays = [(14.0, 7.0, 10, 0), (7.0, 3.0, 0, 0), (3.0, 1.0, 5, 7)]
    assert _values(spark, stays, "h double, i double, p int, m int", X.utilization_category("h", "i", "p", "m")) == ["high", "medium", "low"]
    rows = [(3, 0, 0.0), (2, 5, 0.0), (2, 4, 7.0), (2, 4, 6.9), (None, None, None)]
    assert _values(spark, rows, "n int, s int, i double", X.high_complexity("n", "s", "i")) == [1, 1, 1, 0, 0]


def test_descriptions(spark):
    text = [("Type-2  Diabetes (disorder)",), ("Brain injury",), ("Viral sinusitis",), ("Prediabetes",), (None,)]
    norm = X.normalize_text("t")
    assert _values(spark, text[:1], "t string", norm) == ["type2 diabetes disorder"]
    assert [sorted(x) for x in _values(spark, text, "t string", X.condition_labels(norm))] == [["DIABETES"], ["NEUROLOGICAL", "TRAUMA"], ["OTHER"], ["DIABETES"], ["OTHER"]]


def test_icu_patient_table(spark):
    day = lambda y, m, d, h=0: dt.datetime(y, m, d, h)
    frame = spark.createDataFrame
    tables = {
        "icu_patients": frame([(1, day(2130, 5, 10), None, "F"), (2, day(2100, 1, 1), day(2150, 3, 1), "M"), (3, day(2150, 1, 1), None, "F")],
                              "subject_id long, dob timestamp, dod timestamp, gender string"),
        "icu_admissions": frame([(1, 10, day(2199, 1, 1), day(2199, 2, 1), "ELECTIVE", "Private", "OLD"), (1, 11, day(2200, 1, 1), day(2200, 1, 3, 12), "NEWBORN", "Nobody", "WHITE")],
                                "subject_id long, hadm_id long, admittime timestamp, dischtime timestamp, admission_type string, insurance string, ethnicity string"),
        "icu_diagnoses": frame([(1, c) for c in ("4019", "25000", "V3000", "4019")] + [(2, "0389")], "subject_id long, icd9_code string"),
        "icu_stays": frame([(1, day(2200, 1, 1), day(2200, 1, 2)), (1, day(2200, 1, 2), day(2200, 1, 2, 12)), (1, day(2200, 1, 3), None)],
                           "subject_id long, intime timestamp, outtime timestamp"),
        "icu_procedures": frame([(1,), (1,)], "subject_id long"),
        "icu_prescriptions": frame([(1,), (1,), (1,), (3,)], "subject_id long"),
    }
    rows = {r.patient_id: r for r in icu.build_patients(tables).collect()}
    assert set(rows) == {"1", "2"}  # the third has no diagnosis
    one, two = rows["1"], rows["2"]
    assert (one.age, one.gender, one.mortality, one.diagnoses) == (80, "f", 0, ["DIABETES", "HYPERTENSION"])
    assert (one.hospital_los_days, one.icu_los_days, one.has_icu_stay, one.num_procedures, one.num_medications) == (2.5, 1.5, 1, 2, 3)
    assert (one.admission_type, one.emergency_admission, one.insurance, one.ethnicity) == ("Emergency", 1, "Private", "WHITE")
    assert (two.age, two.mortality, two.diagnoses, two.has_icu_stay, two.icu_los_days) == (50, 1, ["SEPSIS"], 0, 0.0)
    assert (two.hospital_los_days, two.admission_type, two.emergency_admission, two.insurance, two.ethnicity) == (3.0, "Emergency", 1, "Medicare", "Unknown")


@pytest.fixture(scope="module")
def patients(spark):
    rows = [("a", 30, "f", ["DIABETES"], 2.0, 0.0, 0, 0, 0, 1), ("b", 50, "m", ["DIABETES", "RENAL"], 5.0, 2.0, 1, 1, 0, 2),
            ("c", 70, "f", [], 1.0, 3.0, 1, 0, 1, 0), ("d", 90, "m", ["DIABETES"], None, 1.0, 1, 1, 1, 4)]
    return spark.createDataFrame(rows, "patient_id string, age int, gender string, diagnoses array<string>, hospital_los_days double, "
                                       "icu_los_days double, has_icu_stay int, mortality int, high_complexity int, comorbidity_score int")


def test_label_reports(patients):
    counts = [(r.label, r.patients, r.pct, r["rank"], r.total_patients, r.mean_labels) for r in reports.category_counts(patients).collect()]
    assert sorted(counts) == [("DIABETES", 3, 75.0, 1, 4, 1.0), ("RENAL", 1, 25.0, 2, 4, 1.0)]
    shares = reports.combination_shares(patients)
    assert {tuple(r.combo): r.share for r in shares.collect()} == {("DIABETES",): 0.5, ("DIABETES", "RENAL"): 0.25}
    assert {r.label: (r.prevalence, r.total_share, r.valid) for r in reports.marginal_prevalence(shares).collect()} == {"DIABETES": (0.75, 0.75, False), "RENAL": (0.25, 0.75, False)}


def test_clinical_and_icu_patterns(patients):
    r = validate.clinical_patterns(patients).first()
    assert (r.age_min, r.age_max, r.age_mean, r.age_mean_dead, r.age_mean_alive, r.complex_patients, r.label_entries) == (30, 90, 60.0, 70.0, 50.0, 2, 4)
    assert (r.all_adults, r.icu_los_positive, r.hospital_ge_icu) == (True, True, False)
    r = validate.icu_patterns(patients).first()
    assert (r.icu_patients, r.icu_rate, r.icu_los_mean, r.icu_complex, r.icu_mortality) == (3, 0.75, 2.0, 2, pytest.approx(2 / 3))
    assert (r.non_icu_mortality, r.icu_score_mean, r.non_icu_score_mean) == (0.0, 2.0, 1.0)


def test_alignment_and_verdict(patients):
    targets = [(["DIABETES"], 0.4), (["RENAL"], 0.02)]
    rows = {tuple(r.combo): r for r in validate.target_alignment(patients, targets).collect()}
    first = rows[("DIABETES",)]
    assert (first.actual, first.major, rows[("RENAL",)].actual, rows[("RENAL",)].major) == (0.5, True, 0.0, False)
    assert first.mean_gap == pytest.approx(0.06) and first.combiner_grade == first.validator_grade == "needs_improvement"
    r = validate.validation_verdict(patients, targets).first()
    assert (r["rows"], r.missing_pct, r.alignment, r.icu_check_passed, r.hospital_ge_icu_violations) == (4, 2.5, "needs_improvement", True, 1)
    assert (r.issues, r.status, r.ready) == (1, "good", True)


def test_similar_patients_and_filters(spark, patients):
    asked = spark.createDataFrame([("p", 45, "m", ["RENAL", "DIABETES"]), ("q", 85, "m", ["DIABETES"]), ("r", 70, "f", ["CANCER"]), ("s", None, "f", ["DIABETES"])],
                                  "patient_id string, age int, gender string, diagnoses array<string>")
    assert {tuple(r) for r in cohort.similar_patients(asked, patients).collect()} == {("p", 1, "b"), ("q", 1, "d")}
    both = cohort.CohortSpec(diagnoses=("diabetes", "renal"), diagnosis_logic="AND")
    either = cohort.CohortSpec(diagnoses=("diabetes", "renal"), age_min=50, gender="male")
    ids = lambda spec: sorted(r.patient_id for r in cohort.filter_cohort(patients, spec).select(F.col("patient_id")).collect())
    assert ids(both) == ["b"] and ids(either) == ["b", "d"]


def test_similar_patients_equal_all_pairs(spark):
    draw, labels = random.Random(5), ["CANCER", "DIABETES", "RENAL"]
    row = lambda i: (f"id{i:03d}", draw.choice((30, 38, 60, 75)), draw.choice("fm"), draw.sample(labels, draw.randint(1, 2)))
    asked, others = [row(i) for i in range(60)], [row(i) for i in range(80)]
    asked += [(f"id{i:03d}", *row(i)[1:]) for i in range(5)]  # an id with two different rows
    others += others[:40]  # rows that come twice must not take another's place
    kind = "patient_id string, age int, gender string, diagnoses array<string>"
    want = set()
    for profile in {a[0] for a in asked}:
        near = {o[0] for a in asked if a[0] == profile for o in others if a[2] == o[2] and abs(a[1] - o[1]) <= 10 and set(a[3]) & set(o[3])}
        want |= {(profile, rank, found) for rank, found in enumerate(sorted(near)[:4], 1)}
    got = cohort.similar_patients(spark.createDataFrame(asked, kind), spark.createDataFrame(others, kind), k=4)
    assert sorted(map(tuple, got.collect())) == sorted(want)
