"""Patient-table operators on hand-made rows, all made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortforge.functions import exprs as X
from cohortforge.operators import augment, cohort, patient, repair, reports, sampling, synth, validate
from cohortforge.plans import generate

COLUMNS = ("patient_id string, age int, gender string, ethnicity string, insurance string, diagnoses array<string>, num_procedures bigint, num_medications bigint, "
           "hospital_los_days double, icu_los_days double, has_icu_stay int, mortality int, emergency_admission int, source string, admission_type string, age_group string")
ROWS = [
    ("a", 82, "f", "x", "Medicare", ["CANCER", "SEPSIS"], 12, 20, 15.0, 8.0, 1, 1, 1, "mimic", "Emergency", "very_elderly"),
    ("b", 30, "m", None, "Private", ["OTHER"], 0, 1, 2.0, 0.0, 0, 0, 0, "synthea", "Elective", "young_adult"),
    ("c", 66, "f", "x", "Medicare", ["CARDIOVASCULAR", "DIABETES", "RENAL"], 5, 8, 7.0, 1.0, 1, 0, 1, "mimic", "Urgent", "elderly"),
    ("d", 50, "m", "y", None, ["OTHER"], None, None, None, None, 0, None, 0, "synthea", "Elective", "middle_aged"),
]


@pytest.fixture(scope="module")
def patients(spark):
    return patient.derive_metrics(spark.createDataFrame(ROWS, COLUMNS)).cache()


def test_metrics_follow_from_the_row(patients):
    got = {r["patient_id"]: (r["num_diagnoses"], r["comorbidity_score"], r["risk_level"], r["utilization_category"], r["high_complexity"]) for r in patients.collect()}
    # a: 3 points for age, 6 for two severe labels, 1 for a score of 4; 12 points of use
    assert got == {"a": (2, 4, "critical", "high", 1), "b": (1, 1, "low", "low", 0), "c": (3, 3, "high", "medium", 1), "d": (1, 1, "low", "low", 0)}


def test_schema_fills_what_a_source_lacks(spark):
    row = patient.standardize_schema(spark.createDataFrame([("p", 40, ["OTHER"], 9)], "patient_id string, age int, diagnoses array<string>, extra int"))
    assert row.columns == patient.PATIENT_COLUMNS
    first = row.first()
    assert (first["num_medications"], first["hospital_los_days"], first["gender"], first["risk_level"]) == (0, 0.0, "Unknown", "Unknown")
    with pytest.raises(patient.SchemaError, match="age"):
        patient.standardize_schema(spark.createDataFrame([("p",)], "patient_id string"))


def test_feature_rows_fill_gaps_and_flag_labels(patients):
    got = {r["patient_id"]: r for r in patient.training_features(patients).collect()}
    a, d = got["a"], got["d"]
    assert (a["primary_diagnosis"], a["has_cancer"], a["has_sepsis"], a["has_other"]) == ("CANCER", 1, 1, 0)
    assert (d["insurance"], d["num_procedures"], d["icu_los_days"], d["hospital_los_days"], d["has_other"]) == ("Unknown", 0, 0.0, None, 1)


def test_primary_diagnosis_is_the_first_known_label(spark):
    sets = spark.createDataFrame([(["RENAL", "CANCER"],), (["UNHEARD"],), ([],)], "d array<string>").select(X.primary_diagnosis(F.sort_array("d")).alias("p"))
    assert [r["p"] for r in sets.collect()] == ["CANCER", "OTHER", "OTHER"]


def test_reports_count_patients(patients):
    by_source = {r["source"]: r for r in reports.processing_report(patients).collect()}
    assert (by_source["mimic"]["patients"], by_source["mimic"]["distinct_labels"], by_source["mimic"]["icu_los_mean"], by_source["mimic"]["mortality_pct"]) == (2, 5, 4.5, 50.0)
    whole = reports.combined_report(patients).first()
    assert (whole["rows"], whole["age_median"], whole["age_min"], whole["mean_labels"], whole["female_share"]) == (4, 58.0, 30, 1.75, 0.5)
    shares = {(r["dimension"], r["value"]): (r["patients"], r["share"]) for r in reports.dataset_statistics(patients).collect()}
    assert shares["gender", "f"] == (2, 0.5) and shares["risk_level", "low"] == (2, 0.5)
    summary = {(r["metric"], r["key"]): r["value"] for r in reports.cohort_summary(patients).collect()}
    assert summary["mean", "age"] == 57.0 and summary["rate", "has_icu_stay"] == 0.5


def test_top_values_break_ties_by_name(patients):
    got = {(r["what"], r["rank"]): (r["value"], r["n"], r["share"]) for r in reports.top_values(patients, 2).collect()}
    assert got["label", 1] == ("OTHER", 2, 2 / 7) and got["label", 2] == ("CANCER", 1, 1 / 7)
    assert got["ethnicity", 1] == ("x", 2, 2 / 3) and got["insurance", 2] == ("Private", 1, 1 / 3)
    assert got["combo", 2] == ("CANCER+SEPSIS", 1, 0.25) and len(got) == 8


def test_combination_shares_leave_empty_sets_in_the_total(spark):
    sets = spark.createDataFrame([(["A"],), (["A"],), (["A", "B"],), ([],)], "diagnoses array<string>")
    shares = reports.combination_shares(sets)
    assert {tuple(r["combo"]): r["share"] for r in shares.collect()} == {("A",): 0.5, ("A", "B"): 0.25}
    assert {r["label"]: (r["prevalence"], r["valid"]) for r in reports.marginal_prevalence(shares).collect()} == {"A": (0.75, False), "B": (0.25, False)}


def test_mapping_quality_grades_the_share_without_a_category(patients):
    row = validate.mapping_quality(patients).first()
    assert (row["patients"], row["only_other"], row["no_label"], row["several"], row["grade"]) == (4, 2, 0, 2, "needs_improvement")


def test_deduplication_keeps_whole_rows(spark):
    rows = [("a", 1, "x"), ("a", 1, "x"), ("a", 2, "w"), (None, 3, "v"), ("b", 4, "u")]
    got = cohort.dedupe_rows(spark.createDataFrame(rows, "patient_id string, n int, t string")).collect()
    assert sorted(map(tuple, got), key=str) == [("a", 2, "w"), ("b", 4, "u"), (None, 3, "v")]


def test_resampling_repeats_rows_only_if_it_must(spark):
    table = spark.createDataFrame([(str(i),) for i in range(40)], "patient_id string")
    more, less = ([r[0] for r in sampling.resample_to_size(table, n, 3, ["patient_id"]).collect()] for n in (100, 25))
    assert len(more) == 100 and set(more) <= {str(i) for i in range(40)}
    assert len(less) == len(set(less)) == 25
    assert sampling.resample_to_size(table.limit(0), 5, 3, ["patient_id"]).count() == 0


def test_new_ids_follow_the_sources(spark):
    rows = [("mimic", "10"), ("mimic", "9"), ("synthea", "b"), ("synthea", "a")]
    got = {(r["source"], r["source_id"]): r["new_id"] for r in sampling.assign_ids(spark.createDataFrame(rows, "source string, source_id string")).collect()}
    assert got == {("synthea", "a"): "PT000000", ("synthea", "b"): "PT000001", ("mimic", "9"): "PT000002", ("mimic", "10"): "PT000003"}


def test_imputed_stays_agree_with_each_other(spark):
    sick = [(str(i), 85 if i % 2 else 25, ["SEPSIS"] if i % 2 else ["OTHER"], "elderly") for i in range(3000)]
    table = spark.createDataFrame(sick, "patient_id string, age int, diagnoses array<string>, age_group string")
    rows = augment.impute_hospital(augment.impute_icu(table, 5), 5).collect()
    assert all((1 <= r["icu_los_days"] <= 30) if r["has_icu_stay"] else r["icu_los_days"] == 0 for r in rows)
    assert all(1 <= r["hospital_los_days"] <= 60 and r["hospital_los_days"] >= r["icu_los_days"] for r in rows)
    assert all(r["emergency_admission"] == (r["admission_type"] == "Emergency") for r in rows)
    share = Counter(r["age"] for r in rows if r["has_icu_stay"])
    assert share[85] > 2 * share[25]


def test_added_labels_come_from_the_rules(spark):
    table = spark.createDataFrame([(str(i), ["A"], "old" if i % 2 else "young") for i in range(4000)], "patient_id string, diagnoses array<string>, age_group string")
    rows = augment.augment_comorbidities(table, 5, rules=[("A", "B", 0.5), ("B", "C", 1.0)], multipliers=[("old", "B", 0.2)]).collect()
    found = Counter((r["age_group"], tuple(r["diagnoses"])) for r in rows)
    assert set(s for _, s in found) == {("A",), ("A", "B")}  # an added label triggers no further rule
    assert found["young", ("A", "B")] == pytest.approx(1000, abs=120) and found["old", ("A", "B")] == pytest.approx(200, abs=70)


def test_repaired_rows_are_consistent(patients):
    flat = patients.drop("diagnoses")
    rows = {r["patient_id"]: r for r in repair.repair_consistency(flat.withColumn("icu_los_days", F.lit(0.2)), 3).collect()}
    assert (rows["a"]["icu_los_days"], rows["b"]["icu_los_days"]) == (1.0, 0.0) and rows["c"]["comorbidity_score"] >= 3
    many = flat.withColumn("icu_los_days", F.lit(99.0)).withColumn("age", F.lit(130))
    for r in repair.clinical_constraints(many, 3).collect():
        assert r["age"] == 100 and r["icu_los_days"] <= (30 if r["has_icu_stay"] else 0) and r["mortality"] in (0, 1)


def test_drawn_rows_follow_the_fitted_model(spark, patients):
    features = patient.training_features(patients)
    many = features.crossJoin(spark.range(50)).drop("id")
    rows = synth.sample(spark, synth.fit(many, 7), 2000).collect()
    assert len({r["row_id"] for r in rows}) == 2000
    labels = Counter("+".join(r["diagnoses"]) for r in rows)
    assert set(labels) == {"CANCER+SEPSIS", "OTHER", "CARDIOVASCULAR+DIABETES+RENAL"} and labels["OTHER"] == pytest.approx(1000, abs=150)
    assert all(r["num_diagnoses"] == len(r["diagnoses"]) and r["hospital_los_days"] >= r["icu_los_days"] for r in rows if r["icu_los_days"] is not None)


@pytest.mark.parametrize("n", [0, 1, 77, 300, 500])
def test_the_lowest_ids_are_found_without_sorting_all(spark, n):
    ids = sorted({i * i % 9973 for i in range(1, 400)})
    got = generate.lowest_ids(spark.createDataFrame([(i,) for i in ids], "row_id bigint"), n, ranges=16)
    assert sorted(r[0] for r in got.collect()) == ids[:n]
