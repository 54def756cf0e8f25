"""Jobs against their reference SQL, run by DuckDB on the same Parquet files.

Both the regular small tables and the odd copy (nulls, repeated rows and
repeated keys) are used."""

from __future__ import annotations

import pytest

from cohortforge.plans import cohort, ehr, icu, synthetic

from .conftest import assert_same_rows, duck_rows

CASES = [
    (icu.icu_stay_totals, icu.ICU_STAY_TOTALS_SQL, ["icu_patients", "icu_stays"]),
    (icu.icu_utilization_counts, icu.ICU_UTILIZATION_COUNTS_SQL,
     ["icu_patients", "icu_procedures", "icu_prescriptions", "icu_admissions"]),
    (icu.latest_admission, icu.LATEST_ADMISSION_SQL, ["icu_patients", "icu_admissions"]),
    (icu.filter_admission_dates, icu.FILTER_ADMISSION_DATES_SQL, ["icu_admissions"]),
    (ehr.ehr_utilization_counts, ehr.EHR_UTILIZATION_COUNTS_SQL,
     ["ehr_patients", "ehr_procedures", "ehr_medications", "ehr_conditions"]),
    (synthetic.normalize_synthetic_columns, synthetic.NORMALIZE_SYNTHETIC_COLUMNS_SQL, ["synthetic_extract"]),
    (synthetic.flags_to_labels, synthetic.FLAGS_TO_LABELS_SQL, ["synthetic_extract"]),
    (icu.icu_demographics, icu.ICU_DEMOGRAPHICS_SQL, ["icu_patients"]),
    (ehr.ehr_demographics, ehr.EHR_DEMOGRAPHICS_SQL, ["ehr_patients"]),
    (synthetic.quality_score, synthetic.QUALITY_SCORE_SQL, ["synthetic_extract"]),
    (cohort.constraint_checks, cohort.CONSTRAINT_CHECKS_SQL, ["cohort_extract"]),
    (cohort.missing_values, cohort.MISSING_VALUES_SQL, ["cohort_extract"]),
    (cohort.completeness_uniqueness, cohort.COMPLETENESS_UNIQUENESS_SQL, ["cohort_extract"]),
    (synthetic.table_profile, synthetic.TABLE_PROFILE_SQL, ["synthetic_extract"]),
    (synthetic.batch_statistics, synthetic.BATCH_STATISTICS_SQL, ["synthetic_extract"]),
    (synthetic.repair_synthetic, synthetic.REPAIR_SYNTHETIC_SQL, ["synthetic_extract"]),
    (icu.icu_ingest, icu.ICU_INGEST_SQL, ["icu_patients", "icu_admissions", "icu_diagnoses", "icu_stays",
                                           "icu_procedures", "icu_prescriptions"]),
    (ehr.ehr_ingest, ehr.EHR_INGEST_SQL, ["ehr_patients", "ehr_conditions", "ehr_procedures", "ehr_medications"]),
]


@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, small_dir, odd_dir, job, sql, tables, which):
    d = small_dir if which == "small" else odd_dir
    expected, _ = duck_rows(sql, d, tables)
    assert_same_rows(job(spark, d), expected)
