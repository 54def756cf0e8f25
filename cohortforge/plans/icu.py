"""Jobs over the ICU-database export. Each takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import icu, reports
from ..session import work_dir
from ..sources import tables as T


def _tables(spark: SparkSession, data_dir: str, names=None) -> dict[str, DataFrame]:
    specs = {n: T.ICU_TABLES[n] for n in (names or T.ICU_TABLES)}
    return T.read_tables(spark, data_dir, specs)


def icu_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the six tables, keep them for the builds and count rows and subjects."""
    typed = T.ingest(spark, data_dir, T.ICU_TABLES)
    return T.ingest_counts(spark, typed, T.ICU_TABLES, "subjects")


def build_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ICU patient table as a lazy plan (one shuffle for all facts)."""
    return icu.build_patients(_tables(spark, data_dir))


def icu_patient_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write the patient table and its processing report, read it back."""
    out = work_dir(spark, "icu_patient_build")
    build_patients(spark, data_dir).write.parquet(os.path.join(out, "patients"))
    patients = spark.read.parquet(os.path.join(out, "patients"))
    reports.build_report(patients).write.parquet(os.path.join(out, "report"))
    return patients


def icu_patient_build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.build_report(build_patients(spark, data_dir))


def icu_risk_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """ICU patients aged 65-100 with diabetes: count, mortality rate and mean
    ICU stay per risk level."""
    p = build_patients(spark, data_dir)
    return (
        p.where(
            (F.col("has_icu_stay") == 1)
            & F.col("age").between(65, 100)
            & F.array_contains("diagnoses", "DIABETES")
        )
        .groupBy("risk_level")
        .agg(
            F.count(F.lit(1)).alias("patients"),
            F.avg("mortality").alias("mortality_rate"),
            F.avg("icu_los_days").alias("icu_los_mean"),
        )
    )


def icu_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, ["icu_patients"])
    return icu.demographics(t["icu_patients"])


def icd9_code_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, ["icu_diagnoses"])
    return icu.code_categories(t["icu_diagnoses"])


def diagnosis_sets_icu(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, ["icu_diagnoses"])
    return icu.diagnosis_sets(t["icu_diagnoses"])


def latest_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, ["icu_patients", "icu_admissions"])
    return icu.latest_admission(t["icu_patients"], t["icu_admissions"])


def icu_stay_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, ["icu_patients", "icu_stays"])
    return icu.stay_totals(t["icu_patients"], t["icu_stays"])


def icu_utilization_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, ["icu_patients", "icu_procedures", "icu_prescriptions", "icu_admissions"])
    return icu.utilization_counts(
        t["icu_patients"], t["icu_procedures"], t["icu_prescriptions"], t["icu_admissions"]
    )


def mapping_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators import validate

    return validate.mapping_quality(diagnosis_sets_icu(spark, data_dir))


def filter_admission_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, ["icu_admissions"])
    kept = icu.filter_admission_dates(
        t["icu_admissions"], "2150-01-01 00:00:00", "2160-12-31 23:59:59.999999"
    )
    return kept.select("row_id", "subject_id", "hadm_id", "admittime")


def keyword_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators import ehr

    t = _tables(spark, data_dir, ["icu_admissions"])
    return ehr.keyword_tags(t["icu_admissions"], "diagnosis", keep=("row_id",))


def approx_subjects_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct subjects per category with HyperLogLog++ (1% rsd)."""
    t = _tables(spark, data_dir, ["icu_diagnoses"])
    d = icu.code_categories(t["icu_diagnoses"])
    return d.groupBy("label").agg(
        F.approx_count_distinct("subject_id", 0.01).cast("bigint").alias("subjects_approx")
    )


# Reference SQL (DuckDB, tables as views under their names) stating what
# some of the jobs above return; the test suite compares the jobs with it.

ICU_STAY_TOTALS_SQL = """
SELECT p.subject_id,
       CAST(COALESCE(round_even(s.micros / 86400000000.0 * 10, 0) / 10, 0.0) AS DOUBLE) AS icu_los_days,
       CAST(CASE WHEN s.n > 0 THEN 1 ELSE 0 END AS INTEGER) AS has_icu_stay
FROM icu_patients p
LEFT JOIN (
    SELECT subject_id, count(*) AS n,
           sum(CASE WHEN intime IS NULL OR outtime IS NULL THEN 0
                    ELSE greatest(epoch_us(outtime) - epoch_us(intime), 0) END) AS micros
    FROM icu_stays GROUP BY subject_id
) s USING (subject_id)
"""

ICU_UTILIZATION_COUNTS_SQL = """
SELECT p.subject_id,
       CAST(COALESCE(pr.n, 0) AS BIGINT) AS num_procedures,
       CAST(COALESCE(rx.n, 0) AS BIGINT) AS num_medications,
       CAST(COALESCE(ad.n, 0) AS BIGINT) AS num_admissions
FROM icu_patients p
LEFT JOIN (SELECT subject_id, count(*) AS n FROM icu_procedures GROUP BY subject_id) pr USING (subject_id)
LEFT JOIN (SELECT subject_id, count(*) AS n FROM icu_prescriptions GROUP BY subject_id) rx USING (subject_id)
LEFT JOIN (SELECT subject_id, count(*) AS n FROM icu_admissions GROUP BY subject_id) ad USING (subject_id)
"""

LATEST_ADMISSION_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY admittime DESC, hadm_id ASC) AS rn
    FROM icu_admissions WHERE admittime IS NOT NULL
), latest AS (SELECT * FROM ranked WHERE rn = 1)
SELECT p.subject_id, a.hadm_id,
       CAST(CASE WHEN a.hadm_id IS NULL THEN 3.0
                 WHEN a.dischtime IS NULL THEN 0.0
                 ELSE round_even(greatest(epoch_us(a.dischtime) - epoch_us(a.admittime), 0)
                                 / 86400000000.0 * 10, 0) / 10 END AS DOUBLE) AS hospital_los_days,
       CASE WHEN a.admission_type = 'URGENT' AND a.hadm_id IS NOT NULL THEN 'Urgent'
            WHEN a.admission_type = 'ELECTIVE' AND a.hadm_id IS NOT NULL THEN 'Elective'
            ELSE 'Emergency' END AS admission_type,
       CAST(CASE WHEN a.hadm_id IS NOT NULL AND a.admission_type IN ('URGENT', 'ELECTIVE') THEN 0 ELSE 1 END
            AS INTEGER) AS emergency_admission,
       CASE WHEN a.hadm_id IS NULL THEN 'Medicare'
            WHEN a.insurance IN ('Medicare', 'Medicaid', 'Private', 'Government', 'Self Pay') THEN a.insurance
            ELSE 'Private' END AS insurance,
       CASE WHEN a.hadm_id IS NULL THEN 'Unknown' ELSE a.ethnicity END AS ethnicity
FROM icu_patients p LEFT JOIN latest a ON a.subject_id = p.subject_id
"""

FILTER_ADMISSION_DATES_SQL = """
SELECT row_id, subject_id, hadm_id, admittime FROM icu_admissions
WHERE admittime IS NOT NULL
  AND admittime >= TIMESTAMPTZ '2150-01-01 00:00:00+00'
  AND admittime <= TIMESTAMPTZ '2160-12-31 23:59:59.999999+00'
"""

ICU_DEMOGRAPHICS_SQL = """
WITH a AS (
    SELECT subject_id, dob, dod, gender, COALESCE(dod, TIMESTAMPTZ '2211-01-01 00:00:00+00') AS e
    FROM icu_patients WHERE dob IS NOT NULL
), b AS (
    SELECT *, greatest(year(e) - year(dob)
                       - CASE WHEN month(e) < month(dob) OR (month(e) = month(dob) AND day(e) < day(dob))
                              THEN 1 ELSE 0 END, 0) AS age
    FROM a
)
SELECT subject_id, CAST(age AS INTEGER) AS age, lower(gender) AS gender,
       CAST(dod IS NOT NULL AS INTEGER) AS mortality,
       CASE WHEN age < 40 THEN 'young_adult' WHEN age < 65 THEN 'middle_aged'
            WHEN age < 80 THEN 'elderly' ELSE 'very_elderly' END AS age_group,
       'mimic' AS source
FROM b WHERE age BETWEEN 18 AND 100
"""

ICU_INGEST_SQL = """
SELECT 'icu_patients' AS table_name, count(*) AS "rows", count(DISTINCT subject_id) AS subjects FROM icu_patients
UNION ALL SELECT 'icu_admissions', count(*), count(DISTINCT subject_id) FROM icu_admissions
UNION ALL SELECT 'icu_diagnoses', count(*), count(DISTINCT subject_id) FROM icu_diagnoses
UNION ALL SELECT 'icu_stays', count(*), count(DISTINCT subject_id) FROM icu_stays
UNION ALL SELECT 'icu_procedures', count(*), count(DISTINCT subject_id) FROM icu_procedures
UNION ALL SELECT 'icu_prescriptions', count(*), count(DISTINCT subject_id) FROM icu_prescriptions
"""
