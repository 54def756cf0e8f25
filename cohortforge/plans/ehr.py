"""Jobs over the health-record export. Each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import ehr
from ..operators.patient import standardize_schema as _standardize
from ..sources import tables as T


def _tables(spark: SparkSession, data_dir: str, names=None) -> dict[str, DataFrame]:
    specs = {n: T.EHR_TABLES[n] for n in (names or T.EHR_TABLES)}
    return T.read_tables(spark, data_dir, specs)


def ehr_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the four tables, keep them for the builds and count rows and patients."""
    typed = T.ingest(spark, data_dir, T.EHR_TABLES)
    return T.ingest_counts(spark, typed, T.EHR_TABLES, "patients")


def ehr_demographics(spark, data_dir):
    return ehr.demographics(_tables(spark, data_dir, ["ehr_patients"])["ehr_patients"])


def condition_text_categories(spark, data_dir):
    return ehr.condition_categories(_tables(spark, data_dir, ["ehr_conditions"])["ehr_conditions"])


def diagnosis_sets_ehr(spark, data_dir):
    return ehr.diagnosis_sets(_tables(spark, data_dir, ["ehr_conditions"])["ehr_conditions"])


def ehr_utilization_counts(spark, data_dir):
    t = _tables(spark, data_dir)
    return ehr.utilization_counts(t["ehr_patients"], t["ehr_procedures"], t["ehr_medications"], t["ehr_conditions"])


def ehr_patient_core(spark, data_dir):
    return ehr.patient_core(_tables(spark, data_dir))


def standardize_schema(spark, data_dir):
    return _standardize(ehr_patient_core(spark, data_dir))


# Reference SQL (DuckDB, tables as views under their names) for the
# utilization counts; the test suite compares the job with it.
EHR_UTILIZATION_COUNTS_SQL = """
WITH ids AS (SELECT DISTINCT id AS patient_id FROM ehr_patients),
pr AS (SELECT patient, count(*) AS n FROM ehr_procedures GROUP BY patient),
md AS (SELECT patient, count(*) AS n FROM ehr_medications GROUP BY patient),
en AS (
    SELECT patient, count(DISTINCT encounter) AS n FROM (
        SELECT patient, encounter FROM ehr_conditions
        UNION ALL SELECT patient, encounter FROM ehr_procedures
        UNION ALL SELECT patient, encounter FROM ehr_medications
    ) GROUP BY patient
)
SELECT ids.patient_id,
       CAST(COALESCE(pr.n, 0) AS BIGINT) AS num_procedures,
       CAST(COALESCE(md.n, 0) AS BIGINT) AS num_medications,
       CAST(COALESCE(en.n, 0) AS BIGINT) AS num_encounters
FROM ids
LEFT JOIN pr ON pr.patient = ids.patient_id
LEFT JOIN md ON md.patient = ids.patient_id
LEFT JOIN en ON en.patient = ids.patient_id
"""

EHR_DEMOGRAPHICS_SQL = """
WITH b AS (
    SELECT *, greatest(2025 - year(birthdate)
                       - CASE WHEN 1 < month(birthdate) OR (1 = month(birthdate) AND 1 < day(birthdate))
                              THEN 1 ELSE 0 END, 0) AS age
    FROM ehr_patients
)
SELECT id AS patient_id, CAST(age AS INTEGER) AS age,
       lower(regexp_replace(gender, '^\\s+|\\s+$', '', 'g')) AS gender, ethnicity,
       CAST(deathdate IS NOT NULL AS INTEGER) AS mortality,
       CASE WHEN age < 40 THEN 'young_adult' WHEN age < 65 THEN 'middle_aged'
            WHEN age < 80 THEN 'elderly' ELSE 'very_elderly' END AS age_group,
       'synthea' AS source
FROM b WHERE age BETWEEN 18 AND 100
"""

EHR_INGEST_SQL = """
SELECT 'ehr_patients' AS table_name, count(*) AS "rows", count(DISTINCT id) AS patients FROM ehr_patients
UNION ALL SELECT 'ehr_conditions', count(*), count(DISTINCT patient) FROM ehr_conditions
UNION ALL SELECT 'ehr_procedures', count(*), count(DISTINCT patient) FROM ehr_procedures
UNION ALL SELECT 'ehr_medications', count(*), count(DISTINCT patient) FROM ehr_medications
"""
