"""Jobs over the flat patient export. Each takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cohort as C
from ..operators import reports as R
from ..operators import validate as V
from ..operators.patient import NUMERIC_COLUMNS, derive_metrics
from ..session import work_dir
from ..sources import extract as E

# The example cohort: diabetic or hypertensive women aged 65-100 in ICU.
EXAMPLE_SPEC = C.CohortSpec(
    diagnoses=("DIABETES", "HYPERTENSION"), diagnosis_logic="OR", age_min=65, age_max=100,
    gender="female", icu_required=True,
)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.clean_rows(spark, data_dir)


def cohort_extract_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table and the quarantined rows with a reason; return
    the clean table read back."""
    out = work_dir(spark, "cohort_extract_clean")
    good, bad = E.split_clean(E.read_cohort_extract(spark, data_dir))
    good.write.parquet(os.path.join(out, "clean"))
    bad.write.parquet(os.path.join(out, "quarantine"))
    return spark.read.parquet(os.path.join(out, "clean"))


def constraint_checks(spark, data_dir):
    return V.constraint_checks(E.read_cohort_extract(spark, data_dir))


def missing_values(spark, data_dir):
    return V.missing_values(E.read_cohort_extract(spark, data_dir))


def completeness_uniqueness(spark, data_dir):
    return V.completeness_uniqueness(E.read_cohort_extract(spark, data_dir))


def dedupe_patients(spark, data_dir):
    d = C.dedupe_rows(E.read_cohort_extract(spark, data_dir))
    return d.select("patient_id", "age", "gender", "diagnoses")


def combination_shares(spark, data_dir):
    return R.combination_shares(E.with_parsed_labels(E.read_cohort_extract(spark, data_dir)))


def marginal_prevalence(spark, data_dir):
    return R.marginal_prevalence(combination_shares(spark, data_dir))


def category_counts(spark, data_dir):
    return R.category_counts(clean(spark, data_dir))


def processing_report(spark, data_dir):
    return R.processing_report(clean(spark, data_dir))


def combined_report(spark, data_dir):
    return R.combined_report(clean(spark, data_dir))


def dataset_statistics(spark, data_dir):
    return R.dataset_statistics(clean(spark, data_dir))


def cohort_summary(spark, data_dir):
    return R.cohort_summary(clean(spark, data_dir))


def top_values(spark, data_dir):
    return R.top_values(clean(spark, data_dir), 10)


def correlation_matrix(spark, data_dir):
    return R.correlation_matrix(clean(spark, data_dir), NUMERIC_COLUMNS)


def clinical_patterns(spark, data_dir):
    return V.clinical_patterns(clean(spark, data_dir))


def icu_patterns(spark, data_dir):
    return V.icu_patterns(clean(spark, data_dir))


def target_alignment(spark, data_dir):
    return V.target_alignment(clean(spark, data_dir))


def cohort_validate(spark, data_dir):
    """Write the one-row validation verdict and return it; the verdict never
    fails the job."""
    out = work_dir(spark, "cohort_validate")
    v = V.validation_verdict(clean(spark, data_dir))
    v.write.json(os.path.join(out, "validation_report"))
    return spark.read.schema(v.schema).json(os.path.join(out, "validation_report"))


def derive_patient_metrics(spark, data_dir):
    d = derive_metrics(clean(spark, data_dir))
    return d.select("patient_id", "num_diagnoses", "comorbidity_score", "risk_level",
                    "utilization_category", "high_complexity")


def filter_cohort(spark, data_dir):
    f = C.filter_cohort(clean(spark, data_dir), EXAMPLE_SPEC)
    return f.select("patient_id", "age", "gender", "diagnoses", "has_icu_stay", "mortality", "risk_level")


def cohort_preview(spark, data_dir):
    return C.cohort_preview(clean(spark, data_dir), EXAMPLE_SPEC, 50)


def similar_patients(spark, data_dir):
    c = clean(spark, data_dir)
    return C.similar_patients(c.where(F.col("source") == "mimic"), c.where(F.col("source") == "synthea"), 10, 10)


def approx_age_quantiles(spark, data_dir):
    """Quantiles from Greenwald-Khanna summaries (percentile_approx): bounded
    memory per group whatever the table size; the returned values are actual
    column values with rank error at most 1/accuracy of the count."""
    c = clean(spark, data_dir)
    cols = ["age", "hospital_los_days", "icu_los_days"]
    long = c.select("source", *[F.col(x).cast("double").alias(x) for x in cols]).unpivot(
        ["source"], cols, "column_name", "v"
    ).where(F.col("v").isNotNull())
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    g = long.groupBy("source", "column_name").agg(F.percentile_approx("v", probs, 1000).alias("q"))
    return g.select("source", "column_name",
                    *[F.col("q")[i].alias(n) for i, n in enumerate(["q01", "q25", "q50", "q75", "q99"])])


def cohort_export_csv(spark, data_dir):
    """Write the cleaned table as a CSV folder and read it back."""
    out = os.path.join(work_dir(spark, "cohort_export_csv"), "patients_csv")
    E.write_patients_csv(clean(spark, data_dir), out)
    return E.read_patients_csv(spark, out)


def cohort_export_json(spark, data_dir):
    """Write the cleaned table as JSON records and read the records back."""
    from ..operators.patient import PATIENT_DDL

    out = os.path.join(work_dir(spark, "cohort_export_json"), "patients_json")
    E.write_patients_json(clean(spark, data_dir), out)
    back = spark.read.schema(PATIENT_DDL).json(out)
    return back.select("patient_id", "age", "diagnoses", "hospital_los_days", "icu_los_days", "gender")


# Reference SQL (DuckDB, tables as views under their names) for the smoke
# checks of the flat export; the test suite compares the job with it.
CONSTRAINT_CHECKS_SQL = """
WITH s AS (
    SELECT count(*) AS n, count(DISTINCT patient_id) AS ids,
           count(*) FILTER (WHERE age IS NULL OR age < 18 OR age > 100) AS bad_age,
           count(*) FILTER (WHERE diagnoses IS NULL) AS null_dx,
           count(*) FILTER (WHERE icu_los_days IS NULL OR icu_los_days < 0 OR icu_los_days > 50) AS bad_icu
    FROM cohort_extract
), v AS (
    SELECT 'not_empty' AS name, CASE WHEN n = 0 THEN 1 ELSE 0 END AS k FROM s
    UNION ALL SELECT 'required_columns', 0 FROM s
    UNION ALL SELECT 'unique_ids', n - ids FROM s
    UNION ALL SELECT 'age_range', bad_age FROM s
    UNION ALL SELECT 'diagnoses_not_null', null_dx FROM s
    UNION ALL SELECT 'icu_los_range', bad_icu FROM s
)
SELECT name AS "check", CAST(k AS BIGINT) AS violations, k = 0 AS passed FROM v
"""

# Reference SQL for the null report of the flat export.
MISSING_VALUES_SQL = """
WITH r AS (SELECT count(*) AS n FROM cohort_extract),
c AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM cohort_extract) ON COLUMNS(*) INTO NAME column_name VALUE nn),
per AS (SELECT column_name, r.n - c.nn AS nulls, r.n AS n FROM c, r),
k AS (SELECT count(*) AS cols FROM per)
SELECT column_name, CAST(nulls AS BIGINT) AS nulls,
       CASE WHEN n > 0 THEN round(100.0 * nulls / n, 2) END AS null_pct,
       column_name IN ('patient_id', 'age', 'gender', 'diagnoses', 'num_diagnoses', 'hospital_los_days',
                       'icu_los_days', 'has_icu_stay', 'mortality') AS required
FROM per
UNION ALL
SELECT '*', CAST(sum(nulls) AS BIGINT),
       CASE WHEN max(n) > 0 THEN round(100.0 * sum(nulls) / (max(n) * max(k.cols)), 2) END, false
FROM per, k
"""

# Reference SQL for the completeness and uniqueness report.
COMPLETENESS_UNIQUENESS_SQL = """
WITH r AS (SELECT count(*) AS n FROM cohort_extract),
c AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM cohort_extract) ON COLUMNS(*) INTO NAME column_name VALUE nn)
SELECT column_name, CASE WHEN n > 0 THEN 100.0 * nn / n END AS non_null_pct,
       CAST(NULL AS BIGINT) AS distinct_ids, CAST(NULL AS BIGINT) AS distinct_ages,
       CAST(NULL AS BIGINT) AS distinct_genders, CAST(NULL AS DOUBLE) AS duplicate_id_pct
FROM c, r
UNION ALL
SELECT '*', NULL, count(DISTINCT patient_id), count(DISTINCT age), count(DISTINCT gender),
       CASE WHEN count(*) > 0 THEN 100.0 * (count(*) - count(DISTINCT patient_id)) / count(*) END
FROM cohort_extract
"""
