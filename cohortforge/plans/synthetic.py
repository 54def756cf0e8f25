"""Jobs over raw generated rows (the synthetic extract) and feature rows.

Each takes (spark, data_dir). The generated rows carry no id; random steps
key their draws on a content hash of the row (see operators.repair).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import vocab
from ..operators import repair as R
from ..operators import reports as P
from ..operators import validate as V
from ..operators.patient import training_features as _features
from ..sources import extract as E

SEED = 42

# Column order of a repaired generated row.
REPAIRED_COLUMNS = [
    "batch_id", "generated_at", "requested", "age", "gender", "ethnicity", "insurance",
    "admission_type", "num_diagnoses", "num_procedures", "num_medications", "hospital_los_days",
    "icu_los_days", "has_icu_stay", "mortality", "emergency_admission", "age_group",
    "comorbidity_score", "high_complexity", "risk_level", "utilization_category",
    "primary_diagnosis", *vocab.FLAG_COLUMNS, "diagnoses",
]


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.read_synthetic_extract(spark, data_dir)


def repaired_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.repair_synthetic(raw_rows(spark, data_dir)).select(*REPAIRED_COLUMNS)


def repair_synthetic(spark, data_dir):
    return repaired_rows(spark, data_dir)


def flags_to_labels(spark, data_dir):
    return R.flags_to_labels(raw_rows(spark, data_dir))


def normalize_synthetic_columns(spark, data_dir):
    d = R.normalize_columns(raw_rows(spark, data_dir))
    return d.select("batch_id", "age", "gender", "hospital_los_days", "icu_los_days",
                    *R.STATE_FLAGS)


def repair_consistency(spark, data_dir):
    d = R.repair_consistency(repaired_rows(spark, data_dir), SEED)
    return d.select(*REPAIRED_COLUMNS)


def clinical_constraints(spark, data_dir):
    d = R.clinical_constraints(repaired_rows(spark, data_dir), SEED)
    return d.select(*REPAIRED_COLUMNS)


def perturb_numeric(spark, data_dir):
    d = R.perturb_numeric(R.clinical_constraints(repaired_rows(spark, data_dir), SEED), SEED)
    return d.select(*REPAIRED_COLUMNS)


def batch_statistics(spark, data_dir):
    return P.batch_statistics(repaired_rows(spark, data_dir))


def table_profile(spark, data_dir):
    return P.table_profile(raw_rows(spark, data_dir))


def quality_score(spark, data_dir):
    return V.quality_score(raw_rows(spark, data_dir))


def age_los_histogram(spark, data_dir):
    cols = ["age", "hospital_los_days", "icu_los_days"]
    real = E.clean_rows(spark, data_dir).select(F.lit("real").alias("dataset"), *cols)
    synth = raw_rows(spark, data_dir).select(F.lit("synthetic").alias("dataset"), *cols)
    both = real.select("dataset", *[F.col(c).cast("double").alias(c) for c in cols]).unionByName(synth)
    return P.histogram(both, cols, 20)


def training_features(spark, data_dir):
    return _features(E.clean_rows(spark, data_dir))


# Reference SQL (DuckDB, tables as views under their names) for six of the
# jobs above; the test suite compares the jobs with it.

NORMALIZE_SYNTHETIC_COLUMNS_SQL = """
SELECT batch_id, CAST(age AS DOUBLE) AS age, upper(gender) AS gender,
       CAST(hospital_los_days AS DOUBLE) AS hospital_los_days, CAST(icu_los_days AS DOUBLE) AS icu_los_days,
       CASE WHEN has_icu_stay IS NULL THEN NULL ELSE has_icu_stay <> 0 END AS has_icu_stay,
       CASE WHEN mortality IS NULL THEN NULL ELSE mortality <> 0 END AS mortality,
       CASE WHEN emergency_admission IS NULL THEN NULL ELSE emergency_admission <> 0 END AS emergency_admission,
       CASE WHEN high_complexity IS NULL THEN NULL ELSE high_complexity <> 0 END AS high_complexity
FROM synthetic_extract
"""

FLAGS_TO_LABELS_SQL = """
SELECT batch_id, primary_diagnosis,
       CASE WHEN len(picked) > 0 THEN picked
            WHEN primary_diagnosis IN ('DIABETES', 'CARDIOVASCULAR', 'HYPERTENSION', 'RENAL', 'RESPIRATORY',
                                       'SEPSIS', 'NEUROLOGICAL', 'TRAUMA', 'CANCER', 'OTHER')
                 THEN [primary_diagnosis]
            ELSE ['OTHER'] END AS labels
FROM (
    SELECT *, list_filter([
        CASE WHEN coalesce(has_cancer, 0) > 0.5 THEN 'CANCER' END,
        CASE WHEN coalesce(has_cardiovascular, 0) > 0.5 THEN 'CARDIOVASCULAR' END,
        CASE WHEN coalesce(has_diabetes, 0) > 0.5 THEN 'DIABETES' END,
        CASE WHEN coalesce(has_hypertension, 0) > 0.5 THEN 'HYPERTENSION' END,
        CASE WHEN coalesce(has_neurological, 0) > 0.5 THEN 'NEUROLOGICAL' END,
        CASE WHEN coalesce(has_other, 0) > 0.5 THEN 'OTHER' END,
        CASE WHEN coalesce(has_renal, 0) > 0.5 THEN 'RENAL' END,
        CASE WHEN coalesce(has_respiratory, 0) > 0.5 THEN 'RESPIRATORY' END,
        CASE WHEN coalesce(has_sepsis, 0) > 0.5 THEN 'SEPSIS' END,
        CASE WHEN coalesce(has_trauma, 0) > 0.5 THEN 'TRAUMA' END
    ], lambda x: x IS NOT NULL) AS picked
    FROM synthetic_extract
)
"""

QUALITY_SCORE_SQL = """
WITH cells AS (
    SELECT sum(n) AS nonnull FROM (
        UNPIVOT (SELECT count(COLUMNS(*)) FROM synthetic_extract) ON COLUMNS(*) INTO NAME col VALUE n)
), shape AS (
    SELECT (SELECT count(*) FROM synthetic_extract) AS n_rows,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM synthetic_extract)) AS n_distinct,
           (SELECT count(*) FROM information_schema.columns WHERE table_name = 'synthetic_extract') AS n_cols,
           (SELECT count(*) FROM information_schema.columns WHERE table_name = 'synthetic_extract'
              AND (data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'HUGEINT', 'FLOAT', 'DOUBLE', 'BOOLEAN', 'DATE')
                   OR data_type LIKE 'DECIMAL%' OR data_type LIKE 'TIMESTAMP%')) AS n_typed
)
SELECT CAST(nonnull AS DOUBLE) / (n_rows * n_cols) AS completeness,
       1.0 - CAST(n_rows - n_distinct AS DOUBLE) / n_rows AS uniqueness,
       CAST(n_typed AS DOUBLE) / n_cols AS typed_share,
       (CAST(nonnull AS DOUBLE) / (n_rows * n_cols) + 1.0 - CAST(n_rows - n_distinct AS DOUBLE) / n_rows
        + CAST(n_typed AS DOUBLE) / n_cols) / 3 AS score
FROM cells, shape
"""

TABLE_PROFILE_SQL = """
WITH num AS (
    UNPIVOT (SELECT CAST(COLUMNS(* EXCLUDE (batch_id, generated_at, gender, ethnicity, insurance, admission_type,
                                             age_group, risk_level, utilization_category, primary_diagnosis))
                         AS DOUBLE) FROM synthetic_extract)
    ON COLUMNS(*) INTO NAME column_name VALUE v
), stats AS (
    SELECT column_name, CAST(count(v) AS DOUBLE) AS "count", avg(v) AS mean, stddev_samp(v) AS std,
           min(v) AS "min", quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
           quantile_cont(v, 0.75) AS q3, max(v) AS "max"
    FROM num GROUP BY column_name
), stat_rows AS (
    SELECT column_name, 'count' AS stat, "count" AS value FROM stats
    UNION ALL SELECT column_name, 'mean', mean FROM stats
    UNION ALL SELECT column_name, 'std', std FROM stats
    UNION ALL SELECT column_name, 'min', "min" FROM stats
    UNION ALL SELECT column_name, 'q1', q1 FROM stats
    UNION ALL SELECT column_name, 'median', median FROM stats
    UNION ALL SELECT column_name, 'q3', q3 FROM stats
    UNION ALL SELECT column_name, 'max', "max" FROM stats
), null_rows AS (
    SELECT c.column_name, 'nulls' AS stat, CAST(NULL AS VARCHAR) AS value_text, CAST(r.n - c.nn AS DOUBLE) AS value
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM synthetic_extract) ON COLUMNS(*) INTO NAME column_name VALUE nn) c,
         (SELECT count(*) AS n FROM synthetic_extract) r
    WHERE r.n - c.nn > 0
), top_rows AS (
    SELECT column_name, 'top' AS stat, value_text, CAST(cnt AS DOUBLE) AS value FROM (
        SELECT column_name, value_text, count(*) AS cnt,
               row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value_text) AS rk
        FROM (UNPIVOT (SELECT batch_id, gender, ethnicity, insurance, admission_type FROM synthetic_extract)
              ON COLUMNS(*) INTO NAME column_name VALUE value_text)
        GROUP BY column_name, value_text
    ) WHERE rk <= 5
)
SELECT '*' AS column_name, 'rows' AS stat, CAST(NULL AS VARCHAR) AS value_text,
       CAST(count(*) AS DOUBLE) AS value FROM synthetic_extract
UNION ALL
SELECT '*', 'columns', NULL,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'synthetic_extract') AS DOUBLE)
UNION ALL SELECT column_name, stat, NULL, value FROM stat_rows
UNION ALL SELECT * FROM null_rows
UNION ALL SELECT * FROM top_rows
"""

BATCH_STATISTICS_SQL = """
WITH v AS (
    SELECT batch_id, requested, gender,
           CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
           CASE WHEN isnan(mortality) THEN NULL ELSE mortality END AS mortality,
           CASE WHEN isnan(has_icu_stay) THEN NULL ELSE has_icu_stay END AS has_icu_stay,
           CASE WHEN isnan(icu_los_days) THEN NULL ELSE icu_los_days END AS icu_los_days,
           CASE WHEN isnan(hospital_los_days) THEN NULL ELSE hospital_los_days END AS hospital_los_days
    FROM synthetic_extract
), r AS (
    SELECT batch_id, requested,
           CASE WHEN age IS NOT NULL THEN CAST(least(greatest(round_even(age, 0), 18), 100) AS INTEGER) END AS age,
           CASE WHEN mortality IS NOT NULL THEN CAST(mortality > 0.5 AS INTEGER) END AS mortality,
           CASE WHEN has_icu_stay IS NOT NULL THEN CAST(has_icu_stay > 0.5 AS INTEGER) END AS has_icu_stay,
           COALESCE(gender, 'unknown') AS gender,
           CASE WHEN icu_los_days IS NOT NULL
                THEN round_even(least(greatest(icu_los_days, 0), 30) * 10, 0) / 10 END AS icu,
           CASE WHEN hospital_los_days IS NOT NULL
                THEN round_even(least(greatest(hospital_los_days, 0), 60) * 10, 0) / 10 END AS hosp
    FROM v
)
SELECT batch_id, count(*) AS "rows", CAST(max(requested) AS INTEGER) AS requested,
       CASE WHEN max(requested) <> 0 THEN 100.0 * count(*) / max(requested) END AS generated_pct,
       avg(age) AS age_mean, stddev_samp(age) AS age_std,
       avg(mortality) AS mortality_rate, avg(has_icu_stay) AS icu_rate,
       count(*) FILTER (WHERE gender = 'f') AS female, count(*) FILTER (WHERE gender = 'm') AS male,
       count(*) FILTER (WHERE gender NOT IN ('f', 'm')) AS unknown,
       avg(CASE WHEN hosp < icu THEN icu ELSE hosp END) AS hospital_los_mean, avg(icu) AS icu_los_mean
FROM r GROUP BY batch_id
"""

REPAIR_SYNTHETIC_SQL = """
WITH v AS (
    SELECT * REPLACE (
        CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
        CASE WHEN isnan(num_diagnoses) THEN NULL ELSE num_diagnoses END AS num_diagnoses,
        CASE WHEN isnan(num_procedures) THEN NULL ELSE num_procedures END AS num_procedures,
        CASE WHEN isnan(num_medications) THEN NULL ELSE num_medications END AS num_medications,
        CASE WHEN isnan(comorbidity_score) THEN NULL ELSE comorbidity_score END AS comorbidity_score,
        CASE WHEN isnan(icu_los_days) THEN NULL ELSE icu_los_days END AS icu_los_days,
        CASE WHEN isnan(hospital_los_days) THEN NULL ELSE hospital_los_days END AS hospital_los_days)
    FROM synthetic_extract
), r AS (
    SELECT batch_id, generated_at, requested,
           CASE WHEN age IS NOT NULL THEN CAST(least(greatest(round_even(age, 0), 18), 100) AS INTEGER) END AS age,
           COALESCE(gender, 'unknown') AS gender, ethnicity, insurance, admission_type,
           CAST(CASE WHEN num_diagnoses IS NOT NULL THEN greatest(round_even(num_diagnoses, 0), 0) END AS INTEGER)
               AS num_diagnoses,
           CAST(CASE WHEN num_procedures IS NOT NULL THEN greatest(round_even(num_procedures, 0), 0) END AS BIGINT)
               AS num_procedures,
           CAST(CASE WHEN num_medications IS NOT NULL THEN greatest(round_even(num_medications, 0), 0) END AS BIGINT)
               AS num_medications,
           CASE WHEN hospital_los_days IS NOT NULL
                THEN round_even(least(greatest(hospital_los_days, 0), 60) * 10, 0) / 10 END AS hosp,
           CASE WHEN icu_los_days IS NOT NULL
                THEN round_even(least(greatest(icu_los_days, 0), 30) * 10, 0) / 10 END AS icu_los_days,
           CAST(has_icu_stay > 0.5 AS INTEGER) AS has_icu_stay,
           CAST(mortality > 0.5 AS INTEGER) AS mortality,
           CAST(emergency_admission > 0.5 AS INTEGER) AS emergency_admission,
           age_group,
           CAST(CASE WHEN comorbidity_score IS NOT NULL THEN greatest(round_even(comorbidity_score, 0), 0) END AS INTEGER)
               AS comorbidity_score,
           CAST(high_complexity > 0.5 AS INTEGER) AS high_complexity,
           CASE WHEN risk_level IN ('low', 'medium', 'high', 'critical') THEN risk_level ELSE 'medium' END AS risk_level,
           utilization_category, primary_diagnosis,
           CAST(has_diabetes > 0.5 AS INTEGER) AS has_diabetes,
           CAST(has_cardiovascular > 0.5 AS INTEGER) AS has_cardiovascular,
           CAST(has_hypertension > 0.5 AS INTEGER) AS has_hypertension,
           CAST(has_renal > 0.5 AS INTEGER) AS has_renal,
           CAST(has_respiratory > 0.5 AS INTEGER) AS has_respiratory,
           CAST(has_sepsis > 0.5 AS INTEGER) AS has_sepsis,
           CAST(has_neurological > 0.5 AS INTEGER) AS has_neurological,
           CAST(has_trauma > 0.5 AS INTEGER) AS has_trauma,
           CAST(has_cancer > 0.5 AS INTEGER) AS has_cancer,
           CAST(has_other > 0.5 AS INTEGER) AS has_other
    FROM v
), picked AS (
    SELECT *, list_filter([
        CASE WHEN has_cancer = 1 THEN 'CANCER' END, CASE WHEN has_cardiovascular = 1 THEN 'CARDIOVASCULAR' END,
        CASE WHEN has_diabetes = 1 THEN 'DIABETES' END, CASE WHEN has_hypertension = 1 THEN 'HYPERTENSION' END,
        CASE WHEN has_neurological = 1 THEN 'NEUROLOGICAL' END, CASE WHEN has_other = 1 THEN 'OTHER' END,
        CASE WHEN has_renal = 1 THEN 'RENAL' END, CASE WHEN has_respiratory = 1 THEN 'RESPIRATORY' END,
        CASE WHEN has_sepsis = 1 THEN 'SEPSIS' END, CASE WHEN has_trauma = 1 THEN 'TRAUMA' END
    ], lambda x: x IS NOT NULL) AS l
    FROM r
)
SELECT * EXCLUDE (hosp, l),
       CASE WHEN hosp < icu_los_days THEN icu_los_days ELSE hosp END AS hospital_los_days,
       CASE WHEN len(l) > 0 THEN l
            WHEN primary_diagnosis IN ('DIABETES', 'CARDIOVASCULAR', 'HYPERTENSION', 'RENAL', 'RESPIRATORY',
                                       'SEPSIS', 'NEUROLOGICAL', 'TRAUMA', 'CANCER', 'OTHER')
                 THEN [primary_diagnosis]
            ELSE ['OTHER'] END AS diagnoses
FROM picked
"""
