"""The 21-column patient table: schema, derived metrics and projections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..functions import vocab

# Column order and types of the patient table.
PATIENT_SCHEMA = [
    ("patient_id", "string"),
    ("age", "int"),
    ("gender", "string"),
    ("ethnicity", "string"),
    ("insurance", "string"),
    ("admission_type", "string"),
    ("diagnoses", "array<string>"),
    ("num_diagnoses", "int"),
    ("num_procedures", "bigint"),
    ("num_medications", "bigint"),
    ("hospital_los_days", "double"),
    ("icu_los_days", "double"),
    ("has_icu_stay", "int"),
    ("mortality", "int"),
    ("emergency_admission", "int"),
    ("age_group", "string"),
    ("comorbidity_score", "int"),
    ("high_complexity", "int"),
    ("source", "string"),
    ("risk_level", "string"),
    ("utilization_category", "string"),
]
PATIENT_COLUMNS = [c for c, _ in PATIENT_SCHEMA]
PATIENT_DDL = ", ".join(f"{c} {t}" for c, t in PATIENT_SCHEMA)

NUMERIC_COLUMNS = [
    "age", "num_diagnoses", "num_procedures", "num_medications", "hospital_los_days",
    "icu_los_days", "has_icu_stay", "mortality", "emergency_admission", "comorbidity_score",
    "high_complexity",
]


def derive_metrics(df: DataFrame) -> DataFrame:
    """Recompute set size, comorbidity score, risk level, utilization
    category and complexity from the row's current values. No shuffle."""
    dx = F.col("diagnoses")
    score = X.comorbidity_score(dx)
    return df.withColumns(
        {
            "num_diagnoses": F.size(dx).cast("int"),
            "comorbidity_score": score,
            "risk_level": X.risk_level(F.col("age"), dx, score),
            "utilization_category": X.utilization_category(
                "hospital_los_days", "icu_los_days", "num_procedures", "num_medications"
            ),
            "high_complexity": X.high_complexity(F.size(dx), score, F.col("icu_los_days")),
        }
    )


# Defaults for columns a source does not carry.
_ZERO_INT = {"num_procedures", "num_medications", "has_icu_stay", "mortality",
             "emergency_admission", "high_complexity", "num_diagnoses"}
_ZERO_DOUBLE = {"hospital_los_days", "icu_los_days"}


class SchemaError(ValueError):
    pass


def standardize_schema(df: DataFrame, required=("patient_id", "age", "diagnoses")) -> DataFrame:
    """Project onto the 21 columns in order; absent counts, flags, stays and
    the score become 0, other absent columns 'Unknown'. Extra columns drop."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise SchemaError(f"missing required column(s) {missing}")
    cols = []
    for name, typ in PATIENT_SCHEMA:
        if name in df.columns:
            cols.append(F.col(name).cast(typ).alias(name))
        elif name in _ZERO_INT or name == "comorbidity_score":
            cols.append(F.lit(0).cast(typ).alias(name))
        elif name in _ZERO_DOUBLE:
            cols.append(F.lit(0.0).cast(typ).alias(name))
        else:
            cols.append(F.lit("Unknown").cast(typ).alias(name))
    return df.select(*cols)


def training_features(df: DataFrame) -> DataFrame:
    """Feature rows for the generative model: ten category flags, a primary
    diagnosis, filled gaps and clipped ranges. patient_id stays as a key."""
    dx = F.col("diagnoses")
    out = df.select(
        "patient_id",
        X.clip(F.col("age"), 18, 100).cast("int").alias("age"),
        "gender",
        F.coalesce(F.col("ethnicity"), F.lit("Unknown")).alias("ethnicity"),
        F.coalesce(F.col("insurance"), F.lit("Unknown")).alias("insurance"),
        "admission_type",
        "num_diagnoses",
        F.greatest(F.coalesce(F.col("num_procedures"), F.lit(0)), F.lit(0)).cast("bigint").alias("num_procedures"),
        F.greatest(F.coalesce(F.col("num_medications"), F.lit(0)), F.lit(0)).cast("bigint").alias("num_medications"),
        X.clip(F.col("hospital_los_days"), 0.1, None).alias("hospital_los_days"),
        F.greatest(F.coalesce(F.col("icu_los_days"), F.lit(0.0)), F.lit(0.0)).alias("icu_los_days"),
        "has_icu_stay",
        "mortality",
        "emergency_admission",
        "age_group",
        X.clip(F.col("comorbidity_score"), 1, None).cast("int").alias("comorbidity_score"),
        "high_complexity",
        "risk_level",
        "utilization_category",
        X.primary_diagnosis(dx).alias("primary_diagnosis"),
        *X.labels_to_flags(dx),
    )
    return out


FEATURE_COLUMNS = [
    "age", "gender", "ethnicity", "insurance", "admission_type", "num_diagnoses",
    "num_procedures", "num_medications", "hospital_los_days", "icu_los_days", "has_icu_stay",
    "mortality", "emergency_admission", "age_group", "comorbidity_score", "high_complexity",
    "risk_level", "utilization_category", "primary_diagnosis", *vocab.FLAG_COLUMNS,
]
