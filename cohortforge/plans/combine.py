"""Record-export build, cohort combination and the sampling jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import augment as A
from ..operators import ehr as EH
from ..operators import icu as IC
from ..operators import sampling as S
from ..operators.cohort import dedupe_rows
from ..operators.patient import PATIENT_COLUMNS, derive_metrics, standardize_schema
from ..session import materialize, work_dir
from ..sources import extract as E
from ..sources import tables as T

SEED = 42
EHR_CAP = 4000


def _ehr(spark, data_dir, names=None):
    return T.read_tables(spark, data_dir, {n: T.EHR_TABLES[n] for n in (names or T.EHR_TABLES)})


def _icu(spark, data_dir):
    return T.read_icu(spark, data_dir)


def ehr_with_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adult record-export patients with their label sets (one shuffle)."""
    t = _ehr(spark, data_dir, ["ehr_patients", "ehr_conditions"])
    f = EH.patient_facts(patients=t["ehr_patients"], conditions=t["ehr_conditions"])
    from ..functions import exprs as X

    age = X.age_years(F.col("demo.birthdate"), F.to_date(F.lit(EH.EHR_AS_OF)))
    return (
        f.where(F.col("demo").isNotNull() & F.col("mask").isNotNull())
        .select(
            F.col("patient").alias("patient_id"), age.alias("age"),
            X.mask_labels(X.drop_other_if_more(F.col("mask"))).alias("diagnoses"),
        )
        .where(F.col("age").between(18, 100))
    )


def impute_icu(spark, data_dir):
    d = A.impute_icu(ehr_with_sets(spark, data_dir), SEED)
    return d.select("patient_id", "age", "diagnoses", "has_icu_stay", "icu_los_days")


def impute_hospital(spark, data_dir):
    d = A.impute_hospital(A.impute_icu(ehr_with_sets(spark, data_dir), SEED), SEED)
    return d.select("patient_id", "age", "has_icu_stay", "icu_los_days", "hospital_los_days",
                    "admission_type", "emergency_admission", "insurance")


def build_ehr_patients(spark: SparkSession, data_dir: str, cap: int | None = EHR_CAP, seed: int = SEED) -> DataFrame:
    """Core columns, imputed stays, admission and insurance, derived scores,
    then an exact seeded sample of at most cap rows."""
    core = EH.patient_core(_ehr(spark, data_dir))
    filled = A.impute_hospital(A.impute_icu(core, seed), seed)
    full = derive_metrics(standardize_schema(filled))
    if cap is not None:
        full = S.sample_exact(full, cap, seed, ["patient_id"])
    return full.select(*PATIENT_COLUMNS)


def ehr_patient_build(spark, data_dir):
    return build_ehr_patients(spark, data_dir)


def combined_patients(spark: SparkSession, data_dir: str, size: int | None = None, share: float = 0.5,
                      seed: int = SEED) -> DataFrame:
    """size patients (if not given, this share of all) drawn from both sources.

    Both sources on the patient schema: record-export rows augmented by
    co-occurrence rules, dense new ids (record-export first), rebalanced
    toward the target mix, derived metrics recomputed, ids unique."""
    ehr_rows = A.augment_comorbidities(build_ehr_patients(spark, data_dir, None, seed), seed)
    icu_rows = IC.build_patients(_icu(spark, data_dir))
    both = ehr_rows.unionByName(icu_rows.select(*PATIENT_COLUMNS)).withColumnRenamed("patient_id", "source_id")
    ided = S.assign_ids(both).withColumnRenamed("new_id", "patient_id").select(*PATIENT_COLUMNS)
    if size is None:
        size = max(1, int(ided.count() * share))
    balanced = S.balance_to_target(ided, size, seed)
    return dedupe_rows(derive_metrics(balanced)).select(*PATIENT_COLUMNS)


def cohort_combine(spark, data_dir):
    out = work_dir(spark, "cohort_combine")
    combined_patients(spark, data_dir).write.parquet(os.path.join(out, "combined"))
    return spark.read.parquet(os.path.join(out, "combined"))


def assign_patient_ids(spark, data_dir):
    core = EH.patient_core(_ehr(spark, data_dir)).select(
        F.lit("synthea").alias("source"), F.col("patient_id").alias("source_id"))
    icu_rows = IC.build_patients(_icu(spark, data_dir)).select(
        F.lit("mimic").alias("source"), F.col("patient_id").alias("source_id"))
    return S.assign_ids(core.unionByName(icu_rows)).select("new_id", "source", "source_id")


def augment_comorbidities(spark, data_dir):
    c = E.clean_rows(spark, data_dir)
    syn = A.augment_comorbidities(c.where(F.col("source") == "synthea"), SEED)
    return syn.unionByName(c.where(~F.coalesce(F.col("source") == "synthea", F.lit(False))))


def sample_patients(spark, data_dir):
    c = E.clean_rows(spark, data_dir)
    return S.sample_exact(c, 4000, SEED, ["patient_id"]).select("patient_id", "age", "diagnoses", "source")


def resample_to_size(spark, data_dir):
    # Read three times (count, index, draw join): written once.
    c = materialize(E.clean_rows(spark, data_dir).select("patient_id", "age", "diagnoses"))
    n = 2 * c.count()
    return S.resample_to_size(c, n, SEED, ["patient_id"])


def shuffle_age_within_group(spark, data_dir):
    c = E.clean_rows(spark, data_dir).select("patient_id", "age_group", "age")
    return S.shuffle_within_group(c, SEED, "age_group", "age", "patient_id")


def balance_to_target(spark, data_dir, share: float = 0.5):
    """Draw this share of the cleaned patients so that their label sets follow the target mix."""
    # Read by the size count, the pools, the exact counts and the top-up: written once.
    c = materialize(E.clean_rows(spark, data_dir))
    size = max(1, int(c.count() * share))
    return S.balance_to_target(c, size, SEED)
