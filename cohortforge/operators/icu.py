"""ICU-database operators: per-subject facts and the patient rows built on them.

All event tables are reduced to one row per subject by a tagged union and
aggregates (bit_or, count, sum, max of a struct) that are mergeable. Spark therefore combines them map-side before the shuffle, so a
subject holding a large share of the rows sends one partial row per task, and
the same merge serves incremental refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..functions import vocab
from .patient import PATIENT_COLUMNS, derive_metrics

ICU_AS_OF = "2211-01-01"

_LATEST = (
    "struct<admittime:timestamp,neg_hadm:bigint,hadm_id:bigint,dischtime:timestamp,"
    "admission_type:string,insurance:string,ethnicity:string>"
)
_DEMO = "struct<dob:timestamp,dod:timestamp,gender:string>"

FACT_SCHEMA = [
    ("subject_id", "bigint"),
    ("demo", _DEMO),
    ("mask", "int"),
    ("n_proc", "bigint"),
    ("n_rx", "bigint"),
    ("n_adm", "bigint"),
    ("n_stays", "bigint"),
    ("icu_micros", "bigint"),
    ("latest", _LATEST),
]


def _fact_row(subject: str = "subject_id", **given) -> list:
    cols = []
    for name, typ in FACT_SCHEMA:
        if name == "subject_id":
            cols.append(F.col(subject).cast("bigint").alias(name))
        elif name in given:
            cols.append(given[name].cast(typ).alias(name))
        else:
            cols.append(F.lit(None).cast(typ).alias(name))
    return cols


def event_facts(
    patients: DataFrame | None = None,
    admissions: DataFrame | None = None,
    diagnoses: DataFrame | None = None,
    stays: DataFrame | None = None,
    procedures: DataFrame | None = None,
    prescriptions: DataFrame | None = None,
) -> DataFrame:
    """One partial fact row per input row, all in one schema (narrow, no shuffle)."""
    one = F.lit(1)
    parts = []
    if patients is not None:
        parts.append(
            patients.select(*_fact_row(demo=F.struct(F.col("dob"), F.col("dod"), F.col("gender"))))
        )
    if diagnoses is not None:
        parts.append(diagnoses.select(*_fact_row(mask=X.category_bit(X.icd9_category("icd9_code")))))
    if procedures is not None:
        parts.append(procedures.select(*_fact_row(n_proc=one)))
    if prescriptions is not None:
        parts.append(prescriptions.select(*_fact_row(n_rx=one)))
    if admissions is not None:
        latest = F.when(
            F.col("admittime").isNotNull(),
            F.struct(
                F.col("admittime"), (-F.col("hadm_id")).alias("neg_hadm"), F.col("hadm_id"),
                F.col("dischtime"), F.col("admission_type"), F.col("insurance"), F.col("ethnicity"),
            ),
        )
        parts.append(admissions.select(*_fact_row(n_adm=one, latest=latest)))
    if stays is not None:
        micros = F.coalesce(
            F.greatest(F.unix_micros("outtime") - F.unix_micros("intime"), F.lit(0)), F.lit(0)
        )
        parts.append(stays.select(*_fact_row(n_stays=one, icu_micros=micros)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("subject_id").isNotNull())


def merge_facts(facts: DataFrame) -> DataFrame:
    """Merge partial facts into one row per subject. Every aggregate is
    associative, so this merges raw rows, per-batch facts or stored facts.

    Events are added up as plain numbers, which hash aggregates hold. Only the
    rows of patients and admissions carry structs, whose maximum needs a sort."""
    numbers = facts.groupBy("subject_id").agg(
        F.bit_or("mask").alias("mask"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_proc", "n_rx", "n_adm", "n_stays", "icu_micros")],
    )
    described = facts.where(F.col("demo").isNotNull() | F.col("latest").isNotNull()).groupBy("subject_id").agg(
        F.max("demo").alias("demo"), F.max("latest").alias("latest"))
    return numbers.join(described, "subject_id", "left").select(*[name for name, _ in FACT_SCHEMA])


def subject_facts(**tables) -> DataFrame:
    return merge_facts(event_facts(**tables))


# --- column views over merged facts -------------------------------------------


def diagnosis_set(mask: str = "mask"):
    return X.mask_labels(X.drop_other_if_more(F.col(mask)))


def admission_columns(latest: str = "latest") -> dict:
    """Latest-admission columns, with the defaults for a subject without one."""
    lt = F.col(latest)
    has = lt.isNotNull()
    typ_raw = lt["admission_type"]
    mapped = F.lit("Emergency")
    for raw, nice in reversed(list(vocab.ADMISSION_TYPES.items())):
        mapped = F.when(typ_raw == raw, F.lit(nice)).otherwise(mapped)
    typ = F.when(has, mapped).otherwise(F.lit("Emergency"))
    ins_raw = lt["insurance"]
    insurance = F.when(
        has, F.when(ins_raw.isin(*vocab.INSURERS), ins_raw).otherwise(F.lit("Private"))
    ).otherwise(F.lit("Medicare"))
    return {
        "hadm_id": lt["hadm_id"],
        "hospital_los_days": F.when(
            has, X.round1(X.los_days(lt["admittime"], lt["dischtime"]))
        ).otherwise(F.lit(3.0)),
        "admission_type": typ,
        "emergency_admission": (typ == "Emergency").cast("int"),
        "insurance": insurance,
        "ethnicity": F.when(has, lt["ethnicity"]).otherwise(F.lit("Unknown")),
    }


def icu_los_columns() -> dict:
    return {
        "icu_los_days": X.round1(F.col("icu_micros") / 86_400_000_000.0),
        "has_icu_stay": (F.col("n_stays") > 0).cast("int"),
    }


def age_column(as_of: str = ICU_AS_OF):
    end = F.coalesce(F.col("demo.dod"), F.to_timestamp(F.lit(as_of)))
    return X.age_years(F.col("demo.dob"), end)


def patient_rows(facts: DataFrame, as_of: str = ICU_AS_OF) -> DataFrame:
    """The 21-column rows of qualifying subjects: in icu_patients, aged
    18-100, with at least one diagnosis row. Narrow over merged facts."""
    adm = admission_columns()
    icu = icu_los_columns()
    age = age_column(as_of)
    base = facts.where(F.col("demo").isNotNull() & F.col("mask").isNotNull()).select(
        F.col("subject_id").cast("string").alias("patient_id"),
        age.alias("age"),
        F.lower(F.col("demo.gender")).alias("gender"),
        adm["ethnicity"].alias("ethnicity"),
        adm["insurance"].alias("insurance"),
        adm["admission_type"].alias("admission_type"),
        diagnosis_set().alias("diagnoses"),
        F.col("n_proc").alias("num_procedures"),
        F.col("n_rx").alias("num_medications"),
        adm["hospital_los_days"].alias("hospital_los_days"),
        icu["icu_los_days"].alias("icu_los_days"),
        icu["has_icu_stay"].alias("has_icu_stay"),
        F.col("demo.dod").isNotNull().cast("int").alias("mortality"),
        adm["emergency_admission"].alias("emergency_admission"),
        F.lit("mimic").alias("source"),
    )
    base = base.where(F.col("age").between(18, 100)).withColumn("age_group", X.age_group("age"))
    return derive_metrics(base).select(*PATIENT_COLUMNS)


def build_patients(tables: dict[str, DataFrame], as_of: str = ICU_AS_OF) -> DataFrame:
    """ICU patient table from the six typed tables: one shuffle for all facts."""
    facts = subject_facts(
        patients=tables["icu_patients"],
        admissions=tables["icu_admissions"],
        diagnoses=tables["icu_diagnoses"],
        stays=tables["icu_stays"],
        procedures=tables["icu_procedures"],
        prescriptions=tables["icu_prescriptions"],
    )
    return patient_rows(facts, as_of)


# --- single-purpose views ------------------------------------------------------


def demographics(patients: DataFrame, as_of: str = ICU_AS_OF) -> DataFrame:
    end = F.coalesce(F.col("dod"), F.to_timestamp(F.lit(as_of)))
    age = X.age_years(F.col("dob"), end)
    return (
        patients.where(F.col("dob").isNotNull())
        .select(
            "subject_id",
            age.alias("age"),
            F.lower("gender").alias("gender"),
            F.col("dod").isNotNull().cast("int").alias("mortality"),
        )
        .where(F.col("age").between(18, 100))
        .select("subject_id", "age", "gender", "mortality",
                X.age_group("age").alias("age_group"), F.lit("mimic").alias("source"))
    )


def code_categories(diagnoses: DataFrame) -> DataFrame:
    return diagnoses.select(
        "row_id", "subject_id", "hadm_id", "icd9_code", X.icd9_category("icd9_code").alias("label")
    )


def diagnosis_sets(diagnoses: DataFrame) -> DataFrame:
    f = subject_facts(diagnoses=diagnoses)
    return f.select(
        "subject_id", diagnosis_set().alias("diagnoses")
    ).withColumn("num_diagnoses", F.size("diagnoses").cast("int"))


def latest_admission(patients: DataFrame, admissions: DataFrame) -> DataFrame:
    f = subject_facts(patients=patients, admissions=admissions).where(F.col("demo").isNotNull())
    adm = admission_columns()
    return f.select(
        "subject_id",
        adm["hadm_id"].alias("hadm_id"),
        adm["hospital_los_days"].alias("hospital_los_days"),
        adm["admission_type"].alias("admission_type"),
        adm["emergency_admission"].alias("emergency_admission"),
        adm["insurance"].alias("insurance"),
        adm["ethnicity"].alias("ethnicity"),
    )


def stay_totals(patients: DataFrame, stays: DataFrame) -> DataFrame:
    f = subject_facts(patients=patients, stays=stays).where(F.col("demo").isNotNull())
    icu = icu_los_columns()
    return f.select("subject_id", icu["icu_los_days"].alias("icu_los_days"),
                    icu["has_icu_stay"].alias("has_icu_stay"))


def utilization_counts(patients, procedures, prescriptions, admissions) -> DataFrame:
    f = subject_facts(patients=patients, procedures=procedures,
                      prescriptions=prescriptions, admissions=admissions)
    return f.where(F.col("demo").isNotNull()).select(
        "subject_id",
        F.col("n_proc").alias("num_procedures"),
        F.col("n_rx").alias("num_medications"),
        F.col("n_adm").alias("num_admissions"),
    )


def filter_admission_dates(admissions: DataFrame, start=None, end=None, column: str = "admittime") -> DataFrame:
    """Rows whose time is present and within the optional inclusive bounds."""
    t = F.col(column)
    cond = t.isNotNull()
    if start is not None:
        cond = cond & (t >= F.to_timestamp(F.lit(start)))
    if end is not None:
        cond = cond & (t <= F.to_timestamp(F.lit(end)))
    return admissions.where(cond)
