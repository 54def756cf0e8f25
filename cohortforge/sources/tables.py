"""Typed readers for the raw health-record and ICU-database tables.

Columns are selected by name and cast to declared types; extra columns are
ignored and a missing required table or column fails the job before any
work starts. ICD-9 codes stay text so leading zeros survive.
"""

from __future__ import annotations

import os
import time
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root


class MissingInputError(ValueError):
    """A required table or column is absent."""


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: dict[str, str]  # declared name -> Spark SQL type
    required: tuple[str, ...]
    key: str = ""  # the column that names the patient or subject
    extra_required: tuple[str, ...] = field(default_factory=tuple)


TS = "timestamp"

EHR_TABLES = {
    "ehr_patients": TableSpec(
        "ehr_patients",
        {
            "id": "string", "birthdate": "date", "deathdate": "date", "race": "string",
            "ethnicity": "string", "gender": "string", "county": "string",
            "healthcare_expenses": "double", "healthcare_coverage": "double",
        },
        ("id", "birthdate", "deathdate", "gender", "ethnicity"),
        key="id",
    ),
    "ehr_conditions": TableSpec(
        "ehr_conditions",
        {
            "start": "date", "stop": "date", "patient": "string", "encounter": "string",
            "code": "bigint", "description": "string",
        },
        ("patient", "description"),
        key="patient",
    ),
    "ehr_procedures": TableSpec(
        "ehr_procedures",
        {
            "date": TS, "patient": "string", "encounter": "string", "code": "bigint",
            "description": "string", "base_cost": "double", "reason_description": "string",
        },
        ("patient",),
        key="patient",
    ),
    "ehr_medications": TableSpec(
        "ehr_medications",
        {
            "start": TS, "stop": TS, "patient": "string", "encounter": "string",
            "code": "bigint", "description": "string", "base_cost": "double",
            "dispenses": "int", "total_cost": "double",
        },
        ("patient",),
        key="patient",
    ),
}

ICU_TABLES = {
    "icu_patients": TableSpec(
        "icu_patients",
        {
            "row_id": "bigint", "subject_id": "bigint", "gender": "string", "dob": TS,
            "dod": TS, "expire_flag": "int",
        },
        ("subject_id", "gender", "dob", "dod"),
        key="subject_id",
    ),
    "icu_admissions": TableSpec(
        "icu_admissions",
        {
            "row_id": "bigint", "subject_id": "bigint", "hadm_id": "bigint", "admittime": TS,
            "dischtime": TS, "deathtime": TS, "admission_type": "string", "insurance": "string",
            "ethnicity": "string", "diagnosis": "string", "hospital_expire_flag": "int",
        },
        ("subject_id", "hadm_id", "admittime", "dischtime", "admission_type", "insurance", "ethnicity"),
        key="subject_id",
    ),
    "icu_diagnoses": TableSpec(
        "icu_diagnoses",
        {
            "row_id": "bigint", "subject_id": "bigint", "hadm_id": "bigint", "seq_num": "int",
            "icd9_code": "string",
        },
        ("subject_id", "icd9_code"),
        key="subject_id",
    ),
    "icu_stays": TableSpec(
        "icu_stays",
        {
            "row_id": "bigint", "subject_id": "bigint", "hadm_id": "bigint",
            "icustay_id": "bigint", "first_careunit": "string", "intime": TS, "outtime": TS,
            "los": "double",
        },
        ("subject_id", "icustay_id", "intime", "outtime"),
        key="subject_id",
    ),
    "icu_procedures": TableSpec(
        "icu_procedures",
        {
            "row_id": "bigint", "subject_id": "bigint", "hadm_id": "bigint", "seq_num": "int",
            "icd9_code": "string",
        },
        ("subject_id",),
        key="subject_id",
    ),
    "icu_prescriptions": TableSpec(
        "icu_prescriptions",
        {
            "row_id": "bigint", "subject_id": "bigint", "hadm_id": "bigint", "startdate": TS,
            "enddate": TS, "drug_type": "string", "drug": "string", "dose_val_rx": "string",
            "dose_unit_rx": "string", "route": "string",
        },
        ("subject_id",),
        key="subject_id",
    ),
}

ALL_TABLES = {**EHR_TABLES, **ICU_TABLES}


def table_path(data_dir: str, name: str) -> str:
    """Where a table lives under a data folder: name.parquet, else name/."""
    p = os.path.join(data_dir, f"{name}.parquet")
    if "://" in data_dir or os.path.exists(p):
        return p
    alt = os.path.join(data_dir, name)
    return alt if os.path.exists(alt) else p


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns by name (case-insensitive) and cast them.

    Optional columns that are absent become typed nulls."""
    by_lower = {c.lower(): c for c in df.columns}
    missing = [c for c in spec.required if c.lower() not in by_lower]
    if missing:
        raise MissingInputError(f"{spec.name}: missing required column(s) {missing}")
    cols = []
    for name, typ in spec.columns.items():
        src = by_lower.get(name.lower())
        if src is None:
            cols.append(F.lit(None).cast(typ).alias(name))
        else:
            cols.append(F.col(f"`{src}`").cast(typ).alias(name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    path = table_path(data_dir, spec.name)
    try:
        raw = spark.read.parquet(path)
    except Exception as exc:  # an absent path surfaces as an analysis error
        raise MissingInputError(f"{spec.name}: table not found at {path}") from exc
    return conform(raw, spec)


def read_tables(spark: SparkSession, data_dir: str, specs: dict[str, TableSpec]) -> dict[str, DataFrame]:
    """Every table of a source, typed; fail if any is unusable. A table that was
    ingested since its files last changed is read from its typed copy."""
    typed = typed_copies(spark, data_dir)
    tables = {}
    for name, spec in specs.items():
        path = typed.get((name, _state(spark, table_path(data_dir, name)))) if typed else None
        tables[name] = spark.read.schema(_ddl(spec)).parquet(path) if path else read_table(spark, data_dir, spec)
    return tables


# --- typed copies ------------------------------------------------------------------

MANIFEST = "version bigint, data_dir string, table_name string, state string, path string"


def _ddl(spec: TableSpec) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in spec.columns.items())


def _manifest(spark: SparkSession) -> str:
    return os.path.join(checkpoint_root(spark), "cohortforge", "typed", "manifest")


def _state(spark: SparkSession, path: str) -> str | None:
    """Size, number of files and time of a table, which change when it is written again."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(place):
        return None
    whole = files.getContentSummary(place)
    return f"{whole.getLength()}-{whole.getFileCount()}-{files.getFileStatus(place).getModificationTime()}"


def typed_copies(spark: SparkSession, data_dir: str) -> dict[tuple[str, str], str]:
    """Paths of the typed copies by table name and state, the latest version of each."""
    try:
        rows = spark.read.schema(MANIFEST).json(_manifest(spark)).where(F.col("data_dir") == data_dir.rstrip("/")).orderBy("version").collect()
    except AnalysisException:  # nothing was ingested yet
        return {}
    return {(r["table_name"], r["state"]): r["path"] for r in rows}


def ingest(spark: SparkSession, data_dir: str, specs: dict[str, TableSpec]) -> dict[str, DataFrame]:
    """Write typed copies of a source's tables and record them in the manifest,
    last, so that later jobs read either all of a complete copy or the raw table."""
    version, states = time.time_ns(), {name: _state(spark, table_path(data_dir, name)) for name in specs}
    raw = {name: read_table(spark, data_dir, spec) for name, spec in specs.items()}
    out = os.path.join(os.path.dirname(_manifest(spark)), uuid.uuid4().hex)
    rows = []
    for name, table in raw.items():
        table.write.parquet(os.path.join(out, name))
        rows.append((version, data_dir.rstrip("/"), name, states[name], os.path.join(out, name)))
    spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("append").json(_manifest(spark))
    return {name: spark.read.schema(_ddl(spec)).parquet(os.path.join(out, name)) for name, spec in specs.items()}


def read_ehr(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, data_dir, EHR_TABLES)


def read_icu(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, data_dir, ICU_TABLES)


def ingest_counts(spark: SparkSession, tables: dict[str, DataFrame], specs: dict[str, TableSpec], key_alias: str) -> DataFrame:
    """One row per table: rows read and distinct non-null keys.

    Each table is scanned once for its key column only; the per-table
    results are one-row aggregates, so the union is tiny."""
    parts = []
    for name, df in tables.items():
        key = specs[name].key
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct(F.col(key)).alias(key_alias),
            ).select(F.lit(name).alias("table_name"), "rows", key_alias)
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
