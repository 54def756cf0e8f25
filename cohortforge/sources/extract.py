"""The flat patient export and the raw generated-row extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..operators.patient import PATIENT_SCHEMA
from .tables import TableSpec, read_table

# The export stores the label set as JSON text.
COHORT_EXTRACT = TableSpec(
    "cohort_extract",
    {c: ("string" if c == "diagnoses" else t) for c, t in PATIENT_SCHEMA},
    ("patient_id", "age", "gender", "diagnoses"),
    key="patient_id",
)

_SYNTH_FEATURES = [
    ("age", "double"), ("gender", "string"), ("ethnicity", "string"), ("insurance", "string"),
    ("admission_type", "string"), ("num_diagnoses", "double"), ("num_procedures", "double"),
    ("num_medications", "double"), ("hospital_los_days", "double"), ("icu_los_days", "double"),
    ("has_icu_stay", "double"), ("mortality", "double"), ("emergency_admission", "double"),
    ("age_group", "string"), ("comorbidity_score", "double"), ("high_complexity", "double"),
    ("risk_level", "string"), ("utilization_category", "string"), ("primary_diagnosis", "string"),
    ("has_diabetes", "double"), ("has_cardiovascular", "double"), ("has_hypertension", "double"),
    ("has_renal", "double"), ("has_respiratory", "double"), ("has_sepsis", "double"),
    ("has_neurological", "double"), ("has_trauma", "double"), ("has_cancer", "double"),
    ("has_other", "double"),
]

SYNTHETIC_EXTRACT = TableSpec(
    "synthetic_extract",
    {"batch_id": "string", "generated_at": "timestamp", "requested": "int", **dict(_SYNTH_FEATURES)},
    ("batch_id", "age", "gender"),
    key="batch_id",
)


def read_cohort_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COHORT_EXTRACT)


def read_synthetic_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SYNTHETIC_EXTRACT)


def with_parsed_labels(df: DataFrame) -> DataFrame:
    """diagnoses JSON text to a sorted, distinct, upper-case array ([] if unusable)."""
    return df.withColumn("diagnoses", X.parse_labels("diagnoses"))


def split_clean(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the export into (clean rows, quarantined rows with a reason).

    Identical rows are kept once. A row is quarantined if its id or age is
    missing, its age is outside 18-100 or its parsed set is empty; among the
    remaining rows, every row of an id that occurs more than once is
    quarantined too. Id counts come from an aggregate (combined map-side),
    so an id repeated on a huge number of rows never lands in one task.
    """
    distinct = raw.dropDuplicates()
    parsed = with_parsed_labels(distinct)
    reason = (
        F.when(F.col("patient_id").isNull(), "null_patient_id")
        .when(F.col("age").isNull(), "null_age")
        .when(~F.col("age").between(18, 100), "age_out_of_range")
        .when(F.size("diagnoses") == 0, "empty_diagnoses")
    )
    tagged = parsed.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    counts = valid.groupBy("patient_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = valid.join(counts, "patient_id")
    cols = raw.columns
    clean = joined.where(F.col("_n") == 1).select(*cols)
    dup = joined.where(F.col("_n") > 1).select(*cols, F.lit("duplicate_patient_id").alias("reason"))
    quarantine = tagged.where(F.col("reason").isNotNull()).select(*cols, "reason").unionByName(dup)
    return clean, quarantine


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """cohort_extract cleaned, as a lazy plan."""
    clean, _ = split_clean(read_cohort_extract(spark, data_dir))
    return clean


# --- CSV and JSON exchange --------------------------------------------------

# How a null cell is spelled in exported CSV.
NULL_MARK = "\\N"
# Text made of backslashes and a final N.
MARK_LIKE = r"^\\+N$"


def write_patients_csv(df: DataFrame, path: str) -> None:
    """Write a patient table as CSV with a header; the label set becomes
    JSON text in one quoted cell. Values with commas, quotes or line breaks
    are quoted; an empty string is written as "" and a null as the usual
    text-export marker \\N, so the two stay distinct. A text value that looks
    like the marker gets one more backslash. Outer spaces are kept."""
    out = df.withColumn("diagnoses", X.labels_json("diagnoses"))
    text = [c for c, t in out.dtypes if t == "string"]
    out = out.withColumns({c: F.when(F.col(c).rlike(MARK_LIKE), F.concat(F.lit("\\"), c)).otherwise(F.col(c)) for c in text})
    (out.write.option("header", "true").option("escape", '"').option("quote", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("nullValue", NULL_MARK).option("emptyValue", '""').csv(path))


def read_patients_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a patient CSV folder with the declared schema and parse the
    label set again."""
    text_schema = ", ".join(f"{c} {'string' if c == 'diagnoses' else t}" for c, t in PATIENT_SCHEMA)
    raw = (spark.read.schema(text_schema).option("header", "true").option("escape", '"').option("quote", '"')
           .option("multiLine", "true").option("nullValue", NULL_MARK).option("emptyValue", "").csv(path))
    text = [c for c, t in raw.dtypes if t == "string"]
    raw = raw.withColumns({c: F.when(F.col(c).rlike(MARK_LIKE), F.substring(c, 2, 2**31 - 1)).otherwise(F.col(c)) for c in text})
    return raw.withColumn("diagnoses", F.from_json("diagnoses", "array<string>"))


def write_patients_json(df: DataFrame, path: str, digits: int = 2) -> None:
    """One JSON object per row with every column present (nulls as null),
    label sets as arrays and doubles rounded half to even."""
    from pyspark.sql.types import DoubleType

    rounded = df.withColumns({f.name: F.bround(F.col(f.name), digits) for f in df.schema.fields
                              if isinstance(f.dataType, DoubleType)})
    rounded.write.option("ignoreNullFields", "false").json(path)
