"""Health-record export operators: demographics, condition tags, label sets,
utilization counts and the deterministic patient core.

As for the ICU tables, the per-patient work is one tagged union and one
groupBy with mergeable aggregates, so the hot patient who holds a tenth of
the medication rows is combined map-side and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import exprs as X
from .patient import derive_metrics

EHR_AS_OF = "2025-01-01"

_DEMO = "struct<birthdate:date,deathdate:date,gender:string,ethnicity:string>"


def demographics(patients: DataFrame, as_of: str = EHR_AS_OF) -> DataFrame:
    """Adults by age at as_of (the dead keep ageing); one row per input row."""
    age = X.age_years(F.col("birthdate"), F.to_date(F.lit(as_of)))
    return (
        patients.select(
            F.col("id").alias("patient_id"),
            age.alias("age"),
            F.lower(X.strip_ws("gender")).alias("gender"),
            "ethnicity",
            F.col("deathdate").isNotNull().cast("int").alias("mortality"),
        )
        .where(F.col("age").between(18, 100))
        .withColumn("age_group", X.age_group("age"))
        .withColumn("source", F.lit("synthea"))
    )


def condition_categories(conditions: DataFrame) -> DataFrame:
    norm = X.normalize_text("description")
    return conditions.select(
        "patient", "code", "description", norm.alias("norm_text")
    ).withColumn("labels", X.condition_labels("norm_text"))


def keyword_tags(df: DataFrame, text_col: str, keep=("row_id",)) -> DataFrame:
    """Keywords found and categories hit in a free-text column.

    Uses the plain vocabulary; no hit on non-empty text gives [OTHER],
    empty text gives [] for both."""
    from ..functions import vocab

    norm = X.normalize_text(text_col)
    kw = vocab.CATEGORY_KEYWORDS
    hits = X.keyword_hits(F.col("_norm"), kw)
    cats = X.hit_labels(hits, list(kw))
    return (
        df.select(*keep, norm.alias("_norm"))
        .select(
            *keep,
            X.found_keywords(F.col("_norm"), kw).alias("keywords"),
            F.when(F.col("_norm") == "", F.array().cast("array<string>"))
            .when(F.size(cats) == 0, F.array(F.lit("OTHER")))
            .otherwise(cats)
            .alias("categories"),
        )
    )


def _fact(df: DataFrame, key: str, **given) -> DataFrame:
    schema = [("patient", "string"), ("demo", _DEMO), ("mask", "int"),
              ("n_proc", "bigint"), ("n_med", "bigint"), ("n_cond", "bigint")]
    cols = []
    for name, typ in schema:
        if name == "patient":
            cols.append(F.col(key).cast(typ).alias(name))
        elif name in given:
            cols.append(given[name].cast(typ).alias(name))
        else:
            cols.append(F.lit(None).cast(typ).alias(name))
    return df.select(*cols)


def patient_facts(patients=None, conditions=None, procedures=None, medications=None) -> DataFrame:
    """One row per patient key with demographics, label mask and row counts."""
    one = F.lit(1)
    parts = []
    if patients is not None:
        parts.append(_fact(patients, "id", demo=F.struct("birthdate", "deathdate", "gender", "ethnicity")))
    if conditions is not None:
        parts.append(_fact(conditions, "patient", mask=X.condition_mask(X.normalize_text("description")), n_cond=one))
    if procedures is not None:
        parts.append(_fact(procedures, "patient", n_proc=one))
    if medications is not None:
        parts.append(_fact(medications, "patient", n_med=one))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return (
        u.where(F.col("patient").isNotNull())
        .groupBy("patient")
        .agg(
            F.max("demo").alias("demo"),
            F.bit_or("mask").alias("mask"),
            F.coalesce(F.sum("n_proc"), F.lit(0)).cast("bigint").alias("n_proc"),
            F.coalesce(F.sum("n_med"), F.lit(0)).cast("bigint").alias("n_med"),
            F.coalesce(F.sum("n_cond"), F.lit(0)).cast("bigint").alias("n_cond"),
        )
    )


def diagnosis_sets(conditions: DataFrame) -> DataFrame:
    f = patient_facts(conditions=conditions)
    return f.select(
        "patient", X.mask_labels(X.drop_other_if_more(F.col("mask"))).alias("diagnoses")
    ).withColumn("num_diagnoses", F.size("diagnoses").cast("int"))


def patient_core(tables: dict[str, DataFrame], as_of: str = EHR_AS_OF) -> DataFrame:
    """Adults with at least one condition row: demographics, label set and
    lifetime procedure and medication counts, in one shuffle."""
    f = patient_facts(
        patients=tables["ehr_patients"],
        conditions=tables["ehr_conditions"],
        procedures=tables["ehr_procedures"],
        medications=tables["ehr_medications"],
    )
    age = X.age_years(F.col("demo.birthdate"), F.to_date(F.lit(as_of)))
    out = f.where(F.col("demo").isNotNull() & F.col("mask").isNotNull()).select(
        F.col("patient").alias("patient_id"),
        age.alias("age"),
        F.lower(X.strip_ws(F.col("demo.gender"))).alias("gender"),
        F.col("demo.ethnicity").alias("ethnicity"),
        F.col("demo.deathdate").isNotNull().cast("int").alias("mortality"),
        X.mask_labels(X.drop_other_if_more(F.col("mask"))).alias("diagnoses"),
        F.col("n_proc").alias("num_procedures"),
        F.col("n_med").alias("num_medications"),
    )
    return (
        out.where(F.col("age").between(18, 100))
        .withColumn("age_group", X.age_group("age"))
        .withColumn("num_diagnoses", F.size("diagnoses").cast("int"))
        .withColumn("source", F.lit("synthea"))
        .select("patient_id", "age", "gender", "ethnicity", "mortality", "age_group",
                "diagnoses", "num_diagnoses", "num_procedures", "num_medications", "source")
    )


def utilization_counts(patients, procedures, medications, conditions) -> DataFrame:
    """Row counts of procedures and medications and distinct encounters.

    Two aggregation levels: (patient, encounter) first, which spreads a hot
    patient over its encounters, then per patient over the deduplicated
    pairs. Both levels combine map-side."""
    tag = lambda df, k: df.select(F.col("patient"), F.col("encounter"), F.lit(k).alias("k"))
    ev = tag(procedures, 1).unionByName(tag(medications, 2)).unionByName(tag(conditions, 0))
    pairs = ev.where(F.col("patient").isNotNull()).groupBy("patient", "encounter").agg(
        F.count_if(F.col("k") == 1).alias("p"), F.count_if(F.col("k") == 2).alias("m")
    )
    per = pairs.groupBy("patient").agg(
        F.sum("p").alias("num_procedures"),
        F.sum("m").alias("num_medications"),
        F.count("encounter").alias("num_encounters"),
    )
    ids = patients.select(F.col("id").alias("patient_id")).where(F.col("patient_id").isNotNull()).distinct()
    return ids.join(per, ids.patient_id == per.patient, "left").select(
        "patient_id",
        F.coalesce("num_procedures", F.lit(0)).cast("bigint").alias("num_procedures"),
        F.coalesce("num_medications", F.lit(0)).cast("bigint").alias("num_medications"),
        F.coalesce("num_encounters", F.lit(0)).cast("bigint").alias("num_encounters"),
    )


def with_derived(df: DataFrame) -> DataFrame:
    return derive_metrics(df)
