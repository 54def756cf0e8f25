"""Validation aggregates over patient tables: each is one scan whose
one-row result is stacked into long rows where the output is per column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import vocab
from .reports import combination_shares


def attach_one_row(df: DataFrame, one: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame to every row (keyed join)."""
    return df.withColumn("_k1", F.lit(0)).join(one.withColumn("_k1", F.lit(0)), "_k1").drop("_k1")


def mapping_quality(sets: DataFrame) -> DataFrame:
    dx = F.col("diagnoses")
    n = F.count(F.lit(1))
    one = sets.agg(
        n.alias("patients"),
        F.count_if((F.size(dx) == 1) & (F.get(dx, 0) == "OTHER")).alias("only_other"),
        F.count_if(F.size(dx) == 0).alias("no_label"),
        F.count_if(F.size(dx) >= 2).alias("several"),
    )
    pct = lambda c: F.try_divide(F.col(c) * 100.0, F.col("patients"))
    return one.select(
        "patients", "only_other", "no_label", "several",
        pct("only_other").alias("only_other_pct"),
        pct("no_label").alias("no_label_pct"),
        pct("several").alias("several_pct"),
        F.when(F.coalesce(pct("only_other"), F.lit(0.0)) < 20, "good").otherwise("needs_improvement").alias("grade"),
    )


MISSING_REQUIRED = ["patient_id", "age", "gender", "diagnoses", "num_diagnoses",
                    "hospital_los_days", "icu_los_days", "has_icu_stay", "mortality"]


def missing_values(df: DataFrame, required=MISSING_REQUIRED) -> DataFrame:
    """Null count and percentage per column, required flags, absent
    required columns, and the share of null cells."""
    cols = df.columns
    one = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    total_nulls = sum((F.col(f"n{i}") for i in range(len(cols))), F.lit(0))
    rows = F.col("__rows")
    items = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("nulls"),
                 F.round(F.try_divide(F.col(f"n{i}") * 100.0, rows), 2).alias("null_pct"),
                 F.lit(c in required).alias("required"), F.lit(i).alias("pos"))
        for i, c in enumerate(cols)
    ]
    for j, c in enumerate([r for r in required if r not in cols]):
        items.append(F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("bigint").alias("nulls"),
                              F.lit(None).cast("double").alias("null_pct"),
                              F.lit(True).alias("required"), F.lit(len(cols) + j).alias("pos")))
    items.append(F.struct(F.lit("*").alias("column_name"), total_nulls.cast("bigint").alias("nulls"),
                          F.round(F.try_divide(total_nulls * 100.0, rows * len(cols)), 2).alias("null_pct"),
                          F.lit(False).alias("required"), F.lit(10_000).alias("pos")))
    return one.select(F.inline(F.array(*items))).orderBy("pos").drop("pos")


def clinical_patterns(df: DataFrame) -> DataFrame:
    icu = F.col("has_icu_stay") == 1
    both = F.col("hospital_los_days").isNotNull() & F.col("icu_los_days").isNotNull()
    return df.agg(
        F.min("age").cast("int").alias("age_min"),
        F.max("age").cast("int").alias("age_max"),
        F.avg("age").alias("age_mean"),
        F.coalesce(F.bool_and(F.col("age") >= 18), F.lit(True)).alias("all_adults"),
        F.coalesce(
            F.bool_and(F.when(icu, F.coalesce(F.col("icu_los_days") > 0, F.lit(False)))), F.lit(True)
        ).alias("icu_los_positive"),
        F.coalesce(
            F.bool_and(F.when(both, F.col("hospital_los_days") >= F.col("icu_los_days"))), F.lit(True)
        ).alias("hospital_ge_icu"),
        F.avg(F.when(F.col("mortality") == 1, F.col("age"))).alias("age_mean_dead"),
        F.avg(F.when(F.col("mortality") == 0, F.col("age"))).alias("age_mean_alive"),
        F.count_if(F.col("high_complexity") == 1).alias("complex_patients"),
        F.coalesce(F.sum(F.size("diagnoses")), F.lit(0)).cast("bigint").alias("label_entries"),
    )


def targets_frame(spark, targets=None) -> DataFrame:
    rows = [(sorted(c), float(s)) for c, s in (targets or vocab.TARGET_MIX)]
    return spark.createDataFrame(rows, "combo array<string>, target double")


def target_alignment(df: DataFrame, targets=None) -> DataFrame:
    """Actual exact-set share and gap per target combination, with grades."""
    t = targets_frame(df.sparkSession, targets)
    shares = combination_shares(df).select("combo", F.col("share").alias("actual"))
    # Only the target combinations matter: the semi-join against the small
    # target table keeps the join input to at most one row per target.
    shares = shares.join(F.broadcast(t.select("combo")), "combo", "left_semi")
    j = t.join(shares, "combo", "left").withColumn("actual", F.coalesce("actual", F.lit(0.0)))
    j = j.withColumn("gap", F.abs(F.col("actual") - F.col("target")))
    mean_gap = F.avg("gap").over(Window.partitionBy())
    j = j.withColumn("mean_gap", mean_gap)
    mg = F.col("mean_gap")
    return j.select(
        "combo", "target", "actual", "gap", (F.col("gap") > 0.05).alias("major"), "mean_gap",
        F.when(mg > 0.05, "needs_improvement").when(mg > 0.03, "fair").otherwise("good").alias("combiner_grade"),
        F.when(mg < 0.02, "excellent").when(mg < 0.05, "good").otherwise("needs_improvement").alias("validator_grade"),
    )


def icu_patterns(df: DataFrame) -> DataFrame:
    icu = F.col("has_icu_stay") == 1
    non = ~F.coalesce(icu, F.lit(False))
    z = lambda c: F.coalesce(c, F.lit(0.0))
    return df.agg(
        F.count_if(icu).alias("icu_patients"),
        F.try_divide(F.count_if(icu), F.count(F.lit(1))).alias("icu_rate"),
        z(F.avg(F.when(icu, F.col("icu_los_days")))).alias("icu_los_mean"),
        F.count_if(icu & (F.col("high_complexity") == 1)).alias("icu_complex"),
        z(F.avg(F.when(icu, F.col("mortality")))).alias("icu_mortality"),
        z(F.avg(F.when(non, F.col("mortality")))).alias("non_icu_mortality"),
        z(F.avg(F.when(icu, F.col("comorbidity_score")))).alias("icu_score_mean"),
        z(F.avg(F.when(non, F.col("comorbidity_score")))).alias("non_icu_score_mean"),
    )


def completeness_uniqueness(df: DataFrame) -> DataFrame:
    cols = df.columns
    one = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(cols)],
        F.count_distinct("patient_id").alias("__ids"),
        F.count_distinct("age").alias("__ages"),
        F.count_distinct("gender").alias("__genders"),
    )
    rows = F.col("__rows")
    nul = lambda t: F.lit(None).cast(t)
    items = [
        F.struct(F.lit(c).alias("column_name"),
                 F.try_divide(F.col(f"n{i}") * 100.0, rows).alias("non_null_pct"),
                 nul("bigint").alias("distinct_ids"), nul("bigint").alias("distinct_ages"),
                 nul("bigint").alias("distinct_genders"), nul("double").alias("duplicate_id_pct"))
        for i, c in enumerate(cols)
    ]
    items.append(F.struct(F.lit("*").alias("column_name"), nul("double").alias("non_null_pct"),
                          F.col("__ids").alias("distinct_ids"), F.col("__ages").alias("distinct_ages"),
                          F.col("__genders").alias("distinct_genders"),
                          F.try_divide((rows - F.col("__ids")) * 100.0, rows).alias("duplicate_id_pct")))
    return one.select(F.inline(F.array(*items)))


def quality_score(df: DataFrame) -> DataFrame:
    """Mean of the non-null cell share, the non-duplicate row share and the
    typed-column share. One grouping of identical rows gives all three counts."""
    from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType, TimestampType

    cols = df.columns
    typed = sum(
        isinstance(f.dataType, (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType))
        for f in df.schema.fields
    )
    nonnull_in_row = sum((F.col(f"`{c}`").isNotNull().cast("int") for c in cols), F.lit(0))
    g = df.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias("__cnt"))
    one = g.agg(
        F.sum("__cnt").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.col("__cnt") * nonnull_in_row).alias("nonnull"),
    )
    comp = F.try_divide(F.col("nonnull").cast("double"), F.col("rows") * len(cols))
    uniq = 1.0 - F.try_divide((F.col("rows") - F.col("distinct_rows")).cast("double"), F.col("rows"))
    ts = F.lit(typed / len(cols) if cols else None).cast("double")
    return one.select(comp.alias("completeness"), uniq.alias("uniqueness"), ts.alias("typed_share")).withColumn(
        "score", (F.col("completeness") + F.col("uniqueness") + F.col("typed_share")) / 3.0
    )


def constraint_checks(df: DataFrame) -> DataFrame:
    cols = set(df.columns)
    absent = sum(c not in cols for c in ["patient_id", "age", "gender", "diagnoses"])
    n = F.count(F.lit(1))
    aggs = [n.alias("rows")]
    aggs.append(F.count_distinct("patient_id").alias("ids") if "patient_id" in cols else F.lit(0).alias("ids"))
    aggs.append(F.count_if(F.col("age").isNull() | ~F.col("age").between(18, 100)).alias("age_bad")
                if "age" in cols else F.lit(0).alias("age_bad"))
    aggs.append(F.count_if(F.col("diagnoses").isNull()).alias("dx_bad")
                if "diagnoses" in cols else F.lit(0).alias("dx_bad"))
    aggs.append(F.count_if(F.col("icu_los_days").isNull() | ~F.col("icu_los_days").between(0, 50)).alias("icu_bad")
                if "icu_los_days" in cols else F.lit(0).alias("icu_bad"))
    one = df.agg(*aggs)
    items = [
        ("not_empty", F.when(F.col("rows") == 0, 1).otherwise(0)),
        ("required_columns", F.lit(absent)),
        ("unique_ids", F.col("rows") - F.col("ids")),
        ("age_range", F.col("age_bad")),
        ("diagnoses_not_null", F.col("dx_bad")),
        ("icu_los_range", F.col("icu_bad")),
    ]
    arr = F.array(*[F.struct(F.lit(k).alias("check"), v.cast("bigint").alias("violations")) for k, v in items])
    return one.select(F.inline(arr)).withColumn("passed", F.col("violations") == 0)


def validation_verdict(df: DataFrame, targets=None) -> DataFrame:
    """One-row verdict: missing data, target alignment, ICU stay check."""
    from .patient import PATIENT_COLUMNS

    cols = [c for c in PATIENT_COLUMNS if c in df.columns]
    nulls = sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))
    icu = F.col("has_icu_stay") == 1
    one = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(nulls), F.lit(0)).alias("_nulls"),
        F.coalesce(F.bool_and(F.when(icu, F.coalesce(F.col("icu_los_days") > 0, F.lit(False)))), F.lit(True)).alias(
            "icu_check_passed"),
        F.count_if(F.col("hospital_los_days") < F.col("icu_los_days")).alias("hospital_ge_icu_violations"),
    )
    gap = target_alignment(df, targets).agg(F.first("mean_gap").alias("mean_gap"))
    j = attach_one_row(one, gap)
    missing = F.round(F.try_divide(F.col("_nulls") * 100.0, F.col("rows") * len(cols)), 2)
    j = j.withColumn("missing_pct", F.coalesce(missing, F.lit(0.0)))
    mg = F.col("mean_gap")
    j = j.withColumn(
        "alignment", F.when(mg < 0.02, "excellent").when(mg < 0.05, "good").otherwise("needs_improvement")
    )
    issues = (
        (F.col("missing_pct") > 5).cast("int")
        + (F.col("alignment") == "needs_improvement").cast("int")
        + (~F.col("icu_check_passed")).cast("int")
    )
    j = j.withColumn("issues", issues.cast("int"))
    return j.select(
        "rows", "missing_pct", "mean_gap", "alignment", "icu_check_passed", "hospital_ge_icu_violations",
        "issues",
        F.when(F.col("issues") == 0, "excellent").when(F.col("issues") == 1, "good").otherwise("needs_review").alias("status"),
        (F.col("issues") <= 1).alias("ready"),
    )
