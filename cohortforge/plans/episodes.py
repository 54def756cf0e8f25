"""Admission-level and treatment-level tables built from event rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..session import work_dir
from ..sources import tables as T

DAY_MICROS = 86_400_000_000


def readmitted(admissions: DataFrame, days: int = 30) -> DataFrame:
    """admissions with readmitted: 1 if the subject comes back, by a later
    admission, within `days` of the discharge; null without a discharge time.
    One pass over each subject's admissions and discharges in order of time."""
    admitted, left = F.unix_micros("admittime"), F.unix_micros("dischtime")
    stays = admissions.withColumns({"_at": F.greatest(left, admitted + 1), "_back": F.lit(None).cast("bigint")})
    returns = admissions.select("subject_id", admitted.alias("_at"), admitted.alias("_back"))
    following = Window.partitionBy("subject_id").orderBy("_at", F.col("_back").isNotNull()).rowsBetween(1, Window.unboundedFollowing)
    timeline = stays.withColumn("_stay", F.lit(True)).unionByName(returns, allowMissingColumns=True)
    found = timeline.withColumn("_next", F.min("_back").over(following)).where("_stay")
    back = F.coalesce(F.col("_next") - left <= days * DAY_MICROS, F.lit(False)).cast("int")
    return found.withColumn("readmitted", F.when(left.isNotNull(), back)).drop("_at", "_back", "_stay", "_next")


def admission_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row per admission, with its own diagnoses,
    procedures, drugs, ICU time and whether the subject was readmitted."""
    t = T.read_tables(spark, data_dir, T.ICU_TABLES)
    labels = t["icu_diagnoses"].groupBy("hadm_id").agg(F.bit_or(X.category_bit(X.icd9_category("icd9_code"))).alias("mask"))
    procedures = t["icu_procedures"].groupBy("hadm_id").agg(F.count("*").alias("procedures"))
    drug = F.lower(F.trim("drug"))
    drugs = t["icu_prescriptions"].select("hadm_id", drug.alias("drug")).where("drug <> ''").distinct().groupBy("hadm_id").agg(F.count("*").alias("drugs"))
    micros = F.coalesce(F.greatest(F.unix_micros("outtime") - F.unix_micros("intime"), F.lit(0)), F.lit(0))
    stays = t["icu_stays"].groupBy("hadm_id").agg(F.sum(micros).alias("micros"))
    rows = readmitted(t["icu_admissions"])
    for events in (labels, procedures, drugs, stays):
        rows = rows.join(events, "hadm_id", "left")
    episodes = rows.select(
        "row_id", "subject_id", "hadm_id", "admittime", "dischtime", F.col("hospital_expire_flag").cast("int").alias("died"),
        X.round1(X.los_days("admittime", "dischtime")).alias("hospital_los_days"),
        X.mask_labels(X.drop_other_if_more(F.coalesce("mask", F.lit(0)))).alias("diagnoses"),
        F.coalesce("procedures", F.lit(0)).cast("bigint").alias("num_procedures"),
        F.coalesce("drugs", F.lit(0)).cast("bigint").alias("num_drugs"),
        X.round1(F.coalesce("micros", F.lit(0)) / float(DAY_MICROS)).alias("icu_los_days"),
        F.col("readmitted").alias("readmitted_30d"),
    )
    path = f"{work_dir(spark, 'admission_episodes')}/episodes"
    episodes.write.parquet(path)
    return spark.read.parquet(path)


def merge_eras(medications: DataFrame, gap_days: int = 30, open_end: str = "2025-01-01") -> DataFrame:
    """Medication rows merged into periods per patient and code that lie more
    than gap_days apart. Identical rows count once; a running stop date makes
    sure that a short row inside a longer one ends nothing. Rows of the same days
    are added up first, so what is sorted per patient and code is bounded by the
    calendar."""
    first = F.to_date("start")
    last = F.greatest(F.coalesce(F.to_date("stop"), F.lit(open_end).cast("date")), first)
    days = medications.distinct().groupBy("patient", "code", first.alias("first"), last.alias("last"))
    rows = days.agg(F.count("*").alias("fills"), F.sum("total_cost").alias("total_cost"))
    order = Window.partitionBy("patient", "code").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = rows.withColumn("starts", F.coalesce(F.datediff("first", reached) > gap_days, F.lit(True)).cast("int"))
    eras = starts.withColumn("era", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return eras.groupBy("patient", "code", "era").agg(
        F.min("first").alias("era_start"), F.max("last").alias("era_end"), F.sum("fills").alias("fills"), F.sum("total_cost").alias("total_cost"),
    ).drop("era")


def medication_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous treatment periods of every patient and drug."""
    return merge_eras(spark.read.parquet(T.table_path(data_dir, "ehr_medications")))


MEDICATION_ERAS_SQL = """
WITH r AS (
    SELECT DISTINCT * FROM ehr_medications
), d AS (
    SELECT patient, code, total_cost, CAST(start AS DATE) AS f,
           greatest(coalesce(CAST(stop AS DATE), DATE '2025-01-01'), CAST(start AS DATE)) AS l FROM r
), m AS (
    SELECT *, max(l) OVER (PARTITION BY patient, code ORDER BY f, l ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM d
), e AS (
    SELECT *, sum(CASE WHEN before IS NULL OR f - before > 30 THEN 1 ELSE 0 END)
              OVER (PARTITION BY patient, code ORDER BY f, l ROWS UNBOUNDED PRECEDING) AS era FROM m
)
SELECT patient, code, min(f) AS era_start, max(l) AS era_end, count(*) AS fills, sum(total_cost) AS total_cost
FROM e GROUP BY patient, code, era
"""

ADMISSION_EPISODES_SQL = """
SELECT a.row_id, a.hadm_id,
       (SELECT count(*) FROM icu_procedures p WHERE p.hadm_id = a.hadm_id) AS num_procedures,
       (SELECT count(DISTINCT lower(trim(drug))) FROM icu_prescriptions p WHERE p.hadm_id = a.hadm_id AND trim(drug) <> '') AS num_drugs,
       CASE WHEN a.dischtime IS NULL THEN NULL WHEN EXISTS (
           SELECT 1 FROM icu_admissions b WHERE b.subject_id = a.subject_id AND b.admittime > a.admittime
           AND b.admittime >= a.dischtime AND b.admittime <= a.dischtime + INTERVAL 30 DAY) THEN 1 ELSE 0 END AS readmitted_30d
FROM icu_admissions a
"""
