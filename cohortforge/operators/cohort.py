"""Cohort specifications and the row selections built on them."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import vocab


@dataclass(frozen=True)
class CohortSpec:
    """Optional criteria; an unset field does not filter."""

    diagnoses: tuple[str, ...] = field(default_factory=tuple)
    diagnosis_logic: str = "OR"
    age_min: int | None = None
    age_max: int | None = None
    gender: str | None = None  # 'female' / 'male' or a stored code
    icu_required: bool | None = None
    mortality: bool | None = None
    risk_level: str | None = None
    complexity: str | None = None  # 'high' or 'low'
    emergency: bool | None = None

    def condition(self, columns: list[str]) -> Column:
        """The spec as one boolean Column; nulls fail any criterion set on them."""
        cols = set(columns)
        parts: list[Column] = []
        if self.diagnoses:
            matches = [label_match(lab.upper(), cols) for lab in self.diagnoses]
            combined = matches[0]
            for m in matches[1:]:
                combined = (combined & m) if self.diagnosis_logic.upper() == "AND" else (combined | m)
            parts.append(combined)
        if self.age_min is not None:
            parts.append(F.col("age") >= self.age_min)
        if self.age_max is not None:
            parts.append(F.col("age") <= self.age_max)
        if self.gender is not None:
            g = {"female": "f", "male": "m"}.get(self.gender.lower(), self.gender.lower())
            parts.append(F.lower(F.col("gender")) == g)
        if self.icu_required is not None:
            parts.append(F.col("has_icu_stay") == (1 if self.icu_required else 0))
        if self.mortality is not None:
            parts.append(F.col("mortality") == (1 if self.mortality else 0))
        if self.risk_level is not None:
            parts.append(F.col("risk_level") == self.risk_level)
        if self.complexity is not None:
            parts.append(F.col("high_complexity") == (1 if self.complexity == "high" else 0))
        if self.emergency is not None:
            parts.append(F.col("emergency_admission") == (1 if self.emergency else 0))
        out = F.lit(True)
        for p in parts:
            out = out & F.coalesce(p, F.lit(False))
        return out


def label_match(label: str, cols: set[str]) -> Column:
    """A label matches through the set, the primary diagnosis or a flag column."""
    m = F.coalesce(F.array_contains(F.col("diagnoses"), label), F.lit(False)) if "diagnoses" in cols else F.lit(False)
    if "primary_diagnosis" in cols:
        m = m | F.coalesce(F.col("primary_diagnosis") == label, F.lit(False))
    for name in (vocab.flag_name(label), f"{vocab.flag_name(label)}_diagnosis", f"{vocab.flag_name(label)}_condition"):
        if name in cols:
            m = m | F.coalesce(F.col(name) == 1, F.lit(False))
    return m


def filter_cohort(df: DataFrame, spec: CohortSpec) -> DataFrame:
    return df.where(spec.condition(df.columns))


def cohort_preview(df: DataFrame, spec: CohortSpec, n: int = 50) -> DataFrame:
    """The n matching rows with the smallest ids (a top-n, merged per task)."""
    return filter_cohort(df, spec).orderBy("patient_id").limit(n)


def similar_patients(profiles: DataFrame, candidates: DataFrame, k: int = 10, age_band: int = 10) -> DataFrame:
    """For each profile, the k candidates with the smallest ids that share a
    label, have the same gender and an age within the band.

    Candidates are first cut to the k smallest ids per (gender, label, age)
    cell, then per (gender, label) and band of ages: every member of such a
    band matches the profile, so any of a profile's top k is among the top k of
    a band it matches. Profiles with the same gender, age and labels have the
    same answer, which is found once and joined back. So what a task holds
    depends on the kinds of profiles, not on the number of matching pairs."""
    def first_ids(ids: Column) -> Column:
        return F.slice(F.array_sort(ids), 1, k)

    known = F.col("gender").isNotNull() & F.col("age").isNotNull()
    cells = candidates.where(known).select("gender", F.explode(F.array_distinct("diagnoses")).alias("label"), "age", "patient_id")
    w = Window.partitionBy("gender", "label", "age").orderBy("patient_id")
    cells = cells.withColumn("_r", F.dense_rank().over(w)).where(F.col("_r") <= k)
    ages = F.sequence(F.col("age") - age_band, F.col("age") + age_band)
    bands = cells.select("gender", "label", F.explode(ages).alias("age"), "patient_id")
    bands = bands.groupBy("gender", "label", "age").agg(first_ids(F.collect_set("patient_id")).alias("ids"))
    # An id that comes with several rows is matched by any of them.
    traits = F.struct("gender", "age", F.array_sort(F.array_distinct("diagnoses")).alias("labels"))
    asked = profiles.where(known).groupBy(F.col("patient_id").alias("profile_id")).agg(F.array_sort(F.collect_set(traits)).alias("kind"))
    kinds = asked.select("kind").distinct().select("kind", F.explode("kind").alias("one"))
    kinds = kinds.select("kind", "one.gender", "one.age", F.explode("one.labels").alias("label"))
    best = kinds.join(bands, ["gender", "label", "age"]).groupBy("kind").agg(first_ids(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("ids"))
    return asked.join(best, "kind").select("profile_id", F.posexplode("ids").alias("_p", "patient_id")).select(
        "profile_id", (F.col("_p") + 1).cast("int").alias("rank"), "patient_id")


def dedupe_rows(df: DataFrame, key: str = "patient_id") -> DataFrame:
    """Identical rows once, then one whole row per key (null keys as one).

    The kept row is the greatest by value, chosen by an aggregate, so a key
    on very many rows is reduced map-side."""
    others = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.max(F.struct(*others)).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in others])
