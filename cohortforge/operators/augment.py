"""Seeded imputation and label augmentation for record-export patients.

Every draw is keyed on (seed, purpose, patient id), so each row's outcome is
independent of partitioning and retries; all three operators are narrow
projections with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import draws
from ..functions import exprs as X
from ..functions import vocab

# ICU admission base probability per category; other labels use the default.
ICU_BASE = {
    "SEPSIS": 0.8, "NEUROLOGICAL": 0.7, "CARDIOVASCULAR": 0.6, "RESPIRATORY": 0.5,
    "TRAUMA": 0.4, "RENAL": 0.4, "CANCER": 0.3, "HYPERTENSION": 0.1,
}
ICU_BASE_DEFAULT = 0.2
ICU_P_CAP = 0.9

# ICU stay Gamma(shape, scale) by the first category present, in this order.
ICU_LOS_GAMMA = [
    ("SEPSIS", 2.0, 3.0), ("NEUROLOGICAL", 3.0, 4.0), ("RESPIRATORY", 2.5, 3.5),
    ("CARDIOVASCULAR", 1.5, 2.0),
]
ICU_LOS_GAMMA_DEFAULT = (1.8, 2.5)

# Hospital stay: ICU stay plus Gamma(2, 3), or Gamma(1.5, 2.5) without one.
HOSP_AFTER_ICU = (2.0, 3.0)
HOSP_NO_ICU = (1.5, 2.5)

# Admission type mixes with and without an ICU stay.
ADMISSION_WITH_ICU = [("Emergency", 0.7), ("Urgent", 0.2), ("Elective", 0.1)]
ADMISSION_NO_ICU = [("Emergency", 0.4), ("Urgent", 0.3), ("Elective", 0.3)]

# Insurer mixes at 65 and over, 18 to 64, and under 18.
INSURANCE_65 = [("Medicare", 0.8), ("Medicaid", 0.1), ("Private", 0.08), ("Self Pay", 0.02)]
INSURANCE_18 = [("Medicare", 0.1), ("Medicaid", 0.3), ("Private", 0.55), ("Self Pay", 0.05)]
INSURANCE_CHILD = [("Medicare", 0.05), ("Medicaid", 0.4), ("Private", 0.5), ("Self Pay", 0.05)]


def icu_probability(dx: Column, age: Column) -> Column:
    """min(cap, highest base over labels x age factor x (1 + 0.1 (n - 1))).

    An empty set counts as [OTHER]."""
    n = F.greatest(F.size(dx), F.lit(1))
    base = F.lit(ICU_BASE_DEFAULT)
    known = F.array(*[F.lit(k) for k in ICU_BASE])
    has_other_label = F.size(F.array_except(dx, known)) > 0
    parts = [F.when(F.array_contains(dx, k), F.lit(v)) for k, v in ICU_BASE.items()]
    parts.append(F.when(has_other_label | (F.size(dx) == 0), F.lit(ICU_BASE_DEFAULT)))
    base = F.coalesce(F.greatest(*parts), F.lit(ICU_BASE_DEFAULT))
    age_factor = F.when(age >= 80, 1.3).when(age >= 65, 1.2).when(age < 40, 0.8).otherwise(1.0)
    return F.least(base * age_factor * (1.0 + 0.1 * (n - 1)), F.lit(ICU_P_CAP))


def impute_icu(df: DataFrame, seed: int, key: str = "patient_id") -> DataFrame:
    """Fill has_icu_stay and icu_los_days from diagnosis- and age-dependent
    probabilities and gamma-distributed lengths (1-30 days, one decimal)."""
    dx = F.coalesce(F.col("diagnoses"), F.array().cast("array<string>"))
    k = [F.col(key)]
    p = icu_probability(dx, F.col("age"))
    has = draws.uniform(seed, "icu", k) < p
    shape, scale = F.lit(ICU_LOS_GAMMA_DEFAULT[0]), F.lit(ICU_LOS_GAMMA_DEFAULT[1])
    for label, a, th in reversed(ICU_LOS_GAMMA):
        shape = F.when(F.array_contains(dx, label), F.lit(a)).otherwise(shape)
        scale = F.when(F.array_contains(dx, label), F.lit(th)).otherwise(scale)
    d = draws.add_gamma(df.withColumn("_has", has), "_los", seed, "icu_los", k, shape, scale)
    los = X.round1(F.least(F.greatest(F.col("_los"), F.lit(1.0)), F.lit(30.0)))
    return d.withColumns({
        "has_icu_stay": F.col("_has").cast("int"),
        "icu_los_days": F.when(F.col("_has"), los).otherwise(F.lit(0.0)),
    }).drop("_has", "_los")


def impute_hospital(df: DataFrame, seed: int, key: str = "patient_id") -> DataFrame:
    """Fill hospital_los_days, admission_type, emergency_admission and
    insurance from age- and ICU-dependent distributions."""
    k = [F.col(key)]
    icu_los = F.coalesce(F.col("icu_los_days"), F.lit(0.0))
    df = draws.add_gamma(df, "_g_after", seed, "hosp_icu", k, *HOSP_AFTER_ICU)
    df = draws.add_gamma(df, "_g_alone", seed, "hosp", k, *HOSP_NO_ICU)
    los = F.when(icu_los > 0, icu_los + F.col("_g_after")).otherwise(F.col("_g_alone"))
    los = X.round1(F.least(F.greatest(los, F.lit(1.0)), F.lit(60.0)))
    u_adm = draws.uniform(seed, "admission", k)
    adm = F.when(F.col("has_icu_stay") == 1, draws.choice(u_adm, ADMISSION_WITH_ICU)).otherwise(
        draws.choice(u_adm, ADMISSION_NO_ICU)
    )
    u_ins = draws.uniform(seed, "insurance", k)
    age = F.col("age")
    ins = (
        F.when(age >= 65, draws.choice(u_ins, INSURANCE_65))
        .when(age >= 18, draws.choice(u_ins, INSURANCE_18))
        .otherwise(draws.choice(u_ins, INSURANCE_CHILD))
    )
    return df.withColumns({
        "hospital_los_days": los,
        "admission_type": adm,
        "emergency_admission": (adm == "Emergency").cast("int"),
        "insurance": ins,
    }).drop("_g_after", "_g_alone")


def augment_comorbidities(df: DataFrame, seed: int, rules=None, multipliers=None, key: str = "patient_id") -> DataFrame:
    """For each held label and each rule to a label not held, add the second
    label with probability base x age-group multiplier (default 1). Draws
    are independent; added labels trigger nothing further."""
    rules = rules or vocab.CO_OCCURRENCE_RULES
    multipliers = multipliers or vocab.AGE_MULTIPLIERS
    dx = F.coalesce(F.col("diagnoses"), F.array().cast("array<string>"))
    group = F.col("age_group")
    added = []
    for src, dst, p in rules:
        mult = F.lit(1.0)
        for g, label, f in multipliers:
            if label == dst:
                mult = F.when(group == g, F.lit(f)).otherwise(mult)
        u = draws.uniform(seed, f"cooccur|{src}|{dst}", [F.col(key)])
        cond = F.array_contains(dx, src) & ~F.array_contains(dx, dst) & (u < F.lit(p) * mult)
        added.append(F.when(cond, F.lit(dst)))
    new = F.array_sort(F.array_union(dx, F.array_compact(F.array(*added))))
    return df.withColumns({"diagnoses": new, "num_diagnoses": F.size(new).cast("int")})
