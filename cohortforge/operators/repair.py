"""Repair, constraint and perturbation steps for generated patient rows.

All steps are narrow projections. Random steps draw from keyed uniforms on a
row key; generated rows carry no id, so the key defaults to a hash of the
row's own values, which is stable across partitionings and retries (two
identical rows receive identical draws).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import draws
from ..functions import exprs as X
from ..functions import vocab

STATE_FLAGS = ["has_icu_stay", "mortality", "emergency_admission", "high_complexity"]
COUNT_COLUMNS = {"num_diagnoses": "int", "num_procedures": "bigint", "num_medications": "bigint",
                 "comorbidity_score": "int"}


def with_row_key(df: DataFrame, name: str = "_rk") -> DataFrame:
    """Attach a content hash of the row as a draw key (if not present)."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]))


def _num(c: str) -> Column:
    x = F.col(c).cast("double")
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def _cut(c: str) -> Column:
    x = _num(c)
    return F.when(x.isNull(), F.lit(None).cast("int")).otherwise((x > 0.5).cast("int"))


def repair_synthetic(df: DataFrame) -> DataFrame:
    """Clip generated rows into valid ranges, round counts, cut flags at one
    half and rebuild the label set from the flags. Idempotent."""
    age = X.clip(F.rint(_num("age")), 18.0, 100.0)
    icu = X.round1(X.clip(_num("icu_los_days"), 0.0, 30.0))
    hosp = X.round1(X.clip(_num("hospital_los_days"), 0.0, 60.0))
    out = {
        "age": age.try_cast("int"),
        "icu_los_days": icu,
        "hospital_los_days": F.when(hosp.isNotNull() & icu.isNotNull() & (hosp < icu), icu).otherwise(hosp),
        "gender": F.coalesce(F.col("gender"), F.lit("unknown")),
        "risk_level": F.when(F.col("risk_level").isin(*vocab.RISK_LEVELS), F.col("risk_level")).otherwise(F.lit("medium")),
    }
    for c, t in COUNT_COLUMNS.items():
        out[c] = X.clip(F.rint(_num(c)), 0.0, None).try_cast(t)
    for c in STATE_FLAGS + vocab.FLAG_COLUMNS:
        out[c] = _cut(c)
    d = df.withColumns(out)
    d = d.withColumn("diagnoses", X.flags_to_labels("primary_diagnosis"))
    return d


def flags_to_labels(df: DataFrame) -> DataFrame:
    return df.select("batch_id", "primary_diagnosis", X.flags_to_labels("primary_diagnosis").alias("labels"))


def normalize_columns(df: DataFrame) -> DataFrame:
    """Display form: lower-case names with underscores, numeric stays and
    age, upper-case gender, 0/1 state flags as booleans."""
    renamed = df.toDF(*[c.strip().lower().replace(" ", "_") for c in df.columns])
    out = {
        "age": F.col("age").try_cast("double"),
        "hospital_los_days": F.col("hospital_los_days").try_cast("double"),
        "icu_los_days": F.col("icu_los_days").try_cast("double"),
        "gender": F.upper("gender"),
    }
    for c in STATE_FLAGS:
        x = F.col(c).cast("double")
        out[c] = F.when(x.isNull(), F.lit(None).cast("boolean")).otherwise(x != 0)
    return renamed.withColumns(out)


def repair_consistency(df: DataFrame, seed: int, key: str = "_rk") -> DataFrame:
    """ICU rows get a stay of at least one day, others none; complex rows a
    score of at least 3; ICU rows' emergency flag is redrawn at 0.8."""
    d = with_row_key(df, key)
    icu = F.col("has_icu_stay") == 1
    u = draws.uniform(seed, "consistency_emergency", [F.col(key)])
    return d.withColumns({
        "icu_los_days": F.when(icu, F.greatest(F.col("icu_los_days"), F.lit(1.0)))
        .when(F.col("has_icu_stay") == 0, F.lit(0.0)).otherwise(F.col("icu_los_days")),
        "comorbidity_score": F.when(F.col("high_complexity") == 1, F.greatest(F.col("comorbidity_score"), F.lit(3)))
        .otherwise(F.col("comorbidity_score")),
        "emergency_admission": F.when(icu, (u < 0.8).cast("int")).otherwise(F.col("emergency_admission")),
    })


# Bounds of the first constraint step.
CONSTRAINT_BOUNDS = {
    "num_procedures": (0, 2000), "num_medications": (0, 500), "age": (18, 100),
    "hospital_los_days": (0.1, 60), "icu_los_days": (0, 30), "comorbidity_score": (1, 10),
    "num_diagnoses": (1, 8),
}
# Mortality redraw by age band and emergency redraw by complexity.
MORTALITY_BY_AGE = [(65, 0.05), (80, 0.15), (None, 0.30)]
EMERGENCY_IF_COMPLEX, EMERGENCY_OTHERWISE = 0.80, 0.45


def clinical_constraints(df: DataFrame, seed: int, key: str = "_rk") -> DataFrame:
    """The five ordered constraint steps: clips; ICU stay bounds and cap at
    the hospital stay; mortality redrawn by age; hospital stay scaled by
    score; emergency redrawn by complexity."""
    d = with_row_key(df, key)
    d = d.withColumns({c: X.clip(F.col(c), lo, hi).cast(d.schema[c].dataType) for c, (lo, hi) in CONSTRAINT_BOUNDS.items()})
    icu_los = (
        F.when(F.col("has_icu_stay") == 0, F.lit(0.0))
        .when(F.col("has_icu_stay") == 1, X.clip(F.col("icu_los_days"), 0.5, 30.0))
        .otherwise(F.col("icu_los_days"))
    )
    d = d.withColumn("icu_los_days", F.least(icu_los, F.col("hospital_los_days")))
    age = F.col("age")
    p_die = F.when(age < 65, MORTALITY_BY_AGE[0][1]).when(age < 80, MORTALITY_BY_AGE[1][1]).otherwise(MORTALITY_BY_AGE[2][1])
    d = d.withColumn("mortality", (draws.uniform(seed, "constraint_mortality", [F.col(key)]) < p_die).cast("int"))
    factor = 1.0 + (F.col("comorbidity_score") - 1) * 0.3
    d = d.withColumn("hospital_los_days", X.clip(F.col("hospital_los_days") * factor, 0.1, 60.0))
    p_em = F.when(F.col("high_complexity") == 1, EMERGENCY_IF_COMPLEX).otherwise(EMERGENCY_OTHERWISE)
    return d.withColumn("emergency_admission",
                        (draws.uniform(seed, "constraint_emergency", [F.col(key)]) < p_em).cast("int"))


# Columns left out of the range-scaled noise: 0/1 flags, the set size and the request size.
NO_NOISE = set(STATE_FLAGS) | set(vocab.FLAG_COLUMNS) | {"num_diagnoses", "requested"}
# Bounds re-applied after noise.
NOISE_BOUNDS = {"age": (18, 100), "num_procedures": (0, 2000), "num_medications": (0, 500),
                "hospital_los_days": (0, 60), "icu_los_days": (0, 30), "comorbidity_score": (1, 10)}
# Bounds after the final small normal noise.
SMALL_NOISE_BOUNDS = {"hospital_los_days": (0.1, 60), "icu_los_days": (0, 30), "comorbidity_score": (1, 10)}


def _as_type(value, kind):
    """value in its column's type; whole-number columns are rounded, not cut off."""
    from pyspark.sql.types import IntegralType

    return (F.round(value) if isinstance(kind, IntegralType) else value).cast(kind)


def perturb_numeric(df: DataFrame, seed: int, epsilon: float = 0.5, small_std: float = 0.1,
                    bounds: dict | None = None, key: str = "_rk") -> DataFrame:
    """Laplace noise of scale range/epsilon on each non-constant numeric
    column (flags and set size excepted), clipped; ages permuted within age
    groups; then N(0, small_std) on both stays and the score, clipped again.

    Ranges come from the data (a one-row aggregate) unless fixed bounds are
    given. This is a perturbation for lowering exact matches; it carries no
    formal privacy guarantee."""
    from pyspark.sql.types import NumericType
    from .sampling import shuffle_within_group

    d = with_row_key(df, key)
    cols = [f.name for f in d.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in NO_NOISE and f.name != key]
    if bounds is None:
        rng = d.agg(*[(F.max(c) - F.min(c)).cast("double").alias(f"_rng_{c}") for c in cols])
    else:
        rng = d.sparkSession.createDataFrame([[float(bounds[c][1] - bounds[c][0]) for c in cols]],
                                             [f"_rng_{c}" for c in cols])
    d = d.withColumn("_one", F.lit(0)).join(F.broadcast(rng.withColumn("_one", F.lit(0))), "_one").drop("_one")
    noisy = {}
    for c in cols:
        r = F.col(f"_rng_{c}")
        v = F.col(c).cast("double") + F.when(r > 0, draws.laplace(seed, f"laplace|{c}", [F.col(key)], r / epsilon)).otherwise(0.0)
        lo_hi = NOISE_BOUNDS.get(c)
        noisy[c] = _as_type(X.clip(v, *lo_hi) if lo_hi else v, d.schema[c].dataType)
    d = d.withColumns(noisy).drop(*[f"_rng_{c}" for c in cols])
    if "age" in d.columns and "age_group" in d.columns:
        d = shuffle_within_group(d, seed, "age_group", "age", key)
    small = {}
    for c, (lo, hi) in SMALL_NOISE_BOUNDS.items():
        if c in d.columns:
            v = F.col(c).cast("double") + draws.normal(seed, f"small|{c}", [F.col(key)], 0.0, small_std)
            small[c] = _as_type(X.clip(v, lo, hi), d.schema[c].dataType)
    return d.withColumns(small)
