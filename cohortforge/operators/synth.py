"""A generative model of patient feature rows: a Bayesian network over
binned columns, in the manner of PrivBayes (Zhang et al., 2014) without
its privacy noise.

Fitting is one distributed aggregation: every feature row emits one
(node, parent values, value) item per node of a fixed graph, and the items
are counted with partial aggregation before the shuffle. The fitted model
is a set of conditional distributions whose size is bounded by the number
of bins and categories, never by the row count.

Sampling grows rows from spark.range(n) with projections only: each node
looks up the distribution for its parents' sampled values (falling back to
the node's marginal for an unseen parent combination) and picks the value
whose cumulative share first exceeds a keyed uniform draw. Numbers are
drawn uniformly inside their bin, zero having its own bin. Derived columns
(set size, flags, primary diagnosis, age group, scores, emergency flag) are
recomputed from the sampled inputs, so they cannot contradict them.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import draws, vocab
from ..functions import exprs as X

# Numeric columns modelled through bins; those listed with True keep exact
# zeros in a bin of their own. Integer columns are drawn as integers.
BINNED = {"age": False, "hospital_los_days": False, "icu_los_days": True,
          "num_procedures": True, "num_medications": True}
INTEGER = {"age", "num_procedures", "num_medications"}

# The network: each node with its parents, in sampling order. "labels" is the
# diagnosis set as text; "n_labels" is its size, known once labels is drawn.
GRAPH = [
    ("age_bin", []),
    ("gender", []),
    ("ethnicity", []),
    ("labels", ["age_bin"]),
    ("has_icu_stay", ["labels"]),
    ("icu_los_days_bin", ["has_icu_stay", "n_labels"]),
    ("hospital_los_days_bin", ["icu_los_days_bin"]),
    ("mortality", ["age_bin", "has_icu_stay"]),
    ("admission_type", ["has_icu_stay"]),
    ("insurance", ["age_bin"]),
    ("num_procedures_bin", ["n_labels"]),
    ("num_medications_bin", ["n_labels"]),
]

SEP = "\u0001"
NULL = "\u0000"
LABEL_SEP = "|"


@dataclass
class Model:
    """Conditional distributions, bin ranges and fit settings."""
    cond: dict = field(default_factory=dict)      # node -> {parent key -> [(cum_hi, value)]}
    marginal: dict = field(default_factory=dict)  # node -> [(cum_hi, value)]
    bins: dict = field(default_factory=dict)      # column -> {bin -> (lo, hi)}
    cuts: dict = field(default_factory=dict)      # column -> [cut points]
    meta: dict = field(default_factory=dict)


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(NULL))


def _bin_expr(col: str, cuts: list[float], zero_bin: bool) -> Column:
    v = F.col(col).cast("double")
    idx = sum(((v >= F.lit(float(c))).cast("int") for c in cuts), F.lit(0))
    out = F.when(v.isNull() | F.isnan(v), F.lit(-2))
    if zero_bin:
        out = out.when(v == 0, F.lit(-1))
    return out.otherwise(idx)


def labels_text(df: DataFrame) -> Column:
    """The set of categories whose flag is 1, sorted, as one text value."""
    picked = F.array_compact(F.array(*[
        F.when(F.col(vocab.flag_name(lab)) == 1, F.lit(lab)) for lab in vocab.SORTED_CATEGORIES]))
    return F.array_join(picked, LABEL_SEP)


def binned(features: DataFrame, cuts: dict) -> DataFrame:
    """Feature rows as the network's discrete node values."""
    d = features.withColumn("labels", labels_text(features))
    d = d.withColumn("n_labels", F.when(F.col("labels") == "", 0).otherwise(
        F.size(F.split("labels", "\\" + LABEL_SEP))))
    d = d.withColumns({f"{c}_bin": _bin_expr(c, cuts[c], z) for c, z in BINNED.items()})
    return d


def fit(features: DataFrame, seed: int = 42, n_bins: int = 20) -> Model:
    """Fit the network to feature rows (the training_features layout)."""
    probs = [i / n_bins for i in range(1, n_bins)]
    aggs = []
    for c, zero in BINNED.items():
        v = F.col(c).cast("double")
        keep = v.isNotNull() & ~F.isnan(v) & ((v != 0) if zero else F.lit(True))
        aggs.append(F.percentile_approx(F.when(keep, v), probs, 10000).alias(c))
    row = features.agg(*aggs).first()
    # Cut points: at most n_bins - 1 per column.
    cuts = {c: sorted({float(x) for x in (row[c] or [])}) for c in BINNED}
    d = binned(features, cuts).persist()

    items = []
    for node, parents in GRAPH:
        key = F.concat_ws(SEP, *[_text(F.col(p)) for p in parents]) if parents else F.lit("*")
        items.append(F.struct(F.lit(node).alias("node"), key.alias("pk"), _text(F.col(node)).alias("value")))
    counts = d.select(F.inline(F.array(*items))).groupBy("node", "pk", "value").agg(F.count(F.lit(1)).alias("n"))
    marg = counts.groupBy("node", "value").agg(F.sum("n").alias("n")).withColumn("pk", F.lit(None).cast("string"))
    table = counts.unionByName(marg.select("node", "pk", "value", "n"))
    w = Window.partitionBy("node", "pk").orderBy("value")
    table = table.withColumn("_run", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    table = table.withColumn("_tot", F.sum("n").over(Window.partitionBy("node", "pk")))
    table = table.select("node", "pk", "value", "n", (F.col("_run") / F.col("_tot")).alias("cum_hi"))
    rows = table.collect()  # bounded by bins and categories, not by rows

    ranges = d.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}_bin").alias("bin"), F.col(c).cast("double").alias("v"))
        for c in BINNED]))).groupBy("column", "bin").agg(F.min("v").alias("lo"), F.max("v").alias("hi")).collect()

    d.unpersist()
    m = Model(cuts=cuts)
    for r in sorted(rows, key=lambda r: (r["node"], r["pk"] or "", r["value"])):
        target = m.marginal.setdefault(r["node"], []) if r["pk"] is None else \
            m.cond.setdefault(r["node"], {}).setdefault(r["pk"], [])
        target.append((float(r["cum_hi"]), r["value"]))
    for r in ranges:
        m.bins.setdefault(r["column"], {})[int(r["bin"])] = (r["lo"], r["hi"])
    m.meta = {"seed": seed, "bins": n_bins, "graph": GRAPH, "rows": sum(r["n"] for r in rows if r["pk"] is None
                                                                          and r["node"] == "gender"),
              "columns": FEATURE_OUTPUT}
    return m


# --- persistence ---------------------------------------------------------------


def save(spark: SparkSession, model: Model, path: str) -> None:
    """Write the model as Parquet parameter tables plus a JSON settings row."""
    params = [(node, pk, v, c) for node, per in model.cond.items() for pk, dist in per.items() for c, v in dist]
    params += [(node, None, v, c) for node, dist in model.marginal.items() for c, v in dist]
    spark.createDataFrame(params, "node string, pk string, value string, cum_hi double") \
        .write.parquet(os.path.join(path, "params"))
    bins = [(c, b, lo, hi) for c, per in model.bins.items() for b, (lo, hi) in per.items()]
    spark.createDataFrame(bins, "column string, bin int, lo double, hi double").write.parquet(os.path.join(path, "bins"))
    meta = {**model.meta, "cuts": model.cuts}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").write.json(os.path.join(path, "meta"))


def load(spark: SparkSession, path: str) -> Model:
    m = Model()
    for r in spark.read.parquet(os.path.join(path, "params")).orderBy("node", "pk", "cum_hi").collect():
        target = m.marginal.setdefault(r["node"], []) if r["pk"] is None else \
            m.cond.setdefault(r["node"], {}).setdefault(r["pk"], [])
        target.append((r["cum_hi"], r["value"]))
    for r in spark.read.parquet(os.path.join(path, "bins")).collect():
        m.bins.setdefault(r["column"], {})[r["bin"]] = (r["lo"], r["hi"])
    meta = json.loads(spark.read.json(os.path.join(path, "meta")).first()["meta"])
    m.cuts = meta.pop("cuts")
    m.meta = meta
    return m


# --- sampling ------------------------------------------------------------------

_DIST = "array<struct<c:double,v:string>>"


def _dist_literal(dist: list) -> Column:
    return F.from_json(F.lit(json.dumps([{"c": c, "v": v} for c, v in dist])), _DIST)


def _map_literal(per: dict) -> Column:
    payload = {pk: [{"c": c, "v": v} for c, v in dist] for pk, dist in per.items()}
    return F.from_json(F.lit(json.dumps(payload)), f"map<string,{_DIST}>")


def _pick(dist: Column, u: Column) -> Column:
    return F.get(F.filter(dist, lambda x: x["c"] >= u), 0)["v"]


def _value(c: Column) -> Column:
    # nullif names c once, so later nodes that key on this column do not
    # copy its lookup expression twice.
    return F.nullif(c, F.lit(NULL))


FEATURE_OUTPUT = [
    "age", "gender", "ethnicity", "insurance", "admission_type", "num_diagnoses", "num_procedures",
    "num_medications", "hospital_los_days", "icu_los_days", "has_icu_stay", "mortality",
    "emergency_admission", "age_group", "comorbidity_score", "high_complexity", "risk_level",
    "utilization_category", "primary_diagnosis", *vocab.FLAG_COLUMNS,
]


def sample(spark: SparkSession, model: Model, n: int, seed: int | None = None, start: int = 0) -> DataFrame:
    """n feature rows with ids start .. start + n - 1 (column row_id).

    Rows depend only on (model, seed, row id), so disjoint id ranges give
    independent draws and a retried task redraws the same rows."""
    seed = model.meta.get("seed", 42) if seed is None else seed
    d = spark.range(start, start + n, numPartitions=max(1, min(2000, n // 50_000 + 1))).withColumnRenamed(
        "id", "row_id")
    for node, parents in GRAPH:
        u = draws.uniform(seed, f"node|{node}", ["row_id"])
        marg = _dist_literal(model.marginal.get(node, [(1.0, NULL)]))
        if parents:
            key = F.concat_ws(SEP, *[_text(F.col(p)) for p in parents])
            dist = F.coalesce(F.element_at(_map_literal(model.cond.get(node, {})), key), marg)
        else:
            dist = marg
        d = d.withColumn(node, _value(_pick(dist, u)))
        if node == "labels":
            d = d.withColumn("n_labels", F.when(F.col("labels") == "", 0).otherwise(
                F.size(F.split("labels", "\\" + LABEL_SEP))).cast("string"))
    for c in BINNED:
        per = model.bins.get(c, {})
        lo_map = F.create_map(*[x for b, (lo, _) in per.items() for x in (F.lit(b), F.lit(lo))]) if per else None
        hi_map = F.create_map(*[x for b, (_, hi) in per.items() for x in (F.lit(b), F.lit(hi))]) if per else None
        b = F.col(f"{c}_bin").cast("int")
        if lo_map is None:
            d = d.withColumn(c, F.lit(None).cast("double"))
            continue
        lo, hi = F.element_at(lo_map, b), F.element_at(hi_map, b)
        u = draws.uniform(seed, f"value|{c}", ["row_id"])
        if c in INTEGER:
            v = F.least(F.floor(lo + u * (hi - lo + 1.0)), hi)
        else:
            v = lo + u * (hi - lo)
        d = d.withColumn(c, v)
    return finish(d)


def finish(d: DataFrame) -> DataFrame:
    """Recompute the derived columns from the drawn inputs."""
    dx = F.when(F.col("labels").isNull() | (F.col("labels") == ""), F.array().cast("array<string>")).otherwise(
        F.split("labels", "\\" + LABEL_SEP))
    d = d.withColumn("diagnoses", dx)
    age = F.col("age").cast("int")
    hosp = F.col("hospital_los_days")
    icu = F.col("icu_los_days")
    d = d.withColumns({
        "age": age,
        "num_diagnoses": F.size("diagnoses").cast("int"),
        "num_procedures": F.col("num_procedures").cast("bigint"),
        "num_medications": F.col("num_medications").cast("bigint"),
        "hospital_los_days": X.round1(F.greatest(hosp, icu)),
        "icu_los_days": X.round1(icu),
        "has_icu_stay": F.col("has_icu_stay").cast("int"),
        "mortality": F.col("mortality").cast("int"),
        "emergency_admission": (F.col("admission_type") == "Emergency").cast("int"),
        "age_group": X.age_group(age),
    })
    d = d.withColumn("comorbidity_score", X.comorbidity_score("diagnoses"))
    d = d.withColumns({
        "high_complexity": X.high_complexity(F.col("num_diagnoses"), F.col("comorbidity_score"), F.col("icu_los_days")),
        "risk_level": X.risk_level(F.col("age"), F.col("diagnoses"), F.col("comorbidity_score")),
        "utilization_category": X.utilization_category(F.col("hospital_los_days"), F.col("icu_los_days"),
                                                       F.col("num_procedures"), F.col("num_medications")),
        "primary_diagnosis": X.primary_diagnosis(F.col("diagnoses")),
    })
    return d.select("row_id", *[c for c in FEATURE_OUTPUT if c not in vocab.FLAG_COLUMNS],
                    *X.labels_to_flags(F.col("diagnoses")), "diagnoses")
