"""Fit the generative model, draw synthetic cohorts and evaluate them.

Each job takes (spark, data_dir) and fits the model to the cleaned flat
export's feature rows; model files and reports go under the shared
checkpoint folder of the session.
"""

from __future__ import annotations

import json
import math
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import draws
from ..operators import compare as C
from ..operators import nearest as N
from ..operators import repair as R
from ..operators import reports as P
from ..operators import synth as G
from ..operators import utility as U
from ..operators.cohort import CohortSpec, filter_cohort
from ..operators.patient import training_features
from ..session import materialize, work_dir
from ..sources import extract as E
from .cohort import EXAMPLE_SPEC

SEED = 42


def real_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned export as feature rows, written once to the checkpoint
    folder: every metric reads it several times."""
    return materialize(training_features(E.clean_rows(spark, data_dir)))


def fit_model(spark: SparkSession, data_dir: str, seed: int = SEED) -> tuple[G.Model, DataFrame]:
    feats = real_features(spark, data_dir)
    t = time.time()
    model = G.fit(feats, seed)
    model.meta["fit_seconds"] = round(time.time() - t, 3)
    return model, feats


def synth_model_fit(spark, data_dir):
    """Fit, save the parameter tables with columns, settings and seed, and
    return the saved conditional distributions."""
    model, _ = fit_model(spark, data_dir)
    path = os.path.join(work_dir(spark, "synth_model"), "model")
    G.save(spark, model, path)
    return spark.read.parquet(os.path.join(path, "params"))


def synth_sample(spark, data_dir):
    """As many new feature rows as there are real ones."""
    model, feats = fit_model(spark, data_dir)
    n = feats.count()
    return G.sample(spark, model, n).select(*G.FEATURE_OUTPUT)


def lowest_ids(rows: DataFrame, n: int, ranges: int = 4096) -> DataFrame:
    """The n rows of lowest row_id, or all if there are fewer. Rows are counted per
    range of ids; only the ids of the range that holds the n-th are sorted."""
    width = (rows.agg(F.max("row_id")).first()[0] or 0) // ranges + 1
    place, before = F.floor(F.col("row_id") / width), 0
    for at, count in sorted(map(tuple, rows.groupBy(place).count().collect())):
        if before + count >= n:
            last = rows.where(place == at).select("row_id").orderBy("row_id").limit(n - before).agg(F.max("row_id")).first()[0]
            return rows.where(F.col("row_id") <= (-1 if last is None else last))
        before += count
    return rows


def generate_cohort(spark: SparkSession, model: G.Model, n: int, spec: CohortSpec, rounds: int = 10,
                    batch_id: str = "batch-0", requested: int | None = None) -> DataFrame:
    """Up to n synthetic rows matching the spec, by rejection sampling.

    Round one draws n rows; each later round draws enough for the shortfall
    at the acceptance rate seen so far (at least 200 rows), from a fresh id
    range. Only counts reach the driver; the accepted rows of every round are
    kept and the n with the lowest ids returned, so fewer than n may come
    back when the spec is rare."""
    start, want, kept, drawn, accepted = 0, n, [], 0, 0
    for _ in range(rounds + 1):
        # Written before filtering: a filter pushed below the sampling
        # projections would inline every drawn column into its condition.
        rows = materialize(R.repair_synthetic(G.sample(spark, model, want, start=start)))
        fit = filter_cohort(rows, spec)
        got = fit.count()
        kept.append(fit)
        drawn += want
        accepted += got
        start += want
        if accepted >= n:
            break
        rate = accepted / drawn if accepted else 1.0 / drawn
        want = max(200, math.ceil((n - accepted) / rate * 1.2))
    out = kept[0]
    for k in kept[1:]:
        out = out.unionByName(k)
    out = lowest_ids(out, n)
    return out.withColumns({"batch_id": F.lit(batch_id), "requested": F.lit(requested or n)})


def synth_cohort(spark, data_dir):
    """The example cohort, sized at a tenth of the real rows (at least 100)."""
    model, feats = fit_model(spark, data_dir)
    n = max(100, feats.count() // 10)
    return generate_cohort(spark, model, n, EXAMPLE_SPEC).drop("batch_id", "requested")


def _figures(real: DataFrame, synth: DataFrame, stage: str) -> DataFrame:
    ks = C.compare_ks(real, synth).select(F.lit(stage).alias("stage"), F.lit("ks_similarity").alias("metric"),
                                          "column_name", F.col("similarity").alias("value"))
    mo = C.compare_moments(real, synth).select(F.lit(stage).alias("stage"), F.lit("mean_gap").alias("metric"),
                                               "column_name", F.col("mean_gap").alias("value"))
    ca = C.compare_categories(real, synth).select(F.lit(stage).alias("stage"), F.lit("tvd").alias("metric"),
                                                  "column_name", F.col("tvd").alias("value"))
    return ks.unionByName(mo).unionByName(ca)


def synth_self_check(spark, data_dir, n: int = 1000):
    """Sample n rows, compare with the real rows, apply the clinical
    constraints and the perturbation, compare again; save the figures next
    to the model and return them as (stage, metric, column_name, value)."""
    model, feats = fit_model(spark, data_dir)
    rows = materialize(G.sample(spark, model, n).drop("row_id", "diagnoses"))
    before = _figures(feats, rows, "sampled")
    adjusted = R.perturb_numeric(R.clinical_constraints(rows, SEED), SEED).drop("_rk")
    after = _figures(feats, adjusted, "constrained_perturbed")
    figures = before.unionByName(after)
    path = work_dir(spark, "synth_model")
    G.save(spark, model, os.path.join(path, "model"))
    figures.write.parquet(os.path.join(path, "self_check"))
    return spark.read.parquet(os.path.join(path, "self_check"))


def synth_evaluate(spark, data_dir):
    """One-row report: fidelity, clinical realism, privacy, utility and the
    overall grade of as many repaired synthetic rows as real rows."""
    model, feats = fit_model(spark, data_dir)
    n = feats.count()
    path = work_dir(spark, "synth_evaluate")
    G.sample(spark, model, n).write.parquet(os.path.join(path, "sampled"))
    # Every metric reads the repaired rows several times, and the grade reads three of the metrics again.
    synth = materialize(R.repair_synthetic(spark.read.parquet(os.path.join(path, "sampled")).drop("diagnoses")))
    ks = materialize(C.compare_ks(feats, synth))
    cat = C.compare_categories(feats, synth)
    corr = C.compare_correlations(feats, synth)
    clin = materialize(C.clinical_validity(feats, synth))
    dcr = materialize(N.closest_record(feats, synth, C.shared_numeric(feats, synth)))
    util = U.mortality_utility(feats, synth, SEED)
    card = C.scorecard(ks, clin, dcr)
    parts = [
        ks.agg(F.avg("similarity").alias("numeric_similarity")),
        cat.agg(F.avg("similarity").alias("categorical_similarity")),
        corr.select(F.col("matrix_corr").alias("correlation_similarity")),
        clin.select("age_gap", "mortality_gap", "icu_gap", "checks_passed", "plausible"),
        dcr.select("dcr_mean", "dcr_median", "dcr_std"),
        util.select("utility"),
        card.select("statistical", "clinical", "privacy", "overall", "grade"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, how="cross")  # one-row tables side by side
    out = out.withColumn("fit_seconds", F.lit(model.meta.get("fit_seconds")))
    out.write.json(os.path.join(path, "report"))
    return spark.read.schema(out.schema).json(os.path.join(path, "report"))


def cohort_request(spark, data_dir, spec: CohortSpec = EXAMPLE_SPEC, n: int | None = None,
                   preview: int = 50) -> DataFrame:
    """Serve one structured request: synthetic patients matching the spec
    (kind 'synthetic'), up to `preview` matching real patients (kind 'real'),
    and the batch statistics written beside them."""
    model, feats = fit_model(spark, data_dir)
    n = n or max(100, feats.count() // 10)
    batch = f"request-{model.meta.get('seed')}-{n}"
    synth = generate_cohort(spark, model, n, spec, batch_id=batch, requested=n)
    real = filter_cohort(E.clean_rows(spark, data_dir), spec).orderBy("patient_id").limit(preview)
    cols = ["age", "gender", "diagnoses", "has_icu_stay", "mortality", "risk_level", "hospital_los_days",
            "icu_los_days"]
    out = synth.select(F.lit("synthetic").alias("kind"), F.format_string("SYN%08d", "row_id").alias("patient_id"),
                       *cols).unionByName(
        real.select(F.lit("real").alias("kind"), "patient_id", *cols))
    path = work_dir(spark, "cohort_request")
    P.batch_statistics(synth).write.json(os.path.join(path, "batch_statistics"))
    with_spec = json.dumps({k: v for k, v in spec.__dict__.items()})
    spark.createDataFrame([(with_spec,)], "spec string").write.json(os.path.join(path, "spec"))
    out.write.parquet(os.path.join(path, "rows"))
    return spark.read.parquet(os.path.join(path, "rows"))


def distances_to(features: DataFrame, drawn: DataFrame) -> DataFrame:
    """features' member column with dcr, each row's distance to the closest drawn row."""
    columns = C.shared_numeric(features, drawn)
    rows, drawn, names = N.standardize_both(features, drawn, columns, keep=("member",))
    rows = materialize(rows.select("member", F.array(*names).alias("v")).withColumn("id", F.monotonically_increasing_id()))
    return rows.select("id", "member").join(N.closest_distances(drawn.select(F.array(*names).alias("v")), rows), "id")


def membership_inference(spark, data_dir, seed: int = SEED):
    """Can synthetic rows tell which patients the model was trained on?

    Half of the patients, drawn by id, train the model. If they lie closer to its
    rows than the other half does, `auc` is above 0.5. `control_auc` is the same
    for a model that returns its training rows. The audit is written and read back."""
    real = real_features(spark, data_dir)
    features = materialize(real.withColumn("member", draws.uniform(seed, "membership", [F.col("patient_id")]) < 0.5))
    members = features.where("member").drop("member")
    counts = features.agg(F.count_if("member").alias("members"), F.count_if(~F.col("member")).alias("non_members"))
    model = G.fit(members, seed)
    drawn = materialize(G.sample(spark, model, members.count()))
    found = C.rank_auc(distances_to(features, drawn), "dcr", "member")
    control = C.rank_auc(distances_to(features, members), "dcr", "member").withColumnRenamed("auc", "control_auc")
    audit = counts.crossJoin(drawn.agg(F.count("*").alias("drawn"))).crossJoin(found).crossJoin(control)  # one row each
    path = os.path.join(work_dir(spark, "membership_inference"), "audit")
    audit.write.json(path)
    return spark.read.schema(audit.schema).json(path)
