"""Machine-learning utility of generated rows: does a model trained on them
predict the real outcome as well as one trained on real rows?

Both models are MLlib random forests, trained and scored on the executors;
the real rows are split by a keyed draw on the patient id (the smallest
draws are held out), so the split does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import vocab
from .sampling import sample_exact

FEATURES = ["age", "hospital_los_days", "icu_los_days", "comorbidity_score", "num_diagnoses",
            *vocab.FLAG_COLUMNS]


def model_rows(df: DataFrame, label: str = "mortality", keep=()) -> DataFrame:
    """Features with nulls as 0 and a 0/1 label cut at one half; rows
    without a label are left out."""
    feats = []
    for c in FEATURES:
        x = F.col(c).cast("double")
        feats.append(F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(x).alias(c))
    y = F.col(label).cast("double")
    return df.where(y.isNotNull() & ~F.isnan(y)).select(
        *keep, *feats, F.when(y > 0.5, 1.0).otherwise(0.0).alias("label"))


def mortality_utility(real: DataFrame, synth: DataFrame, seed: int = 42, trees: int = 100,
                      max_depth: int = 10, train_share: float = 0.7) -> DataFrame:
    """One row: held-out real rows, accuracy and weighted F1 of the real-
    and synthetic-trained forests, and their mean ratio."""
    spark = real.sparkSession
    r = model_rows(real, keep=["patient_id"])
    # Exactly round((1 - train_share) x rows) patients held out: the ones
    # with the smallest keyed draws, ranked without a single-task sort.
    n_test = int(round(r.count() * (1.0 - train_share)))
    held = sample_exact(r.select("patient_id"), n_test, seed, ["patient_id"])
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    train = assemble.transform(r.join(held, "patient_id", "left_anti"))
    test = assemble.transform(r.join(held, "patient_id", "left_semi")).persist()
    syn = assemble.transform(model_rows(synth))

    def scores(train_df):
        # Each row keeps its node of every tree, so no level of the trees walks them anew from the root.
        rf = RandomForestClassifier(numTrees=trees, maxDepth=max_depth, seed=seed, labelCol="label",
                                    featuresCol="features", cacheNodeIds=True)
        pred = rf.fit(train_df).transform(test)
        acc = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(pred)
        f1 = MulticlassClassificationEvaluator(metricName="weightedFMeasure").evaluate(pred)
        return acc, f1

    test_rows = test.count()
    ra, rf1 = scores(train)
    sa, sf1 = scores(syn)
    ratios = [x / y for x, y in ((sa, ra), (sf1, rf1)) if y]
    util = sum(ratios) / len(ratios) if len(ratios) == 2 else None
    test.unpersist()
    return spark.createDataFrame(
        [(test_rows, ra, sa, rf1, sf1, util)],
        "test_rows bigint, real_accuracy double, synth_accuracy double, real_f1 double, synth_f1 double, "
        "utility double",
    )
