"""Summaries of patient and generated tables.

Each report is a few aggregations over the whole table; wide one-row
results are turned into long rows with stack/unpivot on the executors, and
top-k lists use a row_number filter so Spark applies a per-partition group
limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import exprs as X
from .ranks import column_quantiles


def _long(one_row: DataFrame, metrics: list[tuple[str, str]], key: str = "") -> DataFrame:
    """Stack named one-row columns into (metric, key, value) rows."""
    arr = F.array(
        *[
            F.struct(F.lit(m).alias("metric"), F.lit(key).alias("key"), F.col(c).cast("double").alias("value"))
            for m, c in metrics
        ]
    )
    return one_row.select(F.inline(arr))


def top_k(df: DataFrame, group_cols: list[str], value_col: str, count_col: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows with the k largest counts per group, ties by value ascending."""
    w = Window.partitionBy(*group_cols).orderBy(F.desc(count_col), F.asc(value_col))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def label_counts(df: DataFrame, col: str = "diagnoses") -> DataFrame:
    """Patients per label, counting each label once per row."""
    return (
        df.select(F.explode(F.array_distinct(F.col(col))).alias("label"))
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("patients"))
    )


def build_report(df: DataFrame) -> DataFrame:
    """Processing report of a patient build as (metric, key, value) rows."""
    icu = F.col("has_icu_stay") == 1
    one = df.agg(
        F.count(F.lit(1)).alias("patients"),
        F.avg("age").alias("age_mean"),
        F.min("age").alias("age_min"),
        F.max("age").alias("age_max"),
        F.avg(F.size("diagnoses")).alias("mean_labels"),
        F.count_if(icu).alias("icu_patients"),
        F.avg(icu.cast("int")).alias("icu_rate"),
        F.coalesce(F.avg(F.when(icu, F.col("icu_los_days"))), F.lit(0.0)).alias("icu_los_mean_icu"),
        (F.avg("mortality") * 100.0).alias("mortality_pct"),
        F.avg("hospital_los_days").alias("hospital_los_mean"),
        F.count_if(F.col("high_complexity") == 1).alias("complex_patients"),
        F.avg("comorbidity_score").alias("score_mean"),
    )
    names = ["patients", "age_mean", "age_min", "age_max", "mean_labels", "icu_patients", "icu_rate",
             "icu_los_mean_icu", "mortality_pct", "hospital_los_mean", "complex_patients", "score_mean"]
    scalars = _long(one, [(n, n) for n in names])
    labels = label_counts(df)
    distinct = labels.agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("distinct_labels").alias("metric"), F.lit("").alias("key"), "value"
    )
    total = F.sum("n").over(Window.partitionBy())
    gender = (
        df.groupBy("gender").agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("gender_share").alias("metric"), F.col("gender").alias("key"),
                (F.col("n") / total).alias("value"))
    )
    top = top_k(labels, [], "label", "patients", 10).select(
        F.lit("top_label").alias("metric"), F.col("label").alias("key"),
        F.col("patients").cast("double").alias("value"),
    )
    return scalars.unionByName(distinct).unionByName(gender).unionByName(top)


def processing_report(df: DataFrame) -> DataFrame:
    """Per source: size, age, gender mix, labels, ICU, mortality, stays,
    complexity and score."""
    icu = F.col("has_icu_stay") == 1
    main = df.groupBy("source").agg(
        F.count(F.lit(1)).alias("patients"),
        F.avg("age").alias("age_mean"),
        F.min("age").cast("int").alias("age_min"),
        F.max("age").cast("int").alias("age_max"),
        F.avg((F.col("gender") == "f").cast("int")).alias("_f"),
        F.avg((F.col("gender") == "m").cast("int")).alias("_m"),
        F.count_if(F.col("gender") == "f").alias("_nf"),
        F.count_if(F.col("gender") == "m").alias("_nm"),
        F.avg(F.size("diagnoses")).alias("mean_labels"),
        F.count_if(icu).alias("icu_patients"),
        F.coalesce(F.avg(F.when(icu, F.col("icu_los_days"))), F.lit(0.0)).alias("icu_los_mean"),
        (F.avg("mortality") * 100.0).alias("mortality_pct"),
        F.avg("hospital_los_days").alias("hospital_los_mean"),
        F.count_if(F.col("high_complexity") == 1).alias("complex_patients"),
        F.avg("comorbidity_score").alias("score_mean"),
    )
    labels = (
        df.select("source", F.explode("diagnoses").alias("label"))
        .groupBy("source")
        .agg(F.count_distinct("label").alias("distinct_labels"))
    )
    out = main.join(labels, "source", "left")
    return out.select(
        "source", "patients", "age_mean", "age_min", "age_max",
        (F.col("_nf") / F.col("patients")).alias("female_share"),
        (F.col("_nm") / F.col("patients")).alias("male_share"),
        F.coalesce("distinct_labels", F.lit(0)).cast("bigint").alias("distinct_labels"),
        "mean_labels", "icu_patients",
        (F.col("icu_patients") / F.col("patients")).alias("icu_rate"),
        "icu_los_mean", "mortality_pct", "hospital_los_mean", "complex_patients", "score_mean",
    )


def combined_report(df: DataFrame) -> DataFrame:
    """One-row summary of a combined patient table (unrounded). Quartiles are
    exact; percentile keeps a value->count map, small for integer ages."""
    icu = F.col("has_icu_stay") == 1
    n = F.count(F.lit(1))
    return df.agg(
        n.alias("rows"),
        (F.count_if(F.col("source") == "synthea") / n).alias("synthea_share"),
        (F.count_if(F.col("source") == "mimic") / n).alias("mimic_share"),
        (F.count_if(F.col("gender") == "f") / n).alias("female_share"),
        (F.count_if(F.col("gender") == "m") / n).alias("male_share"),
        F.count("age").alias("age_count"),
        F.avg("age").alias("age_mean"),
        F.stddev_samp("age").alias("age_std"),
        F.min("age").cast("int").alias("age_min"),
        F.percentile("age", 0.25).alias("age_q1"),
        F.percentile("age", 0.5).alias("age_median"),
        F.percentile("age", 0.75).alias("age_q3"),
        F.max("age").cast("int").alias("age_max"),
        F.avg(F.size("diagnoses")).alias("mean_labels"),
        F.avg("has_icu_stay").alias("icu_rate"),
        F.avg(F.when(icu, F.col("icu_los_days"))).alias("icu_los_mean_icu"),
        F.avg("mortality").alias("mortality_rate"),
        F.avg("high_complexity").alias("complex_rate"),
    )


def dataset_statistics(df: DataFrame, dims=("gender", "risk_level", "source")) -> DataFrame:
    """Patients per value of each dimension, nulls as their own value."""
    long = df.select(*[F.col(d).cast("string").alias(d) for d in dims]).unpivot(
        [], list(dims), "dimension", "value"
    )
    g = long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("patients"))
    total = F.sum("patients").over(Window.partitionBy("dimension"))
    return g.select("dimension", "value", "patients", (F.col("patients") / total).alias("share"))


def cohort_summary(df: DataFrame) -> DataFrame:
    """Means, medians, rates and category counts as (metric, key, value)."""
    num = ["age", "num_diagnoses", "comorbidity_score", "hospital_los_days"]
    rates = ["has_icu_stay", "mortality", "emergency_admission", "high_complexity"]
    src = df.withColumn("num_diagnoses", F.col("num_diagnoses"))
    aggs = []
    names = []
    for c in num:
        aggs.append(F.avg(c).alias(f"mean__{c}"))
        names.append(("mean", c))
    for c in rates:
        aggs.append(F.avg(c).alias(f"rate__{c}"))
        names.append(("rate", c))
    one = src.agg(*aggs)
    arr = F.array(
        *[
            F.struct(F.lit(m).alias("metric"), F.lit(k).alias("key"), F.col(f"{m}__{k}").cast("double").alias("value"))
            for m, k in names
        ]
    )
    medians = column_quantiles(df, num, [0.5]).select(
        F.lit("median").alias("metric"), F.col("column_name").alias("key"), F.col("q")[0].alias("value"))
    scalars = one.select(F.inline(arr)).unionByName(medians)
    cats = {
        "count_gender": "gender",
        "count_age_group": "age_group",
        "count_risk_level": "risk_level",
        "count_utilization": "utilization_category",
    }
    long = df.select(*[F.col(c).cast("string").alias(m) for m, c in cats.items()]).unpivot(
        [], list(cats), "metric", "key"
    )
    counts = (
        long.where(F.col("key").isNotNull())
        .groupBy("metric", "key")
        .agg(F.count(F.lit(1)).cast("double").alias("value"))
    )
    eth = df.where(F.col("ethnicity").isNotNull()).groupBy(F.col("ethnicity").alias("key")).agg(
        F.count(F.lit(1)).alias("n")
    )
    eth = top_k(eth, [], "key", "n", 5).select(
        F.lit("count_ethnicity").alias("metric"), "key", F.col("n").cast("double").alias("value")
    )
    lab = label_counts(df).where(F.col("label").isNotNull())
    lab = top_k(lab, [], "label", "patients", 10).select(
        F.lit("count_label").alias("metric"), F.col("label").alias("key"),
        F.col("patients").cast("double").alias("value"),
    )
    return scalars.unionByName(counts).unionByName(eth).unionByName(lab)


def category_counts(df: DataFrame) -> DataFrame:
    """Patients and percentage per label, with the total and mean set size."""
    tot = df.agg(F.count(F.lit(1)).alias("total_patients"),
                 F.avg(F.size("diagnoses")).alias("mean_labels"))
    lab = label_counts(df)
    w = Window.orderBy(F.desc("patients"), F.asc("label"))
    # tot is one row: attach it with a keyed join on a constant.
    j = lab.withColumn("_k", F.lit(0)).join(tot.withColumn("_k", F.lit(0)), "_k").drop("_k")
    return j.select(
        "label", "patients",
        (F.col("patients") * 100.0 / F.col("total_patients")).alias("pct"),
        "total_patients", "mean_labels",
        F.row_number().over(w).cast("int").alias("rank"),
    )


def combination_shares(df: DataFrame, col: str = "diagnoses") -> DataFrame:
    """Share of rows holding each exact non-empty set; empty sets count in
    the denominator only."""
    g = df.groupBy(F.col(col).alias("combo")).agg(F.count(F.lit(1)).alias("patients"))
    total = df.agg(F.count(F.lit(1)).alias("_all"))  # one row
    return g.where(F.size("combo") > 0).crossJoin(F.broadcast(total)).select(
        "combo", "patients", (F.col("patients") / F.col("_all")).alias("share"))


def marginal_prevalence(shares: DataFrame) -> DataFrame:
    """Per label, the summed share of combinations containing it."""
    per = shares.select(F.explode(F.array_distinct("combo")).alias("label"), "share").groupBy("label").agg(
        F.sum("share").alias("prevalence")
    )
    tot = shares.agg(F.coalesce(F.sum("share"), F.lit(0.0)).alias("total_share"))
    j = per.withColumn("_k", F.lit(0)).join(tot.withColumn("_k", F.lit(0)), "_k").drop("_k")
    return j.select(
        "label", "prevalence", "total_share",
        (F.abs(F.col("total_share") - 1.0) <= 0.01).alias("valid"),
    )


def top_values(df: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent ethnicity, insurance, label and label-set values."""
    parts = [
        df.select(F.lit("ethnicity").alias("what"), F.col("ethnicity").alias("value")),
        df.select(F.lit("insurance").alias("what"), F.col("insurance").alias("value")),
        df.select(F.lit("label").alias("what"), F.explode("diagnoses").alias("value")),
        df.select(F.lit("combo").alias("what"), F.array_join("diagnoses", "+").alias("value")),
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    g = u.where(F.col("value").isNotNull()).groupBy("what", "value").agg(F.count(F.lit(1)).alias("n"))
    g = g.withColumn("_tot", F.sum("n").over(Window.partitionBy("what")))
    t = top_k(g, ["what"], "value", "n", k)
    return t.select("what", F.col("rank").cast("int").alias("rank"), "value", "n",
                    (F.col("n") / F.col("_tot")).alias("share"))


def table_profile(df: DataFrame, top_columns: int = 5, top_n: int = 5) -> DataFrame:
    """Generic profile as (column_name, stat, value_text, value) rows, with exact quartiles."""
    from pyspark.sql.types import NumericType, StringType

    fields = df.schema.fields
    numeric = [f.name for f in fields if isinstance(f.dataType, NumericType)]
    text = [f.name for f in fields if isinstance(f.dataType, StringType)][:top_columns]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"nulls__{f.name}"))
    for c in numeric:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"count__{c}"), F.avg(v).alias(f"mean__{c}"),
            F.stddev_samp(v).alias(f"std__{c}"), F.min(v).alias(f"min__{c}"),
            F.max(v).alias(f"max__{c}"),
        ]
    one = df.agg(*aggs)
    items = [
        F.struct(F.lit("*").alias("column_name"), F.lit("rows").alias("stat"),
                 F.lit(None).cast("string").alias("value_text"), F.col("__rows").cast("double").alias("value")),
        F.struct(F.lit("*").alias("column_name"), F.lit("columns").alias("stat"),
                 F.lit(None).cast("string").alias("value_text"), F.lit(float(len(fields))).alias("value")),
    ]
    for c in numeric:
        for s in ["count", "mean", "std", "min", "max"]:
            items.append(F.struct(F.lit(c).alias("column_name"), F.lit(s).alias("stat"),
                                  F.lit(None).cast("string").alias("value_text"),
                                  F.col(f"{s}__{c}").cast("double").alias("value")))
    for f in fields:
        items.append(
            F.struct(F.lit(f.name).alias("column_name"), F.lit("nulls").alias("stat"),
                     F.lit(None).cast("string").alias("value_text"),
                     F.col(f"nulls__{f.name}").cast("double").alias("value"))
        )
    stacked = one.select(F.inline(F.array(*items))).toDF("column_name", "stat", "value_text", "value")
    stacked = stacked.where((F.col("stat") != "nulls") | (F.col("value") > 0))
    if numeric:
        quartiles = F.array(*[F.struct(F.lit(s).alias("stat"), F.lit(None).cast("string").alias("value_text"), F.col("q")[i].alias("value"))
                              for i, s in enumerate(["q1", "median", "q3"])])
        stacked = stacked.unionByName(column_quantiles(df, numeric, [0.25, 0.5, 0.75]).select("column_name", F.inline(quartiles)))
    if text:
        long = df.select(*[F.col(c) for c in text]).unpivot([], text, "column_name", "value_text")
        g = long.where(F.col("value_text").isNotNull()).groupBy("column_name", "value_text").agg(
            F.count(F.lit(1)).alias("n")
        )
        t = top_k(g, ["column_name"], "value_text", "n", top_n).select(
            "column_name", F.lit("top").alias("stat"), "value_text", F.col("n").cast("double").alias("value")
        )
        stacked = stacked.unionByName(t)
    return stacked


def histogram(df: DataFrame, columns=("age", "hospital_los_days", "icu_los_days"), bins: int = 20) -> DataFrame:
    """Equal-width bins per (dataset, column) with counts and densities.

    Input: (dataset, <columns>). The per-column range table is one row per
    (dataset, column), so it is broadcast; every bin is present."""
    long = df.select("dataset", *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        ["dataset"], list(columns), "column_name", "v"
    ).where(F.col("v").isNotNull() & ~F.isnan("v"))
    rng = long.groupBy("dataset", "column_name").agg(
        F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("total")
    ).withColumn("width", (F.col("hi") - F.col("lo")) / bins)
    j = long.join(F.broadcast(rng), ["dataset", "column_name"])
    lo, w = F.col("lo"), F.col("width")
    raw = F.floor((F.col("v") - lo) / w).cast("int") + 1
    b0 = F.when(w == 0, F.lit(1)).otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(bins)))
    j = j.withColumn("bin", b0)
    # Correct float rounding at bin edges against the exact edge formula.
    edge_hi = lo + F.col("bin") * w
    edge_lo = lo + (F.col("bin") - 1) * w
    j = j.withColumn(
        "bin",
        F.when(w == 0, F.col("bin"))
        .when((F.col("v") >= edge_hi) & (F.col("bin") < bins), F.col("bin") + 1)
        .when((F.col("v") < edge_lo) & (F.col("bin") > 1), F.col("bin") - 1)
        .otherwise(F.col("bin")),
    )
    counts = j.groupBy("dataset", "column_name", "bin").agg(F.count(F.lit(1)).alias("n"))
    bins_df = rng.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    grid = rng.withColumn("_k", F.lit(0)).join(F.broadcast(bins_df.withColumn("_k", F.lit(0))), "_k").drop("_k")
    out = grid.join(counts, ["dataset", "column_name", "bin"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return out.select(
        "dataset", "column_name", "bin",
        (lo + (F.col("bin") - 1) * w).alias("bin_lo"),
        (lo + F.col("bin") * w).alias("bin_hi"),
        n.alias("n"),
        F.when(w == 0, F.lit(None).cast("double")).otherwise(n / (F.col("total") * w)).alias("density"),
    )


def correlation_pairs(columns: list[str]) -> list[tuple[str, str]]:
    return [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]


def pairwise_pearson(df: DataFrame, columns: list[str]) -> DataFrame:
    """(col_a, col_b, n, r) for every pair a before b, over rows where both
    are present (NaN counts as missing); r is null below two rows or when
    either side is constant over those rows.

    Pairwise-complete sums for all pairs come from one Gram matrix of the
    vector [x, m, x*x] per row, where m marks a present value and x is the
    value (0 when missing): e.g. the count of rows with both a and b is
    sum(m_a m_b) and the sum of a over those rows is sum(x_a m_b). MLlib
    builds that matrix in one pass with tree aggregation; it is (3 columns)^2
    numbers, independent of the row count. Columns are shifted by their
    means first (a shift leaves r unchanged) to keep precision."""
    import math

    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation, Summarizer

    cols = list(columns)
    pairs = correlation_pairs(cols)
    spark = df.sparkSession
    schema = "col_a string, col_b string, n bigint, r double"
    if not pairs:
        return spark.createDataFrame([], schema)
    x = {c: F.col(c).cast("double") for c in cols}
    clean = df.select(*[F.when(x[c].isNull() | F.isnan(x[c]), F.lit(None).cast("double")).otherwise(x[c]).alias(c)
                        for c in cols])
    means = clean.agg(*[F.avg(c).alias(c) for c in cols]).first()
    shift = {c: float(means[c]) if means[c] is not None else 0.0 for c in cols}
    d = len(cols)
    parts = []
    for i, c in enumerate(cols):
        parts.append(F.coalesce(F.col(c) - shift[c], F.lit(0.0)).alias(f"x{i}"))
    for i, c in enumerate(cols):
        parts.append(F.col(c).isNotNull().cast("double").alias(f"m{i}"))
    for i, c in enumerate(cols):
        parts.append(F.coalesce((F.col(c) - shift[c]) * (F.col(c) - shift[c]), F.lit(0.0)).alias(f"q{i}"))
    names = [f"{k}{i}" for k in "xmq" for i in range(d)]
    vec = VectorAssembler(inputCols=names, outputCol="v").transform(clean.select(*parts)).select("v")
    summary = vec.select(Summarizer.metrics("mean", "variance", "count").summary(F.col("v")).alias("s")).first()["s"]
    n_rows = int(summary["count"])
    if n_rows == 0:
        return spark.createDataFrame([(a, b, 0, None) for a, b in pairs], schema)
    mean = [float(v) for v in summary["mean"].toArray()]
    sd = [math.sqrt(max(v, 0.0)) for v in summary["variance"].toArray()]
    corr = Correlation.corr(vec, "v").first()[0].toArray() if n_rows > 1 else None

    def gram(i, j):
        """sum over rows of v_i v_j, from the moments."""
        cov = 0.0
        if corr is not None and sd[i] > 0 and sd[j] > 0 and not math.isnan(corr[i][j]):
            cov = corr[i][j] * sd[i] * sd[j] * (n_rows - 1)
        return cov + n_rows * mean[i] * mean[j]

    out = []
    for ia, a in enumerate(cols):
        for ib in range(ia + 1, d):
            b = cols[ib]
            n = gram(d + ia, d + ib)
            sa, sb = gram(ia, d + ib), gram(d + ia, ib)
            saa, sbb = gram(2 * d + ia, d + ib), gram(d + ia, 2 * d + ib)
            sab = gram(ia, ib)
            nn = int(round(n))
            r = None
            if nn >= 2:
                vaa, vbb = saa - sa * sa / n, sbb - sb * sb / n
                if vaa > 1e-9 * saa and vbb > 1e-9 * sbb:
                    r = float(max(-1.0, min(1.0, (sab - sa * sb / n) / math.sqrt(vaa * vbb))))
            out.append((a, b, nn, r))
    return spark.createDataFrame(out, schema)


def safe_r(sxy: Column, sxx: Column, syy: Column, n: Column) -> Column:
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when((n >= 2) & (sxx > 0) & (syy > 0), r)


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    return pairwise_pearson(df, columns)


def batch_statistics(df: DataFrame) -> DataFrame:
    """Per generated batch: size, age moments, rates, gender counts, mean
    stays and generated versus requested percentage."""
    g = df.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("requested").cast("int").alias("requested"),
        F.avg("age").alias("age_mean"),
        F.stddev_samp("age").alias("age_std"),
        F.avg("mortality").alias("mortality_rate"),
        F.avg("has_icu_stay").alias("icu_rate"),
        F.count_if(F.col("gender") == "f").alias("female"),
        F.count_if(F.col("gender") == "m").alias("male"),
        F.count_if(~F.coalesce(F.col("gender").isin("f", "m"), F.lit(False))).alias("unknown"),
        F.avg("hospital_los_days").alias("hospital_los_mean"),
        F.avg("icu_los_days").alias("icu_los_mean"),
    )
    return g.select(
        "batch_id", "rows", "requested",
        F.try_divide(F.col("rows") * 100.0, F.col("requested")).alias("generated_pct"),
        "age_mean", "age_std", "mortality_rate", "icu_rate", "female", "male", "unknown",
        "hospital_los_mean", "icu_los_mean",
    )
