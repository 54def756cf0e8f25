"""Seeded sampling, ranking and id assignment without a single-task sort.

A seeded choice ranks rows by a keyed uniform draw. Because the draw is
uniform, equal-width buckets of it hold about the same number of rows, so a
global rank is: count rows per bucket (a small table), turn the counts into
running offsets, then rank inside each bucket with a window. No task ever
sorts more than one bucket, even when one group holds a third of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import draws
from ..functions import exprs as X
from ..functions import vocab
from ..session import checkpoint_root, materialize

DEFAULT_BUCKETS = 4096


def rank_by_uniform(
    df: DataFrame,
    u_col: str,
    group_cols: Sequence[str] = (),
    tie_cols: Sequence[str] = (),
    buckets: int = DEFAULT_BUCKETS,
    rank_col: str = "rank",
    limit_col: str | None = None,
) -> DataFrame:
    """1-based rank within each group, ordered by (u, ties).

    If limit_col names a per-row upper bound, buckets wholly above it are
    dropped before the window, so only rows that can make the cut are ranked.
    """
    g = list(group_cols)
    d = df.withColumn("_b", draws.bucket_of(F.col(u_col), buckets))
    counts = d.groupBy(*g, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*g, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    j = d.join(offsets, [*g, "_b"])
    if limit_col is not None:
        j = j.where(F.col("_off") < F.col(limit_col))
    w = Window.partitionBy(*g, "_b").orderBy(F.col(u_col), *[F.col(c) for c in tie_cols])
    return j.withColumn(rank_col, (F.col("_off") + F.row_number().over(w)).cast("bigint")).drop("_b", "_off")


def sample_exact(df: DataFrame, n: int, seed: int, key_cols: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exactly min(n, rows) distinct rows, each equally likely, chosen by seed.

    The choice depends only on the seed and the key values, so it is the
    same whatever the partitioning."""
    cols = df.columns
    d = df.withColumn("_u", draws.uniform(seed, "sample", list(key_cols))).withColumn("_lim", F.lit(int(n)))
    r = rank_by_uniform(d, "_u", (), key_cols, buckets, "_r", limit_col="_lim")
    return r.where(F.col("_r") <= n).select(*cols)


def resample_to_size(df: DataFrame, n: int, seed: int, key_cols: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exactly n rows: sample_exact when the table is large enough, else n
    uniform draws with replacement. Rows get a dense index 1..N by a seeded
    rank; the draws are spark.range(n) mapped to indexes and equi-joined."""
    total = df.count()
    if total == 0 or n <= 0:
        return df.limit(0)
    if n <= total:
        return sample_exact(df, n, seed, key_cols, buckets)
    cols = df.columns
    d = df.withColumn("_u", draws.uniform(seed, "index", list(key_cols)))
    indexed = rank_by_uniform(d, "_u", (), key_cols, buckets, "_idx").drop("_u")
    spark = df.sparkSession
    picks = spark.range(n).select(
        (F.floor(draws.uniform(seed, "draw", [F.col("id")]) * total) + 1).cast("bigint").alias("_idx")
    )
    return picks.join(indexed, "_idx").select(*cols)


def shuffle_within_group(df: DataFrame, seed: int, group_col: str = "age_group", value_col: str = "age",
                         key_col: str = "patient_id", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Permute one column's values among rows of the same group.

    Rows are ranked twice within the group by two independent keyed draws;
    the value at rank r of the second order moves to the row at rank r of the
    first. Each group keeps its multiset of values. A null group keeps its
    values."""
    cols = df.columns
    keyed = df.where(F.col(group_col).isNotNull())
    receivers = rank_by_uniform(
        keyed.drop(value_col).withColumn("_u", draws.uniform(seed, "receive", [F.col(key_col)])),
        "_u", [group_col], [key_col], buckets, "_r",
    ).drop("_u")
    givers = rank_by_uniform(
        keyed.select(group_col, key_col, value_col).withColumn("_u", draws.uniform(seed, "give", [F.col(key_col)])),
        "_u", [group_col], [key_col], buckets, "_r",
    ).select(group_col, "_r", value_col)
    moved = receivers.join(givers, [group_col, "_r"]).select(*cols)
    return moved.unionByName(df.where(F.col(group_col).isNull()).select(*cols))


def dense_index(df: DataFrame, order_cols: Sequence, index_col: str = "idx", partitions: int | None = None) -> DataFrame:
    """0-based position of each row in the global order of order_cols.

    Range-partition and sort within partitions, tag rows with
    monotonically_increasing_id (partition id in the high bits, position in
    the low bits), checkpoint so the tags are stable, then add per-partition
    offsets from a table with one row per partition."""
    spark = df.sparkSession
    checkpoint_root(spark)
    p = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ocols = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    tagged = (
        df.repartitionByRange(p, *ocols)
        .sortWithinPartitions(*ocols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_mid"), 33)
    pos = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    counts = tagged.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_p", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    j = tagged.withColumn("_p", part).join(F.broadcast(offsets), "_p")
    return j.withColumn(index_col, (F.col("_off") + pos).cast("bigint")).drop("_p", "_off", "_mid")


def assign_ids(df: DataFrame, prefix: str = "PT", width: int = 6) -> DataFrame:
    """Dense new ids over rows with (source, source_id): record-export rows
    first by id text, then ICU rows by numeric id."""
    order = [
        F.when(F.col("source") == "synthea", 0).otherwise(1),
        F.when(F.col("source") == "mimic", F.col("source_id").cast("bigint")),
        F.col("source_id"),
    ]
    idx = dense_index(df, order, "_i")
    return idx.withColumn("new_id", F.format_string(f"{prefix}%0{width}d", F.col("_i"))).drop("_i")


# --- rebalancing toward a target mix --------------------------------------------


def balance_to_target(df: DataFrame, size: int, seed: int, targets=None, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Rebalance toward a target mix of exact label sets.

    Each target gets quota int(size x share). Its pool is the rows with
    exactly that set, widened to strict supersets when those are too few;
    exact rows fill the quota first. A seeded draw takes up to the quota from each pool (a short pool whole, as
    ids stay unique), rows drawn by several targets are kept once, and the
    remainder up to size is a seeded sample of the rows not yet chosen.
    Pools are decided on per-row expressions against the literal targets and
    a 19-row table of exact counts, so no join pairs patients with targets.
    """
    targets = targets or vocab.TARGET_MIX
    spark = df.sparkSession
    cols = df.columns
    dx = F.col("diagnoses")
    tinfo = []
    exact_flags, super_flags = [], []
    for i, (combo, share) in enumerate(targets):
        c = sorted(combo)
        lit_arr = F.array(*[F.lit(x) for x in c])
        exact_flags.append(F.when(dx == lit_arr, F.lit(i)))
        super_flags.append(
            F.when((F.size(F.array_except(lit_arr, dx)) == 0) & (F.size(dx) > len(c)), F.lit(i))
        )
        tinfo.append((i, int(size * share)))
    d = df.withColumns({
        "_exact": F.array_compact(F.array(*exact_flags)),
        "_super": F.array_compact(F.array(*super_flags)),
    })
    exact_counts = d.select(F.explode("_exact").alias("_t")).groupBy("_t").agg(F.count(F.lit(1)).alias("_ne"))
    quotas = spark.createDataFrame(tinfo, "_t int, _quota int")
    modes = quotas.join(exact_counts, "_t", "left").select(
        "_t", "_quota", (F.coalesce("_ne", F.lit(0)) < F.col("_quota")).alias("_widen")
    )
    ex = d.select(*cols, F.explode("_exact").alias("_t"), F.lit(True).alias("_is_exact"))
    sp = d.select(*cols, F.explode("_super").alias("_t"), F.lit(False).alias("_is_exact"))
    cand = ex.unionByName(sp).join(F.broadcast(modes), "_t")
    cand = cand.where(F.col("_is_exact") | F.col("_widen"))
    u = draws.uniform(seed, "balance", [F.col("_t"), F.col("patient_id")])
    cand = cand.withColumn("_u", F.when(F.col("_is_exact"), u / 2).otherwise(0.5 + u / 2))
    ranked = rank_by_uniform(cand.withColumn("_lim", F.col("_quota")), "_u", ["_t"], ["patient_id"],
                             buckets, "_r", limit_col="_lim")
    chosen = ranked.where(F.col("_r") <= F.col("_quota")).select(*cols).dropDuplicates(["patient_id"])
    chosen = materialize(chosen)
    got = chosen.count()
    if got >= size:
        return sample_exact(chosen, size, seed, ["patient_id"], buckets)
    rest = df.join(chosen.select("patient_id"), "patient_id", "left_anti").select(*cols)
    top = sample_exact(rest, size - got, seed + 1, ["patient_id"], buckets)
    return chosen.unionByName(top)
