"""Running totals and exact quantiles of columns of any size.

Rows are first counted per distinct value; the values are then cut into ranges,
so no task sorts, and no buffer holds, a whole column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def cumulative_sums(df: DataFrame, part_cols: Sequence[str], order_col: str, sum_cols: Sequence[str],
                    rows_per_range: int = 200_000) -> DataFrame:
    """Running totals of sum_cols in order_col order within each partition.

    Partitions are cut into value ranges at approximate quantiles (equal values
    share a range), as many as the largest partition needs. Range totals give
    each range its starting offset, and the window runs inside one range only."""
    part, v = list(part_cols), F.col(order_col)
    largest = df.groupBy(*part).count().agg(F.max("count")).first()[0] or 0
    ranges = 2 + largest // rows_per_range
    probs = [i / ranges for i in range(1, ranges)]
    cuts = df.groupBy(*part).agg(F.percentile_approx(order_col, probs, 10 * ranges).alias("_cuts"))
    # One row per partition (here: per compared column), so small enough to broadcast.
    d = df.join(F.broadcast(cuts), part)
    d = d.withColumn("_b", F.size(F.filter(F.col("_cuts"), lambda c: c < v))).drop("_cuts")
    tot = d.groupBy(*part, "_b").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    before = Window.partitionBy(*part).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offs = tot.select(*part, "_b", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                      for c in sum_cols])
    d = d.join(offs, [*part, "_b"])
    w = Window.partitionBy(*part, "_b").orderBy(v).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return d.withColumns({f"cum_{c}": F.col(f"_o_{c}") + F.sum(c).over(w) for c in sum_cols}).drop(
        "_b", *[f"_o_{c}" for c in sum_cols])


def counted_quantiles(counted: DataFrame, part_cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """part_cols and q, the exact quantiles of each group of counted (part_cols,
    v, n: how often v occurs). Between two ranks they are interpolated."""
    part = list(part_cols)
    known = counted.where(F.col("v").isNotNull())
    total = known.groupBy(*part).agg(F.sum("n").alias("_all"))
    ranked = cumulative_sums(known, part, "v", ["n"]).join(F.broadcast(total), part)
    sides = []
    for i, p in enumerate(probs):
        place = F.lit(float(p)) * (F.col("_all") - 1)
        sides += [F.min(F.when(F.col("cum_n") > F.floor(place), F.col("v"))).alias(f"_lo{i}"),
                  F.min(F.when(F.col("cum_n") > F.ceil(place), F.col("v"))).alias(f"_hi{i}"),
                  F.max(place - F.floor(place)).alias(f"_f{i}")]
    found = [F.when(F.col(f"_f{i}") == 0, F.col(f"_lo{i}")).otherwise(
        (1 - F.col(f"_f{i}")) * F.col(f"_lo{i}") + F.col(f"_f{i}") * F.col(f"_hi{i}")) for i in range(len(probs))]
    return ranked.groupBy(*part).agg(*sides).select(*part, F.array(*found).alias("q"))


def column_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """column_name and q, the exact quantiles of each numeric column's non-null
    values; a column without values has nulls."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot([], list(columns), "column_name", "v")
    counted = materialize(long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n")))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    found = names.join(counted_quantiles(counted, ["column_name"], probs), "column_name", "left")
    return found.withColumn("q", F.coalesce("q", F.array(*[F.lit(None).cast("double")] * len(probs))))
