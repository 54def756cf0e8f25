"""Distance from each row of one table to the closest row of another.

The target rows are cut into cells by a k-d tree: each cell is halved at the
median of the column that two groups describe best, so the number of cells grows
with the table while a cell keeps its size. A flag splits into two groups without
any spread, so the boxes around the cells become tight. Every query first searches the cell whose bounding box is
nearest, which gives it a distance to beat, and then only those cells whose box
is nearer than that. Within a cell the same splits, down to small blocks, decide
which rows are compared at all. So the rows compared per query depend on how
dense the data are around it, not on the size of the table.

The approximate form stops after the first few cells; each distance it returns
is a true distance to a target row, never less than the exact one.

The splits come from a bounded sample, and the driver holds one bounding box per
CELL_ROWS target rows. Identical rows are searched once on both sides, so copies
never fill a cell, and the queries of a crowded cell are dealt to several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root, materialize
from .ranks import counted_quantiles

CELL_ROWS = 50_000  # target rows of a cell, about
BLOCK_ROWS = 512  # target rows of a block within a cell, at most
QUERY_ROWS = 50_000  # queries of a cell that one task takes, about
SAMPLE_ROWS = 100_000  # rows that the splits into cells are taken from, about


def _filled(column: str) -> Column:
    """The value as a double; nulls and NaN count as 0."""
    x = F.col(column).cast("double")
    return F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(x)


def standardize_both(real: DataFrame, other: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame, list[str]]:
    """Both sides' columns scaled by the real side's mean and population std (a
    zero std scales by 1), with the real side's columns `keep` beside them."""
    names = [f"x{i}" for i in range(len(cols))]
    stats = real.agg(*[F.avg(_filled(c)).alias(f"m{n}") for c, n in zip(cols, names)], *[F.stddev_pop(_filled(c)).alias(f"s{n}") for c, n in zip(cols, names)]).first()
    scaled = [((_filled(c) - F.lit(stats[f"m{n}"] or 0.0)) / F.lit(stats[f"s{n}"] or 1.0)).alias(n) for c, n in zip(cols, names)]
    return real.select(*keep, *scaled), other.select(*scaled), names


def _vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def column_to_split(values: np.ndarray) -> int:
    """The column whose squared deviations fall most when its rows are parted at the mean."""
    away = values - values.mean(0)
    above = away > 0
    n, total = above.sum(0), np.where(above, away, 0).sum(0)
    rest = len(values) - n
    gain = np.where((n > 0) & (rest > 0), total**2 * len(values) / np.maximum(n * rest, 1), 0)
    return int((gain if gain.any() else values.max(0) - values.min(0)).argmax())


def split_into_cells(data: np.ndarray, size: float) -> tuple[np.ndarray, ...]:
    """Splits of data into cells of at most `size` rows, as arrays (column, value, lower, upper).
    Rows up to the value go to the lower branch. A branch is another split, or ~cell."""
    splits, cells = [], 0

    def grow(rows: np.ndarray) -> int:
        nonlocal cells
        values = data[rows]
        column = column_to_split(values) if len(rows) > size else 0
        if len(rows) > size and (spread := values[:, column]).min() < spread.max():
            middle = np.median(spread)
            cut = middle if middle < spread.max() else spread[spread < middle].max()
            at = len(splits)
            splits.append(None)
            splits[at] = (column, cut, grow(rows[spread <= cut]), grow(rows[spread > cut]))
            return at
        cells += 1
        return ~(cells - 1)

    grow(np.arange(len(data)))
    columns = list(zip(*splits)) or [(), (), (), ()]
    return tuple(np.array(c, t) for c, t in zip(columns, (int, float, int, int)))


def cell_of(splits: tuple[np.ndarray, ...], rows: np.ndarray) -> np.ndarray:
    column, value, lower, upper = splits
    at = np.full(len(rows), 0 if len(column) else -1)
    while len(moving := np.flatnonzero(at >= 0)):
        split = at[moving]
        at[moving] = np.where(rows[moving, column[split]] <= value[split], lower[split], upper[split])
    return ~at


def box_distances(rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from every row to every box."""
    total = np.zeros((len(rows), len(low)))
    for c in range(rows.shape[1]):
        x = rows[:, c, None]
        total += np.maximum(np.maximum(low[:, c] - x, x - high[:, c]), 0) ** 2
    return total


def closest_in_cell(target: np.ndarray, queries: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, int]:
    """The least squared distance of each query to a target row, or its bound if
    that is less, and the number of pairs compared."""
    cells = cell_of(split_into_cells(target, BLOCK_ROWS), target)
    order = np.argsort(cells, kind="stable")
    target, starts = target[order], np.flatnonzero(np.diff(cells[order], prepend=-1))
    ends = np.append(starts[1:], len(target))
    low, high = np.minimum.reduceat(target, starts), np.maximum.reduceat(target, starts)
    best, pairs = bound.copy(), 0

    def compare(block: int, asking: np.ndarray) -> None:
        nonlocal pairs
        rows, asked = target[starts[block] : ends[block]], queries[asking]
        near = ((rows**2).sum(1) - 2 * asked @ rows.T).argmin(1)
        # Taken anew from the differences, so that an equal row has distance 0.
        best[asking] = np.minimum(best[asking], ((asked - rows[near]) ** 2).sum(1))
        pairs += len(asking) * len(rows)

    for first in range(0, len(queries), 2000):
        some = np.arange(first, min(first + 2000, len(queries)))
        away = box_distances(queries[some], low, high)
        nearest = away.argmin(1)
        for block in np.unique(nearest):
            compare(block, some[(nearest == block) & (away[:, block] < best[some])])
        away[np.arange(len(some)), nearest] = np.inf
        for block in np.argsort(away.min(0)):
            asking = some[away[:, block] < best[some]]
            if len(asking):
                compare(block, asking)
    return best, pairs


def closest_distances(target: DataFrame, queries: DataFrame, exact: bool = True, cells: int = 4) -> DataFrame:
    """queries (id, v) with dcr, the distance to the closest row of target (v), and
    `pairs` compared for it; without target rows there are none. Not exact: only the nearest `cells` are searched."""
    distinct = materialize(target.select("v").distinct())
    count = distinct.count()
    if not count:
        return queries.select("id", F.lit(None).cast("double").alias("dcr"), F.lit(0).cast("bigint").alias("pairs"))
    share = min(1.0, SAMPLE_ROWS / count)
    chosen = F.pmod(F.xxhash64("v"), F.lit(1 << 30)) < share * (1 << 30)
    sample = np.array([r["v"] for r in distinct.where(chosen).collect()]) if count > CELL_ROWS else np.zeros((1, 1))
    splits = split_into_cells(sample, CELL_ROWS * share)

    def place(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(cell_of(splits, _vectors(batch.column(0)))), batch.column(0)], ["cell", "v"])

    placed = materialize(distinct.mapInArrow(place, "cell bigint, v array<double>"))
    width = len(distinct.first()["v"])
    edges = placed.groupBy("cell").agg(F.array(*[F.min(F.col("v")[i]) for i in range(width)]).alias("low"), F.array(*[F.max(F.col("v")[i]) for i in range(width)]).alias("high")).collect()
    names, low, high = np.array([r["cell"] for r in edges]), np.array([r["low"] for r in edges]), np.array([r["high"] for r in edges])

    def visits(first: int, last: int | None):
        """(cell, id, bound, v) for the first to last nearest cells of each query that are nearer than its bound."""
        def run(batches):
            for batch in batches:
                for i in range(0, len(batch), 1000):
                    part = batch.slice(i, 1000)
                    bound = part.column(1).to_numpy()
                    away = box_distances(_vectors(part.column(2)), low, high)
                    rank = np.argsort(np.argsort(away, axis=1, kind="stable"), axis=1)
                    row, cell = np.nonzero((rank >= first) & (rank < (last or len(names))) & (away < bound[:, None]))
                    yield pa.RecordBatch.from_arrays([pa.array(names[cell]), *(part.column(c).take(pa.array(row)) for c in range(3))], ["cell", "id", "bound", "v"])

        return run

    def search(asking: DataFrame, first: int, last: int | None) -> DataFrame:
        asked = materialize(asking.select("id", "bound", "v").mapInArrow(visits(first, last), "cell bigint, id bigint, bound double, v array<double>"))
        parts = F.broadcast(asked.groupBy("cell").agg(F.ceil(F.count("*") / QUERY_ROWS).alias("parts")))  # one row a cell
        left = placed.join(parts, "cell").select("cell", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"), "v")
        right = asked.join(parts, "cell").select("cell", F.pmod("id", "parts").alias("part"), "id", "bound", "v")

        def meet(rows: pa.Table, queries: pa.Table) -> pa.Table:
            if not len(rows) or not len(queries):
                return pa.table({"id": pa.array([], pa.int64()), "best": pa.array([], pa.float64()), "pairs": pa.array([], pa.int64())})
            best, pairs = closest_in_cell(_vectors(rows["v"]), _vectors(queries["v"]), queries["bound"].to_numpy())
            return pa.table({"id": queries["id"], "best": best, "pairs": np.append(pairs, np.zeros(len(best) - 1, np.int64))})

        found = left.groupBy("cell", "part").cogroup(right.groupBy("cell", "part")).applyInArrow(meet, "id bigint, best double, pairs bigint")
        best = found.groupBy("id").agg(F.min("best").alias("best"), F.sum("pairs").alias("more"))
        return materialize(asking.join(best, "id", "left").select(
            "id", "v", F.least("bound", F.coalesce("best", "bound")).alias("bound"), (F.col("pairs") + F.coalesce("more", F.lit(0))).alias("pairs")))

    asking = queries.select("id", "v", F.lit(float("inf")).alias("bound"), F.lit(0).cast("bigint").alias("pairs"))
    asking = search(asking, 0, 1)
    if len(names) > 1:
        asking = search(asking, 1, None if exact else cells)
    return asking.select("id", F.sqrt("bound").alias("dcr"), "pairs")


def dcr_per_row(real: DataFrame, synth: DataFrame, cols: Sequence[str], exact: bool = True) -> DataFrame:
    """One row per distinct synthetic vector: (_w multiplicity, dcr, pairs)."""
    checkpoint_root(real.sparkSession)
    rz, sz, names = standardize_both(materialize(real.select(*cols)), synth, cols)
    counted = sz.select(F.array(*names).alias("v")).groupBy("v").agg(F.count("*").alias("_w"))
    counted = materialize(counted.withColumn("id", F.monotonically_increasing_id()))
    return counted.select("id", "_w").join(closest_distances(rz.select(F.array(*names).alias("v")), counted, exact), "id").drop("id")


def summarize(per_row: DataFrame) -> DataFrame:
    """n_synth, weighted mean, median (middle pair averaged) and population std."""
    counted = materialize(per_row.groupBy(F.lit("dcr").alias("what"), F.col("dcr").alias("v")).agg(F.sum("_w").alias("n")))
    N = F.sum("n")
    mean = F.sum(F.col("n") * F.col("v")) / N
    msq = F.sum(F.col("n") * F.col("v") * F.col("v")) / N
    one = counted.agg(
        F.lit("dcr").alias("what"), N.cast("bigint").alias("n_synth"), mean.alias("dcr_mean"),
        F.sqrt(F.greatest(msq - mean * mean, F.lit(0.0))).alias("dcr_std"))
    median = counted_quantiles(counted, ["what"], [0.5]).select("what", F.col("q")[0].alias("dcr_median"))
    return one.join(median, "what", "left").select("n_synth", "dcr_mean", "dcr_median", "dcr_std")


def closest_record(real: DataFrame, synth: DataFrame, cols: Sequence[str], exact: bool = True) -> DataFrame:
    return summarize(dcr_per_row(real, synth, cols, exact))
