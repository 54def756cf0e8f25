"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Components are rounded down to multiples of 1 / `scale`, so all sums and
distances are exact integers and the result does not depend on how the rows are
dealt out. Every part position has a codebook of its own, which starts from the
vectors of least id and is improved by k-means. Each task builds metric trees
over blocks of its vectors once and stores them; a round then sends the balls of
every tree down the codebook, and only sums and counts per entry come back.

Vectors that are null, or hold a null or non-finite component, are dropped.
Components beyond +-LIMIT / scale count as that limit. All other vectors need
one length that can be cut into `parts`; anything else is an error. With fewer
vectors than entries a codebook is shorter, and an empty table gives no codes.
Null ids come after all others, and equal ids each get a code. Other columns
pass through.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import schema_with, with_columns
from .metric_trees import MetricTree, build_tree, ranges
from .storage import stored

BLOCK = 8192  # vectors of one set of trees
LIMIT = 1 << 26  # keeps squared distances of up to 256 components a part within 64 bits


def usable(vectors: DataFrame, column: str) -> DataFrame:
    return vectors.where(F.col(column).isNotNull() & ~F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))


def whole_parts(vectors, parts: int, scale: int) -> np.ndarray:
    """Integer components as an array of (vector, part, component)."""
    data = np.stack(vectors).astype(float)
    if not data.shape[1] or data.shape[1] % parts:
        raise ValueError(f"vectors of {data.shape[1]} components cannot be cut into {parts} equal parts")
    return np.clip(np.floor(data * scale), -LIMIT, LIMIT).astype(np.int64).reshape(len(data), parts, -1)


def plant(vectors: DataFrame, column: str, parts: int, scale: int) -> DataFrame:
    """One row for each block of vectors: the other columns as an Arrow stream, and a tree for every part."""

    def run(batches):
        for batch in batches:
            for first in range(0, len(batch), BLOCK):
                block = batch.slice(first, BLOCK)
                rest, sink = block.drop_columns([column]), pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rest.schema) as writer:
                    writer.write_batch(rest)
                data = whole_parts(block.column(column).to_numpy(zero_copy_only=False), parts, scale)
                trees = [build_tree(data[:, p]).pack() for p in range(parts)]
                yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary()), pa.array([trees], pa.list_(pa.binary()))], ["rest", "trees"])

    return stored(vectors.mapInArrow(run, "rest binary, trees array<binary>"), "vector-trees")


def improved(forest: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks (part, entry, component) after one round of k-means: every entry
    becomes the rounded-down mean of its parts; unused entries stay."""

    def run(batches):
        sums, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for trees in batch.column(0).to_pylist():
                for p, packed in enumerate(trees):
                    tree = MetricTree.unpack(packed)
                    (balls, owners), (points, nearest) = tree.assign(codebooks[p])
                    np.add.at(sums[p], owners, tree.total[balls])
                    np.add.at(counts[p], owners, tree.span[balls, 1] - tree.span[balls, 0])
                    np.add.at(sums[p], nearest, tree.points[points])
                    np.add.at(counts[p], nearest, 1)
        part, entry, place = np.indices(codebooks.shape).reshape(3, -1)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (part, entry, place, sums.ravel(), counts[part, entry])], ["part", "entry", "place", "total", "count"])

    added = forest.select("trees").mapInArrow(run, "part long, entry long, place long, total long, count long").groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("count").alias("count"))
    after = codebooks.copy()
    for part, entry, place, total, count in added.where("count > 0").collect():  # one row for each number in the codebooks
        after[part, entry, place] = total // count
    return after


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096, vec_id: str = "vec_id", column: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """vectors with column `code` (an entry number for each part) and `error` (the
    squared distance to those entries, in units of 1 / scale) in place of the
    vector, and the codebooks as an integer array (part, entry, component)."""
    kept = usable(vectors, column)
    first = kept.orderBy(F.asc_nulls_last(vec_id), column).select(F.col(column).cast("array<double>")).limit(entries).collect()
    schema = schema_with(vectors, {"code": "array<int>", "error": "bigint"}, without=(column,))
    if not first:
        return vectors.sparkSession.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64)
    codebooks = whole_parts([r[0] for r in first], parts, scale).swapaxes(0, 1).copy()
    forest = plant(kept, column, parts, scale)
    for _ in range(rounds):
        codebooks = improved(forest, codebooks)

    def encode(batches):
        for batch in batches:
            for rest, trees in zip(batch.column(0), batch.column(1).to_pylist()):
                block = pa.ipc.open_stream(rest.as_buffer()).read_next_batch()
                code, error = np.zeros((len(block), parts), np.int32), np.zeros(len(block), np.int64)
                for p, packed in enumerate(trees):
                    tree = MetricTree.unpack(packed)
                    (balls, owners), (points, nearest) = tree.assign(codebooks[p])
                    spans = tree.span[balls]
                    at = np.concatenate((ranges(spans), points))
                    entry = np.concatenate((np.repeat(owners, spans[:, 1] - spans[:, 0]), nearest))
                    code[tree.order[at], p] = entry
                    error[tree.order[at]] += ((tree.points[at] - codebooks[p][entry]) ** 2).sum(1)
                codes = pa.ListArray.from_arrays(np.arange(0, code.size + 1, parts, dtype=np.int32), pa.array(code.ravel()))
                yield with_columns(block, {"code": codes, "error": pa.array(error)})

    return forest.mapInArrow(encode, schema), codebooks
