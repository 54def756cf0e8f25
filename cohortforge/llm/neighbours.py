"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each table hashes a unit vector by `functions` random projections cut into
slots of one width; vectors with equal slots share a bucket. A query also looks
into neighbouring buckets, in ascending order of the squared distances it would
have to move over their borders, which is the estimated order of success. A
bucket's vectors and the queries that look into it meet in one task, which
streams the vectors past the queries and keeps the best few of each; the finds
of all buckets are then merged. Scores are exact cosines in double precision.
If very many queries look into one bucket, they are dealt to several tasks, each
with all of the bucket's vectors. Queries that found fewer than k rows are
compared with all vectors.

Vectors that are null, all zero, or hold a null or non-finite component take no
part. Vectors of another length than the first are an error. Equal scores go to
the smaller id. Repeated ids are separate candidates with one entry.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

SHARE = 20_000  # queries of one bucket that a task takes
BLOCK = 1000  # queries multiplied at once with a batch of vectors


def keep_nearest(best: list, queries: tuple, vectors: tuple, k: int) -> None:
    """Merge vectors (ids, data, norms) into the best k (-score, id) of each query (ids, data, norms)."""
    owners, data, norms = vectors
    units = (data / norms[:, None]).T
    for first in range(0, len(best), BLOCK):
        ids, wanted, lengths = (x[first : first + BLOCK] for x in queries)
        near = np.round((wanted / lengths[:, None]) @ units, 12)
        near[ids[:, None] == owners] = -9
        for q in range(len(ids)):
            least = np.partition(near[q], -k)[-k] if len(owners) > k else -8
            some = np.flatnonzero(near[q] >= max(least, -8))
            some = some[np.lexsort((owners[some], -near[q, some]))][:k]
            exact = (data[some] * wanted[q]).sum(1) / (norms[some] * lengths[q])
            best[first + q] = sorted({*best[first + q], *zip((-exact).tolist(), owners[some].tolist())})[:k]


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, tables: int = 8, functions: int = 4, width: float = 1.0, probes: int = 48, seed: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score of the k nearest rows found for each
    query row of vectors (vec_id, embedding), by largest cosine."""
    value = F.col("embedding")
    usable = ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), value.cast("array<double>").alias("embedding"), F.coalesce(is_query, F.lit(False)).alias("asks")).where("vec_id is not null").where(usable)
    moves = np.array(list(product((-1, 0, 1), repeat=functions)))

    def hashed(batch):
        """(table, is a query, rows of the batch, their buckets) for the queries and the vectors of every table."""
        data = np.stack(batch.column(1).to_numpy(zero_copy_only=False))
        units, asks = data / np.linalg.norm(data, axis=1, keepdims=True), np.flatnonzero(batch.column(2).to_numpy(zero_copy_only=False))
        draw = np.random.default_rng(seed)  # the same projections in every task
        for table in range(tables):
            at = (units @ draw.normal(size=(functions, data.shape[1])).T + draw.uniform(0, width, functions)) / width
            slots = np.floor(at).astype(np.int64)
            inside = (at - slots)[asks, None]
            cost = (np.where(moves == 1, 1 - inside, np.where(moves == -1, inside, 0)) ** 2).sum(2)
            order = np.argsort(cost, axis=1, kind="stable")[:, :probes]
            probed = (slots[asks, None] + moves[order]).reshape(-1, functions)
            for query, owner, own in ((True, np.repeat(asks, order.shape[1]), probed), (False, np.arange(len(data)), slots)):
                yield table, query, owner, ((own + 4096) * (8192 ** np.arange(functions) % (2**61 - 1))).sum(1)

    def file(batches):
        for batch in batches:
            for table, query, owner, bucket in hashed(batch) if len(batch) else ():
                for i in range(0, len(owner), 5000):
                    part = pa.array(owner[i : i + 5000])
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), table)), pa.array(bucket[i : i + 5000]), pa.array(np.full(len(part), not query)), batch.column(0).take(part), batch.column(1).take(part)], ["table", "bucket", "stored", "vec_id", "embedding"])

    def look(batches):
        for batch in batches:
            for table, query, _, bucket in hashed(batch) if len(batch) else ():
                if query:
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(bucket), table)), pa.array(bucket)], ["table", "bucket"])

    filed = rows.mapInArrow(file, "table long, bucket long, stored boolean, vec_id long, embedding array<double>")
    asked = rows.where("asks").mapInArrow(look, "table long, bucket long").groupBy("table", "bucket").agg(F.ceil(F.count("*") / SHARE).alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    part = F.when(F.col("stored"), F.sequence(F.lit(0).cast("long"), parts - 1)).otherwise(F.array(F.pmod(F.xxhash64("vec_id"), parts)))
    # One row for each crowded bucket, so at most one for every SHARE queries: small enough to broadcast.
    dealt = filed.join(F.broadcast(asked.where("parts > 1")), ["table", "bucket"], "left").select("table", "bucket", F.explode(part).alias("part"), "stored", "vec_id", "embedding")

    def meet(batches):
        here, asking, ids, best = None, [], None, None  # the bucket, its queries, and their best finds so far

        def finish():
            if best is not None:
                owner = np.repeat(ids, [len(b) for b in best])
                found = [x for b in best for x in b]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array([v for _, v in found], pa.int64()), pa.array([-s for s, _ in found], pa.float64())], ["query_id", "vec_id", "score"])

        for batch in batches:
            if not len(batch):
                continue
            keys = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(4)])
            data, owners = np.stack(batch.column(5).to_numpy(zero_copy_only=False)), batch.column(4).to_numpy()
            norms = np.linalg.norm(data, axis=1)
            starts = np.concatenate(([0], np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, [len(keys)]))
            for a, b in zip(starts, starts[1:]):
                if (bucket := tuple(keys[a, :3])) != here:
                    yield from finish()
                    here, asking, ids, best = bucket, [], None, None
                if not keys[a, 3]:
                    asking.append((owners[a:b], data[a:b], norms[a:b]))
                    continue
                if not asking:
                    continue
                if best is None:
                    queries = tuple(np.concatenate(x) for x in zip(*asking))
                    ids, best = queries[0], [[] for _ in queries[0]]
                keep_nearest(best, queries, (owners[a:b], data[a:b], norms[a:b]), k)
        yield from finish()

    def ranked(dealt):
        met = dealt.repartition("table", "bucket", "part").sortWithinPartitions("table", "bucket", "part", "stored").mapInArrow(meet, "query_id long, vec_id long, score double")
        merged = met.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return merged.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)

    found = stored(ranked(dealt), "nearest")
    short = rows.where("asks").join(found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id")), "vec_id", "left_anti")
    if short.isEmpty():
        return found
    # Every block of vectors meets all of these queries.
    block, blocks = F.pmod(F.xxhash64("vec_id"), F.lit(64)), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(63).cast("long")))
    whole, asking = (x.select(F.lit(0).alias("table"), b.alias("bucket"), F.lit(0).alias("part"), F.lit(s).alias("stored"), "vec_id", "embedding") for x, b, s in ((rows, block, True), (short, blocks, False)))
    return found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").union(ranked(whole.union(asking)))
