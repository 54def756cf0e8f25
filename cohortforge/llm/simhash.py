"""SimHash near-duplicates: fingerprints linked within a few bits by BK-trees.

Two 64-bit fingerprints that differ in at most d bits agree on at least two of
d + 2 blocks of bits. Each distinct fingerprint is therefore dealt to one shard
for every pair of blocks, and a shard holds the fingerprints equal in both. A
task keeps one shard at a time, as a BK-tree: children are keyed by their bit
distance to the parent, and a search follows only edges within the radius. A
shard reports a spanning forest of its links, never all pairs, and the links of
all shards are joined to components.

A null or wordless text has fingerprint 0 and links like any other. Equal texts
share a fingerprint and meet the trees once, however many there are. Rows with
a null doc_id take part; a component of such rows alone has a null id. An empty
table gives no rows.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .storage import stored


def fingerprint(text: str, shingle: int = 4, seed: int = 42) -> int:
    """The unsigned fingerprint of a text: a bit is 1 if more than half of the
    XXH64 hashes of its word shingles have it set."""
    words = text.encode().lower().split()  # on bytes: ASCII letters and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, seed)
    ends = (np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1).tolist()
    starts = [0, *(e + 1 for e in ends)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, ends[shingle - 1 :])], ">u8")
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        counts += np.unpackbits(hashes[i : i + 65536].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed long) of every document."""

    def run(batches):
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                found = np.array([fingerprint(t or "", shingle) for t in part.column(1).to_pylist()], np.uint64)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


class BKTree:
    """Distinct integers under bit distance. A node is [value, {distance: child}]."""

    def __init__(self):
        self.root = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = [value, {}]
            return
        node = self.root
        while True:
            d = (node[0] ^ value).bit_count()
            child = node[1].get(d)
            if child is None:
                node[1][d] = [value, {}]
                return
            node = child

    def within(self, value: int, radius: int) -> list[int]:
        found, open_nodes = [], [self.root] if self.root else []
        while open_nodes:
            here, children = open_nodes.pop()
            d = (here ^ value).bit_count()
            if d <= radius:
                found.append(here)
            if children:
                if len(children) <= 2 * radius:
                    open_nodes += [c for e, c in children.items() if -radius <= e - d <= radius]
                else:
                    open_nodes += [children[e] for e in range(d - radius, d + radius + 1) if e in children]
        return found


def shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between a shard's distinct fingerprints."""
    tree, parent, links = BKTree(), {}, []

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for value in values:
        parent[value] = value
        for other in tree.within(value, radius):
            a, b = top(value), top(other)
            if a != b:
                parent[b] = a
                links.append((value, other))
        tree.add(value)
    return links


def fingerprint_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that join all fingerprints of column 1 within `distance` bits."""
    blocks = distance + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    block = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(blocks)]
    masks = np.array([block[i] | block[j] for i, j in combinations(range(blocks), 2)], np.uint64).view(np.int64).tolist()
    value = F.col(distinct.columns[0])
    shards = F.array(*(F.struct(F.lit(i).alias("pair"), value.bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)))
    dealt = distinct.select(value.alias("value"), F.explode(shards).alias("s")).select("s.pair", "s.bits", "value")

    def run(batches):
        rest = np.zeros((0, 3), np.int64)
        for batch in batches:
            rows = np.column_stack([batch.column(i).to_numpy().astype(np.int64) for i in range(3)])
            rest = yield from matched(np.concatenate((rest, rows)), False)
        yield from matched(rest, True)

    def matched(rows, last):
        """Links within each run of equal (pair, bits); the last run stays open until more rows are seen."""
        if not len(rows):
            return rows
        starts = np.concatenate(([0], np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1))
        ends = np.append(starts[1:], len(rows))
        done = len(starts) if last else len(starts) - 1
        found = []
        for i in np.flatnonzero(ends[:done] - starts[:done] > 1):
            found += shard_links(rows[starts[i] : ends[i], 2].astype(np.uint64).tolist(), distance)
        if found:
            links = np.array(found, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])
        return rows[starts[done] :] if done < len(starts) else rows[:0]

    return dealt.repartition("pair", "bits").sortWithinPartitions("pair", "bits").mapInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """doc_id, fingerprint and component_id of every document: the smallest
    doc_id that links of at most `distance` differing bits lead to."""
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), distance))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
