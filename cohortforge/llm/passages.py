"""Fuzzy passages that documents share, by collinear chaining.

1. Seeds are hashes of five-word strings; of every `window` neighbours the least
   is kept, so any `window` + 4 words that two documents share hold a common seed.
2. Each occurrence of a shared seed is matched with the first and the last
   document (by id) that has the seed, never with all of them: matches grow with
   the occurrences, and documents that share a passage are all linked through those two.
3. A task takes the matches of one pair of documents, in order, and chains those
   that advance in both. A chain pays for its gaps; a Fenwick tree over the places
   in the other document finds the best chain to extend.
4. The words of both sides of each chain are fetched, extended while they agree,
   and aligned. Passages of at least `least_words` words and the given similarity
   (the longest common subsequence over the longer side) remain.

Words are split at ASCII white space, ASCII letters lower-cased. Null and short
texts have no passage. Rows with a null doc_id take no part, and rows that share
a doc_id are read as one document. Empty tables give no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .repeats import least_in_windows
from .storage import stored

SEED_WORDS, GAP_COST = 5, 0.08


def text_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def seeds(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the seeds of a text."""
    if len(words) < SEED_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    digest = xxhash.xxh3_64_intdigest
    single = np.fromiter(map(digest, words), np.uint64, len(words))
    hashes = np.zeros(len(words) - SEED_WORDS + 1, np.uint64)
    for i in range(SEED_WORDS):
        hashes = (hashes ^ single[i : i + len(hashes)]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    bits = np.uint64(24)
    placed = (hashes >> bits << bits) | (np.arange(len(hashes), dtype=np.uint64) & np.uint64((1 << 24) - 1))
    least = np.unique(least_in_windows(placed, min(window, len(hashes))))
    places = np.sort((least & np.uint64((1 << 24) - 1)).astype(np.int64))
    return places, hashes[places].view(np.int64)


def chains(here: list[int], there: list[int], least: int = 2) -> list[tuple[int, int, int, int]]:
    """Chains of matches (place here, place there), sorted by place here, as
    (first here, last here, first there, last there); best chains take their matches first."""
    slots = {p: i + 1 for i, p in enumerate(sorted(set(there)))}
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(slots) + 1)  # best (score with its place's credit, match) up to a slot
    score, back, waiting = [0.0] * len(here), [-1] * len(here), []
    for i, (a, b) in enumerate(zip(here, there)):
        while waiting and here[waiting[0]] < a:
            j = waiting.pop(0)
            entry, s = (score[j] + GAP_COST * (here[j] + there[j]), j), slots[there[j]]
            while s < len(tree):
                if tree[s][1] < 0 or entry > tree[s]:
                    tree[s] = entry
                s += s & -s
        best, s = (0.0, -1), slots[b] - 1
        while s:
            if tree[s][1] >= 0 and (best[1] < 0 or tree[s] > best):
                best = tree[s]
            s -= s & -s
        gain = best[0] - GAP_COST * (a + b) if best[1] >= 0 else 0.0
        score[i], back[i] = SEED_WORDS + max(gain, 0.0), best[1] if gain > 0 else -1
        waiting.append(i)
    used, found = [False] * len(here), []
    for i in sorted(range(len(here)), key=lambda i: -score[i]):
        if used[i]:
            continue
        j, first, n = i, i, 0
        while j >= 0 and not used[j]:
            used[j], first, n = True, j, n + 1
            j = back[j]
        if n >= least:
            found.append((here[first], here[i], there[first], there[i]))
    return found


def common_words(a: list[bytes], b: list[bytes]) -> int:
    """Length of the longest common subsequence, one bit a word of b."""
    where: dict[bytes, int] = {}
    for i, w in enumerate(b):
        where[w] = where.get(w, 0) | 1 << i
    full = (1 << len(b)) - 1
    row = full
    for w in a:
        met = row & where.get(w, 0)
        row = (row + met | row - met) & full
    return len(b) - row.bit_count()


def shared_passages(docs: DataFrame, least_words: int = 40, similarity: float = 0.8, window: int = 12) -> DataFrame:
    """doc_id, first_word, end_word, other_id, other_first, other_end, similarity
    of each passage that a document (doc_id, text) shares with another."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")

    def sow(batches):
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                places, hashes = seeds(text_words(text.as_py()), window)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(places), doc_id)), pa.array(places.astype(np.int32)), pa.array(hashes)], ["doc_id", "place", "seed"])

    sown = stored(docs.mapInArrow(sow, "doc_id long, place int, seed long"), "seeds")
    shared = sown.groupBy("seed").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    found = stored(sown.join(shared, "seed"), "shared-seeds")
    ends = found.where("doc_id = low or doc_id = high").groupBy("seed", F.col("doc_id").alias("other_id")).agg(F.min("place").alias("other_place"))
    asked = found.select("doc_id", "place", "seed", F.explode(F.array("low", "high")).alias("other_id")).where("doc_id <> other_id")
    matches = asked.join(ends, ["seed", "other_id"]).select("doc_id", "other_id", "place", "other_place")

    def link(batches):
        rest = np.zeros((0, 4), np.int64)
        for batch in batches:
            rest = np.concatenate((rest, np.column_stack([c.to_numpy().astype(np.int64) for c in batch.columns])))
            if len(rest):
                last = len(rest) - 1 - int(np.argmax((rest[::-1, :2] != rest[-1, :2]).any(axis=1)))
                if (rest[last, :2] != rest[-1, :2]).any():  # all pairs but the last are complete
                    yield from linked(rest[: last + 1])
                    rest = rest[last + 1 :]
        if len(rest):
            yield from linked(rest)

    def linked(rows):
        starts = np.concatenate(([0], np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1, [len(rows)]))
        out = [(*rows[a, :2].tolist(), *c) for a, b in zip(starts, starts[1:]) if b - a > 1 for c in chains(rows[a:b, 2].tolist(), rows[a:b, 3].tolist())]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["doc_id", "other_id", "first", "last", "other_first", "other_last"])

    dealt = matches.repartition("doc_id", "other_id").sortWithinPartitions("doc_id", "other_id", "place", "other_place")
    chained = stored(dealt.mapInArrow(link, "doc_id long, other_id long, first long, last long, other_first long, other_last long"), "chains")
    # Both sides of every chain, named by the chain, are cut out of their documents with some words around.
    name = F.struct("doc_id", "first", "last", "other_id", "other_first", "other_last").alias("chain")
    sides = chained.select("doc_id", name, F.lit(0).alias("side"), "first", "last").union(chained.select("other_id", name, F.lit(1), "other_first", "other_last"))
    wanted = sides.groupBy("doc_id").agg(F.collect_list(F.struct("chain", "side", "first", "last")).alias("wanted"))
    margin = window + SEED_WORDS + 8

    def cut(batches):
        for batch in batches:
            for text, asked in zip(batch.column(0), batch.column(1)):
                words, rows = text_words(text.as_py()), asked.values.flatten()
                firsts, lasts = rows[2].to_pylist(), rows[3].to_pylist()
                for i in range(0, len(firsts), 1000):
                    spans = zip(firsts[i : i + 1000], lasts[i : i + 1000])
                    yield pa.RecordBatch.from_arrays([rows[0][i : i + 1000], rows[1][i : i + 1000], pa.array([b" ".join(words[max(0, a - margin) : b + SEED_WORDS + margin]) for a, b in spans], pa.binary())], ["chain", "side", "words"])

    kind = "struct<doc_id:bigint,first:bigint,last:bigint,other_id:bigint,other_first:bigint,other_last:bigint>"
    slices = docs.join(wanted, "doc_id").select("text", "wanted").mapInArrow(cut, f"chain {kind}, side int, words binary")
    paired = slices.groupBy("chain").agg(F.max(F.when(F.col("side") == 0, F.col("words"))).alias("a"), F.max(F.when(F.col("side") == 1, F.col("words"))).alias("b"))

    def align(batches):
        for batch in batches:
            out = []
            for c, a, b in zip(*(x.to_pylist() for x in batch.columns)):
                a, b = a.split(), b.split()
                i, k = min(c["first"], margin), min(c["other_first"], margin)  # where the first seeds stand
                j, m = i + c["last"] - c["first"] + SEED_WORDS, k + c["other_last"] - c["other_first"] + SEED_WORDS
                i, k = extended(a[:i][::-1], b[:k][::-1], i, k, -1)
                j, m = extended(a[j:], b[m:], j, m, 1)
                size = max(j - i, m - k)
                if min(j - i, m - k) >= least_words * similarity and size >= least_words:
                    alike = 1.0 if a[i:j] == b[k:m] else common_words(a[i:j], b[k:m]) / size
                    if alike >= similarity:
                        start, other = c["first"] - min(c["first"], margin), c["other_first"] - min(c["other_first"], margin)
                        out.append((c["doc_id"], start + i, start + j, c["other_id"], other + k, other + m, alike))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], ["doc_id", "first_word", "end_word", "other_id", "other_first", "other_end", "similarity"])

    return paired.mapInArrow(align, "doc_id long, first_word long, end_word long, other_id long, other_first long, other_end long, similarity double")


def extended(a: list[bytes], b: list[bytes], i: int, k: int, step: int) -> tuple[int, int]:
    """Move the ends i and k over the words that follow, past a changed word if the next two agree."""
    n = reach = 0
    while n < min(len(a), len(b)):
        if a[n] == b[n]:
            n += 1
            reach = n
        elif a[n + 1 : n + 3] == b[n + 1 : n + 3] and len(a) > n + 2 < len(b):
            n += 1
        else:
            break
    return i + step * reach, k + step * reach
