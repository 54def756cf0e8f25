"""Ranked search of whole documents for the words of given texts, by the Best Position Algorithm.

The first pass over the documents counts, per document, its terms and how often
each term of the items occurs; text is never shuffled. Every task then turns its
documents into blocks of impact lists: for each term the documents that hold it,
highest share of a score first. For an item, the lists of its terms are read from
the top, and every document met is at once looked up in all of them (Akbarinia et
al., 2007). This also marks the places where it was found, so that each list's
run of seen places from its top, up to its best position, may reach beyond what
was read. No unseen document can score more than the entries that follow the best
positions do together; once that is less than the lowest score among the best k,
the search stops. The best k of all tasks are merged.

Items are searched in blocks of BLOCK characters, one pass over the documents
each, so that neither their words nor the finds so far outgrow a task.

Terms are runs of ASCII letters, ASCII digits and all characters beyond ASCII;
only A-Z are lower-cased. A null text has none, and an item without terms, or
whose terms no document holds, has no result. Equal rows of items count once.
Documents that share an id are ranked as documents of their own; those without
an id come last among equal scores. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from .storage import stored

BLOCK = 8_000_000  # characters of items searched together
CHUNK = 1 << 20  # bytes of a text that are split at once
POSTINGS = 2_000_000  # entries of the impact lists held at once
STEP = 32  # entries read from a list before scores are compared
LAST_ID = 2**63 - 1  # stands for a null doc_id

_TO_TERMS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def term_runs(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text in UTF-8, a part of it at a time."""
    data, at = (text or "").encode().translate(_TO_TERMS), 0
    while at < len(data):
        end = data.find(b" ", at + CHUNK) if at + CHUNK < len(data) else len(data)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def terms_of(text: str | None) -> Counter:
    return sum(map(Counter, term_runs(text)), Counter())


def count_terms(docs: DataFrame, places: dict[bytes, int]) -> DataFrame:
    """doc_id, size (terms with repeats) of every document that has a term, and the
    places and counts of the terms that `places` lists."""

    def run(batches):
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                sizes, found, counts, ends = [], [], [], [0]
                for text in part.column(1).to_pylist():
                    held, size = Counter(), 0
                    for terms in term_runs(text):
                        size += len(terms)
                        held.update(terms)
                    known = places.keys() & held.keys()
                    found += map(places.__getitem__, known)
                    counts += map(held.__getitem__, known)
                    sizes.append(size)
                    ends.append(len(found))
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (found, counts)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), *lists], ["doc_id", "size", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, size long, terms array<int>, counts array<int>").where("size > 0")


class ImpactLists:
    """The impact lists of a block of documents, open to direct access by document."""

    def __init__(self, doc_ids: np.ndarray, owner: np.ndarray, terms: np.ndarray, impacts: np.ndarray, size: int):
        self.doc_ids, self.documents = doc_ids, len(doc_ids)
        order = np.lexsort((owner, -impacts, terms))
        self.owner, self.impacts = owner[order], impacts[order]
        self.starts = np.searchsorted(terms[order], np.arange(size + 1))
        keys = terms[order].astype(np.int64) * self.documents + self.owner
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]

    def look_up(self, term: int, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the documents hold the term, and at what places of its list."""
        a, b = self.starts[term], self.starts[term + 1]
        keys = self.keys[a:b]
        wanted = documents + term * self.documents
        at = np.minimum(np.searchsorted(keys, wanted), b - a - 1)
        held = keys[at] == wanted
        return held, self.by_key[a + at[held]] - a

    def best(self, terms: list[int], weights: list[int], k: int, found: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """The best k (-score, doc_id) of found and of these documents."""
        lists = [(t, w, self.owner[a:b], self.impacts[a:b], np.zeros(b - a, bool)) for t, w in zip(terms, weights) if (a := self.starts[t]) < (b := self.starts[t + 1]) and w]
        position, known = [0] * len(lists), np.zeros(self.documents, bool)
        step = STEP
        while True:
            bounds = [w * int(impacts[p]) if p < len(seen) else 0 for p, (_, w, _, impacts, seen) in zip(position, lists)]
            if not any(bounds) or (len(found) == k and sum(bounds) < -found[-1][0]):
                return found
            met = np.unique(np.concatenate([owner[p : p + step] for p, (_, _, owner, _, _) in zip(position, lists)]))
            new = met[~known[met]]
            known[new] = True
            scores = np.zeros(len(new), np.int64)
            for i, (term, weight, _, impacts, seen) in enumerate(lists):
                held, places = self.look_up(term, new)
                scores[held] += weight * impacts[places]
                seen[places] = True
                rest = seen[position[i] :]
                position[i] += len(rest) if rest.all() else int(rest.argmin())
            if len(found) == k:
                good = np.flatnonzero(scores >= -found[-1][0])
            else:
                good = np.flatnonzero(scores)
            found = sorted([*found, *zip((-scores[good]).tolist(), self.doc_ids[new[good]].tolist())])[:k]
            step *= 2


def search_block(docs: DataFrame, items: list[Row], k: int) -> DataFrame:
    """The best k documents for each item (item_id, text), all of which fit into a task."""
    asked = [(item["item_id"], terms_of(item["text"])) for item in items]
    places = {t: i for i, t in enumerate(sorted(set().union(*(terms for _, terms in asked))))}
    counted = stored(count_terms(docs, places), "term-counts")
    documents, length = counted.agg(F.count("*"), F.sum("size")).first()
    weights = [0] * len(places)
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
    wanted = [([places[t] for t in terms], [n * weights[places[t]] for t, n in terms.items()]) for _, terms in asked]

    def run(batches):
        best = [[] for _ in wanted]

        def look(held):
            doc_ids, sizes, counts, terms, tf = map(np.concatenate, zip(*held))
            owner = np.repeat(np.arange(len(doc_ids)), counts)
            norm = 25 + 75 * sizes * documents // length
            lists = ImpactLists(doc_ids, owner, terms, 1_000_000_000 * tf // (1000 * tf + 8 * norm[owner]), len(places))
            for i, (item_terms, item_weights) in enumerate(wanted):
                best[i] = lists.best(item_terms, item_weights, k, best[i])

        held, size = [], 0
        for batch in batches:
            for first in range(0, len(batch), 2000):
                doc_id, sizes, terms, tf = batch.slice(first, 2000).columns
                flat = terms.flatten().to_numpy()
                held.append((doc_id.fill_null(LAST_ID).to_numpy(), sizes.to_numpy(), terms.value_lengths().to_numpy(), flat, tf.flatten().to_numpy().astype(np.int64)))
                size += len(flat)
                if size >= POSTINGS:
                    look(held)
                    held, size = [], 0
        if held:
            look(held)
        item, score, doc_id = (np.array([x for i, b in enumerate(best) for x in row(i, b)], np.int64) for row in (lambda i, b: [i] * len(b), lambda i, b: [-s for s, _ in b], lambda i, b: [d for _, d in b]))
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(doc_id, mask=doc_id == LAST_ID), pa.array(score)], ["item", "doc_id", "score"])

    found = counted.mapInArrow(run, "item long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(asked)], "item long, item_id long")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank, doc_id and score of the k highest-scoring documents of docs
    (doc_id, text) for every item (item_id, text); equal scores by ascending id."""
    items = items.select(F.col("item_id").cast("long"), "text").distinct()
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return reduce(DataFrame.union, (search_block(docs, items.where(block == b).collect(), k) for b in range(blocks)))
