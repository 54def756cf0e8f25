"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent letter n-grams of a language, words padded
with a space. A document's own most frequent n-grams are compared with every
profile by how far each is out of its place there; absent ones count as the
full length of the profile. The language of least total distance wins, ties
going to the first in alphabetical order.

A null text, or one without a letter, is `und` with score 0, and so is every
text when there is nothing to learn from. Columns of the input pass through.
"""

from __future__ import annotations

import sys
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .frames import schema_with, with_columns

LONGEST = 3  # letters of an n-gram
SPACE = 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The letter n-grams of a text, as numbers in ascending order, and their counts."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    codes = np.where(_letters()[codes], codes, SPACE)
    codes = codes[np.append(True, (codes[1:] != SPACE) | (codes[:-1] != SPACE))]
    if len(codes) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inner = codes[1:-1] != SPACE
    grams = np.concatenate((codes[codes != SPACE], codes[:-1] | codes[1:] << 21, (codes[:-2] | codes[1:-1] << 21 | codes[2:] << 42)[inner]))
    return np.unique(grams, return_counts=True)


def _top(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    return grams[np.lexsort((grams, -counts))[:size]]


def learn_profiles(docs: DataFrame, size: int = 400) -> dict[str, np.ndarray]:
    """The `size` most frequent n-grams of each lang over all docs (text, lang), most frequent first."""

    def count(batches):
        for batch in batches:
            for first in range(0, len(batch), 1000):
                texts, langs = (c.to_pylist() for c in batch.slice(first, 1000).columns)
                for lang in sorted(set(langs)):
                    found = [gram_counts(t) for t, own in zip(texts, langs) if own == lang]
                    grams, where = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                    counts = np.bincount(where, np.concatenate([c for _, c in found]), len(grams)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])

    counted = docs.select("text", "lang").where("text is not null and lang is not null").mapInArrow(count, "lang string, gram long, n long")
    totals = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in totals.withColumn("place", place).where(F.col("place") <= size).orderBy("lang", "place").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return {lang: np.array(grams) for lang, grams in profiles.items()}


class Identifier:
    def __init__(self, profiles: dict[str, np.ndarray], size: int = 400):
        self.langs, self.size = sorted(profiles), size
        self.grams = np.unique(np.concatenate([*profiles.values(), np.zeros(1, np.int64)]))
        self.places = np.full((len(self.langs), len(self.grams)), -1)
        for i, lang in enumerate(self.langs):
            self.places[i, np.searchsorted(self.grams, profiles[lang])] = np.arange(len(profiles[lang]))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language, and how much of the greatest possible distance it stays below."""
        grams, counts = gram_counts(text or "")
        if not len(grams) or not self.langs:
            return "und", 0.0
        top = _top(grams, counts, self.size)
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        places = np.where(self.grams[at] == top, self.places[:, at], -1)
        apart = np.where(places < 0, self.size, np.abs(places - np.arange(len(top)))).sum(1)
        best = int(apart.argmin())
        return self.langs[best], float(1 - apart[best] / (self.size * len(top)))


def identify(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """docs with lang_pred and score (0 to 1)."""
    model = Identifier(profiles)

    def run(batches):
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                langs, scores = zip(*map(model.predict, part.column("text").to_pylist()))
                yield with_columns(part, {"lang_pred": pa.array(langs, pa.string()), "score": pa.array(scores, pa.float64())})

    return docs.mapInArrow(run, schema_with(docs, {"lang_pred": "string", "score": "double"}))
