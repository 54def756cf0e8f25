"""Text quality from weak labels.

Simple heuristics vote on every document: 1 for good text, 0 for bad, -1 for no
opinion. Expectation-maximisation over the counts of all vote patterns finds how
often each heuristic is right without any true label, and from that how likely
each pattern is good text. Those likelihoods train a linear scorer over hashed
character trigrams, which then judges every whole text by itself.

A null text is an empty one; it gets no opinions but that it is too short.
Columns of the input pass through.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import schema_with, with_columns
from .storage import stored
from .toxicity import GRAM_ROWS, Words

HEURISTICS = ("length", "letters", "capitals", "marks", "word_size", "lines", "vocabulary")
_CLASS = np.zeros(256, np.int64)  # 0 mark, 1 small letter or part of a longer character, 2 capital, 3 digit, 4 space
_CLASS[[*range(97, 123), *range(128, 256)]] = 1
_CLASS[65:91], _CLASS[48:58], _CLASS[[9, 10, 11, 12, 13, 32]] = 2, 3, 4


def votes(text: str) -> list[int]:
    """Each heuristic's vote, in the order of HEURISTICS."""
    data = text.encode()
    words = data.split()
    if len(words) < 5:
        return [0, -1, -1, -1, -1, -1, -1]
    marks, small, capital, digits, _ = np.bincount(_CLASS[np.frombuffer(data, np.uint8)], minlength=5).tolist()
    lines = [line for line in data.split(b"\n") if line.strip()]
    between = lambda x, bad, good: 0 if x > bad else 1 if x < good else -1
    solid = max(1, marks + small + capital + digits)
    return [
        -1 if len(words) < 30 else 1,
        between(1 - (small + capital) / solid, 0.15, 0.08),
        between(capital / max(1, small + capital), 0.3, 0.1),
        between(marks / len(words), 0.8, 0.4),
        between(abs(solid / len(words) - 6), 4, 2.5),
        between(1 - len(set(lines)) / len(lines), 0.3, 0.1) if len(lines) > 3 else -1,
        between(1 - len(set(words)) / len(words), 0.8, 0.6),
    ]


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns (pattern, heuristic).
    Returns each heuristic's chance to be right about bad and good text, and
    how likely each pattern is good."""
    said = patterns >= 0
    good = np.where(said.any(1), (patterns == 1).sum(1) / np.maximum(1, said.sum(1)), 0.5)  # starts from the majority
    right = np.full((2, patterns.shape[1]), 0.7)
    for _ in range(rounds):
        for side, weight in ((0, counts * (1 - good)), (1, counts * good)):
            right[side] = (weight @ (patterns == side) + 2) / (weight @ said + 3)
        share = np.clip((counts @ good) / counts.sum(), 0.01, 0.99)
        log_odds = np.log(share / (1 - share)) + np.where(patterns == 1, np.log(right[1] / (1 - right[0])), np.where(patterns == 0, np.log((1 - right[1]) / right[0]), 0)).sum(1)
        good = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return right, good


def _features(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Of each text: its distinct trigram rows and their weights, of length 1 in all."""
    ends = np.cumsum(words.counts)
    bytes_before = np.append(words.begin, len(words.grams))
    out = []
    for a, b in zip(ends - words.counts, ends):
        rows, n = np.unique(words.grams[bytes_before[a] : bytes_before[b]], return_counts=True)
        n = np.sqrt(n)
        out.append((rows, n / max(1.0, float(np.linalg.norm(n)))))
    return out


def fit_scorer(texts: list[str], good: np.ndarray, passes: int = 12, rate: float = 1.0) -> np.ndarray:
    """Weights of the hashed trigrams, and last the constant, for labels between 0 and 1."""
    weights, past, order = np.zeros(GRAM_ROWS + 1), np.full(GRAM_ROWS + 1, 1e-2), np.random.default_rng(3)
    rows = [f for i in range(0, len(texts), 100) for f in _features(Words(texts[i : i + 100]))]
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, x = np.append(rows[i][0], GRAM_ROWS), np.append(rows[i][1], 0.3)
            step = (1 / (1 + np.exp(-np.clip(weights[at] @ x, -30, 30))) - good[i]) * x
            past[at] += step**2
            weights[at] -= rate * step / np.sqrt(past[at]) * 0.3
    return weights


def score_quality(docs: DataFrame, sample: int = 4000) -> DataFrame:
    """docs with quality (0 to 1) and weak_label (what the heuristics alone
    say). The heuristics vote on all documents; the scorer learns from about
    `sample` of them, chosen by a hash of the id, or of the text if there is none."""

    def vote(batches):
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                cast = np.array([votes(t or "") for t in part.column(1).to_pylist()]) + 1
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(cast @ 3 ** np.arange(len(HEURISTICS)))], ["doc_id", "pattern"])

    voted = stored(docs.select("doc_id", "text").mapInArrow(vote, f"doc_id {dict(docs.dtypes)['doc_id']}, pattern long"), "votes")
    seen = voted.groupBy("pattern").count().orderBy("pattern").collect()  # at most 3 to the power of the heuristics
    if not seen:
        return docs.withColumns({"weak_label": F.lit(None).cast("double"), "quality": F.lit(None).cast("double")})
    codes, counts = np.array([r["pattern"] for r in seen]), np.array([r["count"] for r in seen], float)
    _, good = estimate(codes[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3 - 1, counts)
    label = dict(zip(codes.tolist(), good.tolist()))
    share = min(1.0, sample / counts.sum())
    own = F.when(F.col("doc_id").isNull(), F.col("text"))  # tells rows without an id apart
    drawn = docs.select("doc_id", "text").where(F.pmod(F.xxhash64("doc_id", own, F.lit(17)), F.lit(1 << 30)) < int(share * (1 << 30)) + 1)
    texts = [r["text"] or "" for r in drawn.orderBy("doc_id").collect()]
    code = lambda t: int((np.array(votes(t)) + 1) @ 3 ** np.arange(len(HEURISTICS)))
    weights = fit_scorer(texts, np.array([label[code(t)] for t in texts]))

    def judge(batches):
        for batch in batches:
            for first in range(0, len(batch), 100):
                part = batch.slice(first, 100)
                texts = [t or "" for t in part.column("text").to_pylist()]
                logits = [weights[rows] @ x + 0.3 * weights[-1] for rows, x in _features(Words(texts))]
                yield with_columns(part, {"weak_label": pa.array([label[code(t)] for t in texts], pa.float64()), "quality": pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))))})

    return docs.mapInArrow(judge, schema_with(docs, {"weak_label": "double", "quality": "double"}))
