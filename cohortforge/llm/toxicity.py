"""Toxicity scores from a bidirectional gated recurrent network.

A word enters the network as the sum of a word vector and the mean of its
character-trigram vectors, both looked up by hash, so unseen spellings of a
known stem still register. Two gated recurrent layers read a window of words
forwards and backwards, attention pools their states, and a logistic unit
scores the window. A document is as toxic as its worst window; all half-
overlapping windows of the whole text are scored.

The network is trained in numpy on labelled documents. A label marks a whole
document, so each pass trains on the window that the network finds worst in
each document, and on a random window of each clean one.

A null or wordless text is one empty window. Input columns pass through.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import schema_with, with_columns

WINDOW, STRIDE = 32, 16
WORD_ROWS, GRAM_ROWS, WIDTH, HIDDEN, ATTENTION = 1 << 18, 1 << 15, 8, 8, 8
_FACTORS = np.cumprod(np.full(1 << 12, 0x9E3779B97F4A7C15, np.uint64))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Words:
    """Hashed inputs of all words of some texts: word rows, trigram rows and
    where each word's trigrams begin; counts holds the words of each text."""

    @classmethod
    def of_many(cls, texts: list[str], at_once: int = 100) -> Words:
        """The same, hashing only some texts at a time to save memory."""
        parts, all_words = [cls(texts[i : i + at_once]) for i in range(0, len(texts), at_once)], cls([])
        for name in ("counts", "sizes", "rows", "grams"):
            setattr(all_words, name, np.concatenate([getattr(p, name) for p in parts]))
        all_words.begin = np.cumsum(all_words.sizes) - all_words.sizes
        return all_words

    def __init__(self, texts: list[str]):
        split = [t.lower().encode().split() for t in texts]
        self.counts = np.array([len(w) for w in split], np.int64)
        words = [w for s in split for w in s]
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        data = np.frombuffer(b" " + b" ".join(words) + b"  ", np.uint8).astype(np.uint64)
        self.begin = np.cumsum(sizes) - sizes
        self.sizes = sizes
        n = int(sizes.sum())
        place = np.arange(n) - np.repeat(self.begin, sizes)
        hashed = np.add.reduceat((data[:n] + np.uint64(1)) * _FACTORS[place % len(_FACTORS)], self.begin) if n else np.zeros(0, np.uint64)
        self.rows = ((hashed ^ (hashed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - 18)).astype(np.int32)
        grams = (data[:n] << np.uint64(16)) | (data[1 : n + 1] << np.uint64(8)) | data[2 : n + 2]
        self.grams = (grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - 15)).astype(np.int32)


class GatedNetwork:
    """Weights and passes of the network. Arrays over both directions have the
    direction first; the backward direction reads its windows reversed."""

    def __init__(self, seed: int = 1):
        r = np.random.default_rng(seed)
        draw = lambda *shape: (r.normal(size=shape) / np.sqrt(shape[-2])).astype(np.float32)
        self.weights = {
            "words": np.zeros((WORD_ROWS, WIDTH), np.float32), "grams": r.normal(0, 0.05, (GRAM_ROWS, WIDTH)).astype(np.float32),
            "enter": draw(2, WIDTH, 3 * HIDDEN), "bias": np.zeros((2, 1, 3 * HIDDEN), np.float32), "stay": draw(2, HIDDEN, 3 * HIDDEN),
            "look": draw(2 * HIDDEN, ATTENTION), "weigh": draw(ATTENTION, 1)[:, 0], "out": draw(2 * HIDDEN, 1)[:, 0], "shift": np.zeros(1, np.float32),
        }
        self.scale = (1.0, 0.0)  # from a document's worst logit to its score

    def vectors(self, words: Words) -> np.ndarray:
        w = self.weights
        vectors = w["words"][words.rows]
        for i in range(0, len(vectors), 50_000):
            begin, sizes = words.begin[i : i + 50_000], words.sizes[i : i + 50_000]
            grams = w["grams"][words.grams[begin[0] : begin[-1] + sizes[-1]]]
            vectors[i : i + 50_000] += np.add.reduceat(grams, begin - begin[0]) / sizes[:, None].astype(np.float32)
        return vectors

    def forward(self, x: np.ndarray, mask: np.ndarray, keep: bool = False):
        """Logits of windows x (window, word, width); mask is 0 where a window has no word."""
        w, T = self.weights, x.shape[1]
        state, kept = np.zeros((2, len(x), HIDDEN), np.float32), []
        states = np.empty((len(x), T, 2 * HIDDEN), np.float32)
        for t in range(T):
            step = np.stack((x[:, t], x[:, T - 1 - t]))
            on = np.stack((mask[:, t], mask[:, T - 1 - t]))[:, :, None]
            entered, stayed = step @ w["enter"] + w["bias"], state @ w["stay"]
            gates = _sigmoid(entered[..., : 2 * HIDDEN] + stayed[..., : 2 * HIDDEN])
            reset, update = gates[..., :HIDDEN], gates[..., HIDDEN:]
            fresh = np.tanh(entered[..., 2 * HIDDEN :] + reset * stayed[..., 2 * HIDDEN :])
            if keep:
                kept.append((step, on, state, stayed[..., 2 * HIDDEN :], reset, update, fresh))
            state = on * (fresh + update * (state - fresh))
            states[:, t, :HIDDEN], states[:, T - 1 - t, HIDDEN:] = state[0], state[1]
        looked = np.tanh(states @ w["look"])
        weight = np.exp(looked @ w["weigh"]) * mask
        weight /= weight.sum(1, keepdims=True) + 1e-9
        pooled = np.einsum("bt,bth->bh", weight, states)
        logits = pooled @ w["out"] + w["shift"]
        return (logits, (kept, states, looked, weight, pooled)) if keep else logits

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray):
        """Gradients of the mean log loss, and of the inputs x."""
        w, T, H = self.weights, x.shape[1], HIDDEN
        logits, (kept, states, looked, weight, pooled) = self.forward(x, mask, True)
        d = ((_sigmoid(logits) - labels) / len(x)).astype(np.float32)
        g = {k: np.zeros_like(v) for k, v in w.items() if k not in ("words", "grams")}
        g["out"], g["shift"] = pooled.T @ d, d.sum(keepdims=True)
        d_pooled = d[:, None] * w["out"]
        d_weight = np.einsum("bh,bth->bt", d_pooled, states)
        d_states = weight[:, :, None] * d_pooled[:, None]
        d_energy = weight * (d_weight - (weight * d_weight).sum(1, keepdims=True))
        g["weigh"] = np.einsum("bt,btk->k", d_energy, looked)
        d_look = d_energy[:, :, None] * w["weigh"] * (1 - looked**2)
        g["look"] = np.einsum("bth,btk->hk", states, d_look)
        d_states += d_look @ w["look"].T
        d_x, d_state = np.zeros_like(x), np.zeros((2, len(x), H), np.float32)
        for t in range(T - 1, -1, -1):
            step, on, before, stayed, reset, update, fresh = kept[t]
            d_state = (d_state + np.stack((d_states[:, t, :H], d_states[:, T - 1 - t, H:]))) * on
            d_fresh = d_state * (1 - update) * (1 - fresh**2)
            d_update = d_state * (before - fresh) * update * (1 - update)
            d_reset = d_fresh * stayed * reset * (1 - reset)
            d_enter = np.concatenate((d_reset, d_update, d_fresh), -1)
            d_stay = np.concatenate((d_reset, d_update, d_fresh * reset), -1)
            g["enter"] += step.transpose(0, 2, 1) @ d_enter
            g["bias"] += d_enter.sum(1, keepdims=True)
            g["stay"] += before.transpose(0, 2, 1) @ d_stay
            d_step = d_enter @ w["enter"].transpose(0, 2, 1)
            d_x[:, t] += d_step[0]
            d_x[:, T - 1 - t] += d_step[1]
            d_state = d_state * update + d_stay @ w["stay"].transpose(0, 2, 1)
        return g, d_x

    def windows(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All windows of all texts: the text each belongs to, its first word and its number of words."""
        many = np.maximum(1, -(-(words.counts - WINDOW) // STRIDE) + 1)
        text = np.repeat(np.arange(len(many)), many)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)
        left = words.counts[text] - nth * STRIDE
        return text, (np.cumsum(words.counts) - words.counts)[text] + nth * STRIDE, np.minimum(left, WINDOW)

    def worst_windows(self, words: Words, batch: int = 4096):
        """Of each text: the logit of its worst window, and which of windows() that is."""
        text, first, size = self.windows(words)
        vectors = np.concatenate((self.vectors(words), np.zeros((WINDOW, WIDTH), np.float32)))
        steps, logits = np.arange(WINDOW), np.empty(len(text), np.float32)
        for i in range(0, len(text), batch):
            part = slice(i, i + batch)
            mask = (steps < size[part, None]).astype(np.float32)
            logits[part] = self.forward(vectors[first[part, None] + steps] * mask[:, :, None], mask)
        worst = _greatest(logits, text)
        return logits[worst], worst

    def scores(self, texts: list[str]) -> np.ndarray:
        a, b = self.scale
        return _sigmoid(a * self.worst_windows(Words(texts))[0].astype(float) + b)


def _greatest(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Of each text, in ascending order: the place of its greatest value."""
    order = np.lexsort((-values, text))
    return order[np.concatenate(([0], np.flatnonzero(np.diff(text)) + 1))] if len(text) else order


def train(texts: list[str], labels: np.ndarray, passes: int = 6, steps: int = 40, batch: int = 256, rate: float = 0.1, seed: int = 1) -> GatedNetwork:
    """Fit the network to labelled texts (0 or 1), both classes weighing the same.
    Each pass finds the worst windows anew and then takes `steps` steps."""
    net, r = GatedNetwork(seed), np.random.default_rng(seed)
    past = {k: np.full_like(v, 1e-6) for k, v in net.weights.items()}
    labels, places = np.asarray(labels, np.float32), np.arange(WINDOW)

    def update(name, grad, rows=slice(None)):
        past[name][rows] += grad**2
        net.weights[name][rows] -= rate * grad / np.sqrt(past[name][rows])

    bad, clean = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    if not len(bad) or not len(clean):
        net.scale = (0.0, -3.0 if not len(bad) else 3.0)  # only one class to learn from
        return net
    words = Words.of_many(texts)
    text = np.repeat(np.arange(len(texts), dtype=np.int32), words.counts)
    # The first coordinate starts from the labels, so that training begins with a signal.
    net.weights["words"][:, 0] = _log_odds(words.rows, text, labels, WORD_ROWS)
    net.weights["grams"][:, 0] = _log_odds(words.grams, np.repeat(text, words.sizes), labels, GRAM_ROWS)
    text, first, size = net.windows(words)
    # The untrained network cannot tell which windows are bad; the starting signal can.
    signal = np.append(net.vectors(words)[:, 0], np.zeros(WINDOW, np.float32))
    worst = _greatest(np.where(places < size[:, None], signal[first[:, None] + places], -9).max(1), text)
    for turn in range(passes):
        if turn:
            _, worst = net.worst_windows(words)
        chance = r.permutation(len(text))
        other = chance[np.unique(text[chance], return_index=True)[1]]
        chosen = np.concatenate((worst, other[clean]))
        target = labels[text[chosen]]
        weigh = np.where(target == 1, 0.5 / (target == 1).sum(), 0.5 / (target == 0).sum())
        chosen = r.choice(chosen, steps * batch, p=weigh)
        for i in range(0, len(chosen), batch):
            pick = chosen[i : i + batch]
            mask = (places < size[pick, None]).astype(np.float32)
            at = np.minimum(first[pick, None] + places, len(words.rows) - 1)
            used, back = np.unique(at, return_inverse=True)
            sizes = words.sizes[used]
            begin = np.cumsum(sizes) - sizes
            grams = words.grams[np.repeat(words.begin[used] - begin, sizes) + np.arange(sizes.sum())]
            x = net.weights["words"][words.rows[used]] + np.add.reduceat(net.weights["grams"][grams], begin) / sizes[:, None].astype(np.float32)
            grads, d_x = net.gradients(x[back.reshape(at.shape)] * mask[:, :, None], mask, labels[text[pick]])
            d_words = np.zeros_like(x)
            np.add.at(d_words, back.ravel(), (d_x * mask[:, :, None]).reshape(-1, WIDTH))
            for name, rows, grad in (("words", words.rows[used], d_words), ("grams", grams, np.repeat(d_words / sizes[:, None].astype(np.float32), sizes, axis=0))):
                own, where = np.unique(rows, return_inverse=True)
                total = np.zeros((len(own), WIDTH), np.float32)
                np.add.at(total, where, grad)
                update(name, total, own)
            for name, grad in grads.items():
                update(name, grad)
    logits = net.worst_windows(words)[0]
    a, b = 1.0, 0.0
    weigh = np.where(labels == 1, 0.5 / len(bad), 0.5 / len(clean))
    for _ in range(200):  # scale worst-window logits to document scores
        gap = (_sigmoid(a * logits + b) - labels) * weigh
        a, b = max(0.05, a - 0.5 * float((gap * logits).sum())), b - 0.5 * float(gap.sum())
    net.scale = (a, b)
    return net


def _log_odds(rows: np.ndarray, text: np.ndarray, labels: np.ndarray, size: int, prior: float = 3.0) -> np.ndarray:
    """How much likelier each row is in texts labelled 1; 0 for rows of few texts,
    which would only tell the network which text it is looking at."""
    bad, clean = np.zeros(size, np.int64), np.zeros(size, np.int64)
    cuts = np.searchsorted(text, np.arange(0, len(labels) + 50, 50))
    for a, b in zip(cuts, cuts[1:]):  # some texts at a time, to save memory
        pairs = np.unique(text[a:b].astype(np.int64) * size + rows[a:b])
        marked = labels[pairs // size] == 1
        bad += np.bincount(pairs[marked] % size, minlength=size)
        clean += np.bincount(pairs[~marked] % size, minlength=size)
    share = max(1, int((labels == 1).sum())) / max(1, int((labels == 0).sum()))
    odds = np.log((bad + prior * share**0.5) / (clean * share + prior * share**0.5))
    return np.where(bad + clean >= 8, odds, 0).astype(np.float32)


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = 1000) -> tuple[list[str], np.ndarray]:
    """Up to about `most` labelled documents of each class, chosen by a hash of
    their id; this is all that the driver ever holds of the corpus."""
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    rows = docs.select("doc_id").join(known, "doc_id").groupBy("toxic").count().collect()
    share = {r["toxic"]: most / r["count"] for r in rows}
    draw = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1 << 30)) / (1 << 30)
    limit = F.when(F.col("toxic") == 1, share.get(1, 0.0)).otherwise(share.get(0, 0.0))
    chosen = known.where(draw < limit)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").collect()
    found.sort(key=lambda r: (r["doc_id"], r["text"] or ""))
    return [r["text"] or "" for r in found], np.array([r["toxic"] for r in found])


def score(docs: DataFrame, net: GatedNetwork) -> DataFrame:
    """docs with column score: 0 to 1, higher for texts more likely to be toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(net)  # about 10 MB, whatever the input

    def run(batches):
        for batch in batches:
            texts, first, size = batch.column("text").to_pylist(), 0, 0
            for i, text in enumerate(texts):
                size += len(text or "")
                if size > 300_000 or i + 1 == len(texts):
                    found = shared.value.scores([t or "" for t in texts[first : i + 1]])
                    yield with_columns(batch.slice(first, i + 1 - first), {"score": pa.array(found)})
                    first, size = i + 1, 0

    return docs.mapInArrow(run, schema_with(docs, {"score": "double"}))
