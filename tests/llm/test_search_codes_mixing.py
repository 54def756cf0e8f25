"""Lexical search, vector codes and source mixing against brute force, on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortforge.llm import bpe, language, lexical_search, metric_trees, mixing, neighbours, queries, toxicity, vector_codes
from tests.llm.test_corpus_operators import prose

DOCS = "doc_id long, source string, text string, rank int, score string, copies int"


def frame(spark, rows):
    return spark.createDataFrame([(i, s, t, 1, "a", 2) for i, s, t in rows], DOCS).repartition(3)


def best_documents(rows, items, k=10):
    def terms(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)

    held = [(i, Counter(terms(t))) for i, _, t in rows]
    held = [(i, c) for i, c in held if c]
    n, length, df = len(held), sum(c.total() for _, c in held), Counter(t for _, c in held for t in c)
    want = []
    for item_id, text in items:
        scored = []
        for i, c in held:
            m = 25 + 75 * c.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            scored.append((-score, i is None, i or 0))
        want += [(item_id, r, None if none else i, -s) for r, (s, none, i) in enumerate(sorted(x for x in scored if x[0] < 0)[:k], 1)]
    return sorted(want, key=str)


def test_lexical_search_equals_scoring_every_document(spark, monkeypatch):
    r = random.Random(1)
    words = prose(50, 60).split()
    rows = [(i, "a", " ".join(r.choices(words, k=r.randint(1, 80)))) for i in range(300)]
    rows += [(900, "a", None), (901, "a", " ?! "), (902, "a", "Ünï-CODE 42½ " + rows[0][2].upper()), (None, "a", rows[1][2]), (7, "a", rows[7][2]), (903, "a", rows[3][2] * 400)]
    items = [(j, " ".join(r.choices(words, k=12))) for j in range(20)] + [(50, None), (51, "nowhere"), (52, "Ünï code 42½"), (52, "Ünï code 42½"), (53, "of " + rows[3][2])]
    table = spark.createDataFrame(items, "item_id long, text string")
    want = best_documents(rows, dict(items).items())
    for postings, chunk in ((2_000_000, 1 << 20), (500, 64)):  # one block of lists, and many with texts read in parts
        monkeypatch.setattr(lexical_search, "POSTINGS", postings)
        monkeypatch.setattr(lexical_search, "CHUNK", chunk)
        got = lexical_search.search(frame(spark, rows), table)
        assert sorted(map(tuple, got.collect()), key=str) == want
    monkeypatch.setattr(lexical_search, "BLOCK", 300)
    assert sorted(map(tuple, lexical_search.search(frame(spark, rows), table).collect()), key=str) == want
    assert lexical_search.search(frame(spark, rows).limit(0), table).count() == 0
    assert lexical_search.search(frame(spark, rows), table.limit(0)).count() == 0


def test_metric_tree_assigns_like_brute_force():
    draw = np.random.default_rng(2)
    for n, parts, spread in ((1, 3, 9), (70, 2, 2), (3000, 4, 5), (3000, 8, 900)):
        points = draw.integers(-900, 900, (9, parts))[draw.integers(0, 9, n)] + draw.integers(-spread, spread, (n, parts))
        centres = np.concatenate((points[:5], points[:2], points[:1] + 1))  # equal centres among them
        tree = metric_trees.MetricTree.unpack(metric_trees.build_tree(points).pack())
        (balls, owners), (loose, nearest) = tree.assign(centres)
        got = np.full(n, -1)
        for ball, owner in zip(balls, owners):
            got[tree.order[slice(*tree.span[ball])]] = owner
        got[tree.order[loose]] = nearest
        assert (got == ((points[:, None] - centres) ** 2).sum(2).argmin(1)).all()
        assert all((tree.total[b] == tree.points[slice(*tree.span[b])].sum(0)).all() for b in range(len(tree.radius)))


@pytest.mark.parametrize("count", [400, 5])
def test_vector_codes_equal_plain_k_means(spark, count, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK", 100)
    draw = np.random.default_rng(3)
    data = [(i, x) for i, x in enumerate((draw.normal(size=(6, 16))[draw.integers(0, 6, count)] + draw.normal(size=(count, 16)) / 9).tolist())]
    data += [(3, data[2][1]), (None, data[0][1])]  # a repeated and a missing id
    odd = [(-5, None), (-4, [1.0] * 15 + [None]), (-3, [float("nan")] * 16), (-2, [float("inf")] * 16)]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in data + odd], "vec_id long, embedding array<double>, code string, error int").repartition(3)
    coded, codebooks = vector_codes.compress(table)
    ordered = sorted(data, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    parts = np.floor(np.array([v for _, v in ordered]) * 4096).astype(np.int64).reshape(len(data), 8, 2)
    want = parts[:16].swapaxes(0, 1).copy()
    for step in range(7):
        far = ((parts[:, :, None] - want) ** 2).sum(3)
        code = far.argmin(2)
        for p, entry in np.ndindex(*want.shape[:2]) if step < 6 else ():
            mine = parts[code[:, p] == entry, p]
            if len(mine):
                want[p, entry] = mine.sum(0) // len(mine)
    assert (codebooks == want).all()
    got = sorted(((r["vec_id"], r["code"], r["error"]) for r in coded.collect()), key=str)
    assert got == sorted(((i, c, e) for (i, _), c, e in zip(ordered, code.tolist(), far.min(2).sum(1).tolist())), key=str)
    empty, _ = vector_codes.compress(table.limit(0))
    assert empty.count() == 0 and empty.columns == coded.columns


def test_label_errors_cover_null_and_large_labels(spark, tmp_path):
    draw = np.random.default_rng(4)
    rows = [(i, draw.normal(size=8).tolist(), None if i % 7 == 0 else 1 if i % 2 else i) for i in range(1500)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {r["vec_id"]: r for r in queries.embedding_codes(spark, str(tmp_path)).collect()}
    totals = Counter()
    for i, _, label in rows:
        totals[label] += got[i]["error"]
    assert len(got) == 1500 and all(got[i]["label_error"] == totals[label] for i, _, label in rows)


def test_mix_meets_its_targets_in_whole_copies(spark):
    r = random.Random(5)
    rows = [(i, r.choice("aaaaaabcd"), prose(i, r.randint(1, 60))) for i in range(6000)]
    rows += [(9000, None, "one two"), (9001, None, None), (9002, "empty", " \t\n"), (9003, "a", " x\x0by\n"), *[(9004, "e", "w " * 10)] * 301, (None, "f", "x"), (None, "f", "x")]
    out = mixing.mix_sources(frame(spark, rows))
    got = out.collect()
    assert Counter(x["doc_id"] for x in got) == Counter(i for i, _, _ in rows)
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, _, t in rows}
    assert all(x["size"] == sizes[x["doc_id"]] and x["taken"] == x["copies"] * x["size"] <= 2 * x["size"] for x in got)
    words, taken, largest = Counter(), Counter(), Counter()
    for x in got:
        words[x["source"]] += x["size"]
        taken[x["source"]] += x["taken"]
        largest[x["source"]] = max(largest[x["source"]], x["size"])
    weight = dict(zip(sorted(words, key=lambda s: (s is None, s or "")), [5, 2, 1] * 9))
    low, high = 0.0, 1e9  # the words per weight at which all targets add up
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if sum(min(2 * n, weight[s] * middle) for s, n in words.items()) < 1.5 * words.total() else (low, middle)
    for x in got:
        assert x["source_size"] == words[x["source"]]
        assert x["target"] == pytest.approx(min(2 * words[x["source"]], weight[x["source"]] * low), rel=1e-6)
        assert abs(taken[x["source"]] - x["target"]) <= largest[x["source"]] / 2 + 1
    assert sorted(map(str, mixing.mix_sources(frame(spark, rows[::-1])).collect())) == sorted(map(str, got))
    assert mixing.mix_sources(frame(spark, rows).limit(0)).count() == 0


def test_empty_tables_give_no_rows(spark):
    docs = frame(spark, [(1, "a", "x")]).limit(0)
    ranks = queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    assert bpe.decode(bpe.encode(docs, ranks), ranks).count() == 0
    assert language.identify(docs, language.learn_profiles(docs.withColumn("lang", F.lit("en")))).count() == 0
    texts, labels = toxicity.labelled_sample(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert texts == [] and toxicity.score(docs, toxicity.GatedNetwork()).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert neighbours.nearest(vectors, F.col("vec_id") % 50 == 0).count() == 0


def test_repeated_vectors_are_found_once(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [1.0, 0.1]), (1, [1.0, 0.1]), (2, [0.0, 1.0])]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0)
    assert [(r["rank"], r["vec_id"]) for r in found.orderBy("rank").collect()] == [(1, 1), (2, 2)]
