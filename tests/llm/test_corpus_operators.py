"""Corpus operators against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import tempfile
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortforge.llm import bpe, components, decontamination, language, neighbours, passages, quality, repeats, simhash, suffix_order, token_files, toxicity
from cohortforge.llm.queries import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, key int, spans string, ids string, words int, score string"


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abdeinorst") for _ in range(r.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: nulls, empty and repeated rows, near copies, a long text and shared passages."""
    shared = prose(1, 90)
    long = prose(2, 30_000)
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one two"), (5, shared), (6, f"{prose(3, 40)} {shared} {prose(4, 30)}"), (7, long), (8, long[5000:9000]), (9, "ab" * 2000), (9, "ab" * 2000), (None, prose(5, 50)), (11, prose(6, 200)), (12, prose(6, 200) + " end"), (13, "Ünï\x1ccode  ½ 😀é\r\n\r\n" * 40)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", 1, "a", "b", 2, "c") for i, t in texts], SCHEMA).repartition(3)


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, texts):
    from tokenizers import Tokenizer

    text = tokenizer_file("byte_bpe_50k.json").decode()
    own = Tokenizer.from_str(text)
    own.encode_special_tokens = True
    manifest = token_files.write_token_files(docs, text, tempfile.mkdtemp(prefix="tokens-"))
    rows = sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, 1, 2, 3, 4, 5, 6, 7, 8, 9, 9, 11, 12, 13]
    want = {i: [*own.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts}
    start = 0
    for r in rows:
        assert (r["ids"], r["start"], r["n_tokens"]) == (want[r["doc_id"]], start, len(want[r["doc_id"]]))
        start += r["n_tokens"]
    assert token_files.token_file_digest(spark, docs.limit(0), text).count() == 0


def test_a_damaged_frame_is_noticed():
    path = os.path.join(tempfile.mkdtemp(prefix="shard-"), "a")
    writer = token_files.ShardWriter(open(path, "wb"), level=1)
    writer.add(5, np.arange(400, dtype="<u4").tobytes())
    writer.add(6, b"")
    writer.close()
    fs, name = token_files.filesystem(path)
    reader = token_files.ShardReader(fs.open_input_file(name))
    assert [list(x) for x in reader.read([1, 0])] == [[], list(range(400))]
    reader.table = reader.table.copy()
    reader.table[0, 2] += 1
    with pytest.raises(ValueError, match="checksum"):
        list(reader.read([0]))


def test_bpe_equals_the_library_and_decodes_back(docs, texts):
    import tiktoken

    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, special_tokens={}, mergeable_ranks={base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())})
    coded = bpe.decode(bpe.encode(docs, ranks), ranks)
    assert {"key", "words", "score"} < set(coded.columns)
    for r in coded.collect():
        assert r["ids"] == own.encode_ordinary(r["text"] or "") and bytes(r["decoded"]) == (r["text"] or "").encode()


def test_perfect_hash_fills_every_slot_once():
    keys = [str(i).encode() for i in range(5000)]
    table = bpe.PerfectHash(keys)
    assert sorted(table.order) == list(range(5000)) and [table.find(k) for k in keys] == list(range(5000)) and table.find(b"x") == -1


def test_components(spark):
    links = [(5, 4), (4, 9), (9, 5), (2, 1), (7, 7), (20, 21), (21, 22), (22, 23), (23, 24), (3, None)]
    got = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {5: 4, 9: 4, 2: 1, 21: 20, 22: 20, 23: 20, 24: 20}


def test_simhash_links_equal_all_pairs(spark):
    r = random.Random(4)
    values = [r.getrandbits(64) for _ in range(40)]
    values += [v ^ sum(1 << b for b in r.sample(range(64), r.randint(1, 6))) for v in values for _ in range(4)]
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in set(signed)], "v long"), 4).collect()
    assert all((a ^ b).bit_count() <= 4 or ((a ^ b) & (2**64 - 1)).bit_count() <= 4 for a, b in links)
    group = {v: v for v in signed}

    def top(v):
        while group[v] != v:
            v = group[v]
        return v

    for a, b in links:
        group[top(a)] = top(b)
    for a in signed:
        for b in signed:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 4:
                assert top(a) == top(b)


def test_simhash_groups(docs):
    rows = {r["doc_id"]: r for r in simhash.near_duplicate_groups(docs).collect()}
    assert rows[1]["fingerprint"] == rows[3]["fingerprint"] == 0 and rows[3]["component_id"] == 1 and rows[9]["component_id"] == 9
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_suffix_array_sorts_all_suffixes():
    r = np.random.default_rng(0)
    for _ in range(300):
        s = r.integers(0, int(r.integers(1, 5)) + 1, int(r.integers(0, 40)))
        assert suffix_order.suffix_array(s).tolist() == sorted(range(len(s)), key=lambda i: s[i:].tolist())


@pytest.mark.parametrize("length, large", [(100, repeats.LARGE), (400, repeats.LARGE), (100, 0), (400, 0)])
def test_repeated_strings_equal_brute_force(docs, texts, length, large, monkeypatch):
    monkeypatch.setattr(repeats, "LARGE", large)
    data, seen = [(i, (t or "").encode()) for i, t in texts], {}
    for _, b in data:
        for k in range(len(b) - length + 1):
            seen[b[k : k + length]] = seen.get(b[k : k + length], 0) + 1
    want = []
    for i, b in data:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - length + 1):
            if seen[b[k : k + length]] > 1:
                gone[k : k + length] = True
        want.append((i or 0, np.frombuffer(b, np.uint8)[~gone].tobytes(), int(gone.sum())))
    got = repeats.without_repeats(docs, length)
    assert {"spans", "key"} < set(got.columns) and "_spans" not in got.columns
    assert sorted((r["doc_id"] or 0, bytes(r["kept"]), r["n_removed"]) for r in got.collect()) == sorted(want)
    assert repeats.without_repeats(docs.limit(0), length).count() == 0


def test_a_common_footer_never_fills_one_task(spark, monkeypatch):
    # Made-up pages: one footer with other text around it in each; the first five also share the words before it.
    footer, before, judge = prose(70, 60)[:250], prose(71, 60)[:200], repeats.repeated_windows
    texts = [f"{prose(200 + i, 80)} {before if i < 5 else ''}{footer}{prose(400 + i, 80)}" for i in range(150)]
    pages = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)

    def bounded(pieces, copies, length):
        assert sum(map(len, pieces)) < 25_000
        return judge(pieces, copies, length)

    monkeypatch.setattr(repeats, "repeated_windows", bounded)
    monkeypatch.setattr(repeats, "BLOCK", 10_000)
    monkeypatch.setattr(repeats, "LARGE", 10_000, raising=False)
    removed = {r["doc_id"]: r["n_removed"] for r in repeats.without_repeats(pages, 400).collect()}
    assert all(removed[i] >= 450 if i < 5 else removed[i] == 0 for i in range(150))


def test_leaks_equal_exact_containment(spark, docs, texts):
    words = prose(1, 90).split()
    items = [(1, " ".join(words[10:40])), (2, " ".join(words[50:70] + ["other"] * 30)), (3, None), (4, "too short"), (5, " ".join(words[10:40]).upper()), (6, " ".join([*words[10:60], "changed", *words[60:80]]))]
    got = decontamination.leaked_items(docs, spark.createDataFrame(items, "item_id int, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == {(d, i) for d in (5, 6) for i in (1, 5, 6)}
    assert decontamination.leaked_items(docs, spark.createDataFrame([], "item_id int, text string")).count() == 0


def test_toxicity_gradients_and_scores(docs):
    net, r = toxicity.GatedNetwork(3), np.random.default_rng(1)
    x, mask, labels = r.normal(size=(5, 7, toxicity.WIDTH)), np.ones((5, 7)), np.array([0, 1, 1, 0, 1.0])
    mask[2, 4:] = 0
    for name in set(net.weights) - {"words", "grams"}:
        net.weights[name] = net.weights[name].astype(float)
    grads, _ = net.gradients(x.astype(np.float32), mask, labels)
    loss = lambda: float(np.mean(np.log1p(np.exp(-np.where(labels == 1, 1, -1) * net.forward(x.astype(np.float32), mask)))))
    for name, grad in grads.items():
        flat, at = net.weights[name].reshape(-1), 2 % grad.size
        flat[at] += 0.01
        up = loss()
        flat[at] -= 0.02
        assert abs((up - loss()) / 0.02 - grad.reshape(-1)[at]) < 1e-3
        flat[at] += 0.01
    # Made-up texts: one word makes a text toxic.
    texts = [prose(i, 60) + (" grumblefoo " if i % 2 else " ") + prose(i + 999, 20) for i in range(300)]
    model = toxicity.train(texts[:240], np.arange(240) % 2, passes=3)
    assert ((model.scores(texts[240:]) > 0.5) == (np.arange(60) % 2 == 1)).mean() >= 0.9
    rows = toxicity.score(docs, model).collect()
    assert len(rows) == 14 and all(0 <= r["score"] <= 1 for r in rows) and "key" in rows[0]


def test_language_profiles(spark, docs):
    # Made-up texts of two invented languages.
    known = [(f"{'kolo vari ' * (i % 5 + 1)}", "aa") for i in range(9)] + [(f"{'zhuxi wem ' * (i % 5 + 1)}", "bb") for i in range(9)] + [("zz", None), (None, "aa")]
    profiles = language.learn_profiles(spark.createDataFrame(known, "text string, lang string"))
    asked = spark.createDataFrame([("vari kolo kolo",), ("WEM!",), ("12 34",), (None,)], "text string")
    assert [r["lang_pred"] for r in language.identify(asked, profiles).collect()] == ["aa", "bb", "und", "und"]
    assert {r["lang_pred"] for r in language.identify(docs, {}).collect()} == {"und"}


def test_quality_finds_junk_without_labels(spark, docs):
    # Made-up texts: every third one shouts in marks.
    rows = [(i, prose(i, 80) if i % 3 else " ".join(f"{w.upper()}!!%%" for w in prose(i, 80).split())) for i in range(300)]
    scored = quality.score_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert np.mean([(r["quality"] > 0.5) == (r["doc_id"] % 3 > 0) for r in scored]) > 0.95
    assert quality.score_quality(docs).count() == 14 and quality.score_quality(docs.limit(0)).count() == 0


def test_nearest_neighbours_recall_and_odd_vectors(spark):
    r = np.random.default_rng(2)
    data = r.normal(size=(1500, 16))
    data[3] = data[100] * 2
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] * 16), (2150, [None] * 16)]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4), F.col("vec_id") % 50 == 0).collect()
    units = data / np.linalg.norm(data, axis=1, keepdims=True)
    near = units @ units.T
    np.fill_diagonal(near, -9)
    want = {(q, v) for q in range(0, 1500, 50) for v in np.argsort(-near[q])[:5]}
    assert len(want & {(r["query_id"], r["vec_id"]) for r in got}) >= 0.9 * len(want) and len(got) == 150
    assert all(abs(r["score"] - near[r["query_id"], r["vec_id"]]) < 1e-12 for r in got)
    assert [r["vec_id"] for r in got if (r["query_id"], r["rank"]) == (100, 1)] == [3]


def test_far_vectors_are_found_when_there_are_few(spark):
    rows = spark.createDataFrame([(0, [1.0] * 8), (1, [-1.0] * 8), (2, [1.0, -1.0] * 4)], "vec_id long, embedding array<double>")
    got = neighbours.nearest(rows, F.col("vec_id") == 0).collect()
    assert [(r["rank"], r["vec_id"], round(r["score"], 9)) for r in sorted(got)] == [(1, 2, 0.0), (2, 1, -1.0)]


def test_a_crowded_bucket_is_searched_in_parts(spark, monkeypatch):
    r = np.random.default_rng(3)
    ids, data = np.arange(6000), r.normal(size=(6000, 4))
    queries, best = (ids, data, np.linalg.norm(data, axis=1)), [[] for _ in ids]
    tracemalloc.start()
    neighbours.keep_nearest(best, queries, tuple(x[:4000] for x in queries), 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 6000 * 4000 * 8 and all(len(b) == 5 for b in best)  # less than all scores at once
    rows = spark.createDataFrame([(i, data[i % 300 if i % 3 else 0].tolist()) for i in range(600)], "vec_id long, embedding array<double>")
    want = sorted(neighbours.nearest(rows, F.col("vec_id") % 5 == 0).collect())
    monkeypatch.setattr(neighbours, "SHARE", 10)
    assert sorted(neighbours.nearest(rows, F.col("vec_id") % 5 == 0).collect()) == want


def test_fuzzy_passages(spark, docs):
    changed = prose(1, 90).split()
    changed[30], changed[61] = "other", "word"
    more = docs.select("doc_id", "text").union(spark.createDataFrame([(40, f"{prose(50, 70)} {' '.join(changed)} {prose(51, 70)}")], "doc_id long, text string"))
    found = {(r["doc_id"], r["first_word"], r["end_word"], r["other_id"]) for r in passages.shared_passages(more).collect()}
    assert (40, 70, 160, 5) in found and {d for d, *_ in found} >= {5, 6, 7, 8, 11, 12, 40}
    assert not {d for d, *_ in found} & {1, 2, 3, 4, 13}
    assert passages.shared_passages(docs.limit(0)).count() == 0
    assert passages.common_words(b"a b c d".split(), b"b x d".split()) == 2
