"""Pipeline stages on small made-up rows whose ids are null or repeated."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_corpus_operators import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], SCHEMA).repartition(3)


def test_one_row_of_every_group_of_near_duplicates_stays(spark):
    twice, unnamed, copied = prose(101, 200), prose(102, 200), prose(103, 200)
    rows = [(1, twice), (1, twice), (None, unnamed), (None, prose(104, 200)), (None, copied), (8, copied), (7, copied), (1, prose(105, 200))]
    kept = corpus_pipeline.drop_near_duplicates(spark, frame(spark, rows), "")
    want = [(1, twice), (None, unnamed), (None, prose(104, 200)), (7, copied), (1, prose(105, 200))]
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == sorted((i or 0, t) for i, t in want)
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    whole = corpus_pipeline.cut_repeats(spark, kept, "")
    assert sorted(r["text"] for r in whole.collect()) == sorted(t for _, t in want)


def test_leaks_go_by_text_not_by_id(spark, tmp_path):
    item = prose(110, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"{prose(111, 50)} {item}"), (None, prose(112, 50)), (3, f"{item} {prose(113, 50)}"), (3, prose(114, 50))]
    kept = corpus_pipeline.drop_leaks(spark, frame(spark, rows), str(tmp_path))
    assert sorted(r["text"] for r in kept.collect()) == sorted([prose(112, 50), prose(114, 50)])
