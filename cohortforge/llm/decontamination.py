"""Benchmark decontamination: short test items found inside long documents.

Containment, not resemblance, decides: an item counts as leaked if at least
`threshold` of its distinct five-word shingles stand in one document. Items are
partitioned by size. In each size class an item's MinHash sketch (its shingles
of least permuted hash) is one longer than the number of shingles a match may
lack, so every document over the threshold holds part of the sketch: the
search loses nothing. Sketches are looked up in the shingles of all documents,
and each pair found is verified by exact shingle containment. All steps are
built-in column expressions.

Words are runs of letters and digits, lower-cased. A null text, or one of fewer
than five words, has no shingle and matches nothing. Repeated items and
documents each report. A document without an id is not reported. Empty tables
give no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def shingled(texts: DataFrame, size: int = 5) -> DataFrame:
    """texts with column `text` replaced by `shingles`: a hash for each word
    shingle, repeats included; none for a short or null text."""
    words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    others = [c for c in texts.columns if c != "text"]
    # A column of its own: inside the expression below the text would be split again for every shingle.
    cut = texts.select(*others, words.alias("words"))
    hashed = F.transform(F.sequence(F.lit(1), F.size("words") - (size - 1)), lambda i: F.xxhash64(F.slice("words", i, size)))
    return cut.select(*others, F.when(F.size("words") >= size, hashed).otherwise(F.array().cast("array<long>")).alias("shingles"))


def item_sketches(items: DataFrame, threshold: float, size: int) -> DataFrame:
    """item_id, its shingles, how many a match may lack, and the sketch of its size class."""
    sized = shingled(items.select("item_id", "text"), size).withColumn("shingles", F.array_distinct("shingles"))
    n = F.size("shingles")
    longest = F.pow(2, F.ceil(F.log2(n)))  # of the size class
    return sized.select(
        "item_id", "shingles",
        F.floor(n * (1 - threshold) + 1e-9).cast("int").alias("may_lack"),
        F.slice(F.transform(F.array_sort(F.transform("shingles", lambda s: F.struct(F.xxhash64(s, F.lit(1)).alias("order"), s.alias("s")))), lambda x: x["s"]), 1, F.floor(longest * (1 - threshold)).cast("int") + 1).alias("sketch"),
    )


def leaked_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8, size: int = 5) -> DataFrame:
    """doc_id, item_id and containment of every benchmark item (item_id, text)
    that a document (doc_id, text) contains."""
    sketched = stored(item_sketches(items, threshold, size), "sketches")
    # Written first: the planner then knows its true size and broadcasts it only if it is small.
    seeds = stored(sketched.select("item_id", (F.size("sketch") - F.col("may_lack")).alias("least_hits"), F.explode_outer("sketch").alias("shingle")), "seeds")
    # explode() would first filter on the array's size, below the split, and so compute it anew.
    spread = shingled(docs.select("doc_id", "text"), size).select("doc_id", F.explode_outer("shingles").alias("shingle"))
    found = spread.join(seeds, "shingle").distinct().groupBy("doc_id", "item_id").agg(F.count("*").alias("hits"), F.first("least_hits").alias("least_hits"))
    pairs = stored(found.where("hits >= least_hits").select("doc_id", "item_id"), "candidates")
    texts = docs.select("doc_id", "text").join(pairs.select("doc_id").distinct(), "doc_id")
    held = shingled(texts, size).select("doc_id", F.array_distinct("shingles").alias("held"))
    checked = held.join(pairs, "doc_id").join(sketched.select("item_id", "shingles"), "item_id")
    containment = F.size(F.array_intersect("held", "shingles")) / F.size("shingles")
    return checked.select("doc_id", "item_id", containment.alias("containment")).where(F.col("containment") >= threshold).distinct()
