"""Preparing documents for language-model training, from raw rows to token ids.

Each stage is a function (spark, docs, data_dir) -> DataFrame over the documents
that the stage before it kept. run() applies them in order and writes every
stage's result to shared storage, so a lost executor never costs a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.llm import bpe, decontamination, repeats, simhash, toxicity
from cohortforge.llm.queries import tokenizer_file
from cohortforge.llm.storage import stored, table

# A passage of 50 words should go if other documents have it too. In texts of
# short words it takes about 240 bytes; a longer limit would leave it in.
REPEATED_BYTES = 240


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model scores under 0.7; it learns from all labelled ones."""
    texts, labels = toxicity.labelled_sample(docs, table(spark, data_dir, "labels"))
    return toxicity.score(docs, toxicity.train(texts, labels)).where("score < 0.7").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of every SimHash group: the one of least doc_id, one without an id only if none has one."""
    # Ids may be null or repeated, so rows get numbers; written, because a second reading could number them otherwise.
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = simhash.near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"), shingle=4, distance=4)
    ranked = groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    first = ranked.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the strings of REPEATED_BYTES that occur more than once."""
    cut = repeats.without_repeats(docs, REPEATED_BYTES, as_text=True)
    changed = F.col("n_removed") > 0
    texts = cut.withColumn("text", F.when(changed, F.col("kept")).otherwise(F.col("text")))
    return texts.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    # Found by text: a document without an id can leak too, and one that shares its id with a leak need not.
    marked = docs.withColumn("_mark", F.xxhash64(F.coalesce("text", F.lit(""))))
    leaks = decontamination.leaked_items(marked.select(F.col("_mark").alias("doc_id"), "text"), table(spark, data_dir, "benchmark"))
    return marked.join(leaks.select(F.col("doc_id").alias("_mark")).distinct(), "_mark", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, token ids and their number, ready to be packed for training."""
    coded = bpe.encode(docs.select("doc_id", "source", "lang", "text"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return coded.select("doc_id", "source", "lang", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_strings", cut_repeats),
    ("decontamination", drop_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
