"""Corpus jobs over a data folder, of the form job(spark, data_dir) -> DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe, decontamination, language, lexical_search, mixing, neighbours, passages, quality, repeats, simhash, token_files, toxicity, vector_codes
from .groups import join_totals
from .storage import stored, table


def tokenizer_file(name: str) -> bytes:
    """A tokenizer file from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def held_out() -> Column:
    """True for the third of documents that no model learns from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents to token files, read the files back and describe every document."""
    return token_files.token_file_digest(spark, table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json").decode())


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents with the multilingual ranks, decode them, and give digests of both."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = bpe.decode(bpe.encode(table(spark, data_dir, "documents").select("doc_id", "text"), ranks), ranks)
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near-duplicates."""
    groups = simhash.near_duplicate_groups(table(spark, data_dir, "documents"), shingle=4, distance=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, what is left once 400-byte strings that occur elsewhere are gone."""
    cut = repeats.without_repeats(table(spark, data_dir, "documents").select("doc_id", "text"), 400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains."""
    return decontamination.leaked_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones that are not held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    texts, labels = toxicity.labelled_sample(docs, table(spark, data_dir, "labels").where(~held_out()))
    scored = toxicity.score(docs, toxicity.train(texts, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest rows found for every fiftieth embedding."""
    return neighbours.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that documents share, changed words allowed."""
    return passages.shared_passages(table(spark, data_dir, "documents"))


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    docs = table(spark, data_dir, "documents")
    profiles = language.learn_profiles(docs.where(~held_out()))
    return language.identify(docs.select("doc_id", "text"), profiles).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from heuristics that label each other."""
    return quality.score_quality(table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "quality", "weak_label", (F.col("quality") >= 0.5).cast("int").alias("predicted"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight codebook entries for every embedding, and the error of its label's embeddings together."""
    coded, codebooks = vector_codes.compress(table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = stored(coded, "vector-codes")
    by_label = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("vectors")), "label-errors")
    code = F.lower(F.array_join(F.transform("code", lambda entry: F.lpad(F.hex(entry), 2, "0")), ""))
    return join_totals(coded, by_label, "label", "vectors").select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return lexical_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), k=10)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix of all sources takes each document, in words."""
    return mixing.mix_sources(table(spark, data_dir, "documents"))
