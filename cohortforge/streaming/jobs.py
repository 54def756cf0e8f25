"""Streaming forms of the admission and diagnosis jobs.

Each job reads a table as a file stream, keeps a keyed aggregation in
Spark's checkpointed state store, and writes only the keys a micro-batch
changed (update mode) into a folder named by the batch id. A batch that is
replayed after a failure overwrites its own folder, so nothing is counted
twice, and the checkpoint lets a restart resume after the last committed
batch. The current table is a batch compaction of the change folders: the
state of every key only grows (a later admission, a larger count), so the
greatest value per key is its current one.

Diagnosis counts are added up instead: the state only knows which row_ids came
before, as ranges, and every batch writes the counts of its new rows.

No watermark is set: late rows are never dropped. The state then holds one
entry per key (subject, or day and type) or range of row_ids, which is bounded
by the number of subjects, calendar days and gaps, not by the row count.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..sources import tables as T


BATCH_BYTES = 1 << 30  # Parquet bytes of a micro-batch, about


def table_stream(spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A table read as a stream of its Parquet files, typed as in batch jobs.

    Waiting files arrive together, up to batch_bytes (or one larger file) at a
    time. Every micro-batch has a fixed cost for its plan and its saved progress,
    so their number must follow the size of the table, not the number of its files."""
    spec = T.ALL_TABLES[name]
    path = T.table_path(data_dir, name)
    table = spark.read.parquet(path)
    schema, files = table.schema, table.inputFiles()
    if not files:
        raise T.MissingInputError(f"{name}: no files at {path}")
    # A folder's files have names of their own; Spark lists them, whatever store they are in.
    if os.path.basename(files[0]) != os.path.basename(path):
        raw = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(path)
    else:
        raw = (spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
               .option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path)))
    return T.conform(raw, spec)


def run_to_changes(stream: DataFrame, out_dir: str, checkpoint: str, mode: str = "update",
                   shape: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> None:
    """Run a stateful stream over all available input, writing what each
    micro-batch changed or added to out_dir/batch=<id>."""

    def write(batch: DataFrame, batch_id: int) -> None:
        shape(batch).write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}"))

    q = (stream.writeStream.outputMode(mode).foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def _changes(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """All change rows written so far (none before the first batch)."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(schema).parquet(out_dir).drop("batch")
    except AnalysisException:
        return spark.createDataFrame([], schema)


# --- latest admission per subject -------------------------------------------


def latest_admission_updates(admissions: DataFrame) -> DataFrame:
    """Per subject, the admission with the greatest admit time (ties to the
    lowest hadm_id), as a running maximum of a struct."""
    best = F.max(F.struct(F.col("admittime"), (-F.col("hadm_id")).alias("neg_hadm"), F.col("hadm_id"),
                          F.col("admission_type"), F.col("insurance")))
    return (admissions.where(F.col("admittime").isNotNull() & F.col("subject_id").isNotNull())
            .groupBy("subject_id").agg(best.alias("best")))


def latest_admission_table(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = ("subject_id bigint, best struct<admittime:timestamp,neg_hadm:bigint,hadm_id:bigint,"
              "admission_type:string,insurance:string>")
    ch = _changes(spark, out_dir, schema)
    g = ch.groupBy("subject_id").agg(F.max("best").alias("best"))
    return g.select("subject_id", "best.hadm_id", "best.admittime", "best.admission_type", "best.insurance")


def admissions_stream_latest(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    out, cp = os.path.join(work, "changes"), os.path.join(work, "checkpoint")
    run_to_changes(latest_admission_updates(table_stream(spark, data_dir, "icu_admissions")), out, cp)
    table = os.path.join(work, "latest", uuid.uuid4().hex)  # a new version for each run
    latest_admission_table(spark, out).write.parquet(table)
    return spark.read.parquet(table)


# --- subjects per diagnosis category ----------------------------------------


ID_BLOCK = 1 << 20  # row_ids whose delivery is recorded under one key of the state
RANGES = "first array<bigint>, end array<bigint>"


def new_ids(ids: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which ids are new, each once, given those seen as ranges first <= id < end in
    ascending order; and the ranges with them. Neighbouring ids share a range."""
    fresh = np.zeros(len(ids), bool)
    fresh[np.unique(ids, return_index=True)[1]] = True
    at = np.searchsorted(first, ids, side="right") - 1
    fresh &= (at < 0) | (ids >= np.append(end, 0)[at])
    starts, ends = np.sort(np.append(first, ids[fresh])), np.sort(np.append(end, ids[fresh] + 1))
    opens = np.append(True, starts[1:] > ends[:-1])[: len(starts)]
    return fresh, starts[opens], ends[np.append(opens[1:], True)[: len(ends)]]


def first_deliveries(diagnoses: DataFrame) -> DataFrame:
    """(label, subject_id) of every row whose row_id was not delivered before.

    The state keeps ranges of row_ids. Ids are handed out without large gaps, so
    ranges grow together and their number does not follow the number of rows."""
    rows = diagnoses.select(F.floor(F.coalesce("row_id", F.lit(-1)) / ID_BLOCK).alias("block"), F.coalesce("row_id", F.lit(-1)).alias("row_id"), X.icd9_category("icd9_code").alias("label"), "subject_id")

    def keep_new(key, parts, state):
        first, end = (np.array(x, np.int64) for x in (state.get if state.exists else ((), ())))
        for part in parts:
            fresh, first, end = new_ids(part["row_id"].to_numpy(), first, end)
            yield part.loc[fresh, ["label", "subject_id"]]
        state.update((first.tolist(), end.tolist()))

    return rows.groupBy("block").applyInPandasWithState(keep_new, "label string, subject_id bigint", RANGES, "append", "NoTimeout")


def category_counts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    added = _changes(spark, out_dir, "label string, subject_id bigint, code_rows bigint")
    per = added.groupBy("label", "subject_id").agg(F.sum("code_rows").alias("code_rows"))
    return per.groupBy("label").agg(F.count("subject_id").alias("subjects"),
                                    F.sum("code_rows").cast("bigint").alias("code_rows"))


def diagnoses_stream_category_counts(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    """Every micro-batch adds the counts of its new rows per category and subject."""
    out, cp = os.path.join(work, "changes"), os.path.join(work, "checkpoint")
    count = lambda batch: batch.groupBy("label", "subject_id").agg(F.count("*").alias("code_rows"))
    run_to_changes(first_deliveries(table_stream(spark, data_dir, "icu_diagnoses")), out, cp, "append", count)
    return category_counts_table(spark, out)


# --- daily admissions and deaths --------------------------------------------


def daily_updates(admissions: DataFrame) -> DataFrame:
    """Running admissions and in-hospital deaths per (UTC day, type)."""
    return (admissions.where(F.col("admittime").isNotNull())
            .groupBy(F.to_date("admittime").alias("admit_day"), "admission_type")
            .agg(F.count(F.lit(1)).alias("admissions"),
                 F.count_if(F.col("hospital_expire_flag") == 1).alias("deaths")))


def daily_table(spark: SparkSession, out_dir: str) -> DataFrame:
    ch = _changes(spark, out_dir, "admit_day date, admission_type string, admissions bigint, deaths bigint")
    return ch.groupBy("admit_day", "admission_type").agg(
        F.max("admissions").alias("admissions"), F.max("deaths").alias("deaths"))


def admissions_daily_stream(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    out, cp = os.path.join(work, "changes"), os.path.join(work, "checkpoint")
    run_to_changes(daily_updates(table_stream(spark, data_dir, "icu_admissions")), out, cp)
    return daily_table(spark, out)
