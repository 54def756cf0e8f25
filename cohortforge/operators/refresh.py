"""Keep a stored ICU patient table current as new event rows arrive.

The store keeps merged facts per subject, not events, and the patient rows that
follow from them. Subjects are dealt to buckets by a hash. A store folder holds:
  facts/<attempt>/bucket=<b>      facts of the subjects of touched buckets
  patients/<attempt>/bucket=<b>   their patient rows
  ledger                          a row per applied batch: its attempt and buckets

Facts are sums, bit sets and maxima, so a batch is applied by merging its own
facts with those stored. It reads and rewrites only the buckets that its subjects
are in; a bucket's latest attempt counts. A subject that no longer qualifies has
no new patient row. The ledger row is written last. A batch already in the ledger
is skipped, and what an interrupted attempt left behind is never read, so a stop
anywhere neither skips nor repeats work.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..sources import tables as T
from . import icu as I
from .patient import PATIENT_COLUMNS, PATIENT_DDL

BUCKETS = 1024  # of a new store; a store keeps its own number
LEDGER = "version int, batch_id string, attempt string, of int, buckets array<int>"
FACTS_DDL = ", ".join(f"{name} {kind}" for name, kind in I.FACT_SCHEMA)


def ledger(spark: SparkSession, store: str) -> list[Row]:
    """One row per applied batch, in order."""
    try:
        return spark.read.schema(LEDGER).parquet(os.path.join(store, "ledger")).orderBy("version").collect()
    except AnalysisException:
        return []


def applied(spark: SparkSession, store: str) -> list[str]:
    return [r["batch_id"] for r in ledger(spark, store)]


def _stored(spark: SparkSession, store: str, kind: str, ddl: str, wanted: set[int] | None = None) -> DataFrame:
    """Rows of the wanted buckets (all by default), each from its latest attempt."""
    latest = {b: r["attempt"] for r in ledger(spark, store) for b in r["buckets"] if wanted is None or b in wanted}
    parts = [spark.read.schema(f"{ddl}, bucket int").parquet(os.path.join(store, kind, attempt)).where(F.col("bucket").isin([b for b, a in latest.items() if a == attempt])).drop("bucket")
             for attempt in sorted(set(latest.values()))]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], ddl)


def current(spark: SparkSession, store: str) -> DataFrame:
    """The stored patient table as of the last applied batch."""
    return _stored(spark, store, "patients", PATIENT_DDL)


def apply_batch(spark: SparkSession, store: str, batch_id: str, batch: dict[str, DataFrame], buckets: int = BUCKETS) -> bool:
    """Apply one arrival batch (table name -> rows of that table); returns
    False when the batch was applied before."""
    done = ledger(spark, store)
    if batch_id in {r["batch_id"] for r in done}:
        return False
    of, attempt = done[0]["of"] if done else buckets, uuid.uuid4().hex
    bucket = F.pmod(F.xxhash64("subject_id"), F.lit(of)).cast("int")
    arrived = I.subject_facts(**{name.removeprefix("icu_"): T.conform(rows, T.ICU_TABLES[name]) for name, rows in batch.items()})
    touched = {r["bucket"] for r in arrived.select(bucket.alias("bucket")).distinct().collect()}

    merged = I.merge_facts(_stored(spark, store, "facts", FACTS_DDL, touched).unionByName(arrived))
    facts, patients = (os.path.join(store, kind, attempt) for kind in ("facts", "patients"))
    merged.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(facts)
    rows = I.patient_rows(spark.read.schema(f"{FACTS_DDL}, bucket int").parquet(facts)).select(*PATIENT_COLUMNS)
    subject = F.pmod(F.xxhash64(F.col("patient_id").cast("bigint")), F.lit(of)).cast("int")
    rows.withColumn("bucket", subject).repartition("bucket").write.partitionBy("bucket").parquet(patients)
    spark.createDataFrame([(len(done) + 1, batch_id, attempt, of, sorted(touched))], LEDGER).coalesce(1).write.mode("append").parquet(os.path.join(store, "ledger"))
    return True
