"""Reading the text tables and keeping intermediate results in shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortforge.session import checkpoint_root

# Shuffle files of a finished statement go at once, not when the driver next collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path of its own for this run under the folder that the cluster shares."""
    return f"{checkpoint_root(spark).rstrip('/')}/llm/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """df written as Parquet to shared storage and read back: it is computed
    once, later readers prune columns, and a lost executor costs no recomputation.
    Nothing needs the shuffles behind it any more, so their disk is freed."""
    spark = df.sparkSession
    path, before = new_folder(spark, purpose), spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
