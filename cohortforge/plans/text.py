"""Jobs over free-text tables. Each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.criteria import criteria_columns
from ..sources import tables as T


def extract_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every free-text request with the cohort criteria it mentions."""
    requests = spark.read.parquet(T.table_path(data_dir, "request_texts"))
    return requests.select("text_id", *[c.alias(n) for n, c in criteria_columns(F.col("text")).items()])
