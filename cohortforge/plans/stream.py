"""Streaming jobs over the ICU tables. Each takes (spark, data_dir), runs
the stream over all available input with its progress saved under the
shared checkpoint folder, and returns the current result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import work_dir
from ..streaming import jobs as J


def admissions_stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.admissions_stream_latest(spark, data_dir, work_dir(spark, "admissions_stream_latest"))


def diagnoses_stream_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.diagnoses_stream_category_counts(spark, data_dir, work_dir(spark, "diagnoses_stream_category_counts"))


def admissions_daily_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.admissions_daily_stream(spark, data_dir, work_dir(spark, "admissions_daily_stream"))
