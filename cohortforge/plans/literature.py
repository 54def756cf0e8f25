"""Literature jobs: articles from bulk citation XML, and the evidence for cohort requests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import literature as L
from ..session import work_dir
from ..sources import extract as E
from ..sources import tables as T


def scan_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """All articles of the citation table. Records that cannot be read are
    written beside the articles, with row_id and reason."""
    out = work_dir(spark, "scan_articles")
    articles, set_aside = L.parse_citations(spark.read.parquet(T.table_path(data_dir, "article_xml")))
    set_aside.write.parquet(os.path.join(out, "set_aside"))
    articles.write.parquet(os.path.join(out, "articles"))
    return spark.read.parquet(os.path.join(out, "articles"))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(T.table_path(data_dir, "cohort_requests"))


def rank_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best articles for every cohort request."""
    return L.rank_articles(scan_articles(spark, data_dir), requests(spark, data_dir))


def research_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort request, how many patients it fits, how they fared, and its articles."""
    asked = requests(spark, data_dir)
    ranked = rank_articles(spark, data_dir).groupBy("request_id").agg(F.sort_array(F.collect_list(F.struct("rank", "pmid")))["pmid"].alias("articles"))
    facts = L.patients_per_request(E.clean_rows(spark, data_dir), asked)
    return facts.join(ranked, "request_id", "left").withColumn("articles", F.coalesce("articles", F.array().cast("array<string>")))
