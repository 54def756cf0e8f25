"""Streaming jobs equal their batch answers and survive a restart."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortforge.operators import icu as I
from cohortforge.sources import tables as T
from cohortforge.streaming import jobs as J

from .conftest import assert_same_rows


@pytest.mark.parametrize("which", ["small", "odd"])
def test_latest_admission_stream_and_restart(spark, small_dir, odd_dir, which):
    d = small_dir if which == "small" else odd_dir
    work = tempfile.mkdtemp(prefix="stream-latest-")
    first = J.admissions_stream_latest(spark, d, work).collect()
    again = J.admissions_stream_latest(spark, d, work)  # restart from saved progress
    adm = T.read_table(spark, d, T.ICU_TABLES["icu_admissions"]).where(F.col("admittime").isNotNull())
    w = Window.partitionBy("subject_id").orderBy(F.desc("admittime"), "hadm_id")
    batch = (adm.withColumn("_r", F.row_number().over(w)).where("_r = 1")
             .select("subject_id", "hadm_id", "admittime", "admission_type", "insurance"))
    assert_same_rows(again, [r.asDict() for r in batch.collect()])
    assert len(first) == again.count()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_category_and_daily_streams_equal_batch(spark, small_dir, odd_dir, which):
    d = small_dir if which == "small" else odd_dir
    got = J.diagnoses_stream_category_counts(spark, d, tempfile.mkdtemp(prefix="stream-cat-"))
    dx = I.code_categories(T.read_table(spark, d, T.ICU_TABLES["icu_diagnoses"]))
    want = dx.groupBy("label").agg(F.count_distinct("subject_id").alias("subjects"),
                                   F.count(F.lit(1)).alias("code_rows"))
    assert_same_rows(got, [r.asDict() for r in want.collect()])
    daily = J.admissions_daily_stream(spark, d, tempfile.mkdtemp(prefix="stream-day-"))
    adm = T.read_table(spark, d, T.ICU_TABLES["icu_admissions"]).where(F.col("admittime").isNotNull())
    want = adm.groupBy(F.to_date("admittime").alias("admit_day"), "admission_type").agg(
        F.count(F.lit(1)).alias("admissions"), F.count_if(F.col("hospital_expire_flag") == 1).alias("deaths"))
    assert_same_rows(daily, [r.asDict() for r in want.collect()])


def test_folder_table_under_a_url_and_repeated_delivery(spark, small_dir):
    data, work = tempfile.mkdtemp(prefix="stream-table-"), tempfile.mkdtemp(prefix="stream-work-")
    rows = spark.read.parquet(os.path.join(small_dir, "icu_diagnoses.parquet"))
    rows.repartition(2).write.parquet(f"file://{data}/icu_diagnoses.parquet")
    first = J.diagnoses_stream_category_counts(spark, f"file://{data}", work).collect()
    assert sum(r["code_rows"] for r in first) == rows.count()
    rows.coalesce(1).write.mode("append").parquet(f"file://{data}/icu_diagnoses.parquet")  # the same rows again
    assert_same_rows(J.diagnoses_stream_category_counts(spark, f"file://{data}", work), [r.asDict() for r in first])


@pytest.mark.parametrize("job, table", [(J.admissions_daily_stream, "icu_admissions"), (J.diagnoses_stream_category_counts, "icu_diagnoses"),
                                        (J.admissions_stream_latest, "icu_admissions")])
def test_small_files_arrive_together(spark, small_dir, job, table):
    data, work = tempfile.mkdtemp(prefix="stream-table-"), tempfile.mkdtemp(prefix="stream-work-")
    spark.read.parquet(os.path.join(small_dir, f"{table}.parquet")).repartition(6).write.parquet(f"{data}/{table}.parquet")
    got = job(spark, data, work)
    assert_same_rows(got, [r.asDict() for r in job(spark, small_dir, tempfile.mkdtemp(prefix="stream-one-")).collect()])
    assert [name for name in os.listdir(f"{work}/changes") if name.startswith("batch=")] == ["batch=0"]


def test_delivered_ids_are_kept_as_ranges():
    draw, seen = np.random.default_rng(8), set()
    first = end = np.zeros(0, np.int64)
    for _ in range(60):
        ids = draw.integers(0, 300, 25)
        fresh, first, end = J.new_ids(ids, first, end)
        assert sorted(ids[fresh]) == sorted(set(ids.tolist()) - seen)
        seen |= set(ids.tolist())
        assert [i for a, b in zip(first, end) for i in range(a, b)] == sorted(seen)
        assert (first[1:] > end[:-1]).all()
    fresh, first, end = J.new_ids(np.arange(300), first, end)
    assert (first.tolist(), end.tolist()) == ([0], [300])
