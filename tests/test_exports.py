"""CSV and JSON exports read back equal to what was written."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from cohortforge.operators.patient import PATIENT_DDL
from cohortforge.sources import extract as E

from .conftest import assert_same_rows


def _tricky(spark):
    # Made-up rows: commas, quotes, a line break, an empty string and nulls.
    base = E.clean_rows(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).limit(3)
    odd = spark.createDataFrame(
        [("PTX1", 70, "f", 'say "hi", ok', "", None, ["DIABETES", "RENAL"], 2, 3, 4, 1.25, None, 0, 0, 1,
          "elderly", 2, 0, "synthea", "low", "line1\nline2"),
         ("PTX2", 70, " padded ", "\\N", "\\\\N", None, [], 0, 3, 4, 1.25, None, 0, 0, 1,
          "elderly", 2, 0, "synthea", "low", " ")],
        PATIENT_DDL)
    return base.unionByName(odd)


def test_csv_round_trip(spark):
    df = _tricky(spark)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    E.write_patients_csv(df, path)
    assert_same_rows(E.read_patients_csv(spark, path), [r.asDict() for r in df.collect()])


def test_json_round_trip_rounds_doubles(spark):
    df = _tricky(spark)
    path = os.path.join(tempfile.mkdtemp(prefix="json-"), "out")
    E.write_patients_json(df, path)
    back = spark.read.schema(PATIENT_DDL).json(path)
    want = df.withColumns({c: F.bround(c, 2) for c in ("hospital_los_days", "icu_los_days")})
    assert_same_rows(back, [r.asDict() for r in want.collect()])
    text = spark.read.text(path).where(F.col("value").contains("PTX1")).first()[0]
    assert '"icu_los_days":null' in text and '"diagnoses":["DIABETES","RENAL"]' in text
