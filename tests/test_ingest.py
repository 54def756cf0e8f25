"""Typed copies of the tables serve later jobs until the raw tables change."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortforge.plans import ehr
from cohortforge.sources import tables as T


def _write(spark, folder, people):
    """Made-up record tables."""
    tables = {
        "ehr_patients": ([(p, dt.date(1950, 1, 1), None, "F", "x") for p in people], "id string, birthdate date, deathdate date, gender string, ethnicity string"),
        "ehr_conditions": ([(p, "asthma", 5) for p in people], "patient string, description string, extra int"),
        "ehr_procedures": ([(people[0],)], "patient string"),
        "ehr_medications": ([(None,)], "patient string"),
    }
    for name, (rows, kind) in tables.items():
        spark.createDataFrame(rows, kind).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_builds_read_what_was_ingested(spark, tmp_path):
    folder = str(tmp_path)
    _write(spark, folder, ["a", "b"])
    counts = {r["table_name"]: (r["rows"], r["patients"]) for r in ehr.ehr_ingest(spark, folder).collect()}
    assert counts == {"ehr_patients": (2, 2), "ehr_conditions": (2, 2), "ehr_procedures": (1, 1), "ehr_medications": (1, 0)}
    typed = T.read_ehr(spark, folder)
    assert all("/typed/" in f for t in typed.values() for f in t.inputFiles())
    assert typed["ehr_patients"].schema["healthcare_coverage"].dataType.typeName() == "double"
    _write(spark, folder, ["a", "b", "c"])  # written again, so the copies are out of date
    assert T.read_ehr(spark, folder)["ehr_patients"].count() == 3
    ehr.ehr_ingest(spark, folder)
    again = T.read_ehr(spark, folder)["ehr_patients"]
    assert again.count() == 3 and "/typed/" in again.inputFiles()[0]


def test_a_missing_table_or_column_stops_the_ingest(spark, tmp_path):
    with pytest.raises(T.MissingInputError, match="not found"):
        ehr.ehr_ingest(spark, str(tmp_path))
    _write(spark, str(tmp_path), ["a"])
    spark.createDataFrame([("a",)], "patient string").write.mode("overwrite").parquet(f"{tmp_path}/ehr_conditions.parquet")
    with pytest.raises(T.MissingInputError, match="description"):
        ehr.ehr_ingest(spark, str(tmp_path))
    assert not T.typed_copies(spark, str(tmp_path))
