"""Criteria found in request texts. All texts are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortforge.functions.criteria import criteria_columns
from cohortforge.plans.text import extract_criteria

NOTHING = {"diagnoses": [], "logic": "OR", "age_min": None, "age_max": None, "gender": None, "icu": None,
           "mortality": None, "risk_level": None, "complexity": None, "patients": None}

REQUESTS = {
    "Generate 200 elderly female patients with diabetes and\n high   blood pressure in the ICU":
        {"diagnoses": ["DIABETES", "HYPERTENSION"], "logic": "AND", "age_min": 65, "age_max": 100, "gender": "female", "icu": True, "patients": 200},
    "people aged 45-75 with stroke or sepsis with asthma who survived":
        {"diagnoses": ["NEUROLOGICAL", "RESPIRATORY", "SEPSIS"], "age_min": 45, "age_max": 75, "mortality": False},
    "NON-ICU admission for a young adult, 30 patients": {"icu": False, "age_min": 18, "age_max": 65, "patients": 30},
    "women over 65, severe kidney injury": {"diagnoses": ["RENAL", "TRAUMA"], "age_min": 65, "age_max": 100, "gender": "female", "risk_level": "high"},
    "under 40 and older men": {"age_min": 18, "age_max": 40, "gender": "male"},
    "  12 children, multiple wounds plus death": {"diagnoses": ["TRAUMA"], "age_min": 0, "age_max": 18, "mortality": True, "complexity": "high", "patients": 12},
    "other unknown woman, snow-critically mild and 7 more": {"icu": True, "risk_level": "low"},  # OTHER is no request; "snow critically" reads as two words
    "uncritical commend of 9": {},
    "insulin with tumor or, sample size 50": {"diagnoses": ["CANCER", "DIABETES"], "logic": "AND", "patients": 50},
    "": {}, None: {}, "\t \n": {},
}


@pytest.mark.parametrize("text", REQUESTS, ids=lambda t: repr(t)[:30])
def test_criteria_of_a_request(spark, text):
    frame = spark.createDataFrame([(text,)], "text string")
    found = frame.select(*[c.alias(n) for n, c in criteria_columns(F.col("text")).items()]).first().asDict()
    assert found == NOTHING | REQUESTS[text]


def test_every_request_gets_a_row(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/request_texts.parquet")
    assert extract_criteria(spark, odd_dir).count() == table.count()
