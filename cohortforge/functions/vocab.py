"""Clinical vocabularies, code groupings and default parameter tables.

Every table here is a default: operators take it as an argument so a caller
can supply another grouper, target mix or rule set.
"""

from __future__ import annotations

# Diagnosis categories in vocabulary order; this order decides the order of
# matched labels, of training flags and of the "first set flag" fallbacks.
CATEGORIES = [
    "DIABETES", "CARDIOVASCULAR", "HYPERTENSION", "RENAL", "RESPIRATORY",
    "SEPSIS", "NEUROLOGICAL", "TRAUMA", "CANCER", "OTHER",
]

# The same labels in ascending text order, which is how a stored set is sorted.
SORTED_CATEGORIES = sorted(CATEGORIES)

# Categories counted twice by the comorbidity score and weighted 3 by risk.
SEVERE = ["SEPSIS", "CANCER", "NEUROLOGICAL", "TRAUMA"]

# Categories weighted 2 by the risk score.
MODERATE = ["CARDIOVASCULAR", "RESPIRATORY", "RENAL"]

# Keyword substrings per category, matched against normalised text.
CATEGORY_KEYWORDS = {
    "DIABETES": ["diabetes", "diabetic", "hyperglycemia", "insulin", "glucose"],
    "CARDIOVASCULAR": ["cardiac", "heart", "coronary", "myocardial", "cardiovascular", "angina"],
    "HYPERTENSION": ["hypertension", "hypertensive", "blood pressure", "high bp"],
    "RENAL": ["kidney", "renal", "nephritis", "dialysis", "creatinine"],
    "RESPIRATORY": ["copd", "asthma", "pneumonia", "respiratory", "lung", "bronchitis"],
    "SEPSIS": ["sepsis", "septic", "infection", "bacteremia"],
    "NEUROLOGICAL": ["stroke", "seizure", "neurological", "brain", "cerebral"],
    "TRAUMA": ["trauma", "fracture", "injury", "accident", "wound"],
    "CANCER": ["cancer", "tumor", "malignant", "carcinoma", "oncology"],
    "OTHER": ["other", "unspecified", "unknown"],
}

# Extra phrases used when tagging condition descriptions. Of these only the
# COPD phrase adds a match that the keywords above do not already give.
CONDITION_EXTRA_KEYWORDS = {
    "RESPIRATORY": ["chronic obstructive pulmonary disease"],
}


def condition_keywords() -> dict[str, list[str]]:
    """Keyword lists for condition descriptions: the vocabulary plus extras."""
    out = {k: list(v) for k, v in CATEGORY_KEYWORDS.items()}
    for k, extra in CONDITION_EXTRA_KEYWORDS.items():
        out[k] = out[k] + [e for e in extra if e not in out[k]]
    return out


def _codes(lo: int, hi: int, width: int) -> list[str]:
    return [str(i).zfill(width) for i in range(lo, hi + 1)]


# ICD-9 groupings by the first three characters of the code, as inclusive
# numeric ranges per category.
ICD9_THREE_CHAR_RANGES = {
    "DIABETES": [(250, 250)],
    "CARDIOVASCULAR": [(410, 414), (428, 428)],
    "HYPERTENSION": [(401, 405)],
    "RENAL": [(580, 586)],
    "RESPIRATORY": [(486, 486), (490, 494), (496, 496)],
    "SEPSIS": [(38, 38), (995, 995)],
    "NEUROLOGICAL": [(345, 345), (430, 437)],
    "TRAUMA": [(800, 819)],
    "CANCER": [(140, 165), (170, 176), (179, 199)],
}

# Coarser fallback groupings by the first two characters of the code.
ICD9_TWO_CHAR_RANGES = {
    "DIABETES": [(25, 25)],
    "HYPERTENSION": [(40, 40)],
    "CARDIOVASCULAR": [(41, 43)],
    "RESPIRATORY": [(49, 49)],
    "RENAL": [(58, 58)],
    "SEPSIS": [(3, 3), (99, 99)],
    "CANCER": [(14, 19)],
    "TRAUMA": [(80, 87)],
}


def icd9_prefix_map(ranges: dict[str, list[tuple[int, int]]], width: int) -> dict[str, str]:
    """Expand category ranges into a prefix -> category dictionary."""
    out: dict[str, str] = {}
    for label, spans in ranges.items():
        for lo, hi in spans:
            for code in _codes(lo, hi, width):
                out[code] = label
    return out


# Target mix of exact diagnosis sets (sorted, upper-case) and their shares.
TARGET_MIX = [
    (["DIABETES"], 0.08),
    (["CARDIOVASCULAR"], 0.12),
    (["HYPERTENSION"], 0.05),
    (["RESPIRATORY"], 0.07),
    (["RENAL"], 0.03),
    (["SEPSIS"], 0.05),
    (["DIABETES", "HYPERTENSION"], 0.09),
    (["DIABETES", "RENAL"], 0.05),
    (["CARDIOVASCULAR", "DIABETES"], 0.06),
    (["CARDIOVASCULAR", "HYPERTENSION"], 0.08),
    (["HYPERTENSION", "RENAL"], 0.04),
    (["CARDIOVASCULAR", "RESPIRATORY"], 0.03),
    (["DIABETES", "HYPERTENSION", "RENAL"], 0.06),
    (["CARDIOVASCULAR", "DIABETES", "HYPERTENSION"], 0.05),
    (["CARDIOVASCULAR", "HYPERTENSION", "RENAL"], 0.03),
    (["CARDIOVASCULAR", "HYPERTENSION", "RESPIRATORY"], 0.02),
    (["CARDIOVASCULAR", "SEPSIS"], 0.02),
    (["CANCER", "SEPSIS"], 0.02),
    (["OTHER"], 0.05),
]

# Co-occurrence rules: probability of adding the second label to a patient
# who holds the first.
CO_OCCURRENCE_RULES = [
    ("DIABETES", "HYPERTENSION", 0.55),
    ("DIABETES", "RENAL", 0.25),
    ("DIABETES", "CARDIOVASCULAR", 0.35),
    ("DIABETES", "SEPSIS", 0.15),
    ("HYPERTENSION", "RENAL", 0.75),
    ("HYPERTENSION", "CARDIOVASCULAR", 0.60),
    ("HYPERTENSION", "DIABETES", 0.30),
    ("CARDIOVASCULAR", "HYPERTENSION", 0.70),
    ("CARDIOVASCULAR", "DIABETES", 0.25),
    ("CARDIOVASCULAR", "RENAL", 0.40),
    ("CARDIOVASCULAR", "RESPIRATORY", 0.20),
    ("RESPIRATORY", "CARDIOVASCULAR", 0.30),
    ("RESPIRATORY", "HYPERTENSION", 0.56),
    ("RESPIRATORY", "SEPSIS", 0.12),
    ("RENAL", "HYPERTENSION", 0.80),
    ("RENAL", "DIABETES", 0.40),
    ("RENAL", "CARDIOVASCULAR", 0.50),
    ("SEPSIS", "CARDIOVASCULAR", 0.30),
    ("SEPSIS", "RESPIRATORY", 0.25),
    ("SEPSIS", "CANCER", 0.20),
    ("SEPSIS", "RENAL", 0.15),
    ("CANCER", "SEPSIS", 0.30),
    ("CANCER", "CARDIOVASCULAR", 0.15),
    ("CANCER", "RESPIRATORY", 0.10),
]

# Age-group multipliers applied to the probability of adding a label.
AGE_MULTIPLIERS = [
    ("young_adult", "DIABETES", 0.5),
    ("young_adult", "HYPERTENSION", 0.3),
    ("young_adult", "CARDIOVASCULAR", 0.2),
    ("young_adult", "TRAUMA", 2.0),
    ("young_adult", "SEPSIS", 0.7),
    ("middle_aged", "DIABETES", 1.0),
    ("middle_aged", "HYPERTENSION", 1.0),
    ("middle_aged", "CARDIOVASCULAR", 1.0),
    ("middle_aged", "CANCER", 1.5),
    ("middle_aged", "RESPIRATORY", 1.2),
    ("elderly", "DIABETES", 1.3),
    ("elderly", "HYPERTENSION", 1.5),
    ("elderly", "CARDIOVASCULAR", 1.8),
    ("elderly", "RENAL", 1.6),
    ("elderly", "SEPSIS", 1.4),
    ("very_elderly", "DIABETES", 1.2),
    ("very_elderly", "HYPERTENSION", 1.8),
    ("very_elderly", "CARDIOVASCULAR", 2.0),
    ("very_elderly", "RENAL", 2.0),
    ("very_elderly", "SEPSIS", 1.8),
    ("very_elderly", "NEUROLOGICAL", 2.5),
]

# Admission types and insurers of the patient table.
ADMISSION_TYPES = {"EMERGENCY": "Emergency", "URGENT": "Urgent", "ELECTIVE": "Elective"}
INSURERS = ["Medicare", "Medicaid", "Private", "Government", "Self Pay"]
RISK_LEVELS = ["low", "medium", "high", "critical"]
UTILIZATION_LEVELS = ["low", "medium", "high"]
AGE_GROUPS = ["young_adult", "middle_aged", "elderly", "very_elderly"]


def flag_name(label: str) -> str:
    """Name of the 0/1 training column for a category."""
    return "has_" + label.lower()


FLAG_COLUMNS = [flag_name(c) for c in CATEGORIES]
