"""Cohort criteria that a free-text request mentions, as column expressions.

A criterion is a list of choices, each a value and the phrases that ask for it;
the first choice with a phrase in the text counts. Phrases match from the start
of a word ("complex" also finds "complexity"), in any case, and line breaks,
repeated spaces and hyphens between letters read as one space. Diagnoses are
found with the keywords that tag condition descriptions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import vocab

START, END = r"(?<![\p{L}\p{N}_])", r"(?![\p{L}\p{N}_])"
NUMBER = r"(\d{1,9})"

# Age ranges: a phrase, and the bounds it asks for. A bound that is a column index takes that number of the phrase.
AGES = [
    (f"aged? {NUMBER}-{NUMBER}", "first", "second"),
    (f"over {NUMBER}", "first", 100),
    (f"under {NUMBER}", 18, "first"),
    ("(?:elderly|old|geriatric)", 65, 100),
    ("(?:young|adult)", 18, 65),
    ("(?:pediatric|child)", 0, 18),
]
PATIENTS = [f"{START}generate {NUMBER}", f"{START}create {NUMBER}", f"{START}{NUMBER} patients", f"{START}sample size {NUMBER}", f"^{NUMBER}"]


def request_text(text: Column) -> Column:
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"(?U)\s+|(?<=\p{L})-(?=\p{L})", " ")
    return F.trim(F.regexp_replace(spaced, " +", " "))


def any_of(phrases: Iterable[str], whole: bool = False) -> str:
    return f"{START}(?:{'|'.join(phrases)}){END if whole else ''}"


def first_choice(text: Column, choices: list[tuple[object, list[str]]], whole: bool = False) -> Column:
    """The value of the first choice with a phrase in text, else null."""
    found = [F.when(text.rlike(any_of(phrases, whole)), F.lit(value)) for value, phrases in choices]
    return F.coalesce(*found)


def criteria_columns(text: Column) -> dict[str, Column]:
    t = request_text(text)
    keywords = {label: words for label, words in vocab.condition_keywords().items() if label != "OTHER"}
    diagnoses = F.array_compact(F.array(*[F.when(t.rlike(any_of(keywords[label])), F.lit(label)) for label in sorted(keywords)]))
    every = any_of(word for words in keywords.values() for word in words)
    between = F.regexp_extract(t, f"{every}(.*){every}", 1)
    joined = between.rlike(any_of(["and", "with", "plus"], whole=True)) & ~between.rlike(any_of(["or"], whole=True))

    def bound(which: int) -> Column:
        """Of the first age phrase found."""
        cases = F
        for phrase, *bounds in AGES:
            value = bounds[which]
            if isinstance(value, str):
                value = F.regexp_extract(t, START + phrase, ("first", "second").index(value) + 1).try_cast("int")
            cases = cases.when(t.rlike(START + phrase), value)
        return cases

    number = F.coalesce(*[F.regexp_extract(t, pattern, 1).try_cast("bigint") for pattern in PATIENTS])
    return {
        "diagnoses": diagnoses,
        "logic": F.when((F.size(diagnoses) > 1) & joined, "AND").otherwise("OR"),
        "age_min": bound(0),
        "age_max": bound(1),
        "gender": first_choice(t, [("female", ["female", "women"]), ("male", ["male", "men"])], whole=True),
        "icu": first_choice(t, [(False, ["non icu"]), (True, ["icu", "intensive care", "critical"])]),
        "mortality": first_choice(t, [(True, ["mortality", "death", "died"]), (False, ["survived", "survivor"])]),
        "risk_level": first_choice(t, [("high", ["high risk", "severe"]), ("low", ["low risk", "mild"])]),
        "complexity": first_choice(t, [("high", ["complex", "multiple", "comorbid"])]),
        "patients": number,
    }
