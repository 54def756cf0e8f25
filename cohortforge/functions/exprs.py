"""Column expressions for the patient table.

Every function maps Columns to a Column built from Spark SQL functions, so it
runs inside whole-stage code generation on the executors and works the same
on a batch or a streaming DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import vocab

ColumnOrName = Column | str


def _c(x: ColumnOrName) -> Column:
    return F.col(x) if isinstance(x, str) else x


def strip_ws(x: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace of any kind (tabs included)."""
    return F.regexp_replace(_c(x), r"(?U)^\s+|\s+$", "")


def round1(x: ColumnOrName) -> Column:
    """Round to one decimal, ties to even on the scaled value."""
    return F.rint(_c(x) * 10.0) / 10.0


def clip(x: ColumnOrName, lo=None, hi=None) -> Column:
    """Clip to [lo, hi]; nulls and NaN pass through unchanged."""
    c = _c(x)
    out = c
    if lo is not None:
        out = F.greatest(out, F.lit(lo))
    if hi is not None:
        out = F.least(out, F.lit(hi))
    return F.when(c.isNull() | F.isnan(c.cast("double")), c).otherwise(out)


def age_years(birth: ColumnOrName, ref: ColumnOrName) -> Column:
    """Whole years from birth to ref, one less before the birthday, at least 0.

    The comparison is on (month, day), so a 29 February birthday is reached
    on 1 March in other years.
    """
    b, r = _c(birth), _c(ref)
    before = (F.month(r) < F.month(b)) | (
        (F.month(r) == F.month(b)) & (F.dayofmonth(r) < F.dayofmonth(b))
    )
    years = F.year(r) - F.year(b) - F.when(before, 1).otherwise(0)
    return F.greatest(years, F.lit(0)).cast("int")


def age_group(age: ColumnOrName) -> Column:
    a = _c(age)
    return (
        F.when(a.isNull(), F.lit(None).cast("string"))
        .when(a < 18, "pediatric")
        .when(a < 40, "young_adult")
        .when(a < 65, "middle_aged")
        .when(a < 80, "elderly")
        .otherwise("very_elderly")
    )


def duration_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Fractional days from start to end; null when either end is missing."""
    return (F.unix_micros(_c(end)) - F.unix_micros(_c(start))) / 86_400_000_000.0


def los_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Length of stay in days; 0.0 if negative or either end is missing."""
    return F.coalesce(F.greatest(duration_days(start, end), F.lit(0.0)), F.lit(0.0))


def normalize_text(text: ColumnOrName) -> Column:
    """Lower-case, delete all but ASCII letters, digits and whitespace,
    collapse whitespace runs to one space and trim. Null gives ''."""
    t = F.lower(F.coalesce(_c(text), F.lit("")))
    t = F.regexp_replace(t, r"(?U)[^a-z0-9\s]", "")
    t = F.regexp_replace(t, r"(?U)\s+", " ")
    return F.trim(t)


def _any_contains(norm: Column, words: Sequence[str]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | norm.contains(w)
    return cond


def keyword_hits(norm: ColumnOrName, keywords: dict[str, list[str]]) -> dict[str, Column]:
    """Per category, a boolean Column: some keyword is a substring."""
    n = _c(norm)
    return {label: _any_contains(n, words) for label, words in keywords.items()}


def found_keywords(norm: ColumnOrName, keywords: dict[str, list[str]]) -> Column:
    """The keywords that occur in the text, in vocabulary order, each once."""
    n = _c(norm)
    seen: list[str] = []
    for words in keywords.values():
        for w in words:
            if w not in seen:
                seen.append(w)
    return F.array_compact(F.array(*[F.when(n.contains(w), F.lit(w)) for w in seen]))


def hit_labels(hits: dict[str, Column], order: Sequence[str]) -> Column:
    """Labels whose hit is true, in the given order."""
    return F.array_compact(
        F.array(*[F.when(hits[label], F.lit(label)) for label in order if label in hits])
    )


def condition_labels(norm: ColumnOrName, keywords: dict[str, list[str]] | None = None) -> Column:
    """Categories mentioned by a normalised description, in vocabulary order.

    No hit, or an empty text, gives [OTHER]."""
    kw = keywords or vocab.condition_keywords()
    labels = hit_labels(keyword_hits(norm, kw), list(kw))
    return F.when(F.size(labels) == 0, F.array(F.lit("OTHER"))).otherwise(labels)


# ---------------------------------------------------------------------------
# Label sets as bit masks. Bits follow ascending label order, so decoding a
# mask gives a sorted array. A mask is a fixed-width value, which lets a
# per-patient union run as a plain bit_or hash aggregate.


def label_bit(label: str) -> int:
    return 1 << vocab.SORTED_CATEGORIES.index(label)


OTHER_BIT = label_bit("OTHER")


def condition_mask(norm: ColumnOrName, keywords: dict[str, list[str]] | None = None) -> Column:
    """Bit mask of condition_labels."""
    kw = keywords or vocab.condition_keywords()
    hits = keyword_hits(norm, kw)
    m = F.lit(0)
    for label, hit in hits.items():
        m = m + F.when(hit, F.lit(label_bit(label))).otherwise(F.lit(0))
    return F.when(m == 0, F.lit(OTHER_BIT)).otherwise(m).cast("int")


def labels_mask(labels: ColumnOrName) -> Column:
    """Bit mask of the known categories in an array of labels."""
    arr = _c(labels)
    m = F.lit(0)
    for label in vocab.SORTED_CATEGORIES:
        m = m + F.when(F.array_contains(arr, label), F.lit(label_bit(label))).otherwise(F.lit(0))
    return m.cast("int")


def drop_other_if_more(mask: ColumnOrName) -> Column:
    """Remove OTHER from a set mask when any other label is present."""
    m = _c(mask)
    rest = m.bitwiseAND(F.lit(~OTHER_BIT & 0x3FF))
    return F.when(rest != 0, rest).otherwise(m)


def mask_labels(mask: ColumnOrName) -> Column:
    """Decode a mask into a sorted array of labels."""
    m = _c(mask)
    return F.array_compact(
        F.array(
            *[
                F.when(m.bitwiseAND(F.lit(label_bit(lab))) != 0, F.lit(lab))
                for lab in vocab.SORTED_CATEGORIES
            ]
        )
    )


# ---------------------------------------------------------------------------
# ICD-9 grouping


def _literal_map(d: dict[str, str | int]) -> Column:
    items = []
    for k, v in d.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def icd9_category(
    code: ColumnOrName,
    three_char: dict[str, str] | None = None,
    two_char: dict[str, str] | None = None,
) -> Column:
    """One category per code: three-character prefix, two-character prefix,
    else OTHER. Codes are text; leading zeros matter."""
    m3 = _literal_map(three_char or vocab.icd9_prefix_map(vocab.ICD9_THREE_CHAR_RANGES, 3))
    m2 = _literal_map(two_char or vocab.icd9_prefix_map(vocab.ICD9_TWO_CHAR_RANGES, 2))
    c = F.upper(strip_ws(code))
    return F.coalesce(
        F.try_element_at(m3, F.substring(c, 1, 3)),
        F.try_element_at(m2, F.substring(c, 1, 2)),
        F.lit("OTHER"),
    )


def category_bit(label: ColumnOrName) -> Column:
    """Bit of a category label Column (0 for an unknown label).

    The label stands in the expression once: one that is costly to find is
    then found once a row, not once a category."""
    bits = _literal_map({name: label_bit(name) for name in vocab.SORTED_CATEGORIES})
    return F.coalesce(F.try_element_at(bits, _c(label)), F.lit(0)).cast("int")


# ---------------------------------------------------------------------------
# JSON label text


def parse_labels(text: ColumnOrName) -> Column:
    """JSON array text to a distinct, sorted array of trimmed upper-case labels.

    Null, empty, blank or malformed text gives []."""
    parsed = F.from_json(
        _c(text), "array<string>", {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}
    )
    cleaned = F.transform(F.array_compact(parsed), lambda x: F.upper(strip_ws(x)))
    return F.coalesce(F.array_sort(F.array_distinct(cleaned)), F.array().cast("array<string>"))


def labels_json(labels: ColumnOrName) -> Column:
    return F.to_json(_c(labels))


# ---------------------------------------------------------------------------
# Derived patient metrics


def _lit_array(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def severe_count(dx: ColumnOrName) -> Column:
    return F.size(F.array_intersect(_c(dx), _lit_array(vocab.SEVERE)))


def moderate_count(dx: ColumnOrName) -> Column:
    return F.size(F.array_intersect(_c(dx), _lit_array(vocab.MODERATE)))


def comorbidity_score(dx: ColumnOrName) -> Column:
    d = _c(dx)
    return F.least(F.size(d) + severe_count(d), F.lit(10)).cast("int")


def _ladder(x: Column, steps: Sequence[tuple[float, int]]) -> Column:
    out = None
    for threshold, pts in steps:
        out = (F.when(x >= threshold, pts) if out is None else out.when(x >= threshold, pts))
    return out.otherwise(0)


def risk_points(age: ColumnOrName, dx: ColumnOrName, score: ColumnOrName) -> Column:
    a, d, s = _c(age), _c(dx), _c(score)
    n = F.size(d)
    sev = severe_count(d)
    mod = moderate_count(d)
    label_pts = sev * 3 + mod * 2 + (n - sev - mod)
    young = (
        F.when((a < 40) & (sev >= 2), 2)
        .when((a < 40) & (sev == 1) & (n >= 3), 1)
        .otherwise(0)
    )
    return (
        _ladder(a, [(80, 3), (65, 2), (50, 1)])
        + label_pts
        + young
        + _ladder(s, [(7, 3), (5, 2), (3, 1)])
    )


def risk_level(age: ColumnOrName, dx: ColumnOrName, score: ColumnOrName) -> Column:
    p = risk_points(age, dx, score)
    return (
        F.when(p >= 10, "critical").when(p >= 7, "high").when(p >= 4, "medium").otherwise("low")
    )


def utilization_points(hosp, icu, procs, meds) -> Column:
    return (
        _ladder(_c(hosp), [(14, 3), (7, 2), (3, 1)])
        + _ladder(_c(icu), [(7, 3), (3, 2), (1, 1)])
        + _ladder(_c(procs), [(10, 2), (5, 1)])
        + _ladder(_c(meds), [(15, 2), (8, 1)])
    )


def utilization_category(hosp, icu, procs, meds) -> Column:
    p = utilization_points(hosp, icu, procs, meds)
    return F.when(p >= 8, "high").when(p >= 4, "medium").otherwise("low")


def high_complexity(n_labels, score, icu_los) -> Column:
    cond = (
        F.coalesce(_c(n_labels) >= 3, F.lit(False))
        | F.coalesce(_c(score) >= 5, F.lit(False))
        | F.coalesce(_c(icu_los) >= 7, F.lit(False))
    )
    return cond.cast("int")


def primary_diagnosis(dx: ColumnOrName) -> Column:
    """The set's first element if it is a known category, else OTHER."""
    first = F.get(_c(dx), 0)
    return F.when(first.isin(*vocab.CATEGORIES), first).otherwise(F.lit("OTHER"))


def labels_to_flags(dx: ColumnOrName) -> list[Column]:
    d = _c(dx)
    return [
        F.coalesce(F.array_contains(d, label), F.lit(False)).cast("int").alias(vocab.flag_name(label))
        for label in vocab.CATEGORIES
    ]


def flags_to_labels(primary: ColumnOrName = "primary_diagnosis", threshold: float = 0.5) -> Column:
    """Sorted categories whose has_ flag exceeds the threshold; if none,
    [primary] when it is a known category, else [OTHER]."""
    picked = F.array_compact(
        F.array(
            *[
                F.when(F.coalesce(F.col(vocab.flag_name(lab)), F.lit(0.0)) > threshold, F.lit(lab))
                for lab in vocab.SORTED_CATEGORIES
            ]
        )
    )
    p = _c(primary)
    fallback = F.when(p.isin(*vocab.CATEGORIES), F.array(p)).otherwise(F.array(F.lit("OTHER")))
    return F.when(F.size(picked) > 0, picked).otherwise(fallback)
