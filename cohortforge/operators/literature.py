"""Articles read from citation XML, and searched for many requests at once."""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

ARTICLE_SCHEMA = ("pmid string, title string, abstract string, authors array<string>, journal string, year int, "
                  "doi string, subjects array<string>, study_types array<string>")

# Subject headings that stand for a diagnosis category; any other category is looked up by its own name.
SUBJECT_TERMS = {
    "RESPIRATORY": "respiratory tract diseases",
    "DIABETES": "diabetes mellitus",
    "CARDIOVASCULAR": "cardiovascular diseases",
    "RENAL": "kidney diseases",
    "NEUROLOGICAL": "nervous system diseases",
    "TRAUMA": "wounds and injuries",
    "CANCER": "neoplasms",
}
STUDY_TYPES = ["clinical trial", "comparative study", "evaluation studies"]
FIRST_YEAR, LAST_YEAR = 2014, 2024
DEFAULT_ARTICLES = 50  # articles of a request that names no number


def read_citation(xml: str | None) -> tuple[str | None, dict]:
    """(reason, {}) for a record that cannot be used, else (None, the article's columns).
    Inline tags are removed and an empty element counts as missing."""
    if xml is None:
        return "null record", {}
    try:
        root = ET.fromstring(xml)
    except ET.ParseError as error:
        return f"not well-formed: {error}", {}

    def texts(path: str, within: ET.Element = root) -> list[str]:
        return [t for e in within.iterfind(path) if (t := "".join(e.itertext()).strip())]

    own = root.find(".//PMID")  # those that follow name other articles
    pmid = "".join(own.itertext()).strip() if own is not None else ""
    if not pmid:
        return "no PMID", {}
    parts = []
    for part in root.iterfind(".//AbstractText"):
        if text := "".join(part.itertext()).strip():
            label = (part.get("Label") or "").strip()
            parts.append(f"{label}: {text}" if label else text)
    authors = [" ".join([last[0], *texts("ForeName", a)[:1]]) for a in root.iterfind(".//Author") if (last := texts("LastName", a))]
    year = (texts(".//PubDate/Year") or ["0"])[0]
    return None, {
        "pmid": pmid,
        "title": (texts(".//ArticleTitle") or ["No title available"])[0],
        "abstract": " ".join(parts) or "No abstract available",
        "authors": authors,
        "journal": (texts(".//Journal/Title") or ["Unknown journal"])[0],
        "year": int(year) if year.isascii() and year.isdigit() and len(year) < 10 else 0,
        "doi": (texts(".//ArticleId[@IdType='doi']") or [None])[0],
        "subjects": sorted(set(texts(".//DescriptorName"))),
        "study_types": sorted(set(texts(".//PublicationType"))),
    }


def parse_citations(citations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Articles, and the records set aside as (row_id, reason), from citations
    (row_id, xml). Of several records with one PMID the one of greatest row_id
    counts. A record that cannot be read costs no other. Records are parsed once
    and written to the checkpoint folder."""
    lists = pa.list_(pa.string())
    kinds = {"authors": lists, "subjects": lists, "study_types": lists, "year": pa.int32()}
    names = [c.split()[0] for c in ARTICLE_SCHEMA.split(", ")]

    def read(batches):
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                found = [read_citation(x) for x in part.column(1).to_pylist()]
                columns = [pa.array([a.get(n) for _, a in found], kinds.get(n, pa.string())) for n in names]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([r for r, _ in found], pa.string()), *columns], ["row_id", "reason", *names])

    parsed = materialize(citations.select(F.col("row_id").cast("bigint"), "xml").mapInArrow(read, f"row_id bigint, reason string, {ARTICLE_SCHEMA}"))
    usable = parsed.where("reason is null")
    # Only ids are ranked; the texts of older revisions are dropped before any of them is shuffled.
    latest = usable.groupBy("pmid").agg(F.max("row_id").alias("row_id")).select("row_id")
    return usable.join(latest, "row_id", "left_semi").select(*names), parsed.where("reason is not null").select("row_id", "reason")


# --- requests --------------------------------------------------------------------


def named_conditions(conditions: Column) -> Column:
    """The distinct conditions in lower case, trimmed and sorted; null and blank ones are ignored."""
    trimmed = F.transform(F.coalesce(conditions, F.array()), lambda c: F.lower(F.trim(c)))
    return F.sort_array(F.array_distinct(F.filter(trimmed, lambda c: c.isNotNull() & (c != ""))))


def wanted_gender(gender: Column) -> Column:
    """female, male or any."""
    g = F.lower(gender)
    return F.when(g.isin("female", "male"), g).otherwise("any")


def _search_columns() -> list[Column]:
    """What a request (conditions, gender, age_min) searches for; equal ones share a search."""
    age = (F.when(F.col("age_min") >= 65, "aged").when(F.col("age_min") < 18, "young")
           .when(F.col("age_min").isNotNull(), "adult").otherwise("any"))
    return [named_conditions(F.col("conditions")).alias("named"), wanted_gender(F.col("gender")).alias("sex"), age.alias("ages")]


def _condition_term(condition: Column) -> Column:
    known = F.create_map(*[F.lit(x) for label, term in SUBJECT_TERMS.items() for x in (label.lower(), term)])
    return F.coalesce(F.element_at(known, condition), condition)


def _whole_words(text: Column, term: Column) -> Column:
    quoted = F.concat(F.lit(r"(?U)(?<!\w)\Q"), F.replace(term, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit(r"\E(?!\w)"))
    return F.contains(text, term) & F.regexp_like(text, quoted)


def rank_articles(articles: DataFrame, requests: DataFrame) -> DataFrame:
    """The best articles for each request (request_id, conditions, gender, age_min, max_articles).

    Equal requests are searched once. Articles that no request can tell apart
    (same terms found, same subject groups, same year) form a class, of which only
    the first few by pmid can ever be returned. Searches meet classes over an index
    from terms to classes; counts decide which classes reach into the first
    max_articles, and only those classes' first articles are ranked. So the work
    depends on the number of different requests and classes, not on requests times
    articles. The terms looked for are those of the requests' condition labels, a
    vocabulary that does not grow with the tables."""
    most = F.coalesce("max_articles", F.lit(DEFAULT_ARTICLES))
    asked = requests.select("request_id", *_search_columns(), most.alias("most")).where("most > 0").withColumn("search", F.to_json(F.struct("named", "sex", "ages")))
    asked = materialize(asked)
    searches = asked.groupBy("search").agg(F.first("named").alias("named"), F.first("sex").alias("sex"), F.first("ages").alias("ages"), F.max("most").alias("most"))
    # A search without conditions finds every class by the empty term, with no hit.
    condition = F.explode_outer("named").alias("condition")
    terms = materialize(searches.select("search", "sex", "ages", "most", condition).withColumn("term", F.coalesce(_condition_term(F.col("condition")), F.lit(""))))
    deepest = terms.agg(F.max("most")).first()[0]
    if deepest is None:
        return requests.select("request_id", F.lit(0).alias("rank"), F.lit("").alias("pmid"), F.lit(0).alias("hits"), F.lit(0).alias("year"), F.lit(0.0).alias("score")).limit(0)

    # One row that holds all terms.
    vocabulary = F.broadcast(terms.where("term <> ''").agg(F.sort_array(F.collect_set("term")).alias("terms")))
    subjects = F.transform("subjects", lambda s: F.lower(s))
    text = F.lower(F.concat_ws("\n", "title", "abstract"))
    fits = F.exists("study_types", lambda s: F.lower(s).isin(STUDY_TYPES)) & F.col("year").between(FIRST_YEAR, LAST_YEAR)
    seen = articles.where(fits).select("pmid", "year", subjects.alias("subjects"), text.alias("text")).crossJoin(vocabulary)
    held = seen.select(
        "pmid", "year", F.filter("terms", lambda t: F.array_contains("subjects", t) | _whole_words(F.col("text"), t)).alias("terms"),
        F.filter(F.array(*map(F.lit, ("female", "male"))), lambda s: F.array_contains("subjects", s)).alias("sexes"),
        F.array_compact(F.array(F.when(F.array_contains("subjects", F.lit("aged")), "aged"),
                                F.when(F.arrays_overlap("subjects", F.array(F.lit("adolescent"), F.lit("child"))), "young"),
                                F.when(F.arrays_overlap("subjects", F.array(F.lit("adult"), F.lit("middle aged"))), "adult"))).alias("groups"))
    held = materialize(held.withColumn("class", F.to_json(F.struct("year", "terms", "sexes", "groups"))))
    classes = held.groupBy("class").agg(F.count("*").alias("size"), *[F.first(c).alias(c) for c in ("year", "terms", "sexes", "groups")])

    index = classes.select("class", "size", "year", "sexes", "groups", F.explode(F.concat("terms", F.array(F.lit("")))).alias("term"))
    suits = (((F.col("sex") == "any") | F.array_contains("sexes", F.col("sex"))) & ((F.col("ages") == "any") | F.array_contains("groups", F.col("ages"))))
    found = terms.join(index, "term").where(suits).groupBy("search", "class").agg(
        F.count("condition").cast("int").alias("hits"), F.first("size").alias("size"), F.first("year").alias("year"), F.first("most").alias("most"))
    better = Window.partitionBy("search").orderBy(F.desc("hits"), F.desc("year"))
    level = Window.partitionBy("search", "hits", "year")
    reaching = found.withColumn("before", F.sum("size").over(better) - F.sum("size").over(level)).where("before < most")

    first = held.select("class", "pmid", F.row_number().over(Window.partitionBy("class").orderBy("pmid")).alias("place")).where(F.col("place") <= deepest)
    order = Window.partitionBy("search").orderBy(F.desc("hits"), F.desc("year"), "pmid")
    ranked = (reaching.select("search", "class", "hits", "year").join(first.select("class", "pmid"), "class")
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= deepest))
    ranked = materialize(ranked.select("search", "rank", "pmid", "hits", "year"))
    length = ranked.groupBy("search").agg(F.max("rank").alias("length"))
    own = asked.select("request_id", "search", "most").join(length, "search").withColumn("rows", F.least("length", "most"))
    score = 1 - (F.col("rank") - 1) / F.col("rows")
    return own.join(ranked, "search").where("rank <= rows").select("request_id", "rank", "pmid", "hits", "year", score.alias("score"))


def patients_per_request(patients: DataFrame, requests: DataFrame) -> DataFrame:
    """patients, prevalence, mortality_rate and icu_rate for each request
    (request_id, conditions, gender, age_min, age_max).

    Patients are counted once per diagnosis set, gender and age. The counts are
    then added up for every set of conditions and gender that is asked for, with
    running sums over age, so a request reads two entries and never a patient."""
    sex = F.lower("gender")
    facts = {"patients": F.count("*"), "deaths": F.sum("mortality"), "outcomes": F.count("mortality"),
             "icu": F.sum("has_icu_stay"), "icu_known": F.count("has_icu_stay")}
    cube = materialize(patients.groupBy(F.transform("diagnoses", lambda d: F.lower(F.trim(d))).alias("labels"), sex.alias("sex"), "age").agg(*[F.coalesce(f, F.lit(0)).alias(n) for n, f in facts.items()]))
    everyone = cube.agg(F.sum("patients").alias("everyone"))

    asked = materialize(requests.select("request_id", "age_min", "age_max", F.to_json(named_conditions(F.col("conditions"))).alias("wanted"), wanted_gender(F.col("gender")).alias("wants")))
    conditions = asked.select("wanted").distinct().select("wanted", F.explode_outer(F.from_json("wanted", "array<string>")).alias("label"))
    sets = cube.select("labels").distinct()
    matched = (conditions.withColumn("label", F.coalesce("label", F.lit("")))
               .join(sets.select("labels", F.explode(F.concat("labels", F.array(F.lit("")))).alias("label")), "label").select("wanted", "labels").distinct())
    genders = F.explode(F.array_compact(F.array(F.lit("any"), F.when(F.col("sex") == "f", "female"), F.when(F.col("sex") == "m", "male"))))
    counted = matched.join(cube, "labels").withColumn("wants", genders).groupBy("wanted", "wants", "age").agg(*[F.sum(n).alias(n) for n in facts])
    # A group has one row for each age in years. Those without an age come first and count only without an age filter.
    upto = Window.partitionBy("wanted", "wants").orderBy(F.asc_nulls_first("age"))
    running = counted.select("wanted", "wants", F.struct("age", *[F.sum(n).over(upto).alias(n) for n in facts]).alias("upto"))
    by_age = running.groupBy("wanted", "wants").agg(F.sort_array(F.collect_list("upto")).alias("upto"))

    def total(name: str) -> Column:
        """From the first age asked for to the last."""
        unknown_too = F.col("age_min").isNull() & F.col("age_max").isNull()
        below = F.filter("upto", lambda u: F.when(unknown_too, F.lit(False)).otherwise(u["age"].isNull() | F.coalesce(u["age"] < F.col("age_min"), F.lit(False))))
        within = F.filter("upto", lambda u: u["age"].isNull() | F.col("age_max").isNull() | (u["age"] <= F.col("age_max")))
        last = [F.coalesce(F.try_element_at(x, F.lit(-1))[name], F.lit(0)) for x in (within, below)]
        return F.greatest(last[0] - last[1], F.lit(0))

    found = asked.join(by_age, ["wanted", "wants"], "left").select("request_id", *[total(n).alias(n) for n in facts]).crossJoin(F.broadcast(everyone))
    return found.select(
        "request_id", "patients", F.try_divide("patients", F.coalesce("everyone", F.lit(0))).alias("prevalence"),
        F.try_divide("deaths", "outcomes").alias("mortality_rate"), F.try_divide("icu", "icu_known").alias("icu_rate"))
