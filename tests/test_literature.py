"""Citation XML and requests, made up for the tests: parsing, ranking and the evidence for requests."""

from __future__ import annotations

import random
import re

import pytest

from cohortforge.operators import literature as L
from cohortforge.plans import literature

WHOLE = ("<PubmedArticle><MedlineCitation><PMID>7</PMID><Article><Journal><JournalIssue><PubDate><Year>2012</Year></PubDate></JournalIssue><Title>J &amp; K</Title></Journal>"
         "<ArticleTitle>On <i>old</i> age&#8211;{}</ArticleTitle><Abstract><AbstractText/><AbstractText Label=\"AIM\">a.</AbstractText><AbstractText>b.</AbstractText></Abstract>"
         "<AuthorList><Author><LastName>Ode</LastName><ForeName>Ann</ForeName></Author><Author><LastName>Ull</LastName></Author><Author><CollectiveName>Group</CollectiveName></Author></AuthorList>"
         "<PublicationType>Review</PublicationType></Article><DescriptorName>Male</DescriptorName><DescriptorName>Aged</DescriptorName><DescriptorName>Male</DescriptorName>"
         "<CommentsCorrections><PMID>99</PMID></CommentsCorrections></MedlineCitation>"
         "<PubmedData><ArticleIdList><ArticleId IdType=\"pubmed\">7</ArticleId><ArticleId IdType=\"doi\">10.1/x</ArticleId></ArticleIdList></PubmedData></PubmedArticle>")
BARE = "<PubmedArticle><MedlineCitation><PMID>8</PMID><Article><Journal><PubDate><Year>Spring</Year></PubDate></Journal><ArticleTitle/></Article></MedlineCitation></PubmedArticle>"


def test_a_bad_record_costs_itself_only(spark):
    rows = [(1, WHOLE.format(1)), (5, WHOLE.format(2)), (2, BARE), (3, BARE[:60]), (4, BARE.replace("<PMID>8</PMID>", "")), (6, None),
            (9, WHOLE.format("&nbsp;")), (10, ""), (11, "plain text"), (12, BARE.replace("8", "")), (13, "<!DOCTYPE a><b>")]
    articles, aside = L.parse_citations(spark.createDataFrame(rows, "row_id int, xml string"))
    assert {r["pmid"]: tuple(r)[1:] for r in articles.collect()} == {
        "7": ("On old age–2", "AIM: a. b.", ["Ode Ann", "Ull"], "J & K", 2012, "10.1/x", ["Aged", "Male"], ["Review"]),
        "8": ("No title available", "No abstract available", [], "Unknown journal", 0, None, [], [])}
    reasons = {r["row_id"]: r["reason"].split(":")[0] for r in aside.collect()}
    assert reasons == {3: "not well-formed", 4: "no PMID", 6: "null record", 9: "not well-formed", 10: "not well-formed", 11: "not well-formed", 12: "no PMID", 13: "not well-formed"}


def best_articles(articles, request):
    """Every article checked against one request."""
    _, conditions, gender, age_min, _, most = request
    named = {c.strip().lower() for c in conditions or [] if c and c.strip()}
    found = []
    for pmid, title, abstract, year, subjects, types in articles:
        held, text = {s.lower() for s in subjects}, f"{title}\n{abstract}".lower()
        terms = [{k.lower(): v for k, v in L.SUBJECT_TERMS.items()}.get(c, c) for c in named]
        hits = sum(t in held or bool(re.search(rf"(?<!\w){re.escape(t)}(?!\w)", text)) for t in terms)
        ages = set() if age_min is None else {"aged"} if age_min >= 65 else {"adolescent", "child"} if age_min < 18 else {"adult", "middle aged"}
        sex = {(gender or "").lower()} & {"male", "female"}
        if (hits or not named) and sex <= held and (not ages or ages & held) and 2014 <= year <= 2024 and {t.lower() for t in types} & set(L.STUDY_TYPES):
            found.append((-hits, -year, pmid))
    top = sorted(found)[: 50 if most is None else max(most, 0)]
    return [(request[0], i, p, -h, -y, pytest.approx(1 - (i - 1) / len(top))) for i, (h, y, p) in enumerate(top, 1)]


def test_ranking_equals_checking_every_article(spark):
    r = random.Random(3)
    subjects = ["Diabetes Mellitus", "Kidney Diseases", "Neoplasms", "Male", "Female", "Aged", "Adult", "Middle Aged", "Child", "Sepsis"]
    phrases = ["sepsis", "aseptic sepsisx", "wounds and injuries", "kidney  diseases", "hypertension,", "pre-hypertension", "c++ (odd)", "other"]
    types = ["Clinical Trial", "Clinical Trial, Phase II", "comparative study", "Review"]
    articles = [(str(i), " ".join(r.sample(phrases, 2)), r.choice(phrases), r.randint(2012, 2025), r.sample(subjects, r.randint(0, 6)), r.sample(types, 2)) for i in range(700)]
    labels = ["DIABETES", "diabetes ", "RENAL", "CANCER", "SEPSIS", "TRAUMA", "Hypertension", "c++ (odd)", "OTHER", "unheard of", "", None]
    requests = [(i, r.sample(labels, r.randint(0, 4)), r.choice(["female", "Male", "any", None]), r.choice([None, 5, 18, 65, 80]), 100, r.choice([None, 0, 3, 10, 400])) for i in range(90)]
    requests += [(1000, None, None, None, None, 5), (1001, None, None, None, None, 5), (1002, ["SEPSIS", "sepsis"], None, None, None, None)]
    found = L.rank_articles(spark.createDataFrame(articles, "pmid string, title string, abstract string, year int, subjects array<string>, study_types array<string>"),
                            asked := spark.createDataFrame(requests, "request_id long, conditions array<string>, gender string, age_min int, age_max int, max_articles int"))
    want = [row for q in requests for row in best_articles(articles, q)]
    assert sorted(map(tuple, found.collect())) == sorted(want, key=lambda x: x[:2])
    assert L.rank_articles(scan := spark.createDataFrame([], L.ARTICLE_SCHEMA), asked).count() == 0
    assert L.rank_articles(scan, asked.limit(0)).count() == 0


def test_requests_count_their_patients(spark):
    r = random.Random(4)
    patients = [(r.sample(["DIABETES", "RENAL", "SEPSIS", "OTHER"], r.randint(1, 3)), r.choice(["F", "m", "female", None]), r.choice([None, 18, 40, 64, 65, 100]),
                 r.choice([0, 1, None]), r.choice([0, 1])) for _ in range(400)]
    requests = [(i, r.choice([None, [], ["diabetes "], ["RENAL", "RENAL", None, ""], ["SEPSIS", "OTHER"], ["none"]]), r.choice([None, "any", "Female", "male"]),
                 r.choice([None, 18, 41, 65]), r.choice([None, 17, 64, 100])) for i in range(150)]
    found = L.patients_per_request(spark.createDataFrame(patients, "diagnoses array<string>, gender string, age int, mortality int, has_icu_stay int"),
                                   spark.createDataFrame(requests, "request_id long, conditions array<string>, gender string, age_min int, age_max int"))
    got = {x["request_id"]: x for x in found.collect()}
    assert len(got) == len(requests)
    for i, conditions, gender, low, high in requests:
        named = {c.strip().upper() for c in conditions or [] if c and c.strip()}
        sex = {"female": "f", "male": "m"}.get((gender or "").lower())
        fits = [p for p in patients if (not named or named & set(p[0])) and (sex is None or (p[1] or "").lower() == sex)
                and (low is None or (p[2] is not None and p[2] >= low)) and (high is None or (p[2] is not None and p[2] <= high))]
        died, icu = [p[3] for p in fits if p[3] is not None], [p[4] for p in fits]
        assert got[i]["patients"] == len(fits) and got[i]["prevalence"] == pytest.approx(len(fits) / 400)
        assert got[i]["mortality_rate"] == (pytest.approx(sum(died) / len(died)) if died else None)
        assert got[i]["icu_rate"] == (pytest.approx(sum(icu) / len(icu)) if icu else None)


def test_every_request_gets_its_context(spark, small_dir):
    rows = literature.research_context(spark, small_dir).collect()
    assert len(rows) == len({r["request_id"] for r in rows}) == literature.requests(spark, small_dir).count()
    assert any(r["articles"] for r in rows) and any(r["patients"] for r in rows)
