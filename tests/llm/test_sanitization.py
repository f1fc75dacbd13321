"""Tests for redacting PII and the terms that disclose it."""

import io
import math
import random
import re
import time
from collections import Counter
from contextlib import contextmanager, redirect_stdout

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from rotaledger.llm import sanitization
from rotaledger.llm.personal_data import PII_TYPES, find_pii_spans
from rotaledger.llm.sanitization import (
    SanitizationPolicy,
    find_disclosing_terms,
    sanitize,
    stem,
)
from rotaledger.sources.folders import materialized
from tests.llm import brute_force, corpora
from tests.llm.corpora import frame, make_documents, make_edge_case_documents, rows

# All names, addresses and numbers in this file are synthetic.
CLINIC_TEXTS = [
    *(
        f"The Cardiologist of Zyxby, {word}: ANN@example.org"
        for word in ("writes", "says", "asks")
    ),
    "The cardiologist of Zyxby is ann@example.org, says the paper.",
    "The cardiologist is away.",
    *["The quokka keeper has 10.0.0.1"] * 5,
    *(
        f"The carpet of room {'i' * number} is red, says the paper."
        for number in range(60)
    ),
]
EDGE_CASE_TEXTS = [
    "a@b.c+d@e.f x@y é漢\U0001f642q.r@s-t.uv. 1.2.3.4.5 256.1.1.1 000255.0.0.01",
    "4111 1111 1111 1111, 4111111111111112, 4111-1111-1111-1111-1111, 4111111111111111@x.io",
    "+1 (555) 010-9999. +1234567 +12345678 +1234567890123456 +10.20.30.40",
    " ".join(f"user{number}@example.com" for number in range(700)),
]
DOCS = [
    *make_documents(CLINIC_TEXTS + EDGE_CASE_TEXTS),
    *make_edge_case_documents(),
    *[{"doc_id": None, "text": CLINIC_TEXTS[0]}] * 2,
]


@pytest.fixture(scope="module")
def sanitized(spark):
    return sanitize(
        frame(spark, DOCS, *corpora.INTERNAL_COLUMN_NAMES, "spans", "sanitized_text")
    )


@pytest.fixture(scope="module")
def found(sanitized):
    return rows(sanitized)


def places(spans: list[dict]) -> list[tuple]:
    return [
        (span["kind"], span["start"], span["end"])
        for span in spans
        if span["kind"] in PII_TYPES
    ]


def test_pii_spans_match_brute_force_and_texts_without_pii_are_unchanged(found):
    corpora.assert_passed_through(found, DOCS)
    for row in found:
        assert places(row["spans"]) == brute_force.personal_data(row["text"])
        assert places(row["spans"]) or (row["spans"], row["sanitized_text"]) == (
            [],
            row["text"],
        )


def test_terms_are_generalized_when_safe_and_otherwise_removed(spark):
    actual = rows(
        sanitize(
            frame(spark, DOCS), SanitizationPolicy(generalize=stem, reach=math.inf)
        )
    )
    sanitized_by_text = {row["text"]: row["sanitized_text"] for row in actual}
    assert sanitized_by_text[CLINIC_TEXTS[1]] == "The car* of [REMOVED], says: [EMAIL]"
    assert (
        sanitized_by_text[CLINIC_TEXTS[5]] == "The [REMOVED] [REMOVED] [REMOVED] [IP]"
    )
    assert (
        sanitized_by_text[EDGE_CASE_TEXTS[1]]
        == f"[CARD], [REMOVED], {'-'.join(['[REMOVED]'] * 5)}, [CARD]"
    )


def test_disclosure_is_pmi_divided_by_entity_information_content(spark):
    docs_df = frame(spark, make_documents(CLINIC_TEXTS))
    actual = dict(
        find_disclosing_terms(docs_df, SanitizationPolicy(generalize=stem)).collect()
    )
    expected_score = math.log((4 / 70) / (4 / 70 * 5 / 70)) / -math.log(4 / 70)
    fully_disclosing_terms = (
        "zyxby zyx* writes wri* asks ask* quokka quo* keeper kee* has".split()
    )
    assert actual == pytest.approx(
        {**dict.fromkeys(fully_disclosing_terms, 1), "cardiologist": expected_score}
    )


def test_generalizations_are_derived_from_corpus(spark):
    expected = {
        "The heart valvuloplasty went well. a@b.org": "The heart [heart] went well. [EMAIL]",
        "Valvuloplasty of the heart, a@b.org": "[heart] of the heart, [EMAIL]",
        "\ufeffThe quokka of c@d.org\ufeff": "\ufeffThe [REMOVED] of [EMAIL]\ufeff",
        "Heart. The quokka went, c@d.org": "Heart. The [REMOVED] went, [EMAIL]",
    }
    background_texts = ["The heart went well."] * 8 + ["The rest of it went well."] * 60
    actual = rows(
        sanitize(frame(spark, make_documents([*expected, *background_texts])))
    )
    assert {
        row["text"]: row["sanitized_text"] for row in actual if row["spans"]
    } == expected


def test_distance_decay_applies_only_to_single_text_cooccurrences(spark):
    filler = "and so on " * 20
    texts = [
        f"afar {filler}near a@b.org",
        *(f"c@d.org {filler * n}twice" for n in (1, 2)),
    ]
    docs_df = frame(spark, make_documents(texts + [filler] * 97))
    scores = dict(
        find_disclosing_terms(docs_df, SanitizationPolicy(max_disclosure=0.5)).collect()
    )
    assert scores == pytest.approx({"near": 1, "twice": 1, "afar": 1})
    decayed_scores = dict(
        find_disclosing_terms(
            docs_df, SanitizationPolicy(max_disclosure=0.5, reach=40)
        ).collect()
    )
    distant_score = 1 - math.log((len(filler) + 6) / 40) / math.log(100)
    assert decayed_scores == pytest.approx(
        {"near": 1, "twice": 1, "afar": distant_score}
    )


@pytest.mark.parametrize("common_terms", [1, 1000, 10**9])
def test_everywhere_policy_redacts_all_occurrences_of_unsafe_terms(
    spark, monkeypatch, common_terms
):
    monkeypatch.setattr("rotaledger.llm.sanitization._MAX_COMMON_TERMS", common_terms)
    texts_without_pii = [
        "\U0001f642 Zyxby, ZYXBY!",
        *["A quokka. The keeper"] * 2,
        "ΟΔΟΣ.The room",
    ]
    input_docs = [*DOCS, *make_documents(["οδος o@b.org", *texts_without_pii], 500)]
    docs_df = frame(spark, input_docs, *corpora.INTERNAL_COLUMN_NAMES)
    policy = SanitizationPolicy(max_disclosure=0.8, everywhere=True)
    unsafe_terms = dict(find_disclosing_terms(docs_df, policy).collect())
    actual = rows(sanitize(docs_df, policy))
    corpora.assert_passed_through(actual, input_docs)
    assert all(row["spans"] for row in actual if row["text"] in texts_without_pii)
    for row in actual:
        assert places(row["spans"]) == brute_force.personal_data(row["text"])
        if not places(row["spans"]):
            words = re.finditer(r"\w+", row["text"] or "")
            expected = [
                word.span() for word in words if word[0].lower() in unsafe_terms
            ]
            assert (
                sorted((span["start"], span["end"]) for span in row["spans"])
                == expected
            )


def test_redacts_all_unsafe_terms_without_materializing_safe_passages(
    spark, monkeypatch
):
    materialized_rows = []

    @contextmanager
    def materialize_and_record(df):
        with materialized(df) as materialized_df:
            materialized_rows.extend(rows(materialized_df))
            yield materialized_df

    monkeypatch.setattr(
        "rotaledger.llm.sanitization.materialized", materialize_and_record
    )
    safe_text = "The carpet is red. " * 50
    rare_text = " ".join(f"rare{n}" for n in range(300))
    redacted_text = " ".join(["[REMOVED]"] * 300)
    expected = {
        "zyxby a@b.org": "[REMOVED] [EMAIL]",
        f"{safe_text}The ZYXBY is red. {safe_text}": f"{safe_text}The [REMOVED] is red. {safe_text}",
        f"{rare_text} c@d.org": f"{redacted_text} [EMAIL]",
        rare_text: redacted_text,
    }
    docs_df = frame(spark, make_documents([*expected, *[safe_text] * 96]))
    actual = rows(
        sanitize(docs_df, SanitizationPolicy(max_disclosure=0.8, everywhere=True))
    )
    assert {
        row["text"]: row["sanitized_text"] for row in actual if row["spans"]
    } == expected
    assert "The ZYXBY is red" in repr(materialized_rows)
    assert "The carpet is red" not in repr(materialized_rows)


def test_candidates_exclude_terms_too_common_to_disclose_entity(spark):
    texts = ["the desk of Voskuil v@example.org", *["the desk d@example.org"] * 30]
    docs_df = frame(spark, make_documents(texts + ["the rest of it"] * 69))
    candidates_df = sanitization._find_candidate_terms(
        sanitization._compute_corpus_stats(docs_df, SanitizationPolicy()),
        SanitizationPolicy(),
    )
    assert sorted(candidates_df.select("term", "copies").collect()) == [
        ("desk", 30),
        ("voskuil", 1),
    ]


def test_term_exactly_at_disclosure_threshold_is_unsafe(spark):
    texts = [f"w{n} u{n}@example.org" for n in range(1, 14) for _ in range(n)]
    terms_df = find_disclosing_terms(
        frame(spark, make_documents(texts)), SanitizationPolicy(max_disclosure=1)
    )
    assert dict(terms_df.collect()) == {f"w{n}": 1 for n in range(1, 14)}


def test_corpus_terms_are_shuffled_as_text_and_term_hashes(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = io.StringIO()

    def explain_and_materialize(df):
        with redirect_stdout(plans):
            df.explain("formatted")
        return materialized(df)

    monkeypatch.setattr(
        "rotaledger.llm.sanitization.materialized", explain_and_materialize
    )
    sanitize(
        frame(spark, make_documents(CLINIC_TEXTS)), SanitizationPolicy(everywhere=True)
    )
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+]: \[(.*)]", plans.getvalue()
    )
    assert "text_hash, term_hash" in [
        re.sub(r"#\w+", "", columns) for columns in exchange_inputs
    ]


@pytest.mark.parametrize("colliding", [(), ("text", "term")])
def test_edge_case_rows_and_hash_collisions_do_not_affect_redaction(
    spark, monkeypatch, colliding
):
    def hash_with_collisions(column, original_hash=xxhash64):
        return (
            original_hash(column) % 2
            if str(column) in colliding
            else original_hash(column)
        )

    monkeypatch.setattr(F, "xxhash64", hash_with_collisions)
    # `zyxby` occurs next to `heart` twice, but in only one of its two texts, so is not generalized.
    expected = {
        "Heart zyxby. Zyxby heart a@b.org": "Heart [REMOVED]. [REMOVED] heart [EMAIL]",
        "The ZYXBY. The heart": "The [REMOVED]. The heart",
        "heart valve10.0.0.1": "heart [heart][IP]",
        "The heart VALVE": "The heart [heart]",
        "c@d.org": "[EMAIL]",
    }
    texts = [*expected, None, "", "...", *["The heart"] * 4, *["The rest"] * 40]
    input_docs = [
        *make_documents(texts),
        *make_documents(texts),
        *({"doc_id": None, "text": t} for t in texts),
    ]
    actual = rows(
        sanitize(
            frame(spark, input_docs),
            SanitizationPolicy(max_disclosure=0.8, everywhere=True),
        )
    )
    assert Counter((row["doc_id"], row["sanitized_text"]) for row in actual) == Counter(
        (row["doc_id"], expected.get(row["text"], row["text"])) for row in input_docs
    )


def test_everywhere_policy_handles_empty_input_and_no_unsafe_terms(spark):
    policy = SanitizationPolicy(everywhere=True)
    assert rows(sanitize(frame(spark, []), policy)) == []
    actual = rows(sanitize(frame(spark, make_documents(["a@b.org", None])), policy))
    assert {row["sanitized_text"] for row in actual} == {"[EMAIL]", None}


def test_sanitizes_two_megabyte_document_within_time_limit(spark):
    words = [f"u{n}@example.org" if n % 10 == 0 else f"räre{n}" for n in range(170_001)]
    docs_df = frame(spark, make_documents([" ".join(words), *["plain words"] * 9]))
    start_time = time.monotonic()
    [sanitized_text] = (
        sanitize(docs_df).where("doc_id = 0").select("sanitized_text").first()
    )
    assert sanitized_text.split(" ") == [
        "[EMAIL]" if "@" in word else "[REMOVED]" for word in words
    ]
    assert time.monotonic() - start_time < 120


def test_surname_is_redacted_even_when_its_email_is_rare(spark):
    expected = {
        "Ask Voskuil: v@example.org": "Ask [REMOVED]: [EMAIL]",
        "Ask Brandl: b@example.org": "Ask [REMOVED]: [EMAIL]",
        "Mail Brandl: b@example.org": "Mail [REMOVED]: [EMAIL]",
        "Ask Okafor: desk@example.org": "Ask [REMOVED]: [EMAIL]",
        "Ask us: desk@example.org": "Ask us: [EMAIL]",
        "Mail us: desk@example.org": "Mail us: [EMAIL]",
    }
    actual = rows(
        sanitize(frame(spark, make_documents([*expected, *["Ask or mail us."] * 20])))
    )
    assert {
        row["text"]: row["sanitized_text"] for row in actual if row["spans"]
    } == expected


@pytest.mark.parametrize("smoothing", [0, 1])
def test_disclosure_scores_match_brute_force(spark, smoothing):
    rng = random.Random(0)
    terms = [f"w{n}" for n in range(90)]
    entities = [f"u{n}@example.org" for n in range(40)]
    docs = [
        rng.sample(terms, 3) + rng.sample(entities, rng.randrange(3)) for _ in range(60)
    ]
    docs += docs[:10] * 2

    def probability(*tokens: str) -> float:
        return sum(set(tokens) <= set(doc) for doc in docs) / len(docs)

    def disclosure_score(term: str, entity: str) -> float:
        prior_weight = smoothing / len(docs)
        p_entity_given_term = (
            probability(term, entity) + prior_weight * probability(entity)
        ) / (probability(term) + prior_weight)
        return math.log(p_entity_given_term / probability(entity)) / -math.log(
            probability(entity)
        )

    max_scores = {
        t: max([0, *(disclosure_score(t, e) for e in entities if probability(t, e))])
        for t in terms
    }
    policy = SanitizationPolicy(max_disclosure=0.7, smoothing=smoothing)
    actual = dict(
        find_disclosing_terms(
            frame(spark, make_documents(map(" ".join, docs))), policy
        ).collect()
    )
    assert actual == pytest.approx(
        {term: score for term, score in max_scores.items() if score >= 0.7}
    )


@pytest.mark.parametrize("surgeons, replacement", [(10, "doctor"), (0, "[REMOVED]")])
def test_taxonomy_generalizes_only_when_broader_term_is_more_frequent(
    spark, surgeons, replacement
):
    policy = SanitizationPolicy(
        listed=["zyxby", "c++"],
        generalize=lambda term: when(term.isin("cardiologist", "surgeon"), "doctor"),
        everywhere=True,
    )
    docs_df = frame(
        spark, make_documents(CLINIC_TEXTS + ["A surgeon is in."] * surgeons)
    )
    sanitized_by_id = {
        row["doc_id"]: row["sanitized_text"] for row in rows(sanitize(docs_df, policy))
    }
    assert sanitized_by_id[0] == f"The {replacement} of [LISTED], [REMOVED]: [EMAIL]"
    assert sanitized_by_id[4] == f"The {replacement} is away."


def test_pii_patterns_on_random_and_adversarial_texts(spark):
    rng = random.Random(0)
    fragments = [
        *"a@..+- (",
        "1",
        "25",
        "300",
        "1.2",
        "b.c",
        "4111111111111111",
        "é",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2000)]
    long_address = "a@b" + ".c" * 100_000
    adversarial_cases = {
        "7" * 200_000: [],
        "a" * 200_000 + " @": [],
        long_address: [("email", 0, 200_003)],
    }
    docs_df = frame(spark, make_documents([*texts, *adversarial_cases]))
    expected = {
        text: brute_force.personal_data(text) for text in texts
    } | adversarial_cases
    for row in rows(docs_df.select("text", find_pii_spans(col("text")).alias("spans"))):
        assert places(row["spans"]) == expected[row["text"]]


def test_no_python_runs_on_executors(sanitized):
    plan = sanitized._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))


def test_handles_empty_input_and_entity_present_in_all_documents(spark):
    assert rows(sanitize(frame(spark, []))) == []
    actual = rows(
        sanitize(frame(spark, make_documents(f"mail a@b.c {word}" for word in "xyz")))
    )
    assert {len(row["spans"]) for row in actual} == {1}
