"""Tests for language classifier accuracy on held-out text and rejection of uncertain input."""

import unicodedata

import numpy as np
import pytest

from rotaledger.llm import language
from tests.llm import corpora
from tests.llm.corpora import (
    SYLLABLES,
    frame,
    make_documents,
    make_edge_case_documents,
    generate_text,
    rows,
)


def documents(seeds: range, num_words: int) -> list[dict]:
    return [
        {"doc_id": seed, "text": generate_text(seed, num_words, lang), "lang": lang}
        for seed in seeds
        for lang in SYLLABLES
    ]


@pytest.fixture(scope="module")
def model(spark):
    return language.train_language_model(
        frame(spark, documents(range(60), 50) + make_edge_case_documents())
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, model):
    predictions = rows(
        language.identify_language(frame(spark, documents(range(100, 200), 4)), model)
    )
    accuracy = np.mean([row["lang_pred"] == row["lang"] for row in predictions])
    assert accuracy >= 0.98
    assert np.mean([row["score"] for row in predictions]) == pytest.approx(
        accuracy, abs=0.05
    )
    assert np.mean([row["rejected"] for row in predictions]) <= 0.02


def test_prediction_uses_full_text(spark, model):
    text = (
        f"{generate_text(1, 8000, 'north')} {generate_text(2, 20_000, 'south').upper()}"
    )
    [row] = rows(
        language.identify_language(
            frame(spark, make_documents([text], lang="north")), model
        )
    )
    assert row["lang_pred"] == "south"


def reference_subword_buckets(text: str) -> list[int]:
    """Return the hash buckets of all character n-grams (n <= 4) in boundary-padded words."""
    chars = [
        char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "
        for char in text
    ]
    buckets = []
    for word in "".join(chars).split():
        code_points = [0, *map(ord, word), 0]
        for start in range(len(code_points) - 1):
            hashed = 1
            for length, code_point in enumerate(
                code_points[start : start + 4], start=1
            ):
                hashed = (hashed ^ hashed >> 15 ^ code_point) * 0x9E3779B1 % 2**32
                if code_point or length > 1:
                    buckets.append((hashed >> 15) + 1)
    return buckets


def test_predictions_match_reference_implementation(spark, model):
    mixed_text = " ".join(
        generate_text(seed, 9, lang) for seed in range(400) for lang in SYLLABLES
    )
    assert len(mixed_text) > 2 * 32_768
    texts = [
        "x",
        "Über-ß 12 né",
        mixed_text,
        generate_text(7, 3, "south"),
        mixed_text[:32_770],
        "th" * 20_000,
    ]
    for row in rows(
        language.identify_language(
            frame(spark, make_documents(texts)).coalesce(1), model
        )
    ):
        buckets = reference_subword_buckets(row["text"])
        total = model.subword_scores[buckets].sum(axis=0, dtype=float)
        odds = np.exp(model.sharpness * total / (len(buckets) + model.half_length))
        assert row["lang_pred"] == model.languages[odds.argmax()]
        assert row["score"] == pytest.approx(odds.max() / odds.sum(), abs=1e-6)


def test_training_covers_every_snippet_subword(spark):
    docs = documents(range(1), 100)
    model = language.train_language_model(frame(spark, docs), snippet_chars=[5, 50])
    for doc in docs:
        assert (
            model.subword_scores[reference_subword_buckets(doc["text"])]
            .any(axis=1)
            .all()
        )


def test_rejects_unseen_scripts_and_low_confidence_texts(spark, model):
    mixed_text = " ".join(generate_text(1, 30, lang)[:150] for lang in SYLLABLES)
    docs_df = frame(spark, make_documents(["совсем другой язык", mixed_text]))
    for row in rows(language.identify_language(docs_df, model, min_confidence=0.9)):
        assert row["rejected"] and row["lang_pred"] in SYLLABLES


def test_edge_case_documents(spark, model):
    docs_df = frame(
        spark,
        make_edge_case_documents(),
        *corpora.INTERNAL_COLUMN_NAMES,
        "score",
        "lang_pred",
    )
    predictions = rows(language.identify_language(docs_df, model))
    corpora.assert_passed_through(predictions, make_edge_case_documents())
    for row in predictions:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in SYLLABLES and 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["rejected"]) == ("und", 0, True)
    assert rows(language.identify_language(frame(spark, []), model)) == []


def test_small_sample_keeps_rare_languages_and_ignores_row_order(spark):
    docs = make_documents(
        (generate_text(seed, 20) for seed in range(90)), lang="north"
    ) + documents(range(2), 20)
    forward_model, reversed_model = (
        language.train_language_model(frame(spark, ordered_docs), sample_size=9)
        for ordered_docs in (docs, docs[::-1])
    )
    assert forward_model.languages == sorted(SYLLABLES)
    assert np.array_equal(forward_model.subword_scores, reversed_model.subword_scores)


def test_unlabeled_model_rejects_only_texts_without_letters(spark):
    docs_df = frame(spark, make_documents(["words", "42"]))
    predictions = rows(
        language.identify_language(docs_df, language.train_language_model(docs_df))
    )
    assert [(row["lang_pred"], row["rejected"]) for row in predictions] == [
        ("und", False),
        ("und", True),
    ]
