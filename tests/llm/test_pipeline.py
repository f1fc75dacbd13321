"""Tests that the corpus pipeline applies every stage and preserves clean documents."""

import pytest

import corpus_pipeline
from tests.llm import corpora
from tests.llm.brute_force import build_tiktoken_encoding
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    frame,
    make_edge_case_documents,
    generate_text,
    rows,
)

ITEM = generate_text(700, 30)
# Fake credential for testing.
SECRET = "0f3a" * 10
CONFLICTING_COLUMNS = (
    "key",
    "rejected",
    "leaks",
    "secrets",
    "token_ids",
    "n_tokens",
    "score",
    "fingerprint",
)


def tables(folder, docs: list[dict]) -> str:
    return corpora.tables(folder, docs, [(1, ITEM)])


def test_drops_or_redacts_dirty_documents_and_preserves_clean_ones(spark, tmp_path):
    clean_docs = [
        {"doc_id": doc_id, "text": generate_text(doc_id, 400, lang), "lang": lang}
        for doc_id, lang in enumerate([*SYLLABLES] * 8)
    ]
    dirty_texts = {
        100: clean_docs[0]["text"],
        101: clean_docs[3]["text"].upper().replace(" ", "\n"),
        102: f"{generate_text(102, 50)} {ITEM}",
        103: f'{generate_text(103, 50)} token = "{SECRET}"',
    }
    docs = [
        *clean_docs,
        *({"doc_id": n, "text": text} for n, text in dirty_texts.items()),
    ]
    docs += [
        doc
        for doc in make_edge_case_documents()
        if doc["doc_id"] not in (9003, 9005, 9011)
    ]
    actual = rows(corpus_pipeline.run(spark, tables(tmp_path, docs)))

    retained_ids = sorted(
        (row["doc_id"] for row in actual), key=lambda doc_id: doc_id or 0
    )
    assert [n for n in retained_ids if n is not None] == [
        *range(24),
        103,
        9010,
        9100,
        9100,
    ]
    assert retained_ids.count(None) == 1
    by_id = {row["doc_id"]: row for row in actual}
    assert all(by_id[doc["doc_id"]]["text"] == doc["text"] for doc in clean_docs)
    assert by_id[103]["text"] == dirty_texts[103].replace(SECRET, "[SECRET]")
    assert (by_id[103]["lang"], by_id[103]["n_chars"]) == (
        "north",
        len(by_id[103]["text"]),
    )
    reference_tokenizer = build_tiktoken_encoding()
    for row in actual:
        assert row["token_ids"] == reference_tokenizer.encode_ordinary(row["text"])
        assert row["n_tokens"] == len(row["token_ids"])


def test_stages_handle_empty_input_with_conflicting_columns(spark, tmp_path):
    folder = tables(tmp_path, [])
    docs_df = frame(spark, [], *CONFLICTING_COLUMNS)
    stages = dict(corpus_pipeline.STAGES).values()
    *filter_results, encoded = (
        stage(spark, docs_df, folder).toArrow() for stage in stages
    )
    assert [(result.schema, len(result)) for result in filter_results] == [
        (DOCUMENT_SCHEMA, 0)
    ] * 4
    assert encoded.column_names == [*DOCUMENT_SCHEMA.names, "token_ids", "n_tokens"]


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [1, 1, 2, 3, None]),
        ("simhash_near_dedup", [1, 2, 3, 4, None]),
        ("benchmark_decontamination", [1, 1, 3, 4, 5, None]),
        ("secret_scan", [1, 1, 2, 3, 4, 5, None]),
        ("byte_bpe", [1, 1, 2, 3, 4, 5, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_with_conflicting_columns(
    spark, tmp_path, name, kept
):
    texts = {
        1: generate_text(1, 80),
        2: ITEM,
        3: generate_text(3, 40_000),
        4: None,
        5: "",
        None: generate_text(6, 80),
    }
    docs = [{"doc_id": n, "text": texts[n], "lang": "north"} for n in [1, *texts]]
    stage = dict(corpus_pipeline.STAGES)[name]
    actual = rows(
        stage(spark, frame(spark, docs, *CONFLICTING_COLUMNS), tables(tmp_path, []))
    )
    assert sorted((row["doc_id"] for row in actual), key=str) == kept
    for row in actual:
        assert row["text"] == texts[row["doc_id"]]
        assert list(row)[:5] == DOCUMENT_SCHEMA.names
        assert not any(row.get(column) == column for column in CONFLICTING_COLUMNS)
