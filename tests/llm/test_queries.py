"""Tests that full-table queries match brute-force results on the smallest sample dataset."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from rotaledger.llm import queries
from tests.compare import index_by_key
from tests.llm import brute_force, corpora


@pytest.fixture(scope="module")
def folder(sample_root):
    return sample_root / "sf0.001"


@pytest.fixture(scope="module")
def docs(folder):
    return pq.read_table(folder / "documents.parquet").to_pylist()


@pytest.fixture
def results(spark, folder, docs):
    """Return a query runner that checks the leading columns and returns (document, row) pairs."""

    def run_query(query, columns: str) -> list[tuple[dict, dict]]:
        result_df = query(spark, folder)
        assert ", ".join(map(" ".join, result_df.dtypes)).startswith(
            f"doc_id bigint, {columns}"
        )
        rows_by_id = index_by_key(result_df, "doc_id")
        assert len(rows_by_id) == len(docs)
        return [(doc, rows_by_id[doc["doc_id"]]) for doc in docs]

    return run_query


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def assign_fold(doc: dict) -> int:
    return zlib.crc32(str(doc["doc_id"]).encode()) % 5


def test_corpus_token_totals(spark, folder, docs):
    reference_tokenizer = brute_force.build_tiktoken_encoding()
    expected = {}
    for doc in docs:
        text = doc["text"].encode()
        token_ids = reference_tokenizer.encode_ordinary(doc["text"])
        for version, tokens in {
            "byte_bpe_multi_50k": token_ids,
            "whitespace": text.split(),
        }.items():
            key = doc["source"], doc["lang"], version
            expected[key] = tuple(
                np.add(expected.get(key, 0), [1, len(tokens), len(text)])
            )
    actual = queries.corpus_token_totals(spark, folder).collect()
    assert {row[:3]: row[3:] for row in actual} == expected


def test_language_model_scores(results, docs):
    training_texts = [doc["text"] for doc in docs if assign_fold(doc) != 1]
    unigram_scorer = brute_force.fit_unigram_scorer(training_texts)
    columns = "held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint"
    doc_rows = results(
        queries.language_model_scores, f"{columns}, base_score double, score double"
    )
    for doc, row in doc_rows:
        assert row["held_out"] == (assign_fold(doc) == 1)
        actual = (row["n_tokens"], row["n_known"], row["base_score"])
        assert actual == pytest.approx(unigram_scorer(doc["text"]), rel=1e-10)
    assert doc_rows[0][1]["train_tokens"] == sum(
        unigram_scorer(text)[0] for text in training_texts
    )
    assert (
        np.mean(
            [row["score"] > row["base_score"] for _, row in doc_rows if row["held_out"]]
        )
        > 0.9
    )


@pytest.mark.parametrize(
    "query, spans_of, kinds",
    [
        (queries.secret_report, brute_force.pattern_secrets, "assign access hex"),
        (
            queries.personal_data_report,
            brute_force.personal_data,
            "email ip card phone",
        ),
    ],
)
def test_span_reports(results, docs, query, spans_of, kinds):
    is_pii_report = query is queries.personal_data_report
    word_spans_by_text = (
        brute_force.find_disclosing_word_spans([doc["text"] for doc in docs])
        if is_pii_report
        else {}
    )
    count_columns = ", ".join(f"n_{kind} bigint" for kind in kinds.split())
    for doc, row in results(
        query, f"{count_columns}, base_sha256 string, spans string"
    ):
        spans = [":".join(map(str, span)) for span in spans_of(doc["text"])]
        assert row["base_sha256"] == sha256(",".join(spans))
        word_spans = word_spans_by_text.get(doc["text"], [])
        assert (
            set(spans) <= set(row["spans"].split(","))
            if spans or word_spans
            else row["spans"] == ""
        )
        if word_spans:
            extra_spans = (
                span.split(":") for span in row["spans"].split(",")[len(spans) :]
            )
            assert (
                sorted((int(start), int(end)) for _, start, end in extra_spans)
                == word_spans
            )
        for kind in kinds.split():
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)


def test_redacts_disclosing_words_at_any_distance_across_documents(spark, tmp_path):
    # The names and email addresses are fictional.
    filler = "and so on " * 50
    expected = {
        f"Voskuil {filler}v@b.org": (
            "email:508:515,removed:0:7",
            f"[REMOVED] {filler}[EMAIL]",
        ),
        "Brandl: b@b.org": ("email:8:15,removed:0:6", "[REMOVED]: [EMAIL]"),
        "And so BRANDL.": ("removed:7:13", "And so [REMOVED]."),
    }
    folder = corpora.tables(
        tmp_path, corpora.make_documents([*expected, *["and so on"] * 1100])
    )
    actual = queries.personal_data_report(spark, folder).filter("spans != ''").collect()
    assert {row.doc_id: (row.spans, row.sanitized_sha256) for row in actual} == {
        doc_id: (spans, sha256(text))
        for doc_id, (spans, text) in enumerate(expected.values())
    }


def test_benchmark_leaks(results, folder):
    items = pq.read_table(folder / "benchmark.parquet").sort_by("item_id").to_pylist()
    for doc, row in results(queries.benchmark_leaks, "contaminated boolean"):
        text = doc["text"].casefold()
        leaked_ids = [
            str(item["item_id"]) for item in items if item["text"].casefold() in text
        ]
        assert (row["contaminated"], row["item_ids"]) == (
            bool(leaked_ids),
            ",".join(leaked_ids),
        )


def test_document_languages(results):
    doc_rows = results(
        queries.document_languages, "held_out boolean, lang_pred string, score double"
    )
    assert all(row["held_out"] == (assign_fold(doc) == 0) for doc, row in doc_rows)
    is_correct = [
        row["lang_pred"] == doc["lang"] for doc, row in doc_rows if row["held_out"]
    ]
    assert np.mean(is_correct) > 0.95


def test_bpe_round_trip(results):
    reference_tokenizer = brute_force.build_tiktoken_encoding()
    columns = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    for doc, row in results(queries.bpe_round_trip, columns):
        token_ids = reference_tokenizer.encode_ordinary(doc["text"])
        expected = [
            len(token_ids),
            sha256(",".join(map(str, token_ids))),
            sha256(doc["text"]),
        ]
        assert list(row.values())[1:] == expected


def test_simhash_groups(results):
    for doc, row in results(
        queries.simhash_groups, "fingerprint string, component_id bigint"
    ):
        assert row["fingerprint"] == f"{brute_force.fingerprint(doc['text']):016x}"


def test_repeat_removal(results, docs):
    expected_by_text = brute_force.remove_repeated_spans(
        [doc["text"] for doc in docs], 200
    )
    columns = "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    for doc, row in results(queries.repeat_removal, columns):
        (removed_spans, deduplicated), num_bytes = expected_by_text[doc["text"]], len(
            doc["text"].encode()
        )
        assert list(row.values())[1:] == [
            num_bytes,
            num_bytes - len(deduplicated),
            len(removed_spans),
            sha256(deduplicated),
        ]


def test_embedding_groups(spark, folder):
    table = pq.read_table(folder / "embeddings.parquet").to_pydict()
    vectors = np.array(table["embedding"])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows_by_id = index_by_key(queries.embedding_groups(spark, folder), "vec_id")
    link_counts = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    assert [
        rows_by_id[vec_id]["n_links"] for vec_id in table["vec_id"]
    ] == link_counts.tolist()
