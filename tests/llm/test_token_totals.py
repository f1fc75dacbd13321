"""Tests that totals built from signed deltas match a full recount, even with replayed batches."""

import pytest
from pyspark.sql.functions import lit

from rotaledger.llm import token_totals
from rotaledger.llm.token_totals import (
    TokenTotals,
    delete_deltas,
    insert_deltas,
    update_deltas,
    word_counts,
)
from tests.llm import brute_force, corpora
from tests.llm.corpora import frame, make_documents, make_edge_case_documents
from tests.stops import stopping_at


def content(totals: TokenTotals) -> dict[tuple, tuple]:
    return {tuple(row[:3]): tuple(row[3:]) for row in totals.read().collect()}


def test_totals_for_edge_case_documents_match_full_recount(spark, tmp_path, vocabulary):
    docs_df = frame(
        spark,
        make_edge_case_documents(),
        *corpora.INTERNAL_COLUMN_NAMES,
        "n_tokens",
        "tokenizer_version"
    )
    totals = TokenTotals(spark, str(tmp_path))
    counts_df = token_totals.token_counts(docs_df, vocabulary)
    totals.commit(1, insert_deltas(counts_df), insert_deltas(word_counts(docs_df)))

    tokenizers = {
        "whitespace": brute_force.words,
        "byte_bpe_multi_50k": brute_force.build_tiktoken_encoding().encode_ordinary,
    }
    expected = {}
    for doc in make_edge_case_documents():
        text = doc["text"] or ""
        for version, tokenize in tokenizers.items():
            key = (doc.get("source"), doc.get("lang"), version)
            delta = (1, len(tokenize(text)), len(text.encode()))
            expected[key] = tuple(map(sum, zip(expected.get(key, (0, 0, 0)), delta)))
    assert content(totals) == expected


def test_handles_updates_deletes_replays_and_interrupted_commit(spark, tmp_path):
    counts_df = word_counts(
        frame(spark, make_documents(["a b", "c d e"], source="web", lang="en"))
    )
    original_df = counts_df.filter("doc_id = 0")
    updated_df = original_df.withColumns({"lang": lit("fr"), "n_tokens": lit(7)})
    totals = TokenTotals(spark, str(tmp_path))
    assert totals.commit("load", insert_deltas(counts_df))
    with stopping_at("v000002"):
        totals.commit("relabel", update_deltas(original_df, updated_df))
    assert content(totals) == {("web", "en", "whitespace"): (2, 5, 8)}

    assert totals.commit("relabel", update_deltas(original_df, updated_df))
    assert not TokenTotals(spark, str(tmp_path)).commit(
        "relabel", update_deltas(original_df, updated_df)
    )
    assert totals.commit("takedown", delete_deltas(counts_df.filter("doc_id = 1")))
    assert content(totals) == {("web", "fr", "whitespace"): (1, 7, 3)}
    assert totals.batches() == ["load", "relabel", "takedown"]


def test_handles_empty_batches_null_counts_and_out_of_order_deletes(spark, tmp_path):
    totals = TokenTotals(spark, str(tmp_path))
    assert content(totals) == {}
    assert totals.commit(0, insert_deltas(word_counts(frame(spark, []))))
    counts_df = word_counts(frame(spark, make_documents(["a b"]))).withColumn(
        "n_tokens", lit(None)
    )
    totals.commit(2, delete_deltas(counts_df))
    assert content(totals) == {(None, None, "whitespace"): (-1, 0, -3)}
    with pytest.raises(ValueError, match="needs a name"):
        totals.commit(None, insert_deltas(counts_df))
