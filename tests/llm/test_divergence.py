"""Test the pointer sort against the built-in sort, and the source audit against its reference SQL."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rotaledger.crosscheck import render_sql
from rotaledger.llm import arrays, divergence, queries
from rotaledger.llm.divergence import TERM_CHAR_PATTERN, audit_sources
from rotaledger.llm.pointer_sort import sort_words
from tests.compare import assert_same_rows, run_sql
from tests.llm import corpora
from tests.llm.corpora import (
    frame,
    make_documents,
    make_edge_case_documents,
    generate_text,
    rows,
)

PREFIXES = st.sampled_from(
    ["", "a" * 7, "a" * 8, "é" * 8, "b" * 63, "b" * 64, "b" * 200]
)

DOCS = [
    *(
        {
            "doc_id": n,
            "text": generate_text(n, 40 + n % 90, lang),
            "lang": lang,
            "source": f"s{n % 7}",
        }
        for n, lang in enumerate(["north", "south", "north"] * 60)
    ),
    *make_documents(
        [f"Ünder-UNDER_under9 {'z' * 70_000} \U0001f642 ～"] * 10, 300, source="É"
    ),
    *make_documents(["12 + 3", None], 400, lang="north", source="mute"),
    *make_documents(["too few"], 500, lang="rare", source="a"),
    *make_documents(["too few"], 501, lang="rare", source=""),
    *make_edge_case_documents(),
]


@settings(deadline=None)
@given(
    st.lists(st.tuples(PREFIXES, st.text("abé", max_size=3)).map("".join), max_size=300)
)
def test_pointer_sort_matches_builtin_sort(words):
    data, starts, ends, _ = arrays.find_term_spans(
        pa.array([" ".join(words)]), TERM_CHAR_PATTERN
    )
    order, is_run_start = sort_words(data, starts, ends)
    words = [word.encode() for word in words if word]
    assert order.tolist() == sorted(range(len(words)), key=words.__getitem__)
    assert [words[n] for n in order[np.flatnonzero(is_run_start)]] == sorted(set(words))


def test_two_sources_match_hand_computed_divergence(spark):
    docs = [
        *make_documents(["a a a b"], 0, source="x"),
        *make_documents(["B a; c"], 1, source="y"),
    ]
    actual_df = audit_sources(frame(spark, docs), min_documents=2).drop("lang")
    # Term a has a share of 5/8 in x, 1/2 in y and 3/5 overall; b has the rest. Shares are in billionths, plus 1.
    assert sorted(map(tuple, actual_df.collect())) == [
        ("x", "pair", "y", 13_888_888 + 17_857_142, 1),
        ("x", "term", "a", 510_204, 1),
        ("y", "pair", "x", 13_888_888 + 17_857_142, 1),
        ("y", "term", "b", 11_111_111, 1),
    ]


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 3000, "tile": (3, 20)}])
def test_edge_case_documents_match_sql_across_shard_and_tile_sizes(
    spark, tmp_path, sizes
):
    expected = run_sql(render_sql("source_divergence"), corpora.tables(tmp_path, DOCS))
    docs_df = frame(
        spark, DOCS, *corpora.INTERNAL_COLUMN_NAMES, "term", "item", "value", "rank"
    )
    assert_same_rows(audit_sources(docs_df, **sizes), expected)
    assert {
        "lang": "rare",
        "source": "",
        "part": "pair",
        "item": "a",
        "value": 0,
        "rank": 1,
    } in (expected.to_pylist())


def test_share_is_exact_when_intermediates_exceed_64_bits(spark):
    count, total = 7 * 10**12 + 1, 3 * 10**13
    counts_df = spark.sql(f"SELECT {count} AS count, {total} AS total, 5 AS n_terms")
    [share] = counts_df.select(divergence.share("count", "total")).first()
    assert share == 1 + 10**9 * (count + 2) // (total + 10)


def test_handles_empty_corpus(spark):
    assert rows(audit_sources(frame(spark, []))) == []


def test_source_divergence_query_matches_reference_sql(spark, sample_root):
    folder = sample_root / "sf0.01"
    expected = run_sql(render_sql("source_divergence"), folder)
    assert_same_rows(queries.source_divergence(spark, folder), expected)
