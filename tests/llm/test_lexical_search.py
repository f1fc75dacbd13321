"""Tests that search with block pruning returns the same results as exhaustive scoring."""

import re
from collections import Counter

import numpy as np
import pytest

from rotaledger.crosscheck import render_sql
from rotaledger.llm import queries
from rotaledger.llm.geometric_blocks import (
    CLUSTER_SIZE,
    Blocks,
    TopKCollector,
    order_by_cluster,
    search_posting_lists,
)
from rotaledger.llm.lexical_search import (
    TERM_CHAR_PATTERN,
    Bm25,
    StoredIndex,
    build_index,
    search,
)
from tests.compare import assert_same_rows, run_sql
from tests.llm import corpora
from tests.llm.corpora import (
    frame,
    make_documents,
    make_edge_case_documents,
    generate_text,
    rows,
)
from tests.stops import get_file_mtimes, stopping_at

DOCS = [
    *make_documents(
        generate_text(n, 20 + n % 200, ("north", "south")[n % 2]) for n in range(300)
    ),
    *make_documents([generate_text(5, 25, "south")] * 150, 1000)[::-1],
    *make_documents(["R2-d2 ÉCOLE école snake_case"], 2000),
    *make_edge_case_documents(),
]
ITEMS = [
    *((n, generate_text(n, 12, ("north", "south")[n % 2])) for n in range(20)),
    (20, "r2 D2 École case"),
    (21, generate_text(92, 3000)),
    (22, "z" * 70_000),
    (23, "nowhere"),
    (24, ""),
    (25, None),
    (26, generate_text(91, 9)),
    (26, generate_text(94, 9)),
    (None, generate_text(94, 20)),
]


def items(spark, records):
    return spark.createDataFrame(records, "item_id bigint, text string").coalesce(2)


def collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_bm25_scores_match_hand_computed_values(spark):
    index = build_index(
        frame(spark, make_documents(["Cat cat dog", "dog", "bird dog", "!", None]))
    )
    assert (index.documents, index.terms) == (3, 6)
    queries_df = items(spark, [(7, "cat, DOG and cat")])
    cat_idf, dog_idf = 980, 133
    assert collect_sorted(search(index, queries_df, count=2)) == [
        (
            7,
            1,
            0,
            cat_idf * (2 * 10**9 // (2000 + 8 * 145))
            + dog_idf * (10**9 // (1000 + 8 * 145)),
        ),
        (7, 2, 1, dog_idf * (10**9 // (1000 + 8 * 55))),
    ]
    binary_tf_df = search(index, queries_df, count=2, scoring=Bm25(saturation=0))
    assert collect_sorted(binary_tf_df) == [
        (7, 1, 0, (cat_idf + dog_idf) * 10**6),
        (7, 2, 1, dog_idf * 10**6),
    ]


@pytest.mark.parametrize(
    "shard_bytes, sizes",
    [(16 << 20, {}), (9000, {"block_size": 2, "batch_terms": 500})],
)
def test_edge_cases_and_ties_match_sql_across_shard_and_batch_sizes(
    spark, tmp_path, shard_bytes, sizes
):
    expected = run_sql(
        render_sql("benchmark_search"), corpora.tables(tmp_path, DOCS, ITEMS)
    )
    docs_df = frame(
        spark, DOCS, *corpora.INTERNAL_COLUMN_NAMES, "term", "score", "rank", "item_id"
    )
    queries_df = items(spark, ITEMS).selectExpr("*", "'x' AS term", "0 AS doc_id")
    assert_same_rows(
        search(build_index(docs_df, shard_bytes=shard_bytes), queries_df, **sizes),
        expected,
    )


def test_incremental_index_ranking_matches_full_build(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("tables")
    index_dir = tmp_path_factory.mktemp("index")
    first_batch_df = frame(spark, DOCS[::2])
    second_batch_df = frame(spark, DOCS[1::2])
    index = StoredIndex(spark, index_dir)
    with pytest.raises(FileNotFoundError):
        index.open()
    assert index.add(first_batch_df, 1)
    mtimes = get_file_mtimes(index_dir)
    doc_count = index.open().documents
    with stopping_at("v000002"):
        index.add(second_batch_df, 2)
    assert index.open().documents == doc_count

    assert index.add(second_batch_df, 2) and index.add(frame(spark, []), 1 << 40)
    assert not index.add(second_batch_df, 2)
    assert mtimes.items() < get_file_mtimes(index_dir).items()
    expected = run_sql(
        render_sql("benchmark_search"), corpora.tables(tables_dir, DOCS, ITEMS)
    )
    assert_same_rows(
        search(StoredIndex(spark, index_dir).open(), items(spark, ITEMS)), expected
    )


def test_stored_summaries_equal_max_term_frequency_per_cluster(spark):
    texts = [doc["text"] for doc in DOCS]
    posting_lists = rows(
        build_index(frame(spark, make_documents(texts)).coalesce(1)).postings.orderBy(
            "term"
        )
    )
    doc_list = posting_lists.pop(0)
    expected = Counter()
    for position, id_rank in enumerate(np.frombuffer(doc_list["places"], np.uint16)):
        lowered = (texts[doc_list["doc_ids"][id_rank]] or "").encode().lower().decode()
        terms = re.findall(f"{TERM_CHAR_PATTERN}+", lowered)
        expected |= Counter((term, position // CLUSTER_SIZE) for term in terms)

    stored = {}
    for row in posting_lists:
        blocks, max_tfs = np.frombuffer(row["blocks"], "u2"), np.frombuffer(
            row["peaks"], "u4"
        )
        stored |= {
            (row["term"], block): max_tf
            for block, max_tf in zip(blocks.tolist(), max_tfs)
        }
    assert stored == expected


def test_cluster_summaries_prune_off_topic_documents():
    rng = np.random.default_rng(2)
    topic = rng.permutation(np.arange(1024) % 4)
    has_term = (np.arange(200)[:, None] % 4 == topic) & (rng.random((200, 1024)) < 0.6)
    order = order_by_cluster(*has_term.nonzero(), 1024)
    assert sorted(order) == list(range(1024))

    def compute_unpruned_fraction(term_doc_matrix: np.ndarray) -> float:
        summaries = term_doc_matrix.reshape(200, -1, CLUSTER_SIZE).max(axis=2)
        query_term_mask = np.arange(200) % 4 == np.arange(4)[:, None]
        return (
            TopKCollector(np.ones(4, int), 10)
            .may_enter(summaries, np.ones(200, int), query_term_mask)
            .mean()
        )

    assert (
        compute_unpruned_fraction(has_term[:, order]) < 0.35
        and compute_unpruned_fraction(has_term) > 0.8
    )


def test_blocks_group_similar_documents_and_store_exact_maxima():
    vectors = np.array([[9, 0, 1], [0, 8, 1], [1, 9, 1], [7, 1, 2]])
    blocks = Blocks.of(vectors, np.ones(3), 2)
    assert blocks.labels.tolist() == [0, 1, 1, 0]
    assert blocks.summaries.tolist() == [[9, 1, 2], [1, 9, 1]]


def test_block_pruning_scores_fewer_documents_than_full_list_scan():
    class CountingCollector(TopKCollector):
        scored = 0

        def offer(self, query, docs, scores):
            self.scored += len(docs)
            super().offer(query, docs, scores)

    rng = np.random.default_rng(1)
    is_on_topic = np.arange(60)[:, None] % 12 == rng.integers(12, size=4000)
    has_term = rng.random(is_on_topic.shape) < np.where(is_on_topic, 0.7, 0.02)
    impacts = has_term * rng.integers(500, 1000, has_term.shape)
    weights = np.sort(rng.integers(1, 9, 60))
    query_term_mask = rng.random((20, 60)) < 0.15

    scored_counts = []
    for block_size in (8, 4000):
        collector = CountingCollector(np.ones(20, np.int64), 10)
        search_posting_lists(
            collector, np.arange(4000), impacts, weights, query_term_mask, block_size
        )
        expected = np.argsort(-(query_term_mask * weights) @ impacts, kind="stable")[
            :, :10
        ]
        assert np.array_equal(collector.docs, expected)
        scored_counts.append(collector.scored)
    assert scored_counts[0] < scored_counts[1] / 2


def test_no_documents_or_no_queries(spark):
    assert rows(search(build_index(frame(spark, [])), items(spark, ITEMS[:2]))) == []
    assert rows(search(build_index(frame(spark, DOCS[:5])), items(spark, []))) == []


def test_benchmark_search_matches_reference_sql(spark, sample_root):
    folder = sample_root / "sf0.01"
    expected = run_sql(render_sql("benchmark_search"), folder)
    assert_same_rows(queries.benchmark_search(spark, folder), expected)
