"""Tests that SimHash near-duplicate groups match a brute-force pairwise comparison."""

import random

import numpy as np
import pytest

from rotaledger.llm import simhash
from rotaledger.llm.arrays import build_star_edges
from tests.llm import brute_force, corpora
from tests.llm.corpora import (
    frame,
    make_documents,
    make_edge_case_documents,
    generate_text,
    rows,
)


def make_corpus() -> list[dict]:
    original = generate_text(1, 600)
    near_duplicates = [f"{original} {generate_text(seed, 3)}" for seed in range(30)]
    return (
        make_documents(
            [*near_duplicates, *[generate_text(2, 40)] * 20, "A  b", "a\tB", "É", "é"]
        )
        + make_edge_case_documents()
    )


def cluster_by_hamming_distance(
    fingerprints: list[int], max_distance: int
) -> list[int]:
    return brute_force.find_connected_components(
        len(fingerprints),
        lambda a, b: ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count()
        <= max_distance,
    )


def test_groups_match_brute_force(spark):
    docs = make_corpus()
    fingerprints = [brute_force.fingerprint(doc["text"]) for doc in docs]
    expected = [
        (doc["doc_id"], fingerprint, docs[root_index]["doc_id"])
        for doc, fingerprint, root_index in zip(
            docs, fingerprints, cluster_by_hamming_distance(fingerprints, 2)
        )
    ]
    actual = rows(
        simhash.near_duplicate_groups(frame(spark, docs, "key", "fingerprint"))
    )
    actual = [
        (row["doc_id"], row["fingerprint"] % 2**64, row["component_id"])
        for row in actual
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, component_id in actual
                if component_id == 0
            }
        )
        > 1
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs = make_corpus()
    root_indices = set(
        cluster_by_hamming_distance(
            [brute_force.fingerprint(doc["text"]) for doc in docs], 2
        )
    )
    deduplicated = rows(
        simhash.drop_near_duplicates(frame(spark, docs, *corpora.INTERNAL_COLUMN_NAMES))
    )
    corpora.assert_passed_through(deduplicated, [docs[index] for index in root_indices])


@pytest.mark.parametrize("distance, segments", [(0, 1), (1, 4), (2, 8), (2, 3), (3, 7)])
def test_pairs_within_distance_share_blocking_key_and_pass_chain_filter(
    distance, segments
):
    rng = random.Random(distance)
    bit_diffs = np.uint64(
        [sum(1 << b for b in rng.sample(range(64), distance)) for _ in range(20_000)]
    )
    ring = simhash.Pigeonring(distance, segments)
    is_found = np.zeros(len(bit_diffs), bool)
    for start, mask in ring.equal_parts():
        candidates = np.flatnonzero(bit_diffs & np.uint64(mask % 2**64) == 0)
        is_found[
            candidates[
                ring.viable(bit_diffs[candidates], np.full(len(candidates), start))
            ]
        ] = True
    assert is_found.all()


def test_chain_exceeding_distance_bound_is_pruned():
    within_bound = 1 << 30 | 1 << 60
    over_bound = 0b111 << 26
    assert simhash.Pigeonring(2, 8).viable(
        np.uint64([over_bound, within_bound]), np.zeros(2, int)
    ) == [1]


def test_clusters_dense_fingerprints_across_arrow_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    rng = random.Random(3)
    fingerprints = sorted(
        {-sum(1 << b for b in rng.sample(range(22), 4)) for _ in range(400)}
    )
    edges_df = simhash.find_fingerprint_edges(
        spark.createDataFrame(zip(fingerprints), "fingerprint bigint")
    )
    root_by_fingerprint = dict(
        zip(
            *build_star_edges(
                *(column.to_numpy() for column in edges_df.toArrow().columns)
            )
        )
    )
    expected = [
        fingerprints[index] for index in cluster_by_hamming_distance(fingerprints, 2)
    ]
    assert [
        root_by_fingerprint.get(fingerprint, fingerprint)
        for fingerprint in fingerprints
    ] == expected


def test_empty_input_returns_no_groups(spark):
    assert rows(simhash.near_duplicate_groups(frame(spark, []))) == []
