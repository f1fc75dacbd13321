"""Tests for cap filter decoding and the recall and precision of embedding deduplication."""

import math
import pickle
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest

from rotaledger.llm.cap_filters import CapFilters, CentredFilters, fit_filters
from rotaledger.llm.embedding_dedup import find_near_duplicate_groups
from tests.llm.brute_force import find_connected_components
from tests.llm.corpora import rows


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return random unit vectors with exactly the given cosine similarity to the inputs."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def leaning(count: int, dimensions: int, rng: np.random.Generator) -> np.ndarray:
    """Return unit vectors biased in one direction, with mean pairwise cosine similarity 0.5."""
    return normalize_vectors(
        normalize_vectors(rng.normal(size=(count, dimensions)))
        + normalize_vectors(np.ones(dimensions))
    )


def find_duplicate_groups(spark, ids: list, vectors: list, **options) -> list[dict]:
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
        **{
            name: pa.array(ids, pa.int64())
            for name in ("point", "n_links", "component_id")
        },
    }
    groups_df = find_near_duplicate_groups(
        spark.createDataFrame(pa.table(columns)), **options
    )
    return sorted(
        rows(groups_df), key=lambda row: (row["vec_id"] is None, row["vec_id"])
    )


def test_list_decoding_matches_brute_force():
    filters = CapFilters.random(dimensions=64, bits=12, codes=21, seed=1)
    vectors = normalize_vectors(
        np.random.default_rng(2).normal(size=(60, filters.width))
    )
    rotated = np.hstack(list(filters.rotated(vectors)))
    assert rotated[:, 20] @ rotated[:, 20].T == pytest.approx(
        vectors @ vectors.T, abs=1e-5
    )
    expected = set()
    for vector_index, rotations in enumerate(rotated):
        subvectors = rotations.reshape(21, len(filters.subwords), 1, -1)
        scores = [
            reduce(np.add.outer, (code @ filters.subwords)[:, 0]) for code in subvectors
        ]
        filter_ids = np.flatnonzero(np.stack(scores, axis=-1) >= filters.height)
        expected |= {(vector_index, filter_id) for filter_id in filter_ids}
    assert len(expected) > 100
    assert set(zip(*filters.decode(vectors))) == expected


@pytest.mark.parametrize("spread", ["even", "leaning", "sparse"])
def test_recall_and_precision_at_the_threshold(spark, spread):
    rng = np.random.default_rng(3)
    vectors = {
        "even": normalize_vectors(rng.normal(size=(600, 64))),
        "leaning": leaning(600, 768, rng),
        "sparse": np.eye(600),
    }[spread]
    neighbors = [
        make_vectors_at_cosine(vectors[:300], 0.9001, rng),
        make_vectors_at_cosine(vectors[300:], 0.8999, rng),
    ]
    actual = find_duplicate_groups(
        spark, range(1200), list(np.vstack([vectors, *neighbors]))
    )
    link_counts = np.array([row["n_links"] for row in actual]).reshape(2, 2, 300)
    assert np.array_equal(link_counts[0], link_counts[1])
    assert link_counts[0, 0].mean() >= 0.96 and link_counts.max() == 1
    assert not link_counts[0, 1].any()


@pytest.mark.parametrize("lean", [1.0, 0.97, 0.85, 0.74, 0.0, -0.99])
def test_centred_filters_find_pairs_at_any_angle_from_their_axis(lean):
    rng = np.random.default_rng(6)
    filters = fit_filters(leaning(500, 96, rng), 5000, 0.9, 0.99, seed=0)
    assert isinstance(filters, CentredFilters)
    vectors = make_vectors_at_cosine(np.tile(filters.axis, (300, 1)), lean, rng)
    left_matches, right_matches = (
        set(zip(*filters.decode(side)))
        for side in (vectors, make_vectors_at_cosine(vectors, 0.9, rng))
    )
    assert (
        len({pair_index for pair_index, _ in left_matches & right_matches})
        >= 0.96 * 300
    )


def test_anisotropic_vectors_yield_few_collisions_and_small_model():
    rng = np.random.default_rng(7)

    def count_collisions(filters, vectors: np.ndarray) -> int:
        filter_ids = np.hstack(
            [filters.decode(batch)[1] for batch in np.split(vectors, 10)]
        )
        bucket_sizes = np.unique(filter_ids, return_counts=True)[1]
        return (bucket_sizes * (bucket_sizes - 1) // 2).sum()

    for count in (500, 4000):
        vectors = leaning(count, 768, rng)
        assert (
            count_collisions(fit_filters(vectors[:500], count, 0.9, 0.99, 0), vectors)
            < count / 2
        )
    assert (
        count_collisions(CapFilters.tuned(count, 768, 0.9, 0.99, 0), vectors)
        > 20 * count
    )
    large_corpus_filters = fit_filters(leaning(500, 768, rng), 10**6, 0.9, 0.99, seed=0)
    assert len(pickle.dumps(large_corpus_filters)) < 4 << 20


def test_dense_clusters_and_chains_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centroids = normalize_vectors(rng.normal(size=(4, 1, 48)))
    chain = [centroids[3]]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(chain[-1], 0.93, rng))
    tight_cluster = make_vectors_at_cosine(centroids[0].repeat(120, 0), 0.99, rng)
    loose_cluster = make_vectors_at_cosine(centroids[1].repeat(120, 0), 0.95, rng)
    vectors = np.vstack(
        [
            tight_cluster,
            loose_cluster,
            centroids[2].repeat(60, 0),
            loose_cluster[:9],
            *chain,
        ]
    )
    vectors = vectors[rng.permutation(len(vectors))]
    is_similar = vectors @ vectors.T >= 0.9
    actual = find_duplicate_groups(
        spark, range(len(vectors)), list(vectors), recall=0.999999, tile_size=16
    )
    assert [row["n_links"] for row in actual] == (is_similar.sum(axis=1) - 1).tolist()
    component_ids = find_connected_components(
        len(vectors), lambda a, b: is_similar[a, b]
    )
    assert [row["component_id"] for row in actual] == component_ids
    assert [row["vec_id"] for row in actual if row["kept"]] == sorted(
        set(component_ids)
    )


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    valid_vectors = [
        [1.0, 0.0],
        [1e300, 1e299],
        [1e-300, 0.0],
        [1.0, 0.0, 0.0],
        [-1.0, 0.0],
        [1.0] * 9000,
    ]
    ids = [*range(18), 12, None]
    actual = find_duplicate_groups(
        spark, ids, [*invalid_vectors, *valid_vectors, [1.0, -0.0], [2.0, 0.1]]
    )
    duplicates = [(12, 4, 12, True)] * 2 + [(13, 4, 12, False), (14, 4, 12, False)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(18)]
    expected = [*singletons[:12], *duplicates, *singletons[15:], (None, 4, 12, False)]
    assert [tuple(row.values()) for row in actual] == expected


def test_empty_input(spark):
    assert find_duplicate_groups(spark, [], []) == []
