"""Tests that the packed join returns exactly the matches whose filter has multiple points."""

from collections import Counter

import numpy as np
import pytest

from rotaledger.llm.filter_join import find_filter_collisions


def joined(
    spark, filters_of: list[list[int]], expected_passes: int
) -> list[tuple[int, int]]:
    def get_filter_matches(batch):
        matches = [
            (filter_id, point)
            for point in batch["id"].to_pylist()
            for filter_id in filters_of[point]
        ]
        return np.array(matches, np.int64).reshape(-1, 2).T

    points_df = spark.range(0, len(filters_of), numPartitions=3)
    return sorted(
        map(
            tuple,
            find_filter_collisions(
                points_df, get_filter_matches, expected_passes
            ).collect(),
        )
    )


@pytest.mark.parametrize("expected_passes", [0, 1 << 26])
def test_filter_collisions_match_brute_force(spark, settings, expected_passes):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = np.random.default_rng(5)
    filters_of = [rng.choice(3000, 6, replace=False).tolist() for _ in range(300)]
    for point in [*range(100), 299]:
        filters_of[point].append(-(2**63))
    for point in (0, 150):
        filters_of[point].append(2**63 - 1)
    matches = [
        (filter_id, point)
        for point, filter_ids in enumerate(filters_of)
        for filter_id in filter_ids
    ]
    bucket_sizes = Counter(filter_id for filter_id, _ in matches)
    collisions = sorted(entry for entry in matches if bucket_sizes[entry[0]] > 1)
    assert 0 < len(collisions) < len(matches)
    assert joined(spark, filters_of, expected_passes) == collisions


@pytest.mark.parametrize("filters_of", [[], [[], []], [[1], [2], []]])
def test_returns_no_rows_without_collisions(spark, filters_of):
    assert joined(spark, filters_of, 0) == []
