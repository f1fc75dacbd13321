"""Test that connected components do not depend on when graph contraction switches to a single task."""

import random

import pyarrow as pa
import pytest

from rotaledger.llm.components import MAX_EDGES_PER_TASK, connected_components
from tests.llm.brute_force import find_connected_components
from tests.llm.corpora import rows


@pytest.mark.parametrize("task_links", [0, 10, MAX_EDGES_PER_TASK])
def test_components_match_brute_force(spark, task_links):
    rng = random.Random(0)
    chain_edges = {(node, node + 1) for node in range(40)}
    edges = chain_edges | {
        tuple(sorted(rng.sample(range(50, 150), 2))) for _ in range(60)
    }
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), ["one", "other"]))
    actual = rows(connected_components(edges_df, "one", "other", task_links))
    component_ids = find_connected_components(
        150, lambda a, b: (min(a, b), max(a, b)) in edges
    )
    expected = sorted({(node, component_ids[node]) for edge in edges for node in edge})
    assert sorted((row["node"], row["component"]) for row in actual) == expected


@pytest.mark.parametrize("task_links", [0, MAX_EDGES_PER_TASK])
def test_ignores_self_loops_nulls_and_duplicate_edges(spark, task_links):
    edges = [(2, 1), (1, 2), (1, 2), (3, 3), (4, None), (None, None)]
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), ["one", "other"]))
    actual = rows(connected_components(edges_df, "one", "other", task_links))
    assert sorted((row["node"], row["component"], row["size"]) for row in actual) == [
        (1, 1, 2),
        (2, 1, 2),
    ]
