"""Compute connected components over integer node IDs in few passes.

Contraction repeatedly halves the graph, and its final passes each cost a round of shuffles for very
few edges. It therefore stops once the remaining edges fit in one task, which merges them locally.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rotaledger.llm.arrays import label_components
from rotaledger.llm.frames import materialize_compactly
from rotaledger.operators.components import components_from_merges, contract_graph

MAX_EDGES_PER_TASK = 1 << 19


def connected_components(
    edges_df: DataFrame,
    src_col: str,
    dst_col: str,
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Return one row per connected `node`, with its `component` (smallest node ID) and its `size`.

    No task holds more than `max_edges_per_task` edges; the result does not depend on this limit.
    """
    distinct_df = (
        edges_df.filter(f"{src_col} != {dst_col}").select(src_col, dst_col).distinct()
    )
    merges = []
    remaining_df = materialize_compactly(distinct_df)
    if remaining_df.count() > max_edges_per_task:
        merges, remaining_df = contract_graph(
            remaining_df, src_col, dst_col, max_edges_per_task
        )
    labels_df = remaining_df.coalesce(1).mapInArrow(
        _merge_components, "node bigint, label bigint"
    )
    return components_from_merges([*merges, labels_df])


def _merge_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        edges = [column.to_numpy() for column in pa.concat_batches(all_batches).columns]
        nodes, endpoints = np.unique(edges, return_inverse=True)
        labels = nodes[label_components(len(nodes), endpoints.reshape(2, -1))]
        yield pa.record_batch({"node": nodes, "label": labels})
