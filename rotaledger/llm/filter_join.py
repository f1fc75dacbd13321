"""Find filters that match more than one point, using a single compact shuffle.

A point matches many filters and is the only match for nearly all of them, so one row per
(filter, point) match, or *pass*, would be many times larger than the vectors. Matches are therefore
sharded by filter and shuffled as compressed packets, and only collisions are expanded into rows.

Matches that already collide within a block of points go to a shard chosen by that block, and only
one *collision marker* is sent to their filter's shard. This avoids skew: even a filter that matches
a third of all points adds just one entry per block to its shard.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rotaledger.llm import arrays
from rotaledger.llm.frames import map_group_batches

FilterMatcher = Callable[[pa.RecordBatch], np.ndarray]

_POINTS_PER_BLOCK = 4096
_MATCHES_PER_SHARD = 1 << 20
_COLLISION_MARKER = -1


def find_filter_collisions(
    points: DataFrame, passes_of: FilterMatcher, expected_matches: int
) -> DataFrame:
    """Return every (`filter`, `point`) match whose filter also matches another point.

    `passes_of` returns a block's matches as a two-row int64 array of filter ids and non-negative
    point ids. `expected_matches` determines the shard count and does not affect the result.
    """
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    shards = max(math.ceil(expected_matches / _MATCHES_PER_SHARD), parallelism)
    packet_schema = "shard bigint, passes bigint, packed binary"
    packets = points.mapInArrow(
        partial(_iter_shard_packets, passes_of, shards), packet_schema
    )
    return map_group_batches(
        packets, "shard", _find_shard_collisions, "filter bigint, point bigint"
    )


def _iter_shard_packets(
    passes_of: FilterMatcher, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _POINTS_PER_BLOCK):
            matches = passes_of(batch[start : start + _POINTS_PER_BLOCK])
            if matches.size:
                yield _partition_matches(matches, shards)


def _partition_matches(passes: np.ndarray, shards: int) -> pa.RecordBatch:
    """Hash-partition a block's matches and collision markers into one packet per non-empty shard."""
    is_local_collision = _is_duplicated(passes[0])
    colliding_filters = np.unique(passes[0, is_local_collision])
    shard_keys = np.append(
        np.where(is_local_collision, passes[1, 0], passes[0]), colliding_filters
    ).view(np.uint64)
    shard_ids = ((shard_keys * np.uint64(0x9E3779B97F4A7C15) >> 32) % shards).view(
        np.int64
    )
    entries = np.hstack(
        [
            passes,
            [colliding_filters, np.full_like(colliding_filters, _COLLISION_MARKER)],
        ]
    )

    order = np.lexsort((entries[0], shard_ids))
    shard_starts = np.flatnonzero(arrays.run_start_mask(shard_ids[order]))
    packets = np.split(entries[:, order], shard_starts[1:], axis=1)
    return pa.record_batch(
        {
            "shard": shard_ids[order[shard_starts]],
            "passes": [packet.shape[1] for packet in packets],
            "packed": [_compress_matches(packet) for packet in packets],
        }
    )


def _find_shard_collisions(
    packets: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for start, end in zip(offsets, offsets[1:]):
        shard = packets[start:end].to_pydict()
        filter_ids, point_ids = np.hstack(
            list(map(_decompress_matches, shard["packed"], shard["passes"]))
        )
        is_collision = _is_duplicated(filter_ids) & (point_ids != _COLLISION_MARKER)
        yield pa.record_batch(
            {"filter": filter_ids[is_collision], "point": point_ids[is_collision]}
        )


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _compress_matches(passes: np.ndarray) -> bytes:
    """Delta-encode the sorted filter ids, then byte-shuffle so that the high bytes compress well."""
    encoded = np.append(np.diff(passes[0], prepend=0), passes[1])
    return pa.compress(
        encoded.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True
    )


def _decompress_matches(packed: bytes, passes: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(packed, 16 * passes, "zstd"), np.uint8
    ).reshape(8, -1)
    filter_deltas, point_ids = byte_planes.T.copy().view(np.int64).reshape(2, -1)
    return np.array([filter_deltas.cumsum(), point_ids])
