"""Exact substring deduplication, using run-length indexes over shards of the corpus.

A whole corpus is too large to index in one task, so it is sharded to co-locate equal substrings:

1. Every window of `min_length` bytes has an *anchor*, its lowest-hash substring (a minimiser).
   Consecutive windows with the same anchor form a *passage*. Equal windows have equal anchors, so
   a passage whose anchor occurs only once contains no duplicate and is filtered out.
2. Each distinct remaining passage is fetched once, with its copy count, and partitioned by
   anchor. Passages are identified by a 128-bit digest.
3. Each shard builds a `RunLengthIndex`, computes its passages' matching statistics, and marks
   matches of at least `min_length` bytes. The marked ranges are joined back to every copy.

Passages of a skewed anchor that would overflow a shard are repartitioned by longer anchors, and
ultimately by whole windows. This bounds the shard size without missing any duplicates.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, expr, lit, struct
from pyspark.sql.types import StructType

from rotaledger.llm import arrays
from rotaledger.llm.frames import (
    blocks,
    map_group_batches,
    row_key,
    unique_column_name,
    with_computed,
)
from rotaledger.llm.run_index import CAPACITY, RunLengthIndex
from rotaledger.operators.joins import lookup
from rotaledger.session import force_skew_join_optimization, eager_shuffle_cleanup
from rotaledger.sources.folders import materialize, materialized

# Process data in chunks that fit in the CPU cache.
_SCAN_CHUNK_BYTES = 1 << 16
_TARGET_SHARD_BYTES = 1 << 15

# Periodic text can keep the same anchor indefinitely; start a new passage after this many windows.
_PASSAGE_WINDOWS = 512

_PASSAGE_SCHEMA = "start int, length int, anchor bigint, sightings int, digest binary"


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 200, shard_bytes: int = CAPACITY
) -> DataFrame:
    """Remove every byte covered by a `min_length`-byte substring that occurs more than once.

    Texts are compared as UTF-8 bytes, without normalisation. All occurrences are removed, including
    overlapping ones within a document, and matches never cross documents. Adds `removed`, the
    maximal removed byte ranges (`start`, `end`), and `kept`, the remaining bytes. A range boundary
    may split a multi-byte character.

    Null text is treated as empty. Long texts are searched in full, using memory proportional to
    their length. Duplicate rows count as copies of each other, and null ids are allowed.
    All rows and other columns are preserved; existing `removed` and `kept` columns are overwritten.
    Empty input gives empty output. An anchor's passages are repartitioned when their total size
    exceeds `shard_bytes`.
    """
    if not 0 < min_length <= CAPACITY // _PASSAGE_WINDOWS - _PASSAGE_WINDOWS:
        raise ValueError(f"min_length is out of range: {min_length}")
    force_skew_join_optimization(docs.sparkSession)
    text_bytes = coalesce(col("text").cast("string"), lit("")).cast("binary")
    anchor_lengths = sorted(
        {max(min_length // 4, 1), min_length - min_length // 12, min_length}
    )
    key_col = unique_column_name(docs, "key")
    ranges_col = unique_column_name(docs, "found")
    with eager_shuffle_cleanup(docs.sparkSession):
        strings = docs.select(row_key().alias("key"), text_bytes.alias("data"))
        ranges = _find_duplicate_ranges(
            strings, min_length, anchor_lengths, min(shard_bytes, CAPACITY)
        )
        by_document = ranges.groupBy(col("key").alias(key_col))
        doc_ranges = materialize(
            by_document.agg(collect_set(struct("start", "end")).alias(ranges_col))
        )

    joined = docs.withColumn(key_col, row_key()).join(doc_ranges, key_col, "left")
    output_schema = "removed array<struct<start: int, end: int>>, kept binary"
    return with_computed(
        joined, struct(text_bytes, ranges_col), _remove_marked_ranges, output_schema
    ).drop(key_col, ranges_col)


def _find_duplicate_ranges(
    strings: DataFrame, min_length: int, anchor_lengths: list[int], shard_bytes: int
) -> DataFrame:
    """Return ranges (`key`, `start`, `end`) covering all duplicates in strings (`key`, `data`)."""
    anchor_length, *longer_anchor_lengths = anchor_lengths
    occurrences = _passages_with_shared_anchors(strings, min_length, anchor_length)
    passages = materialize(_fetch_distinct_passages(occurrences, strings))
    is_skewed = (
        col("anchor_bytes") > shard_bytes if longer_anchor_lengths else lit(False)
    )

    non_skewed = (
        passages.filter(~is_skewed)
        .repartition("anchor")
        .dropDuplicates(["anchor", "digest"])
    )
    find_duplicates = partial(_find_duplicates_in_shards, min_length=min_length)
    ranges = map_group_batches(
        non_skewed, "anchor", find_duplicates, "digest binary, first int, past int"
    )

    skewed = passages.filter(is_skewed)
    if not skewed.isEmpty():
        # Two copies are enough to detect a duplicate, so cap the count there.
        skewed_strings = skewed.selectExpr(
            "digest AS key",
            "explode(array_repeat(data, int(least(copies, 2)))) AS data",
        )
        skewed_ranges = _find_duplicate_ranges(
            skewed_strings, min_length, longer_anchor_lengths, shard_bytes
        )
        ranges = ranges.union(skewed_ranges.distinct())
    return occurrences.join(ranges, "digest").selectExpr(
        "key", "start + first AS start", "start + past AS end"
    )


def _passages_with_shared_anchors(
    strings: DataFrame, min_length: int, anchor_length: int
) -> DataFrame:
    schema = StructType([strings.schema["key"], *StructType.fromDDL(_PASSAGE_SCHEMA)])
    extract_passages = partial(
        _extract_passage_batches, min_length=min_length, anchor_length=anchor_length
    )
    with materialized(strings.mapInArrow(extract_passages, schema)) as passages:
        anchor_counts = passages.groupBy("anchor").agg(
            F.sum("sightings").alias("sightings")
        )
        candidates = lookup(
            passages, anchor_counts.filter("sightings > 1"), ["anchor"], "left_semi"
        )
        return materialize(candidates.drop("sightings"))


def _fetch_distinct_passages(occurrences: DataFrame, strings: DataFrame) -> DataFrame:
    """Return each distinct passage's bytes, copy count, and total passage size for its anchor."""
    distinct = occurrences.groupBy("anchor", "digest", "length").agg(
        count("*").alias("copies"), F.min(struct("key", "start")).alias("source")
    )
    anchor_sizes = distinct.groupBy("anchor").agg(
        expr("sum(length + 1) AS anchor_bytes")
    )
    locations = lookup(distinct, anchor_sizes, ["anchor"], "inner").select(
        "*", "source.*"
    )
    return strings.join(locations, "key").selectExpr(
        "anchor",
        "digest",
        "copies",
        "anchor_bytes",
        "substring(data, start + 1, length) AS data",
    )


def _extract_passage_batches(
    batches: Iterator[pa.RecordBatch], min_length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    sub_batches = (
        batch[block]
        for batch in batches
        for block in blocks(batch["data"], _SCAN_CHUNK_BYTES)
    )
    for strings in sub_batches:
        data, offsets = arrays.to_byte_buffers(strings["data"])
        for chunk_start in range(0, len(data) - min_length + 1, _SCAN_CHUNK_BYTES):
            chunk = data[chunk_start : chunk_start + _SCAN_CHUNK_BYTES + min_length - 1]
            chunk_offsets = offsets - chunk_start
            string_ids, starts, ends, anchors, anchor_counts = _find_passages(
                chunk, chunk_offsets, min_length, anchor_length
            )
            raw = chunk.tobytes()
            spans = zip(starts.tolist(), ends.tolist())
            digests = [xxhash.xxh3_128_digest(raw[start:end]) for start, end in spans]
            yield pa.record_batch(
                {
                    "key": strings["key"].take(string_ids),
                    "start": (starts - chunk_offsets[string_ids]).astype(np.int32),
                    "length": (ends - starts).astype(np.int32),
                    "anchor": anchors.view(np.int64),
                    "sightings": anchor_counts.astype(np.int32),
                    "digest": pa.array(digests, pa.binary()),
                }
            )


def _find_passages(
    data: np.ndarray, offsets: np.ndarray, min_length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return each passage's string index, start, end, anchor hash and anchor occurrence count."""
    hashes = _sliding_window_reduce(
        data.astype(np.uint32), anchor_length, _mix_hashes
    ).astype(np.int64)
    # Take each window's minimum hash, with the position in the low bits so ties go to the leftmost.
    packed = hashes << 31 | np.arange(len(hashes))
    minimisers = _sliding_window_reduce(
        packed, min_length - anchor_length + 1, np.minimum
    )

    # Split into runs of windows with the same anchor position; drop those crossing a string boundary.
    window_stops = offsets[1:] - min_length + 1
    is_boundary = np.append(arrays.run_start_mask(minimisers), True)
    is_boundary[np.clip(np.append(offsets, window_stops), 0, len(minimisers))] = True
    boundaries = np.flatnonzero(is_boundary)
    string_ids = offsets.searchsorted(boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < window_stops[string_ids]
    string_ids = string_ids[in_bounds]
    run_starts = boundaries[:-1][in_bounds]
    run_ends = boundaries[1:][in_bounds]
    raw = data.tobytes()
    anchor_positions = (minimisers[run_starts] % (1 << 31)).tolist()
    anchors = np.uint64(
        [
            xxhash.xxh3_64_intdigest(raw[pos : pos + anchor_length])
            for pos in anchor_positions
        ]
    )

    is_new_passage = arrays.run_start_mask(anchors) | arrays.run_start_mask(string_ids)
    is_new_passage |= arrays.run_start_mask(
        (run_starts - np.maximum.accumulate(run_starts * is_new_passage))
        // _PASSAGE_WINDOWS
    )
    passage_bounds = np.append(np.flatnonzero(is_new_passage), len(is_new_passage))
    first_runs = passage_bounds[:-1]
    ends = run_ends[passage_bounds[1:] - 1] + min_length - 1
    return (
        string_ids[first_runs],
        run_starts[first_runs],
        ends,
        anchors[first_runs],
        np.diff(passage_bounds),
    )


def _sliding_window_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each window of `width` consecutive values, in O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _mix_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * np.uint32(0x85EBCA6B) ^ left >> 15 ^ right) * np.uint32(0x9E3779B1)


def _find_duplicates_in_shards(
    passages: pa.RecordBatch, anchor_offsets: np.ndarray, min_length: int
) -> Iterator[pa.RecordBatch]:
    anchor_starts = (
        arrays.to_byte_buffers(passages["data"])[1][anchor_offsets] + anchor_offsets
    )
    for anchor_slice in arrays.iter_block_slices(anchor_starts, _TARGET_SHARD_BYTES):
        shard = passages[
            anchor_offsets[anchor_slice.start] : anchor_offsets[anchor_slice.stop]
        ]
        data, offsets = arrays.to_byte_buffers(shard["data"])
        match_lengths = RunLengthIndex(
            data, offsets, shard["copies"].to_numpy()
        ).matching_statistics()
        run_starts, run_ends = arrays.find_true_runs(
            match_lengths >= min_length, offsets
        )
        passage_ids = offsets.searchsorted(run_starts, "right") - 1
        yield pa.record_batch(
            {
                "digest": shard["digest"].take(passage_ids),
                "first": (run_starts - offsets[passage_ids]).astype(np.int32),
                "past": (run_ends - offsets[passage_ids] + min_length - 1).astype(
                    np.int32
                ),
            }
        )


def _remove_marked_ranges(marked: pa.StructArray) -> list[pa.Array]:
    """Merge each text's marked ranges, and return them with the bytes outside them."""
    texts, ranges = marked.flatten()
    data, offsets = arrays.to_byte_buffers(texts)
    text_starts = np.repeat(
        offsets[:-1], ranges.value_lengths().fill_null(0).to_numpy()
    )
    coverage_deltas = np.zeros(len(data) + 1, np.int32)
    for endpoints, delta in zip(ranges.flatten().flatten(), np.int32([1, -1])):
        np.add.at(coverage_deltas, text_starts + endpoints.to_numpy(), delta)
    is_removed = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0

    starts, ends = arrays.find_true_runs(is_removed, offsets)
    range_offsets = starts.searchsorted(offsets)
    endpoints = [
        (positions - offsets[arrays.offsets_to_segment_ids(range_offsets)]).astype(
            np.int32
        )
        for positions in (starts, ends)
    ]
    output_offsets = offsets - arrays.sizes_to_offsets(ends - starts)[range_offsets]
    return [
        arrays.to_list_array(
            pa.StructArray.from_arrays(endpoints, ["start", "end"]), range_offsets
        ),
        arrays.to_binary_array(data[~is_removed], output_offsets),
    ]
