"""Near-duplicate detection using SimHash with pigeonring filtering.

The pigeonring principle (Qin and Xiao, VLDB 2018): arrange the `m` segments of two fingerprints in
a ring. If they differ in at most `k` bits, there is a starting segment from which every chain of
`l` consecutive segments differs in at most `l * k / m` bits.

These thresholds determine which segments of a chain must match exactly, which gives the blocking
keys. Candidate pairs that share a key are checked against each prefix of the chain and pruned as
soon as they exceed a threshold. The full Hamming distance is computed only for the remaining pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct, xxhash64

from rotaledger.llm import arrays
from rotaledger.llm.components import connected_components
from rotaledger.llm.frames import (
    map_group_batches,
    row_key,
    unique_column_name,
    sanitize_text,
    with_computed,
)
from rotaledger.operators.joins import lookup
from rotaledger.session import force_skew_join_optimization
from rotaledger.sources.folders import materialize

_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a SimHash `fingerprint`: the bitwise strict majority of the shingles' XXH64 hashes.

    A text with fewer than `shingle_words` words is one shingle. Null and blank texts hash to 0.
    """
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    return with_computed(docs, sanitize_text(), compute, "fingerprint bigint")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    num_segments: int = 8,
) -> DataFrame:
    """Return one row per document with `doc_id`, `fingerprint`, `component_id` and `kept`.

    Documents are connected if their fingerprints differ in at most `max_distance` bits.
    `component_id` is the lowest id in the connected component, and `kept` marks that document.

    Null and blank texts are grouped like any others. Long texts are not truncated, so memory use
    grows with text length. A bit set by exactly half the shingles is 0. Documents with null ids are
    matched as usual but sort last, and duplicate rows are preserved. Other columns are ignored.
    Empty input produces empty output.
    """
    return _cluster_documents(docs, shingle_words, max_distance, num_segments).select(
        "key.doc_id",
        "fingerprint",
        col("keeper.doc_id").alias("component_id"),
        expr("key = keeper AS kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    num_segments: int = 8,
) -> DataFrame:
    """Keep only the row with the lowest id in each near-duplicate group, with all its columns.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    key_col = unique_column_name(docs, "key")
    groups = _cluster_documents(docs, shingle_words, max_distance, num_segments)
    # A flat string key lets deduplication and the join share a single shuffle of the texts.
    canonical_keys = (
        groups.filter("key = keeper")
        .select(col("key").cast("string").alias(key_col))
        .distinct()
    )
    deduplicated = docs.withColumn(key_col, row_key().cast("string")).dropDuplicates(
        [key_col]
    )
    return deduplicated.join(canonical_keys, key_col, "left_semi").drop(key_col)


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 2, num_segments: int = 8
) -> DataFrame:
    """Return edges (`one`, `other`) giving the same components as all pairs within `max_distance`.

    Fingerprints are deduplicated first. Those sharing a blocking key can differ in only
    `max_distance` segments, which bounds the bucket size (65,536 by default) regardless of the
    number of near-duplicates.
    """
    ring = Pigeonring(max_distance, num_segments)
    blocking_keys = [
        struct(
            lit(start).alias("start"),
            xxhash64(lit(mask_index), col("fingerprint").bitwiseAND(mask)).alias(
                "bucket"
            ),
        )
        for mask_index, (start, mask) in enumerate(ring.equal_parts())
    ]
    bucketed = (
        fingerprints.select("fingerprint")
        .distinct()
        .select("*", inline(array(*blocking_keys)))
    )
    return map_group_batches(
        bucketed, "bucket", ring.link_buckets, "one bigint, other bigint"
    )


class Pigeonring:
    """Segment masks and per-chain Hamming distance thresholds for 64-bit fingerprints."""

    def __init__(self, max_distance: int, num_segments: int) -> None:
        if not 0 <= max_distance < num_segments <= 64:
            raise ValueError("need 0 <= max_distance < segments <= 64")
        boundaries = [
            64 * segment // num_segments for segment in range(num_segments + 1)
        ]
        masks = [
            (1 << high) - (1 << low) for low, high in zip(boundaries, boundaries[1:])
        ]
        self._max_distance = max_distance
        self._chains = [masks[start:] + masks[:start] for start in range(num_segments)]
        self._budgets = [
            length * max_distance // num_segments
            for length in range(1, num_segments + 1)
        ]
        self._prefixes = np.array(
            [list(accumulate(chain)) for chain in self._chains], np.uint64
        )

    def equal_parts(self) -> Iterator[tuple[int, int]]:
        """Yield each chain start with a signed bitmask of the segments that must match exactly.

        There is one mask for each combination of differing segments that the thresholds allow.
        """
        for positions in combinations(range(len(self._chains)), self._max_distance):
            if all(
                self._budgets[position] > prior_diffs
                for prior_diffs, position in enumerate(positions)
            ):
                for start, chain in enumerate(self._chains):
                    wildcard_mask = np.uint64(
                        sum(chain[position] for position in positions)
                    )
                    yield start, int((~wildcard_mask).astype(np.int64))

    def viable(self, diff_bits: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return indices of the pairs within the threshold for every proper prefix of their chain."""
        candidates = np.arange(len(diff_bits))
        for prefix_index, threshold in enumerate(self._budgets[:-1]):
            distances = np.bitwise_count(
                diff_bits[candidates] & self._prefixes[starts[candidates], prefix_index]
            )
            candidates = candidates[distances <= threshold]
        return candidates

    def link_buckets(
        self, batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield edges between near-duplicates within each bucket, at most one per fingerprint."""
        fingerprints = batch["fingerprint"].to_numpy()
        starts = batch["start"].to_numpy()
        bucket_end = np.repeat(offsets[1:], np.diff(offsets))
        src = dst = fingerprints[:0]
        rows = np.arange(len(fingerprints))
        for step in range(1, np.diff(offsets).max()):
            rows = rows[rows + step < bucket_end[rows]]
            diff_bits = (fingerprints[rows] ^ fingerprints[rows + step]).view(np.uint64)
            candidates = self.viable(diff_bits, starts[rows])
            matches = rows[
                candidates[
                    np.bitwise_count(diff_bits[candidates]) <= self._max_distance
                ]
            ]
            src = np.append(src, fingerprints[matches])
            dst = np.append(dst, fingerprints[matches + step])
            if len(src) > 2 * len(fingerprints):
                src, dst = arrays.build_star_edges(src, dst)
        yield pa.record_batch(list(arrays.build_star_edges(src, dst)), ["one", "other"])


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, num_segments: int
) -> DataFrame:
    """Return each document's `key` and `fingerprint`, with its group's lowest key as `keeper`."""
    force_skew_join_optimization(docs.sparkSession)
    fingerprints = with_fingerprints(docs.select("doc_id", "text"), shingle_words)
    fingerprints = materialize(
        fingerprints.select(row_key().alias("key"), "fingerprint")
    )
    edges = find_fingerprint_edges(fingerprints, max_distance, num_segments)
    components = connected_components(edges, "one", "other").withColumnRenamed(
        "node", "fingerprint"
    )
    clustered = lookup(fingerprints, components, ["fingerprint"]).selectExpr(
        "key", "fingerprint", "coalesce(component, fingerprint) AS component"
    )
    canonical_keys = clustered.groupBy("component").agg(F.min("key").alias("keeper"))
    return lookup(clustered, canonical_keys, ["component"], "inner")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words, offsets = arrays.split_lowercase_words(texts)
    word_buffer, word_starts = arrays.to_byte_buffers(
        pc.binary_join_element_wise(words, "", " ")
    )
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    shingle_starts = arrays.ragged_range(offsets[:-1], shingle_counts)
    shingle_ends = np.minimum(
        shingle_starts + shingle_words, np.repeat(offsets[1:], shingle_counts)
    )

    text_bytes = word_buffer.tobytes()
    digest = xxhash.xxh64_intdigest
    spans = zip(
        word_starts[shingle_starts].tolist(), (word_starts[shingle_ends] - 1).tolist()
    )
    hashes = np.array(
        [digest(text_bytes[start:end], _SEED) for start, end in spans], "<u8"
    )

    # Counting byte values per text is eight times less work than counting bits.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return [np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()]
