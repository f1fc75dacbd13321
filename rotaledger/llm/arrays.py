"""Vectorised array utilities for processing a batch of texts as one flat buffer.

Throughout, `offsets` delimit consecutive segments: segment `i` is
`values[offsets[i]:offsets[i + 1]]`.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive segments to offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def ragged_range(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sum(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][non_empty], dtype=dtype
    )
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of true values, split at segment boundaries."""
    in_run = np.zeros(len(mask) + 1, bool)
    in_run[1:-1] = mask[1:] & mask[:-1]
    in_run[offsets] = False
    return np.flatnonzero(mask & ~in_run[:-1]), np.flatnonzero(mask & ~in_run[1:]) + 1


def iter_block_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive segments totalling at most `limit` values.

    A segment larger than `limit` gets its own slice.
    """
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_byte_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array without nulls."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `to_byte_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_segments(strings: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the strings in each segment into one binary value."""
    data, byte_offsets = to_byte_buffers(strings)
    return to_binary_array(data, byte_offsets[offsets])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of Unicode code points and the per-text offsets."""
    data, _ = to_byte_buffers(texts)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
    return code_points, sizes_to_offsets(pc.utf8_length(texts).to_numpy())


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace, returning the words and per-text offsets."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values.filter(is_word).cast(pa.string())
    return words, sizes_to_offsets(segment_sum(is_word, tokens.offsets.to_numpy()))


def find_term_spans(texts: pa.Array, char_class: str) -> tuple[np.ndarray, ...]:
    """Return the ASCII-lowercased bytes, term starts, term ends and per-text term offsets.

    A term is a run of characters in `char_class`, which must match all non-ASCII characters.
    """
    data, offsets = to_byte_buffers(pc.ascii_lower(texts))
    is_letter = bytes(bool(re.match(char_class, chr(byte))) for byte in range(256))
    starts, ends = find_true_runs(
        np.frombuffer(data.tobytes().translate(is_letter), bool), offsets
    )
    return data, starts, ends, starts.searchsorted(offsets)


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, indices: np.ndarray
) -> pa.Array:
    """Extract the spans at `indices` as strings. Spans must be sorted and non-overlapping."""
    boundaries = np.append(np.column_stack([starts, ends]), len(data))
    return to_binary_array(data, boundaries).take(2 * indices).cast(pa.string())


def eight_byte_windows(data: np.ndarray) -> np.ndarray:
    """Return sliding windows where entry `i` holds the eight bytes before `data[i]`.

    Windows are little-endian integers, and the data is zero-padded at both ends.
    """
    padded = np.concatenate([np.zeros(8, np.uint8), data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_spans(
    values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each span of unsigned values, in O(1) per span."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    terms = np.full(len(values), GOLDEN_RATIO_64).cumprod()
    terms *= values + np.uint64(1)
    np.cumsum(terms, out=prefix_sums[1:])
    inverse_powers = np.full(len(values) + 1, _GOLDEN_RATIO_64_INVERSE).cumprod()
    return splitmix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    )


def label_components(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component.

    Nodes are numbered from 0, and `edges` has shape (2, number of edges).
    """
    root = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    return root


def build_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Rewrite the edges so each connected component is a star centred on its smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    root = label_components(len(nodes), endpoints.reshape(2, -1))
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]
