"""Argsort the words in a byte buffer without copying them.

Implements the multikey quicksort of Bentley and Sedgewick, "Fast algorithms for sorting and
searching strings" (1997), treating eight bytes as one character. Each segment of pointers is
three-way partitioned around a pivot, and only the equal partition advances to the next character.
All unsorted segments are partitioned together, so each round takes a few vectorised operations.
"""

import numpy as np

from rotaledger.llm import arrays

# Words sharing a prefix of this many bytes are rare and may be very long, so compare them in full.
_MAX_DEPTH = 64

_PREFIX_MASKS = np.array(
    [(1 << 64) - (1 << 64 - 8 * n_bytes) for n_bytes in range(9)], np.uint64
)


def sort_words(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word indices in bytewise order, and a mask of where each run of equal words starts.

    The sort is stable. Words must not contain NUL bytes.
    """
    windows = arrays.eight_byte_windows(data)[8:]
    order, tied_pos = np.arange(len(starts)), np.arange(len(starts))
    is_run_start = tied_pos == 0
    for depth in range(0, _MAX_DEPTH, 8):
        word_ids = order[tied_pos]
        pointers = starts[word_ids] + depth
        keys = windows[pointers].byteswap()
        keys &= _PREFIX_MASKS.take(ends[word_ids] - pointers, mode="clip")
        permutation = _quicksort(keys, np.flatnonzero(is_run_start[tied_pos]))
        order[tied_pos], keys = word_ids[permutation], keys[permutation]
        is_run_start[tied_pos] = start_mask = is_run_start[
            tied_pos
        ] | arrays.run_start_mask(keys)
        is_singleton = start_mask & np.append(start_mask[1:], True)
        tied_pos = tied_pos[(keys.astype(np.uint8) != 0) & ~is_singleton]

    long_words = sorted(
        (data[starts[word_id] : ends[word_id]].tobytes(), word_id)
        for word_id in order[tied_pos]
    )
    order[tied_pos] = [word_id for _, word_id in long_words]
    is_run_start[tied_pos] = arrays.run_start_mask(
        np.array([text for text, _ in long_words], object)
    )
    return order, is_run_start


def _quicksort(keys: np.ndarray, segment_starts: np.ndarray) -> np.ndarray:
    """Return a stable argsort of `keys` within each of the segments beginning at `segment_starts`.

    Unsorted segments are stored contiguously, and each tracks its start offset in the output.
    """
    rng = np.random.default_rng(0)
    order = np.empty(len(keys), np.int32)
    indices = np.arange(len(keys), dtype=np.int32)
    sizes = np.diff(segment_starts, append=len(keys))
    while len(keys):
        offsets = arrays.sizes_to_offsets(sizes)
        a, b, c = keys[
            offsets[:-1] + (rng.random((3, len(sizes))) * sizes).astype(np.int64)
        ]
        pivots = np.repeat(np.clip(c, np.minimum(a, b), np.maximum(a, b)), sizes)
        less, equal, greater = map(
            np.flatnonzero, (keys < pivots, keys == pivots, keys > pivots)
        )
        n_less, n_equal = (
            np.diff(partition.searchsorted(offsets)) for partition in (less, equal)
        )
        order[arrays.ragged_range(segment_starts + n_less, n_equal)] = indices.take(
            equal
        )

        unequal = np.concatenate([less, greater])
        keys = keys.take(unequal)
        indices = indices.take(unequal)
        segment_starts = np.concatenate(
            [segment_starts, segment_starts + n_less + n_equal]
        )
        sizes = np.concatenate([n_less, sizes - n_less - n_equal])
        segment_starts = segment_starts[sizes > 0]
        sizes = sizes[sizes > 0]
    return order
