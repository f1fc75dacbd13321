"""A run-length index for computing matching statistics over one shard of strings.

Based on Gagie, Navarro and Prezza, "Fully functional suffix trees and optimal text searching in
BWT-runs bounded space" (2020). The index is a run-length encoded Burrows-Wheeler transform (BWT),
with the suffix array sampled at both ends of each run; the full array is not stored. Duplicates of
a string lengthen existing runs without adding new ones, so they take no extra space.
"""

import math

import numpy as np

from rotaledger.llm import arrays

# Maximum bytes per index, including one terminator per string: a sort key must fit three positions.
CAPACITY = 1 << 21

_KEY_BITS = 63


class RunLengthIndex:
    """Run-length BWT index of strings whose occurrence counts are given by `copies`.

    Run `k` of the BWT is the symbol `heads[k]` repeated `lengths[k]` times. A byte's symbol is its
    value plus one. Symbol 0 terminates each string; terminators sort in input order.
    """

    def __init__(
        self, data: np.ndarray, offsets: np.ndarray, copies: np.ndarray
    ) -> None:
        self._bounds = offsets + np.arange(len(offsets))
        self._copies = copies
        if self._bounds[-1] > CAPACITY:
            raise ValueError(
                f"an index holds at most {CAPACITY} bytes, not {self._bounds[-1]}"
            )
        symbols = np.insert(data.astype(np.int16) + 1, offsets[1:], 0)
        suffix_lengths = self._per_position(self._bounds[1:] - 1) - np.arange(
            len(symbols)
        )
        # Equal suffixes of duplicates are adjacent, so each distinct string is sorted only once.
        suffix_array = _build_suffix_array(symbols, suffix_lengths)

        bwt = symbols[suffix_array - 1]
        run_starts = np.flatnonzero(arrays.run_start_mask(bwt))
        self.heads = bwt[run_starts]
        row_offsets = arrays.sizes_to_offsets(self._per_position(copies)[suffix_array])
        self.lengths = np.diff(row_offsets[run_starts], append=row_offsets[-1])
        self.first_samples = suffix_array[run_starts]
        self.last_samples = suffix_array[np.roll(run_starts, -1) - 1]

        # The LF mapping steps one byte left and makes the runs of each symbol contiguous. At each
        # run boundary, the samples give the longest common prefix (LCP) of the adjacent suffixes.
        sorted_runs = np.argsort(self.heads, kind="stable")
        next_runs = np.roll(sorted_runs, -1)
        upper = self.last_samples[sorted_runs]
        lower = self.first_samples[next_runs]
        same_byte = (self.heads[sorted_runs] == self.heads[next_runs]) & (
            self.heads[next_runs] != 0
        )
        lcp = (
            _common_prefix_lengths(symbols, suffix_lengths, upper, lower) + 1
        ) * same_byte
        self._seams = upper, lower, lcp

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each byte.

        Scans the first copy of each string from right to left, tracking its matches with the
        previous and next suffix in sorted order. Within a run, each step extends both matches, so
        their end positions are unchanged. Only at a sampled position is a match reset to the LCP
        stored for that run boundary.
        """
        upper, lower, lcp = self._seams
        string_ends = self._bounds[1:] - 1
        # The last row of a run belongs to the last copy of its string.
        is_first_copy = self._per_position(self._copies == 1)[upper]
        match_ends = np.tile(self._per_position(string_ends), (2, 1))
        match_ends[0, lower - 1] = lower - 1 + lcp
        match_ends[1, upper[is_first_copy] - 1] = (upper - 1 + lcp)[is_first_copy]
        match_ends[:, string_ends] = string_ends
        prev_ends, next_ends = np.minimum.accumulate(match_ends[:, ::-1], axis=1)[
            :, ::-1
        ]
        return np.delete(
            np.maximum(prev_ends, next_ends) - np.arange(len(prev_ends)), string_ends
        )

    def _per_position(self, per_string: np.ndarray) -> np.ndarray:
        return np.repeat(per_string, np.diff(self._bounds))


def _build_suffix_array(symbols: np.ndarray, suffix_lengths: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    A sort key packs a position and as many ranks as fit, so on a small shard the compared prefix
    more than doubles in each pass.
    """
    bits = max(len(symbols) - 1, 1).bit_length()
    ranks_per_key = _KEY_BITS // bits - 1
    keys, prefix_length = _pack_prefixes(symbols, _KEY_BITS - bits)
    suffix_array, rank = np.empty((2, len(symbols)), np.int64)
    slots = positions = np.arange(len(symbols))
    while len(slots):
        packed = np.sort(keys << bits | positions)
        suffix_array[slots] = positions = packed & ((1 << bits) - 1)
        is_group_start = arrays.run_start_mask(packed >> bits) | (
            suffix_lengths[positions] < prefix_length
        )
        rank[positions] = np.maximum.accumulate(slots * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots, positions = slots[tied], positions[tied]
        keys = rank[positions]
        for step in range(1, ranks_per_key):
            keys = keys << bits | rank.take(
                positions + step * prefix_length, mode="clip"
            )
        prefix_length *= ranks_per_key
    return suffix_array


def _pack_prefixes(symbols: np.ndarray, bits: int) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading symbols into `bits` bits; return the keys and the prefix length."""
    in_use = np.bincount(symbols) > 0
    codes = (np.cumsum(in_use) - 1)[symbols]
    bits_per_symbol = max(math.ceil(math.log2(in_use.sum())), 1)
    keys, in_string_mask = codes, -np.sign(codes[:-1])
    for i in range(1, bits // bits_per_symbol):
        next_keys = keys[1:] & in_string_mask
        keys = codes << i * bits_per_symbol
        keys[:-1] |= next_keys
    return keys, bits // bits_per_symbol


def _common_prefix_lengths(
    symbols: np.ndarray, suffix_lengths: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each pair of suffixes, comparing eight bytes at a time."""
    windows = arrays.eight_byte_windows(symbols.astype(np.uint8))[8:].copy()
    max_lengths = np.minimum(suffix_lengths[left], suffix_lengths[right])
    lengths = np.zeros(len(left), np.int64)
    pairs = np.arange(len(left))
    bytes_compared = np.int64(0)
    while len(pairs):
        difference = windows[left] ^ windows[right]
        lengths[pairs] = bytes_compared + (
            np.bitwise_count(~difference & (difference - 1)) >> 3
        )
        bytes_compared += 8
        matching = np.flatnonzero(difference == 0)
        matching = matching[max_lengths[pairs[matching]] > bytes_compared]
        pairs = pairs[matching]
        left = left[matching] + 8
        right = right[matching] + 8
    return np.minimum(lengths, max_lengths)
