"""Vectorised byte-level BPE over a whole corpus shard.

The shard's words are deduplicated and concatenated into a linked list of tokens. An inverted index
maps each mergeable token pair to its positions. Merges are applied in rank order, each to all of
its positions at once, and only the pairs adjacent to a merge are looked up again.
"""

import base64
import heapq
from itertools import chain
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from rotaledger.llm import arrays

# Pre-tokenization pattern that the byte-level rank files assume.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_MERGE = np.iinfo(np.int32).max
_WORD_BOUNDARY = _NO_MERGE - 1
_TOMBSTONE = -1

_MAY_END_WHITESPACE = np.zeros(256, bool)
_MAY_END_WHITESPACE[
    [
        chr(code_point).encode()[-1]
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    ]
] = True


class Vocabulary:
    """A BPE vocabulary: tokens indexed by rank, and a lookup table of all mergeable pairs."""

    def __init__(self, ranks: dict[bytes, int], version: str) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs.append((np.iinfo(np.int64).max, _NO_MERGE))
        self.version = version
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = np.array([pair for pair, _ in pairs], np.int64)
        self._pair_ranks = np.array([rank for _, rank in pairs], np.int32)

    @classmethod
    def from_file(cls, path: str | PathLike) -> "Vocabulary":
        """Load a file with one Base64 token and its rank per line. The file stem is the version."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines},
            Path(path).stem,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a shard of texts into a flat array of token ids and per-text offsets."""
        chunks, text_offsets = _split_into_chunks(texts)
        distinct_chunks = chunks.dictionary.cast(pa.large_string()).to_numpy(
            zero_copy_only=False
        )
        words, chunk_offsets = _pretokenize(distinct_chunks)
        # Pack each word's ids into one binary value so that Arrow can gather them with `take`.
        packed = self._encode_words(words.dictionary)
        packed = arrays.concat_segments(packed.take(words.indices), chunk_offsets)
        packed = arrays.concat_segments(packed.take(chunks.indices), text_offsets)
        data, offsets = arrays.to_byte_buffers(packed)
        return data.view(np.int32), offsets // 4

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes. Raises an error on a null or unknown id."""
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise ValueError(f"a token id is null or not in {self.version}")
        return arrays.concat_segments(
            tokens, arrays.sizes_to_offsets(pc.list_value_length(ids).to_numpy())
        )

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or `_NO_MERGE` (above all ranks) if it cannot merge."""
        pairs = left.astype(np.int64) << 32 | right
        pair_idx = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[pair_idx] == pairs, self._pair_ranks[pair_idx], _NO_MERGE
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words as packed ids. Vocabulary matches stay whole; the rest merge from bytes."""
        data, offsets = arrays.to_byte_buffers(words)
        whole_word_ids = pc.index_in(words, self._tokens).fill_null(-1).to_numpy()
        is_token = whole_word_ids >= 0
        sizes = np.where(is_token, 1, np.diff(offsets))
        tokens = self._byte_ids[data[arrays.ragged_range(offsets[:-1], sizes)]]
        starts = arrays.sizes_to_offsets(sizes)
        tokens[starts[:-1][is_token]] = whole_word_ids[is_token]

        tokens = _apply_merges(np.insert(tokens, starts, _WORD_BOUNDARY), self)
        boundaries = np.flatnonzero(tokens == _WORD_BOUNDARY)
        ids = tokens[tokens != _WORD_BOUNDARY]
        return arrays.to_binary_array(
            ids.view(np.uint8), 4 * (boundaries - np.arange(len(boundaries)))
        )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each space that follows a non-whitespace character.

    `SPLIT_PATTERN` never matches or looks ahead across such a boundary, so it only needs to run
    once per distinct chunk.
    """
    data, offsets = arrays.to_byte_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data == ord(" "))
    is_boundary[spaces] = ~_MAY_END_WHITESPACE[data[spaces - 1]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.to_binary_array(
        data, boundaries
    ).dictionary_encode(), boundaries.searchsorted(offsets)


def _pretokenize(chunks: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    matches = list(map(regex.compile(SPLIT_PATTERN).findall, chunks))
    words = pa.array(chain.from_iterable(matches), pa.large_string()).cast(
        pa.large_binary()
    )
    return words.dictionary_encode(), arrays.sizes_to_offsets(
        np.fromiter(map(len, matches), np.int64)
    )


class _PairIndex:
    """An inverted index from merge rank to token pair positions. Entries may be stale."""

    def __init__(self) -> None:
        self._positions: dict[int, list[np.ndarray]] = {}
        self._queue: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._queue)

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        entries = np.sort(
            (ranks.astype(np.int64) << 32 | positions)[ranks != _NO_MERGE]
        )
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = arrays.run_start_mask(ranks).nonzero()[0]
        bounds = [*starts.tolist(), len(entries)]
        for rank, start, end in zip(ranks[starts].tolist(), bounds, bounds[1:]):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._queue, rank)
            self._positions[rank].append(positions[start:end])

    def pop_lowest(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self._queue)
        return rank, np.sort(np.concatenate(self._positions.pop(rank), dtype=np.intp))


def _apply_merges(tokens: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Apply all BPE merges to words delimited by `_WORD_BOUNDARY` sentinels."""
    positions = np.arange(len(tokens), dtype=np.int32)
    prev_pos, next_pos = positions - 1, positions + 1
    boundaries = np.flatnonzero(tokens == _WORD_BOUNDARY)
    pair_ranks = vocabulary.merge_ranks(tokens, np.roll(tokens, -1))
    index = _PairIndex()
    index.add(pair_ranks, positions)

    while index:
        rank, candidate_pos = index.pop_lowest()
        valid_pos = candidate_pos[pair_ranks[candidate_pos] == rank]
        if not len(valid_pos):
            continue
        merge_pos = _drop_overlapping_pairs(valid_pos, next_pos)
        left = prev_pos[merge_pos]
        right = next_pos[next_pos[merge_pos]]
        left_tokens = tokens[left]
        merged_tokens = np.full(len(merge_pos), rank)
        adjacent_idx = (right[:-1] == merge_pos[1:]).nonzero()[0]
        left[adjacent_idx + 1], left_tokens[adjacent_idx + 1] = (
            merge_pos[adjacent_idx],
            rank,
        )
        new_ranks = vocabulary.merge_ranks(
            np.array([left_tokens, merged_tokens]),
            np.array([merged_tokens, tokens[right]]),
        )
        if new_ranks.min() < rank:
            # A new pair with a lower rank must merge first, so defer the later merges in its word.
            is_ready = _mask_through_first_marked(
                new_ranks.min(axis=0) < rank, boundaries.searchsorted(merge_pos)
            )
            merge_pos = merge_pos[is_ready]
            left = left[is_ready]
            right = right[is_ready]
            new_ranks = new_ranks[:, is_ready]
            index.add(pair_ranks[valid_pos], valid_pos)

        removed_pos = next_pos[merge_pos]
        tokens[merge_pos], tokens[removed_pos], pair_ranks[removed_pos] = (
            rank,
            _TOMBSTONE,
            _NO_MERGE,
        )
        next_pos[merge_pos], prev_pos[right] = right, merge_pos
        pair_ranks[merge_pos] = new_ranks[1]
        pair_ranks[left] = new_ranks[0]
        index.add(new_ranks.ravel(), np.concatenate([left, merge_pos]))
    return tokens[tokens != _TOMBSTONE]


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each overlapping run (as in `aaaa`), starting from the left."""
    overlaps = next_pos[positions[:-1]] == positions[1:]
    if not overlaps.any():
        return positions
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, indices))
    return positions[(indices - run_starts) % 2 == 0]


def _mask_through_first_marked(
    is_marked: np.ndarray, word_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of the entries that have no earlier marked entry in the same word."""
    n_marked_before = np.cumsum(is_marked) - is_marked
    return n_marked_before == n_marked_before[word_ids.searchsorted(word_ids)]
