"""Token features for the secret tagger: token shape, neighbouring tokens and file-level context.

A token is a run of Latin letters and digits, a run of other scripts, or one punctuation character.
A *value* is a contiguous sequence of tokens made of characters used in keys, like `a1-B2/c=`.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rotaledger.llm import arrays

# Suffixes of the cue words that typically precede a secret, each at most eight letters long.
CUE_SUFFIXES = (
    "key pwd pass auth token secret passwd bearer phrase password dential dentials"
)

_LOWER, _UPPER, _DIGIT, _NOT_HEX, _ACCENTED, _OTHER_SCRIPT, _SIGN = (
    1 << bit for bit in range(7)
)
_ALPHANUMERIC = _LOWER | _UPPER | _DIGIT

# Non-ASCII characters map to a placeholder byte: one for Latin letters, one for all others.
_ACCENTED_BYTE, _OTHER_BYTE = 128, 129
_CODE_POINT_TO_BYTE = np.full(0x251, _OTHER_BYTE, np.uint8)
_CODE_POINT_TO_BYTE[:0x80], _CODE_POINT_TO_BYTE[0xC0:0x250] = (
    range(0x80),
    _ACCENTED_BYTE,
)

_LENGTH_BINS = np.searchsorted([2, 4, 6, 9, 14, 20, 32], np.arange(33), "right")
_TRANSITION_BINS = np.searchsorted([1, 3, 6], np.arange(7), "right")
_PUNCTUATION_SHAPE_OFFSET = 1 << 11
_SHAPE_COUNT = _PUNCTUATION_SHAPE_OFFSET + 256
_WORD_BITS = 15
_MAX_CUE_DISTANCE = 7

# Each feature template pairs an attribute with the relative position of the token to read it from.
_ATTRIBUTE_SIZES = {
    "gap": 3,
    "shape": _SHAPE_COUNT,
    "value": 2 * _SHAPE_COUNT,
    "word": 1 << _WORD_BITS,
    "spacing": 9 * 128,
    "cue": (_MAX_CUE_DISTANCE + 1) * 2 * 32,
    "file": 8 * 32,
}
_TEMPLATES = (
    ("gap", 0),
    *(("shape", offset) for offset in (-1, 0, 1)),
    *(("value", offset) for offset in (-1, 0)),
    *(("word", offset) for offset in (-4, -3, -2, -1, 0, 1)),
    *(("spacing", offset) for offset in (-1, 0, 1)),
    ("cue", 0),
    ("file", 0),
)
_FEATURE_OFFSETS = arrays.sizes_to_offsets(
    [_ATTRIBUTE_SIZES[name] + 1 for name, _ in _TEMPLATES]
)
FEATURE_COUNT = int(_FEATURE_OFFSETS[-1])
# Feature index, in the first template, of a token preceded by whitespace on the same line.
AFTER_BLANK = 1


def _build_character_classes() -> np.ndarray:
    classes = np.zeros(256, np.uint8)
    for byte in range(33, 127):
        char = chr(byte)
        flags = (
            _LOWER * char.islower() | _UPPER * char.isupper() | _DIGIT * char.isdigit()
        )
        classes[byte] = (flags or _SIGN) | _NOT_HEX * (
            char.isalpha() and char.lower() > "f"
        )
    classes[_ACCENTED_BYTE] = _ACCENTED | _NOT_HEX | _LOWER
    classes[_OTHER_BYTE] = _OTHER_SCRIPT
    return classes


_CLASSES = _build_character_classes()
_IS_VALUE_CHARACTER = (_CLASSES & _ALPHANUMERIC != 0) | np.isin(
    np.arange(256), list(b"+/_.-")
)


@dataclass(frozen=True)
class TokenFeatures:
    """Token positions and features for a batch. Positions are code points within each text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    features: np.ndarray
    # Whether the token is part of a long value that looks randomly generated.
    is_random: np.ndarray


def extract_token_features(texts: pa.Array) -> TokenFeatures:
    """Tokenise a batch of texts and compute one feature index per template and token."""
    code_points, text_offsets = arrays.to_code_points(texts)
    char_bytes = _CODE_POINT_TO_BYTE.take(code_points, mode="clip")
    classes = _CLASSES.take(char_bytes)
    starts, ends = _token_spans(classes, text_offsets)
    offsets = starts.searchsorted(text_offsets)
    first_byte = char_bytes[starts]

    # Separator before each token: 0 for none, 1 for whitespace, 2 for the start of a line or text.
    gaps = np.append(starts != np.append(0, ends)[:-1], True).astype(np.int32)
    gaps[
        np.append(offsets, starts.searchsorted(np.flatnonzero(char_bytes == ord("\n"))))
    ] = 2
    class_masks = np.bitwise_or.reduceat(classes, starts)
    punctuation = np.where(class_masks & _SIGN, first_byte, 0).astype(np.int32)
    transitions = _count_class_transitions(classes, starts)
    shapes = np.where(
        punctuation,
        _PUNCTUATION_SHAPE_OFFSET + punctuation,
        _encode_shapes(class_masks, ends - starts, transitions),
    )

    is_value_token = _IS_VALUE_CHARACTER.take(first_byte)
    continues_value = is_value_token & np.roll(is_value_token, 1) & (gaps[:-1] == 0)
    value_starts = np.flatnonzero(~continues_value)
    value_shapes = _encode_shapes(
        np.bitwise_or.reduceat(class_masks, value_starts),
        np.add.reduceat(ends - starts, value_starts),
        np.add.reduceat(transitions, value_starts),
    )[np.cumsum(~continues_value) - 1]
    coarse_shapes = value_shapes >> 6
    is_random = (coarse_shapes >> 2 >= _LENGTH_BINS[14]) & (
        coarse_shapes & 3 >= _TRANSITION_BINS[3]
    )

    suffixes = _pack_suffixes(
        char_bytes | (classes & _UPPER != 0) * np.uint8(32), starts, ends
    )
    has_digit = value_shapes & _DIGIT != 0
    attributes = {
        "gap": gaps[:-1],
        "shape": shapes,
        "value": value_shapes * 2 + continues_value,
        "word": (suffixes * arrays.GOLDEN_RATIO_64 >> np.uint64(64 - _WORD_BITS)).view(
            np.int64
        ),
        "spacing": (gaps[:-1] * 3 + gaps[1:]) * 128 + punctuation,
        "cue": (_cue_distances(suffixes, offsets) * 2 + has_digit) * 32 + coarse_shapes,
        "file": _classify_files(
            texts, offsets, punctuation, is_random & ~continues_value
        )
        * 32
        + coarse_shapes,
    }
    text_starts = np.repeat(text_offsets[:-1], np.diff(offsets))
    features = _index_features(attributes, offsets)
    return TokenFeatures(
        starts - text_starts, ends - text_starts, offsets, features, is_random
    )


def _token_spans(
    classes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    coarse_classes = classes & (_OTHER_SCRIPT | _SIGN) | (classes & _ALPHANUMERIC != 0)
    is_boundary = np.append(
        arrays.run_start_mask(coarse_classes) | (coarse_classes == _SIGN), True
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = coarse_classes[boundaries[:-1]] != 0
    return boundaries[:-1][is_token], boundaries[1:][is_token]


def _count_class_transitions(classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Count each token's transitions from lower to upper case or between letters and digits."""
    before, after = classes[:-1], classes[1:]
    is_transition = ((before ^ after) & _DIGIT != 0) | (
        (before & _LOWER != 0) & (after & _UPPER != 0)
    )
    positions = np.flatnonzero(is_transition & (after & _ALPHANUMERIC != 0)) + 1
    token_indices = starts.searchsorted(positions, "right") - 1
    return np.bincount(
        token_indices[starts[token_indices] != positions], minlength=len(starts)
    )


def _encode_shapes(
    class_masks: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Pack the length bin (3 bits), transition bin (2 bits) and character classes (6 bits)."""
    length_bins = _LENGTH_BINS.take(lengths, mode="clip")
    return (
        length_bins << 8
        | _TRANSITION_BINS.take(transitions, mode="clip") << 6
        | class_masks & _SIGN - 1
    )


def _pack_suffixes(
    lowercase_bytes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Pack up to eight trailing bytes of each token into a big-endian integer."""
    unused_bits = (64 - 8 * np.minimum(ends - starts, 8)).astype(np.uint64)
    return (
        arrays.eight_byte_windows(lowercase_bytes)[ends].byteswap()
        << unused_bits
        >> unused_bits
    )


def _cue_distances(suffixes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each token's distance from the previous cue word in its text; 0 if none is in range."""
    is_cue = np.zeros(len(suffixes), bool)
    for cue in CUE_SUFFIXES.encode().split():
        is_cue |= suffixes & np.uint64(256 ** len(cue) - 1) == int.from_bytes(cue)
    cue_indices = np.flatnonzero(is_cue)
    text_ends = offsets[offsets.searchsorted(cue_indices, "right")]
    distances = np.zeros(len(suffixes), np.int32)
    for distance in range(_MAX_CUE_DISTANCE, 0, -1):
        distances[cue_indices[cue_indices + distance < text_ends] + distance] = distance
    return distances


def _classify_files(
    texts: pa.Array,
    offsets: np.ndarray,
    punctuation: np.ndarray,
    is_random_start: np.ndarray,
) -> np.ndarray:
    """Flag, per token, whether its file has a private key, many assignments or many random values."""
    token_counts = np.diff(offsets)
    has_private_key = pc.match_substring_regex(texts, "PRIVATE KEY").to_numpy(
        zero_copy_only=False
    )
    is_config = (
        16
        * arrays.segment_sum(
            (punctuation == ord("=")) | (punctuation == ord(":")), offsets
        )
        > token_counts
    )
    has_many_random_values = arrays.segment_sum(is_random_start, offsets) >= 4
    return np.repeat(
        has_private_key * 4 + is_config * 2 + has_many_random_values, token_counts
    )


def _index_features(
    attributes: dict[str, np.ndarray], offsets: np.ndarray
) -> np.ndarray:
    """Compute feature indices per template, with a padding index for neighbours outside the text."""
    features = np.empty((len(_TEMPLATES), offsets[-1]), np.int32)
    for row, base_index, (name, offset) in zip(
        features, _FEATURE_OFFSETS.tolist(), _TEMPLATES
    ):
        row[:] = np.roll(attributes[name], -offset)
        pad_lengths = np.minimum(np.diff(offsets), abs(offset))
        pad_starts = offsets[1:] - pad_lengths if offset > 0 else offsets[:-1]
        row[arrays.ragged_range(pad_starts, pad_lengths)] = _ATTRIBUTE_SIZES[name]
        row += base_index
    return features
