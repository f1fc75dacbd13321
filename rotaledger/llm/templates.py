"""Convert texts to templates: case-folded tokens with placeholders for numbers, names and units.

No single rule distinguishes names from ordinary words, so there are three tokenization modes.
`LITERAL` uses no placeholders. `BY_VOCABULARY` treats any word that never appears in lower case in
the benchmark as a name, which catches "ravi". `BY_CAPITALS` also treats every capitalised word as a
name, which catches "Bill".
"""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from rotaledger.llm import arrays

# Token kinds. If several apply to a word, the highest value takes precedence.
NAME, WORD, PRONOUN, UNIT, NUMBER = range(5)

TOKENIZATION_MODES = LITERAL, BY_VOCABULARY, BY_CAPITALS = range(3)

# Separator before a token: none, one of `_JOINERS`, any other gap, or one of `_SENTENCE_DELIMITERS`.
TOUCHING, JOINED, APART, NEW_SENTENCE = range(4)
_JOINERS = " -'’"
_SENTENCE_DELIMITERS = '.?!:;"“”\n\r。？！：'

# Spelled-out numbers, units and currencies, and pronouns that change when a name is substituted.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen"""
UNIT_WORDS = """mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres
    kilometer kilometers kilometre kilometres inch inches ft foot feet yard yards mi mile miles
    acre acres hectare hectares mg g kg gram grams kilo kilos kilogram kilograms ton tons tonne
    tonnes oz ounce ounces lb lbs pound pounds ml l liter liters litre litres cup cups pint pints
    quart quarts gallon gallons ms sec second seconds min minute minutes h hr hrs hour hours day
    days week weeks month months year years mph kph degree degrees celsius fahrenheit ° percent %
    kb mb gb tb watt watts volt volts cent cents dollar dollars euro euros rupee rupees yen usd eur
    gbp $ € £ ¥ ₹"""
PRONOUNS = "he she him her his hers himself herself"

# Number of bits of a word's hash used to index the kind lookup table.
KIND_BITS = 23

_GAP, _STOP, _LETTER, _DIGIT, _SINGLE = range(5)
_SHARP_S = ord("ß")


@dataclass(frozen=True)
class Tokens:
    """The tokens of a batch of texts. Positions are code point offsets within each text."""

    values: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    is_number: np.ndarray
    is_capitalised: np.ndarray
    gaps: np.ndarray
    offsets: np.ndarray

    @property
    def kind_cells(self) -> np.ndarray:
        """Each token's index in the kind lookup table."""
        return (self.values >> np.uint64(64 - KIND_BITS)).view(np.int64)


@dataclass(frozen=True)
class Tokenizer:
    """Splits text into words, numbers, unit symbols and single ideographs, skipping the rest."""

    classes: np.ndarray
    folding: np.ndarray

    def __call__(self, texts: pa.Array) -> Tokens:
        code_points, offsets = arrays.to_code_points(texts)
        classes = self.classes.take(code_points)
        folded = self.folding.take(code_points)
        between_digits = (
            np.flatnonzero((classes[:-2] == _DIGIT) & (classes[2:] == _DIGIT)) + 1
        )
        between_digits = between_digits[
            ~np.isin(between_digits, offsets) & ~np.isin(between_digits + 1, offsets)
        ]
        classes[
            between_digits[np.isin(code_points[between_digits], [ord("."), ord(",")])]
        ] = _DIGIT

        is_boundary = np.append(
            arrays.run_start_mask(classes) | (classes == _SINGLE), True
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        run_classes = classes[boundaries[:-1]]
        is_token = run_classes > _STOP
        starts = boundaries[:-1][is_token]
        ends = boundaries[1:][is_token]

        # The uppercase form of ß is SS, so it case-folds to two letters.
        sharp_s_positions = np.flatnonzero(code_points == _SHARP_S)
        folded_bounds = (
            bounds + sharp_s_positions.searchsorted(bounds) for bounds in (starts, ends)
        )
        values = arrays.hash_spans(
            np.insert(folded, sharp_s_positions, ord("s")), *folded_bounds
        )
        token_offsets = starts.searchsorted(offsets)
        text_starts = np.repeat(offsets[:-1], np.diff(token_offsets))
        is_capitalised = (folded[starts] != code_points[starts]) & (
            code_points[starts] != _SHARP_S
        )
        is_number = classes[starts] == _DIGIT

        gap_widths = starts - np.roll(ends, 1)
        is_joined = (gap_widths == 1) & np.isin(
            code_points[starts - 1], list(map(ord, _JOINERS))
        )
        is_sentence_start = arrays.run_start_mask(
            np.cumsum(run_classes == _STOP)[is_token]
        ) | arrays.run_start_mask(text_starts)
        gaps = np.select(
            [is_sentence_start, gap_widths == 0, is_joined],
            [NEW_SENTENCE, TOUCHING, JOINED],
            APART,
        )
        positions = starts - text_starts, ends - text_starts
        return Tokens(
            values,
            *positions,
            is_number,
            is_capitalised,
            gaps.astype(np.uint8),
            token_offsets
        )


@dataclass(frozen=True)
class Template:
    """A batch of texts in one tokenization mode. Symbol `i` covers tokens `edges[i]:edges[i + 1]`.

    `offsets` delimit each text's symbols. Symbols other than plain words and pronouns are slots.
    """

    reading: int
    kinds: np.ndarray
    values: np.ndarray
    edges: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, tokens: Tokens, kind_lookup: np.ndarray, mode: int) -> "Template":
        """Build a template where "Mary Jane" and "forty two" are one slot each and "$7" is "7 $"."""
        if mode == LITERAL:
            kinds = np.full(len(tokens.values), WORD, np.uint8)
            return cls(
                mode, kinds, tokens.values, np.arange(len(kinds) + 1), tokens.offsets
            )
        kinds = kind_lookup.take(tokens.kind_cells)
        kinds[tokens.is_number] = NUMBER
        if mode == BY_CAPITALS:
            kinds[tokens.is_capitalised & (kinds == WORD)] = NAME

        continues_slot = (kinds == NAME) & ~arrays.run_start_mask(tokens.is_capitalised)
        continues_slot |= (kinds == NUMBER) & ~tokens.is_number
        continues_slot &= (tokens.gaps <= JOINED) & ~arrays.run_start_mask(kinds)
        boundaries = np.flatnonzero(np.append(~continues_slot, True))
        kinds = kinds[boundaries[:-1]]
        gaps = tokens.gaps[boundaries[:-1]]
        values = arrays.hash_spans(tokens.values, boundaries[:-1], boundaries[1:])

        units = np.flatnonzero(
            (kinds[:-1] == UNIT) & (kinds[1:] == NUMBER) & (gaps[1:] <= JOINED)
        )
        follows_number = (kinds[units - 1] == NUMBER) & (gaps[units] <= JOINED)
        prefix_units = units[~follows_number | (gaps[units + 1] < gaps[units])]
        for column in (kinds, values):
            column[prefix_units], column[prefix_units + 1] = (
                column[prefix_units + 1],
                column[prefix_units],
            )
        return cls(
            mode, kinds, values, boundaries, boundaries.searchsorted(tokens.offsets)
        )

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and hashes of all sliding windows of `length` symbols.

        Windows may cross text boundaries. A window with no plain word would match any numeric
        table, so it is hashed extended to the nearest plain word on either side, and also with its
        literal names. If it has no name either, it is also hashed extended to the nearest names,
        and with all its literal values. Hashes differ between tokenization modes.
        """
        values = self.values
        is_word = self.kinds == WORD
        is_name = self.kinds == NAME
        canonical = np.where(is_word, values, self.kinds)
        window_starts = np.arange(max(len(values) - length + 1, 0))
        hashes = arrays.hash_spans(canonical, slice(-length), slice(length, None))

        word_cumsum = arrays.sizes_to_offsets(is_word)
        wordless_starts = np.flatnonzero(word_cumsum[length:] == word_cumsum[:-length])
        if len(wordless_starts):
            with_names = np.where(is_name, values, canonical)
            name_cumsum = arrays.sizes_to_offsets(is_name)
            numeric_starts = wordless_starts[
                name_cumsum[wordless_starts + length] == name_cumsum[wordless_starts]
            ]
            hashes[wordless_starts] = arrays.hash_spans(
                with_names, wordless_starts, wordless_starts + length
            )
            hashes[numeric_starts] = arrays.hash_spans(
                values, numeric_starts, numeric_starts + length
            )
            parts = zip(
                (window_starts, hashes),
                self._lengthened(wordless_starts, length, canonical, is_word),
                self._lengthened(numeric_starts, length, with_names, is_name),
            )
            window_starts, hashes = map(np.concatenate, parts)
        return window_starts, hashes.view(np.int64) ^ self.reading << 32

    def slots(
        self, window_starts: np.ndarray, length: int
    ) -> tuple[pa.Array, pa.Array]:
        """Return each window's symbol kinds and value hashes, with hash 0 for non-slot symbols."""
        symbol_indices = (window_starts[:, None] + np.arange(length)).ravel()
        kinds = self.kinds[symbol_indices]
        offsets = np.arange(len(window_starts) + 1) * length
        values = (
            self.values[symbol_indices] * np.isin(kinds, [NAME, UNIT, NUMBER])
        ).view(np.int64)
        return arrays.to_list_array(kinds.view(np.int8), offsets), arrays.to_list_array(
            values, offsets
        )

    def _lengthened(
        self,
        window_starts: np.ndarray,
        length: int,
        symbols: np.ndarray,
        is_anchor: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hash each window extended to the previous and, separately, the next anchor in its text."""
        offsets = self.offsets
        anchors = np.concatenate([[-1], np.flatnonzero(is_anchor), [len(symbols)]])
        next_indices = anchors.searchsorted(window_starts)
        text_indices = offsets.searchsorted(window_starts, "right") - 1
        prev_anchors = anchors[next_indices - 1]
        next_anchors = anchors[next_indices]
        has_prev = prev_anchors >= offsets[text_indices]
        has_next = next_anchors < offsets[text_indices + 1]
        starts = np.concatenate([prev_anchors[has_prev], window_starts[has_next]])
        ends = np.concatenate(
            [window_starts[has_prev] + length, next_anchors[has_next] + 1]
        )
        # Add the length to avoid colliding with a longer window over the same symbols.
        hashes = arrays.hash_spans(symbols, starts, ends) + np.uint64(length)
        return (
            np.concatenate([window_starts[has_prev], window_starts[has_next]]),
            hashes,
        )


@cache
def tokenizer() -> Tokenizer:
    """Return the cached tokenizer, with lookup tables covering every Unicode code point."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    category = np.array(
        [
            unicodedata.category(chr(code_point))
            for code_point in range(len(code_points))
        ]
    )
    classes = np.full(len(code_points), _GAP, np.uint8)
    classes[np.isin(category.astype("U1"), ["L", "M"])] = _LETTER
    classes[category == "Nd"] = _DIGIT
    classes[list(map(ord, _SENTENCE_DELIMITERS))] = _STOP
    uncased = np.flatnonzero(category == "Lo").tolist()
    ideographs = [
        code_point
        for code_point in uncased
        if unicodedata.east_asian_width(chr(code_point)) == "W"
    ]
    classes[[*ideographs, *np.flatnonzero(category == "Sc"), ord("%"), ord("°")]] = (
        _SINGLE
    )
    cased = np.flatnonzero(np.isin(category, ["Lu", "Lt", "Ll"])).tolist()
    code_points[cased] = [ord(chr(code_point).casefold()[0]) for code_point in cased]
    return Tokenizer(classes, code_points)


def build_kind_lookup() -> np.ndarray:
    """Build the kind lookup table for the listed numbers, units and pronouns; default to `NAME`."""
    kinds = np.full(1 << KIND_BITS, NAME, np.uint8)
    for kind, words in (
        (PRONOUN, PRONOUNS),
        (UNIT, UNIT_WORDS),
        (NUMBER, NUMBER_WORDS),
    ):
        kinds[tokenizer()(pa.array([words])).kind_cells] = kind
    return kinds
