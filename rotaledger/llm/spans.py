"""Native Spark SQL column expressions for finding and replacing text spans.

Spans are structs with a `start` and an exclusive `end`, both zero-based code point offsets.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    concat,
    decode,
    encode,
    floor,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

ColumnTransform = Callable[[Column], Column]

# Block size for the two-level prefix sum that keeps offsets cheap for texts with many matches.
_STRIDE = 256

# The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def let(value: Column, body: ColumnTransform) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def array_sum(numbers: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(numbers, lit(0), lambda acc, x: acc + x)


def find_match_spans(text: Column, pattern: str, predicate: ColumnTransform) -> Column:
    """Return the span and `value` of each leftmost non-overlapping match satisfying `predicate`.

    Spark returns matches without their offsets, so these are derived from the lengths of the gaps.
    """

    def add_offsets(values: Column, matches: Column) -> Column:
        lengths = zip_with(
            split(text, pattern), values, lambda gap, value: length(gap) + length(value)
        )
        return let(lengths, lambda end_deltas: _with_offsets(matches, end_deltas))

    def build_spans(values: Column) -> Column:
        indexed = transform(
            values, lambda value, i: struct(value.alias("value"), i.alias("i"))
        )
        return let(
            F.filter(indexed, lambda match: predicate(match.value)),
            lambda matches: when(
                size(matches) > 0, add_offsets(values, matches)
            ).otherwise(array()),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)


def gaps(text: Column, spans: Column) -> Column:
    """Return the gaps (`start`, `end`, `value`) before each span and after the last, in text order.

    The gap is null for a span that starts inside an earlier one.
    """

    def extract_gaps(inputs: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            utf32_bytes = substring(inputs.wide, 4 * start + 1, 4 * (end - start))
            value = decode(concat(lit(_BYTE_ORDER_MARK), utf32_bytes), "UTF-32")
            gap = struct(start.alias("start"), end.alias("end"), value.alias("value"))
            return when(start <= end, gap)

        # With starts and ends sorted independently, each gap runs from an end to the next start.
        return zip_with(inputs.ends, inputs.starts, extract_gap)

    # UTF-32 is fixed-width, so a substring can be sliced without scanning the preceding text.
    inputs = struct(
        encode(text, "UTF-32").alias("wide"),
        sort_array(array_append(spans.start, length(text))).alias("starts"),
        sort_array(array_prepend(spans.end, 0)).alias("ends"),
    )
    return let(inputs, extract_gaps)


def replace_spans(text: Column, spans: Column, replacement: ColumnTransform) -> Column:
    """Replace each span in the text. Overlapping spans merge and use the first one's replacement."""

    def build_edit(span: Column) -> Column:
        return struct(span.start.alias("start"), replacement(span).alias("replacement"))

    edits = sort_array(transform(spans, build_edit))
    pieces = zip_with(
        gaps(text, spans),
        edits,
        lambda gap, edit: concat(gap.value, coalesce(edit.replacement, lit(""))),
    )
    return when(size(spans) > 0, array_join(pieces, "")).otherwise(text)


def _with_offsets(matches: Column, end_deltas: Column) -> Column:
    """Add `start` and `end` to indexed matches, given the distances between successive match ends."""

    def to_span(match: Column, block_offsets: Column) -> Column:
        block_index = floor(match.i / _STRIDE).cast("int")
        block_deltas = F.slice(
            end_deltas, block_index * _STRIDE + 1, match.i % _STRIDE + 1
        )
        return let(
            block_offsets[block_index] + array_sum(block_deltas),
            lambda end: struct(
                (end - length(match.value)).alias("start"),
                end.alias("end"),
                match.value.alias("value"),
            ),
        )

    def compute_prefix_sums(block_sums: Column) -> Column:
        return transform(block_sums, lambda _, i: array_sum(F.slice(block_sums, 1, i)))

    block_starts = sequence(lit(1), size(end_deltas), lit(_STRIDE))
    block_sums = transform(
        block_starts, lambda start: array_sum(F.slice(end_deltas, start, _STRIDE))
    )
    return let(
        let(block_sums, compute_prefix_sums),
        lambda block_offsets: transform(
            matches, lambda match: to_span(match, block_offsets)
        ),
    )
