"""Search and sort expressions for labels and names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collate,
    element_at,
    get,
    greatest,
    left,
    length,
    lit,
    lower,
    nullif,
    position,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    substring_index,
    trim,
    when,
)

from rotaledger.functions import ColumnLike, as_column

MIN_PHONE_DIGITS = 7

# Spark collations for case-sensitive and case-insensitive code point order.
# Any other Spark collation also works, such as `UNICODE_CI_AI`, which also ignores accents.
BINARY_COLLATION = "UTF8_BINARY"
CASE_INSENSITIVE_COLLATION = "UTF8_LCASE"


def extract_leading_integer(label: ColumnLike) -> Column:
    """Extract the integer at the start of a label, ignoring leading spaces.

    Return 0 if it is missing or exceeds 20 significant digits, and null for a null label. Sorting
    by it and then by the label gives natural sort order: `G/9`, `3/B`, `11/A`. Project it as a
    column first, since a sort re-evaluates key expressions for every comparison.
    """
    text = as_column(label)
    number = regexp_extract(text, "^ *0*([0-9]{1,21})", 1).try_cast("decimal(20,0)")
    return when(text.isNotNull(), coalesce(number, lit(0)))


def natural_sort_keys(collation: str = BINARY_COLLATION) -> list[Column]:
    """Return natural sort keys for groups.

    Requires a `sort_number` column holding `extract_leading_integer` of the group label.
    """
    return [col("sort_number"), collate("groupno", collation)]


def normalize_name(name: ColumnLike) -> Column:
    """Lowercase and trim a name and collapse repeated spaces; return null if it is empty."""
    return nullif(regexp_replace(trim(lower(as_column(name))), " +", " "), lit(""))


def normalize_phone(phone: ColumnLike) -> Column:
    """Strip non-digits; return null for placeholders with too few or all-identical digits."""
    digits = regexp_replace(as_column(phone), "[^0-9]", "")
    has_varied_digits = replace(digits, left(digits, lit(1))) != ""
    return when((length(digits) >= MIN_PHONE_DIGITS) & has_varied_digits, digits)


def like_search(text: ColumnLike, term: str | None) -> Column:
    """Check whether the text contains the term, ignoring case. An empty term matches all rows.

    In the term, `%` matches any text and `_` one character; backslashes are treated literally.
    """
    if not term:
        return lit(True)
    return as_column(text).ilike("%" + term.replace("\\", "\\\\") + "%")


def like_search_ignoring(text: ColumnLike, ignored: str, term: str | None) -> Column:
    """Apply `like_search` after removing `ignored` from the text, but not from the term."""
    return like_search(replace(as_column(text), lit(ignored), lit("")), term)


def matches_wildcard(text: ColumnLike, pattern: str | Column) -> Column:
    """Match the entire text against a case-sensitive pattern whose only wildcard is `*`.

    Each inner segment matches at its first occurrence, so wildcards never cause backtracking.
    """
    text, pattern = as_column(text), lit(pattern)
    segments = split(pattern, "[*]+")
    prefix = get(segments, 0)
    suffix = element_at(segments, -1)

    def advance_past_segment(start: Column, segment: Column) -> Column:
        return nullif(position(segment, text, start), lit(0)) + length(segment)

    inner_segments = F.slice(segments, 2, greatest(size(segments) - 2, lit(0)))
    remaining_length = (
        length(text)
        + 1
        - aggregate(inner_segments, length(prefix) + 1, advance_past_segment)
    )
    suffix_fits = coalesce(remaining_length >= length(suffix), lit(False))
    is_match = text.startswith(prefix) & text.endswith(suffix) & suffix_fits
    return when((size(segments) > 1) & text.isNotNull(), is_match).otherwise(
        text == pattern
    )


def extract_wildcard_match(text: ColumnLike, pattern: str | Column) -> Column:
    """Extract the substring matched from the first `*` through the last. The text must match."""
    text = as_column(text)
    prefix_len, suffix_len = (
        length(substring_index(lit(pattern), "*", side)) for side in (1, -1)
    )
    return substring(text, prefix_len + 1, length(text) - prefix_len - suffix_len)
