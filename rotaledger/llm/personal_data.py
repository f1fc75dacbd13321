"""Column expressions that detect PII: email addresses, IP addresses, card and phone numbers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    isnotnull,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    translate,
    when,
)

from rotaledger.llm.spans import ColumnTransform, array_sum, let, find_match_spans

PII_TYPES = ("email", "ip", "card", "phone")
DENYLIST_TYPE = "listed"

WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"

# The lookbehinds and possessive quantifiers do not affect what matches. They keep Java's regex
# engine linear-time on long runs of letters or digits, and prevent stack overflows.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Every IP address, card number and phone number contains a match for this pattern.
_NUMERIC_PREFILTER = r"[0-9][\x20().0-9-]{6}"


def find_pii_spans(text: Column, denylist: Sequence[str] = ()) -> Column:
    """Return the PII spans (`kind`, `start`, `end`, `entity`), ordered by kind, then start.

    `text` must not be null. For each kind, the leftmost non-overlapping matches are validated and
    invalid ones dropped: IP octets must be at most 255, card numbers need 16 to 19 digits and a
    valid Luhn checksum, and phone numbers need 8 to 15 digits. Words or phrases in `denylist` are
    matched case-insensitively. `entity` holds the normalised value.
    """

    def find_spans(
        kind: str,
        prefilter: Column,
        pattern: str,
        validate: ColumnTransform,
        normalize: ColumnTransform,
    ) -> Column:
        return transform(
            when(prefilter, find_match_spans(text, pattern, validate)).otherwise(
                array()
            ),
            lambda span: struct(
                lit(kind).alias("kind"),
                span.start.alias("start"),
                span.end.alias("end"),
                normalize(span.value).alias("entity"),
            ),
        )

    def find_all_spans(has_digit: Column) -> Column:
        span_arrays = [
            find_spans("email", text.contains("@"), _EMAIL, isnotnull, lower),
            find_spans("ip", has_digit, _IP, _is_ip_address, lower),
            find_spans("card", has_digit, _CARD, _is_card, _extract_digits),
            find_spans(
                "phone",
                has_digit & text.contains("+"),
                _PHONE,
                _is_phone,
                _extract_digits,
            ),
        ]
        if any(denylist):
            span_arrays.append(
                find_spans(
                    DENYLIST_TYPE,
                    lit(True),
                    _build_phrase_pattern(denylist),
                    isnotnull,
                    lower,
                )
            )
        return concat(*span_arrays)

    return let(text.rlike("[0-9]"), find_all_spans)


def may_contain_pii(text: Column, denylist: Sequence[str] = ()) -> Column:
    """Return a cheap prefilter for PII and denylist matches that has no false negatives."""
    is_candidate = text.contains("@") | text.rlike(_NUMERIC_PREFILTER)
    return (
        is_candidate | text.rlike(_build_phrase_pattern(denylist))
        if any(denylist)
        else is_candidate
    )


def _build_phrase_pattern(phrases: Sequence[str]) -> str:
    longest_first = sorted(filter(None, phrases), key=len, reverse=True)
    alternation = "|".join(
        "".join(rf"\x{{{ord(char):x}}}" for char in phrase) for phrase in longest_first
    )
    return rf"(?iu)(?<!{WORD_CHARACTER})(?:{alternation})(?!{WORD_CHARACTER})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


def _is_card(value: Column) -> Column:
    def to_luhn_term(digit: Column, idx_from_right: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(idx_from_right % 2 == 1, doubled).otherwise(digit).cast("int")

    def is_valid_number(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), to_luhn_term)
        return length(digits).between(16, 19) & (array_sum(terms) % 10 == 0)

    return let(_extract_digits(value), is_valid_number)
