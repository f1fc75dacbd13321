"""Join a table of wildcard patterns to a table of texts without a cross join.

A text that matches a pattern contains all of the pattern's literal segments. Each pattern is
therefore indexed by the n-gram of those segments that occurs in the fewest texts, and is compared
only with those texts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    sha2,
    unhex,
)

from rotaledger.functions.text import matches_wildcard
from rotaledger.operators.joins import lookup
from rotaledger.operators.ordering import first_per_key
from rotaledger.sources.folders import materialize

# N-gram widths in bytes. Each literal segment uses the first width that fits within it.
_NGRAM_WIDTHS = (32, 16, 8, 4, 2, 1)


def wildcard_join(
    patterns: DataFrame,
    texts: DataFrame,
    keys: Sequence[str],
    pattern_col: str,
    text_col: str,
) -> DataFrame:
    """Return the distinct keys, pattern and text where a text fully matches a pattern for its key.

    `*` matches any sequence of characters, and everything else is literal. Nulls never match.
    """
    candidates = wildcard_candidates(patterns, texts, keys, pattern_col, text_col)
    return candidates.filter(matches_wildcard(text_col, col(pattern_col)))


def wildcard_candidates(
    patterns: DataFrame,
    texts: DataFrame,
    keys: Sequence[str],
    pattern_col: str,
    text_col: str,
) -> DataFrame:
    """Return the candidate pairs for `wildcard_join`. Patterns without `*` need an exact match."""
    patterns = materialize(patterns.select(*keys, pattern_col).dropna().distinct())
    texts = materialize(texts.select(*keys, text_col).dropna().distinct())
    has_wildcard = col(pattern_col).contains("*")
    join_keys = [*keys, "_stretch"]

    width_expr = f"filter(array{_NGRAM_WIDTHS}, width -> width <= octet_length(_piece))[0] AS _width"
    pattern_ngrams = _explode_ngram_hashes(
        patterns.filter(has_wildcard)
        .selectExpr(
            "*", f"explode(split({_add_anchors(pattern_col)}, '[*]+')) AS _piece"
        )
        .selectExpr("*", width_expr)
    )
    widths = lit(pattern_ngrams.agg(collect_set("_width")).first()[0]).cast(
        "array<int>"
    )
    text_ngrams = _explode_ngram_hashes(
        texts.withColumn("_piece", expr(_add_anchors(text_col))).withColumn(
            "_width", explode(widths)
        )
    )
    # A text has roughly one n-gram per byte, so carry its digest instead until the final join.
    digest = unhex(sha2(text_col, 256)).alias("_digest")
    postings = materialize(
        lookup(
            text_ngrams.select(*join_keys, digest),
            pattern_ngrams.select(*join_keys).distinct(),
            join_keys,
            "left_semi",
        )
    )

    frequencies = lookup(
        pattern_ngrams,
        postings.groupBy(*join_keys).agg(count("*").alias("_texts")),
        join_keys,
    )
    rarest = first_per_key(
        frequencies, [*keys, pattern_col], [asc_nulls_first("_texts"), "_stretch"]
    )
    candidates = rarest.join(postings, join_keys).join(
        texts.select("*", digest), [*keys, "_digest"]
    )
    exact_matches = (
        patterns.filter(~has_wildcard)
        .withColumn(text_col, col(pattern_col))
        .join(texts, [*keys, text_col])
    )
    return candidates.select(*keys, pattern_col, text_col).unionByName(exact_matches)


def _add_anchors(column: str) -> str:
    """Add start and end markers that anchor a pattern's outer segments to the ends of a text."""
    return f"concat(chr(2), {column}, chr(3))"


def _explode_ngram_hashes(df: DataFrame) -> DataFrame:
    """Explode `_piece` into one row per distinct hash of its `_width`-byte n-grams."""
    hashes = """transform(sequence(1, length(_bytes) - _width + 1),
        start -> xxhash64(substring(_bytes, start, _width)))"""
    return (
        df.selectExpr("* EXCEPT (_piece)", "binary(_piece) AS _bytes")
        .filter("length(_bytes) >= _width")
        .selectExpr(
            "* EXCEPT (_bytes)", f"explode(array_distinct({hashes})) AS _stretch"
        )
    )
