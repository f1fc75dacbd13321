"""Detect benchmark items in a corpus, even when their numbers, names or units were changed.

Both sides are normalised to templates (see `templates`) and joined on their window hashes. The
windows that align an item with one position in a document must then fill the item's slots
consistently: a value repeated in the item must have the same substitution each time. When a window
repeats, as in a row of zeros, its document occurrences are paired round-robin with the item's, so
each one matches an item only once.

The benchmark remains a DataFrame, so it can be any size. Tasks receive two fixed-size arrays
derived from it: a token kind lookup table, and a window bitmap that filters out nearly all clean
text before the join.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    get,
    inline,
    size,
    sort_array,
    struct,
    xxhash64,
)

from rotaledger.llm import arrays, templates
from rotaledger.llm.frames import (
    blocks,
    materialize_compactly,
    row_key,
    unique_column_name,
    sanitize_text,
    with_computed,
)
from rotaledger.llm.spans import let
from rotaledger.llm.templates import Template, Tokenizer, Tokens
from rotaledger.session import force_skew_join_optimization

_BITMAP_WORDS = 1 << 20
# The arrays for all tokenization modes use about 50x the memory of the input text.
_BYTES_PER_BATCH = 1 << 18

# Shorter windows are treated as stock phrases and only match verbatim, as a complete sentence.
_PHRASE_LENGTH = 4

# `place` is the index of a window's first symbol, `first` and `last` are its token range, and
# `turn` is its occurrence index within the text.
_WINDOWS_SCHEMA = """n_tokens int, windows array<struct<
    window: bigint, reading: int, place: int, first: int, last: int, start: int, end: int,
    is_sentence: boolean, kinds: array<tinyint>, slots: array<bigint>, turn: int
>>"""

# Windows of one tokenization mode and length: (template, length, start indices, hashes).
_WindowSelection = tuple[Template, int, np.ndarray, np.ndarray]


def find_leaks(
    docs_df: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.8,
    max_conflicts: float = 0.2,
) -> DataFrame:
    """Add `contaminated` and `leaks`, the benchmark items (`item_id`, `text`) found in each text.

    An item leaks if consistent windows cover at least `min_tokens` of its tokens or a
    `min_coverage` fraction of them. An alignment is consistent if it has at most `max_conflicts`
    conflicting substitutions per distinct slot value; unchanged windows always count, regardless of
    case, punctuation and spacing. Each leak has `item_id`, `matched_tokens`, `coverage`,
    `changed_slots` (0 for an unmodified copy), and the `start` and `end` of the matches in code
    points.

    To avoid false positives between unrelated numeric tables, an alignment with changed slots must
    contain at least half a window of plain words, in any position. With fewer, it must span
    `min_coverage` of the item and leave a third of it unchanged; if it changes names, it must also
    be a complete sentence with more than two unchanged symbols per changed name.

    Items have no minimum length. Those shorter than a window must match in full, and those of up to
    three tokens must appear verbatim between sentence boundaries. Duplicate items are all reported.
    Texts are never truncated, so memory use grows with the longest one. Null and empty texts are
    clean, as is every text if the benchmark has no tokens. All rows, including duplicates, and all
    other columns are preserved; existing `contaminated` and `leaks` columns are replaced. Empty
    input yields an empty DataFrame.
    """
    if window < _PHRASE_LENGTH:
        raise ValueError(f"a window needs at least {_PHRASE_LENGTH} tokens")
    force_skew_join_optimization(docs_df.sparkSession)
    items_df = benchmark.select("item_id", sanitize_text().alias("text"))
    items_df = items_df.withColumn("item", xxhash64("text"))
    distinct_items_df = items_df.select("item", "text").distinct()
    tokenize = templates.tokenizer()
    kinds = _build_token_kind_table(distinct_items_df, tokenize)

    item_extractor = partial(_extract_item_windows, tokenize, kinds, window)
    occurrence = struct("place", "first", "last", "kinds", "slots")
    item_windows_df = materialize_compactly(
        with_computed(distinct_items_df, col("text"), item_extractor, _WINDOWS_SCHEMA)
        .select("item", "n_tokens", inline("windows"))
        .groupBy("item", "n_tokens", "window", size("slots").alias("length"))
        .agg(sort_array(collect_list(occurrence)).alias("occurrences"))
    )
    lengths = item_windows_df.agg(collect_set("length")).first()[0]
    doc_extractor = partial(
        _extract_candidate_windows,
        tokenize,
        kinds,
        {window, *lengths},
        _build_window_bitmap(item_windows_df),
    )
    texts_df = docs_df.select("doc_id", "text")
    hits_df = (
        with_computed(
            texts_df, sanitize_text(), doc_extractor, _WINDOWS_SCHEMA, _BYTES_PER_BATCH
        )
        .select(row_key().alias("key"), "windows")
        .select("key", inline("windows"))
        .drop("first", "last", "kinds")
        .join(item_windows_df, "window")
        .withColumn("facing", expr("occurrences[turn % size(occurrences)]"))
    )

    join_key = unique_column_name(docs_df, "key")
    leak = struct(
        "item_id", "matched_tokens", "coverage", "changed_slots", "start", "end"
    )
    leaks_df = materialize_compactly(
        _aggregate_matches(
            _aggregate_alignments(hits_df), window, min_coverage, max_conflicts
        )
        .filter(
            (col("matched_tokens") >= min_tokens) | (col("coverage") >= min_coverage)
        )
        .join(items_df.select("item", "item_id").distinct(), "item")
        .groupBy(col("key").alias(join_key))
        .agg(sort_array(collect_list(leak)).alias("leaks"))
    )
    joined_df = (
        docs_df.drop("leaks")
        .withColumn(join_key, row_key())
        .join(leaks_df, join_key, "left")
        .drop(join_key)
    )
    return joined_df.withColumns(
        {"contaminated": col("leaks").isNotNull(), "leaks": coalesce("leaks", array())}
    )


def _aggregate_alignments(hits_df: DataFrame) -> DataFrame:
    """Collect the `tokens` and `symbols` of windows that align an item at one document offset."""
    windows_df = hits_df.selectExpr(
        *("key", "item", "n_tokens", "reading", "start", "end", "is_sentence"),
        "place - facing.place AS shift",
        "slots = facing.slots AS is_unchanged",
        "sequence(facing.first, facing.last) AS tokens",
        """transform(slots, (slot, i) -> named_struct(
            'place', place + i, 'kind', facing.kinds[i], 'old', facing.slots[i], 'new', slot
        )) AS symbols""",
    )
    return windows_df.groupBy("key", "item", "n_tokens", "reading", "shift").agg(
        expr("array_distinct(flatten(collect_list(tokens))) AS tokens"),
        expr(
            "array_distinct(flatten(collect_list(if(is_unchanged, tokens, NULL)))) AS copied"
        ),
        _deduplicate_structs(flatten(collect_list("symbols"))).alias("symbols"),
        bool_and("is_sentence").alias("is_sentence"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )


def _aggregate_matches(
    alignments_df: DataFrame, window: int, min_coverage: float, max_conflicts: float
) -> DataFrame:
    """Compute coverage per document and item from consistent alignments and unchanged windows."""

    def count_symbols(condition: str) -> Column:
        return expr(f"size(filter(symbols, s -> {condition}))")

    num_words = count_symbols("s.old = 0")
    num_unchanged = count_symbols(f"s.old = s.new AND s.kind != {templates.NUMBER}")
    num_renamed = count_symbols(f"s.old != s.new AND s.kind = {templates.NAME}")
    has_enough_context = (2 * num_words >= window) | (
        (size("tokens") / col("n_tokens") >= min_coverage)
        & (3 * num_unchanged >= size("symbols"))
        & (
            (num_renamed == 0)
            | (col("is_sentence") & (num_unchanged > 2 * num_renamed))
        )
    )
    substitutions = expr(
        "transform(filter(symbols, s -> s.old != 0), s -> struct(s.old, s.new))"
    )
    num_values = size(array_distinct("fillings.old"))
    is_consistent = has_enough_context & (
        size("fillings") - num_values <= max_conflicts * num_values
    )
    accepted_df = (
        alignments_df.withColumn("fillings", _deduplicate_structs(substitutions))
        .withColumn("is_consistent", is_consistent)
        .withColumn("tokens", expr("if(is_consistent, tokens, copied)"))
        .filter("size(tokens) > 0")
    )
    matches_df = accepted_df.groupBy("key", "item", "n_tokens").agg(
        expr("size(array_distinct(flatten(collect_set(tokens)))) AS matched_tokens"),
        expr("size(array_distinct(flatten(collect_set(copied)))) AS copied_tokens"),
        expr(
            "max(size(filter(fillings, f -> is_consistent AND f.old != f.new))) AS changed"
        ),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )
    return matches_df.selectExpr(
        "*",
        "matched_tokens / n_tokens AS coverage",
        "if(copied_tokens = matched_tokens, 0, changed) AS changed_slots",
    )


def _deduplicate_structs(structs: Column) -> Column:
    """Deduplicate an array of structs by sorting, as `array_distinct` is quadratic for structs."""

    def drop_adjacent_duplicates(sorted_structs: Column) -> Column:
        return F.filter(
            sorted_structs, lambda x, i: ~x.eqNullSafe(get(sorted_structs, i - 1))
        )

    return let(sort_array(structs), drop_adjacent_duplicates)


def _build_token_kind_table(items_df: DataFrame, tokenize: Tokenizer) -> np.ndarray:
    """Build the token kind lookup table, treating the benchmark's lowercase tokens as words."""

    def extract_lowercase_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                tokens = tokenize(batch["text"][block])
                yield pa.record_batch(
                    {"cell": tokens.kind_cells[~tokens.is_capitalised]}
                )

    cells_df = items_df.select("text").mapInArrow(
        extract_lowercase_cells, "cell bigint"
    )
    cells = cells_df.select(col("cell").cast("int")).distinct().toArrow()[0].to_numpy()
    kinds = templates.build_kind_lookup()
    kinds[cells] = np.maximum(kinds[cells], templates.WORD)
    return kinds


def _build_window_bitmap(item_windows_df: DataFrame) -> np.ndarray:
    word_idx = expr(f"shiftright(window, 6) & {_BITMAP_WORDS - 1}")
    bitmap_df = item_windows_df.groupBy(word_idx).agg(
        expr("bit_or(shiftleft(1L, int(window & 63)))")
    )
    indices, bits = (column.to_numpy() for column in bitmap_df.toArrow().columns)
    bitmap = np.zeros(_BITMAP_WORDS, np.int64)
    bitmap[indices] = bits
    return bitmap


def _extract_item_windows(
    tokenize: Tokenizer, kinds: np.ndarray, window: int, texts: pa.Array
) -> list:
    """Extract all windows of the longest length that fits each text, per tokenization mode."""
    tokens = tokenize(texts)

    def iter_longest_windows() -> Iterator[_WindowSelection]:
        for template, length in _iter_templates(tokens, kinds, range(1, window + 1)):
            sizes = np.diff(template.offsets)
            starts, hashes = template.windows(length)
            is_longest = np.repeat(np.minimum(sizes, window), sizes)[starts] == length
            yield template, length, starts[is_longest], hashes[is_longest]

    return _build_window_columns(tokens, iter_longest_windows())


def _extract_candidate_windows(
    tokenize: Tokenizer,
    kinds: np.ndarray,
    lengths: set[int],
    bitmap: np.ndarray,
    texts: pa.Array,
) -> list:
    """Extract windows that pass the bitmap filter, which has false positives but no misses."""
    tokens = tokenize(texts)

    def iter_candidates() -> Iterator[_WindowSelection]:
        for template, length in _iter_templates(tokens, kinds, lengths):
            starts, hashes = template.windows(length)
            bits = bitmap.take(hashes >> 6 & _BITMAP_WORDS - 1) >> (hashes & 63) & 1
            candidates = np.flatnonzero(bits)
            yield template, length, starts[candidates], hashes[candidates]

    return _build_window_columns(tokens, iter_candidates())


def _iter_templates(
    tokens: Tokens, kinds: np.ndarray, lengths: Iterable[int]
) -> Iterator[tuple[Template, int]]:
    """Yield the template for each tokenization mode with each window length it supports."""
    for mode in templates.TOKENIZATION_MODES:
        template = Template.of(tokens, kinds, mode)
        for length in lengths:
            if length >= _PHRASE_LENGTH or mode == templates.LITERAL:
                yield template, length


def _build_window_columns(
    tokens: Tokens, selections: Iterable[_WindowSelection]
) -> list:
    """Build the `_WINDOWS_SCHEMA` columns for the selected windows.

    Drops windows that cross a text boundary and short phrases that are not complete sentences.
    """
    is_sentence_start = np.append(tokens.gaps == templates.NEW_SENTENCE, True)
    batches, batch_text_ids = [], []
    for template, length, starts, hashes in selections:
        text_idx = template.offsets.searchsorted(starts, "right") - 1
        token_start = template.edges[starts]
        token_end = template.edges[starts + length]
        is_sentence = is_sentence_start[token_start] & is_sentence_start[token_end]
        kinds, slots = template.slots(starts, length)
        fields = {
            "window": hashes,
            "reading": np.full(len(starts), template.reading),
            "place": starts - template.offsets[text_idx],
            "first": token_start - tokens.offsets[text_idx],
            "last": token_end - 1 - tokens.offsets[text_idx],
            "start": tokens.starts[token_start],
            "end": tokens.ends[token_end - 1],
            "is_sentence": is_sentence,
            "kinds": kinds,
            "slots": slots,
        }
        is_valid = (token_end <= tokens.offsets[text_idx + 1]) & (
            is_sentence | (length >= _PHRASE_LENGTH)
        )
        batches.append(pa.record_batch(fields).filter(is_valid))
        batch_text_ids.append(text_idx[is_valid])

    windows = pa.concat_batches(batches)
    text_ids = np.concatenate(batch_text_ids)
    order = np.lexsort(
        [windows["place"].to_numpy(), windows["window"].to_numpy(), text_ids]
    )
    windows = windows.take(order)
    text_ids = text_ids[order]
    is_run_start = arrays.run_start_mask(text_ids) | arrays.run_start_mask(
        windows["window"].to_numpy()
    )
    row_idx = np.arange(len(order))
    occurrence_idx = row_idx - np.maximum.accumulate(row_idx * is_run_start)
    windows = windows.append_column("turn", pa.array(occurrence_idx))
    text_offsets = text_ids.searchsorted(np.arange(len(tokens.offsets)))
    return [
        np.diff(tokens.offsets),
        arrays.to_list_array(windows.to_struct_array(), text_offsets),
    ]
