"""Audit term distribution divergence between the sources of each language.

Each task sorts pointers to word start offsets, one shard at a time (see `pointer_sort`). A run of
equal words gives the term's document frequency and per-source counts, so the only large shuffle
has one row per shard and term. Sources are then compared in tiles of bounded size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, lit, row_number

from rotaledger.llm import arrays
from rotaledger.llm.frames import blocks, materialize_compactly, sanitize_text
from rotaledger.llm.pointer_sort import sort_words
from rotaledger.operators.ordering import top_per_key
from rotaledger.session import force_skew_join_optimization, eager_shuffle_cleanup
from rotaledger.sources.folders import materialize

# Matches ASCII letters and all non-ASCII characters.
TERM_CHAR_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]"

# Term shares are fixed-point integers scaled by SCALE, smoothed by adding PRIOR to every count.
SCALE = 1_000_000_000
PRIOR = 2

_GROUP_KEY = ["lang", "source"]
_TERM_COUNTS_SCHEMA = (
    "lang string, term string, documents int, sources array<string>, counts array<int>"
)
_DISTANCES_SCHEMA = "lang string, source string, item string, value bigint"


def audit_sources(
    docs: DataFrame,
    *,
    min_documents: int = 10,
    top_terms: int = 10,
    shard_bytes: int = 8 << 20,
    tile: tuple[int, int] = (64, 2048),
) -> DataFrame:
    """Return divergence metrics (`part`, `item`, `value`, `rank`) per `lang` and `source`.

    A language's vocabulary is the terms found in at least `min_documents` of its documents. The
    divergence between two smoothed shares p and q of a term is (p - q)^2 / (p + q), computed with
    exact integer floor division. Part `pair` sums it over the vocabulary for each other source of
    the language. Part `term` lists the source's `top_terms` most overrepresented terms relative to
    the language. Ranks start at 1, ordered by descending value with ties broken by item in UTF-8
    order.

    Null texts, languages and sources are treated as empty strings. A source with no terms still
    gets `pair` rows, which are 0 if the vocabulary is empty. Texts and terms are never truncated,
    duplicate rows are all counted, other columns are ignored, and empty input gives empty output.

    `shard_bytes` is the amount of text sorted at a time, and `tile` is the approximate tile shape
    as (sources per side, terms). Both bound task memory and do not affect the result.
    """
    force_skew_join_optimization(docs.sparkSession)
    with eager_shuffle_cleanup(docs.sparkSession):
        counts = count_terms(docs, shard_bytes).filter(
            col("documents") >= min_documents
        )
        counts = materialize(counts.drop("documents"))
    group_totals = _compute_group_totals(_select_group_labels(docs), counts)
    shares = counts.join(group_totals, _GROUP_KEY).withColumn(
        "p", share("count", "total")
    )

    rank_order = [desc("value"), "item"]
    pairs = _compute_pairwise_distances(shares, group_totals, *tile).withColumn(
        "rank", row_number().over(Window.partitionBy(*_GROUP_KEY).orderBy(*rank_order))
    )
    overrepresented = (
        shares.withColumn("q", share("lang_count", "lang_total"))
        .filter("p > q")
        .selectExpr(
            *_GROUP_KEY, "term AS item", "(p - q) * (p - q) div (p + q) AS value"
        )
    )
    terms = top_per_key(overrepresented, _GROUP_KEY, rank_order, top_terms, "rank")
    pairs, terms = (
        df.select(*_GROUP_KEY, lit(part).alias("part"), "item", "value", "rank")
        for part, df in (("pair", pairs), ("term", terms))
    )
    return pairs.union(terms)


def count_terms(docs: DataFrame, shard_bytes: int = 8 << 20) -> DataFrame:
    """Return the `count` of each observed (`lang`, `term`, `source`) combination.

    `documents` and `lang_count` are the term's document frequency and total count in the language.
    `is_first` flags one row per language and term. Terms are runs of `TERM_CHAR_PATTERN`, with A-Z
    lowercased.
    """
    shard_counts = _select_group_labels(docs).mapInArrow(
        partial(_count_partition_terms, shard_bytes), _TERM_COUNTS_SCHEMA
    )
    term_window = Window.partitionBy("lang", "term")
    return (
        shard_counts.repartition("lang", "term")
        .selectExpr("*", "posexplode(sources) AS (place, source)")
        .groupBy("lang", "term", "source")
        .agg(
            expr("sum(counts[place]) AS count"),
            expr("sum(if(place = 0, documents, 0)) AS n"),
        )
        .select(
            "lang",
            "term",
            "source",
            "count",
            F.sum("n").over(term_window).alias("documents"),
            F.sum("count").over(term_window).alias("lang_count"),
            (col("source") == F.min("source").over(term_window)).alias("is_first"),
        )
    )


def share(count_col: str, total_col: str) -> Column:
    """Return the relative frequency smoothed over `n_terms` terms, scaled by `SCALE`, plus 1.

    Falls back to decimal arithmetic when the product would overflow 64 bits.
    """
    numerator = f"(bigint({count_col}) + {PRIOR})"
    denominator = f"greatest({total_col} + {PRIOR} * n_terms, 1)"
    return expr(
        f"""1 + if({numerator} < {2**63 // SCALE}, {numerator} * {SCALE} div {denominator},
                   CAST({numerator} AS decimal(20,0)) * {SCALE} div {denominator})"""
    )


def _select_group_labels(docs: DataFrame) -> DataFrame:
    sanitized_cols = (sanitize_text(name).alias(name) for name in (*_GROUP_KEY, "text"))
    return docs.select(*sanitized_cols)


def _count_partition_terms(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Sort by group so that each shard spans few groups, each contiguous within a term's run.
        sorted_batch = batch.sort_by([(name, "ascending") for name in _GROUP_KEY])
        for shard_slice in blocks(sorted_batch["text"], shard_bytes):
            yield _count_shard_terms(sorted_batch[shard_slice])


def _count_shard_terms(shard: pa.RecordBatch) -> pa.RecordBatch:
    data, starts, ends, offsets = arrays.find_term_spans(
        shard["text"], TERM_CHAR_PATTERN
    )
    order, is_run_start = sort_words(data, starts, ends)
    doc_idx = arrays.offsets_to_segment_ids(offsets)[order]
    lang_ids, source_ids = (
        shard[name].dictionary_encode().indices.to_numpy() for name in _GROUP_KEY
    )
    is_run_start |= arrays.run_start_mask(lang_ids[doc_idx])
    term_starts = np.flatnonzero(is_run_start)
    source_starts = np.flatnonzero(
        is_run_start | arrays.run_start_mask(source_ids[doc_idx])
    )
    term_offsets = np.append(term_starts, len(order))
    doc_freqs = arrays.segment_sum(
        is_run_start | arrays.run_start_mask(doc_idx), term_offsets, np.int32
    )
    counts = np.diff(source_starts, append=len(order)).astype(np.int32)
    term_offsets = source_starts.searchsorted(term_offsets)
    return pa.record_batch(
        {
            "lang": shard["lang"].take(doc_idx[term_starts]),
            "term": arrays.extract_substrings(data, starts, ends, order[term_starts]),
            "documents": doc_freqs,
            "sources": arrays.to_list_array(
                shard["source"].take(doc_idx[source_starts]), term_offsets
            ),
            "counts": arrays.to_list_array(counts, term_offsets),
        }
    )


def _compute_group_totals(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each group's `total` count of vocabulary terms, with the language-level totals."""
    group_totals = (
        counts.unionByName(docs.select(*_GROUP_KEY), allowMissingColumns=True)
        .groupBy(*_GROUP_KEY)
        .agg(
            expr("coalesce(sum(count), 0) AS total"),
            count_if("is_first").alias("firsts"),
        )
    )
    group_totals = materialize_compactly(group_totals)
    lang_totals = group_totals.groupBy("lang").agg(
        F.sum("total").alias("lang_total"),
        F.sum("firsts").alias("n_terms"),
        count("*").alias("n_sources"),
    )
    return materialize_compactly(group_totals.drop("firsts").join(lang_totals, "lang"))


def _compute_pairwise_distances(
    shares: DataFrame, group_totals: DataFrame, panel_size: int, band_size: int
) -> DataFrame:
    """Sum term divergences for all source pairs of a language, like a blocked matrix product.

    A tile covers one band of terms and two panels of sources. Rows with a null term supply each
    source's default share for missing terms, so only nonzero counts need to be shuffled.
    """
    n_bands_expr = f"greatest(ceil(n_terms / {int(band_size)}), 1)"
    n_panels_expr = f"ceil(n_sources / {int(panel_size)})"
    observed_shares = shares.withColumn(
        "band", expr(f"pmod(xxhash64(term), {n_bands_expr})")
    )
    default_shares = group_totals.withColumn("p", share("0", "total")).withColumn(
        "band", expr(f"explode(sequence(0, {n_bands_expr} - 1))")
    )
    tiled = (
        observed_shares.unionByName(default_shares, allowMissingColumns=True)
        .withColumn("panel", expr(f"pmod(xxhash64(source), {n_panels_expr})"))
        .withColumn("facing", expr(f"explode(sequence(0, {n_panels_expr} - 1))"))
        .selectExpr(
            *(*_GROUP_KEY, "term", "p", "n_terms", "band"),
            "least(panel, facing) AS near",
            "greatest(panel, facing) AS far",
            "panel <= facing AS is_near",
            "panel >= facing AS is_far",
        )
    )
    tile_distances = tiled.groupBy("lang", "band", "near", "far").applyInArrow(
        _compute_tile_distances, _DISTANCES_SCHEMA
    )
    return tile_distances.groupBy(*_GROUP_KEY, "item").agg(
        F.sum("value").alias("value")
    )


def _compute_tile_distances(tile: pa.Table) -> pa.Table:
    """Compute a tile's contribution to each pairwise distance, relative to a baseline.

    The baseline treats every term as missing from both sources. The first band adds it back for
    the whole vocabulary.
    """
    sources, terms = (
        tile[key].combine_chunks().dictionary_encode() for key in ("source", "term")
    )
    source_ids = sources.indices.to_numpy()
    term_ids = terms.indices.fill_null(-1).to_numpy()
    p, is_default = tile["p"].to_numpy(), term_ids < 0
    shares = np.empty((len(sources.dictionary), len(terms.dictionary) + 1), np.int64)
    shares[source_ids[is_default]] = p[is_default, None]
    shares[source_ids, term_ids] = p

    lang, band, n_terms = (
        tile[name][0].as_py() for name in ("lang", "band", "n_terms")
    )
    baseline_weight = (n_terms if band == 0 else 0) - len(terms.dictionary)
    left_ids, right_ids = (
        source_ids[is_default & tile[side].to_numpy()] for side in ("is_near", "is_far")
    )
    distances = np.zeros((len(shares), len(shares)), np.int64)
    for i in left_ids:
        divergences = (shares[i] - shares[right_ids]) ** 2 // (
            shares[i] + shares[right_ids]
        )
        distances[i, right_ids] = distances[right_ids, i] = (
            divergences[:, :-1].sum(axis=1) + baseline_weight * divergences[:, -1]
        )
    row_idx, col_idx = np.nonzero(~np.eye(len(shares), dtype=bool))
    return pa.table(
        {
            "lang": pa.array([lang] * len(row_idx), pa.string()),
            "source": sources.dictionary.take(row_idx),
            "item": sources.dictionary.take(col_idx),
            "value": distances[row_idx, col_idx],
        }
    )
