"""Exact BM25 document ranking with integer scores.

The inverted index is a table of posting lists, sharded by document so that list size stays bounded
as the corpus grows. Each list is stored in blocks of similar documents, along with each block's
maximum term frequency. Across lists, these form the element-wise maximum of each cluster. A search
joins the query terms to the index and gives each task one shard's lists for one batch of queries.
The task prunes blocks using their block-max bounds and refines the rest (see `geometric_blocks`).
Neither the queries nor the vocabulary are collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc_nulls_last,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    struct,
    translate,
    xxhash64,
)

from rotaledger.llm import arrays
from rotaledger.llm.frames import materialize_compactly, sanitize_text
from rotaledger.llm.geometric_blocks import (
    CLUSTER_SIZE,
    TopKCollector,
    order_by_cluster,
    search_posting_lists,
)
from rotaledger.operators.ordering import top_per_key
from rotaledger.session import force_skew_join_optimization
from rotaledger.sources.folders import materialize
from rotaledger.sources.logs import BatchLog

# Matches ASCII letters and digits, and any non-ASCII character.
TERM_CHAR_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

# Sentinel term (real terms are never empty). Its posting list covers every document in the shard:
# `counts` holds the document lengths, and `places` their indices in the sorted `doc_ids`.
_ALL_DOCS_TERM = ""

# `places` packs shard-local document indices as uint16, and `counts` term frequencies as uint32.
# `blocks` packs their cluster indices as uint16, and `peaks` the maximum frequency per cluster.
_POSTINGS_SCHEMA = """shard bigint, term string, documents int, occurrences bigint, places binary,
    counts binary, blocks binary, peaks binary, doc_ids array<bigint>"""
_HITS_SCHEMA = "item_id bigint, doc_id bigint, score bigint"

_SHARD_BYTES = 16 << 20
_SHARD_DOCUMENTS = 1 << 13
_IMPACTS_PER_BATCH = 1 << 24
# Each query counts as at least this many terms, which limits the number of queries per batch.
_MIN_TERMS = 16
# About one in this many shards is searched first to set score thresholds for the remaining shards.
_PILOT_SAMPLE_INTERVAL = 16


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: `saturation` is k1 in tenths, and `length_share` is b as a percentage."""

    saturation: int = 8
    length_share: int = 90

    def __post_init__(self) -> None:
        if self.saturation < 0 or not 0 <= self.length_share <= 100:
            raise ValueError(f"not a saturation and a percentage: {self}")


@dataclass(frozen=True)
class LexicalIndex:
    """Stored posting lists, with the number of documents that have terms and their total length."""

    postings: DataFrame
    documents: int
    terms: int


def build_index(docs: DataFrame, *, shard_bytes: int = _SHARD_BYTES) -> LexicalIndex:
    """Build a reusable full-text inverted index in shards of about `shard_bytes`.

    Terms are runs of `TERM_CHAR_PATTERN`, with A-Z lowercased. Null or empty texts have no terms
    and never match, and a very long text gets its own shard. Rows with null or duplicate IDs are
    indexed as separate documents. Other columns are ignored. Empty input produces an empty index.
    """
    return _index_from_postings(materialize(_build_posting_lists(docs, shard_bytes)))


class StoredIndex:
    """A persistent index stored in a folder and built incrementally from batches of documents.

    Shards are append-only. Posting lists and block maxima store raw counts that are weighted at
    query time, so scores always match those of a single index built over all documents at once.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._log = BatchLog(spark, folder)

    def add(
        self, docs: DataFrame, batch: int, *, shard_bytes: int = _SHARD_BYTES
    ) -> bool:
        """Index documents as in `build_index`, or skip and return False if `batch` is not new.

        Batch numbers must increase. An interrupted write leaves the index unchanged and is safe
        to retry. Documents are not deduplicated across batches.
        """
        shard_key = struct(lit(batch).cast("bigint").alias("batch"), "shard")
        return self._log.append(
            _build_posting_lists(docs, shard_bytes).withColumn("shard", shard_key),
            batch,
        )

    def open(self) -> LexicalIndex:
        """Load all committed batches for `search`. Raise `FileNotFoundError` if there are none."""
        return _index_from_postings(self._log.read())


def search(
    index: LexicalIndex,
    queries: DataFrame,
    *,
    count: int = 10,
    scoring: Bm25 = Bm25(),
    block_size: int = 8,
    batch_terms: int = 1 << 13,
) -> DataFrame:
    """Return the top `count` documents per query as `item_id, rank, doc_id, score`.

    The score is the sum, over distinct query terms, of inverse document frequency (in thousandths)
    times saturated term frequency (in millionths). Only positive scores are returned. Ties are
    broken by ascending `doc_id`, nulls last.

    `queries` has `item_id` and `text` (of any length); other columns are ignored. Rows sharing an
    ID, including null, are merged into one query. Queries with no terms and empty inputs produce no
    rows. `block_size` (documents per refined block) and `batch_terms` (terms per query batch) are
    target averages and do not affect the results.
    """
    if min(count, block_size, batch_terms) < 1:
        raise ValueError("count, block_size and batch_terms must be positive")
    force_skew_join_optimization(queries.sparkSession)
    query_terms_df = _extract_query_terms(queries, batch_terms)
    postings_df = materialize(
        index.postings.join(
            query_terms_df.select("term").distinct(), "term", "left_semi"
        )
    )
    idf_expr = f"floor(1000 * ln({2 * index.documents + 2}D / (2 * sum(documents) + 1))) AS weight"
    query_terms_df = materialize_compactly(
        query_terms_df.join(postings_df.groupBy("term").agg(expr(idf_expr)), "term")
    )
    search_shard = partial(
        _search_shard, index.documents, index.terms, scoring, count, block_size
    )

    def find_hits(
        shard_postings_df: DataFrame, terms_with_threshold_df: DataFrame
    ) -> DataFrame:
        queries_agg = collect_list(struct("item_id", "floor")).alias("askers")
        queries_by_term_df = terms_with_threshold_df.groupBy(
            "batch", "term", "weight"
        ).agg(queries_agg)
        shard_groups = shard_postings_df.join(queries_by_term_df, "term").groupBy(
            "shard", "batch"
        )
        return shard_groups.applyInArrow(
            lambda shard: search_shard(shard), _HITS_SCHEMA
        )

    def get_top_hits(hits_df: DataFrame) -> DataFrame:
        order = [desc("score"), asc_nulls_last("doc_id")]
        return top_per_key(hits_df, ["item_id"], order, count, "rank")

    is_pilot = pmod(xxhash64("shard"), lit(_PILOT_SAMPLE_INTERVAL)) == 0
    pilot_df = find_hits(
        postings_df.filter(is_pilot), query_terms_df.withColumn("floor", lit(1))
    )
    pilot_df = materialize_compactly(get_top_hits(pilot_df))
    thresholds_df = pilot_df.filter(col("rank") == count).select(
        "item_id", col("score").alias("floor")
    )
    remaining_df = find_hits(
        postings_df.filter(~is_pilot),
        query_terms_df.join(thresholds_df, "item_id", "left").fillna(1, ["floor"]),
    )
    return get_top_hits(remaining_df.unionByName(pilot_df.drop("rank"))).select(
        "item_id", "rank", "doc_id", "score"
    )


def _build_posting_lists(docs: DataFrame, shard_bytes: int) -> DataFrame:
    texts_df = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    return texts_df.mapInArrow(
        partial(_build_partition_postings, shard_bytes), _POSTINGS_SCHEMA
    )


def _index_from_postings(postings_df: DataFrame) -> LexicalIndex:
    shard_metadata_df = postings_df.filter(col("term") == _ALL_DOCS_TERM)
    totals = shard_metadata_df.agg(F.sum("documents"), F.sum("occurrences")).first()
    return LexicalIndex(postings_df, *(total or 0 for total in totals))


def _extract_query_terms(queries: DataFrame, batch_terms: int) -> DataFrame:
    """Return distinct `item_id, term, batch` rows, including `_ALL_DOCS_TERM` for each query."""
    lowercased = translate(sanitize_text(), ascii_uppercase, ascii_lowercase)
    terms = array_append(
        regexp_extract_all(lowercased, lit(f"{TERM_CHAR_PATTERN}+"), 0), _ALL_DOCS_TERM
    )
    query_terms_df = queries.select(
        col("item_id").cast("bigint"), explode(terms).alias("term")
    )
    query_terms_df = materialize_compactly(query_terms_df.distinct())
    term_counts_df = query_terms_df.groupBy("item_id").count()
    total_cost = (
        term_counts_df.agg(F.sum(greatest("count", lit(_MIN_TERMS)))).first()[0] or 1
    )
    batch_id = pmod(xxhash64("item_id"), lit(math.ceil(total_cost / batch_terms)))
    return query_terms_df.withColumn("batch", batch_id)


def _build_partition_postings(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId() << 32
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"])
            .to_numpy()
            .clip(shard_bytes // _SHARD_DOCUMENTS + 1)
        )
        for row_slice in arrays.iter_block_slices(
            arrays.sizes_to_offsets(sizes), shard_bytes
        ):
            yield from _build_shard_postings(shard, batch[row_slice].sort_by("doc_id"))
            shard += 1


def _build_shard_postings(shard: int, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    terms, keys, counts, doc_lengths = _count_terms(docs["text"])
    term_indices = keys >> 16
    doc_indices = keys & 0xFFFF
    doc_order = order_by_cluster(term_indices, doc_indices, len(docs))
    doc_positions = np.argsort(doc_order)[doc_indices]
    posting_order = np.argsort(term_indices << 16 | doc_positions)
    term_offsets = term_indices.searchsorted(np.arange(len(terms) + 1))
    doc_positions = doc_positions[posting_order]
    counts = counts[posting_order]
    yield _build_postings_batch(
        shard, terms, term_offsets, doc_positions, counts, doc_positions // CLUSTER_SIZE
    )

    all_docs_offsets = np.array([0, len(docs)])
    clusters = np.arange(len(docs)) // CLUSTER_SIZE
    doc_ids = arrays.to_list_array(docs["doc_id"], all_docs_offsets)
    yield _build_postings_batch(
        shard,
        pa.array([_ALL_DOCS_TERM]),
        all_docs_offsets,
        doc_order,
        doc_lengths[doc_order],
        clusters,
        doc_ids,
    )


def _count_terms(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct terms, sorted (term, document) keys, their counts and text lengths."""
    data, starts, ends, offsets = arrays.find_term_spans(texts, TERM_CHAR_PATTERN)
    terms = arrays.extract_substrings(
        data, starts, ends, np.arange(len(starts))
    ).dictionary_encode()
    keys = terms.indices.to_numpy().astype(
        np.int64
    ) << 16 | arrays.offsets_to_segment_ids(offsets)
    return terms.dictionary, *np.unique(keys, return_counts=True), np.diff(offsets)


def _build_postings_batch(
    shard: int,
    terms: pa.Array,
    offsets: np.ndarray,
    doc_positions: np.ndarray,
    counts: np.ndarray,
    clusters: np.ndarray,
    doc_ids: pa.Array | None = None,
) -> pa.RecordBatch:
    def pack(values: np.ndarray, value_offsets: np.ndarray) -> pa.Array:
        return arrays.to_binary_array(
            values.view(np.uint8), value_offsets * values.itemsize
        ).cast(pa.binary())

    is_block_start = arrays.run_start_mask(clusters)
    is_block_start[offsets[:-1]] = True
    block_starts = np.flatnonzero(is_block_start)
    term_block_offsets = block_starts.searchsorted(offsets)
    return pa.record_batch(
        {
            "shard": np.full(len(terms), shard),
            "term": terms,
            "documents": arrays.segment_sum(counts > 0, offsets, np.int32),
            "occurrences": arrays.segment_sum(counts, offsets),
            "places": pack(doc_positions.astype(np.uint16), offsets),
            "counts": pack(counts.astype(np.uint32), offsets),
            "blocks": pack(
                clusters[block_starts].astype(np.uint16), term_block_offsets
            ),
            "peaks": pack(
                np.maximum.reduceat(counts, block_starts).astype(np.uint32),
                term_block_offsets,
            ),
            "doc_ids": (
                pa.nulls(len(terms), pa.list_(pa.int64()))
                if doc_ids is None
                else doc_ids
            ),
        }
    )


def _search_shard(
    documents: int,
    terms: int,
    scoring: Bm25,
    count: int,
    block_size: int,
    shard: pa.Table,
) -> pa.Table:
    """Return a shard's top hits for each query in a batch, subject to the query's minimum score."""
    is_metadata = pc.field("term") == _ALL_DOCS_TERM
    [metadata] = shard.filter(is_metadata).to_pylist()
    postings = shard.filter(~is_metadata & (pc.field("weight") > 0)).sort_by("weight")
    if not len(postings):
        return pa.table(
            dict.fromkeys(("item_id", "doc_id", "score"), pa.array([], pa.int64()))
        )
    [postings] = postings.combine_chunks().to_batches()

    queries = postings["askers"].flatten()
    query_ids = queries.field("item_id").dictionary_encode(null_encoding="encode")
    query_term_mask = np.zeros((len(query_ids.dictionary), len(postings)), bool)
    query_term_mask[
        query_ids.indices.to_numpy(),
        postings["askers"].value_parent_indices().to_numpy(),
    ] = True
    thresholds = np.zeros(len(query_term_mask), np.int64)
    thresholds[query_ids.indices.to_numpy()] = queries.field("floor").to_numpy()

    # Use Python integers so that document length times document count cannot overflow.
    doc_lengths = np.frombuffer(metadata["counts"], np.uint32).astype(object)
    norms = (
        100
        - scoring.length_share
        + scoring.length_share * doc_lengths * documents // terms
    )
    damping = scoring.saturation * norms.astype(np.int64)
    # Impact increases with term frequency and decreases with document length, so a cluster's
    # upper bound combines its maximum frequency with the length of its shortest document.
    min_damping = np.minimum.reduceat(damping, np.arange(0, len(damping), CLUSTER_SIZE))
    weights = postings["weight"].to_numpy()
    id_ranks = np.frombuffer(metadata["places"], np.uint16)

    collector = TopKCollector(thresholds, count)
    num_chunks = min(
        len(min_damping),
        math.ceil(len(postings) * len(doc_lengths) / _IMPACTS_PER_BATCH),
    )
    for clusters in np.array_split(np.arange(len(min_damping)), num_chunks):
        upper_bounds = _compute_impacts(
            postings["blocks"], postings["peaks"], min_damping, clusters
        )
        is_competitive = collector.may_enter(upper_bounds, weights, query_term_mask)
        docs = clusters[is_competitive.any(axis=0), None] * CLUSTER_SIZE + np.arange(
            CLUSTER_SIZE
        )
        if len(docs := docs[docs < len(doc_lengths)]):
            impacts = _compute_impacts(
                postings["places"], postings["counts"], damping, docs
            )
            is_candidate = is_competitive[:, docs // CLUSTER_SIZE - clusters[0]]
            search_posting_lists(
                collector,
                id_ranks[docs],
                impacts,
                weights,
                query_term_mask,
                block_size,
                is_candidate,
            )
    query_indices = np.repeat(
        np.arange(len(query_term_mask)), list(map(len, collector.docs))
    )
    return pa.table(
        {
            "item_id": query_ids.dictionary.take(query_indices),
            "doc_id": pa.array(metadata["doc_ids"], pa.int64()).take(
                np.concatenate(collector.docs)
            ),
            "score": np.concatenate(collector.scores),
        }
    )


def _compute_impacts(
    packed_positions: pa.Array,
    packed_counts: pa.Array,
    damping: np.ndarray,
    selected: np.ndarray,
) -> np.ndarray:
    """Return saturated term frequencies as a matrix of terms by `selected` docs or clusters."""
    positions, offsets = arrays.to_byte_buffers(packed_positions)
    positions = positions.view(np.uint16)
    column_lookup = np.full(len(damping), -1)
    column_lookup[selected] = np.arange(len(selected))
    matches = np.flatnonzero(column_lookup[positions] >= 0)
    term_indices = arrays.offsets_to_segment_ids(offsets // positions.itemsize)[matches]
    positions = positions[matches]
    term_freqs = (
        arrays.to_byte_buffers(packed_counts)[0]
        .view(np.uint32)[matches]
        .astype(np.int64)
    )
    impacts = np.zeros((len(packed_positions), len(selected)), np.int32)
    impacts[term_indices, column_lookup[positions]] = (
        10**9 * term_freqs // (1000 * term_freqs + damping[positions])
    )
    return impacts
