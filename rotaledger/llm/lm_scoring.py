"""Train a maximum-entropy language model on a full corpus, and score documents with it.

Training counts every token, materializes the corpus once at four bytes per token, and takes one
gradient step per mini-batch: tasks compute partial gradient sums, a shuffle aggregates them by
weight range, and the updated weights are broadcast. See `maxent` for the model itself.

The vocabulary grows with the corpus, so it stays in a DataFrame. Counts for the most common words
are broadcast, and the rest are looked up with a join. Scores are the same either way.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from rotaledger.llm import arrays, maxent
from rotaledger.llm.frames import blocks, sanitize_text, with_computed
from rotaledger.session import force_skew_join_optimization, eager_shuffle_cleanup
from rotaledger.sources.folders import materialize, materialized

SMOOTHING = 0.5

_MAX_COMMON_WORD_LENGTH = 64
_NEIGHBOUR_BUCKETS = 251
_COUNT_BATCH_BYTES = 4 << 20
_ENCODED_BATCH_BYTES = 1 << 18
_CELLS_PER_SHARD = 1 << 17
# Each task flushes its 32-bit counts after processing this many encoded bytes.
_ENCODED_BYTES_PER_SUM = 1 << 31

# Each weight takes a Newton step, with more damping for softmaxes with more features. Curvature is
# an exponentially decayed feature count, and the ridge term limits the step size for rare features.
_STEP_SIZE = 0.9
_CURVATURE_DECAY = 0.6
_RIDGE = 4.0
_MAX_WEIGHT = 8.0


@dataclass(frozen=True)
class MaxentModel:
    """A trained model: counts for the full vocabulary, plus bounded-size state to broadcast."""

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    common: pa.Table
    softmax: maxent.FactoredSoftmax
    factors: np.ndarray


def train_maxent_model(
    docs: DataFrame,
    *,
    buckets: int = 1 << 14,
    steps: int = 8,
    common_words: int = 1 << 18,
) -> MaxentModel:
    """Train on every token in `docs` for one epoch of `steps` gradient updates.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. Null
    texts are treated as empty, long texts are not truncated, and rows are not deduplicated. Each
    feature has `buckets` hash buckets. Counts for up to `common_words` short words are broadcast so
    that those words skip the vocabulary join. With empty input, all endings are equally likely.
    """
    if min(buckets, steps, common_words) < 1:
        raise ValueError("buckets, steps and common_words must be positive")
    texts_df = docs.select(
        sanitize_text().alias("text"), xxhash64("doc_id").alias("seed")
    )
    token_counts_df = texts_df.select("text").mapInArrow(
        _count_tokens, "token string, count bigint"
    )
    vocab_df = materialize(
        token_counts_df.groupBy("token").agg(F.sum("count").alias("count"))
    )
    total_tokens, vocab_size = vocab_df.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()

    encoded_df = with_computed(texts_df, col("text"), _encode_texts, "codes binary")
    encoded_df = encoded_df.select(
        pmod("seed", lit(steps)).alias("step"), "seed", "codes"
    )
    with materialized(encoded_df.sortWithinPartitions("step")) as corpus_df:
        neighbour_counts = _aggregate_counts(
            corpus_df, _add_neighbour_counts, (1 << maxent.ENDING, _NEIGHBOUR_BUCKETS)
        )
        softmax = maxent.FactoredSoftmax.induced(
            neighbour_counts, *_compute_cell_counts(vocab_df), buckets
        )
        with eager_shuffle_cleanup(docs.sparkSession):
            factors = _fit(corpus_df, softmax, steps)
    common_counts = _get_most_common_words(vocab_df, total_tokens, common_words)
    return MaxentModel(
        vocab_df, total_tokens, vocab_size, common_counts, softmax, factors
    )


def score_documents(docs: DataFrame, model: MaxentModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each document.

    `score` is the model's log10 probability of the full text. `base_score` is the log10 probability
    under a unigram baseline with add-0.5 smoothing. Out-of-vocabulary words are a single event in
    the baseline, and one event per ending in the model. Null or empty texts contain only the
    end-of-text token. Long texts are not truncated and use memory proportional to their length.
    Duplicate rows and null IDs are preserved, and other columns are ignored. Empty input produces
    empty output.
    """
    force_skew_join_optimization(docs.sparkSession)
    # Broadcast the model, since workers hold closures twice: pickled, and deserialized per task.
    # Send plain data so that executors don't need this package installed.
    model_state = (model.common, vars(model.softmax), model.factors)
    scored_df = with_computed(
        docs.select("doc_id", "text"),
        sanitize_text(),
        partial(_score_texts, docs.sparkSession.sparkContext.broadcast(model_state)),
        """n_tokens bigint, n_known bigint, log_counts double, score double,
        rare array<struct<token: string, gain: float>>""",
    )
    scored_df = materialize(
        scored_df.drop("text").withColumn("line", monotonically_increasing_id())
    )
    rare_scores_df = (
        scored_df.select("line", inline("rare"))
        .join(model.vocabulary, "token")
        .groupBy("line")
        .agg(
            count("*").alias("rare_n_known"),
            F.sum(log10(col("count") + SMOOTHING)).alias("rare_log_counts"),
            F.sum(log10(col("count") - maxent.DISCOUNT) + col("gain")).alias(
                "rare_score"
            ),
        )
    )
    n_known, log_counts, score = (
        col(name) + zeroifnull(f"rare_{name}")
        for name in ("n_known", "log_counts", "score")
    )
    log_counts += (col("n_tokens") - n_known) * math.log10(SMOOTHING)
    log_total = math.log10(model.train_tokens + SMOOTHING * (model.distinct_tokens + 1))
    return scored_df.join(rare_scores_df, "line", "left").select(
        "doc_id",
        "n_tokens",
        n_known.alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        score.alias("score"),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"], _COUNT_BATCH_BYTES):
            counts = arrays.split_lowercase_words(batch["text"][block])[
                0
            ].value_counts()
            yield pa.record_batch(counts.flatten(), ["token", "count"])
        yield pa.record_batch({"token": [maxent.END_OF_TEXT], "count": [len(batch)]})
    _release_freed_memory()


def _release_freed_memory() -> None:
    """Release unused memory, since workers outlive tasks and Arrow and NumPy don't share pools."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _get_most_common_words(
    vocab_df: DataFrame, total_tokens: int, max_words: int
) -> pa.Table:
    # At most 64 * max_words words can reach this frequency, which bounds the rows to sort.
    is_frequent = col("count") >= total_tokens / (64 * max_words)
    is_short = octet_length("token") <= _MAX_COMMON_WORD_LENGTH
    ranked_df = vocab_df.filter(is_frequent & is_short).orderBy(desc("count"), "token")
    return ranked_df.limit(max_words).toArrow().combine_chunks()


def _encode_texts(texts: pa.Array) -> list[pa.Array]:
    codes, offsets = maxent.encode_texts(*arrays.split_lowercase_words(texts))
    return [arrays.to_binary_array(codes.view(np.uint8), 4 * offsets)]


def _unpack_codes(codes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.to_byte_buffers(codes)
    return data.view(np.uint32), offsets // 4


def _compute_cell_counts(vocab_df: DataFrame) -> np.ndarray:
    """Return a fixed-size array with two rows: token counts and distinct word counts per cell."""

    def assign_cells(tokens: pa.Array) -> list[np.ndarray]:
        return [maxent.encode_words(tokens) >> maxent.WORD - maxent.CELL]

    cells_df = with_computed(vocab_df, col("token"), assign_cells, "cell int")
    cell_ids, *count_columns = (
        cells_df.groupBy("cell").agg(F.sum("count"), count("*")).toArrow().columns
    )
    counts = np.zeros((2, 1 << maxent.CELL))
    counts[:, cell_ids.to_numpy()] = [column.to_numpy() for column in count_columns]
    return counts


def _add_neighbour_counts(counts: np.ndarray, texts: pa.RecordBatch) -> None:
    codes, offsets = _unpack_codes(texts["codes"])
    endings = codes >> maxent.WORD - maxent.ENDING
    prev_buckets = maxent.lag_codes(endings, offsets, 1) % _NEIGHBOUR_BUCKETS
    np.add.at(
        counts, endings.astype(np.intp) * _NEIGHBOUR_BUCKETS + prev_buckets, np.int32(1)
    )


def _add_feature_counts(
    softmax: maxent.FactoredSoftmax,
    factors: Broadcast,
    counts: np.ndarray,
    texts: pa.RecordBatch,
) -> None:
    seeds = texts["seed"].to_numpy()
    softmax.add_feature_counts(
        counts, factors.value, *_unpack_codes(texts["codes"]), seeds
    )


def _fit(
    corpus_df: DataFrame, softmax: maxent.FactoredSoftmax, steps: int
) -> np.ndarray:
    weights, curvature = np.zeros((2, *softmax.shape), np.float32)
    step_sizes = [
        _STEP_SIZE / math.sqrt(len(level)) for level in maxent.FEATURES for _ in level
    ]
    for step in range(steps):
        factors = corpus_df.sparkSession.sparkContext.broadcast(np.exp(weights))
        add_counts = partial(_add_feature_counts, softmax, factors)
        counts = _aggregate_counts(
            corpus_df.filter(col("step") == step), add_counts, (*softmax.shape, 2)
        )
        factors.destroy()
        for feature, step_size in enumerate(step_sizes):
            observed, expected = np.moveaxis(counts[feature], -1, 0)
            curvature[feature] = (
                _CURVATURE_DECAY * curvature[feature] + (observed + expected) / 2
            )
            weights[feature] += (
                step_size * (observed - expected) / (curvature[feature] + _RIDGE)
            )
        np.clip(weights, -_MAX_WEIGHT, _MAX_WEIGHT, out=weights)
    return np.exp(weights)


def _aggregate_counts(
    corpus_df: DataFrame,
    add_counts: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Return the array of counts accumulated by `add_counts` over the corpus.

    There is one partial sum per core, so shuffle size scales with the cluster rather than the
    corpus. The same number of tasks merge the partial sums by shard, and only the total is
    collected to the driver.
    """
    num_cells = math.prod(shape)
    shard_schema = "shard bigint, counts binary"

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_cells, np.int32)
        bytes_since_flush = 0
        for batch in batches:
            for block in blocks(batch["codes"], _ENCODED_BATCH_BYTES):
                add_counts(counts, batch[block])
            if (
                bytes_since_flush := bytes_since_flush + batch.nbytes
            ) >= _ENCODED_BYTES_PER_SUM:
                yield from _compress_count_shards(counts)
                counts[:], bytes_since_flush = 0, 0
        yield from _compress_count_shards(counts)
        _release_freed_memory()

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for start, partials in groupby(
            _decompress_count_shards(batches, num_cells, np.int32), itemgetter(0)
        ):
            shard_total = sum(counts.astype(np.int64) for _, counts in partials)
            yield from _compress_count_shards(shard_total.astype(np.float32), start)

    num_cores = corpus_df.sparkSession.sparkContext.defaultParallelism
    partial_sums_df = corpus_df.coalesce(num_cores).mapInArrow(
        compute_partial_sums, shard_schema
    )
    partitioned_df = (
        partial_sums_df.repartition("shard")
        .coalesce(num_cores)
        .sortWithinPartitions("shard")
    )
    shards = partitioned_df.mapInArrow(merge_partial_sums, shard_schema).toArrow()
    total = np.zeros(num_cells, np.float32)
    for start, counts in _decompress_count_shards(
        shards.to_batches(), num_cells, np.float32
    ):
        total[start : start + len(counts)] = counts
    return total.reshape(shape)


def _compress_count_shards(
    counts: np.ndarray, cell_offset: int = 0
) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(counts), _CELLS_PER_SHARD):
        shard = counts[start : start + _CELLS_PER_SHARD]
        if shard.any():
            compressed = pa.compress(shard, "zstd", asbytes=True)
            yield pa.record_batch(
                {"shard": [cell_offset + start], "counts": [compressed]}
            )


def _decompress_count_shards(
    batches: Iterator[pa.RecordBatch], num_cells: int, dtype: type
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for start, compressed in zip(batch["shard"].to_pylist(), batch["counts"]):
            size = np.dtype(dtype).itemsize * min(_CELLS_PER_SHARD, num_cells - start)
            yield start, np.frombuffer(
                pa.decompress(compressed.as_buffer(), size, "zstd"), dtype
            )


def _score_texts(parts: Broadcast, texts: pa.Array) -> list:
    """Score texts using only common-token counts, and return other tokens with their gains."""
    common_counts, softmax_fields, factors = parts.value
    softmax = maxent.FactoredSoftmax(**softmax_fields)
    words, word_offsets = arrays.split_lowercase_words(texts)
    codes, offsets = maxent.encode_texts(words, word_offsets)
    oov_log_probs, gains = softmax.log10_probabilities(factors, codes, offsets)

    token_indices = np.insert(np.arange(len(words)), word_offsets[1:], len(words))
    tokens = pa.concat_arrays([words, pa.array([maxent.END_OF_TEXT])]).take(
        token_indices
    )
    counts = _lookup_common_counts(tokens, common_counts)
    is_known = counts > 0
    counts = np.maximum(counts, 1)
    n_known = arrays.segment_sum(is_known, offsets)
    token_scores = oov_log_probs + is_known * (
        gains + np.log10(counts - maxent.DISCOUNT)
    )
    rare_tokens = pa.record_batch(
        {"token": tokens, "gain": gains.astype(np.float32)}
    ).filter(~is_known)
    return [
        np.diff(offsets),
        n_known,
        arrays.segment_sum(
            is_known * np.log10(counts + SMOOTHING), offsets, np.float64
        ),
        arrays.segment_sum(token_scores, offsets, np.float64),
        arrays.to_list_array(
            rare_tokens.to_struct_array(), offsets - arrays.sizes_to_offsets(n_known)
        ),
    ]


def _lookup_common_counts(words: pa.Array, common_counts: pa.Table) -> np.ndarray:
    """Return each word's count, or 0 if not common. Hashes the block's words, the smaller side."""
    encoded = words.dictionary_encode()
    match_indices = pc.index_in(common_counts["token"], encoded.dictionary)
    counts = np.zeros(len(encoded.dictionary), np.int64)
    counts[match_indices.drop_null().to_numpy()] = (
        common_counts["count"].filter(match_indices.is_valid()).to_numpy()
    )
    return counts[encoded.indices.to_numpy()]
