"""Queries that run each corpus operator over a full table and return a compact result per row.

Texts, ids and spans are reported as counts and digests, so that two runs can be compared cheaply.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from rotaledger.llm import (
    bpe,
    decontamination,
    divergence,
    embedding_dedup,
    language,
    lexical_search,
    lm_scoring,
    mixing,
    personal_data,
    repeats,
    sanitization,
    secret_scan,
    simhash,
    token_totals,
)
from rotaledger.llm.frames import is_in_fold
from rotaledger.llm.tables import read_table
from rotaledger.sources.folders import materialize, create_scratch_folder
from rotaledger.sources.stored import BatchId
from rotaledger.sources.tables import Source

BatchHistoryBuilder = Callable[[DataFrame], Iterable[tuple[BatchId, DataFrame]]]


def single_load(counts: DataFrame) -> list[tuple[BatchId, DataFrame]]:
    """Return a batch history that inserts the whole corpus in a single batch."""
    return [("load", token_totals.insert_deltas(counts))]


def corpus_token_totals(
    spark: SparkSession,
    source: Source,
    build_history: BatchHistoryBuilder = single_load,
    folder: str | None = None,
) -> DataFrame:
    """Commit a batch history and return token totals by source and language for two tokenizers.

    `build_history` takes the per-document counts and returns each batch's id and signed deltas.
    """
    docs = read_table(spark, source, "documents")
    counts = token_totals.token_counts(docs, bpe.load_vocabulary())
    totals = token_totals.TokenTotals(
        spark, folder or create_scratch_folder(spark, "token-totals")
    )
    for batch_id, deltas in build_history(
        materialize(counts.union(token_totals.word_counts(docs)))
    ):
        totals.commit(batch_id, deltas)
    return totals.read()


def language_model_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each document's log probability with models fitted on the 80% training split."""
    docs = read_table(spark, source, "documents")
    model = lm_scoring.train_maxent_model(docs.filter(~is_in_fold(1)))
    return lm_scoring.score_documents(docs, model).select(
        "doc_id",
        is_in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def secret_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report each document's secrets: counts and a digest of pattern matches, plus all spans."""
    docs = read_table(spark, source, "documents")
    scanned_docs = secret_scan.scan_secrets(docs, secret_scan.train_secret_tagger(docs))
    return scanned_docs.select(
        "doc_id", *_span_report_columns(col("secrets"), list(secret_scan.PATTERNS))
    )


def benchmark_leaks(spark: SparkSession, source: Source) -> DataFrame:
    """Report each document's benchmark contamination flag, matched items and maximum coverage."""
    docs, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark).select(
        "doc_id",
        "contaminated",
        _array_size("leaks").alias("n_items"),
        _array_size(F.filter("leaks", lambda leak: leak.changed_slots > 0)).alias(
            "n_reparameterised"
        ),
        coalesce(array_max("leaks.coverage"), lit(0.0)).alias("max_coverage"),
        _join_with_commas(col("leaks.item_id")).alias("item_ids"),
    )


def document_languages(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each document's language with a model fitted on the 80% training split."""
    docs = read_table(spark, source, "documents").withColumn("held_out", is_in_fold(0))
    model = language.train_language_model(docs.filter("NOT held_out"))
    predictions = language.identify_language(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def bpe_round_trip(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, source, "documents")
    return bpe.round_trip(docs, bpe.load_vocabulary()).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        _sha256(_join_with_commas(col("token_ids"))).alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, source, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def personal_data_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report each document's PII and disclosure-risk terms, with a digest of its sanitised text."""
    docs = read_table(spark, source, "documents")
    return sanitization.sanitize(
        docs, sanitization.SanitizationPolicy(everywhere=True)
    ).select(
        "doc_id",
        *_span_report_columns(col("spans"), personal_data.PII_TYPES),
        _sha256(coalesce("sanitized_text", lit(""))).alias("sanitized_sha256"),
    )


def repeat_removal(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate 200-byte substrings; report each document's removal counts and output digest."""
    deduplicated_docs = repeats.remove_duplicate_substrings(
        read_table(spark, source, "documents")
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return deduplicated_docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        _sha256("kept").alias("kept_sha256"),
    )


def embedding_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Report each embedding's edges at cosine similarity >= 0.9 and its near-duplicate group."""
    return embedding_dedup.find_near_duplicate_groups(
        read_table(spark, source, "embeddings")
    )


def source_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's sampled word count under round-robin source weights of 5, 2 and 1."""
    docs = read_table(spark, source, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", mixing.word_count().alias("size"))
    )
    sampling_plan = mixing.assign_copies(
        doc_sizes,
        mixing.assign_round_robin_weights(doc_sizes, [5, 2, 1]),
        size=col("size"),
    )
    sampled_words_expr = "size * copies AS taken"
    return sampling_plan.selectExpr(
        "doc_id", "size", "source_size", "target", sampled_words_expr, "rate", "copies"
    )


def source_divergence(spark: SparkSession, source: Source) -> DataFrame:
    """Report divergence between sources per language, with each one's top ten distinctive terms."""
    return divergence.audit_sources(read_table(spark, source, "documents"))


def benchmark_search(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top ten matching documents for each benchmark item."""
    index = lexical_search.build_index(read_table(spark, source, "documents"))
    return lexical_search.search(index, read_table(spark, source, "benchmark"))


def _span_report_columns(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Return a count per base kind, a digest of those spans, and all spans as `kind:start:end`."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    def format_spans(selected_spans: Column) -> Column:
        return _join_with_commas(
            transform(selected_spans, lambda s: concat_ws(":", s.kind, s.start, s.end))
        )

    return [
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in base_kinds),
        _sha256(format_spans(filter_by_kind(*base_kinds))).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def _array_size(items: Column | str) -> Column:
    return size(items).cast("bigint")


def _join_with_commas(items: Column) -> Column:
    return array_join(items.cast("array<string>"), ",")


def _sha256(value: Column | str) -> Column:
    return sha2(value, 256)
