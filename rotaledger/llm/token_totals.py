"""Token totals by source, language and tokenizer version, updated incrementally by signed deltas.

Totals are additive, so a corpus change never requires a full recount: an insert adds a document's
counts, a delete subtracts them, and an update does both. Deltas can be applied in any order, and
each batch is committed exactly once.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, regexp_count

from rotaledger.llm import bpe
from rotaledger.llm.frames import sanitize_text
from rotaledger.llm.merge_replay import Vocabulary
from rotaledger.operators.joins import union_all
from rotaledger.sources.schemas import create_summary_df
from rotaledger.sources.stored import BatchId, KeyedTable

KEYS = ("source", "lang", "tokenizer_version")
MEASURES = ("n_docs", "n_tokens", "n_bytes")

WHITESPACE_VERSION = "whitespace"


def token_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, the `KEYS` columns, `n_tokens` and `n_bytes` for each document.

    Null text is treated as empty. Long texts are not truncated, so memory use grows with text
    length. Duplicate rows are each counted and other columns are ignored. Empty input produces
    empty output.
    """
    return _select_counts(
        bpe.count_tokens(docs, vocabulary), vocabulary.version, col("n_tokens")
    )


def word_counts(docs: DataFrame) -> DataFrame:
    """Like `token_counts`, but split tokens on ASCII whitespace."""
    return _select_counts(
        docs, WHITESPACE_VERSION, regexp_count(sanitize_text(), lit(r"\S+"))
    )


def insert_deltas(counts: DataFrame) -> DataFrame:
    """Return positive deltas for inserted documents."""
    return _to_signed_deltas(counts, 1)


def delete_deltas(counts: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents, given the counts they were inserted with."""
    return _to_signed_deltas(counts, -1)


def update_deltas(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return deltas that replace documents' counts, even if their source or language changed."""
    return union_all([delete_deltas(old_counts), insert_deltas(new_counts)])


class TokenTotals:
    """Persisted token totals. An interrupted commit keeps the previous state and is safe to retry."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._table = KeyedTable(spark, folder, KEYS)

    def commit(self, batch_id: BatchId, *changes: DataFrame) -> bool:
        """Apply `changes` as one batch, or do nothing and return False if it was already applied.

        Null keys form their own groups. Null counts and empty batches add nothing to the totals.
        Deltas are partially aggregated before the shuffle, so skew towards one source adds no cost.
        """
        if batch_id is None:
            raise ValueError(
                "a batch needs a name, or its replay could not be recognised"
            )
        return self._table.merge(_sum_deltas(union_all(changes)), _sum_deltas, batch_id)

    def batches(self) -> list[BatchId]:
        """Return the ids of the applied batches, oldest first."""
        return self._table.applied_batches()

    def read(self) -> DataFrame:
        """Return the `KEYS` and `MEASURES` of every group with a non-zero total.

        The result is empty before the first commit. An out-of-order delete appears as a negative
        total until the matching insert arrives.
        """
        if not self.batches():
            columns = [f"{key} string" for key in KEYS] + [
                f"{name} bigint" for name in MEASURES
            ]
            return create_summary_df(self._spark, [], ", ".join(columns))
        return self._table.read().filter(
            " OR ".join(f"{name} != 0" for name in MEASURES)
        )


def _select_counts(docs: DataFrame, version: str, n_tokens: Column) -> DataFrame:
    return docs.select(
        "doc_id",
        "source",
        "lang",
        lit(version).alias("tokenizer_version"),
        n_tokens.cast("bigint").alias("n_tokens"),
        octet_length(sanitize_text()).cast("bigint").alias("n_bytes"),
    )


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    measures = (lit(1), col("n_tokens"), col("n_bytes"))
    return counts.select(
        *(col(key).cast("string") for key in KEYS),
        *(
            (sign * coalesce(measure, lit(0)).cast("bigint")).alias(name)
            for name, measure in zip(MEASURES, measures)
        ),
    )


def _sum_deltas(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*KEYS).agg(*(F.sum(name).alias(name) for name in MEASURES))
