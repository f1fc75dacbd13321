"""Byte-level BPE encoding and decoding of a corpus, by replaying merges over its shards.

Each task replays the merges once per input shard (see `merge_replay`), so no shuffle is needed and
token IDs do not depend on partitioning. The IDs match tiktoken's for all characters present in the
Unicode tables of both tiktoken and `regex`.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from rotaledger.llm.arrays import to_list_array
from rotaledger.llm.frames import sanitize_text, with_computed
from rotaledger.llm.merge_replay import Vocabulary

MULTILINGUAL = "byte_bpe_multi_50k"

# Larger shards reuse more words and merges, but a shard needs up to 40x its size in memory.
SHARD_BYTES = 4 << 20


def load_vocabulary(
    version: str = MULTILINGUAL, folder: str | None = None
) -> Vocabulary:
    """Load `<version>.tiktoken` from `folder`, which defaults to `$TOKENIZER_DIR`."""
    return Vocabulary.from_file(
        Path(folder or os.environ["TOKENIZER_DIR"], f"{version}.tiktoken")
    )


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add `token_ids`, the encoding of the full `text` without special tokens.

    Null or empty text yields an empty array. Long texts are not truncated, so memory use grows with
    text length. Identical pairs in a word merge leftmost first. All rows, including duplicates, and
    all other columns are preserved; an existing `token_ids` column is replaced. Empty input yields
    an empty DataFrame.
    """
    return with_computed(
        docs_df,
        sanitize_text(),
        lambda texts: [to_list_array(*vocabulary.encode(texts))],
        "token_ids array<int>",
        shard_bytes,
    )


def count_tokens(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_tokens`, the number of IDs `encode` produces, without returning the IDs to Spark."""
    return with_computed(
        docs_df,
        sanitize_text(),
        lambda texts: [np.diff(vocabulary.encode(texts)[1])],
        "n_tokens bigint",
        SHARD_BYTES,
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `decoded`, the bytes decoded from `token_ids`.

    The output is binary because a truncated sequence may end mid-character. A null array is treated
    as empty; a null or unknown ID fails the job.
    """
    ids = coalesce("token_ids", array().cast("array<int>"))
    return with_computed(
        encoded_df, ids, lambda batch: [vocabulary.decode(batch)], "decoded binary"
    )


def round_trip(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode the texts, using one Python worker per task instead of two."""

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = to_list_array(*vocabulary.encode(texts))
        return [ids, vocabulary.decode(ids)]

    schema = "token_ids array<int>, decoded binary"
    return with_computed(
        docs_df, sanitize_text(), encode_and_decode, schema, SHARD_BYTES
    )
