"""Test that BPE encoding matches tiktoken's token IDs and decoding restores the original bytes."""

import random

import pyarrow as pa
import pytest

from rotaledger.llm import bpe
from rotaledger.llm.merge_replay import Vocabulary
from tests.llm import corpora
from tests.llm.brute_force import build_tiktoken_encoding
from tests.llm.corpora import frame, make_documents, make_edge_case_documents, rows


def encode_texts(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    ids, offsets = vocabulary.encode(pa.array(texts))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def test_edge_case_documents_round_trip(spark, vocabulary):
    docs = make_edge_case_documents() + make_documents(
        ["it's  <|endoftext|>\n\n 12.5%", "a   b\x1c c  "]
    )
    input_df = frame(
        spark, docs, *corpora.INTERNAL_COLUMN_NAMES, "token_ids", "decoded"
    )
    actual = rows(
        bpe.decode(bpe.encode(input_df, vocabulary, shard_bytes=500), vocabulary)
    )
    corpora.assert_passed_through(actual, docs)
    reference_encoding = build_tiktoken_encoding()
    for row in actual:
        assert row["token_ids"] == reference_encoding.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


def test_special_character_tokenization_matches_tiktoken(vocabulary):
    rng = random.Random(1)
    fragments = [*"ast'1.é漢 \n\t\r\x0b\x1c\x85  　́²", "  ", "'ll", "à", "\U0001f642"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    assert encode_texts(vocabulary, texts) == list(
        map(build_tiktoken_encoding().encode_ordinary, texts)
    )


@pytest.mark.parametrize("seed", range(8))
def test_arbitrary_merge_ranks_match_tiktoken(seed):
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(30)
    )
    tokens = [*(bytes([byte]) for byte in range(256)), *merged_tokens]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = ["".join(rng.choices("aaabb ", k=rng.randrange(60))) for _ in range(200)]
    expected = list(map(build_tiktoken_encoding(ranks).encode_ordinary, texts))
    assert encode_texts(Vocabulary(ranks, "shuffled"), texts) == expected


def test_handles_empty_corpus_and_empty_texts(spark, vocabulary):
    assert rows(bpe.decode(bpe.encode(frame(spark, []), vocabulary), vocabulary)) == []
    assert encode_texts(vocabulary, ["", ""]) == [[], []]


def test_rejects_invalid_vocabulary_and_token_ids(vocabulary):
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0}, "short")
    with pytest.raises(ValueError, match="null"):
        vocabulary.decode(pa.array([[1, None]]))
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([[10**6]]))
