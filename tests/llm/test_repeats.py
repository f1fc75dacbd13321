"""Tests that substring deduplication and the run-length index match brute-force results."""

import random
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from rotaledger.llm.arrays import to_byte_buffers
from rotaledger.llm.repeats import remove_duplicate_substrings
from rotaledger.llm.run_index import RunLengthIndex
from tests.llm import brute_force, corpora
from tests.llm.corpora import (
    frame,
    make_documents,
    make_edge_case_documents,
    generate_text,
    rows,
)


def assert_matches_brute_force(
    actual: list[dict], docs: list[dict], min_length: int
) -> None:
    expected = brute_force.remove_repeated_spans(
        [doc["text"] for doc in docs], min_length
    )
    assert len(actual) == len(docs)
    for row in actual:
        assert (row["removed"], row["kept"]) == expected[row["text"]], row["doc_id"]


def test_index_bwt_and_matching_statistics_match_brute_force():
    rng = random.Random(0)
    for _ in range(150):
        alphabet = b"a\xff\0b"[: rng.randint(1, 4)]
        strings = [bytes(rng.choices(alphabet, k=rng.randrange(50))) for _ in range(4)]
        copies = rng.choices([1, 1, 1, 2, 3], k=4)
        index = RunLengthIndex(*to_byte_buffers(pa.array(strings)), np.array(copies))

        suffixes = sorted(
            (string[start:], string_id, copy, string[start - 1] + 1 if start else 0)
            for string_id, string in enumerate(strings)
            for copy in range(copies[string_id])
            for start in range(len(string) + 1)
        )
        bwt_runs = [
            (head, len(list(run))) for head, run in groupby(row[3] for row in suffixes)
        ]
        assert list(zip(index.heads, index.lengths)) == bwt_runs
        lcp = [
            0,
            *(len(commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])),
            0,
        ]
        longest_matches = sorted(
            (string_id, -len(suffix), max(lcp[rank : rank + 2]))
            for rank, (suffix, string_id, copy, _) in enumerate(suffixes)
            if suffix and not copy
        )
        assert index.matching_statistics().tolist() == [
            length for *_, length in longest_matches
        ]


def test_substring_deduplication_edge_cases(spark):
    passage = generate_text(1, 200)
    other_passage = generate_text(2, 200)
    texts = [
        *(f"{delimiter}{passage[:200]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{passage[300:499]}{delimiter}" for delimiter in "34"),
        other_passage[:250],
        other_passage[250:500],
        other_passage[130:370],
        f"{generate_text(3, 80)}#{generate_text(3, 80)}",
        "q" * 200,
        "r" * 201,
        "xyz" * 500,
        *(prefix + "é" * 50 + generate_text(4, 30, "south") for prefix in "éũ"),
        generate_text(92, 30_000)[65_400:65_700],
    ]
    docs = make_documents(texts) + make_edge_case_documents()
    actual = rows(
        remove_duplicate_substrings(
            frame(spark, docs, *corpora.INTERNAL_COLUMN_NAMES, "kept", "removed")
        )
    )
    corpora.assert_passed_through(actual, docs)
    assert_matches_brute_force(actual, docs, 200)
    removed_spans = {row["doc_id"]: row["removed"] for row in actual}
    assert removed_spans[0] == [{"start": 1, "end": 201}]
    assert removed_spans[2] == removed_spans[6] == removed_spans[8] == []


def test_repartitioning_skewed_anchors_preserves_results(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(5)
    texts = [
        f"{generate_text(n, 3)} a line that many documents share {generate_text(-n, 3)}"
        for n in range(90)
    ]
    texts += ["".join(rng.choices("aaaab", k=150)) for _ in range(20)] + texts[:1] * 40
    docs = make_documents(texts)
    assert_matches_brute_force(
        rows(
            remove_duplicate_substrings(
                frame(spark, docs), min_length=24, shard_bytes=150
            )
        ),
        docs,
        24,
    )


def test_empty_input(spark):
    assert rows(remove_duplicate_substrings(frame(spark, []))) == []
