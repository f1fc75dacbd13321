"""Tests that the language model is normalized and beats a unigram baseline on held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from rotaledger.llm import arrays, maxent
from rotaledger.llm.frames import with_computed
from rotaledger.llm.lm_scoring import score_documents, train_maxent_model
from tests.llm import brute_force, corpora
from tests.llm.corpora import frame, make_documents, make_edge_case_documents, rows

SMALL_MODEL_OPTIONS = {"buckets": 512, "steps": 4, "common_words": 30}


def counting(seed: int) -> str:
    """Generate text whose words mostly follow a fixed cyclic order."""
    rng = random.Random(seed)
    return " ".join(
        f"W{n % 40}" for n in np.cumsum(rng.choices([1, 1, 1, 1, 7], k=200))
    )


TRAINING = make_documents(map(counting, range(80))) + make_documents(
    [None, "y" * 500, "é É rare"], 100
)


@pytest.fixture(scope="module")
def model(spark):
    return train_maxent_model(
        frame(spark, TRAINING, *corpora.INTERNAL_COLUMN_NAMES, "seed"),
        **SMALL_MODEL_OPTIONS,
    )


def test_counts_and_base_scores_match_brute_force(spark, model):
    docs = TRAINING[-5:] + make_edge_case_documents()
    unigram_scorer = brute_force.fit_unigram_scorer([doc["text"] for doc in TRAINING])
    expected = sorted(
        ((doc["doc_id"], *unigram_scorer(doc["text"])) for doc in docs), key=repr
    )
    actual = rows(
        score_documents(
            frame(spark, docs, *corpora.INTERNAL_COLUMN_NAMES, "score"), model
        )
    )
    assert all(-math.inf < row["score"] < 0 for row in actual)
    actual = sorted((tuple(row.values())[:4] for row in actual), key=repr)
    assert actual == [
        (*counts, pytest.approx(score, rel=1e-9)) for *counts, score in expected
    ]


def test_word_order_is_learned(spark, model):
    text = counting(1000)
    shuffled = " ".join(random.Random(0).sample(text.split(), 200))
    scored_df = score_documents(frame(spark, make_documents([text, shuffled])), model)
    original_row, shuffled_row = rows(scored_df.orderBy("doc_id"))
    assert original_row["base_score"] == pytest.approx(shuffled_row["base_score"])
    assert original_row["score"] > 0.4 * original_row["base_score"]
    assert shuffled_row["score"] < shuffled_row["base_score"]


def reference_score(model, text: str | None) -> float:
    """Compute the log10 probability of a text by looping over each token, softmax and feature."""

    def get_path(word: bytes) -> int:
        return int(model.softmax.paths(maxent.encode_words(pa.array([word])))[0])

    def hash_to_bucket(values: list[int]) -> int:
        hashed = 0
        for value in values:
            hashed = (hashed ^ value) * int(arrays.GOLDEN_RATIO_64) % 2**64
        return (hashed >> 32) * model.softmax.buckets >> 32

    word_counts = Counter(
        word for doc in TRAINING for word in [*brute_force.words(doc["text"]), b""]
    )
    node_counts = Counter()
    discounted_counts = Counter()
    for word, count in word_counts.items():
        for bits in (5, 10, 15, 20):
            node_counts[bits, get_path(word) >> 32 - bits] += count
            discounted_counts[bits, get_path(word) >> 32 - bits] += count - 0.7

    def get_node_mass(bits: int, node: int) -> float:
        return (
            node_counts[bits, node] + 0.5 * 2 ** (10 - bits)
            if bits <= 10
            else discounted_counts[bits, node]
        )

    score, history = 0.0, [0] * 4
    for word in [*brute_force.words(text), b""]:
        path = get_path(word)
        factor_tables = iter(model.factors)
        for bits, features in zip(
            (5, 10, 15, 20) if word_counts[word] else (5, 10), maxent.FEATURES
        ):
            parent, target_child = divmod(path >> 32 - bits, 32)
            odds = np.array(
                [get_node_mass(bits, 32 * parent + child) for child in range(32)], float
            )
            for feature in features:
                context = [
                    history[-lag] >> 32 - prefix_bits
                    for lag, prefix_bits in feature.items()
                ]
                odds *= next(factor_tables)[hash_to_bucket([parent + 1, *context])]
            score += math.log10(odds[target_child] / odds.sum())
        in_vocab_prob = discounted_counts[10, path >> 22] / get_node_mass(
            10, path >> 22
        )
        word_prob = (
            in_vocab_prob
            * (word_counts[word] - 0.7)
            / discounted_counts[20, path >> 12]
            if word_counts[word]
            else 1 - in_vocab_prob
        )
        score += math.log10(word_prob)
        history.append(path)
    return score


def test_scores_match_reference_implementation(spark, model):
    texts = [counting(7), counting(1001), f"w1 rare {'y' * 500} unseen É w2 xw12", None]
    actual = rows(
        score_documents(frame(spark, make_documents(texts)), model).orderBy("doc_id")
    )
    expected = [reference_score(model, text) for text in texts]
    assert [row["score"] for row in actual] == pytest.approx(expected, rel=1e-5)


def test_distinguishes_rare_words_with_same_suffix_as_context_and_target(spark):
    pairs = [f"lead{n}ing follow{n}ing" for n in range(3000)]
    texts = [
        " ".join(random.Random(seed).sample(pairs, len(pairs))) for seed in range(24)
    ]
    model = train_maxent_model(
        frame(spark, make_documents(texts)), steps=4, common_words=30
    )
    original = " ".join(pairs[2000:2100])
    swapped = " ".join(f"lead{n}ing follow{n ^ 1}ing" for n in range(2000, 2100))
    scored_df = score_documents(
        frame(spark, make_documents([original, swapped])), model
    )
    original, swapped = rows(scored_df.orderBy("doc_id"))
    assert original["base_score"] == pytest.approx(swapped["base_score"])
    assert original["score"] > swapped["score"] + 50


def test_probabilities_sum_to_one(model):
    tokens, counts = model.vocabulary.toArrow().combine_chunks().to_batches()[0].columns
    oov_codes = np.arange(1024, dtype=np.uint32) << 22
    targets = np.concatenate([maxent.encode_words(tokens), oov_codes])
    sequences = np.column_stack(
        [np.tile(targets[[5, 9, 2]], (len(targets), 1)), targets]
    )
    offsets = 4 * np.arange(len(targets) + 1)
    log_probs = model.softmax.log10_probabilities(
        model.factors, sequences.ravel(), offsets
    )
    oov_probs, in_vocab_factors = (10 ** values[3::4] for values in log_probs)
    in_vocab_prob = (oov_probs * in_vocab_factors)[: len(tokens)] @ (
        counts.to_numpy() - maxent.DISCOUNT
    )
    assert in_vocab_prob + oov_probs[len(tokens) :].sum() == pytest.approx(1, abs=1e-5)
    assert model.softmax.masses[0].sum() == model.train_tokens + 0.5 * len(oov_codes)


def test_training_does_not_depend_on_partitioning(spark, model):
    retrained = train_maxent_model(
        frame(spark, TRAINING[::-1]).repartition(2), **SMALL_MODEL_OPTIONS
    )
    assert np.array_equal(retrained.factors, model.factors)


def test_training_aggregation_uses_at_most_one_task_per_core(
    spark, settings, monkeypatch, model
):
    num_cores = spark.sparkContext.defaultParallelism
    docs_df = frame(spark, TRAINING)
    task_counts = []
    settings(
        {
            "spark.sql.shuffle.partitions": str(2 * num_cores + 1),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    map_in_arrow = type(docs_df).mapInArrow

    def map_in_arrow_spy(df, *args):
        if "shard" in df.columns:
            task_counts.append(df.rdd.getNumPartitions())
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(docs_df), "mapInArrow", map_in_arrow_spy)
    assert np.array_equal(
        train_maxent_model(docs_df, **SMALL_MODEL_OPTIONS).factors, model.factors
    )
    assert max(task_counts) <= num_cores


def test_scoring_closure_does_not_capture_model(spark, monkeypatch, model):
    closure_sizes = []

    def with_computed_spy(df, value, compute, columns):
        closure_sizes.append(len(cloudpickle.dumps(compute)))
        return with_computed(df, value, compute, columns)

    monkeypatch.setattr("rotaledger.llm.lm_scoring.with_computed", with_computed_spy)
    [row] = rows(score_documents(frame(spark, make_documents([counting(7)])), model))
    assert row["score"] == pytest.approx(reference_score(model, counting(7)), rel=1e-5)
    # The closure still includes code, which is pickled by value.
    assert max(closure_sizes) < model.factors.nbytes / 10


def test_empty_input(spark):
    empty_model = train_maxent_model(
        frame(spark, []), **{**SMALL_MODEL_OPTIONS, "steps": 1}
    )
    assert rows(score_documents(frame(spark, []), empty_model)) == []
    [row] = rows(
        score_documents(frame(spark, make_documents(["two words"])), empty_model)
    )
    assert (row["n_tokens"], row["n_known"]) == (3, 0)
    assert (row["base_score"], row["score"]) == pytest.approx(
        (0, -3 * math.log10(1024)), abs=1e-5
    )
