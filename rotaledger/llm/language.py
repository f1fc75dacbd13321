"""Language identification using averaged subword embeddings, with calibrated rejection.

Implements the fastText classifier from Joulin et al., "Bag of tricks for efficient text
classification" (2016): each text is represented by the mean embedding of its hashed character
n-grams, and a linear softmax layer predicts its language. The model is trained with stochastic
gradient descent on a bounded sample. A holdout split is used to calibrate the scores by text
length, producing probabilities that can be thresholded.
"""

import math
import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import cycle, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from rotaledger.llm import arrays
from rotaledger.llm.frames import sample_excerpt, sanitize_text, with_computed
from rotaledger.operators.ordering import top_per_key

UNDETERMINED = "und"

_MAX_SUBWORD_LENGTH = 4
_BUCKET_BITS = 17
_CALIBRATION_INTERVAL = 5
_MIN_UPDATES = 10_000
_POSITIONS_PER_BATCH = 1 << 15

# Spark only pushes rank limits up to this size below the shuffle, so sampling salts each language.
_LANE_SIZE = 1000


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. Its size depends only on the number of languages."""

    languages: list[str]
    # Case-folding table by code point: the lowercase code point for word characters, else 0.
    folding: np.ndarray
    # Indexed by code point: 1 for a letter seen in training, -1 for an unseen letter, else 0.
    familiarity: np.ndarray
    # Per-bucket logits (embedding times softmax weights). Averaging them gives a text's logits.
    subword_scores: np.ndarray
    # Logits for a text with n subwords are scaled by `sharpness * n / (n + half_length)`.
    sharpness: float
    half_length: float

    def predict(self, texts: pa.Array, min_confidence: float) -> list[np.ndarray]:
        """Return the predicted language, calibrated probability and rejection flag per text."""
        code_points, offsets = arrays.to_code_points(texts)
        familiarity = self.familiarity.take(code_points)
        has_letter = arrays.segment_sum(familiarity != 0, offsets) > 0
        if not self.languages:
            return [
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                ~has_letter,
            ]

        totals, counts = self._score_totals(
            *_pad_with_boundaries(self.folding.take(code_points), offsets)
        )
        scale = self.sharpness / (counts + self.half_length)
        probabilities = _softmax(totals * scale[:, None])
        predictions = np.array(self.languages, object)[probabilities.argmax(axis=1)]
        confidence = np.where(has_letter, probabilities.max(axis=1), 0)
        is_mostly_unseen = arrays.segment_sum(familiarity, offsets) < 0
        rejected = ~has_letter | is_mostly_unseen | (confidence < min_confidence)
        return [np.where(has_letter, predictions, UNDETERMINED), confidence, rejected]

    def _score_totals(
        self, folded: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        totals = np.zeros((len(offsets) - 1, len(self.languages)))
        counts = np.zeros(len(offsets) - 1)
        for start in range(0, offsets[-1], _POSITIONS_PER_BATCH):
            buckets = _hash_subwords(
                folded[start : start + _POSITIONS_PER_BATCH + _MAX_SUBWORD_LENGTH - 1]
            )
            batch_offsets = np.clip(offsets - start, 0, buckets.shape[1])
            scores = self.subword_scores.take(buckets, axis=0).sum(axis=0)
            totals += arrays.segment_sum(scores, batch_offsets, np.float64)
            counts += arrays.segment_sum(
                (buckets != 0).sum(axis=0, dtype=np.uint8), batch_offsets
            )
        return totals, counts


def train_language_model(
    labelled_df: DataFrame,
    *,
    sample_size: int = 4000,
    excerpt_chars: int = 1000,
    snippet_chars: Sequence[int] = (8, 24, 72, 216, 680),
    dimensions: int = 16,
    epochs: int = 2,
    learning_rate: float = 1.0,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier using only the `text` and `lang` columns.

    Samples up to `sample_size` excerpts of at most `excerpt_chars` characters. Sampling is
    hash-based, balanced across languages and independent of partitioning. Rows with a null `lang`
    or no letters are ignored, and duplicates are counted once.

    Each excerpt is used in full. It is split into snippets whose lengths cycle through
    `snippet_chars`, so that training and calibration also cover short texts.
    """
    if min(snippet_chars, default=0) < 1:
        raise ValueError(f"snippets need positive lengths: {snippet_chars}")
    texts, text_langs = _sample_excerpts(labelled_df, sample_size, excerpt_chars)
    languages = sorted(set(text_langs))
    folding, is_letter = _build_char_tables()
    seen_chars = folding[arrays.to_code_points(pa.array(texts, pa.string()))[0]]
    familiarity = (np.where(np.isin(folding, seen_chars), 1, -1) * is_letter).astype(
        np.int8
    )
    if not languages:
        return LanguageModel(
            [], folding, familiarity, np.zeros((0, 0), np.float32), 1.0, 1.0
        )

    rng = np.random.default_rng(seed)
    train_set, calibration_set = [], []
    for label, language in enumerate(languages):
        language_texts = [
            text for text, lang in zip(texts, text_langs) if lang == language
        ]
        for i, text in enumerate(language_texts, start=1):
            split = train_set if i % _CALIBRATION_INTERVAL else calibration_set
            split.extend(
                _split_into_snippets(
                    text, label, folding, rng.permutation(snippet_chars)
                )
            )
    scores = _train_sgd(
        train_set, len(languages), dimensions, epochs, learning_rate, rng
    )
    calibration_params = _calibrate(calibration_set or train_set, scores)
    return LanguageModel(languages, folding, familiarity, scores, *calibration_params)


def identify_language(
    docs: DataFrame, model: LanguageModel, min_confidence: float = 0.6
) -> DataFrame:
    """Classify `text` and add `lang_pred`, `score` (calibrated probability) and `rejected`.

    A text is rejected if its score is below `min_confidence` or most of its letters were unseen in
    training. Rejected rows still report the most likely language, with ties going to the first in
    sort order. Null texts and texts with no letters get `und` with score 0 and are rejected. A
    model trained on no data predicts `und` for every text, but rejects only those with no letters.

    Long texts are scored in fixed-size chunks without truncation. All rows are preserved, including
    duplicates. Existing columns with the three output names are overwritten, and other columns pass
    through. Empty input produces empty output.
    """
    predict = partial(model.predict, min_confidence=min_confidence)
    output_schema = "lang_pred string, score double, rejected boolean"
    return with_computed(docs, sanitize_text(), predict, output_schema)


@dataclass(frozen=True)
class _Snippet:
    """A training example, stored as distinct subword buckets and their relative frequencies."""

    label: int
    buckets: np.ndarray
    shares: np.ndarray
    size: int


def _sample_excerpts(
    labelled_df: DataFrame, sample_size: int, max_chars: int
) -> tuple[list[str], list[str]]:
    valid_df = labelled_df.filter(
        col("lang").isNotNull() & sanitize_text().rlike(r"\p{L}")
    ).select(col("lang").cast("string"), "text", xxhash64("text", "lang").alias("draw"))
    num_salts = math.ceil(sample_size / _LANE_SIZE)
    salted_df = valid_df.select(
        "lang", "draw", pmod("draw", lit(num_salts)).alias("lane")
    ).distinct()
    ranked_df = top_per_key(
        salted_df, ["lang", "lane"], ["draw"], min(sample_size, _LANE_SIZE), "turn"
    )
    sample_keys_df = ranked_df.orderBy("turn", "draw").limit(sample_size).select("draw")
    sampled_df = valid_df.join(broadcast(sample_keys_df), "draw", "left_semi")
    excerpts = sampled_df.select(
        "draw", "lang", sample_excerpt(max_chars).alias("text")
    ).distinct()
    excerpts = excerpts.filter(col("text").rlike(r"\p{L}")).toArrow().sort_by("draw")
    return excerpts["text"].to_pylist(), excerpts["lang"].to_pylist()


@cache
def _build_char_tables() -> tuple[np.ndarray, np.ndarray]:
    categories = np.array(
        [unicodedata.category(chr(cp))[0] for cp in range(sys.maxunicode + 1)]
    )
    word_chars = np.flatnonzero((categories == "L") | (categories == "M"))
    folding = np.zeros(len(categories), np.uint32)
    folding[word_chars] = [ord(chr(cp).lower()[0]) for cp in word_chars.tolist()]
    return folding, categories == "L"


def _pad_with_boundaries(
    folded: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Insert a word boundary before each text and pad the end to fit the final n-grams."""
    pad_positions = np.append(
        offsets[:-1], np.repeat(offsets[-1], _MAX_SUBWORD_LENGTH - 1)
    )
    return np.insert(folded, pad_positions, 0), offsets + np.arange(len(offsets))


def _hash_subwords(folded: np.ndarray) -> np.ndarray:
    """Return the hash bucket per n-gram length and position, or 0 if not within a single word."""
    size = len(folded) - _MAX_SUBWORD_LENGTH + 1
    in_word = folded != 0
    hashes = np.ones(size, np.uint32)
    buckets = np.empty((_MAX_SUBWORD_LENGTH, size), np.uint32)
    in_same_word = np.ones(size, bool)
    for offset in range(_MAX_SUBWORD_LENGTH):
        hashes = (hashes ^ hashes >> 15 ^ folded[offset : offset + size]) * np.uint32(
            0x9E3779B1
        )
        if offset >= 2:
            in_same_word &= in_word[offset - 1 : offset - 1 + size]
        is_valid = (
            in_same_word
            if offset >= 2
            else in_word[:size] | in_word[offset : offset + size]
        )
        buckets[offset] = ((hashes >> (32 - _BUCKET_BITS)) + 1) * is_valid
    return buckets


def _split_into_snippets(
    text: str, label: int, folding: np.ndarray, lengths: np.ndarray
) -> list[_Snippet]:
    """Split the full text into consecutive snippets, cycling through `lengths`."""
    folded = folding[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
    subwords = _hash_subwords(
        _pad_with_boundaries(folded, np.array([0, len(folded)]))[0]
    )
    subwords = subwords[:, subwords.any(axis=0)]
    snippets, length_cycle = [], cycle(lengths)
    while subwords.size:
        chunk, subwords = np.hsplit(subwords, [next(length_cycle)])
        buckets, counts = np.unique(chunk[chunk != 0], return_counts=True)
        frequencies = (counts / counts.sum()).astype(np.float32)
        snippets.append(_Snippet(label, buckets, frequencies, int(counts.sum())))
    return snippets


def _train_sgd(
    snippets: list[_Snippet],
    num_languages: int,
    dimensions: int,
    epochs: int,
    learning_rate: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Minimise cross-entropy with per-snippet SGD, decaying the learning rate linearly to zero."""
    embeddings = np.zeros(((1 << _BUCKET_BITS) + 1, dimensions), np.float32)
    weights = rng.normal(0, dimensions**-0.5, (dimensions, num_languages)).astype(
        np.float32
    )
    order = rng.permutation(max(epochs * len(snippets), _MIN_UPDATES)) % len(snippets)
    for idx, lr in zip(order, np.linspace(learning_rate, 0, len(order)).tolist()):
        snippet = snippets[idx]
        vectors = embeddings.take(snippet.buckets, axis=0)
        mean = snippet.shares @ vectors
        error = _softmax(mean @ weights)
        error[snippet.label] -= 1
        embeddings[snippet.buckets] = vectors - snippet.shares[:, None] * (
            lr * weights @ error
        )
        # Normalise by the squared input norm so a mislabelled snippet can't destabilise training.
        weights -= mean[:, None] * (lr / (1 + mean @ mean) * error)
    return embeddings @ weights


def _calibrate(
    snippets: list[_Snippet], subword_scores: np.ndarray
) -> tuple[float, float]:
    """Grid-search for the `sharpness` and `half_length` that maximise the label likelihood."""
    scores = np.array(
        [snippet.shares @ subword_scores[snippet.buckets] for snippet in snippets]
    )
    sizes = np.array([snippet.size for snippet in snippets])[:, None]
    targets = np.eye(scores.shape[1])[[snippet.label for snippet in snippets]]
    # Smooth the labels with one pseudo-count to avoid overconfidence on an error-free sample.
    targets = (targets * len(snippets) + 1 / scores.shape[1]) / (len(snippets) + 1)

    def loss(params: tuple[float, float]) -> float:
        sharpness, half_length = params
        probabilities = _softmax(scores * sharpness * sizes / (sizes + half_length))
        return -(targets * np.log(probabilities + 1e-300)).sum()

    return min(
        product(np.geomspace(0.1, 10, 21).tolist(), (1, 10, 30, 100, 300)), key=loss
    )


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=-1, keepdims=True)
