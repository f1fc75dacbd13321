"""Task-local NumPy implementation of a hashed maximum-entropy language model.

The model uses a class-factored softmax, following Mikolov et al., "Strategies for training large
scale neural network language models" (2011). There is no vocabulary shortlist: every word, however
rare, is hashed in full to a *code*. The leading bits of a code encode the word's path through the
class hierarchy, so its probability factorises as

    P(class | history) * P(suffix | class, history) * P(seen in training | suffix)
        * P(group | suffix, history) * P(cell | group, history) * P(word | cell)

The suffix is a hash of the word's last bytes, and similar suffixes are clustered into a class. The
group and cell come from a hash of the whole word. Factors conditioned on the history are softmaxes
over sums of hashed n-gram and skip-gram features. The last factor is the word's share of its cell's
discounted count, and is 1 unless hashes collide. Out-of-vocabulary (OOV) words are modelled as one
event per suffix, which receives the probability mass freed by discounting.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rotaledger.llm import arrays

# Words are never empty, so the empty string is a safe end-of-text sentinel. Its code is 0.
END_OF_TEXT = ""

# Number of leading bits of a code that identify its class, suffix, cell and full word.
CLASS, ENDING, CELL, WORD = 5, 10, 20, 32
CHOICES = 1 << CLASS

# Feature templates per softmax level. Each maps a lag to the number of leading code bits it uses.
BIGRAM = {1: WORD}
SKIP_BIGRAM = {2: WORD}
TRIGRAM = {1: WORD, 2: WORD}
FEATURES = (
    (BIGRAM, SKIP_BIGRAM, {1: ENDING}, {1: CLASS, 2: CLASS}, {3: CLASS, 4: CLASS}),
    (BIGRAM, {1: CLASS, 2: CLASS}),
    (BIGRAM, TRIGRAM),
    (BIGRAM,),
)

# Absolute discount subtracted from each word's count, and the extra OOV pseudocount per suffix.
DISCOUNT = 0.7
UNSEEN_COUNT = 0.5

_ENDING_BYTES = 3
_EMPTY_MASS = 1e-12
_TOKENS_PER_BATCH = 2048


def encode_words(words: pa.Array) -> np.ndarray:
    """Hash each word to its raw code, before suffixes are reordered by class."""
    data, offsets = arrays.to_byte_buffers(words)
    sizes = np.diff(offsets)
    windows = arrays.eight_byte_windows(data)
    last_windows = windows[offsets[1:]]
    suffix_hashes, word_hashes = (
        arrays.splitmix64(
            last_windows >> (64 - 8 * np.clip(sizes, 1, max_bytes)).astype(np.uint64)
        )
        for max_bytes in (_ENDING_BYTES, 8)
    )
    long_idx = np.flatnonzero(sizes > 8)
    n_blocks = (sizes[long_idx] - 1) // 8
    block_numbers = arrays.ragged_range(np.zeros_like(long_idx), n_blocks) + 1
    blocks = windows[
        np.repeat(offsets[long_idx], n_blocks) + 8 * block_numbers
    ] + block_numbers.view(np.uint64)
    word_hashes[long_idx] += arrays.segment_sum(
        arrays.splitmix64(blocks), arrays.sizes_to_offsets(n_blocks), np.uint64
    )
    codes = (
        suffix_hashes >> 64 - ENDING << WORD - ENDING
        | word_hashes >> 64 - WORD + ENDING
    )
    return codes.astype(np.uint32) * (sizes > 0)


def encode_texts(words: pa.Array, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the word codes with an end-of-text code after each text, and the updated offsets."""
    return np.insert(encode_words(words), offsets[1:], 0), offsets + np.arange(
        len(offsets)
    )


@dataclass(frozen=True)
class FactoredSoftmax:
    """A class hierarchy and the layout of its hashed feature tables.

    Feature weights are passed in already exponentiated, as `factors`, so evaluating a softmax
    needs only multiplications. Their axes are (feature, hash bucket, choice).
    """

    # Index of each suffix after reordering by class.
    places: np.ndarray
    # Per softmax level, the corpus count of each choice given its path prefix. Acts as the bias.
    masses: list[np.ndarray]
    # OOV probability of each suffix, in class order.
    novelty: np.ndarray
    buckets: int

    @classmethod
    def induced(
        cls,
        context_counts: np.ndarray,
        token_counts: np.ndarray,
        distinct_counts: np.ndarray,
        buckets: int,
    ) -> "FactoredSoftmax":
        """Cluster suffixes into classes, given each cell's token count and distinct word count.

        `context_counts` holds, for each suffix, the counts of the hashed suffixes that precede it.
        Suffixes are recursively bisected along the first principal component of these profiles.
        """
        profiles = np.sqrt(
            context_counts / np.maximum(context_counts.sum(axis=1, keepdims=True), 1)
        )

        def order_by_bisection(members: np.ndarray) -> np.ndarray:
            if len(members) == CHOICES:
                return members
            centred = profiles[members] - profiles[members].mean(axis=0)
            principal_axis = np.linalg.svd(centred, full_matrices=False).Vh[0]
            halves = np.split(
                members[np.argsort(centred @ principal_axis, kind="stable")], 2
            )
            return np.concatenate(list(map(order_by_bisection, halves)))

        order = order_by_bisection(np.arange(len(context_counts)))
        token_counts, distinct_counts = (
            counts.reshape(len(order), -1)[order]
            for counts in (token_counts, distinct_counts)
        )
        suffix_masses = token_counts.sum(axis=1) + UNSEEN_COUNT
        cell_masses = np.maximum(token_counts - DISCOUNT * distinct_counts, _EMPTY_MASS)
        masses = [
            leaf_masses.reshape(CHOICES**level, CHOICES, -1)
            .sum(axis=2)
            .astype(np.float32)
            for level, leaf_masses in enumerate(
                [suffix_masses, suffix_masses, cell_masses, cell_masses]
            )
        ]
        oov_probs = (
            DISCOUNT * distinct_counts.sum(axis=1) + UNSEEN_COUNT
        ) / suffix_masses
        return cls(np.argsort(order).astype(np.uint64), masses, oov_probs, buckets)

    @property
    def shape(self) -> tuple[int, int, int]:
        """The shape of the weights."""
        return sum(map(len, FEATURES)), self.buckets, CHOICES

    def paths(self, codes: np.ndarray) -> np.ndarray:
        """Convert codes to hierarchy paths by remapping their suffix bits to class order."""
        return self.places[codes >> WORD - ENDING] << WORD - ENDING | codes % (
            1 << WORD - ENDING
        )

    def log10_probabilities(
        self, factors: np.ndarray, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's OOV log probability and its in-vocabulary adjustment.

        Both are conditioned on the preceding tokens in the same text. To score an in-vocabulary
        word, add the two values and the log of the word's discounted count.
        """
        paths = self.paths(codes)
        probabilities = np.ones((2, len(codes)))
        for level, batch, _, labels, scores in self._softmaxes(factors, paths, offsets):
            label_scores = scores.take(np.arange(0, scores.size, CHOICES) + labels)
            probabilities[level // 2, batch] *= label_scores / np.einsum(
                "ij->i", scores
            )
        suffix_probs, cell_probs = probabilities
        oov_probs = self.novelty.take((paths >> WORD - ENDING).view(np.int64))
        cell_masses = self.masses[-1].take((paths >> WORD - CELL).view(np.int64))
        in_vocab_odds = np.maximum(1 / oov_probs - 1, _EMPTY_MASS)
        return np.log10(suffix_probs * oov_probs), np.log10(
            in_vocab_odds * cell_probs / cell_masses
        )

    def add_feature_counts(
        self,
        counts: np.ndarray,
        factors: np.ndarray,
        codes: np.ndarray,
        offsets: np.ndarray,
        seeds: np.ndarray,
    ) -> None:
        """Accumulate each weight's observed and model-sampled feature counts into `counts`.

        Their difference, `counts[..., 0] - counts[..., 1]`, is an unbiased estimate of the
        gradient. Sampling depends only on each text's seed, and integer sums are order-independent,
        so training is exactly reproducible under any partitioning.
        """
        rng_state = arrays.splitmix64(
            arrays.ragged_range(seeds, np.diff(offsets)).view(np.uint64)
        )
        for _, batch, rows, labels, scores in self._softmaxes(
            factors, self.paths(codes), offsets
        ):
            rng_state[batch] = arrays.splitmix64(rng_state[batch])
            cumulative = scores.T.copy()
            for choice in range(1, CHOICES):
                cumulative[choice] += cumulative[choice - 1]
            thresholds = (
                (rng_state[batch] >> 40).astype(np.float32)
                * np.float32(2**-24)
                * cumulative[-1]
            )
            samples = (cumulative[:-1] <= thresholds).sum(axis=0, dtype=np.uint8)
            flat_idx = rows * (2 * CHOICES) + np.array(
                [[2 * labels], [2 * samples + 1]]
            )
            np.add.at(counts.reshape(-1), flat_idx.ravel(), counts.dtype.type(1))

    def _softmaxes(
        self, factors: np.ndarray, paths: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (level, token slice, active weight rows, labels, unnormalised scores) per batch."""
        table = factors.reshape(-1, CHOICES)
        row_offset = 0
        lags = {lag for level in FEATURES for feature in level for lag in feature}
        history = {lag: lag_codes(paths, offsets, lag) for lag in lags}
        for level, (features, masses) in enumerate(zip(FEATURES, self.masses)):
            prefixes = paths >> WORD - CLASS * level
            labels = (paths >> WORD - CLASS * (level + 1) & CHOICES - 1).view(np.int64)
            rows = np.empty((len(features), len(paths)), np.int64)
            for out_rows, feature in zip(rows, features):
                hashes = (prefixes + 1) * arrays.GOLDEN_RATIO_64
                for lag, bits in feature.items():
                    hashes = (
                        hashes ^ history[lag] >> WORD - bits
                    ) * arrays.GOLDEN_RATIO_64
                out_rows[:] = ((hashes >> 32) * self.buckets >> 32) + row_offset
                row_offset += self.buckets
            for start in range(0, len(paths), _TOKENS_PER_BATCH):
                batch = slice(start, start + _TOKENS_PER_BATCH)
                scores = masses.take(prefixes[batch].view(np.int64), axis=0)
                for feature_rows in rows[:, batch]:
                    scores *= table.take(feature_rows, axis=0)
                yield level, batch, rows[:, batch], labels[batch], scores


def lag_codes(codes: np.ndarray, offsets: np.ndarray, lag: int) -> np.ndarray:
    """Return the code `lag` positions before each token, or 0 before the start of its text."""
    lagged = np.roll(codes, lag)
    lagged[arrays.ragged_range(offsets[:-1], np.minimum(np.diff(offsets), lag))] = 0
    return lagged
