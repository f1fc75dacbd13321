"""A linear-chain conditional random field over tokens with a fixed number of indexed features."""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from rotaledger.llm import arrays

_FORBIDDEN_SCORE = np.float32(-1e9)


@dataclass(frozen=True)
class LinearChainCrf:
    """A CRF with a weight per (feature, tag) and a transition score per pair of consecutive tags.

    Features are passed as a matrix with one row per template and one column per token. Every
    sequence uses tag 0 as its start and end state.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        offsets: np.ndarray,
        shape: tuple[int, int],
        rng: np.random.Generator,
        forbidden_pairs: Iterable[tuple[int, int]] = (),
        epochs: int = 5,
        batch_size: int = 64,
        learning_rate: float = 0.3,
        min_count: int = 6,
    ) -> "LinearChainCrf":
        """Fit by maximum likelihood using AdaGrad. `shape` is (number of features, number of tags).

        Features seen fewer than `min_count` times are treated as noise and are not trained. Each
        (feature, tag) in `forbidden_pairs` prevents tokens with that feature from getting that tag.
        """
        model = cls(
            np.zeros(shape, np.float32), np.zeros((shape[1], shape[1]), np.float32)
        )
        for feature, tag in forbidden_pairs:
            model.weights[feature, tag] = _FORBIDDEN_SCORE
        # Initialise the squared-gradient accumulators to 1 to keep rare features' weights small.
        weight_accum = np.ones(shape)
        transition_accum = np.ones_like(model.transitions)
        weight_accum[np.bincount(features.ravel(), minlength=shape[0]) < min_count] = (
            np.inf
        )
        sizes = np.diff(offsets)
        by_size = np.argsort(sizes, kind="stable")[np.count_nonzero(sizes == 0) :]
        batches = np.array_split(by_size, math.ceil(len(by_size) / batch_size))
        for batch_idx in rng.permutation(epochs * len(batches)) % len(batches):
            batch = batches[batch_idx]
            token_idx = arrays.ragged_range(offsets[batch], sizes[batch])
            batch_features = features[:, token_idx]
            errors, transition_errors = model._errors(
                batch_features, tags[token_idx], sizes[batch]
            )

            feature_ids, inverse = np.unique(
                batch_features.ravel(), return_inverse=True
            )
            gradient = np.transpose(
                [
                    np.bincount(inverse, np.tile(e, len(batch_features)))
                    for e in errors.T
                ]
            )
            weight_accum[feature_ids] += gradient**2
            model.weights[feature_ids] += (
                learning_rate * gradient / np.sqrt(weight_accum[feature_ids])
            )
            transition_accum += transition_errors**2
            model.transitions[:] += (
                learning_rate * transition_errors / np.sqrt(transition_accum)
            )
        return model

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score for each token and tag."""
        scores = self.weights.take(features[0], axis=0)
        for template in features[1:]:
            scores += self.weights.take(template, axis=0)
        return scores

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely tags, chaining all sequences with separators forced to tag 0."""
        ends = offsets[1:]
        chain = np.insert(
            self.emissions(features),
            ends,
            _forced_tag_scores(0, len(self.transitions)),
            axis=0,
        )
        return np.delete(viterbi(chain, self.transitions), ends + np.arange(len(ends)))

    def _errors(
        self, features: np.ndarray, tags: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute observed minus expected counts using the forward-backward algorithm.

        Returns the tag errors per token and the transition errors summed over the batch.
        """
        num_tags = len(self.transitions)
        # Pad sequences to equal length with tag 0 on both sides. Padding cancels in the difference.
        steps = np.arange(sizes.max() + 2)
        is_token = (steps > 0) & (steps <= sizes[:, None])
        observed = np.zeros((*is_token.shape, num_tags))
        observed[..., 0] = 1
        potentials = observed.copy()
        observed[is_token] = np.eye(num_tags)[tags]
        potentials[is_token] = np.exp(self.emissions(features).astype(np.float64))
        exp_transitions = np.exp(self.transitions.astype(np.float64))

        forward = potentials.copy()
        backward = potentials.copy()
        for step in steps[1:]:
            forward[:, step] = _normalise_rows(
                forward[:, step - 1] @ exp_transitions * potentials[:, step]
            )
            backward[:, -1 - step] = _normalise_rows(
                backward[:, -step] @ exp_transitions.T * potentials[:, -1 - step]
            )
        pair_marginals = (
            forward[:, :-1, :, None] * exp_transitions * backward[:, 1:, None, :]
        )
        pair_marginals /= pair_marginals.sum(axis=(2, 3), keepdims=True)
        errors = observed[:, :-1, :, None] * observed[:, 1:, None, :] - pair_marginals
        return errors.sum(axis=2)[is_token[:, 1:]], errors.sum(axis=(0, 1))


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the most likely tags for one sequence, with tag 0 as the start and end state.

    A per-token loop would be slow in NumPy, so the sequence is split into chunks and vectorised
    across them. The first pass scores each chunk for every entry and exit tag, which determines the
    tags at chunk boundaries. A second pass and the backtrace fill in the rest. The result is exact.
    """
    num_tokens, num_tags = emissions.shape
    chunk_size = math.isqrt(num_tokens) // 2 + 1
    num_chunks = num_tokens // chunk_size + 1
    padding = np.tile(
        _forced_tag_scores(0, num_tags), (num_chunks * chunk_size - num_tokens, 1)
    )
    # Scores relative to staying in tag 0 remain small enough for single precision.
    rel_transitions = (transitions - transitions[0, 0])[:, :, None]
    step_emissions = np.vstack([emissions - emissions[:, :1], padding]).reshape(
        num_chunks, chunk_size, num_tags
    )
    step_emissions = np.ascontiguousarray(step_emissions.transpose(1, 2, 0))

    def advance_scores(scores: np.ndarray, emission: np.ndarray) -> np.ndarray:
        return (scores[..., :, None, :] + rel_transitions).max(axis=-3) + emission

    chunk_scores = _forced_tag_scores(np.arange(num_tags), num_tags)[:, :, None]
    for emission in step_emissions:
        chunk_scores = advance_scores(chunk_scores, emission)
    boundary_tags = _find_best_path(chunk_scores.transpose(2, 0, 1))

    scores = [_forced_tag_scores(boundary_tags[:-1], num_tags).T]
    for emission in step_emissions[:-1]:
        scores.append(advance_scores(scores[-1], emission))
    tags = np.empty((chunk_size, num_chunks), np.int8)
    tags[-1] = boundary_tags[1:]
    for step in range(chunk_size - 1, 0, -1):
        tags[step - 1] = (scores[step] + rel_transitions[:, tags[step], 0]).argmax(
            axis=0
        )
    return tags.T.ravel()[:num_tokens]


def _find_best_path(chunk_scores: np.ndarray) -> np.ndarray:
    """Return the best path from tag 0 to tag 0, given scores by (chunk, entry tag, exit tag)."""
    scores = [_forced_tag_scores(0, chunk_scores.shape[1]).astype(np.float64)]
    for chunk in chunk_scores:
        scores.append((scores[-1][:, None] + chunk).max(axis=0))
    backpointers = (
        (np.array(scores[:-1])[:, :, None] + chunk_scores).argmax(axis=1).tolist()
    )
    path = [0]
    for previous_tags in reversed(backpointers):
        path.append(previous_tags[path[-1]])
    return np.array(path[::-1])


def _forced_tag_scores(tags: np.ndarray | int, num_tags: int) -> np.ndarray:
    """Return scores that forbid every tag except the given one."""
    return np.where(np.eye(num_tags, dtype=bool), np.float32(0), _FORBIDDEN_SCORE)[tags]


def _normalise_rows(potentials: np.ndarray) -> np.ndarray:
    return potentials / potentials.sum(axis=1, keepdims=True)
