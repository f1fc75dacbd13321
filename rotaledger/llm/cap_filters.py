"""Spherical-cap filters from random product codes.

Based on Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching with
applications to lattice sieving" (2016). A filter is a direction, and a unit vector passes it if
their inner product is at least `height`. A code's directions are all concatenations of one random
subword per block of rotated coordinates. This structure lets list decoding find every matching
filter, out of billions, in time proportional to the number of matches.

Rotation matrices are not stored. All codes share a few rounds of random sign flips and Hartley
transforms, which spread a vector evenly over its coordinates. Each code then applies its own signed
permutation derived from the seed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from rotaledger.llm import arrays

_MIN_WIDTH = 64
_BITS_PER_BLOCK = 9
# A code has this many directions per vector, so that unrelated vectors rarely collide.
_DIRECTIONS_PER_VECTOR = 256
_MIXING_ROUNDS = 3
_CODES_PER_BATCH = 16
_TRIAL_PAIRS = 128
_TRIAL_COLLISIONS = 200
_MIN_RECALL_PER_CODE = 0.001

# Vectors have a dominant direction if their median cosine similarity to the mean is at least this.
_AXIS_ALIGNMENT_THRESHOLD = 0.3
# Vectors are polar if they lie so near that axis that a similar pair's residuals may fall below
# this cosine similarity.
_MIN_RESIDUAL_COSINE = 0.6
_POLAR_FRACTION = 0.01


@dataclass(frozen=True)
class CapFilters:
    """A set of `codes` product codes, each with its own random rotation.

    All codes share `subwords`, which has shape (block, width, word).
    """

    subwords: np.ndarray
    height: float
    codes: int
    seed: int

    @classmethod
    def random(cls, dimensions: int, bits: int, codes: int, seed: int) -> "CapFilters":
        """Generate codes of about `2 ** bits` directions; a vector passes about one per code."""
        num_blocks = math.ceil(bits / _BITS_PER_BLOCK)
        num_words = math.ceil(2 ** (bits / num_blocks))
        width = num_blocks * math.ceil(max(dimensions, _MIN_WIDTH) / num_blocks)
        subwords = np.random.default_rng(seed).normal(
            size=(num_blocks, width // num_blocks, num_words)
        )
        subwords /= np.linalg.norm(subwords, axis=1, keepdims=True) * math.sqrt(
            num_blocks
        )
        return cls(
            subwords.astype(np.float32),
            _cap_height(width, 1 / num_words**num_blocks),
            codes,
            seed,
        )

    @classmethod
    def tuned(
        cls,
        num_vectors: int,
        dimensions: int,
        min_cosine: float,
        recall: float,
        seed: int,
    ) -> "CapFilters":
        """Generate enough codes for a pair at `min_cosine` to collide with probability `recall`.

        Random rotations make this probability data-independent, so it is estimated on random pairs.
        """
        for bits in range(
            math.ceil(math.log2(max(num_vectors, 1) * _DIRECTIONS_PER_VECTOR)), 2, -1
        ):
            filters = cls.random(dimensions, bits, _CODES_PER_BATCH, seed)
            if (
                collision_prob := filters._chance_to_meet(min_cosine)
            ) >= _MIN_RECALL_PER_CODE:
                break
        codes = math.ceil(
            math.log1p(-recall) / math.log1p(-min(collision_prob, recall))
        )
        return replace(filters, codes=codes)

    @property
    def width(self) -> int:
        """The vector length after zero-padding."""
        return self.subwords.shape[0] * self.subwords.shape[1]

    def rotated(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the rotated vectors for each batch of codes, with shape (vector, code, width)."""
        rng = np.random.default_rng([self.seed, 1])
        mixed = np.pad(unit_vectors, [(0, 0), (0, self.width - unit_vectors.shape[1])])
        for signs in rng.choice([-1, 1], (_MIXING_ROUNDS, self.width)):
            spectrum = np.fft.fft(mixed * signs, norm="ortho")
            mixed = spectrum.real - spectrum.imag
        signed = np.hstack([mixed, -mixed]).astype(np.float32)
        for batch_start in range(0, self.codes, _CODES_PER_BATCH):
            shape = min(_CODES_PER_BATCH, self.codes - batch_start), self.width
            permutations = rng.permuted(
                np.broadcast_to(np.arange(self.width), shape), axis=1
            )
            yield signed.take(
                permutations + self.width * rng.integers(2, size=shape), axis=1
            )

    def decode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return all filters each unit vector passes, as two rows: vector indices and filter IDs.

        A filter ID modulo `codes` is the index of its code.
        """
        matches = []
        for batch_idx, rotated in enumerate(self.rotated(unit_vectors)):
            rows, direction_ids = self._directions_within_cap(
                rotated.reshape(-1, self.width)
            )
            vector_idx, code_idx = np.divmod(rows, rotated.shape[1])
            matches.append(
                [
                    vector_idx,
                    direction_ids * self.codes
                    + batch_idx * _CODES_PER_BATCH
                    + code_idx,
                ]
            )
        return np.hstack(matches)

    def _directions_within_cap(
        self, rotated: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and direction IDs whose inner product is at least `height`.

        List decoding builds each direction block by block. A subword's cost is the gap between its
        score and the block's best. A partial direction is pruned once its total cost exceeds the
        vector's slack.
        """
        num_blocks, block_width, num_words = self.subwords.shape
        scores = (
            rotated.reshape(len(rotated), num_blocks, block_width).swapaxes(0, 1)
            @ self.subwords
        )
        best_scores = scores.max(axis=2)
        slack = best_scores.sum(axis=0) - np.float32(self.height)

        candidates = np.flatnonzero(slack >= 0)
        slack = budget = slack[candidates]
        rows, direction_ids = np.arange(len(candidates)), np.zeros(
            len(candidates), np.int64
        )
        for block_scores, block_best in zip(scores, best_scores):
            costs = block_best[candidates, None] - block_scores[candidates]
            viable_rows, viable_words = np.divmod(
                np.flatnonzero(costs <= slack[:, None]), num_words
            )
            starts = viable_rows.searchsorted(rows)
            sizes = viable_rows.searchsorted(rows, "right") - starts
            word_idx = viable_words[arrays.ragged_range(starts, sizes)]
            rows = np.repeat(rows, sizes)
            budget = np.repeat(budget, sizes) - costs[rows, word_idx]
            direction_ids = np.repeat(direction_ids, sizes) * num_words + word_idx
            rows, direction_ids, budget = (
                x[budget >= 0] for x in (rows, direction_ids, budget)
            )
        return candidates[rows], direction_ids

    def _chance_to_meet(self, cosine: float) -> float:
        rng = np.random.default_rng([self.seed, 2])
        collisions = 0
        trials = 0
        while (
            collisions < _TRIAL_COLLISIONS
            and trials < _TRIAL_COLLISIONS / _MIN_RECALL_PER_CODE
        ):
            planes = rng.normal(size=(_TRIAL_PAIRS, self.width, 2))
            left, orthogonal = np.linalg.qr(planes).Q.transpose(2, 0, 1)
            right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
            hits = [set(zip(*self.decode(side).tolist())) for side in (left, right)]
            collisions += len(
                {
                    (pair, filter_id % self.codes)
                    for pair, filter_id in hits[0] & hits[1]
                }
            )
            trials += _TRIAL_PAIRS * self.codes
        return collisions / trials


@dataclass(frozen=True)
class CentredFilters:
    """Filters for vectors with a dominant direction, as is typical of real embeddings.

    Such vectors would concentrate in the few caps around `axis`, so the `across` filters use only
    the residual orthogonal to it. For a vector at angle t from the axis and a neighbour within
    angle a, the residuals are within asin(sin a / sin t), and `across` is tuned for that bound.
    The bound fails only when both vectors are *polar*, with sin t below `polar_sine`. These few
    also go through the `plain` filters unchanged, so recall does not depend on the choice of axis.
    """

    axis: np.ndarray
    polar_sine: float
    across: CapFilters
    plain: CapFilters

    @property
    def codes(self) -> int:
        """The number of codes for a non-polar vector, which passes about one filter per code."""
        return self.across.codes

    def decode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return all filters each unit vector passes, as two rows: vector indices and filter IDs."""
        residuals = unit_vectors - np.outer(unit_vectors @ self.axis, self.axis)
        sines = np.linalg.norm(residuals, axis=1, keepdims=True)
        vector_idx, filter_ids = self.across.decode(residuals / sines.clip(1e-12))
        polar_idx = np.flatnonzero(sines < self.polar_sine)
        plain_rows, plain_ids = self.plain.decode(unit_vectors[polar_idx])
        return np.hstack(
            [[vector_idx, 2 * filter_ids], [polar_idx[plain_rows], 2 * plain_ids + 1]]
        )


def fit_filters(
    sample: np.ndarray, num_vectors: int, min_cosine: float, recall: float, seed: int
) -> CapFilters | CentredFilters:
    """Fit filters for `num_vectors` unit vectors distributed like `sample`, centring if useful."""
    plain = CapFilters.tuned(num_vectors, sample.shape[1], min_cosine, recall, seed)
    total = sample.sum(axis=0)
    if not total.any():
        return plain
    axis = total / np.linalg.norm(total)
    cosines = sample @ axis
    max_pair_sine = math.sqrt(1 - min_cosine**2)
    sines = np.sqrt(1 - cosines.clip(-1, 1) ** 2)
    min_sine = max_pair_sine / math.sqrt(1 - _MIN_RESIDUAL_COSINE**2)
    polar_sine = max(float(np.quantile(sines, _POLAR_FRACTION)), min_sine, 1e-6)
    if np.median(cosines) < _AXIS_ALIGNMENT_THRESHOLD or np.median(sines) <= polar_sine:
        return plain
    residual_cosine = math.sqrt(1 - (max_pair_sine / polar_sine) ** 2)
    residual_filters = CapFilters.tuned(
        num_vectors, sample.shape[1], residual_cosine, recall, seed + 1
    )
    return CentredFilters(axis, polar_sine, residual_filters, plain)


def _cap_height(dimensions: int, fraction: float) -> float:
    """Return the inner product threshold of a cap that covers `fraction` of the unit sphere."""
    heights = np.linspace(1, -1, 20_001)
    area = np.cumsum((1 - heights**2) ** ((dimensions - 3) / 2))
    return float(heights[area.searchsorted(fraction * area[-1])])
