"""Retrieve a shard's top-k documents for a batch of queries, using blocked posting lists.

The blocks follow Bruch et al., "Efficient inverted indexes for approximate retrieval over learned
sparse representations" (2024): each list's documents are clustered by similarity, and each cluster
is summarized by the elementwise maximum of its vectors. Here, lists and summaries are never pruned
or quantized, so a query's dot product with a summary is an upper bound on every score in the block
and the result is exact.

Exact per-list summaries would need storage quadratic in document length. The stored blocks of all
lists therefore use one clustering of the shard (`order_by_cluster`) and share its summaries. The
remaining candidates are reclustered per list (`Blocks`) to get tighter bounds.

Lists are traversed from the rarest term to the most frequent. A query thus visits each document in
the list of their rarest shared term, so that list's summaries can omit all rarer terms.
"""

from dataclasses import dataclass

import numpy as np

from rotaledger.llm import arrays

# Number of consecutive documents per cluster in the output of `order_by_cluster`.
CLUSTER_SIZE = 8

_SKETCH_WIDTH = 64
_SPLIT_STEPS = 3
# Distance between documents when one has twice as many terms, relative to unit-length sketches.
_DOUBLING_DISTANCE = 0.25


def order_by_cluster(
    term_ids: np.ndarray, doc_ids: np.ndarray, n_docs: int
) -> np.ndarray:
    """Order the documents of these postings so that similar ones share a cluster.

    Each round bisects all segments at once, splitting each along the direction between the
    centroids of its two sides.
    """
    sketches = _build_sketches(term_ids, doc_ids, n_docs)
    order = np.arange(n_docs)
    offsets = np.array([0, n_docs])
    while (sizes := np.diff(offsets)).max() > CLUSTER_SIZE:
        segment_ids = arrays.offsets_to_segment_ids(offsets)
        centroids = arrays.segment_sum(sketches[order], offsets, float) / sizes[:, None]
        centred = sketches[order] - centroids[segment_ids]
        projections = centred.sum(axis=1)
        for _ in range(_SPLIT_STEPS):
            directions = arrays.segment_sum(
                centred * np.sign(projections)[:, None], offsets, float
            )
            projections = np.einsum("ij,ij->i", centred, directions[segment_ids])
        order = order[np.lexsort([projections, segment_ids])]
        cluster_counts = -(-sizes // CLUSTER_SIZE)
        offsets = np.union1d(offsets, offsets[:-1] + cluster_counts // 2 * CLUSTER_SIZE)
    return order


def _build_sketches(
    term_ids: np.ndarray, doc_ids: np.ndarray, n_docs: int
) -> np.ndarray:
    """Build a unit vector per document by signed feature hashing, and append its log term count."""
    hashes = arrays.splitmix64(np.arange(term_ids.max(initial=0) + 1, dtype=np.uint64))
    bin_ids = (hashes % (2 * _SKETCH_WIDTH)).astype(np.intp)[
        term_ids
    ] + doc_ids * 2 * _SKETCH_WIDTH
    counts = np.bincount(bin_ids, minlength=n_docs * 2 * _SKETCH_WIDTH).reshape(
        n_docs, 2, -1
    )
    signed_counts = counts[:, 0] - counts[:, 1]
    unit_vectors = signed_counts / np.linalg.norm(
        signed_counts, axis=1, keepdims=True
    ).clip(1)
    return np.column_stack(
        [unit_vectors, _DOUBLING_DISTANCE * np.log2(1 + counts.sum(axis=(1, 2)))]
    )


@dataclass(frozen=True)
class Blocks:
    """A clustered posting list, with a block label per document and a summary per block."""

    labels: np.ndarray
    summaries: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, weights: np.ndarray, block_size: int) -> "Blocks":
        """Use every `block_size`-th document as a centroid and assign documents to the nearest one."""
        if len(vectors) <= block_size:
            return cls(
                np.zeros(len(vectors), np.intp), vectors.max(axis=0, keepdims=True)
            )
        weighted = np.multiply(vectors, weights, dtype=np.float32)
        centroids = weighted[::block_size]
        nearest = (weighted @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(
            axis=1
        )
        order = np.argsort(nearest, kind="stable")
        block_starts = np.flatnonzero(arrays.run_start_mask(nearest[order]))
        labels = nearest[order[block_starts]].searchsorted(nearest)
        return cls(labels, np.maximum.reduceat(vectors[order], block_starts))


class TopKCollector:
    """Track each query's top `count` documents and the score threshold (`floors`) for new ones.

    Ties go to the lower document id, so a score equal to the threshold can still qualify.
    """

    def __init__(self, thresholds: np.ndarray, count: int) -> None:
        self.floors, self.count = thresholds.copy(), count
        self.docs = [np.zeros(0, np.int64)] * len(thresholds)
        self.scores = [np.zeros(0, np.int64)] * len(thresholds)

    def offer(self, query: int, docs: np.ndarray, scores: np.ndarray) -> None:
        """Merge scored documents into a query's top-k and update its threshold."""
        meets_threshold = scores >= self.floors[query]
        if not meets_threshold.any():
            return
        docs = np.concatenate([self.docs[query], docs[meets_threshold]])
        scores = np.concatenate([self.scores[query], scores[meets_threshold]])
        top_idx = np.lexsort([docs, -scores])[: self.count]
        self.docs[query], self.scores[query] = docs[top_idx], scores[top_idx]
        if len(top_idx) == self.count:
            self.floors[query] = scores[top_idx[-1]]

    def may_enter(
        self, summaries: np.ndarray, weights: np.ndarray, query_mask: np.ndarray
    ) -> np.ndarray:
        """Check, per query and column of `summaries`, whether the upper bound meets the threshold."""
        upper_bounds = [
            weights[terms] @ summaries[terms]
            for terms in map(np.flatnonzero, query_mask)
        ]
        return np.array(upper_bounds) >= self.floors[:, None]


def search_posting_lists(
    collector: TopKCollector,
    docs: np.ndarray,
    impacts: np.ndarray,
    weights: np.ndarray,
    query_mask: np.ndarray,
    block_size: int,
    is_candidate: np.ndarray | bool = True,
) -> None:
    """Score and collect the `docs` in blocks whose upper bound meets a query's threshold.

    `impacts` has shape (terms, documents) and `query_mask` has shape (queries, terms), with the
    most frequent term first. `is_candidate` has shape (queries, documents) and is false where a
    stored summary has already pruned the document.
    """
    # Shard-level maxima bound every block summary, so if they miss the threshold, all blocks do.
    upper_bounds = np.cumsum(query_mask * (weights * impacts.max(axis=1)), axis=1)
    is_unvisited = np.full((len(query_mask), len(docs)), is_candidate)
    for term in reversed(range(len(weights))):
        active_queries = np.flatnonzero(
            query_mask[:, term] & (upper_bounds[:, term] >= collector.floors)
        )
        if not len(active_queries):
            continue
        postings = np.flatnonzero(
            (impacts[term] > 0) & is_unvisited[active_queries].any(axis=0)
        )
        if not len(postings):
            continue
        active_terms = np.flatnonzero(
            query_mask[active_queries, : term + 1].any(axis=0)
        )
        vectors = impacts[active_terms, postings[:, None]]
        blocks = Blocks.of(vectors, weights[active_terms], block_size)
        for query in active_queries:
            query_weights = weights[active_terms] * query_mask[query, active_terms]
            is_competitive = blocks.summaries @ query_weights >= collector.floors[query]
            if is_competitive.any():
                should_score = (
                    is_competitive[blocks.labels] & is_unvisited[query, postings]
                )
                collector.offer(
                    query,
                    docs[postings[should_score]],
                    vectors[should_score] @ query_weights,
                )
            is_unvisited[query, postings] = False
