"""Group near-duplicate embeddings using a spherical-cap filter join and exact cosine similarity.

Similar vectors share many filters, so a vector-level self-join would emit each pair many times,
and a large group of near-duplicates would produce a quadratic number of rows. Instead:

1. Exact duplicates collapse into one weighted *point*, which is list-decoded to its filters
   (`cap_filters`). Only filters that match more than one point are kept (`filter_join`).
2. A point's *home bucket* is its filter with the most matches, so a cluster spans one or a few
   buckets. The filter join yields each candidate bucket pair once. A single cosine prunes pairs
   too far apart to contain a link, so a chance collision adds no work for a large cluster.
3. Points in candidate bucket pairs are verified in bounded tiles, using double-precision matrix
   products that return counts and a spanning forest rather than individual pairs.

A bucket's *core* is the points within half the threshold angle of its first point (the pivot).
They are all linked by the triangle inequality, so a tight cluster of any size takes linear work.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    xxhash64,
)

from rotaledger.llm import arrays
from rotaledger.llm.cap_filters import CapFilters, CentredFilters, fit_filters
from rotaledger.llm.components import connected_components
from rotaledger.llm.filter_join import find_filter_collisions
from rotaledger.llm.frames import with_computed
from rotaledger.operators.joins import lookup
from rotaledger.session import force_skew_join_optimization, eager_shuffle_cleanup
from rotaledger.sources.folders import materialize, materialized

_VECTORS_PER_BATCH = 128
# Ensures that pairs near the threshold get the exact check despite rounding error in the angles.
_ANGLE_MARGIN = 1e-6

_IS_VALID_EMBEDDING = """forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))
    AND exists(embedding, x -> x != 0)"""
# 128-bit hash used as the lookup key in place of the full vector.
_DIGEST_EXPR = "struct(xxhash64(1, embedding) AS high, xxhash64(2, embedding) AS low)"


def find_near_duplicate_groups(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.99,
    tile_size: int = 512,
    sample_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`) row.

    Pairs below `min_cosine` are never linked. A pair at the threshold is found with probability
    `recall`, closer pairs with higher probability, and exact duplicates always. `component_id` is
    the lowest id in the connected component, and `kept` flags the rows with that id. The vectors'
    common direction is estimated from at most `sample_size` of them; it affects cost but not
    recall, and every row is indexed.

    Vectors that are null, empty or zero, or contain a null or non-finite value, get no links.
    Vectors of different lengths are never linked. Repeated rows count as exact duplicates, and
    null ids sort last. Other columns are ignored, and empty input gives empty output.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("need 0 < min_cosine <= 1 and 0 < recall < 1")
    force_skew_join_optimization(vectors.sparkSession)
    embeddings = vectors.select("vec_id", col("embedding").cast("array<double>"))
    with eager_shuffle_cleanup(vectors.sparkSession):
        points = materialize(
            embeddings.filter(_IS_VALID_EMBEDDING)
            .groupBy("embedding")
            .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
            .withColumns(
                {"point": monotonically_increasing_id(), "digest": expr(_DIGEST_EXPR)}
            )
        )
        collisions = _find_shared_filters(points, min_cosine, recall, sample_size, seed)
        with materialized(collisions) as matches:
            filter_counts = matches.groupBy("filter").agg(count("*").alias("crowd"))
            shared_filters = materialize(
                lookup(matches, filter_counts, ["filter"], "inner")
            )
        bucketed = materialize(_assign_home_buckets(points, shared_filters, min_cosine))
        bucket_pairs = _find_candidate_bucket_pairs(
            bucketed, shared_filters, min_cosine
        )
        verified_edges = _find_verified_edges(
            bucketed, bucket_pairs, min_cosine, tile_size
        )
        components = _assign_components(
            points, materialize(_build_core_edges(bucketed).unionByName(verified_edges))
        )

    digests = embeddings.selectExpr(
        "vec_id", f"if({_IS_VALID_EMBEDDING}, {_DIGEST_EXPR}, NULL) AS digest"
    )
    component_id = coalesce("component_id", "vec_id")
    return lookup(digests, components, ["digest"]).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _find_shared_filters(
    points: DataFrame, min_cosine: float, recall: float, sample_size: int, seed: int
) -> DataFrame:
    """Return the (`filter`, `point`) matches of filters that match more than one point.

    The filters are tuned for the points whose vector length occurs more than once.
    """
    length_counts = (
        points.groupBy(size("embedding").alias("length")).count().filter("count > 1")
    )
    n_points, max_length = (
        length_counts.agg(F.sum("count"), F.max("length")).fillna(1).first()
    )
    eligible = points.filter(size("embedding") <= max_length)
    sampled_points = eligible.filter(
        col("digest.high") % math.ceil(n_points / sample_size) == 0
    )
    [sample] = (
        sampled_points.orderBy("digest.low")
        .limit(sample_size)
        .select("embedding")
        .toArrow()
    )
    unit_vectors = _to_unit_vectors(sample.combine_chunks(), max_length)
    filters = fit_filters(unit_vectors, n_points, min_cosine, recall, seed)
    matcher = partial(_match_filters, filters, max_length)
    return find_filter_collisions(
        eligible.select("point", "embedding"), matcher, n_points * filters.codes
    )


def _assign_home_buckets(
    points: DataFrame, shared_filters: DataFrame, min_cosine: float
) -> DataFrame:
    """Return points that share a filter, with `home` bucket, `angle` to its `pivot`, and `in_core`."""
    home_buckets = shared_filters.groupBy("point").agg(
        expr("max(struct(crowd, filter)).filter AS home")
    )
    pivots = (
        home_buckets.groupBy("home")
        .agg(F.min("point").alias("point"))
        .join(points, "point")
    )
    pivots = pivots.selectExpr("home", "point AS pivot", "embedding AS centre")
    members = lookup(points.join(home_buckets, "point"), pivots, ["home"], "inner")
    with_angles = with_computed(
        members, struct("embedding", "centre"), _compute_angles, "angle double"
    )
    in_core = col("angle") <= math.acos(min_cosine) / 2 - _ANGLE_MARGIN
    return with_angles.withColumn("in_core", in_core).drop("first_id", "centre")


def _build_core_edges(bucketed: DataFrame) -> DataFrame:
    core_points = bucketed.filter("in_core")
    core_sizes = core_points.groupBy("home").agg(F.sum("copies").alias("vectors"))
    linked = lookup(core_points, core_sizes, ["home"], "inner").filter(
        "vectors > copies"
    )
    return linked.selectExpr("point", "vectors - copies AS links", "pivot AS relative")


def _find_candidate_bucket_pairs(
    bucketed: DataFrame, shared_filters: DataFrame, min_cosine: float
) -> DataFrame:
    """Return bucket pairs (`home`, `other_home`) that share a filter and are close enough to link."""
    filter_buckets = (
        shared_filters.join(bucketed, "point").select("filter", "home").distinct()
    )
    collisions = filter_buckets.join(
        filter_buckets.toDF("filter", "other_home"), "filter"
    ).filter("home < other_home")
    bucket_bounds = bucketed.groupBy("home").agg(
        min_by("embedding", "point").alias("centre"), F.max("angle").alias("radius")
    )
    pairs = _join_both_sides(
        collisions.select("home", "other_home").distinct(), bucket_bounds, ["home"]
    )
    with_angles = with_computed(
        pairs, struct("centre", "other_centre"), _compute_angles, "angle double"
    )
    min_angle = col("angle") - col("radius") - col("other_radius")
    candidates = with_angles.filter(min_angle <= math.acos(min_cosine) + _ANGLE_MARGIN)
    self_pairs = (
        bucketed.filter("NOT in_core")
        .selectExpr("home", "home AS other_home")
        .distinct()
    )
    return candidates.select("home", "other_home").union(self_pairs)


def _find_verified_edges(
    bucketed: DataFrame, bucket_pairs: DataFrame, min_cosine: float, tile_size: int
) -> DataFrame:
    """Return rows of a `point`, a partial `links` count, and a `relative` in the same component."""
    cell_pairs = (
        bucket_pairs.selectExpr("*", "explode(array(false, true)) AS in_core")
        .selectExpr("*", "explode(array(false, true)) AS other_in_core")
        .filter("home < other_home OR NOT in_core")
    )
    cell_key = ["home", "in_core"]
    tile_counts = bucketed.groupBy(*cell_key).agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    # Use a struct key: with separate columns, the task that joined a bucket would build all its tiles.
    tile_key = struct(*cell_key, pmod(xxhash64("point"), "tiles").alias("tile"))
    tiles = (
        lookup(bucketed, tile_counts, cell_key, "inner")
        .groupBy(tile_key.alias("address"))
        .agg(collect_list(struct("point", "copies", "embedding")).alias("members"))
        .select("address.*", "members")
    )
    # Pair tile ids first so that a large bucket's vectors never all land in one task.
    tile_ids = tile_counts.selectExpr(
        *cell_key, "explode(sequence(0, tiles - 1)) AS tile"
    )
    same_cell = "home = other_home AND in_core = other_in_core"
    tile_id_pairs = _join_both_sides(cell_pairs, tile_ids, cell_key).filter(
        f"NOT ({same_cell}) OR tile <= other_tile"
    )
    tile_pairs = _join_both_sides(tile_id_pairs, tiles, [*cell_key, "tile"]).selectExpr(
        "members", "other_members", f"{same_cell} AND tile = other_tile AS is_same"
    )
    verify = partial(_verify_tile_pairs, min_cosine=min_cosine)
    return tile_pairs.mapInArrow(verify, "point bigint, links bigint, relative bigint")


def _join_both_sides(
    pairs: DataFrame, attributes: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join `attributes` to both sides of `pairs`, prefixing right-side columns with `other_`."""
    right_attributes = attributes.toDF(
        *(f"other_{name}" for name in attributes.columns)
    )
    with_left = lookup(pairs, attributes, join_keys, "inner")
    return lookup(
        with_left, right_attributes, [f"other_{key}" for key in join_keys], "inner"
    )


def _assign_components(points: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each point's `digest` with the `n_links` and `component_id` of its vectors."""
    components = connected_components(edges, "point", "relative").withColumnRenamed(
        "node", "point"
    )
    link_counts = edges.groupBy("point").agg(F.sum("links").alias("links"))
    labelled = (
        points.join(link_counts, "point", "left")
        .join(components, "point", "left")
        .withColumn("component", coalesce("component", "point"))
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup(labelled, component_ids, ["component"], "inner").selectExpr(
        "digest", "copies - 1 + coalesce(links, 0) AS n_links", "component_id"
    )


def _to_scaled_matrix(
    vectors: pa.Array, width: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix and its row norms, scaled by powers of two to avoid overflow."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _to_unit_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    matrix, norms = _to_scaled_matrix(vectors, width)
    return matrix / norms[:, None]


def _match_filters(
    filters: CapFilters | CentredFilters, width: int, points: pa.RecordBatch
) -> np.ndarray:
    """Return filter matches as a two-row array of filter ids and point ids."""
    matches = []
    for start in range(0, len(points), _VECTORS_PER_BATCH):
        point_ids, vectors = points[start : start + _VECTORS_PER_BATCH].columns
        vector_idx, filter_ids = filters.decode(_to_unit_vectors(vectors, width))
        # Encode the length in the filter id so that vectors of different lengths never collide.
        filter_ids = (
            filter_ids * (width + 1) + vectors.value_lengths().to_numpy()[vector_idx]
        )
        matches.append([filter_ids, point_ids.to_numpy()[vector_idx]])
    return np.hstack(matches)


def _compute_angles(pairs: pa.StructArray) -> list[np.ndarray]:
    (left, left_norms), (right, right_norms) = map(_to_scaled_matrix, pairs.flatten())
    cosines = np.einsum("ij,ij->i", left, right) / (left_norms * right_norms)
    return [np.arccos(np.clip(cosines, -1, 1))]


def _verify_tile_pairs(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Compare tile pairs by exact cosine and aggregate each batch to one row per linked point."""
    for batch in batches:
        tiles = pa.concat_arrays([batch["members"], batch["other_members"]])
        point_ids, copies, embeddings = tiles.flatten().flatten()
        unique_ids, node_idx = np.unique(point_ids.to_numpy(), return_inverse=True)
        copies, (matrix, norms) = copies.to_numpy(), _to_scaled_matrix(embeddings)
        offsets = arrays.sizes_to_offsets(tiles.value_lengths().to_numpy()).tolist()
        tile_slices = [slice(start, end) for start, end in zip(offsets, offsets[1:])]

        link_counts = np.zeros(len(unique_ids), np.int64)
        forests = [np.zeros((2, 0), np.intp)]
        for left, right, is_same in zip(
            tile_slices, tile_slices[len(batch) :], batch["is_same"].to_pylist()
        ):
            adjacency = (
                matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
                >= min_cosine
            )
            if is_same:
                adjacency = np.triu(adjacency, 1)
            if adjacency.any():
                link_counts[node_idx[left]] += adjacency @ copies[right]
                link_counts[node_idx[right]] += copies[left] @ adjacency
                members = np.append(node_idx[left], node_idx[right])
                edges = np.array(adjacency.nonzero()) + [[0], [len(adjacency)]]
                forests.append(
                    [members, members[arrays.label_components(len(members), edges)]]
                )

        representatives = unique_ids[
            arrays.label_components(len(unique_ids), np.hstack(forests))
        ]
        result = {
            "point": unique_ids,
            "links": link_counts,
            "relative": representatives,
        }
        yield pa.record_batch(result).filter(link_counts > 0)
