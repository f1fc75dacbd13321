"""Member segmentation by payment behavior."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, collect_set, count, count_if, expr, struct

from rotaledger.defaults import CUTOFF
from rotaledger.functions.dates import DateLike, is_on_or_before
from rotaledger.ledger.dues import dues, is_paid_within
from rotaledger.plans.models.training import with_features
from rotaledger.sources.folders import materialize, create_scratch_folder
from rotaledger.sources.stored import StoredTable
from rotaledger.sources.tables import Source, Tables

_RATES = ("open_rate", "early_rate", "late_rate")

Centroid = Sequence[float]


def member_payment_segments(
    spark: SparkSession,
    source: Source,
    *,
    folder: str | None = None,
    as_of: DateLike = CUTOFF,
    segments: int = 4,
    grace_days: int = 30,
    seed: int = 1,
) -> DataFrame:
    """Return each member's segment and the fractions of dues unpaid, paid early and paid late.

    k-means runs on the distinct rate vectors, weighted by member count. Segments are numbered by
    ascending open rate; their sizes and mean rates are written to `<folder>/segments`.
    """
    is_paid = is_on_or_before("paid_at", as_of)
    is_open = ~is_paid.eqNullSafe(True)
    is_late = is_paid & ~is_paid_within(grace_days)
    conditions = (is_open, expr("paid_at < due_at"), is_late)
    member_rates = materialize(
        dues(Tables(spark, source))
        .filter(is_on_or_before("due_at", as_of) & expr("member_id IS NOT NULL"))
        .groupBy("member_id")
        .agg(
            count("*").alias("due_count"),
            *(
                (count_if(condition) / count("*")).alias(name)
                for name, condition in zip(_RATES, conditions)
            ),
        )
    )
    points = materialize(member_rates.groupBy(*_RATES).agg(count("*").alias("weight")))
    segmented = _assign_nearest_centroid(
        member_rates, _fit_centroids(points, segments, seed)
    ).drop("distance")
    StoredTable(
        spark, f"{folder or create_scratch_folder(spark, 'segments')}/segments"
    ).write(
        segmented.groupBy("segment").agg(
            count("*").alias("member_count"),
            *(avg(name).alias(name) for name in _RATES),
        )
    )
    return segmented


def _fit_centroids(points: DataFrame, k: int, seed: int) -> list[Centroid]:
    """Fit up to `k` centroids, each with at least one point assigned to it."""
    sample = points.select(*_RATES).take(k + 1)
    if len(sample) <= k:
        return sorted(map(tuple, sample)) or [(0.0,) * len(_RATES)]
    k_means = KMeans(k=k, weightCol="weight", seed=seed, tol=1e-3)
    model = k_means.fit(with_features(points, _RATES))
    return fill_empty_segments(
        points, [tuple(centroid) for centroid in model.clusterCenters()], k
    )


def fill_empty_segments(
    points: DataFrame, centroids: Sequence[Centroid], k: int
) -> list[Centroid]:
    """Reinitialize empty k-means clusters with the points farthest from their nearest centroid.

    Requires at least `k` distinct points. Each replacement lowers the sum of squared distances.
    """
    while True:
        centroids = sorted(centroids)
        nonempty_segments, farthest_point = (
            _assign_nearest_centroid(points, centroids)
            .agg(collect_set("segment"), F.max(struct("distance", *_RATES)))
            .first()
        )
        if len(nonempty_segments) == k:
            return centroids
        centroids = [
            *(centroids[segment] for segment in nonempty_segments),
            tuple(farthest_point[1:]),
        ]


def _assign_nearest_centroid(df: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Add the nearest centroid's index as `segment`, and the squared `distance` to it."""
    distance_exprs = (
        " + ".join(
            f"pow({name} - {float(value)!r}D, 2)"
            for name, value in zip(_RATES, centroid)
        )
        for centroid in centroids
    )
    candidates = ", ".join(
        f"({distance} AS distance, {index} AS segment)"
        for index, distance in enumerate(distance_exprs)
    )
    nearest = df.selectExpr("*", f"array_min(array({candidates})) AS best")
    return nearest.select(*df.columns, "best.*")
