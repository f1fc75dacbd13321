"""Connected components by randomised contraction.

The method is that of Bögeholz, Brand and Todor, "In-database connected component analysis"
(ICDE 2020). Each pass merges every node into the neighbour with the lowest hash. The graph
shrinks by a constant factor per pass whatever its diameter, and a hub costs only an aggregate
and a splittable join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from rotaledger.operators.joins import lookup
from rotaledger.sources.folders import materialize


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row per linked `node`, with `component`, its lowest node, and that component's `size`.

    Links have no direction. Those with a null end or two equal ends are ignored.
    """
    merges, _ = contract_graph(links, left, right)
    return components_from_merges(merges)


def contract_graph(
    links: DataFrame, left: str, right: str, max_links: int = 0
) -> tuple[list[DataFrame], DataFrame]:
    """Contract a graph, at least once, until at most `max_links` links are left.

    Gives the merges (`node`, `label`) of each pass, and the remaining links (`low`, `high`).
    """
    edges = materialize(_distinct_edges(links, left, right))
    merges = []
    while not merges or edges.count() > max_links:
        merges.append(_merge_targets(edges, seed=len(merges)))
        edges = materialize(_contract_edges(edges, merges[-1]))
    return merges, edges


def components_from_merges(merges: Sequence[DataFrame]) -> DataFrame:
    """The result of `connected_components`, given passes of merges that left no link."""
    labels = merges[-1]
    for earlier in reversed(merges[:-1]):
        onward = labels.selectExpr("node AS label", "label AS later_label")
        labels = lookup(earlier, onward, ["label"]).selectExpr(
            "node", "coalesce(later_label, label) AS label"
        )
    labels = materialize(labels)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup(labels, components, ["label"], "inner").drop("label")


def _distinct_edges(links: DataFrame, left: str, right: str) -> DataFrame:
    return (
        links.filter(f"{left} != {right}")
        .selectExpr(
            f"least({left}, {right}) AS low", f"greatest({left}, {right}) AS high"
        )
        .distinct()
    )


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with whichever of itself and its neighbours ranks lowest.

    The first pass ranks by id, which folds any star around its lowest node at once. Ids alone
    would shorten a sorted chain by one link per pass, so the other passes rank by hash.
    """

    def rank(node: str) -> str:
        return f"xxhash64({seed}, {node})" if seed else node

    preferred = f"if({rank('low')} < {rank('high')}, low, high)"
    return (
        edges.selectExpr("explode(array(low, high)) AS node", f"{preferred} AS label")
        .groupBy("node")
        .agg(expr(f"min_by(label, {rank('label')}) AS label"))
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for end in ("low", "high"):
        renamed = labels.selectExpr(f"node AS {end}", f"label AS {end}_label")
        edges = lookup(edges, renamed, [end], "inner")
    return _distinct_edges(edges, "low_label", "high_label")
