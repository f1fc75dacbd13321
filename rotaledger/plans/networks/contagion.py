"""Exposure to defaulters through shared groups."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from rotaledger.defaults import CUTOFF
from rotaledger.functions.dates import DateLike, as_datetime, is_on_or_before
from rotaledger.ledger.dues import get_debtors, open_dues
from rotaledger.operators.joins import lookup
from rotaledger.sources.folders import materialize
from rotaledger.sources.tables import Source, Tables

# Checkpoint scores every N steps to truncate lineage and limit recomputation after executor loss.
_CHECKPOINT_INTERVAL = 3


def arrears_contagion_score(
    spark: SparkSession,
    source: Source,
    *,
    as_of: DateLike = CUTOFF,
    default_after_days: int = 90,
    steps: int = 10,
    own_weight: float = 0.3,
) -> DataFrame:
    """Score each member's direct and indirect exposure to defaulters from 0 to 1.

    Scores are initialized to `in_default`. Each step averages member scores per group, then sets
    each member's score to a weighted average of their default flag (weight `own_weight`) and their
    mean group score. Scores propagate along member-group edges, which avoids building member pairs.
    """
    tables = Tables(spark, source)
    overdue_cutoff = as_datetime(as_of) - timedelta(days=default_after_days)
    defaulters = (
        open_dues(tables, as_of)
        .filter(is_on_or_before("due_at", overdue_cutoff))
        .selectExpr("member_id", "1 AS in_default")
        .distinct()
    )
    memberships = (
        get_debtors(tables)
        .filter("member_id IS NOT NULL")
        .select("member_id", "groupid")
    )
    flagged_memberships = lookup(memberships.distinct(), defaulters, ["member_id"])
    edges = materialize(flagged_memberships.fillna(0, ["in_default"]))

    weighted_default = col("in_default") * own_weight
    scores = edges.selectExpr(
        "member_id", "in_default", "double(in_default) AS score"
    ).distinct()
    for step in range(1, steps + 1):
        group_scores = (
            lookup(edges, scores.drop("in_default"), ["member_id"], "inner")
            .groupBy("groupid")
            .agg(avg("score").alias("group_score"))
        )
        if step % _CHECKPOINT_INTERVAL == 0:
            group_scores = materialize(group_scores)
        scores = (
            lookup(edges, group_scores, ["groupid"], "inner")
            .groupBy("member_id", "in_default")
            .agg(
                (weighted_default + avg("group_score") * (1 - own_weight)).alias(
                    "score"
                )
            )
        )
    return scores
