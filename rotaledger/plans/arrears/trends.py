"""Payment performance trends by collector, month and group vintage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr

from rotaledger.defaults import YEAR_END, YEAR_START
from rotaledger.functions.dates import (
    DateLike,
    is_before,
    month_start,
    calendar_months_since,
    month_range,
    quarter_start,
)
from rotaledger.functions.money import total
from rotaledger.ledger.auctions import auctions_held
from rotaledger.ledger.dues import dues, is_paid_within
from rotaledger.ledger.roster import holder_rows, join_members
from rotaledger.operators.joins import lookup
from rotaledger.sources.folders import materialize
from rotaledger.sources.schemas import select_and_cast
from rotaledger.sources.tables import Source, Tables


def collector_efficiency(
    spark: SparkSession, source: Source, *, grace_days: int = 30
) -> DataFrame:
    """Rank field collectors each month by the fraction of their members' dues paid on time.

    Equal rates share a rank, so the ranking sorts only a month's distinct rates, of which there
    are far fewer than collectors.
    """
    tables = Tables(spark, source)
    holders = join_members(
        holder_rows(tables), tables.members.filter("fcno IS NOT NULL")
    )
    scores = materialize(
        dues(tables, holders)
        .groupBy("fcno", month_start("due_at").alias("month_start"))
        .agg(
            count("*").alias("due_count"),
            count_if(is_paid_within(grace_days)).alias("on_time_count"),
            total("share").alias("amount_due"),
        )
        .withColumn("on_time_rate", expr("on_time_count / due_count"))
    )
    rank_window = Window.partitionBy("month_start").orderBy(desc("on_time_rate"))
    ranks = (
        scores.groupBy("month_start", "on_time_rate")
        .agg(count("*").alias("tied"))
        .withColumn("month_rank", F.sum("tied").over(rank_window) - expr("tied - 1"))
    )
    return select_and_cast(
        lookup(scores, ranks, ["month_start", "on_time_rate"], "inner"),
        """fcno bigint, month_start date, due_count bigint, on_time_count bigint,
        amount_due decimal(30,6), on_time_rate double, month_rank bigint""",
    )


def delinquency_roll_rates(
    spark: SparkSession,
    source: Source,
    *,
    first_month: DateLike = YEAR_START,
    last_month: DateLike = YEAR_END,
    worst_state: int = 4,
) -> DataFrame:
    """Compute monthly transition rates between delinquency states for holders billed that month.

    A state is the number of open dues at the start of a month, capped at `worst_state`. A single
    aggregation per holder computes every month's state, which avoids replicating dues per month.
    """
    months = month_range(first_month, last_month)
    offsets = range(len(months))
    due_offsets = dues(Tables(spark, source)).select(
        "holder_id",
        calendar_months_since(months[0], "due_at").alias("fell_in"),
        calendar_months_since(months[0], "paid_at").alias("paid_in"),
    )
    states = due_offsets.groupBy("holder_id").agg(
        *(
            expr(f"bool_or(fell_in = {offset}) AS billed_{offset}")
            for offset in offsets
        ),
        *(
            expr(
                f"""least(count_if(fell_in < {offset} AND coalesce(paid_in >= {offset}, true)),
                          {int(worst_state)}) AS state_{offset}"""
            )
            for offset in range(len(months) + 1)
        ),
    )
    transitions = ", ".join(
        f"DATE '{months[i]}', billed_{i}, state_{i}, state_{i + 1}" for i in offsets
    )
    state_window = Window.partitionBy("month_start", "from_state")
    rates = (
        states.selectExpr(
            f"stack({len(months)}, {transitions}) AS (month_start, billed, from_state, to_state)"
        )
        .filter("billed")
        .groupBy("month_start", "from_state", "to_state")
        .agg(count("*").alias("holder_count"))
        .withColumn(
            "roll_rate", col("holder_count") / F.sum("holder_count").over(state_window)
        )
    )
    return select_and_cast(
        rates,
        "month_start date, from_state int, to_state int, holder_count bigint, roll_rate double",
    )


def group_vintage_curves(
    spark: SparkSession,
    source: Source,
    *,
    due_before: DateLike = date(2024, 10, 1),
    bad_after_days: int = 90,
) -> DataFrame:
    """Compute the cumulative serious delinquency rate by installment and group starting quarter.

    Only installments due before `due_before` are mature enough to be included.
    """
    tables = Tables(spark, source)
    cohorts = (
        auctions_held(tables)
        .groupBy("groupid")
        .agg(quarter_start(F.min("auctiondate")).alias("cohort_start"))
    )
    window = Window.partitionBy("cohort_start").orderBy("installno")
    curves = (
        dues(tables, lookup(holder_rows(tables), cohorts, ["groupid"], "inner"))
        .filter(is_before("due_at", due_before))
        .groupBy("cohort_start", "installno")
        .agg(
            count("*").alias("due_count"),
            count_if(~is_paid_within(bad_after_days)).alias("bad_count"),
        )
    )
    return curves.withColumn(
        "cumulative_bad_rate",
        F.sum("bad_count").over(window) / F.sum("due_count").over(window),
    )
