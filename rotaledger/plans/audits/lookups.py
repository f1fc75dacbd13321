"""Audit of lookups where a report expects one row but several match."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from rotaledger.defaults import CUTOFF
from rotaledger.functions.dates import DateLike
from rotaledger.ledger.position import compute_position_totals
from rotaledger.ledger.roster import get_current_tickets, holder_rows
from rotaledger.ledger.statement import SHOW_START_CONDITION, get_active_setups
from rotaledger.ledger.terms import IS_ACTIVE, TICKET_KEY, HAS_TICKET_KEY
from rotaledger.operators.joins import lookup, union_all
from rotaledger.sources.tables import Source, Tables


def ambiguous_lookup_audit(
    spark: SparkSession, source: Source, *, as_of: DateLike = CUTOFF
) -> DataFrame:
    """List the groups and tickets whose lookups match several rows, to be fixed before reporting.

    `match_count` is the number of matching rows, and `holder_count` the number of affected holders.
    A `strict` report fails on the first two `lookup` types; the others use the lowest id.

    - `start_date`: a group has several active auction setups.
    - `discount`: a ticket has several wins and an outstanding prize.
    - `transfer_date`: a ticket's active transfers have conflicting dates.
    - `percentage`: the rows marked as a ticket's current holder have conflicting percentages.
    """
    tables = Tables(spark, source)
    setup_counts = get_active_setups(tables).groupBy("groupid").count()
    start_matches = lookup(
        get_current_tickets(tables, groups=SHOW_START_CONDITION),
        setup_counts,
        ["groupid"],
        "inner",
    )
    discounts = compute_position_totals(tables, as_of)
    transfer_conflicts = _find_conflicting_tickets(
        tables.transfers.filter(IS_ACTIVE), "joining_date"
    )
    transfer_matches = lookup(
        holder_rows(tables, IS_ACTIVE), transfer_conflicts, TICKET_KEY, "inner"
    )
    percentage_conflicts = _find_conflicting_tickets(
        holder_rows(tables, "active_tkt = 1"), "pct"
    )
    percentage_matches = lookup(
        holder_rows(tables), percentage_conflicts, TICKET_KEY, "inner"
    )
    match_counts = [
        start_matches.selectExpr(
            "'start_date' AS lookup", "groupid", "count AS match_count"
        ),
        discounts.selectExpr(
            "'discount' AS lookup", *TICKET_KEY, "discount_count AS match_count"
        ),
        transfer_matches.selectExpr(
            "'transfer_date' AS lookup", *TICKET_KEY, "match_count"
        ),
        percentage_matches.selectExpr(
            "'percentage' AS lookup", *TICKET_KEY, "match_count"
        ),
    ]
    return (
        union_all(match_counts)
        .filter("match_count > 1")
        .groupBy("lookup", *TICKET_KEY, "match_count")
        .agg(count("*").alias("holder_count"))
    )


def _find_conflicting_tickets(df: DataFrame, column: str) -> DataFrame:
    """Return tickets with conflicting `column` values, including null, and their `match_count`."""
    has_conflict = (
        f"min({column}) < max({column}) OR count({column}) BETWEEN 1 AND count(*) - 1"
    )
    return (
        df.filter(HAS_TICKET_KEY)
        .groupBy(*TICKET_KEY)
        .agg(count("*").alias("match_count"), expr(has_conflict).alias("differs"))
        .filter("differs")
    )
