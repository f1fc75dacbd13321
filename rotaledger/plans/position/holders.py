"""Breakdowns of the position report by holder and ticket."""

from pyspark.sql import DataFrame, SparkSession

from rotaledger.defaults import CUTOFF
from rotaledger.functions.dates import DateLike
from rotaledger.ledger.position import (
    join_payouts_to_wins,
    compute_position_totals,
    compute_positions,
    compute_unclaimed_dividends,
    with_advance_value,
    with_weights,
)
from rotaledger.ledger.terms import TICKET_KEY
from rotaledger.ledger.transfers import get_holder_context, get_holders_as_of
from rotaledger.operators.joins import left_join_many
from rotaledger.sources.schemas import select_and_cast
from rotaledger.sources.tables import Source, Tables

_CONTEXT_COLUMNS = """holder_id bigint, groupid bigint, memberid bigint, tktno int,
    tkt_suffix string, active_tkt int, recorded date, pending boolean, joined date"""


def transfer_context(
    spark: SparkSession, source: Source, *, as_of: DateLike = CUTOFF
) -> DataFrame:
    """Return active holder rows with the transfer details that determine `counts` at `as_of`."""
    context = get_holder_context(Tables(spark, source), as_of)
    return select_and_cast(
        context.withColumnRenamed("member_id", "memberid"),
        f"{_CONTEXT_COLUMNS}, counts boolean",
    )


def holders_as_of(
    spark: SparkSession, source: Source, *, as_of: DateLike = CUTOFF
) -> DataFrame:
    """Return the holder rows in effect at `as_of`, based on transfers and joining dates."""
    holders = get_holders_as_of(Tables(spark, source), as_of)
    return select_and_cast(
        holders.withColumnRenamed("member_id", "memberid"), _CONTEXT_COLUMNS
    )


def prize_payouts(
    spark: SparkSession, source: Source, *, as_of: DateLike = CUTOFF
) -> DataFrame:
    """Return prize payouts made by the cutoff, each joined to every auction its ticket won."""
    return select_and_cast(
        join_payouts_to_wins(Tables(spark, source), as_of),
        """groupid bigint, tktno int, tkt_suffix string, auction_id bigint,
        payout_date timestamp_ntz, payout decimal(30,2)""",
    )


def ticket_debit_credit(
    spark: SparkSession, source: Source, *, as_of: DateLike = CUTOFF
) -> DataFrame:
    """Return each holder's debit and credit, one row per payout and auction win of its ticket."""
    tables = Tables(spark, source)
    holders = tables.holders.select("holder_id", *TICKET_KEY)
    bookings = left_join_many(
        holders,
        join_payouts_to_wins(tables, as_of).select(*TICKET_KEY, "payout"),
        TICKET_KEY,
    )
    return select_and_cast(
        compute_positions(tables, as_of)
        .join(bookings.select("holder_id", "payout"), "holder_id")
        .selectExpr(
            "*",
            "if(payout IS NULL, discount, owing) AS debit",
            "if(payout IS NULL, saved, 0) AS credit",
        ),
        """holder_id bigint, groupid bigint, paid_through int, auctioned_through int,
        payout decimal(30,2), debit decimal(30,6), credit decimal(30,6)""",
    )


def ticket_position(
    spark: SparkSession, source: Source, *, as_of: DateLike = CUTOFF
) -> DataFrame:
    """Return one row per holder with the debit, credit and dividend used in the group report.

    Amounts are summed over the holder's `bookings`, i.e. its rows in `ticket_debit_credit`.
    """
    return select_and_cast(
        compute_position_totals(Tables(spark, source), as_of),
        """holder_id bigint, groupid bigint, tktno int, tkt_suffix string, active_tkt int,
        bookings bigint, debit decimal(30,6), credit decimal(30,6), dividend decimal(30,6)""",
    )


def prepaid_dividend(
    spark: SparkSession, source: Source, *, as_of: DateLike = CUTOFF
) -> DataFrame:
    """Return the value of installments paid before their auctions, net of future dividends."""
    tables = Tables(spark, source)
    prepaid_positions = compute_positions(tables, as_of).filter(
        "installments_ahead > 0"
    )
    return select_and_cast(
        with_advance_value(
            with_weights(prepaid_positions, tables, as_of), tables, as_of
        ),
        """holder_id bigint, groupid bigint, installments_ahead bigint,
        prepaid_dividend decimal(30,6), advance_value decimal(30,6)""",
    )


def unclaimed_dividend(
    spark: SparkSession, source: Source, *, as_of: DateLike = CUTOFF
) -> DataFrame:
    """Return each ticket's unclaimed dividends, i.e. those declared on unpaid installments."""
    tables = Tables(spark, source)
    return select_and_cast(
        compute_unclaimed_dividends(tables, as_of).join(
            tables.groups, "groupid", "left_semi"
        ),
        """groupid bigint, tktno int, tkt_suffix string, holder_count bigint, auction_count bigint,
        unclaimed_dividend decimal(30,6)""",
    )
