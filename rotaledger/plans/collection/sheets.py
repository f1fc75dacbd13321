"""Collector sheets: ticket- and installment-level detail for the collection report."""

from pyspark.sql import DataFrame, SparkSession

from rotaledger.defaults import CUTOFF, PERIOD_START
from rotaledger.functions.dates import DateLike
from rotaledger.ledger.accounts import get_cutoff_and_total_balances
from rotaledger.ledger.auctions import auctions_held
from rotaledger.ledger.rollforward import with_prize_status, with_roll_forward
from rotaledger.ledger.roster import get_current_tickets, holder_rows
from rotaledger.ledger.terms import ACCOUNT_KEY, IS_ACTIVE
from rotaledger.operators.joins import left_join_many, lookup
from rotaledger.sources.schemas import select_and_cast
from rotaledger.sources.tables import Source, Tables


def installment_schedule(spark: SparkSession, source: Source) -> DataFrame:
    """Return dues, gross and net of dividend, per current holder and active auction in its group.

    An installment reduced by multiple dividends produces one row per dividend.
    """
    tables = Tables(spark, source)
    auctions = auctions_held(tables)
    schedule = left_join_many(
        auctions.select("groupid", "installno", "auction_id", "auctiondate"),
        auctions.selectExpr(
            "groupid",
            "dividend_for AS installno",
            "auction_id AS dividend_auction_id",
            "dividend",
        ),
        ["groupid", "installno"],
    )
    holder_installments = holder_rows(tables, "active_tkt = 1").join(
        schedule, "groupid"
    )
    return select_and_cast(
        holder_installments.selectExpr(
            "* EXCEPT (dividend)",
            "coalesce(own_emdue, 0) * pct AS gross_due",
            "coalesce(dividend, 0) * pct AS dividend",
            "(coalesce(own_emdue, 0) - coalesce(dividend, 0)) * pct AS net_due",
        ),
        """holder_id bigint, auction_id bigint, dividend_auction_id bigint, installno int,
        auctiondate timestamp_ntz, gross_due decimal(30,6), dividend decimal(30,6),
        net_due decimal(30,6)""",
    )


def ticket_roll_forward(
    spark: SparkSession,
    source: Source,
    *,
    date_from: DateLike = PERIOD_START,
    date_to: DateLike = CUTOFF,
    gross: bool = True,
) -> DataFrame:
    """Return opening arrears, dues added, payments and closing balance per ticket and collector."""
    return select_and_cast(
        _roll_forward_tickets(Tables(spark, source), date_from, date_to, gross),
        """holder_id bigint, groupno string, fcno bigint, added decimal(30,6),
        prev_bal decimal(30,6), paid decimal(30,2), balance decimal(30,6)""",
    )


def pending_installment_status(
    spark: SparkSession, source: Source, *, date_to: DateLike = CUTOFF
) -> DataFrame:
    """Return each ticket's unpaid installment range and prize status at period end."""
    tables = Tables(spark, source)
    roll_forward = _roll_forward_tickets(tables, date_to, date_to, gross=True)
    return select_and_cast(
        with_prize_status(roll_forward, tables, date_to),
        """holder_id bigint, first_pending int, last_pending int, pending_label string,
        prize_status string""",
    )


def closing_balance(
    spark: SparkSession,
    source: Source,
    *,
    date_from: DateLike = PERIOD_START,
    date_to: DateLike = CUTOFF,
    gross: bool = False,
) -> DataFrame:
    """Return the area collection report's ticket-level rows with contact details and pending dues.

    Both ledger balances are null for an account with no entries.
    """
    tables = Tables(spark, source)
    roll_forward = with_prize_status(
        _roll_forward_tickets(tables, date_from, date_to, gross), tables, date_to
    )
    ticket_balances = lookup(
        roll_forward,
        get_cutoff_and_total_balances(tables.entries, date_to),
        ACCOUNT_KEY,
    )
    return select_and_cast(
        ticket_balances.withColumnsRenamed(
            {"balance_total": "running_bal", "balance_at_cutoff": "running_bal_value"}
        ),
        """holder_id bigint, area_id bigint, fcno bigint, member_id bigint, member_name string,
        mapped_phone string, groupid bigint, groupno string, tktno int, duration int,
        pot decimal(30,2), share decimal(30,6), added decimal(30,6), prev_bal decimal(30,6),
        paid decimal(30,2), balance decimal(30,6), dividend decimal(30,6),
        pending_due decimal(30,6), pending_label string, prize_status string,
        running_bal decimal(30,2), running_bal_value decimal(30,2)""",
    )


def _roll_forward_tickets(
    tables: Tables, date_from: DateLike, date_to: DateLike, gross: bool
) -> DataFrame:
    tickets = get_current_tickets(tables, groups=IS_ACTIVE, members=IS_ACTIVE)
    return with_roll_forward(tickets, tables, date_from, date_to, gross)
