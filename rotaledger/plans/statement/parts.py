"""Standalone jobs for the ticket statement's roster and column groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, lit

from rotaledger.defaults import CUTOFF
from rotaledger.functions.dates import DateLike, days_between
from rotaledger.ledger.auctions import auctions_held, get_ticket_wins
from rotaledger.ledger.coverage import build_coverage_bitmaps
from rotaledger.ledger.dues import get_due_schedule
from rotaledger.ledger.interest import compute_account_interest
from rotaledger.ledger.payments import filter_covering_receipts, get_receipts_as_of
from rotaledger.ledger.roster import (
    get_current_tickets,
    holder_rows,
    format_ticket_label,
)
from rotaledger.ledger.statement import (
    get_statement_tickets,
    with_advances_and_wins,
    with_dates,
    with_money,
)
from rotaledger.ledger.terms import IS_ACTIVE, TICKET_KEY, HAS_TICKET_KEY
from rotaledger.operators.joins import lookup
from rotaledger.operators.ordering import first_per_key
from rotaledger.operators.ranges import interval_join
from rotaledger.sources.schemas import select_and_cast
from rotaledger.sources.tables import Source, Tables


def active_tickets(
    spark: SparkSession,
    source: Source,
    *,
    unfinished: bool = False,
    active_group: bool = False,
    active_member: bool = False,
) -> DataFrame:
    """Return current tickets with their member, group and share of one installment.

    Reports filter on different group and member statuses, so each flag enables one filter.
    """
    tickets = get_current_tickets(
        Tables(spark, source),
        groups=IS_ACTIVE if active_group else "true",
        members=IS_ACTIVE if active_member else "true",
    ).filter("is_finished = 0" if unfinished else "true")
    return select_and_cast(
        tickets.withColumn("ticket_label", format_ticket_label(lit(True))),
        """holder_id bigint, groupid bigint, groupno string, ticket_label string, member_id bigint,
        member_name string, area_id bigint, share decimal(30,6)""",
    )


def statement_position(
    spark: SparkSession, source: Source, *, as_of: DateLike = CUTOFF
) -> DataFrame:
    """Return installments paid, prize payout, dividend, debit and credit per current ticket."""
    tables = Tables(spark, source)
    receipts = get_receipts_as_of(tables, as_of)
    wins = get_ticket_wins(tables, as_of)
    return select_and_cast(
        with_money(get_statement_tickets(tables, as_of), tables, receipts, wins, as_of),
        """holder_id bigint, paid_through int, val decimal(30,2), debit_value decimal(30,2),
        divi decimal(30,6), credit_v decimal(30,6), debit decimal(30,6), credit decimal(30,6),
        dividend decimal(30,6)""",
    )


def statement_dates(
    spark: SparkSession,
    source: Source,
    *,
    transfer_per_ticket: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Return each current ticket's configured start, first and last auction, and transfer flag.

    If `strict` is set, multiple active setups for a reported start date raise an error.
    """
    tables = Tables(spark, source)
    return select_and_cast(
        with_dates(
            get_statement_tickets(tables, None, strict=strict),
            tables,
            transfer_per_ticket,
        ),
        """holder_id bigint, start_date date, first_auction_at timestamp_ntz,
        last_auction_at timestamp_ntz, is_member_transfer int""",
    )


def statement_fees_and_advances(
    spark: SparkSession, source: Source, *, as_of: DateLike | None = CUTOFF
) -> DataFrame:
    """Return each current ticket's collected late fees, prepaid installment and won installment."""
    tables = Tables(spark, source)
    return select_and_cast(
        with_advances_and_wins(
            get_statement_tickets(tables, as_of), get_ticket_wins(tables, as_of)
        ),
        "holder_id bigint, paid_interest decimal(30,2), advance_paid_due int, payment_due int",
    )


def statement_late_interest(
    spark: SparkSession,
    source: Source,
    *,
    as_of: DateLike | None = CUTOFF,
    now: DateLike | None = None,
) -> DataFrame:
    """Return days late and late interest for each account whose group has held an auction.

    `now` defaults to the current time and must not be earlier than the cutoff.
    """
    tables = Tables(spark, source)
    auctioned_groups = auctions_held(tables, as_of).select("groupid").distinct()
    valid_groups = auctioned_groups.join(tables.groups, "groupid", "left_semi")
    bitmaps = build_coverage_bitmaps(tables.receipts)
    wins = get_ticket_wins(tables, as_of)
    interest = compute_account_interest(tables, bitmaps, wins, as_of, now)
    totals = lookup(interest, valid_groups, ["groupid"], "inner")
    return select_and_cast(
        totals.withColumnRenamed("member_id", "memberid"),
        """groupid bigint, memberid bigint, tktno int, tkt_suffix string, total_late_days bigint,
        total_interest decimal(30,2)""",
    )


def installment_receipts(spark: SparkSession, source: Source) -> DataFrame:
    """Join each active receipt to the auctioned installments it covers and compute the delay.

    This is the statement's underlying payment history. `delay_days` is negative for early payments.
    """
    tables = Tables(spark, source)
    history = interval_join(
        get_due_schedule(tables),
        filter_covering_receipts(tables.receipts),
        ["groupid"],
        at="installno",
        low="installfrom",
        high="installto",
    )
    return select_and_cast(
        history.withColumn("delay_days", days_between("due_at", "receipt_date")),
        """groupid bigint, tktno int, tkt_suffix string, installno int, due_at timestamp_ntz,
        receipt_id bigint, receipt_date timestamp_ntz, delay_days bigint""",
    )


def latest_ticket_transfer(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ticket's latest transfer, active or not, reconciled against the roster.

    `holder_id` identifies the new member's current holder row, and is null if there is no match.
    """
    tables = Tables(spark, source)
    transfers = tables.transfers.filter(HAS_TICKET_KEY).drop("holder_id")
    latest = first_per_key(
        transfers, TICKET_KEY, [desc("joining_date"), desc("transfer_id")]
    )
    counts = transfers.groupBy(*TICKET_KEY).agg(count("*").alias("transfer_count"))
    roster = (
        holder_rows(tables)
        .groupBy(*TICKET_KEY, expr("member_id AS newmember_id"))
        .agg(F.min("holder_id").alias("holder_id"))
    )
    return select_and_cast(
        latest.join(counts, TICKET_KEY).join(
            roster, [*TICKET_KEY, "newmember_id"], "left"
        ),
        """groupid bigint, tktno int, tkt_suffix string, transfer_count bigint, transfer_id bigint,
        newmember_id bigint, joining_date date, holder_id bigint""",
    )
