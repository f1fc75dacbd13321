"""Audits that check prizes were paid correctly and to tickets in good standing."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, min_by, when

from rotaledger.ledger.auctions import winning_bids, get_winning_tickets
from rotaledger.ledger.coverage import with_first_payment
from rotaledger.ledger.dues import get_due_schedule
from rotaledger.ledger.payments import aggregate_payouts_by_ticket
from rotaledger.ledger.roster import holder_rows
from rotaledger.ledger.terms import IS_ACTIVE, TICKET_KEY, HAS_TICKET_KEY
from rotaledger.operators.joins import lookup
from rotaledger.sources.schemas import select_and_cast
from rotaledger.sources.tables import Source, Tables


def payout_reconciliation(
    spark: SparkSession, source: Source, *, tolerance: Decimal = Decimal("1.00")
) -> DataFrame:
    """Reconcile each ticket's prize entitlement against its payouts and report a `finding`.

    A ticket is entitled to its share of the pot net of its largest winning discount. A difference
    below the tolerance counts as `settled`.
    """
    tables = Tables(spark, source)
    wins = (
        winning_bids(tables)
        .filter(IS_ACTIVE)
        .groupBy(*TICKET_KEY)
        .agg(count("*").alias("win_count"), F.max("maxaucdisc").alias("discount"))
    )
    shares = (
        holder_rows(tables)
        .groupBy(*TICKET_KEY)
        .agg(min_by("pct", "holder_id").alias("pct"))
    )
    tickets = (
        wins.join(aggregate_payouts_by_ticket(tables), TICKET_KEY, "full")
        .filter(HAS_TICKET_KEY)
        .join(shares, TICKET_KEY, "left")
        .join(tables.groups.select("groupid", "pot"), "groupid", "left")
        .fillna(0, ["win_count", "payout_count"])
        .selectExpr(
            "*", "(pot - discount) * pct AS entitled", "coalesce(paid_out, 0) AS paid"
        )
    )
    finding = (
        when(expr("win_count = 0"), "no_win")
        .when(expr("payout_count = 0"), "not_paid")
        .when(expr("entitled IS NULL"), "unknown")
        .when(expr("paid - entitled") >= tolerance, "overpaid")
        .when(expr("entitled - paid") >= tolerance, "underpaid")
        .otherwise("settled")
    )
    return select_and_cast(
        tickets.withColumn("finding", finding),
        """groupid bigint, tktno int, tkt_suffix string, win_count bigint, payout_count bigint,
        entitled decimal(30,6), paid decimal(30,2), finding string""",
    )


def winners_in_arrears(spark: SparkSession, source: Source) -> DataFrame:
    """Find auctions won by tickets that had earlier installments unpaid at auction time."""
    tables = Tables(spark, source)
    wins = get_winning_tickets(tables.auctions).withColumnRenamed("installno", "won_at")
    delinquent_wins = (
        with_first_payment(wins, get_due_schedule(tables), tables.receipts)
        .filter("installno < won_at AND due_at < auctiondate")
        .filter("paid_at IS NULL OR paid_at > auctiondate")
        .groupBy("auction_id", *TICKET_KEY)
        .agg(count("*").alias("open_count"), F.min("installno").alias("oldest_open"))
    )
    wins_with_payouts = lookup(
        delinquent_wins, aggregate_payouts_by_ticket(tables), TICKET_KEY
    )
    return select_and_cast(
        wins_with_payouts.withColumn("paid_out", expr("coalesce(paid_out, 0)")),
        """auction_id bigint, tktno int, tkt_suffix string, open_count bigint, oldest_open int,
        paid_out decimal(30,2)""",
    )
