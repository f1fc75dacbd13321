"""Net exposure per member and allocation of credit to open dues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr

from rotaledger.defaults import CUTOFF
from rotaledger.functions.dates import DateLike
from rotaledger.functions.money import total
from rotaledger.ledger.accounts import get_member_balances
from rotaledger.ledger.dues import open_dues
from rotaledger.ledger.payments import (
    aggregate_payouts_by_ticket,
    aggregate_receipts_by_ticket,
)
from rotaledger.ledger.roster import get_current_tickets, holder_rows
from rotaledger.ledger.terms import IS_ACTIVE, TICKET_KEY, IS_UNALLOCATED
from rotaledger.operators.joins import lookup
from rotaledger.operators.ordering import running_total
from rotaledger.sources.schemas import select_and_cast
from rotaledger.sources.tables import Source, Tables


def member_exposure(
    spark: SparkSession, source: Source, *, as_of: DateLike = CUTOFF
) -> DataFrame:
    """Return each member's remaining liability on prized tickets, less savings and ledger balance.

    Only running groups are included, and paid installments are capped at the group's duration.
    """
    tables = Tables(spark, source)
    tickets = get_current_tickets(
        tables, groups=f"{IS_ACTIVE} AND is_finished = 0 AND duration > 0"
    )
    ticket_totals = aggregate_receipts_by_ticket(tables, as_of).join(
        aggregate_payouts_by_ticket(tables, as_of), TICKET_KEY, "full"
    )
    member_totals = (
        lookup(tickets, ticket_totals, TICKET_KEY)
        .withColumn("settled", expr("least(greatest(paid_through, 0), duration)"))
        .groupBy("member_id")
        .agg(
            count("*").alias("holder_count"),
            count_distinct("groupid").alias("group_count"),
            count("payout_count").alias("drawn_count"),
            total("share * (duration - settled)", "payout_count IS NOT NULL").alias(
                "liability"
            ),
            total("share * settled", "payout_count IS NULL").alias("savings"),
        )
        .join(get_member_balances(tables, as_of), "member_id", "left")
        .withColumn("ledger_balance", expr("coalesce(ledger_balance, 0)"))
    )
    return select_and_cast(
        member_totals.withColumn(
            "net_exposure", expr("liability - savings - ledger_balance")
        ),
        """member_id bigint, holder_count bigint, group_count bigint, drawn_count bigint,
        liability decimal(30,6), savings decimal(30,6), ledger_balance decimal(30,2),
        net_exposure decimal(30,6)""",
    )


def unallocated_credit_allocation(
    spark: SparkSession, source: Source, *, as_of: DateLike = CUTOFF
) -> DataFrame:
    """Propose how to apply each member's unallocated credit to their open dues, oldest first."""
    tables = Tables(spark, source)
    available_credit = get_member_balances(tables, as_of, IS_UNALLOCATED).filter(
        "ledger_balance > 0"
    )
    order_cols = ["due_at", "holder_id", "installno"]
    dues = (
        open_dues(
            tables,
            as_of,
            lookup(holder_rows(tables), available_credit, ["member_id"], "inner"),
        )
        .filter("share > 0")
        .selectExpr("member_id", *order_cols, "share", "ledger_balance AS funds")
    )
    cumulative_dues = running_total(dues, ["member_id"], order_cols, "share", "asked")
    return select_and_cast(
        cumulative_dues.filter("asked - share < funds").selectExpr(
            "*",
            "greatest(asked - funds, 0) AS still_owed",
            "share - still_owed AS allocated",
            "greatest(funds - asked, 0) AS funds_left",
        ),
        """member_id bigint, holder_id bigint, installno int, allocated decimal(30,6),
        still_owed decimal(30,6), funds_left decimal(30,6)""",
    )
