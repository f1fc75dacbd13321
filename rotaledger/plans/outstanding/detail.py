"""Breakdowns of the outstanding report by account, member, ticket and installment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from rotaledger.defaults import CUTOFF, PRIZED_RATE, REGULAR_RATE
from rotaledger.functions.dates import DateLike
from rotaledger.functions.money import Rate, clamp_zero
from rotaledger.ledger.accounts import (
    get_cutoff_and_total_balances,
    get_member_balances,
)
from rotaledger.ledger.estimates import (
    FeePolicy,
    compute_holder_arrears,
    get_unpaid_estimates_with_fees,
)
from rotaledger.ledger.roster import (
    get_current_tickets,
    get_started_groups,
    holder_rows,
    join_groups,
    join_members,
)
from rotaledger.ledger.terms import ACCOUNT_KEY, IS_ACTIVE, IS_ALLOCATED, IS_UNALLOCATED
from rotaledger.sources.folders import materialize
from rotaledger.sources.schemas import select_and_cast
from rotaledger.sources.tables import Source, Tables

IS_RUNNING = "is_finished = 0"


def started_tickets(tables: Tables, members: DataFrame, as_of: DateLike) -> DataFrame:
    """Return the members' current tickets in started groups, with the columns the report needs."""
    holders = join_members(
        holder_rows(tables), members.selectExpr("*", f"{IS_ACTIVE} AS is_enrolled")
    )
    return join_groups(holders, get_started_groups(tables, as_of)).select(
        *("holder_id", *ACCOUNT_KEY, "area_id", "is_enrolled"),
        *("is_finished", "pct", "share", "late_interest_option"),
    )


def unallocated_funds(tickets: DataFrame, tables: Tables, as_of: DateLike) -> DataFrame:
    """Return `others` and `debit_others` for each active member in a `started_tickets` result."""
    return (
        tickets.filter("is_enrolled")
        .groupBy("member_id")
        .agg(F.max("area_id").alias("area_id"))
        .join(get_member_balances(tables, as_of, IS_UNALLOCATED), "member_id", "left")
        .select(
            "member_id",
            "area_id",
            expr("coalesce(ledger_balance, 0) AS others"),
            clamp_zero("-ledger_balance").alias("debit_others"),
        )
    )


def account_balances(
    spark: SparkSession, source: Source, *, as_of: DateLike = CUTOFF
) -> DataFrame:
    """Return each ticket account's ledger balance at the cutoff and over all time.

    `has_current_holder` is false for accounts whose member no longer holds the ticket.
    """
    tables = Tables(spark, source)
    holder_counts = (
        holder_rows(tables).groupBy(*ACCOUNT_KEY).agg(count("*").alias("holders"))
    )
    balances = get_cutoff_and_total_balances(tables.entries.filter(IS_ALLOCATED), as_of)
    return select_and_cast(
        balances.join(holder_counts, ACCOUNT_KEY, "left").selectExpr(
            "*",
            "groupid AS group_id",
            "tktno AS ticket_no",
            "holders IS NOT NULL AS has_current_holder",
        ),
        """group_id bigint, member_id bigint, ticket_no int, tkt_suffix string,
        balance_at_cutoff decimal(30,2), balance_total decimal(30,2), has_current_holder boolean""",
    )


def member_unallocated_balance(
    spark: SparkSession, source: Source, *, as_of: DateLike = CUTOFF
) -> DataFrame:
    """Return each participating member's unallocated balance; `debit_others` is any amount owed."""
    tables = Tables(spark, source)
    return select_and_cast(
        unallocated_funds(
            started_tickets(tables, tables.members, as_of), tables, as_of
        ),
        "member_id bigint, area_id bigint, others decimal(30,2), debit_others decimal(30,2)",
    )


def ticket_arrears(
    spark: SparkSession, source: Source, *, as_of: DateLike = CUTOFF
) -> DataFrame:
    """Return each running ticket's unpaid scheduled dues, net of its ledger balance.

    Late fees are excluded. `arrear` is negative when the ledger balance exceeds the dues.
    """
    tables = Tables(spark, source)
    tickets = materialize(
        started_tickets(tables, tables.members, as_of).filter(IS_RUNNING)
    )
    return select_and_cast(
        compute_holder_arrears(tickets, tables, as_of),
        """holder_id bigint, area_id bigint, unpaid_count bigint, amount decimal(30,6),
        balance decimal(30,6), running_bal decimal(30,2), arrear decimal(30,6)""",
    )


def unpaid_installment_fees(
    spark: SparkSession,
    source: Source,
    *,
    as_of: DateLike = CUTOFF,
    fee_mode: str = "Y",
    prized_rate: Rate = PRIZED_RATE,
    regular_rate: Rate = REGULAR_RATE,
) -> DataFrame:
    """Return unpaid scheduled installments with gross and net amounts, dividend and late fee.

    If a ticket's payouts imply different rates, the installment has one row per distinct fee.
    """
    tables = Tables(spark, source)
    tickets = get_current_tickets(tables, groups=IS_RUNNING)
    policy = FeePolicy(fee_mode, prized_rate, regular_rate)
    installments = get_unpaid_estimates_with_fees(tickets, tables, as_of, policy)
    return select_and_cast(
        installments.withColumnRenamed("installno", "instno"),
        """holder_id bigint, instno int, auctiondate date, amount decimal(30,6),
        balance decimal(30,6), dividend decimal(30,6), days_late bigint, late_fee decimal(30,2)""",
    ).distinct()
