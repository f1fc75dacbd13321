"""Dues: what each current holder owes for each auctioned installment, and when it was paid.

There is one due per current holder of an existing group and installment number in that group's
active, dated auctions. The due date is the earliest auction date for the installment.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rotaledger.functions.dates import DateLike, is_on_or_before
from rotaledger.ledger.coverage import with_coverage, with_first_payment
from rotaledger.ledger.roster import holder_rows, join_groups
from rotaledger.ledger.terms import IS_ACTIVE
from rotaledger.sources.tables import Tables


def get_due_schedule(tables: Tables) -> DataFrame:
    """Return `due_at`, the earliest active auction date, per group and installment number."""
    return (
        tables.auctions.filter(
            f"{IS_ACTIVE} AND installno IS NOT NULL AND auctiondate IS NOT NULL"
        )
        .groupBy("groupid", "installno")
        .agg(F.min("auctiondate").alias("due_at"))
    )


def get_debtors(tables: Tables, holders: DataFrame | None = None) -> DataFrame:
    """Return the holders who owe dues: current holders inner-joined to their groups.

    Here and in the functions below, `holders` overrides the current holder rows. Filtering or
    enriching holders is much cheaper before the join fans each one out into many dues.
    """
    return join_groups(
        holder_rows(tables) if holders is None else holders, tables.groups
    )


def dues(tables: Tables, holders: DataFrame | None = None) -> DataFrame:
    """Return all dues with `due_at` and `paid_at` (null if never paid)."""
    return with_first_payment(
        get_debtors(tables, holders), get_due_schedule(tables), tables.receipts
    )


def open_dues(
    tables: Tables, as_of: DateLike, holders: DataFrame | None = None
) -> DataFrame:
    """Return the dues that were payable but still unpaid as of the cutoff."""
    schedule = get_due_schedule(tables).filter(is_on_or_before("due_at", as_of))
    lines = with_coverage(
        get_debtors(tables, holders),
        schedule,
        tables.receipts,
        is_paid=is_on_or_before("receipt_date", as_of),
    )
    return lines.filter("NOT is_paid").drop("is_paid")


def is_paid_within(days: int) -> Column:
    """Return a predicate for dues paid no later than `days` 24-hour periods after `due_at`."""
    return expr(f"coalesce(paid_at <= due_at + INTERVAL {int(days)} DAYS, false)")
