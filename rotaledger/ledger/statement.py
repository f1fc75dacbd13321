"""Ticket statement transformations. Each adds a set of columns to `get_statement_tickets` rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when, zeroifnull

from rotaledger.functions.dates import DateLike, is_on_or_before
from rotaledger.functions.filters import in_list_filter, optional_filter
from rotaledger.functions.text import like_search, like_search_ignoring
from rotaledger.ledger.auctions import (
    get_first_and_last_auctions,
    get_dividends_to_date,
)
from rotaledger.ledger.payments import get_payout_metrics, get_receipt_metrics
from rotaledger.ledger.roster import holder_rows, join_groups, join_members
from rotaledger.ledger.terms import ACCOUNT_KEY, TICKET_KEY
from rotaledger.ledger.transfers import get_latest_transfers
from rotaledger.operators.joins import lookup, scalar_lookup, aggregate_tables_by_key
from rotaledger.sources.children import ChildCollection
from rotaledger.sources.tables import Tables


@dataclass(frozen=True)
class TicketFilters:
    """Search filters for the statement. A value of 0, an empty string or None disables a filter."""

    group_id: int | None = 0
    fcno: int | None = 0
    branch_id: int | None = 0
    member_id: int | None = 0
    member_name: str | None = ""
    group_no: str | None = ""
    area_ids: Sequence[int] | None = None

    def on_groups(self) -> Column:
        """Return the filter predicate for groups. Slashes in `groupno` are ignored."""
        return (
            optional_filter("groupid", self.group_id)
            & optional_filter("branchid", self.branch_id)
            & like_search_ignoring("groupno", "/", self.group_no)
        )

    def on_members(self) -> Column:
        """Return the filter predicate for members."""
        return (
            optional_filter("member_id", self.member_id)
            & optional_filter("fcno", self.fcno)
            & like_search("member_name", self.member_name)
            & in_list_filter("area_id", self.area_ids)
        )


NO_FILTERS = TicketFilters()

SHOW_START_CONDITION = "last_auction_date IS NOT NULL"


def get_active_setups(tables: Tables) -> DataFrame:
    """Return the `groupid` and `start_date` of each active auction setup."""
    setups = (
        ChildCollection(tables, "setups")
        .each(tables.groups)
        .filter("child.is_active = 1")
    )
    return setups.selectExpr("groupid", "child.firstauctiondate AS start_date")


def get_statement_tickets(
    tables: Tables,
    as_of: DateLike | None,
    filters: TicketFilters = NO_FILTERS,
    strict: bool = False,
) -> DataFrame:
    """Return current tickets with their holder, group and member columns.

    `paid_interest` sums the late fees dated on or before `as_of`, or all of them if it is None.
    Child collections are aggregated before the first join to avoid shuffling them. Spark prunes
    the auction aggregates if the caller does not use their columns.

    If a group has multiple active setups, `start_date` comes from the earliest. With `strict`,
    multiple active setups raise an error instead.
    """

    def get_advance_installment(advance: Column) -> Column:
        is_credit = (advance.is_active == 1) & (advance.advance_type == "credit")
        return when(is_credit, zeroifnull(advance.inst_no))

    holders = ChildCollection(tables, "advances").distinct(
        holder_rows(tables), advanced=get_advance_installment
    )
    holders = ChildCollection(tables, "late_fees").summed(
        holders,
        paid_interest=lambda fee: when(
            is_on_or_before(fee.fee_date, as_of), fee.amount
        ),
    )
    groups = ChildCollection(tables, "setups").distinct(
        tables.groups.filter(filters.on_groups()),
        starts=lambda setup: when(setup.is_active == 1, setup.firstauctiondate),
    )
    groups = (
        groups.withColumn(
            "start_date", expr(f"if({SHOW_START_CONDITION}, array_min(starts), NULL)")
        )
        .join(get_first_and_last_auctions(tables), "groupid", "left")
        .join(get_dividends_to_date(tables, as_of), "groupid", "left")
    )
    tickets = join_groups(
        join_members(holders, tables.members.filter(filters.on_members())), groups
    )
    if strict:
        return scalar_lookup(
            tickets,
            get_active_setups(tables),
            ["groupid"],
            "start_date",
            SHOW_START_CONDITION,
        )
    return tickets


def with_dates(
    tickets: DataFrame, tables: Tables, transfer_per_ticket: bool = False
) -> DataFrame:
    """Add the statement's `first_auction_at`, `last_auction_at` and `is_member_transfer` columns.

    By default, only the latest transfer across the whole fund is flagged. With
    `transfer_per_ticket`, the latest transfer of each ticket is flagged.
    """
    latest_transfers = get_latest_transfers(tables, transfer_per_ticket).selectExpr(
        *TICKET_KEY,
        "newmember_id AS member_id",
        "CAST(joining_date AS timestamp_ntz) AS taken_over_at",
    )
    return tickets.join(latest_transfers, ACCOUNT_KEY, "left").selectExpr(
        "* EXCEPT (taken_over_at)",
        """if(last_installno = duration, NULL, coalesce(taken_over_at, first_held_at))
           AS first_auction_at""",
        "if(last_installno = duration, last_held_at, NULL) AS last_auction_at",
        "CAST(taken_over_at IS NOT NULL AS int) AS is_member_transfer",
    )


def with_advances_and_wins(tickets: DataFrame, wins: DataFrame) -> DataFrame:
    """Add `advance_paid_due` (installment advanced) and `payment_due` (installment won).

    Each ticket row expands to one row per distinct combination of the two.
    """
    won_installments = wins.selectExpr(
        *TICKET_KEY, "coalesce(won_at, 0) AS payment_due"
    )
    return (
        tickets.join(won_installments.distinct(), TICKET_KEY, "left")
        .selectExpr("*", "explode_outer(advanced) AS advance_paid_due")
        .fillna(0, ["advance_paid_due", "payment_due"])
    )


def with_money(
    tickets: DataFrame,
    tables: Tables,
    receipts: DataFrame,
    wins: DataFrame,
    as_of: DateLike,
) -> DataFrame:
    """Add receipt and payout totals as of the cutoff, and the resulting debit, credit and dividend.

    Until the prize is paid out, the debit is the winning discount, and a ticket gets one row per
    distinct discount. `credit_v` adds the dividend to an installment number, which preserves the
    statement's legacy behavior. `receipts` may be raw or pre-aggregated but must already be
    filtered to the cutoff. `wins` comes from `get_ticket_wins`.
    """
    payment_totals = aggregate_tables_by_key(
        TICKET_KEY, get_receipt_metrics(receipts), get_payout_metrics(tables, as_of)
    )
    win_key = [f"won_{column}" for column in TICKET_KEY]
    discounts = (
        wins.filter("discount IS NOT NULL").select(*TICKET_KEY, "discount").distinct()
    )
    join_condition = " AND ".join(
        ["paid_out IS NULL", *map("{} = {}".format, TICKET_KEY, win_key)]
    )
    return (
        lookup(tickets, payment_totals, TICKET_KEY)
        .join(discounts.toDF(*win_key, "discount"), expr(join_condition), "left")
        .drop(*win_key)
        .selectExpr(
            "* EXCEPT (discount)",
            "paid_out IS NOT NULL AS is_drawn",
            "received AS val",
            "paid_out AS debit_value",
            "dividend_to_date * pct AS divi",
            "paid_through + divi AS credit_v",
            """if(is_drawn, (bigint(duration) - paid_through) * share, coalesce(discount, 0))
               AS debit""",
            "if(is_drawn, 0, paid_through * share) AS credit",
            "coalesce(received, 0) + divi - coalesce(paid_through, 0) * share AS dividend",
        )
    )
