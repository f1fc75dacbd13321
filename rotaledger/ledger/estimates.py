"""Unpaid planned installments (estimates), their late fees and the resulting arrears."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct, when

from rotaledger.defaults import PRIZED_RATE, REGULAR_RATE
from rotaledger.functions.dates import DateLike, is_on_or_before, days_between, instant
from rotaledger.functions.money import (
    Rate,
    parse_rate,
    round_to_whole_units,
    simple_interest,
    total,
)
from rotaledger.ledger.accounts import get_account_balances
from rotaledger.ledger.coverage import (
    build_coverage_bitmaps,
    aggregate_unpaid_installments,
    with_coverage,
)
from rotaledger.ledger.payments import get_payouts_as_of, get_receipts_as_of
from rotaledger.ledger.terms import ACCOUNT_KEY, TICKET_KEY
from rotaledger.operators.joins import lookup, union_all
from rotaledger.sources.tables import Tables

# The only ticket columns that affect the late fee on an installment.
FEE_TERM_COLUMNS = (
    "share",
    "late_interest_option",
    "first_payout_no",
    "last_payout_no",
)


@dataclass(frozen=True)
class FeePolicy:
    """Late fee settings: which holders are charged, and at what annual rates.

    Mode `Y` charges all holders, `N` charges only those whose `late_interest_option` is `Y`, and
    any other mode disables late fees.
    """

    mode: str = "N"
    prized_rate: Rate = PRIZED_RATE
    regular_rate: Rate = REGULAR_RATE

    def __post_init__(self) -> None:
        parse_rate(self.prized_rate)
        parse_rate(self.regular_rate)

    def as_column(self) -> Column:
        """Return the policy as a struct column, so it can vary by row within one query."""
        return struct(
            lit(self.mode).cast("string").alias("mode"),
            lit(parse_rate(self.prized_rate)).cast("decimal(7,6)").alias("prized_rate"),
            lit(parse_rate(self.regular_rate))
            .cast("decimal(7,6)")
            .alias("regular_rate"),
        )


def get_estimates_as_of(tables: Tables, as_of: DateLike) -> DataFrame:
    """Return deduplicated estimates dated on or before the cutoff."""
    return tables.estimates.filter(is_on_or_before("auctiondate", as_of)).distinct()


def get_unpaid_estimates(
    tickets: DataFrame, tables: Tables, as_of: DateLike
) -> DataFrame:
    """Join each ticket row to its unpaid estimates as of the cutoff.

    `amount` is the gross due, `balance` the planned net due and `dividend` their difference.
    """
    lines = with_coverage(
        tickets,
        get_estimates_as_of(tables, as_of),
        tables.receipts,
        is_paid=is_on_or_before("receipt_date", as_of),
    )
    return _with_amounts(lines.filter("NOT is_paid").drop("is_paid"))


def with_payout_bounds(tickets: DataFrame, tables: Tables) -> DataFrame:
    """Add the `first_payout_no` and `last_payout_no` columns required by `with_late_fees`.

    Installments after the one a payout is booked on are charged the prized rate, so only the
    minimum and maximum installment numbers of a ticket's active payouts (of any date) are needed.
    `last_payout_no` is null if any of those payouts has a null installment number.
    """
    all_numbered = expr("every(installment_no IS NOT NULL)")
    payout_bounds = (
        get_payouts_as_of(tables)
        .groupBy(*TICKET_KEY)
        .agg(
            F.min("installment_no").alias("first_payout_no"),
            when(all_numbered, F.max("installment_no")).alias("last_payout_no"),
        )
    )
    return lookup(tickets, payout_bounds, TICKET_KEY)


def with_late_fees(lines: DataFrame, policy: Column, cutoff: Column) -> DataFrame:
    """Add `days_late` and `late_fee` to unpaid estimates that include the payout bounds.

    If the bounds yield two different fees, the row is exploded into two, with `fee_no` 0 and 1.
    """
    is_charged = (policy.mode == "Y") | (
        (policy.mode == "N") & expr("late_interest_option = 'Y'")
    )

    def compute_fee(rate_column: str) -> Column:
        interest = simple_interest("share", rate_column, "days_late")
        return when(is_charged, round_to_whole_units(interest)).otherwise(0)

    def select_rate(bound_column: str) -> Column:
        is_prized = expr(f"installno > {bound_column}")
        return when(is_prized, policy.prized_rate).otherwise(policy.regular_rate)

    lines_with_rates = lines.withColumns(
        {
            "days_late": days_between("auctiondate", cutoff),
            "rate": select_rate("last_payout_no"),
            "other_rate": select_rate("first_payout_no"),
        }
    )
    return lines_with_rates.withColumns(
        {
            "fee": compute_fee("rate"),
            "other_fee": when(expr("other_rate != rate"), compute_fee("other_rate")),
        }
    ).selectExpr(
        "* EXCEPT (rate, other_rate, fee, other_fee)",
        "posexplode(if(other_fee != fee, array(fee, other_fee), array(fee))) AS (fee_no, late_fee)",
    )


def get_unpaid_estimates_with_fees(
    tickets: DataFrame, tables: Tables, as_of: DateLike, policy: FeePolicy
) -> DataFrame:
    """Return each row of `get_unpaid_estimates` once per distinct `late_fee`."""
    lines = get_unpaid_estimates(with_payout_bounds(tickets, tables), tables, as_of)
    return with_late_fees(lines, policy.as_column(), instant(as_of))


def aggregate_unpaid_estimates(
    tickets: DataFrame, tables: Tables, as_of: DateLike, policy: FeePolicy | None = None
) -> DataFrame:
    """Return partial aggregates (`unpaid_count` and sums) of each ticket row's unpaid estimates.

    Amounts are computed once per equivalence class of tickets. The aggregated rows match
    `get_unpaid_estimates`, or `get_unpaid_estimates_with_fees` if a policy is given.
    """
    term_columns = ["share", "pct"]
    amount_columns = ["amount", "balance", "dividend"]
    if policy:
        tickets = with_payout_bounds(tickets, tables)
        term_columns = [*FEE_TERM_COLUMNS, "pct"]
        amount_columns.append("late_fee")

    def compute_amounts(lines: DataFrame) -> DataFrame:
        lines = _with_amounts(lines)
        return (
            with_late_fees(lines, policy.as_column(), instant(as_of))
            if policy
            else lines
        )

    return aggregate_unpaid_installments(
        tickets.select("holder_id", "area_id", *TICKET_KEY, *term_columns),
        get_estimates_as_of(tables, as_of),
        build_coverage_bitmaps(get_receipts_as_of(tables, as_of)),
        term_columns,
        compute_amounts,
        count("*").alias("unpaid_count"),
        *(F.sum(name).alias(name) for name in amount_columns),
    ).select("holder_id", "area_id", "unpaid_count", *amount_columns)


def compute_holder_arrears(
    tickets: DataFrame, tables: Tables, as_of: DateLike, policy: FeePolicy | None = None
) -> DataFrame:
    """Return each ticket row's unpaid totals and `arrear` (unpaid minus account balance)."""
    holder_key = ["holder_id", "area_id"]
    balances = lookup(tickets, get_account_balances(tables, as_of), ACCOUNT_KEY)
    partial_totals = union_all(
        [
            aggregate_unpaid_estimates(tickets, tables, as_of, policy),
            balances.select(*holder_key, "running_bal"),
        ]
    )
    sums = (
        total(name).alias(name) for name in partial_totals.drop(*holder_key).columns
    )
    return (
        partial_totals.groupBy(*holder_key)
        .agg(*sums)
        .withColumn("arrear", expr("balance - running_bal"))
    )


def _with_amounts(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "*",
        "share AS amount",
        "dueamount * pct AS balance",
        "share - dueamount * pct AS dividend",
    )
