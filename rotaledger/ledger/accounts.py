"""Running account balances, computed as credits minus debits over active entries."""

from pyspark.sql import Column, DataFrame

from rotaledger.functions import ColumnLike
from rotaledger.functions.dates import DateLike, is_on_or_before
from rotaledger.functions.money import net_total, total
from rotaledger.ledger.terms import ACCOUNT_KEY, IS_ACTIVE, IS_ALLOCATED
from rotaledger.sources.tables import Tables


def balance(condition: ColumnLike | None = None) -> Column:
    """Sum credits minus debits over entries matching `condition`."""
    return net_total("credit", "debit", condition)


def get_cutoff_and_total_balances(entries: DataFrame, as_of: DateLike) -> DataFrame:
    """Compute `balance_at_cutoff` and `balance_total` (no cutoff) per account in one pass."""
    return (
        entries.filter(IS_ACTIVE)
        .groupBy(*ACCOUNT_KEY)
        .agg(
            balance(is_on_or_before("transaction_date", as_of)).alias(
                "balance_at_cutoff"
            ),
            balance().alias("balance_total"),
        )
    )


def get_account_balances(tables: Tables, as_of: DateLike) -> DataFrame:
    """Return `running_bal` per account as of the cutoff, excluding unallocated funds."""
    entries = _get_entries_as_of(tables, as_of).filter(IS_ALLOCATED)
    return entries.groupBy(*ACCOUNT_KEY).agg(balance().alias("running_bal"))


def get_member_balances(
    tables: Tables, as_of: DateLike, condition: ColumnLike = "true"
) -> DataFrame:
    """Return `ledger_balance` per member as of the cutoff, over entries matching `condition`."""
    entries = _get_entries_as_of(tables, as_of).filter(condition)
    return entries.groupBy("member_id").agg(balance().alias("ledger_balance"))


def get_member_daily_totals(tables: Tables, as_of: DateLike | None = None) -> DataFrame:
    """Sum `credit` and `debit` per member and `entry_day`.

    Even the house account has only one row per calendar day here, so per-member window
    partitions stay small regardless of the number of entries.
    """
    return (
        _get_entries_as_of(tables, as_of)
        .filter("member_id IS NOT NULL AND transaction_date IS NOT NULL")
        .selectExpr(
            "member_id", "to_date(transaction_date) AS entry_day", "credit", "debit"
        )
        .groupBy("member_id", "entry_day")
        .agg(total("credit").alias("credit"), total("debit").alias("debit"))
    )


def _get_entries_as_of(tables: Tables, as_of: DateLike | None) -> DataFrame:
    return tables.entries.filter(IS_ACTIVE).filter(
        is_on_or_before("transaction_date", as_of)
    )
