"""Filters and per-ticket aggregations for receipts and prize payouts."""

from pyspark.sql import DataFrame

from rotaledger.functions.dates import DateLike, is_on_or_before
from rotaledger.ledger.terms import IS_ACTIVE, TICKET_KEY, HAS_TICKET_KEY
from rotaledger.operators.joins import AggregationSpec, aggregate_tables_by_key
from rotaledger.sources.tables import Tables


def get_receipts_as_of(tables: Tables, as_of: DateLike | None = None) -> DataFrame:
    """Return active receipts dated on or before `as_of`, or all active receipts if it is None."""
    return tables.receipts.filter(IS_ACTIVE).filter(
        is_on_or_before("receipt_date", as_of)
    )


def get_payouts_as_of(tables: Tables, as_of: DateLike | None = None) -> DataFrame:
    """Return active payouts dated on or before `as_of`, or all active payouts if it is None."""
    return tables.payouts.filter(IS_ACTIVE).filter(
        is_on_or_before("payout_date", as_of)
    )


def filter_covering_receipts(receipts: DataFrame) -> DataFrame:
    """Keep active receipts covering at least one installment of a ticket, regardless of amount."""
    return receipts.filter(
        f"{IS_ACTIVE} AND {HAS_TICKET_KEY} AND installfrom <= installto"
    )


def get_receipt_metrics(receipts: DataFrame) -> AggregationSpec:
    """Return the aggregation spec for total `received` and `paid_through` (max installment)."""
    return AggregationSpec(
        receipts, {"received": "credit_value"}, {"paid_through": "installto"}
    )


def get_payout_metrics(
    tables: Tables, as_of: DateLike | None = None
) -> AggregationSpec:
    """Return the aggregation spec for `payout_count`, `valued_count` and total `paid_out`.

    `valued_count` is the number of payouts with a non-null amount.
    """
    has_amount = "int(debit_value IS NOT NULL)"
    sums = {"payout_count": "1", "valued_count": has_amount, "paid_out": "debit_value"}
    return AggregationSpec(get_payouts_as_of(tables, as_of), sums)


def aggregate_receipts_by_ticket(tables: Tables, as_of: DateLike) -> DataFrame:
    """Aggregate `get_receipt_metrics` per ticket as of the cutoff."""
    return aggregate_tables_by_key(
        TICKET_KEY, get_receipt_metrics(get_receipts_as_of(tables, as_of))
    )


def aggregate_payouts_by_ticket(
    tables: Tables, as_of: DateLike | None = None
) -> DataFrame:
    """Aggregate `get_payout_metrics` per ticket."""
    return aggregate_tables_by_key(TICKET_KEY, get_payout_metrics(tables, as_of))
