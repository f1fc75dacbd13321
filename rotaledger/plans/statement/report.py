"""The full statement report for current tickets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rotaledger.defaults import CUTOFF
from rotaledger.functions.dates import DateLike, resolve_accrual_end
from rotaledger.functions.text import (
    BINARY_COLLATION,
    extract_leading_integer,
    natural_sort_keys,
)
from rotaledger.ledger.auctions import get_ticket_wins
from rotaledger.ledger.coverage import compact_receipts
from rotaledger.ledger.interest import compute_account_interest, with_late_interest
from rotaledger.ledger.roster import get_current_tickets, format_ticket_label
from rotaledger.ledger.statement import (
    NO_FILTERS,
    TicketFilters,
    get_statement_tickets,
    with_advances_and_wins,
    with_dates,
    with_money,
)
from rotaledger.sources.folders import materialize
from rotaledger.sources.schemas import select_and_cast
from rotaledger.sources.tables import Source, Tables

_STATEMENT_SCHEMA = """start_date date, ticket_label string, member_id bigint, group_id bigint,
    holder_id bigint, member_name string, group_no string, office_branch_name string,
    area_id bigint, area_name string, paid_through int, debit_value decimal(30,2),
    divi decimal(30,6), tkt_suffix string, tkt_percentage decimal(5,2), credit_v decimal(30,6),
    val decimal(30,2), first_auction_at timestamp_ntz, last_auction_at timestamp_ntz,
    is_member_transfer int, debit decimal(30,6), credit decimal(30,6), dividend decimal(30,6),
    total_late_days bigint, total_interest decimal(30,2), paid_interest decimal(30,2),
    advance_paid_due int, payment_due int"""


def ticket_statement_report(
    spark: SparkSession,
    source: Source,
    *,
    as_of: DateLike = CUTOFF,
    now: DateLike | None = None,
    detailed_label: bool = True,
    filters: TicketFilters = NO_FILTERS,
    transfer_per_ticket: bool = False,
    strict: bool = False,
    collation: str = BINARY_COLLATION,
) -> DataFrame:
    """Return each current ticket's position, dates and late interest, naturally sorted by group.

    A ticket has multiple rows if its wins or advances differ. Interest on the unpaid installments
    of unprized tickets accrues until `now`, which defaults to the current time. Pass the cutoff to
    end accrual there; earlier values are rejected. See `with_dates` for `transfer_per_ticket`.

    If `strict` is set, multiple active setups for a reported start date raise an error. Labels with
    the same number are sorted using `collation`, e.g. `UTF8_LCASE` for case-insensitive order.
    """
    now = resolve_accrual_end(now, as_of)
    tables = _load_filtered_tables(spark, source, filters)
    receipts = materialize(compact_receipts(tables.receipts, as_of))
    wins = materialize(get_ticket_wins(tables, as_of))
    # Joins are ordered by key (group, account, ticket), with one shuffle per key. The wide monetary
    # columns are added last so that only the final sort has to shuffle them.
    statement = (
        get_statement_tickets(tables, as_of, filters, strict)
        .transform(with_dates, tables, transfer_per_ticket)
        .transform(
            with_late_interest,
            compute_account_interest(tables, receipts, wins, as_of, now),
        )
        .transform(with_advances_and_wins, wins)
        .transform(with_money, tables, receipts, wins, as_of)
        .withColumn("sort_number", extract_leading_integer("groupno"))
        .orderBy(
            *natural_sort_keys(collation),
            "holder_id",
            "debit",
            "advance_paid_due",
            "payment_due",
        )
        .withColumn("ticket_label", format_ticket_label(lit(detailed_label)))
        .withColumnsRenamed(
            {
                "groupid": "group_id",
                "groupno": "group_no",
                "member_area_name": "area_name",
            }
        )
    )
    return select_and_cast(statement, _STATEMENT_SCHEMA)


def _load_filtered_tables(
    spark: SparkSession, source: Source, filters: TicketFilters
) -> Tables:
    """Load the source tables, pruned to the groups matching the filters to keep searches cheap."""
    tables = Tables(spark, source)
    if filters == NO_FILTERS:
        return tables
    if filters.group_id:
        return tables.of_group(filters.group_id)
    return tables.enough_for(
        get_current_tickets(tables, filters.on_groups(), filters.on_members())
    )
