"""Resolve ticket holders as of a past date from the transfer history."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, desc, expr, isnull, lit, min_by, when

from rotaledger.functions.dates import DateLike, is_before, is_on_or_before
from rotaledger.ledger.roster import holder_rows
from rotaledger.ledger.terms import IS_ACTIVE, TICKET_KEY, HAS_TICKET_KEY
from rotaledger.operators.joins import lookup, union_all
from rotaledger.operators.ordering import first_per_key
from rotaledger.sources.children import ChildCollection
from rotaledger.sources.tables import Tables


def get_holder_context(tables: Tables, as_of: DateLike) -> DataFrame:
    """Return active holder rows, one per active joining, with `counts` flagging holders at `as_of`.

    The flag is derived from three columns. `joined` is the joining date. `recorded` is the date of
    the ticket's first-entered active transfer. `pending` is true if an active transfer dated on or
    after the cutoff references one of the ticket's former holders.
    """
    context_df = _with_transfer_status(
        holder_rows(tables, IS_ACTIVE), tables, as_of
    ).selectExpr(
        "*",
        "explode_outer(filter(joinings, joining -> joining.is_active = 1).joining_date) AS joined",
    )
    return context_df.withColumn(
        "counts", _is_holder_at_cutoff(is_on_or_before("joined", as_of))
    )


def with_times_counted(
    holders_df: DataFrame, tables: Tables, as_of: DateLike
) -> DataFrame:
    """Add `times_counted`, the number of rows each active holder has in `get_holders_as_of`."""

    def make_joining_predicate(has_joined: bool | None) -> Callable[[Column], Column]:
        return lambda joining: (joining.is_active == 1) & (
            is_on_or_before(joining.joining_date, as_of).eqNullSafe(has_joined)
        )

    statuses = {"joined_by": True, "joined_later": False, "joined_undated": None}
    joining_counts_df = ChildCollection(tables, "joinings").counted(
        holders_df,
        **{name: make_joining_predicate(status) for name, status in statuses.items()},
    )
    counts = {
        True: col("joined_by"),
        False: col("joined_later"),
        None: expr("greatest(joined_undated, 1 - joined_by - joined_later)"),
    }
    total = sum(
        count * _is_holder_at_cutoff(lit(status)).cast("int")
        for status, count in counts.items()
    )
    context_df = _with_transfer_status(joining_counts_df, tables, as_of)
    return context_df.withColumn("times_counted", total).drop(*statuses)


def _is_holder_at_cutoff(has_joined: Column) -> Column:
    """Build the predicate for holding a ticket at the cutoff.

    `has_joined` is whether the joining is dated on or before the cutoff, or null if it is undated.
    """
    has_joined = has_joined.cast("boolean")
    is_transferred = col("transferred") | (isnull("recorded") & isnull(has_joined))
    is_former_holder = expr("active_tkt = 0") & is_transferred
    is_future_holder = expr("active_tkt IN (0, 1)") & ~has_joined
    return when(
        expr("pending AND recorded IS NULL"), expr("active_tkt <=> 0")
    ).otherwise(~(is_former_holder | is_future_holder).eqNullSafe(True))


def _with_transfer_status(
    holders_df: DataFrame, tables: Tables, as_of: DateLike
) -> DataFrame:
    transfers_df = tables.transfers.filter(IS_ACTIVE)
    pending_df = (
        transfers_df.filter(~is_before("joining_date", as_of))
        .select("holder_id")
        .join(tables.holders.filter("active_tkt = 0"), "holder_id")
        .selectExpr(*TICKET_KEY, "true AS pending")
    )
    status_df = (
        union_all(
            [
                transfers_df.select(*TICKET_KEY, "transfer_id", "joining_date"),
                pending_df,
            ]
        )
        .groupBy(*TICKET_KEY)
        .agg(
            min_by("joining_date", "transfer_id").alias("recorded"),
            bool_or("pending").alias("pending"),
        )
    )
    return lookup(holders_df, status_df, TICKET_KEY).withColumns(
        {
            "pending": expr("pending <=> true"),
            "transferred": is_on_or_before("recorded", as_of),
        }
    )


def get_holders_as_of(tables: Tables, as_of: DateLike) -> DataFrame:
    """Return the `get_holder_context` rows where `counts` is true, possibly several per ticket."""
    return get_holder_context(tables, as_of).filter("counts").drop("counts")


def get_latest_transfers(tables: Tables, per_ticket: bool) -> DataFrame:
    """Return the latest dated transfer, active or not, per ticket or for the whole fund."""
    dated_df = tables.transfers.filter("joining_date IS NOT NULL")
    newest_first = [desc("joining_date"), desc("transfer_id")]
    if per_ticket:
        return first_per_key(dated_df, TICKET_KEY, newest_first)
    return dated_df.orderBy(*newest_first).limit(1)


def filter_effective_transfers(transfers_df: DataFrame) -> DataFrame:
    """Keep active transfers that have a ticket key, a new member and a joining date."""
    return transfers_df.filter(
        f"{IS_ACTIVE} AND {HAS_TICKET_KEY} AND newmember_id IS NOT NULL AND joining_date IS NOT NULL"
    )
