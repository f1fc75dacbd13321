"""Reportable group listings and auction progress per group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rotaledger.defaults import CUTOFF
from rotaledger.functions.dates import DateLike
from rotaledger.ledger.auctions import (
    get_first_and_last_auctions,
    get_auction_progress,
    get_dividends_to_date,
)
from rotaledger.ledger.roster import get_started_groups, get_reportable_groups
from rotaledger.operators.ordering import with_row_number, paginate
from rotaledger.sources.schemas import select_and_cast
from rotaledger.sources.tables import Source, Tables

_SORT_KEYS = ["sort_number", "group_no", "group_id"]


def reportable_groups_paged(
    spark: SparkSession, source: Source, *, branch_id: int = 0, page_size: int = 50
) -> DataFrame:
    """Return all reportable groups with row and page numbers assigned in natural label order."""
    if page_size < 1:
        raise ValueError(f"a page holds at least one row, not {page_size}")
    groups = with_row_number(
        _list_groups(spark, source, branch_id), [], _SORT_KEYS, "row_no"
    )
    return groups.withColumn("page_no", expr(f"(row_no - 1) div {int(page_size)} + 1"))


def reportable_groups_page(
    spark: SparkSession,
    source: Source,
    *,
    branch_id: int = 0,
    offset: int = 0,
    limit: int = 50,
) -> DataFrame:
    """Return one page of reportable groups without numbering the full result set."""
    return paginate(_list_groups(spark, source, branch_id), _SORT_KEYS, offset, limit)


def _list_groups(spark: SparkSession, source: Source, branch_id: int) -> DataFrame:
    groups = get_reportable_groups(Tables(spark, source), branch_id)
    return select_and_cast(
        groups.withColumnsRenamed({"groupid": "group_id", "groupno": "group_no"}),
        """group_id bigint, group_no string, office_branch_name string, agreement_count int,
        sort_number decimal(20,0)""",
    )


def group_auction_progress(
    spark: SparkSession, source: Source, *, as_of: DateLike = CUTOFF
) -> DataFrame:
    """Return each group's start and completion status, auctions held and dividends applied.

    A group is complete when its most recently entered auction, regardless of date, is for the
    final installment.
    """
    tables = Tables(spark, source)
    groups = tables.groups
    for group_stats in (
        get_started_groups(tables, as_of).selectExpr("groupid", "true AS has_plan"),
        get_auction_progress(tables, as_of),
        get_dividends_to_date(tables, as_of),
        get_first_and_last_auctions(tables),
    ):
        groups = groups.join(group_stats, "groupid", "left")
    return select_and_cast(
        groups.fillna(0, ["auctions_held"]).selectExpr(
            "*",
            "groupid AS group_id",
            "has_plan IS NOT NULL AS started",
            "auctioned_through AS dividend_through",
            "coalesce(last_installno = duration, false) AS is_complete",
        ),
        """group_id bigint, started boolean, auctions_held bigint, dividend_through int,
        dividend_to_date decimal(30,2), first_auction_id bigint, last_auction_id bigint,
        is_complete boolean""",
    )
