"""Filters and joins for ticket holders and their members, groups and areas."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from rotaledger.functions import ColumnLike
from rotaledger.functions.dates import DateLike, is_on_or_before
from rotaledger.functions.filters import in_list_filter, optional_filter
from rotaledger.functions.money import percent_to_fraction
from rotaledger.functions.text import extract_leading_integer
from rotaledger.ledger.terms import IS_ACTIVE, IS_ALLOCATED, IS_CURRENT
from rotaledger.operators.joins import lookup
from rotaledger.sources.children import ChildCollection
from rotaledger.sources.tables import Tables


def holder_rows(tables: Tables, condition: ColumnLike = IS_CURRENT) -> DataFrame:
    """Return holder rows (current by default) with `pct`, their fraction of the ticket number."""
    return tables.holders.filter(condition).withColumn(
        "pct", percent_to_fraction("tkt_percentage")
    )


def join_groups(holders: DataFrame, groups: DataFrame) -> DataFrame:
    """Inner-join holders to groups and add `share`, the holder's portion of one installment."""
    joined = lookup(holders, groups.drop("is_active"), ["groupid"], "inner")
    return joined.withColumn("share", expr("emdue * pct"))


def join_members(df: DataFrame, members: DataFrame, how: str = "inner") -> DataFrame:
    """Join member columns to `df` on `member_id`."""
    return df.join(members.drop("is_active"), "member_id", how)


def get_current_tickets(
    tables: Tables, groups: ColumnLike = "true", members: ColumnLike = "true"
) -> DataFrame:
    """Return current holders whose group and member exist and match the given conditions."""
    holders = join_members(holder_rows(tables), tables.members.filter(members))
    return join_groups(holders, tables.groups.filter(groups))


def get_holder_members(tables: Tables, alias: str = "member_id") -> DataFrame:
    """Map every `holder_id`, regardless of status flags, to its member ID in column `alias`."""
    return tables.holders.selectExpr("holder_id", f"member_id AS {alias}")


def get_started_groups(tables: Tables, as_of: DateLike) -> DataFrame:
    """Return groups with a planned installment dated on or before the cutoff."""
    started_group_ids = (
        tables.estimates.filter(is_on_or_before("auctiondate", as_of))
        .select("groupid")
        .distinct()
    )
    return tables.groups.join(started_group_ids, "groupid", "left_semi")


def get_reportable_groups(tables: Tables, branch_id: int | None = 0) -> DataFrame:
    """Return unregistered groups, plus registered groups with an active agreement whose `id` > 0.

    `agreement_count` counts such agreements. `copies` is the group's multiplier in the position
    report: the number of qualifying agreements. For an unregistered group, any active agreement
    qualifies and the minimum is 1.
    """
    groups = ChildCollection(tables, "agreements").counted(
        tables.groups.filter(optional_filter("branchid", branch_id)),
        active_agreements=lambda agreement: agreement.is_active == 1,
        agreement_count=lambda agreement: (agreement.is_active == 1)
        & (agreement.id > 0),
    )
    copies_expr = """CASE group_registered_or_not
        WHEN 0 THEN greatest(active_agreements, 1) WHEN 1 THEN agreement_count END"""
    columns = {
        "sort_number": extract_leading_integer("groupno"),
        "copies": expr(copies_expr),
    }
    return groups.withColumns(columns).filter("copies > 0")


def get_reportable_areas(
    tables: Tables, branch_id: int | None = 0, area_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return active areas, optionally filtered by branch and area IDs."""
    area_filter = optional_filter("branch_id", branch_id) & in_list_filter(
        "area_id", area_ids
    )
    return tables.areas.filter(IS_ACTIVE).filter(area_filter).drop("is_active")


def get_members_in_areas(tables: Tables, areas: DataFrame) -> DataFrame:
    """Return the members in the given areas."""
    return tables.members.join(areas.select("area_id"), "area_id", "left_semi")


def format_ticket_label(is_detailed: Column) -> Column:
    """Format a label like `4 - B / 25.00%` if `is_detailed` and allocated, else just `tktno`."""
    return when(
        is_detailed & expr(IS_ALLOCATED),
        expr("concat(tktno, ' - ', tkt_suffix, ' / ', tkt_percentage, '%')"),
    ).otherwise(expr("CAST(tktno AS string)"))
