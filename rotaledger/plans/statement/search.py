"""Ticket search using the statement filters."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from rotaledger.functions.text import extract_leading_integer
from rotaledger.ledger.roster import get_current_tickets, format_ticket_label
from rotaledger.ledger.statement import TicketFilters
from rotaledger.operators.ordering import with_row_number
from rotaledger.sources.tables import Source, Tables


@dataclass(frozen=True)
class TicketSearch(TicketFilters):
    """Search criteria and the label format to use for matching tickets."""

    detailed_label: bool = True


SAVED_SEARCHES = (
    TicketSearch(detailed_label=False),
    TicketSearch(member_name="OR_e"),
    TicketSearch(group_no="1%a"),
    TicketSearch(group_no="/a"),
    TicketSearch(branch_id=1, area_ids=(1, 2, 3)),
)


def statement_search(
    spark: SparkSession,
    source: Source,
    *,
    searches: Sequence[TicketSearch] = SAVED_SEARCHES
) -> DataFrame:
    """Return current tickets matching each search, labelled and numbered in natural group order.

    Searches are numbered from 1 and evaluated in a single pass over the roster.
    """
    if not searches:
        raise ValueError("give at least one search")
    search_structs = [
        struct(
            lit(search_no).alias("search_no"),
            lit(search.detailed_label).alias("detailed"),
            (search.on_groups() & search.on_members()).alias("found"),
        )
        for search_no, search in enumerate(searches, start=1)
    ]
    matches = (
        get_current_tickets(Tables(spark, source))
        .select("*", inline(array(*search_structs)))
        .filter("found")
        .select(
            "search_no",
            "holder_id",
            "member_name",
            "groupno",
            format_ticket_label(col("detailed")).alias("ticket_label"),
            extract_leading_integer("groupno").alias("sort_number"),
        )
    )
    sort_keys = ["sort_number", "groupno", "holder_id"]
    return with_row_number(matches, ["search_no"], sort_keys, "row_no").drop(
        "sort_number"
    )
