"""Installment coverage and first payment dates per ticket, used by most reports.

Installment numbers are bucketed into pages with a fixed number of slots. Before any shuffle,
receipts are pre-aggregated into one fixed-size row per ticket and page. Pages are joined to
tickets first and to the group's schedule last, so the largest relation (tickets x installments)
is pipelined into the next operator and never shuffled.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from rotaledger.functions.dates import DateLike, is_on_or_before
from rotaledger.ledger.payments import filter_covering_receipts
from rotaledger.ledger.terms import IS_ACTIVE, TICKET_KEY
from rotaledger.operators.joins import lookup
from rotaledger.operators.ranges import merge_integer_intervals
from rotaledger.sources.folders import materialize

Transform = Callable[[DataFrame], DataFrame]

PAGE_SPAN_KEY = [*TICKET_KEY, "first_page", "last_page"]

# A page of flags is stored as a 64-bit bitmap; a page of dates is stored as 16 columns.
_FLAG_SLOTS = 64
_DATE_SLOTS = 16

_SLOT_BITMASK = "shiftleft(-1L, first_slot) & shiftrightunsigned(-1L, 63 - last_slot)"
_IS_COVERED = f"bit_get(bits, installno & {_FLAG_SLOTS - 1}) <=> 1"


def with_coverage(
    tickets: DataFrame,
    schedule: DataFrame,
    receipts: DataFrame,
    **receipt_filters: Column,
) -> DataFrame:
    """Join each ticket row to its group's schedule and flag the paid installments.

    `schedule` must have `groupid` and `installno`. Each keyword argument is a receipt predicate
    and adds a boolean column of that name, true if a matching active receipt covers the
    installment. Rows with a null installment number or a null in the ticket key are never covered.
    """
    return _join_coverage_flags(
        tickets, schedule, receipts, receipt_filters, lambda df: df
    )


def get_coverage_by_class(
    tickets: DataFrame,
    schedule: DataFrame,
    receipts: DataFrame,
    class_cols: Sequence[str],
    **receipt_filters: Column,
) -> DataFrame:
    """Compute `with_coverage` per equivalence class of ticket rows, with its `class_size`.

    Rows in a class share a group, `class_cols` values and, within a page, the same coverage
    under every receipt filter.
    """

    def count_by_class(ticket_pages: DataFrame) -> DataFrame:
        grouped = ticket_pages.groupBy(
            "groupid", "_page", *class_cols, *receipt_filters
        )
        return grouped.agg(count("*").alias("class_size"))

    return _join_coverage_flags(
        tickets, schedule, receipts, receipt_filters, count_by_class
    )


def with_first_payment(
    tickets: DataFrame, schedule: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Join tickets to the schedule and add `paid_at`, the first covering receipt date or null."""
    date_exprs = {
        f"_paid_{slot}": f"if({slot} BETWEEN first_slot AND last_slot, receipt_date, NULL)"
        for slot in range(_DATE_SLOTS)
    }
    spans = _aggregate_by_span(receipts, _DATE_SLOTS, "min", date_exprs)
    installments = _lines(tickets, schedule, spans, _DATE_SLOTS, "min")
    when_clauses = " ".join(
        f"WHEN {slot} THEN {name}" for slot, name in enumerate(date_exprs)
    )
    paid_at = F.expr(f"CASE {_slot_expr('installno', _DATE_SLOTS)} {when_clauses} END")
    return installments.withColumn("paid_at", paid_at).drop(*date_exprs)


def build_coverage_bitmaps(receipts: DataFrame) -> DataFrame:
    """Build a `bits` bitmap of covered slots per `PAGE_SPAN_KEY`. Supports streaming."""
    return _aggregate_by_span(receipts, _FLAG_SLOTS, "bit_or", {"bits": _SLOT_BITMASK})


def compact_receipts(receipts: DataFrame, as_of: DateLike) -> DataFrame:
    """Build coverage bitmaps that also summarize the active receipts as of the cutoff.

    The maximum `installto` and total `credit_value` per ticket match those receipts, so one pass
    provides both coverage and totals. Receipts that cover no installments get a null page.
    """
    is_within_cutoff = is_on_or_before("receipt_date", as_of)
    first_segment_credit = F.expr("if(piece > 0, NULL, credit_value)")
    return (
        _split_receipt_ranges(receipts.filter(IS_ACTIVE), _FLAG_SLOTS)
        .groupBy(*PAGE_SPAN_KEY)
        .agg(
            F.expr(f"bit_or({_SLOT_BITMASK}) AS bits"),
            F.max(when(is_within_cutoff, col("installto"))).alias("installto"),
            F.sum(when(is_within_cutoff, first_segment_credit)).alias("credit_value"),
        )
    )


def get_paid_installments(schedule: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Join each ticket in the coverage bitmaps to the rows of its group's schedule it has paid."""
    schedule = _with_page(schedule, _FLAG_SLOTS)
    page_bitmaps = _aggregate_by_page(
        bitmaps.select(*PAGE_SPAN_KEY, "bits"), _get_distinct_pages(schedule), "bit_or"
    )
    return (
        page_bitmaps.join(schedule, ["groupid", "_page"])
        .filter(_IS_COVERED)
        .drop("_page", "bits")
    )


def aggregate_unpaid_installments(
    tickets: DataFrame,
    schedule: DataFrame,
    bitmaps: DataFrame,
    class_cols: Sequence[str],
    apply_pricing: Transform,
    *agg_exprs: Column,
) -> DataFrame:
    """Compute `agg_exprs` over each ticket row's unpaid installments, given the coverage bitmaps.

    A ticket row appears once per page with unpaid installments. Tickets in a group with the same
    `class_cols` values and unpaid slots on a page form an equivalence class. `apply_pricing`
    receives each class's unpaid installments once, along with `class_cols`, so its cost scales
    with the number of classes rather than tickets.
    """
    slot = _slot_expr("installno", _FLAG_SLOTS)
    schedule = _with_page(schedule, _FLAG_SLOTS)
    scheduled_slots = schedule.groupBy("groupid", "_page").agg(
        F.expr(f"coalesce(bit_or(shiftleft(1L, {slot})), 0L) AS _slots"),
        F.expr("any(installno IS NULL) AS _has_unnumbered"),
    )
    page_bitmaps = _aggregate_by_page(
        bitmaps.select(*PAGE_SPAN_KEY, "bits"), scheduled_slots, "bit_or"
    )
    ticket_classes = materialize(
        lookup(
            tickets.join(scheduled_slots, "groupid"),
            page_bitmaps,
            [*TICKET_KEY, "_page"],
        )
        .selectExpr("*", "_slots & ~coalesce(bits, 0L) AS _open")
        .filter("_open != 0 OR _has_unnumbered")
        .select(
            *tickets.columns,
            struct("groupid", "_page", "_open", *class_cols).alias("_class"),
        )
    )
    unpaid_installments = (
        ticket_classes.select("_class")
        .distinct()
        .select("_class", "_class.*")
        .join(schedule, ["groupid", "_page"])
        .filter(f"installno IS NULL OR bit_get(_open, {slot}) = 1")
    )
    class_totals = apply_pricing(unpaid_installments).groupBy("_class").agg(*agg_exprs)
    return lookup(ticket_classes, class_totals, ["_class"], "inner").drop("_class")


def get_covered_ranges(bitmaps: DataFrame) -> DataFrame:
    """Convert coverage bitmaps to maximal ranges of consecutive covered installments per ticket."""

    def find_set_bits(mask: str) -> str:
        return f"filter(sequence(0, length(bin(bits)) - 1), slot -> bit_get({mask}, slot) = 1)"

    starts = find_set_bits("bits & ~shiftleft(bits, 1)")
    ends = find_set_bits("bits & ~shiftrightunsigned(bits, 1)")
    slot_ranges = bitmaps.selectExpr(
        "*", f"inline(arrays_zip({starts}, {ends})) AS (low, high)"
    )
    installment_ranges = slot_ranges.selectExpr(
        *TICKET_KEY,
        f"first_page * {_FLAG_SLOTS} + low AS installfrom",
        f"last_page * {_FLAG_SLOTS} + high AS installto",
    )
    return merge_integer_intervals(
        installment_ranges, TICKET_KEY, "installfrom", "installto"
    )


def _page(installment_col: str, page_size: int) -> str:
    return f"shiftright({installment_col}, {page_size.bit_length() - 1})"


def _slot_expr(installment_col: str, page_size: int) -> str:
    return f"({installment_col} & {page_size - 1})"


def _with_page(schedule: DataFrame, page_size: int) -> DataFrame:
    return schedule.selectExpr(
        "*", f"coalesce({_page('installno', page_size)}, 0) AS _page"
    )


def _get_distinct_pages(schedule: DataFrame) -> DataFrame:
    return schedule.select("groupid", "_page").distinct()


def _join_coverage_flags(
    tickets: DataFrame,
    schedule: DataFrame,
    receipts: DataFrame,
    receipt_filters: dict[str, Column],
    pre_aggregate: Transform,
) -> DataFrame:
    matching_receipts = receipts.filter(
        reduce(or_, receipt_filters.values())
    ).withColumns(receipt_filters)
    bitmap_exprs = {
        name: f"if({name}, {_SLOT_BITMASK}, 0L)" for name in receipt_filters
    }
    spans = _aggregate_by_span(matching_receipts, _FLAG_SLOTS, "bit_or", bitmap_exprs)
    installments = _lines(
        tickets, schedule, spans, _FLAG_SLOTS, "bit_or", pre_aggregate
    )
    slot = _slot_expr("installno", _FLAG_SLOTS)
    return installments.withColumns(
        {name: F.expr(f"bit_get({name}, {slot}) <=> 1") for name in receipt_filters}
    )


def _lines(
    tickets: DataFrame,
    schedule: DataFrame,
    spans: DataFrame,
    page_size: int,
    agg_func: str,
    pre_aggregate: Transform = lambda df: df,
) -> DataFrame:
    """Join tickets to schedule rows, attaching the aggregated values for each row's page.

    `pre_aggregate` can reduce the ticket-page rows before the join to the schedule.
    """
    schedule = _with_page(schedule, page_size)
    pages = _get_distinct_pages(schedule)
    page_aggregates = _aggregate_by_page(spans, pages, agg_func)
    ticket_pages = lookup(
        tickets.join(pages, "groupid"), page_aggregates, [*TICKET_KEY, "_page"]
    )
    return (
        pre_aggregate(ticket_pages).join(schedule, ["groupid", "_page"]).drop("_page")
    )


def _aggregate_by_page(spans: DataFrame, pages: DataFrame, agg_func: str) -> DataFrame:
    value_cols = spans.columns[len(PAGE_SPAN_KEY) :]
    return (
        spans.join(pages, "groupid")
        .filter("_page BETWEEN first_page AND last_page")
        .groupBy(*TICKET_KEY, "_page")
        .agg(*(F.expr(f"{agg_func}({name}) AS {name}") for name in value_cols))
    )


def _aggregate_by_span(
    receipts: DataFrame, page_size: int, agg_func: str, value_exprs: dict[str, str]
) -> DataFrame:
    """Apply `agg_func` to each SQL expression over receipt segments, per ticket and page span."""
    return (
        _split_receipt_ranges(filter_covering_receipts(receipts), page_size)
        .groupBy(*PAGE_SPAN_KEY)
        .agg(
            *(
                F.expr(f"{agg_func}({expr}) AS {name}")
                for name, expr in value_exprs.items()
            )
        )
    )


def _split_receipt_ranges(receipts: DataFrame, page_size: int) -> DataFrame:
    """Split each receipt's range into segments with a page span, `first_slot` and `last_slot`.

    A range has up to three segments: its first page, its last page and the full pages between,
    which remain one segment even for `1..9999`. A range that is reversed or has a null bound
    produces one null segment.
    """
    start_page = _page("installfrom", page_size)
    end_page = _page("installto", page_size)
    segment_ids = f"if(installfrom <= installto, sequence(0, least({end_page} - {start_page}, 2)), NULL)"
    boundary_page_case = f"CASE piece WHEN 0 THEN {start_page} WHEN 1 THEN {end_page}"
    return receipts.selectExpr(
        "*", f"explode_outer({segment_ids}) AS piece"
    ).selectExpr(
        "*",
        f"{boundary_page_case} WHEN 2 THEN {start_page} + 1 END AS first_page",
        f"{boundary_page_case} WHEN 2 THEN {end_page} - 1 END AS last_page",
        f"if(piece = 0, {_slot_expr('installfrom', page_size)}, 0) AS first_slot",
        f"if(last_page = {end_page}, {_slot_expr('installto', page_size)}, {page_size - 1}) AS last_slot",
    )
