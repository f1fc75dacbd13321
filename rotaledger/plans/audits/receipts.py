"""Receipt audits covering installment ranges, amounts and holder attribution."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, max_by, min_by

from rotaledger.defaults import CUTOFF
from rotaledger.functions.dates import DateLike
from rotaledger.functions.money import total
from rotaledger.ledger.auctions import build_installment_schedule
from rotaledger.ledger.coverage import build_coverage_bitmaps, get_covered_ranges
from rotaledger.ledger.payments import filter_covering_receipts, get_receipts_as_of
from rotaledger.ledger.roster import get_holder_members, holder_rows
from rotaledger.ledger.terms import TICKET_KEY
from rotaledger.ledger.transfers import filter_effective_transfers
from rotaledger.operators.joins import as_of_join, lookup
from rotaledger.operators.ordering import running_total
from rotaledger.operators.ranges import interval_join
from rotaledger.sources.folders import materialize
from rotaledger.sources.schemas import select_and_cast
from rotaledger.sources.tables import Source, Tables


def overlapping_receipts(spark: SparkSession, source: Source) -> DataFrame:
    """Find receipt pairs that cover the same installment of a ticket, double-counting its interest.

    Two ranges overlap if and only if one contains the start of the other. An interval join on that
    start finds each pair once without comparing non-overlapping receipts.
    """
    receipts = filter_covering_receipts(Tables(spark, source).receipts)
    receipt_struct = (
        "struct(receipt_id AS id, installfrom, installto, receipt_date, credit_value)"
    )
    pairs = interval_join(
        receipts.selectExpr(
            *TICKET_KEY, "installfrom AS overlap_from", f"{receipt_struct} AS later"
        ),
        receipts.selectExpr(
            *TICKET_KEY, "installfrom", "installto", f"{receipt_struct} AS earlier"
        ),
        TICKET_KEY,
        at="overlap_from",
        low="installfrom",
        high="installto",
    )
    duplicate_key = ("installfrom", "installto", "receipt_date", "credit_value")
    unique_pairs = pairs.filter(
        "earlier.installfrom < later.installfrom OR earlier.id < later.id"
    )
    return unique_pairs.selectExpr(
        "least(earlier.id, later.id) AS first_id",
        "greatest(earlier.id, later.id) AS second_id",
        "overlap_from",
        "least(earlier.installto, later.installto) AS overlap_to",
        " AND ".join(f"earlier.{name} <=> later.{name}" for name in duplicate_key)
        + " AS is_double_entry",
    )


def skipped_installment_ranges(
    spark: SparkSession, source: Source, *, as_of: DateLike = CUTOFF
) -> DataFrame:
    """Find coverage gaps below each ticket's highest paid installment.

    The position reports treat these installments as paid.
    """
    covered_ranges = get_covered_ranges(
        build_coverage_bitmaps(get_receipts_as_of(Tables(spark, source), as_of))
    )
    ticket_window = Window.partitionBy(*TICKET_KEY)
    gaps = covered_ranges.select(
        *TICKET_KEY,
        "installfrom",
        lag("installto")
        .over(ticket_window.orderBy("installfrom"))
        .alias("covered_before"),
        F.max("installto").over(ticket_window).alias("paid_through"),
    )
    return gaps.filter("installfrom > 1").selectExpr(
        *TICKET_KEY,
        "greatest(covered_before + 1, 1) AS gap_from",
        "installfrom - 1 AS gap_to",
        "paid_through",
    )


def short_paid_receipts(
    spark: SparkSession, source: Source, *, min_shortfall: Decimal = Decimal("1.00")
) -> DataFrame:
    """Find receipts that settle auctioned installments for less than the amount due.

    The cost of each distinct installment range is computed once per group, regardless of how many
    receipts reference it.
    """
    tables = Tables(spark, source)
    range_key = ["groupid", "installfrom", "installto"]
    receipts = get_receipts_as_of(tables)
    auctioned_installments = build_installment_schedule(tables).filter(
        "auction_count > 0"
    )
    range_costs = (
        interval_join(
            auctioned_installments,
            receipts.select(*range_key).distinct(),
            ["groupid"],
            at="installno",
            low="installfrom",
            high="installto",
        )
        .groupBy(*range_key)
        .agg(count("*").alias("installment_count"), total("dividend").alias("dividend"))
        .join(tables.groups, "groupid")
        .selectExpr(
            *range_key,
            "installment_count",
            "CAST(installment_count * emdue - dividend AS decimal(30,2)) AS cost",
        )
    )
    receipt_shortfalls = (
        lookup(receipts, range_costs, range_key, "inner")
        .join(holder_rows(tables, "true").select("holder_id", "pct"), "holder_id")
        .withColumn("expected", expr("cost * pct"))
        .withColumn("shortfall", expr("expected - coalesce(credit_value, 0)"))
    )
    return select_and_cast(
        receipt_shortfalls.filter(col("shortfall") >= min_shortfall),
        """receipt_id bigint, installment_count bigint, expected decimal(30,6),
        shortfall decimal(30,6)""",
    )


def receipt_holder_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each receipt's booked member with the ticket's holder on the receipt date.

    Only transferred tickets are included. Before its first transfer, a ticket is attributed to the
    previous holder recorded on that transfer.
    """
    tables = Tables(spark, source)
    daily_transfers = (
        filter_effective_transfers(tables.transfers)
        .groupBy(*TICKET_KEY, expr("joining_date AS day"))
        .agg(
            F.max("transfer_id").alias("transfer_id"),
            max_by("newmember_id", "transfer_id").alias("newmember_id"),
            min_by("holder_id", "transfer_id").alias("holder_id"),
        )
    )
    original_holders = (
        daily_transfers.groupBy(*TICKET_KEY)
        .agg(min_by("holder_id", "day").alias("holder_id"))
        .join(get_holder_members(tables, "founder_id"), "holder_id", "left")
        .drop("holder_id")
    )
    receipts = get_receipts_as_of(tables).filter("receipt_date IS NOT NULL")
    dated_receipts = receipts.selectExpr(
        *TICKET_KEY, "receipt_id", "holder_id", "to_date(receipt_date) AS day"
    )
    transferred_ticket_receipts = materialize(
        lookup(dated_receipts, original_holders, TICKET_KEY, "inner")
    )
    return (
        as_of_join(
            transferred_ticket_receipts,
            daily_transfers.drop("holder_id"),
            TICKET_KEY,
            "day",
        )
        .join(get_holder_members(tables, "booked_to"), "holder_id", "left")
        .selectExpr(
            "receipt_id",
            "transfer_id",
            "coalesce(newmember_id, founder_id) AS held_by",
            "booked_to",
            "coalesce(held_by != booked_to, false) AS is_mismatch",
        )
    )


def receipt_audit_sample(
    spark: SparkSession,
    source: Source,
    *,
    first_point: int = 25_000,
    interval: int = 100_000,
) -> DataFrame:
    """Return a deterministic monetary-unit sample of receipts per branch.

    Sampling points fall at `first_point` and every `interval` after it in the branch's running
    total, ordered by receipt ID. A receipt is selected if its amount spans a sampling point, so
    selection probability is proportional to value.
    """
    if not 0 < first_point <= interval:
        raise ValueError(
            f"the first point, {first_point}, must lie within the first interval"
        )
    tables = Tables(spark, source)
    receipts = (
        get_receipts_as_of(tables)
        .filter("credit_value > 0")
        .join(tables.groups.select("groupid", "branchid"), "groupid", "left")
        .select("receipt_id", "branchid", "credit_value")
    )

    def count_points_up_to(amount_expr: str) -> Column:
        return expr(
            f"(bigint({amount_expr}) + {int(interval - first_point)}) div {int(interval)}"
        )

    running_totals = running_total(
        receipts, ["branchid"], ["receipt_id"], "credit_value", "running_value"
    )
    point_count = count_points_up_to("running_value") - count_points_up_to(
        "running_value - credit_value"
    )
    return select_and_cast(
        running_totals.withColumn("point_count", point_count).filter("point_count > 0"),
        """receipt_id bigint, branchid bigint, credit_value decimal(30,2),
        running_value decimal(30,2), point_count bigint""",
    )
