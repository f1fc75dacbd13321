"""Reports on historical cash inflows and outflows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    grouping_id,
    lit,
    sequence,
    to_date,
)

from rotaledger.defaults import CUTOFF, PERIOD_START, YEAR_END, YEAR_START
from rotaledger.functions.dates import (
    DateLike,
    as_date,
    validate_period,
    on_days,
    is_on_or_before_day,
)
from rotaledger.functions.money import total
from rotaledger.ledger.payments import get_payouts_as_of, get_receipts_as_of
from rotaledger.ledger.roster import get_holder_members, join_members
from rotaledger.operators.joins import union_all
from rotaledger.sources.schemas import select_and_cast
from rotaledger.sources.tables import Source, Tables


def branch_area_collection_totals(
    spark: SparkSession,
    source: Source,
    *,
    date_from: DateLike = PERIOD_START,
    date_to: DateLike = CUTOFF,
) -> DataFrame:
    """Roll up a period's collections and distinct payers by collector, area, branch and overall.

    Each member has one collector and one area, so pre-aggregating receipts by member makes payer
    counts additive and avoids a distinct count at every grain. Receipts with unmatched foreign
    keys are retained with null dimensions.
    """
    validate_period(date_from, date_to)
    tables = Tables(spark, source)
    sums = [
        F.sum("receipt_count").alias("receipt_count"),
        total("collected").alias("collected"),
    ]
    member_totals = (
        get_receipts_as_of(tables)
        .filter(on_days("receipt_date", date_from, date_to))
        .groupBy("holder_id")
        .agg(
            count("*").alias("receipt_count"), F.sum("credit_value").alias("collected")
        )
        .join(get_holder_members(tables), "holder_id", "left")
        .groupBy("member_id")
        .agg(*sums)
    )
    totals = (
        join_members(
            member_totals, tables.members.withColumn("is_known", lit(True)), "left"
        )
        .join(tables.areas.select("area_id", "branch_id"), "area_id", "left")
        .rollup(col("branch_id"), col("area_id"), col("fcno"))
        .agg(
            *sums,
            count("is_known").alias("payer_count"),
            grouping_id().alias("rolled_up"),
        )
        .withColumn(
            "grain",
            expr("array('collector', 'area', 'branch', 'total')[bit_count(rolled_up)]"),
        )
    )
    return select_and_cast(
        totals,
        """grain string, branch_id bigint, area_id bigint, fcno bigint, receipt_count bigint,
        payer_count bigint, collected decimal(30,2)""",
    )


def branch_cash_book(
    spark: SparkSession,
    source: Source,
    *,
    date_from: DateLike = YEAR_START,
    date_to: DateLike = YEAR_END,
) -> DataFrame:
    """Return each branch's daily receipts, late fees, payouts and running balance for a date range.

    Earlier transactions are posted to the day before the range, forming the opening balance
    for `closing_cash`.
    """
    validate_period(date_from, date_to)
    tables = Tables(spark, source)
    start_date = as_date(date_from)
    end_date = as_date(date_to)
    branches = tables.groups.filter("branchid IS NOT NULL").select(
        "groupid", "branchid"
    )
    receipts = get_receipts_as_of(tables)
    payouts = get_payouts_as_of(tables)
    transactions = union_all(
        [
            receipts.selectExpr(
                "groupid", "receipt_date AS at", "credit_value AS received"
            ),
            tables.holders.selectExpr(
                "groupid", "inline(late_fees) AS (at, late_fees)"
            ),
            payouts.selectExpr(
                "groupid", "payout_date AS at", "debit_value AS paid_out"
            ),
        ]
    )
    sums = [total(name).alias(name) for name in ("received", "late_fees", "paid_out")]
    daily_totals = (
        transactions.filter(is_on_or_before_day("at", end_date))
        .withColumn(
            "book_day", greatest(to_date("at"), lit(start_date - timedelta(days=1)))
        )
        .groupBy("groupid", "book_day")
        .agg(*sums)
        .join(branches, "groupid")
    )
    date_spine = (
        branches.select("branchid")
        .distinct()
        .withColumn("book_day", explode(sequence(lit(start_date), lit(end_date))))
    )
    window = Window.partitionBy("branchid").orderBy("book_day")
    cash_book = (
        union_all([daily_totals, date_spine])
        .groupBy("branchid", "book_day")
        .agg(*sums)
        .withColumn(
            "closing_cash", expr("sum(received + late_fees - paid_out)").over(window)
        )
        .filter(col("book_day") >= start_date)
    )
    return select_and_cast(
        cash_book,
        """branchid bigint, book_day date, received decimal(30,2), late_fees decimal(30,2),
        paid_out decimal(30,2), closing_cash decimal(30,2)""",
    )
