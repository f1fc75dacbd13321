"""Cash flow projections and planned-versus-actual variance for the installment schedule."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from rotaledger.defaults import CUTOFF
from rotaledger.functions.dates import DateLike, is_on_or_before, month_start
from rotaledger.functions.money import total
from rotaledger.ledger.auctions import build_installment_schedule
from rotaledger.ledger.coverage import with_coverage
from rotaledger.ledger.roster import holder_rows, join_groups
from rotaledger.ledger.terms import IS_ACTIVE
from rotaledger.operators.ordering import first_per_key
from rotaledger.sources.schemas import select_and_cast
from rotaledger.sources.tables import Source, Tables


def cash_flow_projection(
    spark: SparkSession, source: Source, *, as_of: DateLike = CUTOFF
) -> DataFrame:
    """Project each branch's monthly collections after the cutoff as planned dues minus prepayments.

    Estimates are deduplicated per installment by latest auction date, then lowest due amount.
    """
    tables = Tables(spark, source)
    latest_estimates = first_per_key(
        tables.estimates.dropna(),
        ["groupid", "installno"],
        [desc("auctiondate"), "dueamount"],
    )
    future_estimates = latest_estimates.filter(~is_on_or_before("auctiondate", as_of))
    projected_dues = with_coverage(
        join_groups(
            holder_rows(tables),
            tables.groups.filter(f"{IS_ACTIVE} AND is_finished = 0"),
        ),
        future_estimates.withColumn("month_start", month_start("auctiondate")),
        tables.receipts,
        is_paid=is_on_or_before("receipt_date", as_of),
    )
    monthly_totals = projected_dues.groupBy("branchid", "month_start").agg(
        count("*").alias("installment_count"),
        total("dueamount * pct").alias("planned"),
        total("dueamount * pct", "is_paid").alias("prepaid"),
    )
    return select_and_cast(
        monthly_totals.withColumn("expected", expr("planned - prepaid")),
        """branchid bigint, month_start date, installment_count bigint, planned decimal(30,6),
        prepaid decimal(30,6), expected decimal(30,6)""",
    )


def estimate_variance(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the dates and due amounts of each group's planned and auctioned installments."""
    tables = Tables(spark, source)
    planned = tables.estimates.groupBy("groupid", "installno").agg(
        F.min("auctiondate").alias("planned_date"),
        F.min("dueamount").alias("planned_due"),
    )
    auctioned = build_installment_schedule(tables).filter("auction_count > 0")
    window = Window.partitionBy("groupid").orderBy("installno")
    variances = (
        planned.join(auctioned, ["groupid", "installno"], "full")
        .filter("installno IS NOT NULL")
        .join(tables.groups.select("groupid", "emdue"), "groupid")
        .selectExpr(
            "*",
            "to_date(due_at) AS actual_date",
            "datediff(actual_date, planned_date) AS slip_days",
            "if(auction_count > 0, emdue - coalesce(dividend, 0), NULL) AS actual_due",
            "actual_due - planned_due AS due_variance",
        )
        .withColumn(
            "cumulative_variance", expr("sum(coalesce(due_variance, 0))").over(window)
        )
    )
    return select_and_cast(
        variances,
        """groupid bigint, installno int, planned_date date, actual_date date, slip_days int,
        planned_due decimal(30,2), actual_due decimal(30,2), due_variance decimal(30,2),
        cumulative_variance decimal(30,2)""",
    )
