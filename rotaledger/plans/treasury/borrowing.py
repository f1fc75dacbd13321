"""The implied interest rate an auction winner pays for receiving the pot early."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, lead

from rotaledger.functions.annuities import solve_growth_factor
from rotaledger.functions.money import total
from rotaledger.ledger.auctions import auctions_held, winning_discount
from rotaledger.operators.joins import lookup, union_all
from rotaledger.sources.schemas import select_and_cast
from rotaledger.sources.tables import Source, Tables


def prize_borrowing_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return the loan and monthly growth factor for each auction won before the last installment.

    `net_loan` is the prize minus the installments paid up to the win, and is repaid by the
    remaining installments. The monthly rate is `monthly_factor - 1` and may be negative.
    """
    tables = Tables(spark, source)
    wins = auctions_held(tables).select(
        "auction_id", "groupid", "installno", winning_discount().alias("discount")
    )
    loans = (
        lookup(wins, _cost_intervals(tables), ["groupid"], "inner")
        .filter("installno >= 1 AND installno < duration")
        .selectExpr(
            "auction_id",
            """pot - discount - aggregate(
                 filter(runs, run -> run.first <= installno),
                 CAST(0 AS decimal(30,2)),
                 (paid, run) -> CAST(
                   paid + run.amount * (least(run.last, installno) - run.first + 1)
                   AS decimal(30,2))) AS net_loan""",
            """transform(
                 filter(runs, run -> run.last > installno),
                 run -> struct(CAST(greatest(run.first - installno, 1) AS double) AS first,
                               CAST(run.last - installno AS double) AS last,
                               CAST(run.amount AS double) AS amount)) AS repayments""",
        )
        .filter("net_loan > 0 AND size(repayments) > 0")
    )
    return select_and_cast(
        loans.withColumn(
            "monthly_factor", solve_growth_factor("net_loan", "repayments")
        ),
        "auction_id bigint, net_loan decimal(30,2), monthly_factor double",
    )


def _cost_intervals(tables: Tables) -> DataFrame:
    """Encode each group's term as `runs`: installments `first` to `last` at a positive `amount`.

    Each installment reduced by a dividend forms one interval, as does the full-cost range after it.
    The array therefore grows with the group's distinct dividend targets, not its auction row count.
    """
    groups = tables.groups.select("groupid", "duration", "emdue", "pot")
    dividends = auctions_held(tables).filter("dividend_for >= 1")
    boundaries = (
        union_all(
            [
                dividends.selectExpr(
                    "groupid", "CAST(dividend_for AS bigint) AS mark", "dividend"
                ),
                groups.selectExpr("groupid", "0L AS mark"),
            ]
        )
        .groupBy("groupid", "mark")
        .agg(total("dividend").alias("dividend"))
        .join(groups, "groupid")
        .filter("mark <= duration")
        .withColumn(
            "next_mark",
            lead("mark").over(Window.partitionBy("groupid").orderBy("mark")),
        )
    )
    return (
        boundaries.selectExpr(
            "groupid",
            "duration",
            "pot",
            """stack(2, mark, mark, CAST(emdue - dividend AS decimal(26,2)),
                     mark + 1, coalesce(next_mark - 1, duration), CAST(emdue AS decimal(26,2)))
               AS (first, last, amount)""",
        )
        .filter("first BETWEEN 1 AND last AND amount > 0")
        .groupBy("groupid", "duration", "pot")
        .agg(expr("sort_array(collect_list(struct(first, last, amount))) AS runs"))
    )
