"""Daily balances and credit aging for members' running accounts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr, least, lit, when

from rotaledger.defaults import CUTOFF
from rotaledger.functions.dates import DateLike, as_date
from rotaledger.functions.money import clamp_zero
from rotaledger.ledger.accounts import get_member_daily_totals
from rotaledger.sources.schemas import select_and_cast
from rotaledger.sources.tables import Source, Tables


def member_daily_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each member's daily credits, debits, closing balance and overdraft start date."""
    running_window = Window.partitionBy("member_id").orderBy("entry_day")
    nonnegative_opening_day = expr(
        "if(closing_balance - credit + debit >= 0, entry_day, NULL)"
    )
    overdraft_start = F.max(nonnegative_opening_day).over(running_window)
    daily_balances = (
        get_member_daily_totals(Tables(spark, source))
        .withColumn("closing_balance", expr("sum(credit - debit)").over(running_window))
        .withColumn(
            "overdrawn_since", when(expr("closing_balance < 0"), overdraft_start)
        )
    )
    return select_and_cast(
        daily_balances,
        """member_id bigint, entry_day date, credit decimal(30,2), debit decimal(30,2),
        closing_balance decimal(30,2), overdrawn_since date""",
    )


def unspent_credit_aging(
    spark: SparkSession, source: Source, *, as_of: DateLike = CUTOFF
) -> DataFrame:
    """Return each member's unspent deposits and their age, applying withdrawals in FIFO order.

    A deposit is a day with a positive net amount. Its remaining amount is the cumulative deposits
    through that day less the member's total withdrawals, capped at the deposit amount.
    """
    member_window = Window.partitionBy("member_id")
    cumulative_deposits = F.sum(clamp_zero("deposited")).over(
        member_window.orderBy("entry_day")
    )
    total_withdrawals = F.sum(clamp_zero("-deposited")).over(member_window)
    deposits = (
        get_member_daily_totals(Tables(spark, source), as_of)
        .selectExpr("member_id", "entry_day", "credit - debit AS deposited")
        .withColumn(
            "remaining", least("deposited", cumulative_deposits - total_withdrawals)
        )
        .filter("remaining > 0")
        .withColumn("age_days", datediff(lit(as_date(as_of)), "entry_day"))
    )
    return select_and_cast(
        deposits.withColumnRenamed("entry_day", "deposit_day"),
        """member_id bigint, deposit_day date, deposited decimal(30,2), remaining decimal(30,2),
        age_days int""",
    )
