"""Percentiles of member payment delays."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from rotaledger.functions.dates import days_between, quarter_start
from rotaledger.ledger.dues import dues
from rotaledger.sources.tables import Source, Tables

PERCENTILES = (50, 90, 99)


def approx_payment_delay_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute percentiles of the days from due date to first payment, per branch and quarter.

    Delays are whole days, so their histogram can be merged by adding counts and its size is bounded
    by the date range. Quantiles computed from it have no rank error.
    """
    group_columns = ["branchid", "quarter_start"]
    group_window = Window.partitionBy(*group_columns)
    quantiles = (
        expr(
            f"min(delay) FILTER (WHERE so_far * 100 >= in_all * {percentile}) AS p{percentile}"
        )
        for percentile in PERCENTILES
    )
    return (
        dues(Tables(spark, source))
        .filter("paid_at IS NOT NULL")
        .groupBy(
            "branchid",
            quarter_start("due_at").alias("quarter_start"),
            days_between("due_at", "paid_at").alias("delay"),
        )
        .agg(count("*").alias("dues"))
        .withColumn("so_far", F.sum("dues").over(group_window.orderBy("delay")))
        .withColumn("in_all", F.sum("dues").over(group_window))
        .groupBy(*group_columns)
        .agg(F.sum("dues").alias("paid_count"), *quantiles)
    )
