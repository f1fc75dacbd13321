"""Daily totals, duplicate alerts and installment coverage from the stream of receipts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from rotaledger.functions.money import total
from rotaledger.ledger.coverage import (
    PAGE_SPAN_KEY,
    build_coverage_bitmaps,
    get_covered_ranges,
)
from rotaledger.ledger.roster import get_holder_members, join_members
from rotaledger.ledger.terms import IS_ACTIVE, TICKET_KEY
from rotaledger.sources.stored import DEFAULT_BUCKETS
from rotaledger.sources.tables import Source, Tables
from rotaledger.streaming.running import CATCH_UP_TRIGGER, TriggerConfig, StreamJob

_PAYMENT_COLUMNS = [
    *TICKET_KEY,
    "installfrom",
    "installto",
    "receipt_date",
    "credit_value",
]


def stream_area_daily_collections(
    spark: SparkSession,
    source: Source,
    *,
    folder: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    buckets: int = 1,
    period: str = "month",
) -> DataFrame:
    """Aggregate receipt counts and amounts by area and receipt date, including backdated receipts.

    Each micro-batch is pre-aggregated by holder before joining to the roster, which is reloaded
    every batch to pick up new holders. Totals are partitioned by `period`, and a batch rewrites
    only the affected partitions. A day has at most one row per area, so daily partitions would
    usually produce very small files.
    """
    job = StreamJob(spark, source, folder, pace)
    keys = ["area_id", "receipt_day"]

    def sum_collections(df: DataFrame, group_by: list[str] = keys) -> DataFrame:
        return df.groupBy(*group_by).agg(
            F.sum("receipt_count").alias("receipt_count"),
            total("collected").cast("decimal(30,2)").alias("collected"),
        )

    def aggregate_by_area(batch_df: DataFrame) -> DataFrame:
        tables = Tables(batch_df.sparkSession, source)
        holder_totals = sum_collections(batch_df, ["holder_id", "receipt_day"])
        totals_with_members = holder_totals.join(
            get_holder_members(tables), "holder_id", "left"
        )
        return sum_collections(
            join_members(totals_with_members, tables.members, "left")
        )

    receipts = (
        job.follow("receipts")
        .filter(f"{IS_ACTIVE} AND receipt_date IS NOT NULL")
        .selectExpr(
            "holder_id",
            "to_date(receipt_date) AS receipt_day",
            "1 AS receipt_count",
            "credit_value AS collected",
        )
    )
    totals = job.keep_current(
        receipts,
        keys,
        aggregate_by_area,
        sum_collections,
        buckets=buckets,
        dated="receipt_day",
        period=period,
    )
    totals_with_areas = totals.join(Tables(spark, source).areas, "area_id", "left")
    return totals_with_areas.select(*keys, "area_name", "receipt_count", "collected")


def stream_receipt_double_entries(
    spark: SparkSession,
    source: Source,
    *,
    folder: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    buckets: int = 1,
) -> DataFrame:
    """Return one alert per payment with duplicate receipts, however far apart they arrive."""
    job = StreamJob(spark, source, folder, pace)
    excess_value = expr("credit_value * (entry_count - 1)")
    alerts = (
        job.follow("receipts")
        .filter(IS_ACTIVE)
        .dropna(subset=_PAYMENT_COLUMNS)
        .groupBy(*_PAYMENT_COLUMNS)
        .agg(
            F.min("receipt_id").alias("first_id"),
            F.max("receipt_id").alias("last_id"),
            count("*").alias("entry_count"),
        )
        .filter("entry_count > 1")
        .withColumn("excess_value", excess_value.cast("decimal(30,2)"))
    )
    return job.keep_current(
        alerts, _PAYMENT_COLUMNS, buckets=buckets, dated="receipt_date"
    ).drop(*_PAYMENT_COLUMNS)


def stream_installment_coverage(
    spark: SparkSession,
    source: Source,
    *,
    folder: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Track each ticket's paid installments as receipts arrive, in any order.

    Coverage is stored as bitmaps in both Spark's state store and the output table. A receipt
    only sets bits, so order does not matter and a late-arriving receipt can fill a gap.
    """
    job = StreamJob(spark, source, folder, pace)
    bitmaps = build_coverage_bitmaps(job.follow("receipts").filter("installfrom >= 1"))
    return (
        get_covered_ranges(job.keep_current(bitmaps, PAGE_SPAN_KEY, buckets=buckets))
        .groupBy(*TICKET_KEY)
        .agg(
            expr("sum(installto - installfrom + 1) AS covered_count"),
            count("*").alias("range_count"),
            F.max("installto").alias("paid_through"),
            expr("max(if(installfrom = 1, installto, 0)) AS unbroken_through"),
        )
    )
