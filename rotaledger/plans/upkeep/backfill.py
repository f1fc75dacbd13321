"""Backfill of month-end arrears snapshots for each group."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    greatest,
    last_day,
    lit,
    to_date,
)

from rotaledger.defaults import YEAR_END
from rotaledger.functions.dates import DateLike, month_start, month_range, shift_month
from rotaledger.functions.money import total
from rotaledger.ledger.dues import dues
from rotaledger.sources.folders import materialized, create_scratch_folder
from rotaledger.sources.schemas import select_and_cast
from rotaledger.sources.stored import MonthlyTable
from rotaledger.sources.tables import Source, Tables


def month_end_arrears_backfill(
    spark: SparkSession,
    source: Source,
    *,
    folder: str | None = None,
    first_month: DateLike = date(2023, 1, 1),
    last_month: DateLike = YEAR_END,
    redo: bool = False,
    months_per_write: int = 12,
) -> DataFrame:
    """Backfill each group's open dues at every month end in a range and return the full table.

    Completed months are skipped unless `redo` is set, which overwrites them. The source tables are
    read once for all months, and results are committed in batches of `months_per_write` months.
    """
    if months_per_write < 1:
        raise ValueError(f"a write holds at least one month, not {months_per_write}")
    table = MonthlyTable(
        spark, folder or create_scratch_folder(spark, "arrears"), "month_end"
    )
    completed = {} if redo else table.months()
    months = month_range(first_month, last_month)
    requested = [shift_month(month, 1) - timedelta(days=1) for month in months]
    missing = [month_end for month_end in requested if month_end not in completed]
    if missing:
        with materialized(
            _open_due_intervals(Tables(spark, source), missing[0], missing[-1])
        ) as intervals:
            for start in range(0, len(missing), months_per_write):
                month_ends = missing[start : start + months_per_write]
                table.replace_months(
                    _build_snapshots(intervals, month_ends), month_ends
                )
    return table.read()


def _open_due_intervals(
    tables: Tables, first_month_end: date, last_month_end: date
) -> DataFrame:
    """Return dues open at any month end in the range as `[open_from, paid_month)` intervals."""
    return (
        dues(tables)
        .select(
            "groupid",
            "holder_id",
            "share",
            greatest(last_day(to_date("due_at")), lit(first_month_end)).alias(
                "open_from"
            ),
            month_start("paid_at").alias("paid_month"),
        )
        .filter(col("open_from") <= last_month_end)
        .filter("paid_month IS NULL OR open_from < paid_month")
    )


def _build_snapshots(intervals: DataFrame, month_ends: Sequence[date]) -> DataFrame:
    snapshots = (
        intervals.withColumn("month_end", explode(lit(list(month_ends))))
        .filter(
            "month_end >= open_from AND (paid_month IS NULL OR month_end < paid_month)"
        )
        .groupBy("month_end", "groupid")
        .agg(
            count("*").alias("open_dues"),
            count_distinct("holder_id").alias("holders_behind"),
            total("share").alias("open_amount"),
        )
    )
    return select_and_cast(
        snapshots,
        """month_end date, groupid bigint, open_dues bigint, holders_behind bigint,
        open_amount decimal(30,6)""",
    )
