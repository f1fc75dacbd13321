"""Incrementally refresh stored monthly collection totals from new and backdated receipts."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr, isnull, lit

from rotaledger.functions.dates import DateLike, as_datetime, is_before, month_start
from rotaledger.functions.money import total
from rotaledger.ledger.payments import get_receipts_as_of
from rotaledger.sources.folders import create_scratch_folder
from rotaledger.sources.stored import MonthlyTable
from rotaledger.sources.tables import Source, Tables

_CHECKSUM = "bit_xor(xxhash64(receipt_id, groupid, holder_id, credit_value))"


class CollectionTotals(MonthlyTable):
    """Receipt count, distinct payers and amount per month and group, tagged with a revision."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, "month_start")

    def refresh(self, receipts: DataFrame, load_end: datetime) -> bool:
        """Recompute the months whose receipts changed. Return False if there is nothing to do.

        `receipts` must hold all dated receipts entered before `load_end`, because distinct payer
        counts are not additive. Each revision stores a checksum per month, which also detects
        receipts that were cancelled, corrected or entered without a timestamp. Stale loads are
        skipped.
        """
        latest = next(self.versions(), None)
        if latest and load_end < as_datetime(latest.note["load_end"]):
            return False
        receipts = receipts.withColumn("month_start", month_start("receipt_date"))
        per_month = receipts.groupBy(col("month_start").cast("string")).agg(
            expr(_CHECKSUM)
        )
        checksums = dict(per_month.collect())
        stored_checksums = latest.note["checksums"] if latest else {}
        checksum_diff = checksums.items() ^ stored_checksums.items()
        changed_months = sorted(
            {date.fromisoformat(month) for month, _ in checksum_diff}
        )
        if latest and not changed_months:
            return False

        revision = latest.note["revision"] + 1 if latest else 1
        totals = (
            receipts.filter(
                ~is_before("receipt_date", min(changed_months, default=date.max))
            )
            .filter(col("month_start").isin(changed_months))
            .groupBy("month_start", "groupid")
            .agg(
                count("*").alias("receipt_count"),
                count_distinct("holder_id").alias("payer_count"),
                total("credit_value").cast("decimal(30,2)").alias("collected"),
                lit(revision).alias("revision"),
            )
        )
        self.replace_months(
            totals,
            changed_months,
            revision=revision,
            load_end=load_end.isoformat(),
            checksums=checksums,
        )
        return True


def monthly_collections_refresh(
    spark: SparkSession,
    source: Source,
    *,
    folder: str | None = None,
    load_ends: Sequence[DateLike | None] = (date(2024, 7, 1), None),
) -> DataFrame:
    """Refresh the stored monthly totals for each load in order, and return them.

    A load includes the receipts entered before its cutoff, or all receipts if the cutoff is None.
    Receipts with no entry time are in every load. A load with changes rewrites only the affected
    months and tags them with the next revision. Rerun the same call at any time to pick up newly
    arrived receipts.
    """
    cutoffs = [as_datetime(load_end or date.max) for load_end in load_ends]
    if not cutoffs or cutoffs != sorted(set(cutoffs)):
        raise ValueError(f"the loads must end one after another: {load_ends}")
    table = CollectionTotals(
        spark, folder or create_scratch_folder(spark, "collections")
    )
    receipts = get_receipts_as_of(Tables(spark, source)).filter(
        "receipt_date IS NOT NULL"
    )
    for load_end, cutoff in zip(load_ends, cutoffs):
        in_load = (
            isnull("entered_at") | is_before("entered_at", cutoff)
            if load_end
            else lit(True)
        )
        table.refresh(receipts.filter(in_load), cutoff)
    return table.read()
