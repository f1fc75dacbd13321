"""Maintain the ownership history (SCD Type 2) of transferred tickets."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lead, max_by, row_number

from rotaledger.ledger.terms import TICKET_KEY
from rotaledger.ledger.transfers import filter_effective_transfers
from rotaledger.sources.folders import create_scratch_folder
from rotaledger.sources.stored import DEFAULT_BUCKETS, KeyedTable, resolve_batch_id
from rotaledger.sources.tables import Source, Tables


class TenureHistory(KeyedTable):
    """Contiguous ownership periods per ticket. Period 0 covers the time before the first transfer.

    Each period stores the transfer that opened it, so a ticket's periods can be rebuilt when a
    new or backdated transfer arrives, regardless of batch order.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        super().__init__(spark, folder, TICKET_KEY, buckets=buckets)

    def add_transfers(
        self, transfers: DataFrame, holders: DataFrame, batch: int
    ) -> bool:
        """Rebuild the affected tickets' periods. Return False if the batch was already applied."""
        openings = (
            filter_effective_transfers(transfers)
            .join(
                holders.selectExpr("holder_id", "member_id AS former_id"),
                "holder_id",
                "left",
            )
            .selectExpr(
                *TICKET_KEY,
                "joining_date AS valid_from",
                "transfer_id",
                "newmember_id AS member_id",
                "former_id",
            )
        )
        return self.merge(openings, _build_periods, batch)

    def periods(self) -> DataFrame:
        """Return each ticket's holder per period [`valid_from`, `valid_to`); null is unbounded."""
        return self.read().select(
            *TICKET_KEY, "period_no", "member_id", "valid_from", "valid_to"
        )


def _build_periods(openings: DataFrame) -> DataFrame:
    """Build ownership periods from the last transfer entered for each ticket and day."""
    ticket_window = Window.partitionBy(*TICKET_KEY).orderBy("valid_from")
    return (
        openings.filter("valid_from IS NOT NULL")
        .groupBy(*TICKET_KEY, "valid_from")
        .agg(
            F.max("transfer_id").alias("transfer_id"),
            max_by("member_id", "transfer_id").alias("member_id"),
            max_by("former_id", "transfer_id").alias("former_id"),
        )
        .withColumn("place", row_number().over(ticket_window))
        .withColumn("next_from", lead("valid_from").over(ticket_window))
        .selectExpr(
            *TICKET_KEY,
            "transfer_id",
            "former_id",
            """stack(2, place, member_id, valid_from, next_from,
                     if(place = 1, 0, NULL), former_id, NULL, valid_from)
               AS (period_no, member_id, valid_from, valid_to)""",
        )
        .filter("period_no IS NOT NULL")
    )


def merge_transfer_batch(
    spark: SparkSession,
    source: Source,
    *,
    folder: str | None = None,
    batch: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Merge the source's transfers into the stored tenure history under the given batch id."""
    batch = resolve_batch_id(folder, batch)
    tables = Tables(spark, source)
    history = TenureHistory(
        spark, folder or create_scratch_folder(spark, "tenure"), buckets
    )
    history.add_transfers(tables.transfers, tables.holders, batch)
    return history.periods()
