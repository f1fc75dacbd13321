"""A stored table of account balances, updated incrementally from batches of ledger entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotaledger.ledger.terms import IS_ACTIVE
from rotaledger.sources.folders import create_scratch_folder
from rotaledger.sources.stored import DEFAULT_BUCKETS, KeyedTable, resolve_batch_id
from rotaledger.sources.tables import Source, Tables

_KEYS = ["group_id", "member_id", "ticket_no", "tkt_suffix"]


class BalanceTable(KeyedTable):
    """Entry count, balance, last entry and last batch per account, including unallocated ones."""

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        super().__init__(spark, folder, _KEYS, buckets=buckets)

    def add_entries(self, entries: DataFrame, batch: int) -> bool:
        """Upsert account balances from `entries`. Return False if the batch was already applied."""
        deltas = entries.filter(IS_ACTIVE).selectExpr(
            "groupid AS group_id",
            "member_id",
            "tktno AS ticket_no",
            "tkt_suffix",
            "1 AS entry_count",
            "coalesce(credit, 0) - coalesce(debit, 0) AS balance",
            "transaction_date AS last_transaction",
            f"{int(batch)} AS last_batch",
        )
        return self.merge(_aggregate_by_account(deltas), _aggregate_by_account, batch)


def _aggregate_by_account(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_KEYS).agg(
        F.sum("entry_count").alias("entry_count"),
        F.sum("balance").cast("decimal(30,2)").alias("balance"),
        F.max("last_transaction").alias("last_transaction"),
        F.max("last_batch").alias("last_batch"),
    )


def merge_ledger_batch(
    spark: SparkSession,
    source: Source,
    *,
    folder: str | None = None,
    batch: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Merge the source's ledger entries into the stored balances under the given batch ID."""
    batch = resolve_batch_id(folder, batch)
    table = BalanceTable(
        spark, folder or create_scratch_folder(spark, "balances"), buckets
    )
    table.add_entries(Tables(spark, source).entries, batch)
    return table.read()
