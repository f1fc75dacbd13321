"""Member balances from the stream of ledger entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from rotaledger.ledger.accounts import balance
from rotaledger.ledger.terms import IS_ACTIVE, IS_UNALLOCATED
from rotaledger.sources.stored import DEFAULT_BUCKETS
from rotaledger.sources.tables import Source
from rotaledger.streaming.running import CATCH_UP_TRIGGER, TriggerConfig, StreamJob


def stream_member_balances(
    spark: SparkSession,
    source: Source,
    *,
    folder: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Update each member's allocated and unallocated balances as ledger entries arrive.

    Running totals are kept in Spark's state store, so a micro-batch updates only its own members.
    """
    job = StreamJob(spark, source, folder, pace)
    is_allocated = f"({IS_UNALLOCATED}) IS NOT TRUE"
    balances = (
        job.follow("running_account")
        .filter(f"{IS_ACTIVE} AND member_id IS NOT NULL")
        .groupBy("member_id")
        .agg(
            count("*").alias("entry_count"),
            balance(is_allocated).cast("decimal(30,2)").alias("allocated_balance"),
            balance(IS_UNALLOCATED).cast("decimal(30,2)").alias("unallocated_balance"),
            F.max("transaction_date").alias("last_transaction"),
        )
    )
    return job.keep_current(balances, ["member_id"], buckets=buckets)
