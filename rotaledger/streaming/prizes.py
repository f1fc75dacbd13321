"""Stream-stream join of auction wins and payouts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotaledger.functions.dates import days_between
from rotaledger.ledger.auctions import get_winning_tickets
from rotaledger.ledger.terms import IS_ACTIVE, TICKET_KEY
from rotaledger.sources.schemas import select_and_cast
from rotaledger.sources.tables import Source
from rotaledger.streaming.running import (
    CATCH_UP_TRIGGER,
    DEFAULT_SALT_BUCKETS,
    TriggerConfig,
    StreamJob,
    random_salt,
)

_MATCH_SCHEMA = """auction_id bigint, tktno int, tkt_suffix string, payout_date timestamp_ntz,
    debit_value decimal(30,2), wait_days bigint"""


def stream_prize_payout_match(
    spark: SparkSession,
    source: Source,
    *,
    folder: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    within_days: int = 45,
    lanes: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Join each win to its ticket's payouts in the next `within_days` days, in any arrival order.

    Matches are appended to `<folder>/table`. Adaptive skew handling does not apply to streaming
    joins, so two extra join keys spread out hot tickets. The first is a salt with `lanes` values:
    each payout gets a random one, and each win is replicated to all. The second is a time bin: a
    win stays in its own bin, and a payout is replicated to the one or two bins that can contain its
    wins. Each side is replicated on only one key, so the replication factors do not multiply.
    `within_days` and `lanes` must not change between runs that use the same `folder`.
    """
    if within_days < 0 or lanes < 1:
        raise ValueError(f"not a window and a number of lanes: {within_days}, {lanes}")
    days = int(within_days)

    def time_bin_sql(column: str, lookback_days: int = 0) -> str:
        return f"floor((unix_date(to_date({column})) - {lookback_days}) / {days + 1})"

    job = StreamJob(spark, source, folder, pace)
    wins = (
        get_winning_tickets(job.follow("auctions"))
        .selectExpr("*", f"{time_bin_sql('auctiondate')} AS slice")
        .selectExpr("*", f"explode(sequence(0, {int(lanes) - 1})) AS lane")
    )
    time_bins = (
        f"sequence({time_bin_sql('payout_date', days)}, {time_bin_sql('payout_date')})"
    )
    payouts = (
        job.follow("payouts")
        .filter(IS_ACTIVE)
        .selectExpr("*", f"explode({time_bins}) AS slice")
        .withColumn("lane", random_salt(lanes))
    )
    matches = (
        wins.join(payouts, [*TICKET_KEY, "slice", "lane"])
        .filter(
            f"payout_date BETWEEN auctiondate AND auctiondate + INTERVAL {days} DAYS"
        )
        .withColumn("wait_days", days_between("auctiondate", "payout_date"))
    )
    return job.keep_appending(select_and_cast(matches, _MATCH_SCHEMA))
