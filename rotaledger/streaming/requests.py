"""Traffic and security metrics from a request log with duplicate and late-arriving events."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from rotaledger.functions.dates import hour_start
from rotaledger.functions.routes import HOME_ROUTE, clean_route
from rotaledger.operators.ranges import merge_intervals
from rotaledger.plans.shop.permissions import (
    IS_SAVE,
    STAFF_PERMISSIONS,
    Permissions,
    has_save_permission,
)
from rotaledger.sources.stored import DEFAULT_BUCKETS
from rotaledger.sources.tables import Source
from rotaledger.streaming.running import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    StreamJob,
    first_deliveries,
)


def stream_route_traffic(
    spark: SparkSession,
    source: Source,
    *,
    folder: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    buckets: int = 1,
) -> DataFrame:
    """Count deduplicated requests and staff requests per hour and route."""
    job = StreamJob(spark, source, folder, pace)
    keys = ["hour_start", "clean_route"]

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("request_count").alias("request_count"),
            F.sum("staff_count").alias("staff_count"),
        )

    requests_df = (
        job.follow("shop_requests")
        .filter("requested_at IS NOT NULL")
        .select(
            "request_id",
            hour_start("requested_at").alias("hour_start"),
            clean_route(coalesce("route", lit(HOME_ROUTE))).alias("clean_route"),
            expr("CAST(user_group IS NOT NULL AS int) AS staff_count"),
        )
    )
    deduplicated_df = first_deliveries(requests_df).withColumn("request_count", lit(1))
    return job.keep_current(
        deduplicated_df,
        keys,
        sum_counts,
        sum_counts,
        buckets=buckets,
        dated="hour_start",
    )


def stream_denied_save_bursts(
    spark: SparkSession,
    source: Source,
    *,
    folder: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    buckets: int = DEFAULT_BUCKETS,
    gap_minutes: int = 10,
    permissions: Mapping[str, Permissions] = STAFF_PERMISSIONS,
) -> DataFrame:
    """Find bursts of two or more denied saves per session, with gaps shorter than `gap_minutes`.

    Isolated denials are also stored, since a late request can merge them into a burst. Denials in
    the same tumbling window of `gap_minutes` always belong to one burst, so they are pre-aggregated
    per window. Even a high-volume session then has only one row per window to sort.
    """
    if gap_minutes < 1:
        raise ValueError(f"the gap is at least one minute, not {gap_minutes}")
    job = StreamJob(spark, source, folder, pace)
    total_denied = F.sum("denied_count").alias("denied_count")

    def aggregate_by_window(df: DataFrame) -> DataFrame:
        window_expr = f"(hour(requested_at) * 60 + minute(requested_at)) div {int(gap_minutes)} AS slot"
        return (
            df.groupBy(
                "session_id", expr("to_date(requested_at) AS day"), expr(window_expr)
            )
            .agg(
                F.min("requested_at").alias("first_at"),
                F.max("requested_at").alias("last_at"),
                count("*").alias("denied_count"),
            )
            .drop("day", "slot")
        )

    def merge_bursts(intervals_df: DataFrame) -> DataFrame:
        gap = expr(f"INTERVAL {int(gap_minutes)} MINUTES")
        return merge_intervals(
            intervals_df, ["session_id"], "first_at", "last_at", gap, total_denied
        )

    denied_df = (
        job.follow("shop_requests")
        .filter(f"{IS_SAVE} AND session_id IS NOT NULL AND requested_at IS NOT NULL")
        .filter(~has_save_permission(permissions))
        .select("request_id", "session_id", "requested_at")
        .transform(first_deliveries)
    )
    bursts_df = job.keep_current(
        denied_df, ["session_id"], aggregate_by_window, merge_bursts, buckets=buckets
    )
    return bursts_df.filter("denied_count > 1")
