"""Approximate distinct member counts and heavy hitters for ledger activity."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from rotaledger.functions.dates import month_start
from rotaledger.ledger.terms import IS_ACTIVE, IS_ALLOCATED
from rotaledger.sources.folders import create_scratch_folder
from rotaledger.sources.stored import StoredTable
from rotaledger.sources.tables import Source, Tables

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14

# A frequent-items sketch that tracks k items overcounts by at most 3.5 / k of the total.
_ITEM_ERROR_FACTOR = 3.5

# Per-task sketches are first merged into this many buckets, so no task has to read all of them.
_MERGE_BUCKETS = 64


def branch_month_summaries(tables: Tables) -> DataFrame:
    """Return `entry_count` and a HyperLogLog sketch of `members` per branch and month.

    Entries are pre-aggregated by group and month before the join to groups. This avoids skew by
    reducing high-volume groups, and the null group of unallocated entries, to one row per month.
    """
    return (
        tables.entries.filter(
            f"{IS_ACTIVE} AND member_id IS NOT NULL AND transaction_date IS NOT NULL"
        )
        .groupBy(
            expr(f"if({IS_ALLOCATED}, groupid, NULL) AS groupid"),
            month_start("transaction_date").alias("month_start"),
        )
        .agg(
            count("*").alias("entry_count"),
            hll_sketch_agg("member_id", _REGISTER_BITS).alias("members"),
        )
        .join(tables.groups.select("groupid", "branchid"), "groupid", "left")
        .groupBy("branchid", "month_start")
        .agg(
            F.sum("entry_count").alias("entry_count"),
            hll_union_agg("members").alias("members"),
        )
    )


def approx_transacting_members(
    spark: SparkSession, source: Source, *, folder: str | None = None
) -> DataFrame:
    """Count entries and estimate distinct members by branch and month, branch, month and overall.

    One summary per branch and month is stored, and all grains are rolled up from those. Unallocated
    entries and unknown groups have a null branch.
    """
    summary_table = StoredTable(
        spark, folder or create_scratch_folder(spark, "activity")
    )
    summary_table.write(branch_month_summaries(Tables(spark, source)))
    return (
        summary_table.read()
        .cube("branchid", "month_start")
        .agg(
            expr(
                "array('branch_month', 'branch', 'month', 'total')[grouping_id()] AS grain"
            ),
            F.sum("entry_count").alias("entry_count"),
            hll_sketch_estimate(hll_union_agg("members")).alias("member_estimate"),
        )
        .select("grain", "branchid", "month_start", "entry_count", "member_estimate")
    )


def approx_busiest_members(
    spark: SparkSession,
    source: Source,
    *,
    min_part: float = 0.0004,
    max_error: float = 0.0002,
) -> DataFrame:
    """Find members whose share of all active ledger entries exceeds `min_part`, in one scan.

    The sketch never undercounts, so there are no false negatives. It may overcount by up to
    `max_error` of the total, so members just below the threshold may be included. No shuffle by
    member is needed.
    """
    if not 0 < max_error <= min_part / 2:
        raise ValueError(f"the error must be positive and at most half of {min_part}")
    max_items_tracked = math.ceil(_ITEM_ERROR_FACTOR / max_error)
    top_k = math.ceil(1 / (min_part - max_error))
    return (
        Tables(spark, source)
        .entries.filter(f"{IS_ACTIVE} AND member_id IS NOT NULL")
        .selectExpr("member_id", f"spark_partition_id() % {_MERGE_BUCKETS} AS lane")
        .groupBy("lane")
        .agg(
            expr(f"approx_top_k_accumulate(member_id, {max_items_tracked}) AS sketch"),
            count("*").alias("entries"),
        )
        # Group by a constant so that an empty ledger yields no rows instead of an invalid sketch.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("entries").alias("total_entries"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (member_id, entry_estimate)",
            "total_entries",
        )
        .filter(col("entry_estimate") > col("total_entries") * min_part)
    )
