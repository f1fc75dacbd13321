"""Migrate stored listener triggers to the dot separator and check them against the request log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_replace, translate, zeroifnull

from rotaledger.operators.joins import lookup
from rotaledger.operators.wildcards import wildcard_join
from rotaledger.plans.shop.events import fired_triggers
from rotaledger.sources.folders import materialize, create_scratch_folder
from rotaledger.sources.stored import StoredTable
from rotaledger.sources.tables import Source, Tables

STORE_LISTENER_SCHEMA = "store_id bigint, trigger string, enabled boolean"


def listener_trigger_upgrade(
    spark: SparkSession, source: Source, *, folder: str | None = None
) -> DataFrame:
    """Write `event_listeners` with migrated triggers and report how often each listener fires.

    Every `|` is replaced with a dot, and `.index` before the last slash is removed. A listener is
    `silent` if it is disabled or its new trigger matches nothing in its store's log, `repaired` if
    only the new trigger matches, and `ok` otherwise. A rerun overwrites the stored table.
    """
    tables = Tables(spark, source)
    dotted_trigger = translate("trigger", "|", ".")
    listeners_table = StoredTable(
        spark, folder or create_scratch_folder(spark, "listeners")
    )
    listeners_table.write(
        tables.source.read(spark, "event_listeners", STORE_LISTENER_SCHEMA).select(
            zeroifnull("store_id").alias("store_id"),
            regexp_replace(dotted_trigger, r"\.index(/[^/]*+)\z", "$1").alias(
                "trigger"
            ),
            "enabled",
            col("trigger").alias("old_trigger"),
        )
    )

    listeners_df = listeners_table.read().withColumnRenamed("trigger", "new_trigger")
    pattern_expr = "explode(array(old_trigger, new_trigger)) AS pattern"
    patterns_df = listeners_df.selectExpr("store_id", pattern_expr)
    match_counts_df = _count_trigger_matches(patterns_df, tables.requests).withColumn(
        "enabled", lit(True)
    )
    for trigger_col, count_col in (
        ("old_trigger", "fired_before"),
        ("new_trigger", "fired_after"),
    ):
        counts_df = match_counts_df.withColumnsRenamed(
            {"pattern": trigger_col, "times": count_col}
        )
        listeners_df = lookup(
            listeners_df, counts_df, ["store_id", trigger_col, "enabled"]
        ).fillna(0, [count_col])
    return listeners_df.selectExpr(
        "store_id",
        "old_trigger",
        "new_trigger",
        "fired_before",
        "fired_after",
        """CASE WHEN fired_after = 0 THEN 'silent' WHEN fired_before = 0 THEN 'repaired'
                ELSE 'ok' END AS finding""",
    )


def _count_trigger_matches(patterns_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Count the matching logged triggers per store and `pattern`, as the `times` column."""
    triggers_df = fired_triggers(requests_df.fillna(0, ["store_id"]), "store_id")
    trigger_counts_df = materialize(
        triggers_df.groupBy("store_id", "trigger_name").count()
    )
    return (
        wildcard_join(
            patterns_df, trigger_counts_df, ["store_id"], "pattern", "trigger_name"
        )
        .join(trigger_counts_df, ["store_id", "trigger_name"])
        .groupBy("store_id", "pattern")
        .agg(F.sum("count").alias("times"))
    )
