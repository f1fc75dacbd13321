"""Match logged event triggers to their listeners."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    posexplode,
    row_number,
    when,
)

from rotaledger.functions.text import matches_wildcard
from rotaledger.operators.joins import lookup
from rotaledger.operators.wildcards import wildcard_join
from rotaledger.sources.tables import Source, Tables

LISTENER_SCHEMA = (
    "listener_code string, pattern string, sort_order int, enabled boolean"
)

_MATCH_COLUMNS = (
    "request_id",
    "trigger_no",
    "trigger_name",
    "listener_code",
    "run_order",
)


@dataclass(frozen=True)
class Listener:
    """An event listener for triggers that match `pattern`, where `*` matches any text."""

    code: str
    pattern: str
    sort_order: int = 0
    enabled: bool = True


LISTENERS = (
    Listener("trace", "*/before", 0),
    Listener("skin", "view/*/before", 1),
    Listener("frame", "view/frame/top/*", 1),
    Listener("basket", "controller/basket/basket.add/before", 2),
    Listener("stock", "model/stock/item/get_*/after", 3),
    Listener("saves", "controller/*.save/*", 5),
    Listener("legacy", "*", 0, enabled=False),
)


def event_listener_match(
    spark: SparkSession, source: Source, *, listeners: Sequence[Listener] = LISTENERS
) -> DataFrame:
    """Match each request's triggers to enabled listeners, numbered in execution order.

    The listeners are static configuration, so they are sorted once and evaluated per row, which
    avoids both a join and a window. For a table of listeners, see `stored_listener_match`.
    """
    sorted_listeners = sorted(
        (listener for listener in listeners if listener.enabled),
        key=lambda listener: (listener.sort_order, listener.code),
    )
    matched_codes = array(
        *(
            when(matches_wildcard("trigger_name", listener.pattern), listener.code)
            for listener in sorted_listeners
        )
    ).cast("array<string>")
    return (
        fired_triggers(Tables(spark, source).requests)
        .select(
            "*",
            posexplode(array_compact(matched_codes)).alias(
                "run_place", "listener_code"
            ),
        )
        .withColumn("run_order", col("run_place") + 1)
        .select(*_MATCH_COLUMNS)
    )


def stored_listener_match(
    spark: SparkSession, source: Source, *, table: str = "listeners"
) -> DataFrame:
    """Match triggers as in `event_listener_match`, using a `LISTENER_SCHEMA` table of any size.

    Each distinct trigger is matched once, using a pattern index. Duplicate listener rows each
    produce a match, and a null sort order or code sorts first.
    """
    tables = Tables(spark, source)
    listeners_df = tables.source.read(spark, table, LISTENER_SCHEMA).filter("enabled")
    trigger_names_df = tables.requests.selectExpr("explode(fired) AS trigger_name")
    run_order_window = Window.partitionBy("trigger_name").orderBy(
        "sort_order", "listener_code"
    )
    matches_df = (
        wildcard_join(listeners_df, trigger_names_df, [], "pattern", "trigger_name")
        .join(listeners_df, "pattern")
        .withColumn("run_order", row_number().over(run_order_window))
    )
    return lookup(
        fired_triggers(tables.requests), matches_df, ["trigger_name"], "inner"
    ).select(*_MATCH_COLUMNS)


def fired_triggers(requests_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate requests and explode their triggers into `trigger_no` and `trigger_name`."""
    return (
        requests_df.select("request_id", *extra_columns, "fired")
        .distinct()
        .selectExpr(
            "* EXCEPT (fired)", "posexplode(fired) AS (trigger_no, trigger_name)"
        )
        .withColumn("trigger_no", col("trigger_no") + 1)
    )
