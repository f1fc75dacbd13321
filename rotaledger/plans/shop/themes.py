"""Resolve the template for each storefront view from the themes enabled at request time."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit

from rotaledger.functions.text import extract_wildcard_match
from rotaledger.operators.ordering import first_per_key, with_latest_before
from rotaledger.operators.wildcards import wildcard_join
from rotaledger.plans.shop.events import LISTENER_SCHEMA, fired_triggers
from rotaledger.plans.shop.permissions import (
    PERMISSIONS_SCHEMA,
    STAFF_PERMISSIONS,
    Permissions,
    permissions_to_df,
)
from rotaledger.plans.shop.settings import authorize_saves, posted_value
from rotaledger.sources.folders import create_scratch_folder
from rotaledger.sources.schemas import create_summary_df, select_and_cast
from rotaledger.sources.stored import StoredTable
from rotaledger.sources.tables import DataFrameSource, Source, Tables

# A theme's code is also its listener code, settings group name and folder name.
THEME_TABLES = {
    "theme_listeners": LISTENER_SCHEMA,
    "theme_templates": "listener_code string, template_name string",
    "staff_rights": PERMISSIONS_SCHEMA,
}

_VIEW_KEYS = ["request_id", "trigger_no"]


@dataclass(frozen=True)
class Theme:
    """An extension that overrides `templates`, identified by the text `*` matches in a trigger."""

    code: str
    templates: Sequence[str]
    pattern: str = "view/*/before"
    sort_order: int = 0


THEMES = (Theme("skin", ("frame/top",)),)


def theme_override_replay(
    spark: SparkSession,
    source: Source,
    *,
    folder: str | None = None,
    themes: Sequence[Theme] = THEMES,
    rights: Mapping[str, Permissions] = STAFF_PERMISSIONS,
) -> DataFrame:
    """Write the themes and permissions to `THEME_TABLES` and run `rendered_templates` on them."""
    folder = folder or create_scratch_folder(spark, "themes")
    listener_rows = [
        (theme.code, theme.pattern, theme.sort_order, True) for theme in themes
    ]
    template_rows = [(theme.code, name) for theme in themes for name in theme.templates]
    config_dfs = {
        "theme_listeners": create_summary_df(
            spark, listener_rows, THEME_TABLES["theme_listeners"]
        ),
        "theme_templates": create_summary_df(
            spark, template_rows, THEME_TABLES["theme_templates"]
        ),
        "staff_rights": permissions_to_df(spark, rights),
    }
    source_dfs = {"shop_requests": Tables(spark, source).requests}
    for name, df in config_dfs.items():
        table = StoredTable(spark, f"{folder}/{name}")
        table.write(df)
        source_dfs[name] = table.read()
    return rendered_templates(spark, DataFrameSource(source_dfs))


def rendered_templates(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each storefront view's template using the source's `THEME_TABLES`, of any size.

    A view is a non-admin trigger that matches an enabled theme listener. A theme is active if the
    store's latest authorized save of its settings strictly before the request (`save_id`) set a
    status other than null, empty or `0`. If several themes match, the first in execution order to
    override the template is selected, falling back to the first to run.
    """
    tables = Tables(spark, source)
    listeners_df, templates_df, permissions_df = (
        tables.source.read(spark, name, schema) for name, schema in THEME_TABLES.items()
    )
    listeners_df = listeners_df.filter("enabled").distinct()
    overrides_df = templates_df.distinct().withColumn("is_overridden", lit(True))

    storefront_df = tables.requests.filter("user_group IS NULL").fillna(0, ["store_id"])
    triggers_df = fired_triggers(storefront_df, "store_id", "requested_at")
    trigger_names_df = storefront_df.selectExpr("explode(fired) AS trigger_name")
    matches_df = (
        wildcard_join(listeners_df, trigger_names_df, [], "pattern", "trigger_name")
        .join(listeners_df, "pattern")
        .withColumn(
            "template_name", extract_wildcard_match("trigger_name", col("pattern"))
        )
        .join(overrides_df, templates_df.columns, "left")
    )
    views_df = with_latest_before(
        triggers_df.join(matches_df, "trigger_name").drop(
            "trigger_name", "pattern", "enabled"
        ),
        _theme_status_updates(tables.requests, permissions_df, listeners_df),
        keys=["store_id", "listener_code"],
        time="requested_at",
        ties=["request_id"],
    )

    rendered_df = views_df.fillna(False, ["theme_on", "is_overridden"]).selectExpr(
        "*",
        "theme_on AND is_overridden AS is_swapped",
        """if(is_swapped, concat('extension/', listener_code, '/', template_name), template_name)
           AS rendered_name""",
    )
    precedence = [desc("is_swapped"), "sort_order", "listener_code", "template_name"]
    return select_and_cast(
        first_per_key(rendered_df, _VIEW_KEYS, precedence),
        """request_id bigint, trigger_no int, store_id bigint, template_name string, save_id bigint,
        theme_on boolean, rendered_name string""",
    )


def _theme_status_updates(
    requests_df: DataFrame, permissions_df: DataFrame, listeners_df: DataFrame
) -> DataFrame:
    """Return each authorized save of a theme's settings with the resulting `theme_on` flag."""
    status = posted_value(expr("concat(setting_group, '_status')"))
    return (
        authorize_saves(requests_df, permissions_df)
        .filter("allowed")
        .select(
            "store_id",
            col("setting_group").alias("listener_code"),
            "requested_at",
            "request_id",
            col("request_id").alias("save_id"),
            (~status.isin("", "0")).alias("theme_on"),
        )
        .join(
            listeners_df.select("listener_code").distinct(),
            "listener_code",
            "left_semi",
        )
        .distinct()
    )
