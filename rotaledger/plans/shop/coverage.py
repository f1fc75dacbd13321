"""Shipping and payment coverage by store and country, derived from stored settings."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, collect_set, inline, struct

from rotaledger.operators.joins import union_all
from rotaledger.plans.shop.permissions import (
    STAFF_PERMISSIONS,
    Permissions,
    permissions_to_df,
)
from rotaledger.plans.shop.settings import SettingsStore, logged_stores, setting_columns
from rotaledger.sources.folders import create_scratch_folder
from rotaledger.sources.stored import DEFAULT_BUCKETS, StoredTable
from rotaledger.sources.tables import Source, Tables, conform_to_schema

SETTINGS_SCHEMA = (
    "store_id bigint, setting_group string, setting_key string, setting_value string"
)
ZONES_SCHEMA = "country_id int, geo_zone_id int"

# This many zone rows take about 0.5 MB when collected into a single array.
ZONE_ROWS_PER_PAGE = 10_000

_SETTING_KEYS = "courier_status courier_geo_zone_id courier_cost wallet_status wallet_geo_zone_id".split()


def store_checkout_coverage(
    spark: SparkSession,
    source: Source,
    *,
    folder: str | None = None,
    rights: Mapping[str, Permissions] = STAFF_PERMISSIONS,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Apply the logged save requests and return `checkout_coverage` for every store in the log.

    Permissions are written to `<folder>/rights` and saves are authorized against that table. The
    resulting settings are written to `<folder>/setting_rows`. See `SettingsStore` for `buckets`.
    """
    tables = Tables(spark, source)
    folder = folder or create_scratch_folder(spark, "coverage")
    permissions_table, settings_table = (
        StoredTable(spark, f"{folder}/{name}") for name in ("rights", "setting_rows")
    )
    permissions_table.write(permissions_to_df(spark, rights))
    settings_store = SettingsStore(spark, folder, buckets)
    settings_store.save(tables.requests, permissions_table.read())
    settings_table.write(settings_store.read())
    return checkout_coverage(
        settings_table.read(), tables["nation"], logged_stores(tables.requests)
    )


def checkout_coverage(
    settings_df: DataFrame,
    zones_df: DataFrame,
    extra_stores_df: DataFrame | None = None,
) -> DataFrame:
    """Return `can_ship`, `can_pay` and the unparsed `shipping_cost` per store and country.

    `settings_df` and `zones_df` follow `SETTINGS_SCHEMA` and `ZONES_SCHEMA`; `extra_stores_df` adds
    stores that may have no settings. A method covers the countries in its geo zone if its status
    is `1`. The zone ID is parsed from the leading digits of the setting value and defaults to 0.
    """
    key_matches_group = "setting_group = substring_index(setting_key, '_', 1)"
    normalized_df = conform_to_schema(
        settings_df, "settings", SETTINGS_SCHEMA
    ).selectExpr(
        "coalesce(store_id, 0) AS store_id",
        f"if({key_matches_group}, setting_key, NULL) AS setting_key",
        "setting_value",
    )
    if extra_stores_df is not None:
        normalized_df = union_all([normalized_df, extra_stores_df.select("store_id")])
    methods_df = normalized_df.groupBy("store_id").agg(*setting_columns(_SETTING_KEYS))
    return _with_each_country(
        methods_df, conform_to_schema(zones_df, "zones", ZONES_SCHEMA)
    ).selectExpr(
        "store_id",
        "country_id",
        f"{_coverage_condition('courier')} AS can_ship",
        f"{_coverage_condition('wallet')} AS can_pay",
        "if(can_ship, courier_cost, NULL) AS shipping_cost",
    )


def _with_each_country(stores_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Cross join stores with countries, adding `country_id` and that country's `zones`.

    The zone table is counted first. If it fits in one page, as a real-world country list does, it
    is sent to each task as a scalar subquery, which avoids shuffling the stores. A larger table is
    hashed into pages and joined on the page number.
    """
    zone_ids = collect_set(col("geo_zone_id").cast("string")).alias("zones")
    countries_df = zones_df.groupBy("country_id").agg(zone_ids)
    if (num_pages := math.ceil(zones_df.count() / ZONE_ROWS_PER_PAGE)) <= 1:
        country_array_df = countries_df.agg(collect_list(struct("country_id", "zones")))
        return stores_df.select("*", inline(country_array_df.scalar()))
    paged_countries_df = countries_df.selectExpr(
        "*", f"pmod(hash(country_id), {num_pages}) AS _page"
    )
    replicated_stores_df = stores_df.selectExpr(
        "*", f"explode(sequence(0, {num_pages - 1})) AS _page"
    )
    return replicated_stores_df.join(paged_countries_df, "_page").drop("_page")


def _coverage_condition(method: str) -> str:
    """Build a SQL predicate that checks whether the method is enabled and covers the country.

    Zone IDs are compared as strings because a stored value may overflow any numeric type.
    """
    digits = f"regexp_extract({method}_geo_zone_id, '^ *0*([0-9]*)', 1)"
    return f"{method}_status <=> '1' AND array_contains(zones, coalesce(nullif({digits}, ''), '0'))"
