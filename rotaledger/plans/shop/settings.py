"""Persist store settings from posted forms and look them up by key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, try_element_at, when

from rotaledger.operators.joins import union_all
from rotaledger.operators.ordering import first_per_key
from rotaledger.plans.shop.permissions import (
    IS_SAVE,
    SAVED_PAGE,
    STAFF_PERMISSIONS,
    Permissions,
    load_permissions,
    with_allowed,
)
from rotaledger.sources.folders import materialized, create_scratch_folder
from rotaledger.sources.logs import DailyLog
from rotaledger.sources.stored import DEFAULT_BUCKETS, KeyedTable
from rotaledger.sources.tables import Source, Tables

SAVED_MESSAGE = "The settings have been saved."
DENIED_MESSAGE = "You may not modify these settings."

LOOKUP_KEYS = ("banner_status", "banner_title", "courier_cost", "wallet_geo_zone_id")

_GROUP_KEYS = ["store_id", "setting_group"]
_FORM_COLUMNS = [*_GROUP_KEYS, "requested_at", "request_id", "post"]


class SettingsStore:
    """Persistent settings for all stores, with a log of the JSON reply to each save request.

    The table holds one row per store and settings group: the latest saved form and its timestamp.
    A cleared group keeps its row as a tombstone, so an older, late-arriving save cannot restore it.
    Each call rewrites only the `buckets` that contain a changed form. Replies are written to an
    append-only log partitioned by request date.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        self.forms = KeyedTable(
            spark, f"{folder}/settings", _GROUP_KEYS, buckets=buckets
        )
        self.replies = DailyLog(spark, f"{folder}/replies", ["request_id"], "json")

    def save(self, requests_df: DataFrame, rights: DataFrame) -> int:
        """Apply authorized saves, log a reply to every new save, and return the reply count.

        `rights` follows `PERMISSIONS_SCHEMA`. A save that already has a reply is not applied or
        counted again, even if permissions have changed. Replies are committed only after the
        settings are written, so an interrupted call is safe to retry.
        """
        saves_df = authorize_saves(requests_df, rights).select(
            *_FORM_COLUMNS, "allowed"
        )
        with self.replies.unlogged(saves_df, dated="requested_at") as new_saves_df:
            self._store(_get_latest_forms(new_saves_df.filter("allowed")))
            replies_df = new_saves_df.select(
                "request_id",
                "requested_at",
                when(col("allowed"), SAVED_MESSAGE).alias("success"),
                when(~col("allowed"), DENIED_MESSAGE).alias("error"),
            )
            return self.replies.append_unlogged(replies_df, dated="requested_at")

    def read(self) -> DataFrame:
        """Return one row per store, group and key, with its value and the request that wrote it."""
        settings_df = _extract_settings(self.forms.read(), _GROUP_KEYS)
        return settings_df.select(
            *_GROUP_KEYS, "setting_key", "setting_value", "request_id"
        )

    def _store(self, forms_df: DataFrame) -> None:
        """Upsert forms that are newer than the stored form for their group."""
        if not any(self.forms.versions()):
            self.forms.upsert(forms_df)
            return
        with materialized(forms_df) as incoming_df:
            existing_df = self.forms.matching(incoming_df)
            latest_df = _get_latest_forms(incoming_df.unionByName(existing_df))
            with materialized(
                latest_df.join(existing_df, "request_id", "left_anti")
            ) as changed_df:
                if not changed_df.isEmpty():
                    self.forms.upsert(changed_df.select(*_FORM_COLUMNS))


def admin_settings_save(
    spark: SparkSession,
    source: Source,
    *,
    folder: str | None = None,
    rights: Mapping[str, Permissions] = STAFF_PERMISSIONS,
    rights_table: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Apply the request log's settings forms to a `SettingsStore`, and return its settings.

    Each authorized save replaces the entire settings group for its store. The result is unaffected
    by the order in which logs are applied to a folder, or by duplicate requests across logs. If
    set, `rights_table` names a source table of any size to use instead of `rights`.
    """
    tables = Tables(spark, source)
    settings_store = SettingsStore(
        spark, folder or create_scratch_folder(spark, "settings"), buckets
    )
    settings_store.save(tables.requests, load_permissions(tables, rights, rights_table))
    return settings_store.read()


def settings_save_replies(
    spark: SparkSession,
    source: Source,
    *,
    folder: str | None = None,
    rights: Mapping[str, Permissions] = STAFF_PERMISSIONS,
    rights_table: str | None = None,
) -> DataFrame:
    """Run `admin_settings_save` and return the full reply log, read back from JSON."""
    folder = folder or create_scratch_folder(spark, "settings")
    admin_settings_save(
        spark, source, folder=folder, rights=rights, rights_table=rights_table
    )
    return SettingsStore(spark, folder).replies.read()


def settings_lookup(
    spark: SparkSession, source: Source, *, keys: Sequence[str] = LOOKUP_KEYS
) -> DataFrame:
    """Return one row per store with its setting count and a column for each requested key.

    Settings come from the latest form that the store's owner posted for each group.
    """
    requests_df = Tables(spark, source).requests
    forms_df = _get_latest_forms(
        _posted_forms(requests_df).filter("user_group = 'owner'")
    )
    return (
        union_all(
            [_extract_settings(forms_df, ["store_id"]), logged_stores(requests_df)]
        )
        .groupBy("store_id")
        .agg(count("setting_key").alias("setting_count"), *setting_columns(keys))
    )


def authorize_saves(requests_df: DataFrame, rights: DataFrame) -> DataFrame:
    """Return settings save requests with an `allowed` flag based on the permissions table."""
    saves_df = _posted_forms(requests_df).filter(IS_SAVE)
    actions_df = saves_df.selectExpr("*", "'modify' AS needed", f"{SAVED_PAGE} AS page")
    return with_allowed(actions_df, rights)


def posted_value(key: Column) -> Column:
    """Return the last value posted for `key` in a request's form, or null if it is absent."""
    matching_fields = F.filter("post", lambda field: field.setting_key == key)
    return try_element_at(matching_fields, lit(-1)).setting_value


def logged_stores(requests_df: DataFrame) -> DataFrame:
    """Return each distinct `store_id` in a request log, mapping null to the default store, 0."""
    return requests_df.selectExpr("coalesce(store_id, 0) AS store_id").distinct()


def setting_columns(keys: Sequence[str]) -> list[Column]:
    """Build aggregate expressions that pivot a store's setting rows into one column per key."""
    key_col = col("setting_key")
    value_col = col("setting_value")
    return [F.max(when(key_col == key, value_col)).alias(key) for key in keys]


def _posted_forms(requests_df: DataFrame) -> DataFrame:
    forms_df = requests_df.filter(
        "setting_group IS NOT NULL AND requested_at IS NOT NULL"
    )
    return forms_df.fillna(0, ["store_id"])


def _latest_first_order() -> list[Column]:
    return [desc("requested_at"), desc("request_id")]


def _get_latest_forms(forms_df: DataFrame) -> DataFrame:
    return first_per_key(
        forms_df.select(*_FORM_COLUMNS), _GROUP_KEYS, _latest_first_order()
    )


def _extract_settings(forms_df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Explode form fields into rows, keeping the last value posted per `group_columns` and key."""
    fields_df = forms_df.selectExpr(
        "* EXCEPT (post)", "posexplode(post) AS (place, field)"
    )
    settings_df = (
        fields_df.select("*", "field.*").drop("field").filter("setting_key IS NOT NULL")
    )
    return first_per_key(
        settings_df,
        [*group_columns, "setting_key"],
        [*_latest_first_order(), desc("place")],
    )
