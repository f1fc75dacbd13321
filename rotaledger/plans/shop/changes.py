"""Change log for store settings.

A save overwrites its whole settings group, so any key omitted from the form is deleted. The stored
settings keep no history, so previous values are reconstructed from the request log.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rotaledger.operators.ordering import with_row_number
from rotaledger.plans.shop.permissions import (
    STAFF_PERMISSIONS,
    Permissions,
    load_permissions,
)
from rotaledger.plans.shop.settings import authorize_saves
from rotaledger.sources.folders import materialize
from rotaledger.sources.tables import Source, Tables

_GROUP_KEYS = ["store_id", "setting_group"]
_SORT_KEYS = ["requested_at", "request_id"]

_CHANGE_TYPE = """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
    WHEN NOT old.setting_value <=> new.setting_value THEN 'changed' END"""


def settings_change_log(
    spark: SparkSession,
    source: Source,
    *,
    rights: Mapping[str, Permissions] = STAFF_PERMISSIONS,
    rights_table: str | None = None,
) -> DataFrame:
    """Return settings added, changed or removed by authorized saves, with old and new values.

    Uses the same saves as `admin_settings_save`, so replaying the changes in order reproduces its
    settings, and a partial replay gives a point-in-time snapshot.
    """
    tables = Tables(spark, source)
    saves = authorize_saves(
        tables.requests, load_permissions(tables, rights, rights_table)
    )
    return setting_changes(saves.filter("allowed"))


def setting_changes(saves: DataFrame) -> DataFrame:
    """Diff each save against the previous one for the same store and group, key by key.

    Saves are deduplicated by request id and numbered from 1 per group (`save_no`) by time and
    request id. If a key is posted twice, the last value is used. A null value is distinct from a
    missing key, and a no-op save produces no rows.

    Saves may be skewed toward one store and group, so they are numbered in blocks without their
    form payloads. Each field is then emitted under its own `save_no` and the next, so old and new
    values can be compared with a per-key aggregation.
    """
    saves = saves.select(
        *_GROUP_KEYS, *_SORT_KEYS, "user_group", "post"
    ).dropDuplicates(["request_id"])
    saves = materialize(saves)
    numbered_saves = with_row_number(
        saves.drop("post"), _GROUP_KEYS, _SORT_KEYS, "save_no"
    )
    fields = (
        numbered_saves.join(saves.select("request_id", "post"), "request_id")
        .selectExpr(*_GROUP_KEYS, "save_no", "posexplode(post) AS (place, field)")
        .selectExpr("* EXCEPT (field)", "field.*", "explode(array(0, 1)) AS age")
        .filter("setting_key IS NOT NULL")
        .withColumn("save_no", expr("save_no + age"))
    )
    value_pairs = fields.groupBy(*_GROUP_KEYS, "save_no", "setting_key").agg(
        expr("max(struct(place, setting_value)) FILTER (WHERE age = 1) AS old"),
        expr("max(struct(place, setting_value)) FILTER (WHERE age = 0) AS new"),
    )
    changes = value_pairs.withColumn("change", expr(_CHANGE_TYPE)).filter(
        "change IS NOT NULL"
    )
    return changes.join(numbered_saves, [*_GROUP_KEYS, "save_no"]).selectExpr(
        *(*_GROUP_KEYS, "save_no", *_SORT_KEYS, "user_group", "setting_key", "change"),
        "old.setting_value AS old_value",
        "new.setting_value AS new_value",
    )
