"""Test that the change log records each save's settings changes. All requests are synthetic."""

from rotaledger.crosscheck import render_sql
from rotaledger.plans.shop import settings_change_log
from rotaledger.plans.shop.changes import setting_changes
from tests.books import Books
from tests.compare import run_sql, to_tuples
from tests.test_shop_by_hand import make_form_request, log


def test_detects_added_changed_and_removed_keys(spark, store):
    books = log(
        make_form_request(
            "banner",
            ("title", "draft"),
            ("title", "a"),
            ("status", "1"),
            (None, "keyless"),
        ),
        make_form_request("banner", ("title", "refused"), user_group="clerk"),
        make_form_request("banner", ("title", "a"), ("note", None), store_id=0),
        make_form_request("banner", ("title", "a"), ("note", None)),
        make_form_request("banner", ("title", None), ("note", "")),
        make_form_request("banner"),
        make_form_request("banner", ("status", "0"), requested_at="2024-05-31"),
        make_form_request("banner", ("title", "undated"), requested_at=None),
        make_form_request("banner", ("title", "a"), store_id=7),
        make_form_request("skin", ("title", "a")),
    )
    changes_df = settings_change_log(spark, store(books)).orderBy(
        "request_id", "setting_key"
    )
    result_df = changes_df.select("request_id", "save_no", *changes_df.columns[-4:])
    assert to_tuples(result_df.toArrow()) == [
        (1, 2, "status", "changed", "0", "1"),
        (1, 2, "title", "added", None, "a"),
        (3, 3, "note", "added", None, None),
        (3, 3, "status", "removed", "1", None),
        (5, 5, "note", "changed", None, ""),
        (5, 5, "title", "changed", "a", None),
        (6, 6, "note", "removed", "", None),
        (6, 6, "title", "removed", None, None),
        (7, 1, "status", "added", None, "0"),
        (9, 1, "title", "added", None, "a"),
        (10, 1, "title", "added", None, "a"),
    ]


def test_replaying_change_log_reproduces_stored_settings(spark, tangle_folder):
    replayed = {}
    for row in settings_change_log(spark, tangle_folder).orderBy("save_no").collect():
        key = (row.store_id, row.setting_group, row.setting_key)
        assert (key not in replayed) == (row.change == "added")
        assert replayed.pop(key, None) == row.old_value
        if row.change != "removed":
            replayed[key] = row.new_value
    stored_settings = to_tuples(
        run_sql(render_sql("admin_settings_save"), tangle_folder)
    )
    assert stored_settings and replayed == {row[:3]: row[3] for row in stored_settings}


def test_consecutive_saves_are_compared_across_partition_boundaries(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    saves_df = spark.range(20_000).selectExpr(
        "0L AS store_id",
        "'banner' AS setting_group",
        "timestamp_ntz'2024-06-01' AS requested_at",
        "id AS request_id",
        "'owner' AS user_group",
        "array(struct('title' AS setting_key, string(id) AS setting_value)) AS post",
    )
    deltas_df = setting_changes(saves_df).selectExpr(
        "change", "request_id - bigint(old_value) AS step"
    )
    counts_df = deltas_df.groupBy("change", "step").count().orderBy("change")
    assert to_tuples(counts_df.toArrow()) == [
        ("added", None, 1),
        ("changed", 1, 19_999),
    ]


def test_change_log_is_empty_without_saves(run):
    assert run("settings_change_log", Books()) == []
