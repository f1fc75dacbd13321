"""Tests for the shop jobs that persist data."""

import json
from dataclasses import astuple
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rotaledger.crosscheck import render_sql
from rotaledger.jobs import get_all_jobs
from rotaledger.plans.shop import product_code_migration, store_checkout_coverage
from rotaledger.plans.shop.catalog import CODE_COLUMNS
from rotaledger.plans.shop.checkout import METHOD_SCHEMA, CHECKOUT_METHODS
from rotaledger.plans.shop.extensions import AppendResult, ExtensionTable
from rotaledger.plans.shop.permissions import STAFF_PERMISSIONS, permissions_to_df
from rotaledger.plans.shop.settings import SettingsStore
from rotaledger.sources.schemas import create_summary_df
from rotaledger.sources.stored import StoredTable
from rotaledger.sources.tables import DataFrameSource, Tables
from tests.books import Books
from tests.compare import assert_same_rows, run_sql
from tests.stops import get_file_mtimes, stopping_at


def test_settings_and_replies_tolerate_out_of_order_requests_and_failures(
    spark, tangle_folder, tmp_path
):
    requests = Tables(spark, tangle_folder).requests
    settings_store = SettingsStore(spark, tmp_path)
    permissions_df = permissions_to_df(spark, STAFF_PERMISSIONS)
    settings_store.save(requests.filter("hour(requested_at) >= 3"), permissions_df)
    older_requests = requests.filter("hour(requested_at) <= 3")
    with stopping_at("replies/v"):
        settings_store.save(older_requests, permissions_df)
    settings_store.save(older_requests, permissions_df)

    assert_same_rows(
        settings_store.read(), run_sql(render_sql("admin_settings_save"), tangle_folder)
    )
    saves_sql = f"""SELECT request_id, allowed FROM ({render_sql("save_requests")})
                WHERE setting_group IS NOT NULL"""
    replies = settings_store.replies.read().selectExpr(
        "request_id", "success IS NOT NULL AS allowed"
    )
    assert_same_rows(replies, run_sql(saves_sql, tangle_folder))
    part_files = Path(settings_store.replies.live_versions()[0].path).rglob("*.json")
    reply_fields = {
        tuple(json.loads(line))
        for file in part_files
        for line in file.read_text().splitlines()
    }
    assert reply_fields == {("request_id", "success"), ("request_id", "error")}


@pytest.fixture
def saves(spark, store):
    """Return a factory for banner-title save requests, one per ID, distributed across stores."""

    def make_requests(request_ids: range, day: int, num_stores: int = 1):
        books = Books()
        for request_id in request_ids:
            books.add(
                "shop_requests",
                request_id=request_id,
                requested_at=date(2024, 6, day),
                store_id=request_id % num_stores,
                user_group="owner",
                route="panel/banner.save",
                setting_group="banner",
                post=[
                    {"setting_key": "banner_title", "setting_value": str(request_id)}
                ],
            )
        return Tables(spark, store(books)).requests

    return make_requests


def test_new_saves_append_replies_and_rewrite_only_affected_bucket(
    spark, saves, tmp_path
):
    settings_store = SettingsStore(spark, tmp_path, buckets=4)
    permissions_df = permissions_to_df(spark, STAFF_PERMISSIONS)
    assert (
        settings_store.save(
            saves(range(500), 1, 50).union(saves(range(500, 600), 2, 50)),
            permissions_df,
        )
        == 600
    )
    mtimes_before = get_file_mtimes(tmp_path)
    assert len(list(tmp_path.glob("settings/v000001/*/"))) == 4

    assert (
        settings_store.save(
            saves(range(550, 600), 2, 50).union(saves(range(600, 700), 2)),
            permissions_df,
        )
        == 100
    )
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
    [appended_file] = tmp_path.glob("replies/v000002/*/*.json")
    assert (appended_file.parent.name, len(appended_file.read_text().splitlines())) == (
        "day=2024-06-02",
        100,
    )
    assert len(list(tmp_path.glob("settings/v000002/*/"))) == 1
    assert settings_store.read().filter("store_id = 0").first().setting_value == "699"


def test_replayed_and_stale_saves_do_not_modify_settings(spark, saves, tmp_path):
    settings_store = SettingsStore(spark, tmp_path)
    permissions_df = permissions_to_df(spark, STAFF_PERMISSIONS)
    settings_store.save(saves(range(1), 2), permissions_df)
    denied_df = saves(range(1, 2), 3)
    settings_store.save(denied_df, permissions_df.filter("false"))
    mtimes_before = get_file_mtimes(tmp_path / "settings")
    assert (
        settings_store.save(denied_df.union(saves(range(2, 3), 1)), permissions_df) == 1
    )
    assert get_file_mtimes(tmp_path / "settings") == mtimes_before
    assert [
        bool(reply.success) for reply in sorted(settings_store.replies.read().collect())
    ] == [1, 0, 1]


@pytest.mark.parametrize(
    "job, option",
    [
        ("admin_settings_save", "rights_table"),
        ("permission_audit", "rights_table"),
        ("geo_zone_methods", "methods_table"),
    ],
)
def test_permissions_and_methods_can_be_loaded_from_tables(
    spark, tangle_folder, job, option
):
    read_table = Tables(spark, tangle_folder).as_stored
    dataframes = {
        name: read_table(name) for name in ("shop_requests", "nation", "customer")
    }
    permissions_df = permissions_to_df(spark, STAFF_PERMISSIONS)
    dataframes["rights_table"] = permissions_df.union(permissions_df)
    dataframes["methods_table"] = create_summary_df(
        spark, list(map(astuple, CHECKOUT_METHODS)), METHOD_SCHEMA
    )
    ignored_options = (
        {"rights": {}}
        if option == "rights_table"
        else {"methods": CHECKOUT_METHODS[:1]}
    )
    result_df = get_all_jobs()[job](
        spark, DataFrameSource(dataframes), **{option: option}, **ignored_options
    )
    assert_same_rows(result_df, run_sql(render_sql(job), tangle_folder))


def test_product_code_migration_round_trips(spark, tangle_folder, tmp_path):
    with stopping_at("products/v"):
        product_code_migration(spark, tangle_folder, folder=tmp_path)
    codes = product_code_migration(spark, tangle_folder, folder=tmp_path)
    assert_same_rows(
        codes, run_sql(render_sql("product_code_migration"), tangle_folder)
    )

    catalog = StoredTable(spark, tmp_path / "products").read()
    assert not set(CODE_COLUMNS) & set(catalog.columns)
    pivoted_df = (
        codes.groupBy("product_id")
        .pivot("code_type", list(CODE_COLUMNS))
        .agg(F.max("code_value"))
    )
    blank_to_null_exprs = (
        f"if(trim({name}) = '', NULL, {name}) AS {name}" for name in CODE_COLUMNS
    )
    restored_df = catalog.select("product_id", "product_name").join(
        pivoted_df, "product_id", "left"
    )
    original_df = Tables(spark, tangle_folder).products.selectExpr(
        "product_id", "product_name", *blank_to_null_exprs
    )
    assert_same_rows(restored_df, original_df.toArrow())


def test_extension_table_enforces_constraints_across_appends(spark):
    def make_df(*rows):
        return create_summary_df(spark, rows, "id bigint, name string, date_added date")

    early, late = date(2024, 1, 1), date(2024, 2, 1)
    table = ExtensionTable(spark, "default", "test_", "constraints")
    table.install()
    first_batch = make_df(
        (1, "a", late),
        (1, "b", early),
        (1, "b", early),
        (None, "c", early),
        (2, "x" * 256, early),
    )
    assert table.append(first_batch) == AppendResult(inserted=1, rejected=3)
    second_batch = make_df((1, "again", late), (2, "x" * 255, late), (3, "d", None))
    assert table.append(second_batch) == AppendResult(inserted=1, rejected=2)
    assert {row.id: row.name for row in spark.table(table.name).collect()} == {
        1: "b",
        2: "x" * 255,
    }
    table.uninstall()
    assert table.row_count() is None


def test_extension_table_rejects_invalid_identifier(spark):
    with pytest.raises(ValueError):
        ExtensionTable(spark, "default", "x`; --", "log")


def test_zone_table_over_page_size_uses_join_instead_of_collect_list(
    spark, tangle_folder, monkeypatch
):
    monkeypatch.setattr("rotaledger.plans.shop.coverage.ZONE_ROWS_PER_PAGE", 2)
    coverage = store_checkout_coverage(spark, tangle_folder)
    assert (
        "collect_list" not in coverage._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(
        coverage, run_sql(render_sql("store_checkout_coverage"), tangle_folder)
    )
