"""Test that each view uses the theme enabled just before it. All requests are synthetic."""

from datetime import datetime, timedelta

import pytest

from rotaledger.crosscheck import render_sql
from rotaledger.plans.shop import rendered_templates, theme_override_replay
from rotaledger.plans.shop.themes import THEME_TABLES, THEMES, Theme
from rotaledger.sources.stored import StoredTable
from rotaledger.sources.tables import DataFrameSource, MissingColumnsError, Tables
from tests.books import Books
from tests.compare import assert_same_rows, run_sql, to_tuples

TOP_FRAME_TRIGGER = "view/frame/top/before"


class Shop(Books):
    def request(self, request_id: int, minute: int | None, **values) -> "Shop":
        requested_at = (
            None if minute is None else datetime(2024, 6, 1) + timedelta(minutes=minute)
        )
        return self.add(
            "shop_requests", request_id=request_id, requested_at=requested_at, **values
        )

    def save(
        self, request_id: int, minute: int, *statuses, theme="skin", by="owner"
    ) -> "Shop":
        post = [
            {"setting_key": f"{theme}_status", "setting_value": status}
            for status in statuses
        ]
        form = {"route": "panel/skin.save", "setting_group": theme, "post": post}
        return self.request(
            request_id, minute, user_group=by, fired=[TOP_FRAME_TRIGGER], **form
        )


def test_view_uses_latest_authorized_save_strictly_before_it(spark, store, tmp_path):
    shop = Shop().save(2, 10, "0", "on").save(1, 10, "0").save(3, 20, "0", by="clerk")
    shop.save(4, 30, "1", None).save(5, 40, "")
    for minute in (10, 11, 11, 21, 31, 41, None):
        shop.request(minute or 50, minute, store_id=0, fired=[TOP_FRAME_TRIGGER])
    shop.request(60, 11, store_id=7, fired=[TOP_FRAME_TRIGGER])
    shop.request(
        61, 11, fired=[None, "view/before", "view//before", "view/frame/top/after"]
    )
    source = store(shop)

    result_df = theme_override_replay(spark, source, folder=tmp_path)
    assert sorted(to_tuples(result_df.toArrow())) == [
        (10, 1, 0, "frame/top", None, False, "frame/top"),
        (11, 1, 0, "frame/top", 2, True, "extension/skin/frame/top"),
        (21, 1, 0, "frame/top", 2, True, "extension/skin/frame/top"),
        (31, 1, 0, "frame/top", 4, False, "frame/top"),
        (41, 1, 0, "frame/top", 5, False, "frame/top"),
        (50, 1, 0, "frame/top", None, False, "frame/top"),
        (60, 1, 7, "frame/top", None, False, "frame/top"),
        (61, 3, 0, "", 2, True, ""),
    ]
    assert_same_rows(result_df, run_sql(render_sql("theme_override_replay"), source))

    dataframes = {
        name: StoredTable(spark, tmp_path / name).read() for name in THEME_TABLES
    }
    dataframes["staff_rights"] = dataframes["staff_rights"].drop("needed")
    dataframes["shop_requests"] = Tables(spark, source).requests
    with pytest.raises(
        MissingColumnsError, match="staff_rights lacks the columns: needed"
    ):
        rendered_templates(spark, DataFrameSource(dataframes))


def test_first_theme_to_override_template_takes_precedence(spark, store):
    themes = [Theme("dusk", ["top", "foot"], "view/frame/*/before", 2), *THEMES]
    shop = Shop().save(1, 10, "1", theme="dusk").save(2, 20, "1")
    for minute in (5, 15, 25):
        shop.request(
            minute, minute, fired=[TOP_FRAME_TRIGGER, "view/frame/foot/before"]
        )
    result_df = theme_override_replay(spark, store(shop), themes=themes)
    assert [row.rendered_name for row in sorted(result_df.collect())] == [
        *("frame/top", "frame/foot"),
        *("extension/dusk/top", "extension/dusk/foot"),
        *("extension/skin/frame/top", "extension/dusk/foot"),
    ]
