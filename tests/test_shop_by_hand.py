"""Test the shop jobs against manually calculated results. All requests are synthetic."""

import pytest

from tests.books import Books


def log(*requests: dict) -> Books:
    """Build a request log with IDs starting at 1, in which every request appears twice."""
    books = Books()
    for request_id, request in [*enumerate(requests, start=1)] * 2:
        books.add(
            "shop_requests",
            request_id=request_id,
            **{"requested_at": "2024-06-01", **request},
        )
    return books


def make_form_request(group: str, *fields: tuple, **overrides) -> dict:
    post = [{"setting_key": key, "setting_value": value} for key, value in fields]
    defaults = {
        "user_group": "owner",
        "route": f"panel/{group}.save",
        "setting_group": group,
    }
    return {**defaults, "post": post, **overrides}


@pytest.fixture
def storefront() -> Books:
    books = log(
        {"route": "a b|c|d!", "url": "/mug"},
        {"url": "https://shop.example/index.php?mug"},
        {"url": "http://shop.example//MUG/#x"},
        {"url": "/lamp"},
        {"route": ""},
        {"url": "/vase", "user_group": "clerk"},
    )
    books.add(
        "shop_products", product_id=8, keywords=["mug", "vase"], category_ids=[1, 1, 2]
    )
    books.add(
        "shop_products",
        product_id=7,
        keywords=["Mug", "mug", ""],
        category_ids=[1, None],
    )
    books.add(
        "shop_products", product_id=6, keywords=["lamp"], category_ids=[3], is_active=0
    )
    return books


def test_route_overrides_url_path_and_is_split_before_sanitizing(run, storefront):
    assert run("storefront_request_routing", storefront) == [
        (1, "parameter", None, "ab.c.d", "a b.c", "d!"),
        (2, "default", None, "common/home", "common/home", "index"),
        (3, "keyword", 7, "browse/item", "browse/item", "index"),
        (4, "not_found", None, "error/not_found", "error/not_found", "index"),
        (5, "parameter", None, "", "", "index"),
    ]


def test_keyword_audit_and_category_counts_exclude_inactive_products(run, storefront):
    findings = [
        ("lamp", 0, 1, "broken"),
        ("mug", 2, 1, "conflict"),
        ("vase", 1, 0, "unused"),
    ]
    assert run("seo_keyword_audit", storefront) == findings
    assert run("category_product_counts", storefront) == [(1, 2), (2, 1), (3, 0)]


def test_listeners_run_by_sort_order_then_code_and_only_asterisk_is_wildcard(run):
    top_event = "view/frame/top/before"
    events = [
        None,
        top_event,
        "model/stock/item/getX/after",
        "model/stock/item/get_/after",
        "X/BEFORE",
    ]
    assert run("event_listener_match", log({"fired": events})) == [
        (1, 2, top_event, "frame", 2),
        (1, 2, top_event, "skin", 3),
        (1, 2, top_event, "trace", 1),
        (1, 4, events[3], "stock", 1),
    ]


def test_settings_lookup_uses_latest_forms_saved_by_owner(run):
    books = log(
        make_form_request("banner", ("banner_status", "1")),
        make_form_request(
            "banner",
            ("banner_title", "a"),
            (None, "b"),
            ("banner_title", "c"),
            ("x", None),
        ),
        make_form_request("banner", ("banner_title", "d"), user_group="manager"),
        make_form_request(
            "courier", ("courier_cost", "4"), requested_at=None, store_id=0
        ),
        {"store_id": 5},
    )
    expected = [(0, 2, None, "c", None, None), (5, 0, None, None, None, None)]
    assert run("settings_lookup", books) == expected


def test_checkout_methods_cover_countries_in_their_geo_zone(run):
    courier_fields = [
        ("courier_status", "1"),
        ("courier_geo_zone_id", " 02x"),
        ("courier_cost", "4,5"),
    ]
    books = log(
        make_form_request("courier", *courier_fields),
        make_form_request("wallet", ("wallet_status", "1")),
    )
    books.add("nation", n_nationkey=1, n_regionkey=2).add(
        "nation", n_nationkey=2, n_regionkey=0
    )
    for customer_id, country_id in enumerate([1, 2, 404, None]):
        books.add("customer", c_custkey=customer_id, c_nationkey=country_id)
    expected_coverage = [(0, 1, True, False, "4,5"), (0, 2, False, True, None)]
    assert run("store_checkout_coverage", books) == expected_coverage
    expected_methods = [(0, "payment", "invoice", None), (0, "shipping", "freight", 31)]
    assert run("geo_zone_methods", books) == expected_methods


def test_tax_applies_after_discount_and_nulls_count_as_zero(run):
    books = Books()
    for price, discount, tax in [
        (80, 0.25, 0.5),
        (80, 0.25, 0.5),
        (40, None, 0.25),
        (None, 1, 1),
    ]:
        books.add(
            "lineitem",
            l_orderkey=1,
            l_extendedprice=price,
            l_discount=discount,
            l_tax=tax,
        )
    assert run("order_totals", books) == [
        (1, 1, "sub_total", 200, 200),
        (1, 2, "discount", -40, 160),
        (1, 3, "tax", 70, 230),
    ]


def test_extension_table_counts_code_points_and_install_is_idempotent(run):
    books = log(
        {"url": "😀" * 255}, {"url": "x" * 256}, {}, {"url": "/", "requested_at": None}
    )
    assert run("extension_table_lifecycle", books) == [
        (1, "install", True, 0, 0, 0),
        (2, "append", True, 1, 1, 3),
        (3, "install", True, 1, 0, 0),
        (4, "uninstall", False, None, 0, 0),
        (5, "uninstall", False, None, 0, 0),
    ]
