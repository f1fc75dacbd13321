"""Data jobs for a web shop's catalog, checkout, request log, settings and extensions."""

from rotaledger.plans.shop.catalog import (
    category_product_counts,
    product_code_migration,
)
from rotaledger.plans.shop.changes import settings_change_log
from rotaledger.plans.shop.checkout import geo_zone_methods, order_totals
from rotaledger.plans.shop.coverage import store_checkout_coverage
from rotaledger.plans.shop.events import event_listener_match, stored_listener_match
from rotaledger.plans.shop.extensions import extension_table_lifecycle
from rotaledger.plans.shop.permissions import permission_audit
from rotaledger.plans.shop.routing import seo_keyword_audit, storefront_request_routing
from rotaledger.plans.shop.settings import (
    admin_settings_save,
    settings_lookup,
    settings_save_replies,
)
from rotaledger.plans.shop.themes import rendered_templates, theme_override_replay
from rotaledger.plans.shop.upgrade import listener_trigger_upgrade

__all__ = [
    "admin_settings_save",
    "category_product_counts",
    "event_listener_match",
    "extension_table_lifecycle",
    "geo_zone_methods",
    "listener_trigger_upgrade",
    "order_totals",
    "permission_audit",
    "product_code_migration",
    "rendered_templates",
    "seo_keyword_audit",
    "settings_change_log",
    "settings_lookup",
    "settings_save_replies",
    "store_checkout_coverage",
    "stored_listener_match",
    "storefront_request_routing",
    "theme_override_replay",
]
