"""URL and route parsing for shop requests. Routes have the form `controller.method`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    substring_index,
    when,
)

from rotaledger.functions import ColumnLike, as_column

# The shop's routing conventions: request defaults and the characters allowed in a stored route.
HOME_ROUTE = "common/home"
DEFAULT_METHOD = "index"
HOME_PATHS = ("", "index.php")
INVALID_ROUTE_CHAR_PATTERN = "[^A-Za-z0-9_/.]"


def extract_url_path(url: ColumnLike) -> Column:
    """Extract the URL path without leading or trailing slashes; null gives an empty string.

    The path is not URL-decoded. Unlike `parse_url`, this accepts malformed URLs.
    """
    before_query = substring_index(substring_index(as_column(url), "?", 1), "#", 1)
    path = btrim(regexp_replace(before_query, "^https?://[^/]*", ""), lit("/"))
    return coalesce(path, lit(""))


def normalize_route_separator(route: ColumnLike) -> Column:
    """Replace the legacy method separator `|` with a dot."""
    return replace(as_column(route), lit("|"), lit("."))


def clean_route(route: ColumnLike) -> Column:
    """Normalize the route separator and remove invalid characters."""
    return regexp_replace(
        normalize_route_separator(route), INVALID_ROUTE_CHAR_PATTERN, ""
    )


def extract_route_controller(route: ColumnLike) -> Column:
    """Return the text before the last separator, or the whole route if there is none."""
    text = normalize_route_separator(route)
    controller_length = length(text) - length(substring_index(text, ".", -1)) - 1
    return when(text.contains("."), left(text, controller_length)).otherwise(text)


def extract_route_method(route: ColumnLike) -> Column:
    """Return the text after the last separator, or the default method if there is none."""
    text = normalize_route_separator(route)
    return when(text.contains("."), substring_index(text, ".", -1)).otherwise(
        DEFAULT_METHOD
    )
