"""Staff group permissions for accessing and modifying admin pages."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from rotaledger.functions.routes import extract_route_controller, extract_route_method
from rotaledger.operators.joins import lookup
from rotaledger.sources.schemas import create_summary_df
from rotaledger.sources.tables import Source, Tables, conform_to_schema


@dataclass(frozen=True)
class Permissions:
    """The pages that a staff group may access and those it may modify."""

    access: Sequence[str] = ()
    modify: Sequence[str] = ()


PAGES = ("panel/banner", "panel/courier", "panel/wallet", "panel/levy", "panel/skin")

STAFF_PERMISSIONS = {
    "owner": Permissions(access=PAGES, modify=PAGES),
    "manager": Permissions(access=PAGES, modify=("panel/banner", "panel/skin")),
    "clerk": Permissions(access=("panel/banner", "panel/courier")),
}

# One row per grant to a group; `needed` is the permission type, either `access` or `modify`.
PERMISSIONS_SCHEMA = "user_group string, needed string, page string"

IS_SAVE = "right(route, 5) IN ('.save', '|save')"
SAVED_PAGE = "left(route, length(route) - 5)"


def has_permission(
    rights: Mapping[str, Permissions], permission_type: str, page: Column
) -> Column:
    """Check whether `user_group` has the `access` or `modify` permission on a page; never null."""
    is_granted = lit(False)
    for group, permissions in rights.items():
        is_granted |= (col("user_group") == group) & page.isin(
            list(getattr(permissions, permission_type))
        )
    return coalesce(is_granted, lit(False))


def has_save_permission(rights: Mapping[str, Permissions]) -> Column:
    """Check whether the sender of a save request (see `IS_SAVE`) may modify the target page."""
    return has_permission(rights, "modify", expr(SAVED_PAGE))


def permissions_to_df(
    spark: SparkSession, rights: Mapping[str, Permissions]
) -> DataFrame:
    """Convert a permissions mapping to a DataFrame with `PERMISSIONS_SCHEMA`."""
    grants = [
        (group, permission_type, page)
        for group, permissions in rights.items()
        for permission_type, pages in asdict(permissions).items()
        for page in pages
    ]
    return create_summary_df(spark, grants, PERMISSIONS_SCHEMA)


def load_permissions(
    tables: Tables, rights: Mapping[str, Permissions], rights_table: str | None
) -> DataFrame:
    """Read `rights_table` from the source if set; otherwise convert `rights` to a DataFrame."""
    if rights_table:
        return tables.source.read(tables.spark, rights_table, PERMISSIONS_SCHEMA)
    return permissions_to_df(tables.spark, rights)


def with_allowed(actions_df: DataFrame, permissions_df: DataFrame) -> DataFrame:
    """Add `allowed`, true if a grant matches the action's `user_group`, `needed` and `page`."""
    grants_df = conform_to_schema(
        permissions_df, "rights", PERMISSIONS_SCHEMA
    ).distinct()
    checked_df = lookup(
        actions_df, grants_df.withColumn("allowed", lit(True)), grants_df.columns
    )
    return checked_df.fillna(False, ["allowed"])


def permission_audit(
    spark: SparkSession,
    source: Source,
    *,
    rights: Mapping[str, Permissions] = STAFF_PERMISSIONS,
    rights_table: str | None = None,
) -> DataFrame:
    """Return each logged staff action, its required permission, and whether its group had it.

    If set, `rights_table` names a source table of any size to use instead of `rights`.
    """
    tables = Tables(spark, source)
    route = "coalesce(route, '')"
    actions_df = (
        tables.requests.filter("user_group IS NOT NULL")
        .select(
            "request_id",
            "user_group",
            extract_route_controller(route).alias("resource"),
            when(extract_route_method(route) == "save", "modify")
            .otherwise("access")
            .alias("needed"),
        )
        .distinct()
    )
    page = col("resource")
    if rights_table:
        permissions_df = tables.source.read(spark, rights_table, PERMISSIONS_SCHEMA)
        checked_df = with_allowed(actions_df.withColumn("page", page), permissions_df)
        return checked_df.select(*actions_df.columns, "allowed")
    is_allowed = when(
        expr("needed = 'modify'"), has_permission(rights, "modify", page)
    ).otherwise(has_permission(rights, "access", page))
    return actions_df.withColumn("allowed", is_allowed)
