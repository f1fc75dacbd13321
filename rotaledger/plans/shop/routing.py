"""Resolve storefront requests by route parameter or URL keyword."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lower, when

from rotaledger.functions.routes import (
    HOME_PATHS,
    HOME_ROUTE,
    clean_route,
    extract_route_controller,
    extract_route_method,
    extract_url_path,
)
from rotaledger.operators.joins import lookup, union_all
from rotaledger.sources.tables import Source, Tables

PRODUCT_ROUTE = "browse/item"
NOT_FOUND_ROUTE = "error/not_found"


def storefront_request_routing(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each storefront request to its controller and method.

    A route parameter takes precedence. Otherwise the URL path resolves to the home page, the lowest
    product ID with that keyword, or the not-found page. Only `clean_route` is sanitized; the
    controller and method are parsed from the raw route.
    """
    tables = Tables(spark, source)
    keywords_df = _product_keywords(tables)
    products_df = keywords_df.groupBy("keyword").agg(
        F.min("product_id").alias("product_id")
    )
    resolved_df = lookup(
        _storefront_requests(tables), products_df, ["keyword"]
    ).selectExpr(
        "request_id",
        "product_id",
        f"""CASE WHEN route IS NOT NULL THEN ('parameter' AS how, route)
                 WHEN keyword IS NULL THEN ('default' AS how, '{HOME_ROUTE}' AS route)
                 WHEN product_id IS NOT NULL THEN ('keyword' AS how, '{PRODUCT_ROUTE}' AS route)
                 ELSE ('not_found' AS how, '{NOT_FOUND_ROUTE}' AS route) END AS target""",
    )
    return resolved_df.selectExpr("request_id", "product_id", "target.*").select(
        "request_id",
        col("how").alias("resolved_by"),
        "product_id",
        clean_route("route").alias("clean_route"),
        extract_route_controller("route").alias("controller"),
        extract_route_method("route").alias("method_name"),
    )


def seo_keyword_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Flag conflicting or unused URL keywords, and visited paths that match no product."""
    tables = Tables(spark, source)
    visits_df = _storefront_requests(tables).filter("keyword IS NOT NULL")
    return (
        union_all([_product_keywords(tables), visits_df])
        .groupBy("keyword")
        .agg(
            count("product_id").alias("product_count"),
            count("request_id").alias("request_count"),
        )
        .selectExpr(
            "*",
            """CASE WHEN product_count = 0 THEN 'broken'
                    WHEN product_count > 1 THEN 'conflict'
                    WHEN request_count = 0 THEN 'unused'
                    ELSE 'ok' END AS finding""",
        )
    )


def _storefront_requests(tables: Tables) -> DataFrame:
    """Return distinct storefront requests; `keyword` is null for explicit routes and home paths."""
    is_keyword_request = expr("route IS NULL") & ~col("path").isin(*HOME_PATHS)
    return (
        tables.requests.filter("user_group IS NULL")
        .withColumn("path", extract_url_path("url"))
        .select(
            "request_id",
            "route",
            when(is_keyword_request, lower("path")).alias("keyword"),
        )
        .distinct()
    )


def _product_keywords(tables: Tables) -> DataFrame:
    """Return one row per active product and distinct lowercase keyword."""
    keywords_expr = "array_distinct(transform(keywords, keyword -> lower(keyword)))"
    return (
        tables.products.filter("is_active = 1")
        .selectExpr("product_id", f"explode({keywords_expr}) AS keyword")
        .filter("keyword != ''")
    )
