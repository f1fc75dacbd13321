"""Product catalog jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rotaledger.sources.folders import create_scratch_folder
from rotaledger.sources.stored import StoredTable
from rotaledger.sources.tables import Source, Tables

# Product code types, each stored as a column of `products` before the migration.
CODE_COLUMNS = ("sku", "upc", "ean", "jan", "isbn", "mpn")


def category_product_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the active products in each category referenced by any product."""
    return (
        Tables(spark, source)
        .products.selectExpr(
            "is_active", "explode(array_distinct(category_ids)) AS category_id"
        )
        .filter("category_id IS NOT NULL")
        .groupBy("category_id")
        .agg(expr("count_if(is_active = 1) AS product_count"))
    )


def product_code_migration(
    spark: SparkSession, source: Source, *, folder: str | None = None
) -> DataFrame:
    """Unpivot the catalog's code columns into a table with one row per code, and return it.

    `product_codes` is written before the columns are dropped from `products`, so an interrupted
    run cannot lose codes. Blank codes are dropped; the rest keep their case and whitespace.
    """
    folder = folder or create_scratch_folder(spark, "catalog")
    products = Tables(spark, source).products
    codes = products.unpivot(
        "product_id", list(CODE_COLUMNS), "code_type", "code_value"
    )
    code_table = StoredTable(spark, f"{folder}/product_codes")
    code_table.write(codes.filter("trim(code_value) != ''"))
    StoredTable(spark, f"{folder}/products").write(products.drop(*CODE_COLUMNS))
    return code_table.read()
