"""Completeness audits for columns missing from input files, which are silently read as nulls."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType

from rotaledger.operators.joins import union_all
from rotaledger.sources.schemas import SCHEMAS, parse_schema
from rotaledger.sources.tables import FolderSource, Source, as_source

# Tables that receive incremental file deliveries and are read by the streaming jobs.
DELIVERED_TABLES = (
    "auctions",
    "payouts",
    "receipts",
    "running_account",
    "shop_requests",
)


def column_fill_audit(
    spark: SparkSession, source: Source, *, names: Sequence[str] = DELIVERED_TABLES
) -> DataFrame:
    """Return `value_count`, `null_count` and `blank_files` per table and declared column.

    A file is blank for a column if all its values are null; `column_fill_by_file` lists such files.
    Unlike a check of stored schemas, this also detects columns that an export left empty or that
    are missing from a JSON file. Empty tables are omitted.
    """
    return (
        column_fill_by_file(spark, source, names=names)
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.sum("null_count").alias("null_count"),
            count_if("is_blank").alias("blank_files"),
        )
    )


def column_fill_by_file(
    spark: SparkSession, source: Source, *, names: Sequence[str] = DELIVERED_TABLES
) -> DataFrame:
    """Return `value_count`, `null_count` and `is_blank` per table, `file` and declared column.

    Fields in arrays of structs, such as `bids.tktno`, count as columns with one value per element.
    Each table is read once with its declared schema, as in the streaming jobs, and is partially
    aggregated before the shuffle.
    """
    if not isinstance(source := as_source(source), FolderSource):
        raise TypeError("only tables in a folder have files to audit")
    counts = union_all(_count_column_values(spark, source, name) for name in names)
    return counts.withColumn(
        "is_blank", expr("value_count > 0 AND null_count = value_count")
    )


def _count_column_values(
    spark: SparkSession, source: FolderSource, table_name: str
) -> DataFrame:
    schema = parse_schema(SCHEMAS[table_name].columns)
    column_stats = [
        struct(
            lit(column).alias("column_name"),
            expr(total_expr).alias("value_count"),
            expr(f"{total_expr} - {non_null_expr}").alias("null_count"),
        )
        for column, total_expr, non_null_expr in _completeness_aggregates(schema)
    ]
    return (
        spark.read.load(source.path(table_name), source.file_format, schema)
        .groupBy(col("_metadata.file_path").alias("file"))
        .agg(array(*column_stats).alias("fills"))
        .select(lit(table_name).alias("table_name"), "file", inline("fills"))
    )


def _completeness_aggregates(schema: StructType) -> Iterator[tuple[str, str, str]]:
    """Yield each column's name with SQL aggregates for its total and non-null value counts."""
    for column in schema:
        yield column.name, "count(*)", f"count({column.name})"
        element_type = (
            column.dataType.elementType
            if isinstance(column.dataType, ArrayType)
            else None
        )
        for field in element_type.names if isinstance(element_type, StructType) else []:
            path = f"{column.name}.{field}"
            sizes = (
                f"array_size({array_expr})"
                for array_expr in (path, f"array_compact({path})")
            )
            yield path, *(f"coalesce(sum({size}), 0)" for size in sizes)
