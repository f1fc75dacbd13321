"""Detect schema fields missing from JSON records, which a reader would treat as nulls."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    exists,
    explode,
    from_json,
    map_contains_key,
    sort_array,
    when,
)
from pyspark.sql.types import ArrayType, StructType

# Parsing an object as this type exposes its keys and keeps each value as JSON text.
_JSON_OBJECT_TYPE = "map<string, string>"


def find_missing_keys(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return each `file` in which any record lacks a schema key, with those keys as `missing`.

    `lines` is the output of Spark's text reader; partition columns count as present. Fields in
    arrays of structs, such as `bids.tktno`, are also checked. Keys must match exactly, as when the
    table is read. Lines that are not JSON objects are left for the table's reader to validate.
    """
    data_schema = StructType(
        [column for column in schema if column.name not in lines.columns[1:]]
    )
    records = lines.select(
        col("_metadata.file_path").alias("file"),
        from_json("value", _JSON_OBJECT_TYPE).alias("line"),
    )
    missing_keys = array_compact(array(*_missing_key_columns(col("line"), data_schema)))
    return (
        records.select("file", explode(missing_keys).alias("name"))
        .groupBy("file")
        .agg(sort_array(collect_set("name")).alias("missing"))
    )


def _missing_key_columns(record: Column, schema: StructType) -> Iterator[Column]:
    """Yield an expression per column and array element field: its name if missing, else null."""
    for column in schema:
        yield when(~map_contains_key(record, column.name), column.name)
        element_type = (
            column.dataType.elementType
            if isinstance(column.dataType, ArrayType)
            else None
        )
        for field in element_type.names if isinstance(element_type, StructType) else []:
            yield when(
                _any_element_missing_key(record[column.name], field),
                f"{column.name}.{field}",
            )


def _any_element_missing_key(json_array: Column, key: str) -> Column:
    elements = from_json(json_array, f"array<{_JSON_OBJECT_TYPE}>")
    return exists(elements, lambda element: ~map_contains_key(element, key))
