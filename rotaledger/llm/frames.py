"""Shared Spark DataFrame helpers for the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    crc32,
    explode,
    greatest,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rotaledger.llm.arrays import iter_block_slices, run_start_mask, sizes_to_offsets
from rotaledger.sources.folders import materialize

# Bytes of text converted to arrays at a time. Task memory scales with this or the longest text.
BLOCK_BYTES = 1 << 20


def sanitize_text(column: str = "text") -> Column:
    """Convert a column to valid UTF-8 text, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def row_key() -> Column:
    """Return a join key that distinguishes documents even when `doc_id` is null or duplicated.

    Rows with the same id and text share a key. Keys sort by id, with nulls last.
    """
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id"),
        xxhash64("text").alias("content"),
    )


def is_in_fold(fold: int, n_folds: int = 5) -> Column:
    """Check if the CRC-32 of `doc_id` as a string, modulo `n_folds`, is `fold`; false for nulls."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def sample_excerpt(length: int) -> Column:
    """Return up to `length` characters of the text, starting at an offset derived from its hash."""
    n_positions = greatest(F.length("text") - length + 1, lit(1))
    start = pmod(xxhash64("text"), n_positions).cast("int") + 1
    return substring(sanitize_text(), start, length)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def materialize_compactly(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame much smaller than the corpus, writing at most one file per core.

    Shuffle partitions are sized for the corpus, so writing them as is would create many small files.
    """
    return materialize(df.repartition(df.sparkSession.sparkContext.defaultParallelism))


def blocks(values: pa.Array, max_block_size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Split strings, binary values or lists into slices of at most `max_block_size` bytes or elements.

    Structs are measured by their first field.
    """
    if pa.types.is_struct(values.type):
        values = values.field(0)
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return iter_block_slices(sizes_to_offsets(sizes.to_numpy()), max_block_size)


def with_computed(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Sequence],
    output_ddl: str,
    max_block_size: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `compute` to blocks of `input_col`, adding or replacing the columns in `output_ddl`.

    Only `input_col`, which must not be null, is serialized to the Python workers.
    """
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_type(schema))

    @arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in blocks(batch, max_block_size):
                outputs = zip(compute(batch[block]), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in outputs]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    result_col = unique_column_name(df, "computed")
    # The generator blocks predicate pushdown, so filtering on the result cannot run the UDF twice.
    df = df.withColumn(result_col, explode(array(compute_udf(input_col))))
    return df.withColumns({name: col(result_col)[name] for name in schema.names}).drop(
        result_col
    )


def map_group_batches(
    df: DataFrame,
    group_key: str,
    process: Callable[[pa.RecordBatch, np.ndarray], Iterator[pa.RecordBatch]],
    output_ddl: str,
) -> DataFrame:
    """Call `process` on batches of complete groups, passing the group offsets.

    This avoids one Python call per group. The caller must ensure that group sizes are bounded.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            offsets = np.flatnonzero(run_start_mask(batch[group_key].to_numpy()))
            if len(offsets) > 1:
                yield from process(batch[: offsets[-1]], offsets)
            pending = [batch[offsets[-1] :]]
        for batch in pending:
            yield from process(batch, np.array([0, len(batch)]))

    return (
        df.repartition(group_key)
        .sortWithinPartitions(group_key)
        .mapInArrow(process_partition, output_ddl)
    )
