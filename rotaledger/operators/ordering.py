"""Order-dependent operators that avoid sorting an entire key or table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, spark_partition_id, struct

from rotaledger.operators.joins import union_all
from rotaledger.sources.folders import materialize


def running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add column `name` with the cumulative sum of `value` per key. `order_by` must be unique."""
    return running_aggregate(df, keys, order_by, "sum", value, name)


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: str,
    value: str,
    name: str,
) -> DataFrame:
    """Generalise `running_total` to aggregates that can be reapplied to their partial results.

    Examples are `sum` and `max`. Rows are range-partitioned into evenly sized blocks, so a skewed
    key spans many of them. Each block is aggregated independently, seeded with a prefix row that
    holds the result of the preceding blocks. Range boundaries come from sampling, so the blocks
    are materialized before being read twice.
    """
    blocks = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_block", spark_partition_id()
        )
    )
    agg_expr = expr(f"{agg_fn}(_step)")
    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefixes = (
        blocks.groupBy(*keys, "_block")
        .agg(expr(f"{agg_fn}({value}) AS _step"))
        .withColumns({"_step": agg_expr.over(prefix_window), "_is_row": lit(False)})
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_is_row", *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_all(
            [blocks.selectExpr("*", f"{value} AS _step", "true AS _is_row"), prefixes]
        )
        .withColumn(name, agg_expr.over(running_window))
        .filter("_is_row")
        .drop("_block", "_step", "_is_row")
    )


def with_latest_before(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time: str,
    ties: Sequence[str],
) -> DataFrame:
    """Add the value columns of the latest history row for each row's key strictly before its time.

    Both sides must have the `keys`, `time` and `ties` columns. Among history rows with the same
    time, the highest `ties` values take precedence. Null keys and times never match. Both sides
    are unioned into one timeline, which avoids a many-to-many join on the key.
    """
    value_cols = [
        column for column in history.columns if column not in (*keys, time, *ties)
    ]
    state = struct(time, *ties, *value_cols).alias("_state")
    changes = history.dropna(subset=[*keys, time]).select(*keys, time, *ties, state)
    timeline = union_all([df, changes]).withColumn("_is_change", isnotnull("_state"))
    filled = running_aggregate(
        timeline, keys, [time, "_is_change", *ties], "max", "_state", "_latest"
    )
    return filled.filter("NOT _is_change").select(
        *df.columns, *map("_latest.{}".format, value_cols)
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add column `name` with a 1-based row number per key, or a global one if `keys` is empty."""
    return running_total(df, keys, order_by, "1L", name)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    name: str,
) -> DataFrame:
    """Return the first `limit` rows per key, with their row number in column `name`.

    Spark rewrites this filter as a window group limit that each task applies before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(col(name) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def paginate(
    df: DataFrame,
    order_by: Sequence[Column | str],
    offset: int = 0,
    limit: int | None = None,
) -> DataFrame:
    """Sort the rows, skip the first `offset`, and return at most `limit` if one is given."""
    if offset < 0 or (limit is not None and limit < 0):
        raise ValueError(f"offset and limit must not be negative: {offset}, {limit}")
    page = df.orderBy(*order_by)
    if offset:
        page = page.offset(offset)
    return page if limit is None else page.limit(limit)
