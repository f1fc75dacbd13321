"""Joins structured so that adaptive query execution can split a skewed key across tasks.

None of them uses a broadcast hint: Spark broadcasts a side only after checking its size, and
shuffles it otherwise.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    format_string,
    last,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from rotaledger.functions import ColumnLike, as_column


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


@dataclass(frozen=True)
class AggregationSpec:
    """A DataFrame and its per-key sums and maxima, as maps of output name to SQL expression."""

    rows: DataFrame
    sums: Mapping[str, str] = field(default_factory=dict)
    highest: Mapping[str, str] = field(default_factory=dict)


def aggregate_tables_by_key(keys: Sequence[str], *specs: AggregationSpec) -> DataFrame:
    """Aggregate several tables by key in one shuffle, with nulls where a table lacks the key."""
    projections, agg_exprs = [], []
    for spec in specs:
        exprs = (
            f"{expr} AS {name}" for name, expr in {**spec.sums, **spec.highest}.items()
        )
        projections.append(spec.rows.selectExpr(*keys, *exprs))
        agg_exprs += [f"sum({name}) AS {name}" for name in spec.sums]
        agg_exprs += [f"max({name}) AS {name}" for name in spec.highest]
    return union_all(projections).groupBy(*keys).agg(*map(F.expr, agg_exprs))


def lookup(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table produced by an aggregation or join on the same keys.

    Spark would otherwise finish computing `other` in this join's stage, where it cannot split a
    skewed partition of `df`. Wrapping the keys of `other` in a no-op expression forces a separate
    exchange, which enables skew join handling. Null keys never match.
    """
    rekeyed = other.withColumns(
        {key: F.expr(f"coalesce({key}, {key})") for key in keys}
    )
    return df.join(rekeyed, list(keys), how)


def scalar_lookup(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    name: str,
    needed: ColumnLike = "true",
) -> DataFrame:
    """Set column `name` from the one matching row of `other`, like a correlated scalar subquery.

    The value is null if there is no match or the row does not satisfy `needed`. Multiple matches,
    even identical ones, raise an error, but only for rows that satisfy `needed`.
    """
    per_key = other.groupBy(*keys).agg(
        F.count("*").alias("_facts"), F.min(name).alias("_value")
    )
    value = when(
        as_column(needed), single_value_or_raise("_value", "_facts", name, keys)
    )
    return lookup(df, per_key, keys).withColumn(name, value).drop("_facts", "_value")


def single_value_or_raise(
    value: ColumnLike, count: ColumnLike, name: str, keys: Sequence[str]
) -> Column:
    """Return a column that yields `value`, or raises an error naming the key if `count` > 1."""
    count = as_column(count)
    message = format_string(
        f"%d rows give the {name} of %s", count, to_json(struct(*keys))
    )
    return when(count > 1, raise_error(message)).otherwise(as_column(value))


def left_join_many(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join to a right side that may be heavily skewed.

    Spark splits only the left side of a skewed outer join, but either side of an inner join.
    """
    unmatched = lookup(df, other.select(*keys).distinct(), keys, "left_anti")
    return union_all([df.join(other, list(keys)), unmatched])


def null_safe_filter(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Apply a `left_semi` or `left_anti` join with null-safe key equality."""
    keys_df = other.selectExpr(*(f"{key} AS _wanted_{key}" for key in keys)).distinct()
    return df.join(
        keys_df, F.expr(" AND ".join(f"{key} <=> _wanted_{key}" for key in keys)), how
    )


def as_of_join(
    df: DataFrame, history: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Join each row to the latest history row for its key on or before its date.

    Both sides must have `date_col`, and `history` must be unique by key and date. The match is
    computed once per distinct key and date, so window size is bounded by the number of dates.
    """
    join_keys = [*keys, date_col]
    value_cols = [column for column in history.columns if column not in join_keys]
    timeline = union_all(
        [
            history.select(
                *join_keys, struct(*value_cols).alias("_state"), lit(0).alias("_asks")
            ),
            df.select(*join_keys).distinct().withColumn("_asks", lit(1)),
        ]
    )
    window = Window.partitionBy(*keys).orderBy(date_col, "_asks")
    filled = timeline.withColumn(
        "_state", last("_state", ignorenulls=True).over(window)
    )
    return lookup(
        df, filled.filter("_asks = 1").select(*join_keys, "_state.*"), join_keys
    )
