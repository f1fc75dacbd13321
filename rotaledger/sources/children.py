"""Query child records stored either as a nested array or as a separate table.

Callers supply a predicate or expression for a single child. Arrays are processed within the parent
row. A flat child table is aggregated by key and joined, so a parent's children never have to fit
in one row.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    transform,
)

from rotaledger.operators.joins import lookup
from rotaledger.sources.normalized import NormalizedSource
from rotaledger.sources.tables import Tables

ChildTransform = Callable[[Column], Column]


class ChildCollection:
    """Child records identified by their array column name, such as `bids` or `joinings`."""

    def __init__(self, tables: Tables, name: str) -> None:
        self._name = name
        self.are_flat = isinstance(tables.source, NormalizedSource)
        self._flat = (
            tables.source.child_rows(tables.spark, name) if self.are_flat else None
        )

    def each(self, parents: DataFrame) -> DataFrame:
        """Return one row per child, with the parent's columns and a `child` column."""
        if self._flat is None:
            return parents.withColumn("child", explode(self._name)).drop(self._name)
        return parents.drop(self._name).join(self._flat, self._flat.columns[:-1])

    def counted(self, parents: DataFrame, **predicates: ChildTransform) -> DataFrame:
        """Add a column per predicate with the number of matching children."""
        counts = self._reduced(
            parents,
            predicates,
            of_list=lambda flags: array_size(F.filter(flags, lambda flag: flag)),
            of_rows=count_if,
        )
        return counts.withColumns({name: coalesce(name, lit(0)) for name in predicates})

    def distinct(self, parents: DataFrame, **transforms: ChildTransform) -> DataFrame:
        """Add an array of distinct non-null values per transform; a null array also means empty."""
        return self._reduced(
            parents,
            transforms,
            of_list=lambda values: array_distinct(array_compact(values)),
            of_rows=collect_set,
        )

    def summed(self, parents: DataFrame, **amounts: ChildTransform) -> DataFrame:
        """Add the sum of each monetary amount, treating nulls as 0."""
        zero = lit(0).cast("decimal(38,2)")
        totals = self._reduced(
            parents,
            amounts,
            of_list=lambda values: aggregate(
                array_compact(values), zero, lambda acc, x: acc + x
            ),
            of_rows=F.sum,
        )
        return totals.withColumns({name: coalesce(name, zero) for name in amounts})

    def _reduced(
        self,
        parents: DataFrame,
        transforms: dict[str, ChildTransform],
        of_list: ChildTransform,
        of_rows: ChildTransform,
    ) -> DataFrame:
        if self._flat is None:
            return parents.withColumns(
                {
                    name: of_list(transform(self._name, func))
                    for name, func in transforms.items()
                }
            )
        join_keys = self._flat.columns[:-1]
        aggregated = self._flat.groupBy(*join_keys).agg(
            *(
                of_rows(func(col("child"))).alias(name)
                for name, func in transforms.items()
            )
        )
        return lookup(parents, aggregated, join_keys)
