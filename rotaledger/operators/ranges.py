"""Operators on closed intervals: point-in-interval joins on integers, and interval merging."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

# A cell on level n spans 2 ** n level-0 cells. Levels between 0 and this one are skipped.
_FIRST_LEVEL = 5

# Intervals with fewer cells than this are exploded into individual level-0 cells.
SHORT_RANGE = 2**_FIRST_LEVEL


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    at: str,
    low: str,
    high: str,
    grid: int = 0,
) -> DataFrame:
    """Join each point to every interval with the same key that contains it, reading each side once.

    Points are equi-joined to the intervals' `dyadic_cells`, so the cost scales with the number of
    matches rather than the per-key cross product, even for an open-ended `1..9999`. A point is
    replicated once per binary digit beyond the fifth. Intervals with reversed or null bounds never
    match.

    With a `grid`, the smallest cell spans `2 ** grid` integers. Short intervals are then replicated
    less, but are also compared with the other points in their first and last cells.
    """
    base_cell = f"shiftright(bigint({at}), {grid})"
    binned = points.selectExpr(
        "*", f"explode({_levels(_magnitude(base_cell))}) AS _level"
    )
    binned = binned.selectExpr("*", f"shiftright({base_cell}, _level) AS _cell")
    candidates = binned.join(
        dyadic_cells(intervals, low, high, grid), [*keys, "_level", "_cell"]
    )
    return candidates.filter(f"{at} BETWEEN {low} AND {high}").drop("_level", "_cell")


def dyadic_cells(intervals: DataFrame, low: str, high: str, grid: int = 0) -> DataFrame:
    """Explode each interval into the aligned cells (`_level`, `_cell`) that cover it exactly.

    A cell is selected if the interval contains it but not its parent, which gives a few cells per
    level. Above level 0, the two cells adjacent to zero are always split. No integer therefore
    falls in a cell wider than its own magnitude, so small points only need to probe a few levels.
    """

    def is_contained(cell: str, level: str) -> str:
        mask = f"~shiftleft(-1L, {level})"
        first = f"shiftright(_from, {level}) + int(_from & {mask} != 0)"
        last = f"shiftright(_to, {level}) - int(_to & {mask} != {mask})"
        return f"({cell} BETWEEN {first} AND {last} AND ({level} = 0 OR {cell} NOT IN (0, -1)))"

    margin = SHORT_RANGE - 2
    parent_level = f"greatest(_level + 1, {_FIRST_LEVEL})"
    is_short = f"coalesce(try_subtract(_to, _from) <= {margin}, false)"
    magnitude = f"if(_is_short, 0, {_magnitude('_from')} | {_magnitude('_to')})"
    first = "shiftright(_from, _level)"
    last = "shiftright(_to, _level)"
    candidate_cells = f"""CASE WHEN _is_short THEN sequence(_from, _to)
        WHEN _level > 0 THEN array_distinct(array({first}, {first} + 1, -2, 1, {last} - 1, {last}))
        ELSE array_distinct(concat(sequence(_from, _from + {margin}), sequence(_to - {margin}, _to),
                                   sequence(-{SHORT_RANGE}L, {SHORT_RANGE - 1}))) END"""
    is_maximal = f"NOT {is_contained(f'shiftright(_cell, {parent_level} - _level)', parent_level)}"
    return (
        intervals.filter(f"{low} <= {high}")
        .selectExpr(
            "*",
            f"shiftright(bigint({low}), {grid}) AS _from",
            f"shiftright(bigint({high}), {grid}) AS _to",
            f"{is_short} AS _is_short",
        )
        .selectExpr("*", f"explode({_levels(magnitude)}) AS _level")
        .selectExpr("*", f"explode({candidate_cells}) AS _cell")
        .filter(f"_is_short OR {is_contained('_cell', '_level')} AND {is_maximal}")
        .drop("_from", "_to", "_is_short")
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    low: str,
    high: str,
    gap: Column,
    *aggs: Column,
) -> DataFrame:
    """Merge each key's intervals, starting a new one after a gap of at least `gap`.

    `aggs` are computed per merged interval. A key's intervals are sorted in a single task, so
    callers should first pre-aggregate them to a few rows per numeric or time bucket.
    """
    window = Window.partitionBy(*keys).orderBy(low, high)
    previous_max_end = F.max(high).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_interval = coalesce(col(low) >= previous_max_end + gap, lit(True))
    return (
        intervals.withColumn("_opens", starts_new_interval)
        .withColumn("_run", count_if("_opens").over(window))
        .groupBy(*keys, "_run")
        .agg(F.min(low).alias(low), F.max(high).alias(high), *aggs)
        .drop("_run")
    )


def merge_integer_intervals(
    intervals: DataFrame, keys: Sequence[str], low: str, high: str
) -> DataFrame:
    """Merge overlapping or adjacent integer intervals using `merge_intervals`."""
    return merge_intervals(intervals, keys, low, high, lit(2).cast("bigint"))


def _magnitude(number: str) -> str:
    """Return SQL for the number's distance from 0, or from -1 if it is negative."""
    return f"({number} ^ shiftright({number}, 63))"


def _levels(magnitude: str) -> str:
    """Return SQL for the array of levels that have a usable cell within `magnitude` of zero."""
    upper_levels = f"sequence({_FIRST_LEVEL}, length(bin({magnitude})) - 1)"
    return (
        f"if({magnitude} < {SHORT_RANGE}, array(0), concat(array(0), {upper_levels}))"
    )
