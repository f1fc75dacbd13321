"""Optional report filters. The optimizer eliminates any that are left unset."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit

from rotaledger.functions import ColumnLike, as_column


def optional_filter(column: ColumnLike, value: int | str | None) -> Column:
    """Build an equality predicate, or match all rows if `value` is 0, an empty string or None."""
    return as_column(column) == value if value else lit(True)


def in_list_filter(column: ColumnLike, values: Sequence[int | str] | None) -> Column:
    """Build an IN predicate. None matches all rows and an empty list matches none."""
    return lit(True) if values is None else as_column(column).isin(list(values))
