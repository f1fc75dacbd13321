"""Column expressions for money, dates, text and filters. All of them run inside the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name or SQL expression to a Column; return a Column unchanged."""
    return expr(value) if isinstance(value, str) else value
