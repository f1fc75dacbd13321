"""Building small sets of tables row by row."""

from datetime import date, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from rotaledger.sources.schemas import SCHEMAS

_DEFAULTS = {"is_active": 1, "active_tkt": 1, "tkt_suffix": "A", "tkt_percentage": 100}
_DUCKDB_TYPE_REPLACEMENTS = {
    "array<": "",
    "struct<": "struct(",
    ">>": ")[]",
    ">": "[]",
    ":": "",
    "_ntz": "",
}


class Books:
    """Rows per table. Unnamed columns are null, except that rows are active, whole tickets."""

    def __init__(self) -> None:
        self.rows: dict[str, list[dict]] = {name: [] for name in SCHEMAS}

    def add(self, table: str, **values) -> "Books":
        """Add a row. Dates may be ISO text, and a missing `id` counts up from 1."""
        row_type = pa.struct(arrow_schema(table))
        unknown = set(values) - set(row_type.names)
        assert not unknown, f"{table} has no columns {unknown}"
        self.rows[table].append(
            _coerce_value({"id": len(self.rows[table]) + 1, **values}, row_type)
        )
        return self

    def write(self, folder: Path) -> str:
        """Write each table as one Parquet file."""
        for name, rows in self.rows.items():
            write_rows(name, rows, folder / f"{name}.parquet")
        return str(folder)


def write_rows(table: str, rows: list[dict], path: Path) -> None:
    """Write rows of a table to a Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema(table)), path)


@cache
def arrow_schema(table: str) -> pa.Schema:
    """A table's declared schema, spelled for DuckDB and handed back by it in Arrow's terms."""
    columns = SCHEMAS[table].columns
    for ours, theirs in _DUCKDB_TYPE_REPLACEMENTS.items():
        columns = columns.replace(ours, theirs)
    with duckdb.connect() as connection:
        connection.execute(f"CREATE TABLE declared ({columns})")
        return pa.table(connection.sql("FROM declared")).schema


def _coerce_value(value, kind: pa.DataType):
    if value is None:
        return None
    if pa.types.is_struct(kind):
        return {
            f.name: _coerce_value(value.get(f.name, _DEFAULTS.get(f.name)), f.type)
            for f in kind
        }
    if pa.types.is_list(kind):
        return [_coerce_value(item, kind.value_type) for item in value]
    if pa.types.is_decimal(kind):
        return Decimal(str(value))
    if pa.types.is_timestamp(kind):
        return datetime.fromisoformat(str(value))
    if pa.types.is_date(kind):
        return date.fromisoformat(str(value)[:10])
    return value
