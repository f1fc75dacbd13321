"""Table sources, schema validation and the `Tables` accessor that jobs read from."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import lru_cache
from os import PathLike, fspath
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import ArrayType, DataType, StructType

from rotaledger.session import force_skew_join_optimization
from rotaledger.sources.folders import Folder, literal_path, materialize
from rotaledger.sources.json_keys import find_missing_keys
from rotaledger.sources.schemas import SCHEMAS, parse_schema, select_and_cast

_SCHEMA_CHECK_CONCURRENCY = 16


class TableSource(Protocol):
    """Interface for reading a table by name, with its source column names."""

    def read(self, spark: SparkSession, name: str, columns: str) -> DataFrame:
        """Read a table with the declared DDL schema, such as `id bigint, name string`."""


class MissingColumnsError(ValueError):
    """Raised when a table is missing declared columns."""


def conform_to_schema(df: DataFrame, name: str, columns: str) -> DataFrame:
    """Cast `df` to the declared schema, raising `MissingColumnsError` if a column is missing."""
    if df.schema == parse_schema(columns):
        return df
    _require_columns(columns, df.schema, f"table {name}")
    return select_and_cast(df, columns)


def _require_columns(
    columns: str, actual_schema: StructType, source_label: str
) -> None:
    _raise_if_missing(
        source_label, _find_missing_columns(parse_schema(columns), actual_schema)
    )


def _raise_if_missing(source_label: str, missing_columns: Iterable[str]) -> None:
    if names := ", ".join(missing_columns):
        raise MissingColumnsError(f"{source_label} lacks the columns: {names}")


def _find_missing_columns(expected: DataType, actual: DataType) -> Iterator[str]:
    """Yield the columns missing from `actual`, with nested fields as paths like `bids.tktno`."""
    if isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        yield from _find_missing_columns(expected.elementType, actual.elementType)
    elif isinstance(expected, StructType) and isinstance(actual, StructType):
        actual_types = {field.name.lower(): field.dataType for field in actual}
        for field in expected:
            if field.name not in actual_types:
                yield field.name
            else:
                missing_nested = _find_missing_columns(
                    field.dataType, actual_types[field.name]
                )
                yield from (f"{field.name}.{name}" for name in missing_nested)


@dataclass(frozen=True)
class FolderSource:
    """Tables stored as `<root>/<prefix><name>.<file_format>`, each a file or a folder of files.

    The stored schema is validated first: missing columns raise an error and differing types are
    cast. Spark infers a folder's schema from one file; `every_file` validates all of them, as
    streaming jobs do. Without `checked`, the declared schema is passed to the reader and missing
    columns are read as null.

    JSON has no stored schema and is always read with the declared one. With `checked`, a truncated
    record or a type mismatch raises an error. Many writers omit null fields, so a missing key is
    read as null. If your writer includes them, set `explicit_nulls` to raise an error on missing
    keys, at the cost of an extra pass over the files.
    """

    root: str
    prefix: str = ""
    file_format: str = "parquet"
    checked: bool = True
    every_file: bool = False
    explicit_nulls: bool = False

    @property
    def checks_columns(self) -> bool:
        """Whether a missing column raises an error."""
        return self.checked and (self.file_format != "json" or self.explicit_nulls)

    @property
    def reader_options(self) -> dict[str, str]:
        """Options for batch and streaming readers, in addition to the format and schema."""
        return (
            {"mode": "FAILFAST"} if self.checked and self.file_format == "json" else {}
        )

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.root.rstrip('/')}/{self.prefix}{name}.{self.file_format}"

    def read(self, spark: SparkSession, name: str, columns: str) -> DataFrame:
        reader = spark.read.format(self.file_format)
        path = self.path(name)
        if self.checked and self.file_format != "json":
            if stamp := Folder(spark, path).file_stamp():
                reader = reader.schema(
                    _read_stored_schema(spark, self.file_format, path, stamp)
                )
            df = reader.load(path)
            if self.every_file:
                self.check_files(spark, name, columns, df.inputFiles())
            return conform_to_schema(df, name, columns)
        df = reader.schema(columns).load(path, **self.reader_options)
        if self.checks_columns:
            self._check_keys(name, columns, spark.read.text(path))
        partition_columns = set(df.columns) - set(parse_schema(columns).names)
        return df.drop(*partition_columns) if partition_columns else df

    def check_files(
        self, spark: SparkSession, name: str, columns: str, uris: Iterable[str]
    ) -> None:
        """Raise `MissingColumnsError` if any file lacks a declared column or nested field.

        Tasks read only the file footers, except for JSON, where all files are scanned in one pass.
        Partition columns in a file's path count as present.
        """
        path = self.path(name)
        files = sorted(map(unquote, uris))
        options = {} if Folder(spark, path).is_file() else {"basePath": path}
        if self.file_format == "json":
            lines = spark.read.load(list(map(literal_path, files)), "text", **options)
            self._check_keys(name, columns, lines)
            return

        def validate_file(file: str) -> None:
            actual_schema = spark.read.load(
                literal_path(file), self.file_format, **options
            ).schema
            _require_columns(columns, actual_schema, f"file {file} of table {name}")

        with ThreadPoolExecutor(_SCHEMA_CHECK_CONCURRENCY) as pool:
            list(pool.map(validate_file, files))

    @staticmethod
    def _check_keys(name: str, columns: str, lines: DataFrame) -> None:
        if (
            invalid := find_missing_keys(lines, parse_schema(columns))
            .orderBy("file")
            .first()
        ):
            _raise_if_missing(
                f"file {unquote(invalid.file)} of table {name}", invalid.missing
            )


@lru_cache(maxsize=256)
def _read_stored_schema(
    spark: SparkSession, file_format: str, path: str, stamp: tuple
) -> StructType:
    """Infer a file's schema. This runs a Spark job, so it is cached until `stamp` changes."""
    return spark.read.format(file_format).load(path).schema


@dataclass(frozen=True)
class CatalogSource:
    """Tables registered in the session's catalog as `<database>.<prefix><name>`."""

    database: str
    prefix: str = ""

    def read(self, spark: SparkSession, name: str, columns: str) -> DataFrame:
        return conform_to_schema(
            spark.table(f"{self.database}.{self.prefix}{name}"), name, columns
        )


@dataclass(frozen=True)
class DataFrameSource:
    """Tables supplied by the caller as DataFrames."""

    frames: Mapping[str, DataFrame]

    def read(self, spark: SparkSession, name: str, columns: str) -> DataFrame:
        return conform_to_schema(self.frames[name], name, columns)


Source = str | PathLike | TableSource


def as_source(source: Source) -> TableSource:
    """Return a `TableSource`, treating a plain path as a folder of Parquet tables."""
    return (
        FolderSource(fspath(source)) if isinstance(source, (str, PathLike)) else source
    )


# Eight bytes per ID, so about 8 MB.
MAX_BROADCAST_IDS = 1_000_000

# Transfers are excluded: they also join to a ticket via its holder row, regardless of their group.
_GROUP_SCOPED_TABLES = (
    "chit_groups",
    "holders",
    "estimates",
    "auctions",
    "receipts",
    "payouts",
)

# Sentinel group ID for a member's ledger entries that are not allocated to any group.
_NO_GROUP = -1

Filter = Callable[[DataFrame], DataFrame]


def _table(name: str) -> property:
    return property(lambda tables: tables[name], doc=f"The {name} table.")


class Tables:
    """The tables of one source, loaded lazily and given canonical column names.

    Soft-deleted rows are retained because reports differ in which of them they include.
    """

    areas = _table("areas")
    members = _table("members")
    groups = _table("chit_groups")
    holders = _table("holders")
    transfers = _table("transfers")
    estimates = _table("estimates")
    auctions = _table("auctions")
    receipts = _table("receipts")
    payouts = _table("payouts")
    entries = _table("running_account")
    products = _table("shop_products")
    requests = _table("shop_requests")

    def __init__(self, spark: SparkSession, source: Source) -> None:
        force_skew_join_optimization(spark)
        self.spark = spark
        self.source = as_source(source)
        self._filters: dict[str, Filter] = {}
        self._opened: dict[str, DataFrame] = {}

    def of_group(self, group_id: int) -> "Tables":
        """Return the tables filtered to one group. Predicate pushdown lets the scans skip files."""
        return self._narrowed(
            lambda df: df.filter(col("groupid") == group_id),
            lambda entries: entries.filter(col("groupid").isin(group_id, _NO_GROUP)),
        )

    def enough_for(self, keys_df: DataFrame) -> "Tables":
        """Return tables covering at least the groups in `keys_df`, pruning others to save work.

        If `keys_df` has `member_id`, other members' unallocated ledger entries may be pruned too.

        The IDs are counted first. Up to `MAX_BROADCAST_IDS` are broadcast to filter each table on
        read. Filtering by more would shuffle the raw tables, so it is cheaper to skip the filter.
        """
        has_member_id = "member_id" in keys_df.columns
        keys = materialize(
            keys_df.select("groupid", *["member_id"] * has_member_id).distinct()
        )
        can_broadcast_all = keys.count() <= MAX_BROADCAST_IDS

        def get_broadcastable_ids(column: str) -> DataFrame | None:
            ids = keys.select(column).distinct()
            return (
                ids if can_broadcast_all or ids.count() <= MAX_BROADCAST_IDS else None
            )

        def filter_by_groups(df: DataFrame, ids: DataFrame) -> DataFrame:
            return df.join(broadcast(ids), "groupid", "left_semi")

        def filter_ledger(entries: DataFrame) -> DataFrame:
            entries = filter_by_groups(
                entries, group_ids.union(self.spark.range(_NO_GROUP, 0, 1, 1))
            )
            if (
                not has_member_id
                or (member_ids := get_broadcastable_ids("member_id")) is None
            ):
                return entries
            member_flags = broadcast(
                member_ids.selectExpr("member_id", "true AS is_wanted")
            )
            flagged_entries = entries.join(member_flags, "member_id", "left")
            return flagged_entries.filter(f"groupid != {_NO_GROUP} OR is_wanted").drop(
                "is_wanted"
            )

        if (group_ids := get_broadcastable_ids("groupid")) is None:
            return self
        return self._narrowed(lambda df: filter_by_groups(df, group_ids), filter_ledger)

    def _narrowed(self, group_filter: Filter, ledger_filter: Filter) -> "Tables":
        tables = Tables(self.spark, self.source)
        tables._filters = dict.fromkeys(_GROUP_SCOPED_TABLES, group_filter) | {
            "running_account": ledger_filter
        }
        return tables

    def as_stored(self, name: str) -> DataFrame:
        """Read an unfiltered table with its declared schema and source column names."""
        return self.source.read(self.spark, name, SCHEMAS[name].columns)

    def whole(self, name: str) -> DataFrame:
        """Read a table with canonical column names, ignoring any group filter."""
        return self.as_stored(name).withColumnsRenamed(SCHEMAS[name].renames)

    def narrowed_like(self, name: str, df: DataFrame) -> DataFrame:
        """Apply the named table's group filter, if any, to `df`."""
        return self._filters[name](df) if name in self._filters else df

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self.narrowed_like(name, self.whole(name))
        return self._opened[name]
