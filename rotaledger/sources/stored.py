"""Versioned output tables with atomic, crash-safe writes.

Each write goes to a new numbered subfolder and is committed by a marker file written last.
Nothing is overwritten or deleted, so readers always see a consistent snapshot. Each table expects
one writer at a time; `superseded` lists the folders that a retention job may expire.
"""

import json
import logging
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    lit,
    pmod,
    to_date,
    trunc,
    xxhash64,
)
from pyspark.sql.types import StructType

from rotaledger.operators.joins import null_safe_filter, union_all
from rotaledger.sources.folders import Folder, materialized

BatchId = int | str

DEFAULT_BUCKETS = 16

PERIODS = ("day", "week", "month", "year")
UNDATED = "undated"

# Maps each bucket's partition folder to the name of the version that holds its rows.
_PartitionVersions = dict[str, str]
# A single applied batch ID, or an inclusive [first, last] range of consecutive IDs.
_AppliedBatchEntry = BatchId | list[int]

_VERSION_NAME_PATTERN = re.compile(r"v\d+")
_COMMIT_MARKER = "_COMMITTED"
_BUCKET_COLUMN = "key_bucket"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Version:
    """The path, schema and commit metadata (`note`) of one completed write."""

    path: str
    schema: StructType
    note: dict[str, Any]

    @property
    def name(self) -> str:
        """The name of the version's folder."""
        return self.path.rpartition("/")[2]


class StoredTable:
    """A versioned table in which each write replaces the entire contents."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._format = file_format

    def write(
        self, df: DataFrame, partition_by: Sequence[str] = (), **note: Any
    ) -> None:
        """Write `df` as the next version, with `note` as JSON-serializable commit metadata."""
        with self.writing(df, partition_by) as staged:
            staged.note.update(note)

    @contextmanager
    def writing(
        self, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Iterator[Version]:
        """Stage a version so the caller can validate its files and set `note` before the commit."""
        path = f"{self._folder.path}/v{max(self._numbers(), default=0) + 1:06d}"
        df.write.format(self._format).partitionBy(*partition_by).save(path)
        staged = Version(path, df.schema, {})
        yield staged
        marker = {"schema": staged.schema.jsonValue(), "note": staged.note}
        self._folder.write_text(f"{staged.name}/{_COMMIT_MARKER}", json.dumps(marker))

    def versions(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first."""
        names = (f"v{number:06d}" for number in sorted(self._numbers(), reverse=True))
        return filter(None, map(self._version, names))

    def live_versions(self) -> list[Version]:
        """Return the versions that make up the current snapshot, newest first."""
        latest = next(self.versions(), None)
        return [latest] if latest else []

    def superseded(self) -> list[str]:
        """Return the paths of committed versions that no longer contribute any rows."""
        versions = list(self.versions())
        live_paths = {version.path for version in self.live_versions()}
        return [version.path for version in versions if version.path not in live_paths]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._assemble(self.live_versions() or [self._newest()])

    def rows_of(self, version: Version) -> DataFrame:
        """Read the rows stored in a single version."""
        return self._load(version.schema, [version.path]).select(*version.schema.names)

    def _assemble(self, live_versions: list[Version]) -> DataFrame:
        return self.rows_of(live_versions[0])

    def _load(self, schema: StructType, paths: list[str]) -> DataFrame:
        reader = self._spark.read.format(self._format).option("mode", "FAILFAST")
        return reader.schema(schema).load(paths)

    def _version(self, name: str) -> Version | None:
        if (text := self._folder.read_text(f"{name}/{_COMMIT_MARKER}")) is None:
            return None
        marker = json.loads(text)
        schema = StructType.fromJson(marker["schema"])
        return Version(f"{self._folder.path}/{name}", schema, marker["note"])

    def _newest(self) -> Version:
        if (latest := next(self.versions(), None)) is None:
            raise FileNotFoundError(f"nothing has been stored in {self._folder.path}")
        return latest

    def _committed(self) -> set[str]:
        """Return the names of committed versions without reading their marker files."""
        names = (name for name, _ in self._folder.matching(f"v*/{_COMMIT_MARKER}"))
        return set(filter(_VERSION_NAME_PATTERN.fullmatch, names))

    def _numbers(self) -> list[int]:
        return [
            int(name[1:])
            for name in self._folder.names()
            if _VERSION_NAME_PATTERN.fullmatch(name)
        ]


class MonthlyTable(StoredTable):
    """A table partitioned by a month date column; a write replaces only the specified months."""

    def __init__(self, spark: SparkSession, path: str, month_column: str) -> None:
        super().__init__(spark, path)
        self._column = month_column

    def replace_months(
        self, df: DataFrame, months: Sequence[date], **note: Any
    ) -> None:
        """Replace the given months with `df`. A listed month with no rows in `df` is emptied."""
        self.write(
            df.hint("rebalance", self._column),
            [self._column],
            months=[month.isoformat() for month in months],
            **note,
        )

    def months(self) -> dict[date, Version]:
        """Map each committed month to its latest version."""
        return _get_latest_version_per_month(list(self.versions()))

    def live_versions(self) -> list[Version]:
        versions = list(self.versions())
        live_paths = {
            version.path for version in _get_latest_version_per_month(versions).values()
        }
        return [
            version for version in versions if version.path in live_paths
        ] or versions[:1]

    def _assemble(self, live_versions: list[Version]) -> DataFrame:
        latest_by_month = _get_latest_version_per_month(live_versions)
        return union_all(
            self.rows_of(version).filter(
                col(self._column).isin(
                    [m for m in latest_by_month if latest_by_month[m] is version]
                )
            )
            for version in live_versions
        )


def _get_latest_version_per_month(versions: list[Version]) -> dict[date, Version]:
    return {
        date.fromisoformat(month): version
        for version in reversed(versions)
        for month in version.note["months"]
    }


class KeyedTable(StoredTable):
    """A hash-bucketed table updated by batch upserts. Batches with an ID are idempotent.

    Keys are hashed into `buckets`; choose the count so that a bucket is quick to rewrite. If
    `dated` names a date or timestamp key, each `period` gets its own set of buckets; both settings
    are fixed by the first write. A batch replaces all rows for its keys, reading and rewriting only
    the affected buckets. Key comparison is null-safe.

    Increase `buckets` as the table grows: the next batch then rebuckets all rows once. A value
    below the table's current bucket count is ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        file_format: str = "parquet",
        buckets: int = DEFAULT_BUCKETS,
        dated: str | None = None,
        period: str = "day",
    ) -> None:
        if buckets < 1 or dated not in (None, *keys):
            raise ValueError(
                f"not a number of buckets and one of the keys: {buckets}, {dated}"
            )
        if period not in PERIODS:
            raise ValueError(f"the period is one of {', '.join(PERIODS)}, not {period}")
        super().__init__(spark, path, file_format)
        self._keys = list(keys)
        layout = {"buckets": buckets, "dated": dated, "period": period}
        self._empty = {**layout, "batches": [], "homes": {}}

    def applied_batches(self) -> list[BatchId]:
        """Return the IDs of the batches applied so far, oldest first."""
        return [
            batch
            for entry in self._state()["batches"]
            for batch in _expand_batch_entry(entry)
        ]

    def upsert(self, df: DataFrame, batch: BatchId | None = None) -> bool:
        """Replace or insert rows by key. Return False if the batch was already applied."""
        state = self._state()
        if self._is_replay(batch, state):
            return False
        buckets = max(state["buckets"], self._empty["buckets"])
        needs_rebucketing = buckets > state["buckets"]
        state = {
            **state,
            "buckets": buckets,
            "batches": _add_applied_batch(state["batches"], batch),
        }
        if not state["homes"]:
            self._replace_buckets(df, state)
            return True
        with materialized(df) as updates:
            if needs_rebucketing:
                existing, state = self.read(), {**state, "homes": {}}
            else:
                existing = self._buckets_of(updates)
            unchanged = null_safe_filter(existing, updates, self._keys, "left_anti")
            self._replace_buckets(
                union_all([updates, unchanged]).select(*updates.columns), state
            )
        return True

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch: BatchId | None = None,
    ) -> bool:
        """Union `df` with the existing rows for its keys, apply `merge_fn` and upsert the result."""
        state = self._state()
        if self._is_replay(batch, state):
            return False
        if not state["homes"]:
            return self.upsert(merge_fn(df), batch)
        with materialized(df) as updates:
            existing = self.matching(updates).select(*updates.columns)
            return self.upsert(merge_fn(updates.unionByName(existing)), batch)

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the existing rows for the given keys, reading only their buckets."""
        return null_safe_filter(self._buckets_of(keys), keys, self._keys, "left_semi")

    def live_versions(self) -> list[Version]:
        latest = super().live_versions()
        live_names = set(self._state()["homes"].values())
        older_names = sorted(
            live_names - {version.name for version in latest}, reverse=True
        )
        return [*latest, *map(self._version, older_names)]

    def _assemble(self, live_versions: list[Version]) -> DataFrame:
        return self._rows_in(live_versions[0].note["homes"])

    def _state(self) -> dict[str, Any]:
        latest = next(self.versions(), None)
        return latest.note if latest else self._empty

    def _is_replay(self, batch: BatchId | None, state: dict[str, Any]) -> bool:
        if is_replay := any(
            batch in _expand_batch_entry(entry) for entry in state["batches"]
        ):
            _log.warning(
                "batch %s is already in %s and was skipped", batch, self._folder.path
            )
        return is_replay

    def _bucket(self, state: dict[str, Any]) -> Column:
        """Compute the bucket ID. Keys are hashed as strings so type widening cannot change it."""
        key_hash = xxhash64(*(col(key).cast("string") for key in self._keys))
        bucket = pmod(key_hash, lit(state["buckets"]))
        if not state.get("dated"):
            return bucket
        return concat_ws(
            "_", format_period_start(state["dated"], state.get("period", "day")), bucket
        )

    def _buckets_of(self, keys: DataFrame) -> DataFrame:
        """Read all rows in the buckets that the given keys hash to."""
        state = self._state()
        bucket_ids = keys.agg(collect_set(self._bucket(state))).first()[0]
        affected = state["homes"].keys() & {
            f"{_BUCKET_COLUMN}={bucket}" for bucket in bucket_ids
        }
        return self._rows_in(
            {partition: state["homes"][partition] for partition in affected}
        )

    def _replace_buckets(self, df: DataFrame, state: dict[str, Any]) -> None:
        bucketed = df.withColumn(_BUCKET_COLUMN, self._bucket(state)).hint(
            "rebalance", _BUCKET_COLUMN
        )
        with self.writing(bucketed, [_BUCKET_COLUMN]) as staged:
            names = Folder(self._spark, staged.path).names()
            written = {
                name: staged.name for name in names if name.startswith(_BUCKET_COLUMN)
            }
            staged.note.update(state, homes=state["homes"] | written)

    def _rows_in(self, bucket_versions: _PartitionVersions) -> DataFrame:
        schema = StructType(
            [f for f in self._newest().schema if f.name != _BUCKET_COLUMN]
        )
        paths = [
            f"{self._folder.path}/{name}/{bucket}"
            for bucket, name in bucket_versions.items()
        ]
        return self._load(schema, paths)


def _expand_batch_entry(entry: _AppliedBatchEntry) -> Sequence[BatchId]:
    return range(entry[0], entry[1] + 1) if isinstance(entry, list) else [entry]


def _add_applied_batch(
    batches: list[_AppliedBatchEntry], batch: BatchId | None
) -> list[_AppliedBatchEntry]:
    """Add a batch ID, merging consecutive IDs into a range so a stream's history stays bounded."""
    if (
        isinstance(batch, int)
        and batches
        and (last_ids := _expand_batch_entry(batches[-1]))[-1] == batch - 1
    ):
        return [*batches[:-1], [last_ids[0], batch]]
    return batches if batch is None else [*batches, batch]


def format_period_start(column: str, period: str = "day") -> Column:
    """Truncate a date or timestamp to its period's first day, formatted for a folder name."""
    day = to_date(column)
    period_start = day if period == "day" else trunc(day, period)
    return coalesce(period_start.cast("string"), lit(UNDATED))


def resolve_batch_id(folder: str | None, batch: int | None) -> int:
    """Return the batch ID for a merge job, defaulting to 1.

    A persisted table requires an explicit ID, or new data would be skipped as a replay.
    """
    if folder and batch is None:
        raise ValueError("a merge into a folder needs the number of its batch")
    return 1 if batch is None else batch
