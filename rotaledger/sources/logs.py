"""Append-only tables. Each append adds new files and never rewrites existing ones."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StructType

from rotaledger.operators.joins import null_safe_filter
from rotaledger.operators.ordering import first_per_key
from rotaledger.sources.folders import materialized
from rotaledger.sources.stored import UNDATED, StoredTable, Version, format_period_start

_DAY_COLUMN = "day"


class BatchLog(StoredTable):
    """A log that stores each micro-batch of a stream exactly once."""

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Append a batch. Return False if this batch or a later one was already appended."""
        latest = next(self.versions(), None)
        if is_new := latest is None or batch_id > latest.note["batch"]:
            self.write(df, batch=batch_id)
        return is_new

    def live_versions(self) -> list[Version]:
        return list(self.versions())

    def read(self) -> DataFrame:
        schema = self._newest().schema
        return self._load(
            schema, [f"{self._folder.path}/{v}" for v in sorted(self._committed())]
        )


class DailyLog(StoredTable):
    """A log partitioned by day that keeps the first entry per key and ignores replays.

    A key must map to the same day on every delivery. An append can then deduplicate against just
    the partitions for its own days, regardless of the log's size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        file_format: str = "parquet",
    ) -> None:
        super().__init__(spark, path, file_format)
        self._keys = list(keys)

    def append(self, df: DataFrame, dated: str) -> int:
        """Append the `unlogged` rows and return their count.

        The date or timestamp column `dated` determines the partition and is not otherwise stored.
        """
        with self.unlogged(df, dated) as new_rows:
            return self.append_unlogged(new_rows, dated)

    def append_unlogged(self, new_rows: DataFrame, dated: str) -> int:
        """Like `append`, but skip deduplication for rows whose keys `unlogged` just returned."""
        if (row_count := new_rows.count()) or not any(self.versions()):
            rows_with_day = new_rows.withColumn(
                dated, format_period_start(dated)
            ).withColumnRenamed(dated, _DAY_COLUMN)
            self.write(rows_with_day.hint("rebalance", _DAY_COLUMN), [_DAY_COLUMN])
        return row_count

    @contextmanager
    def unlogged(self, df: DataFrame, dated: str) -> Iterator[DataFrame]:
        """Yield the first row in sort order for each new key, valid only within the context."""
        with materialized(first_per_key(df, self._keys, df.columns)) as incoming:
            if not any(self.versions()):
                yield incoming
                return
            existing = self._on_days(
                incoming.agg(collect_set(format_period_start(dated))).first()[0]
            )
            with materialized(
                null_safe_filter(incoming, existing, self._keys, "left_anti")
            ) as new_rows:
                yield new_rows

    def on_days(self, days: Sequence[date | None]) -> DataFrame:
        """Read only the partitions for the given days. None selects the undated partition."""
        return self._on_days([day.isoformat() if day else UNDATED for day in days])

    def live_versions(self) -> list[Version]:
        return list(self.versions())

    def read(self) -> DataFrame:
        return self._on_days(["*"])

    def _on_days(self, days: Sequence[str]) -> DataFrame:
        latest = self._newest()
        committed = self._committed()
        partitions = (
            self._folder.matching(f"v*/{_DAY_COLUMN}={{{','.join(days)}}}")
            if days
            else []
        )
        paths = [
            f"{self._folder.path}/{version}/{day}"
            for version, day in partitions
            if version in committed
        ]
        return self._load(
            StructType([f for f in latest.schema if f.name != _DAY_COLUMN]), paths
        )
