"""Read source tables from a relational database with partitioned JDBC reads."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from rotaledger.sources.tables import conform_to_schema

SETTINGS_PREFIX = "spark.rotaledger.jdbc."


@dataclass(frozen=True)
class JdbcSource:
    """A source that reads each table `<prefix><name>` over up to `partitions` JDBC connections.

    `options`, such as `user` and `password`, are passed to Spark's JDBC reader. If the database
    stores child rows in separate tables, wrap this source in a `NormalizedSource`.
    """

    url: str = field(repr=False)
    prefix: str = ""
    partitions: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9_.]*", self.prefix):
            raise ValueError(f"not a plain table prefix: {self.prefix!r}")

    @classmethod
    def from_settings(cls, settings: Mapping[str, str]) -> "JdbcSource":
        """Read `url`, `prefix`, `partitions` and reader options from `spark.rotaledger.jdbc.*`."""
        conf = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in settings.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in conf:
            raise ValueError(f"set {SETTINGS_PREFIX}url to the database's address")
        return cls(
            conf.pop("url"),
            conf.pop("prefix", ""),
            int(conf.pop("partitions", 8)),
            conf,
        )

    def read(self, spark: SparkSession, name: str, columns: str) -> DataFrame:
        """Read a table, range-partitioned on the first declared column, which is always an id.

        The outer ranges are unbounded and the first includes nulls, so no rows are lost.
        """
        table = self.prefix + name
        reader = self._reader(spark, table)
        unpartitioned_df = reader.load()
        key = conform_to_schema(unpartitioned_df, name, columns).columns[0]
        partition_column = next(
            col for col in unpartitioned_df.columns if col.lower() == key
        )
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        quoted = dialect.quoteIdentifier(partition_column)
        bounds_query = f"(SELECT MIN({quoted}) AS lowest, MAX({quoted}) AS highest FROM {table}) bounds"
        lower_bound, upper_bound = self._reader(spark, bounds_query).load().first()
        if lower_bound is not None:
            reader = reader.options(
                partitionColumn=partition_column,
                lowerBound=int(lower_bound),
                upperBound=int(upper_bound),
                numPartitions=self.partitions,
            )
        return conform_to_schema(reader.load(), name, columns)

    def _reader(self, spark: SparkSession, table: str) -> DataFrameReader:
        options = {"fetchsize": "10000", "preferTimestampNTZ": "true", **self.options}
        return spark.read.format("jdbc").options(url=self.url, dbtable=table, **options)
