"""Create, populate and drop the table owned by a shop extension."""

import re
import uuid
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from rotaledger.operators.ordering import first_per_key
from rotaledger.sources.folders import materialized, create_scratch_folder
from rotaledger.sources.schemas import create_summary_df, select_and_cast
from rotaledger.sources.tables import Source, Tables

MAX_NAME_LENGTH = 255

_EXTENSION_SCHEMA = "id bigint, name string, date_added timestamp_ntz"


@dataclass(frozen=True)
class AppendResult:
    """Counts of distinct rows inserted and rejected by an append."""

    inserted: int = 0
    rejected: int = 0


class ExtensionTable:
    """A managed catalog table with non-null `id`, `name` and `date_added` columns.

    Constraints are enforced in `append` because Parquet does not enforce them.
    """

    def __init__(
        self, spark: SparkSession, database: str, prefix: str, name: str
    ) -> None:
        for identifier in (database, prefix + name):
            if not re.fullmatch(r"[A-Za-z0-9_]+", identifier):
                raise ValueError(f"not a plain database or table name: {identifier!r}")
        self._spark = spark
        self.name = f"`{database}`.`{prefix}{name}`"

    def install(self) -> None:
        """Create the table if it does not exist."""
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({_EXTENSION_SCHEMA}) USING parquet"
        )

    def uninstall(self) -> None:
        """Drop the table and its data if it exists."""
        self._spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def row_count(self) -> int | None:
        """Return the row count, or None if the table does not exist."""
        exists = self._spark.catalog.tableExists(self.name)
        return self._spark.table(self.name).count() if exists else None

    def append(self, df: DataFrame) -> AppendResult:
        """Insert rows that have no nulls, a name within `MAX_NAME_LENGTH`, and a new ID.

        Exact duplicates count as one row. If different rows share an ID, the earliest is kept.
        """
        initial_count = self._spark.table(self.name).count()
        with materialized(
            select_and_cast(df, _EXTENSION_SCHEMA).distinct()
        ) as incoming_df:
            valid_df = incoming_df.dropna().filter(f"length(name) <= {MAX_NAME_LENGTH}")
            deduplicated_df = first_per_key(valid_df, ["id"], ["date_added", "name"])
            new_rows_df = deduplicated_df.join(
                self._spark.table(self.name), "id", "left_anti"
            )
            new_rows_df.write.insertInto(self.name)
            inserted_count = self._spark.table(self.name).count() - initial_count
            return AppendResult(inserted_count, incoming_df.count() - inserted_count)


def extension_table_lifecycle(
    spark: SparkSession, source: Source, *, prefix: str = "shop_"
) -> DataFrame:
    """Run the full lifecycle of a request-logging extension and report on each stage.

    Install and uninstall each run twice to show that they are idempotent. The job uses its own
    temporary database, so it cannot affect existing tables.
    """
    requests_df = Tables(spark, source).requests
    log_df = requests_df.selectExpr(
        "request_id AS id", "url AS name", "requested_at AS date_added"
    )
    database = f"extension_{uuid.uuid4().hex}"
    table = ExtensionTable(spark, database, prefix, "request_log")
    stages = [
        ("install", table.install),
        ("append", lambda: table.append(log_df)),
        ("install", table.install),
        ("uninstall", table.uninstall),
        ("uninstall", table.uninstall),
    ]
    location = create_scratch_folder(spark, "extension")
    spark.sql(
        f"CREATE DATABASE {database} LOCATION :location", args={"location": location}
    )
    report_rows = []
    try:
        for stage_no, (stage_name, run_stage) in enumerate(stages, start=1):
            result = run_stage() or AppendResult()
            row_count = table.row_count()
            report_rows.append(
                (
                    stage_no,
                    stage_name,
                    row_count is not None,
                    row_count,
                    *astuple(result),
                )
            )
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")
    return create_summary_df(
        spark,
        report_rows,
        """stage_no int, stage_name string, table_exists boolean, rows_stored bigint,
        rows_inserted bigint, rows_rejected bigint""",
    )
