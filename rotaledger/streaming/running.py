"""Read tables as streams and write their micro-batches to a stored table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, floor, lit, rand

from rotaledger.operators.joins import union_all
from rotaledger.session import use_rocksdb_state_store
from rotaledger.sources.folders import Folder, materialized, create_scratch_folder
from rotaledger.sources.logs import BatchLog
from rotaledger.sources.schemas import SCHEMAS
from rotaledger.sources.stored import DEFAULT_BUCKETS, KeyedTable, StoredTable
from rotaledger.sources.tables import (
    FolderSource,
    MissingColumnsError,
    Source,
    as_source,
)

Transform = Callable[[DataFrame], DataFrame]

# Spark does not split skewed keys in stateful operators, so rows are salted across this many buckets.
DEFAULT_SALT_BUCKETS = 16


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    `files_per_batch` limits the micro-batch size. With an `interval` such as `1 minute`, the job
    polls for new files until its query is stopped; without one, it ends once it has caught up.
    """

    files_per_batch: int | None = None
    interval: str | None = None


CATCH_UP_TRIGGER = TriggerConfig()


def random_salt(num_buckets: int = DEFAULT_SALT_BUCKETS) -> Column:
    """Return a per-row salt that spreads even exact duplicates and is stable across task retries."""
    return floor(rand(seed=0) * num_buckets).cast("int")


def first_deliveries(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row in the micro-batch where it first appears.

    Salt buckets are deduplicated first, so at most one copy per bucket reaches the row's final task.
    """
    return (
        stream.withColumn("_lane", random_salt())
        .dropDuplicates()
        .drop("_lane")
        .dropDuplicates()
    )


class StreamJob:
    """A streaming query that writes to `<folder>/table` and checkpoints to `<folder>/progress`.

    Spark reads columns missing from a streamed file as null. Each micro-batch therefore carries its
    source file paths, and those files' schemas are validated before anything is written. An invalid
    file fails the job with `MissingColumnsError`; once it is fixed, the job resumes from that file.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        folder: str | None,
        pace: TriggerConfig,
    ) -> None:
        self._source = as_source(source)
        if not isinstance(self._source, FolderSource):
            raise TypeError("only tables in a folder can be followed as streams")
        self._spark = spark
        self._folder = folder or create_scratch_folder(spark, "stream")
        self._pace = pace
        self._file_names: list[DataFrame] = []

    def follow(self, table_name: str) -> DataFrame:
        """Read a table as a file stream, using its declared schema and the library's column names."""
        file_format = self._source.file_format
        path = self._source.path(table_name)
        reader = self._spark.readStream.format(file_format).schema(
            SCHEMAS[table_name].columns
        )
        if self._pace.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self._pace.files_per_batch)
        if Folder(self._spark, path).is_file():
            # File streams require a directory or glob, so convert the file path to a glob.
            parent, _, file_name = path.rpartition("/")
            path = f"{parent}/{{{file_name}}}"
        # Parquet exposes a row index, so only the first row needs to carry the file path.
        emit_path_condition = (
            "_metadata.row_index = 0" if file_format == "parquet" else "true"
        )
        file_path_expr = f"if({emit_path_condition} AND {self._source.checks_columns}, _metadata.file_path, NULL)"
        df = reader.load(path, **self._source.reader_options).selectExpr(
            "*", f"{file_path_expr} AS _file"
        )
        self._file_names.append(
            df.select(lit(table_name).alias("_table"), "_file").dropna()
        )
        return df.drop("_file").withColumnsRenamed(SCHEMAS[table_name].renames)

    def keep_current(
        self,
        stream: DataFrame,
        keys: Sequence[str],
        prepare: Transform = lambda df: df,
        combine: Transform | None = None,
        *,
        buckets: int = DEFAULT_BUCKETS,
        dated: str | None = None,
        period: str = "day",
    ) -> DataFrame:
        """Apply each micro-batch exactly once to a `KeyedTable` and return its contents.

        `prepare` transforms a micro-batch into table rows. These are upserted by key, or merged
        with the existing rows using `combine` if it is provided.
        """
        path = f"{self._folder}/table"
        table = KeyedTable(
            self._spark, path, keys, buckets=buckets, dated=dated, period=period
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if combine:
                table.merge(prepare(batch_df), combine, batch_id)
            else:
                table.upsert(prepare(batch_df), batch_id)

        if self._run(stream, "update", table, write_batch):
            return table.read()
        empty_df = prepare(self._spark.createDataFrame([], stream.schema))
        return combine(empty_df) if combine else empty_df

    def keep_appending(self, stream: DataFrame) -> DataFrame:
        """Append each micro-batch exactly once to a `BatchLog` and return its contents."""
        log = BatchLog(self._spark, f"{self._folder}/table")
        if self._run(stream, "append", log, log.append):
            return log.read()
        return self._spark.createDataFrame([], stream.schema)

    def _run(
        self,
        stream: DataFrame,
        output_mode: str,
        table: StoredTable,
        write_batch: Callable[[DataFrame, int], object],
    ) -> bool:
        """Run the query until it terminates and return whether the table exists."""
        checkpoint_path = f"{self._folder}/progress"
        if any(table.versions()) and not Folder(self._spark, checkpoint_path).names():
            raise RuntimeError(
                f"{self._folder} has a table but no progress, so it cannot resume"
            )
        schema_errors = []

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A stateful stream's session disables adaptive query execution, which handles skew.
            # Materializing the micro-batch moves it to the caller's session, and commits Spark's
            # state even for a replayed batch that the table then skips.
            with materialized(batch_df, reader=self._spark) as materialized_df:
                try:
                    self._check(materialized_df.filter("_file IS NOT NULL"))
                except MissingColumnsError as error:
                    schema_errors.append(error)
                    raise
                write_batch(
                    materialized_df.filter("_file IS NULL").select(*stream.columns),
                    batch_id,
                )

        interval = self._pace.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = union_all([stream, *self._file_names]).writeStream.outputMode(
            output_mode
        )
        writer = writer.foreachBatch(process_batch).option(
            "checkpointLocation", checkpoint_path
        )
        with use_rocksdb_state_store(self._spark):
            query = writer.trigger(**trigger).start()
        try:
            query.awaitTermination()
        except StreamingQueryException:
            if schema_errors:
                raise schema_errors[0] from None
            raise
        finally:
            query.stop()
        return any(table.versions())

    def _check(self, files_df: DataFrame) -> None:
        """Validate file schemas. Collecting the paths is safe because the driver already listed them."""
        for table_name, paths in (
            files_df.groupBy("_table").agg(collect_set("_file")).collect()
        ):
            self._source.check_files(
                self._spark, table_name, SCHEMAS[table_name].columns, paths
            )
