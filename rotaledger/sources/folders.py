"""File utilities and scratch storage for any file system that Spark can access."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._to_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._location)

    def file_stamp(self) -> tuple[int, int] | None:
        """Return the file's size and modification time, or None if the path is not a file."""
        if not self.is_file():
            return None
        status = self._files.getFileStatus(self._location)
        return status.getLen(), status.getModificationTime()

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self._files.exists(self._location):
            return []
        return [
            parts[-1]
            for parts in self._split_paths(self._files.listStatus(self._location))
        ]

    def matching(self, pattern: str) -> list[list[str]]:
        """Return the relative paths that match a glob pattern, each as a list of components."""
        statuses = self._files.globStatus(
            self._to_path(f"{literal_path(self.path)}/{pattern}")
        )
        depth = pattern.count("/") + 1
        return [parts[-depth:] for parts in self._split_paths(statuses)]

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        location = self._to_path(self._location, name)
        if not self._files.exists(location):
            return None
        stream = self._files.open(location)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically, so that readers never see a partial write."""
        temp_name = f"{name}.{uuid.uuid4().hex}"
        stream = self._files.create(self._to_path(self._location, temp_name), False)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()
        self.name_draft(temp_name, name)

    def name_draft(self, temp_name: str, name: str) -> None:
        """Rename a newly written file to its final name."""
        if not self._files.rename(
            *(self._to_path(self._location, filename) for filename in (temp_name, name))
        ):
            raise OSError(f"could not create {self.path}/{name}")

    def _split_paths(self, statuses: Sequence | None) -> list[list[str]]:
        """Split paths into components, fetching them as one string to avoid per-path JVM calls."""
        if not statuses:
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        joined_paths = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return [path.split("/") for path in joined_paths.split("\0")]


class ScratchFolder(Folder):
    """A folder of this run's own making under `spark.checkpoint.dir`, gone when Spark ends."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        super().__init__(
            spark, f"{_get_scratch_root(spark)}/rotaledger-{label}-{uuid.uuid4().hex}"
        )
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._files.cancelDeleteOnExit(self._location)
        self._files.delete(self._location, True)


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch folder and return its path."""
    return ScratchFolder(spark, label).path


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows to a scratch table to truncate their lineage and survive executor loss.

    Unlike a checkpoint, the table has size statistics and supports column pruning.
    """
    return _through(ScratchFolder(rows.sparkSession, "step"), rows, rows.sparkSession)


@contextmanager
def materialized(
    rows: DataFrame, reader: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like `materialize`, but clean up on exit so that repeated steps do not accumulate files.

    The result is read in the `reader` session, which defaults to the session of `rows`.
    """
    folder = ScratchFolder(rows.sparkSession, "step")
    try:
        yield _through(folder, rows, reader or rows.sparkSession)
    finally:
        folder.remove()


def _through(folder: ScratchFolder, rows: DataFrame, reader: SparkSession) -> DataFrame:
    path = f"{folder.path}/rows"
    rows.write.parquet(path)
    return reader.read.schema(rows.schema).parquet(path)
