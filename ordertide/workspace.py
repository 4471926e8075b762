"""Helpers for managing directories and staging intermediate results on the cluster's shared file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import count

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_staged_in_scope: ContextVar[list[str]] = ContextVar("staged_in_scope")


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    scratch_dir = (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/ordertide-{label}-{uuid.uuid4().hex}"
    )
    file_system, path = _get_filesystem_and_path(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return scratch_dir


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch directory."""
    return output_dir or create_scratch_dir(spark, "output")


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in a shared scratch directory and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate size statistics.
    """
    staging_dir = create_scratch_dir(df.sparkSession, "stage")
    _staged_in_scope.get([]).append(staging_dir)
    df.write.mode("append").parquet(staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(staging_dir)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories ``stage`` created in this scope, so long-running jobs do not fill the disk."""
    staging_dirs: list[str] = []
    token = _staged_in_scope.set(staging_dirs)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for staging_dir in staging_dirs:
            file_system, path = _get_filesystem_and_path(spark, staging_dir)
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.read.schema(schema).parquet().limit(0)


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Create an append-mode writer that cannot commit stale task output from a crashed application.

    Hadoop commits everything in the directory for its attempt ID, which Spark leaves at 0.
    """
    attempt_id = uuid.uuid4().int % 2**31
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


class DirectoryWriter:
    """Write each DataFrame to its own directory, which is committed once it has a ``_SUCCESS`` marker.

    Nothing is overwritten: a failed write leaves a directory that readers ignore, and the retry
    uses a new one. Directories are named ``part=<name>.<attempt>``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.root = root.rstrip("/")
        self._made: dict[str, str] = {}

    def write(self, name: str, writer: DataFrameWriter) -> None:
        """Write under ``name``, unless a write with that name is already committed."""
        directory, is_committed = self._last_attempt(name)
        if not is_committed:
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            ).save(directory)
            self._made[name] = directory

    def find(self, name: str) -> str | None:
        """Return the committed directory for ``name``, if any, without listing the root."""
        directory, is_committed = self._last_attempt(name)
        return directory if is_committed else None

    def complete(self) -> dict[str, str]:
        """Return the directory of every committed write, keyed by name."""
        markers = glob_paths(self._spark, f"{self.root}/part=*/_SUCCESS")
        directories = [marker.removesuffix("/_SUCCESS") for marker in markers]
        return {
            directory.rpartition("/part=")[2].rpartition(".")[0]: directory
            for directory in directories
        }

    def discard_own(self, keep: set[str]) -> None:
        """Delete the directories written by this instance, except those named in ``keep``."""
        for name in self._made.keys() - keep:
            file_system, path = _get_filesystem_and_path(
                self._spark, self._made.pop(name)
            )
            file_system.delete(path, True)

    def _last_attempt(self, name: str) -> tuple[str, bool]:
        """Return the committed directory for ``name`` or the first unused one, and whether it is committed."""
        for attempt in count():
            directory = f"{self.root}/part={name}.{attempt}"
            if not _exists(self._spark, directory):
                return directory, False
            if _exists(self._spark, f"{directory}/_SUCCESS"):
                return directory, True


def _exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if configured_dir:
        return configured_dir
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordertide-"))
    return sc.getCheckpointDir()


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
