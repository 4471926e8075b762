"""Parquet result tables with atomic, idempotent writes.

Each write goes to a new directory that becomes visible only once it is complete, so a failed write
leaves the table unchanged. A write whose ID already exists is skipped, which makes batches safe to
replay. A table supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from ordertide.operators.keyed import aggregate, last_per_key
from ordertide.operators.skew import is_broadcastable, lookup_join
from ordertide.session import HOT_KEY_ROWS
from ordertide.workspace import DirectoryWriter, create_empty_df, stage

_COMPACTED = "compacted"
# Target rows per output file, as a multiple of the hot key threshold.
_HOT_KEYS_PER_FILE = 10
# Use several write tasks even for a small table, because each partition directory takes time to open.
_SMALL_TABLE_WRITERS = 8
_KEY_BINS = 256


def rebalance_by(df: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Repartition by the output partition columns ``folders`` to avoid small files, splitting skewed partitions."""
    if not folders:
        return df
    if is_broadcastable(df):
        return df.repartition(_SMALL_TABLE_WRITERS, *folders)
    return df.hint("rebalance", *folders)


def deduplicate_by_partition(
    df: DataFrame, folders: Sequence[str], keys: Sequence[str], order: str | None = None
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``, and repartition by ``folders`` in one shuffle.

    Rows with equal keys must belong to the same output partition. Each partition is split by key hash
    into as many buckets as its row count requires. If the counts reveal a hot key, an extra shuffle
    runs first, to which each task sends only one row per key.
    """
    hashed_df = df.withColumn("folder", xxhash64(*folders))

    def deduplicate(candidates: DataFrame, *group_columns: str) -> DataFrame:
        window_spec = f"PARTITION BY {', '.join([*group_columns, *keys])} ORDER BY {order or 'folder'}"
        return (
            candidates.selectExpr("*", f"row_number() OVER ({window_spec}) AS copy")
            .where("copy = 1")
            .drop("copy")
        )

    if is_broadcastable(df):
        return deduplicate(
            hashed_df.repartition(_SMALL_TABLE_WRITERS, "folder"), "folder"
        ).select(*df.columns)
    partition_stats = stage(_estimate_files_per_partition(hashed_df, keys))
    if not partition_stats.where("has_hot_key").isEmpty():
        hashed_df = stage(deduplicate(hashed_df))
        partition_stats = stage(_estimate_files_per_partition(hashed_df, keys))
    bucketed_df = lookup_join(hashed_df, partition_stats, ["folder"]).withColumn(
        "piece", pmod(F.hash(*keys), "files")
    )
    return deduplicate(
        bucketed_df.repartition("folder", "piece"), "folder", "piece"
    ).select(*df.columns)


def _estimate_files_per_partition(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate ``files`` per output partition, flagging a hot key when a hash bin far exceeds the mean size."""
    hot_key_threshold = HOT_KEY_ROWS.get(df.sparkSession)
    bin_counts = aggregate(
        df, ["folder", pmod(F.hash(*keys), _KEY_BINS)], size="count(*)"
    )
    return aggregate(
        bin_counts,
        ["folder"],
        files=f"ceil(sum(size) / {_HOT_KEYS_PER_FILE * hot_key_threshold})",
        has_hot_key=f"max(size) - sum(size) / {_KEY_BINS} > {hot_key_threshold}",
    )


class SavedTable:
    """A table that is fully replaced on each save; readers see the latest complete version."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folders = DirectoryWriter(spark, path)

    def exists(self) -> bool:
        return bool(self._folders.complete())

    def save(self, df: DataFrame, folders: Sequence[str] = ()) -> DataFrame:
        """Write a new version, partitioned by the ``folders`` columns, and read it back."""
        version = max(map(int, self._folders.complete()), default=0) + 1
        self._folders.write(str(version), _parquet_writer(df, folders))
        return (
            self._spark.read.schema(df.schema)
            .parquet(self.location())
            .select(*df.columns)
        )

    def read(self) -> DataFrame:
        return self._spark.read.parquet(self.location())

    def location(self) -> str:
        versions = self._folders.complete()
        if not versions:
            raise FileNotFoundError(f"nothing has been saved in {self._folders.root}")
        return versions[max(versions, key=int)]


class AppendTable:
    """An append-only table with one write per batch."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, folders: Sequence[str] = ()
    ):
        self._spark = spark
        self._schema = schema
        self._folder_columns = list(folders)
        self._folders = DirectoryWriter(spark, path)

    def append(self, df: DataFrame, write_id: str) -> None:
        self._folders.write(write_id, _parquet_writer(df, self._folder_columns))

    def read(self, write_id: str | None = None) -> DataFrame:
        """Read all rows, or only those written under ``write_id``."""
        paths = (
            self._folders.complete().values()
            if write_id is None
            else [self._folders.find(write_id)]
        )
        return _scan(
            self._spark,
            self._folders.root,
            list(filter(None, paths)),
            self._schema,
            self._folder_columns,
        )


class _Part(NamedTuple):
    """A directory containing the rows of writes ``first`` through ``last``."""

    first: int
    last: int
    write_id: str
    path: str

    @property
    def name(self) -> str:
        return f"{self.first}-{self.last}-{self.write_id}"


class MergeTable:
    """A merge-on-read table whose writes are combined by ``merge``, an associative aggregation by key.

    This emulates ``MERGE INTO``. Each write stores only its own rows, without rewriting existing data.
    Filters on the ``folders`` columns enable partition pruning. Without a ``merge``, all rows are kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        folders: Sequence[str] = (),
    ):
        self._spark = spark
        self._schema = schema
        self._merge = merge
        self._folder_columns = list(folders)
        self._folders = DirectoryWriter(spark, path)

    def exists(self) -> bool:
        return bool(self._live_parts())

    def has(self, write_id: str) -> bool:
        return any(part.write_id == write_id for part in self._live_parts())

    def add(self, df: DataFrame, write_id: str | None = None) -> None:
        """Add ``df``, which must have at most one row per key, unless ``write_id`` already exists."""
        self._write(df, write_id or uuid.uuid4().hex, replaces=False)

    def replace(self, df: DataFrame, write_id: str) -> None:
        """Overwrite the table with ``df``, unless ``write_id`` already exists. Intended for small state."""
        self._folders.discard_own(keep={part.name for part in self._live_parts()})
        self._write(df, write_id, replaces=True)

    def read(self) -> DataFrame:
        parts = self._live_parts()
        return self._merge(self._scan(parts)) if len(parts) > 1 else self._scan(parts)

    def as_written(self, write_id: str | None = None) -> DataFrame:
        """Read the unmerged rows of all writes, or of one recent write."""
        return self._scan(
            [part for part in self._live_parts() if write_id in (None, part.write_id)]
        )

    def compact(self, whole: bool = False) -> list[str]:
        """Merge the writes since the last compaction into one directory and return the obsolete directories.

        Compaction is a separate batch job and may run concurrently with the table's writer. It skips
        the latest write, which may still be replayed. Unless ``whole`` is set, it also skips the first
        write, which may be a large backfill.
        """
        parts = self._live_parts()[:-1]
        if not whole:
            last_compacted = max(
                (part.last for part in parts if part.write_id == _COMPACTED), default=1
            )
            parts = [part for part in parts if part.first > last_compacted]
        if len(parts) > 1:
            merged_df = rebalance_by(
                self._merge(self._scan(parts)), self._folder_columns
            )
            name = f"{parts[0].first}-{parts[-1].last}-{_COMPACTED}"
            self._folders.write(name, _parquet_writer(merged_df, self._folder_columns))
        committed_paths = set(self._folders.complete().values())
        return sorted(committed_paths - {part.path for part in self._live_parts()})

    def _write(self, df: DataFrame, write_id: str, replaces: bool) -> None:
        parts = self._live_parts()
        if all(part.write_id != write_id for part in parts):
            write_no = parts[-1].last + 1 if parts else 1
            writer = _parquet_writer(self._numbered(df, write_no), self._folder_columns)
            self._folders.write(
                f"{1 if replaces else write_no}-{write_no}-{write_id}", writer
            )

    def _numbered(self, df: DataFrame, write_no: int) -> DataFrame:
        return df

    def _live_parts(self) -> list[_Part]:
        """Return the parts not superseded by a compaction or overwrite, oldest first."""
        entries = (
            (name.split("-", 2), path)
            for name, path in self._folders.complete().items()
        )
        parts = [
            _Part(int(first), int(last), write_id, path)
            for (first, last, write_id), path in entries
        ]
        live_parts: list[_Part] = []
        for part in sorted(parts, key=lambda part: (-part.last, part.first)):
            if not live_parts or part.last < live_parts[-1].first:
                live_parts.append(part)
        return live_parts[::-1]

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        paths = [part.path for part in parts]
        return _scan(
            self._spark, self._folders.root, paths, self._schema, self._folder_columns
        )


class KeyedTable(MergeTable):
    """A table that upserts by ``keys``, keeping the highest ``version`` and breaking ties by latest write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        version: Sequence[str] = (),
        folders: Sequence[str] = (),
    ):
        def get_latest_records(df: DataFrame) -> DataFrame:
            return last_per_key(df, keys, [*version, "write_no"])

        super().__init__(
            spark, path, f"{schema}, write_no bigint", get_latest_records, folders
        )

    def read(self) -> DataFrame:
        return super().read().drop("write_no")

    def _numbered(self, df: DataFrame, write_no: int) -> DataFrame:
        return df.withColumn("write_no", lit(write_no).cast("bigint"))


def _parquet_writer(df: DataFrame, folders: Sequence[str]) -> DataFrameWriter:
    return df.write.format("parquet").partitionBy(*folders)


def _scan(
    spark: SparkSession,
    base_path: str,
    paths: Sequence[str],
    schema: str,
    folders: Sequence[str],
) -> DataFrame:
    if not paths:
        return create_empty_df(spark, schema)
    if not folders:
        return spark.read.schema(schema).parquet(*paths)
    # Empty partition values are read back as null. These columns are never null, so restore the empty string.
    df = spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
    return df.drop("part").fillna("", list(folders))
