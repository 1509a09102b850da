"""Parquet tables with atomic commits, so an interrupted job can't leave them partially written.

Overwriting Parquet in place deletes the old rows before the new ones exist. Here Spark writes every change to
a new folder, and only then does a small commit file list the folders that make up the table:

    fact_orders/write_id=<id>/order_purchase_date=2018-08-01/part-....parquet
    fact_orders/_commits/0000000002.json

Replaced data is retained, so concurrent readers are unaffected. A long-running writer deletes its own replaced
folders with `Table.discard_replaced`; for all others, `Table.superseded_folders` lists what a retention job may
delete. Only one application may write to a table at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime, timedelta
from threading import Lock
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.session import set_if_unset
from tallyhouse.sources.files import Folder, escape_glob

WRITE_MODES = ("empty", "append", "truncate")
WRITE_PREFIX = "write_id="
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# IDs and keys make up most of a table, and Spark's default codec barely compresses non-repetitive strings.
COMPRESSION = "zstd"

# A stream appends a small folder per batch, so appends periodically compact the small folders.
APPENDS_PER_COMPACTION = 50
SMALL_FOLDER_BYTES = 32 * 1024 * 1024


class MissingTableError(LookupError):
    """The table has never been written."""


class SchemaChangeError(ValueError):
    """The schema of the incoming rows doesn't match the target table's."""


@dataclass(frozen=True)
class Layout:
    """A table's physical layout: partitioned by `partition_by` and sorted by `cluster_by` within partitions."""

    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()

    def arrange(self, rows: DataFrame, num_partitions: int | None = None) -> DataFrame:
        """Range-partition and sort the rows, spreading skewed partitions over tasks and keeping min/max bounds tight.

        Unless `num_partitions` is given, adaptive query execution sizes the tasks, and therefore the files.
        """
        keys = (
            [self.partition_by, *self.cluster_by]
            if self.partition_by
            else list(self.cluster_by)
        )
        if not keys:
            return rows
        # Range partitioning never splits equal keys, so salt hot keys with a row hash. Doubles are excluded:
        # a mean can differ in its last digit on task retry, and the row must stay in the same partition.
        range_keys = [
            *keys,
            F.xxhash64(*(name for name, dtype in rows.dtypes if dtype != "double")),
        ]
        df = (
            rows.repartitionByRange(num_partitions, *range_keys)
            if num_partitions
            else rows.repartitionByRange(*range_keys)
        )
        return df.sortWithinPartitions(*keys)


@dataclass(frozen=True)
class Batch:
    """A feed name and batch number used for idempotent writes. A table commits each batch at most once."""

    feed: str
    number: int


@dataclass(frozen=True)
class _Commit:
    version: int
    schema: dict
    partition_by: str | None
    cluster_by: list[str]
    folders: list[str]
    last_batches: dict[str, int]
    created_at: str | None = None
    modified_at: str | None = None

    @property
    def layout(self) -> Layout:
        return Layout(self.partition_by, tuple(self.cluster_by))

    def includes(self, batch: Batch | None) -> bool:
        return batch is not None and batch.number <= self.last_batches.get(
            batch.feed, -1
        )


def _get_commit_path(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rsplit("=", 1)[-1])


def _get_write_folder(folder: str) -> str:
    return folder.split("/")[0]


def _get_partition_folders(commit: _Commit, partitions_df: DataFrame) -> list[str]:
    values_df = partitions_df.select(
        F.coalesce(
            F.col(partitions_df.columns[0]).cast("string"), F.lit(NULL_PARTITION)
        )
    )
    partition_values = {value for (value,) in values_df.distinct().collect()}
    return [
        folder
        for folder in commit.folders
        if _parse_partition_value(folder) in partition_values
    ]


class Table:
    """A Parquet table stored at `path`. Every write is atomic."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._appending = Lock()
        # Maps each folder written by this instance to the time it was replaced, or None if it is still current.
        self._written: dict[str, datetime | None] = {}
        self.path = self._folder.path
        self.name = self.path.rsplit("/", 1)[-1]

    def exists(self) -> bool:
        return self._latest() is not None

    def read(self) -> DataFrame:
        """Read the current snapshot. Later changes to the table don't affect the returned DataFrame."""
        commit = self._required()
        return self._scan(commit, commit.folders)

    def read_partitions(self, partitions_df: DataFrame) -> DataFrame:
        """Read the partitions given by the single column of `partitions_df`, without listing any others."""
        commit = self._required()
        return self._scan(commit, _get_partition_folders(commit, partitions_df))

    def read_last_day(self) -> DataFrame:
        """Read the latest partition of a date-partitioned table, without listing any others."""
        commit = self._required()
        dated_folders = [
            folder
            for folder in commit.folders
            if _parse_partition_value(folder) != NULL_PARTITION
        ]
        latest_date = max(map(_parse_partition_value, dated_folders), default=None)
        return self._scan(
            commit,
            [
                folder
                for folder in dated_folders
                if _parse_partition_value(folder) == latest_date
            ],
        )

    def folders(self) -> list[str]:
        """Return the current snapshot's folders, relative to the table path."""
        return self._required().folders

    def size_bytes(self) -> int:
        """Return the total size of the current snapshot's files."""
        return sum(map(self._folder.size, self.folders()))

    def write_times(self) -> tuple[datetime | None, ...]:
        """Return the table's creation and last modification times."""
        commit = self._required()
        return tuple(
            ts and datetime.fromisoformat(ts)
            for ts in (commit.created_at, commit.modified_at)
        )

    def discard_replaced(self, retention: timedelta) -> None:
        """Delete the folders that this instance wrote and then replaced at least `retention` ago."""
        now = datetime.now(UTC)
        expired = [
            folder
            for folder, replaced_at in self._written.items()
            if replaced_at and now - replaced_at >= retention
        ]
        for folder in expired:
            self._folder.remove(folder)
            del self._written[folder]
        for write_folder in set(map(_get_write_folder, expired)) - set(
            map(_get_write_folder, self._written)
        ):
            self._folder.remove(write_folder)

    def superseded_folders(self) -> list[str]:
        """Return replaced or uncommitted folders, relative to the table path. Don't call during a write."""
        current_folders = set(self.folders())
        active_write_folders = set(map(_get_write_folder, current_folders))
        superseded = []
        for write_folder in (
            name for name in self._folder.names() if name.startswith(WRITE_PREFIX)
        ):
            if write_folder not in active_write_folders:
                superseded.append(write_folder)
            elif write_folder not in current_folders:
                superseded += [
                    folder
                    for folder in self._partitions_of(write_folder)
                    if folder not in current_folders
                ]
        return superseded

    def load(self, rows: DataFrame, mode: str) -> bool:
        """Write using one of `WRITE_MODES`. Return False without writing if mode is 'empty' and the table has rows."""
        if mode not in WRITE_MODES:
            raise ValueError(
                f"Unknown write mode {mode!r}; choose from {', '.join(WRITE_MODES)}"
            )
        if mode == "empty" and self.exists() and not self.read().isEmpty():
            return False
        if mode == "append":
            self.append(rows)
        else:
            self.replace(rows)
        return True

    def replace(
        self, rows: DataFrame, layout: Layout | None = None, batch: Batch | None = None
    ) -> None:
        """Overwrite the table with `rows`, creating it if needed. `layout` defaults to the existing layout."""
        commit = self._latest()
        layout = layout or (commit.layout if commit else Layout())
        if commit is None or not commit.includes(batch):
            self._commit(commit, rows.schema, layout, self._write(rows, layout), batch)

    def append(
        self, rows: DataFrame, batch: Batch | None = None, *, add_columns: bool = False
    ) -> None:
        """Append rows. With `add_columns`, columns missing on either side are filled with null instead of raising."""
        with self._appending:
            commit = self._latest()
            if commit is None:
                self.replace(rows, batch=batch)
            elif not commit.includes(batch):
                if add_columns:
                    rows = self._scan(commit, []).unionByName(
                        rows, allowMissingColumns=True
                    )
                self._require_columns(commit, rows, allow_more=add_columns)
                to_compact = (
                    self._small_folders(commit)
                    if commit.version % APPENDS_PER_COMPACTION == 0
                    else []
                )
                if to_compact:
                    rows = rows.unionByName(
                        self._scan(commit, to_compact), allowMissingColumns=True
                    ).hint("rebalance")
                folders = sorted(set(commit.folders) - set(to_compact)) + self._write(
                    rows, commit.layout
                )
                self._commit(commit, rows.schema, commit.layout, folders, batch)

    def merge(
        self,
        rows: DataFrame,
        key_cols: Sequence[str],
        batch: Batch | None = None,
        *,
        displaced: DataFrame | None = None,
        former_partitions: DataFrame | None = None,
    ) -> None:
        """Upsert `rows` on `key_cols`, replacing existing rows with the same non-null key and inserting the rest.

        Keys in `displaced` are deleted even if `rows` has no replacement for them. Only partitions that gain or
        lose rows are rewritten. Those that lose rows are found by scanning the existing keys, unless given as
        `former_partitions`. The inputs are evaluated more than once, so pass cheap or materialized DataFrames.
        """
        commit = self._latest()
        if commit is None:
            self.replace(rows, batch=batch)
            return
        self._require_columns(commit, rows)
        keys_df = (
            rows.select(*key_cols)
            if displaced is None
            else rows.select(*key_cols).union(displaced.select(*key_cols))
        )
        if commit.includes(batch) or keys_df.isEmpty():
            return
        touched_folders = self._touched_folders(
            commit, rows, keys_df, former_partitions
        )
        unmatched_df = self._scan(commit, touched_folders).join(
            keys_df, list(key_cols), "left_anti"
        )
        new_folders = self._write(rows.unionByName(unmatched_df), commit.layout)
        untouched_folders = sorted(set(commit.folders) - set(touched_folders))
        self._commit(
            commit,
            StructType.fromJson(commit.schema),
            commit.layout,
            untouched_folders + new_folders,
            batch,
        )

    def _small_folders(self, commit: _Commit) -> list[str]:
        return [
            folder
            for folder in commit.folders
            if self._folder.size(folder) < SMALL_FOLDER_BYTES
        ]

    def _touched_folders(
        self,
        commit: _Commit,
        rows: DataFrame,
        keys_df: DataFrame,
        former_partitions: DataFrame | None,
    ) -> list[str]:
        if commit.partition_by is None:
            return commit.folders
        if former_partitions is None:
            former_partitions = (
                self._scan(commit, commit.folders)
                .join(keys_df, keys_df.columns, "left_semi")
                .select(commit.partition_by)
            )
        return _get_partition_folders(
            commit, rows.select(commit.partition_by).union(former_partitions)
        )

    def _require_columns(
        self, commit: _Commit, rows: DataFrame, allow_more: bool = False
    ) -> None:
        table_dtypes = {
            (field.name, field.dataType.simpleString())
            for field in StructType.fromJson(commit.schema)
        }
        mismatches = (
            table_dtypes - set(rows.dtypes)
            if allow_more
            else table_dtypes ^ set(rows.dtypes)
        )
        if mismatches:
            names = ", ".join(sorted({name for name, _ in mismatches}))
            raise SchemaChangeError(
                f"The new rows differ from table {self.name} in: {names}"
            )

    def _scan(self, commit: _Commit, folders: Sequence[str]) -> DataFrame:
        # By default Spark launches one listing task per folder, and task startup costs more than the listing.
        set_if_unset(
            self.spark,
            LISTING_PARALLELISM_KEY,
            max(self.spark.sparkContext.defaultParallelism, 16),
        )
        schema = StructType.fromJson(commit.schema)
        reader = self.spark.read.schema(schema).options(
            **self._folder.parquet_options()
        )
        if commit.partition_by:
            reader = reader.option("basePath", self.path)
        df = reader.parquet(
            *(escape_glob(f"{self.path}/{folder}") for folder in folders)
        )
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def _write(self, rows: DataFrame, layout: Layout) -> list[str]:
        write_folder = f"{WRITE_PREFIX}w{uuid4().hex}"
        # On local disk, creating a file per partition dominates the cost, so use all cores even for small data.
        num_partitions = (
            self.spark.sparkContext.defaultParallelism
            if layout.partition_by and self._folder.is_local()
            else None
        )
        writer = layout.arrange(rows, num_partitions).write.options(
            **self._folder.parquet_options()
        )
        writer.parquet(
            f"{self.path}/{write_folder}",
            partitionBy=layout.partition_by,
            compression=COMPRESSION,
        )
        return (
            self._partitions_of(write_folder) if layout.partition_by else [write_folder]
        )

    def _partitions_of(self, write_folder: str) -> list[str]:
        return [
            f"{write_folder}/{name}"
            for name in self._folder.names(write_folder)
            if "=" in name
        ]

    def _latest(self) -> _Commit | None:
        """Return the latest commit, or None if the table has never been written.

        Versions are contiguous, so exponential search finds it in a few probes, even after months of streaming.
        """

        def is_missing(version: int) -> bool:
            return not self._folder.exists(_get_commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return (
            _Commit(**json.loads(self._folder.read_text(_get_commit_path(version))))
            if version
            else None
        )

    def _required(self) -> _Commit:
        commit = self._latest()
        if commit is None:
            raise MissingTableError(f"Table {self.name} doesn't exist at {self.path}")
        return commit

    def _commit(
        self,
        previous: _Commit | None,
        schema: StructType,
        layout: Layout,
        folders: list[str],
        batch: Batch | None,
    ) -> None:
        version, last_batches = (
            (previous.version + 1, previous.last_batches) if previous else (1, {})
        )
        if batch is not None:
            last_batches = last_batches | {batch.feed: batch.number}
        now = datetime.now(UTC)
        timestamps = (
            previous.created_at if previous else now.isoformat()
        ), now.isoformat()
        layout_fields = layout.partition_by, [*layout.cluster_by]
        commit = _Commit(
            version,
            schema.jsonValue(),
            *layout_fields,
            folders,
            last_batches,
            *timestamps,
        )
        self._folder.create_text(_get_commit_path(version), json.dumps(asdict(commit)))

        previous_folders = set(previous.folders if previous else ())
        self._written |= dict.fromkeys(
            (previous_folders - set(folders)) & self._written.keys(), now
        )
        self._written |= dict.fromkeys(set(folders) - previous_folders)
