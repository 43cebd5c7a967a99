"""Tables stored as plain Parquet or JSON folders with atomic writes.

Spark writes each change to a hidden staging folder, which is renamed to the next commit number::

    facts/commit=1/mode=append/play_date=2025-01-03/part-...parquet
    facts/commit=2/mode=replace/play_date=2025-01-03/part-...parquet

An ``append`` commit adds rows; a ``replace`` commit supersedes all earlier commits or only the most
recent ones. Data files are immutable, so existing DataFrames stay valid and lost tasks can always
be recomputed. ``superseded`` lists the folders that a retention policy may delete.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from playledger.operators.ranking import last_per_key
from playledger.schemas import INT, LONG, build_schema
from playledger.sources.commits import (
    APPEND,
    BASE_MARKER,
    POSITION_MARKER,
    REPLACE,
    Commit,
    CommitLog,
    append_globs_after,
)
from playledger.sources.folders import Folder, ManagedFolder
from playledger.sources.streams import file_stream, stream_folders

MAX_ATTEMPTS = 10
POINTER_FILE = "current.json"

BUCKETS_SETTING = "spark.playledger.state.buckets"
DEFAULT_BUCKETS = 16

FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "mode": "FAILFAST",
    },
}

# Rows to write, or a callable that derives them from the stored data. A callable is re-evaluated
# after a write conflict, so its result is never committed against a stale snapshot.
Change = DataFrame | Callable[[], DataFrame]

# A partition value. Strings can also represent dates outside Python's supported year range.
Partition = date | str | None


class WriteConflictError(RuntimeError):
    """Raised when every commit attempt conflicts with a concurrent writer."""


@dataclass
class Table:
    """A table with a declared schema, stored at ``path``.

    ``partition_by`` names a column derived from the key. Unless ``gather`` is disabled, rows are
    rebalanced on it to limit the number of files per partition. ``initial_rows`` seeds the table;
    these rows are read in place rather than copied.

    Writes accept an optional ``position``: the writer's source offset, such as a streaming batch
    ID. Such writes are idempotent: a position that is already committed is skipped.
    """

    spark: SparkSession = field(repr=False)
    path: str
    schema: StructType = field(repr=False)
    key: Sequence[str] = ()
    partition_by: str | None = None
    file_format: str = "parquet"
    initial_rows: DataFrame | None = field(default=None, repr=False)
    gather: bool = True

    def __post_init__(self) -> None:
        self._root = Folder(self.spark, self.path)
        self._log = CommitLog(self._root)
        self._own_commits: dict[int, ManagedFolder] = {}
        self._declaration = self._root / "_schema"
        self._partitioning = [self.partition_by] if self.partition_by else []

    @property
    def full_key(self) -> list[str]:
        """The key columns plus the partition column."""
        return list(dict.fromkeys([*self.key, *self._partitioning]))

    def exists(self) -> bool:
        """Return whether the table has been created or has initial rows."""
        return self.initial_rows is not None or self._declaration.exists()

    def is_new(self) -> bool:
        """Return whether the table has no commits and no initial rows."""
        return self.initial_rows is None and not self.last_commit().number

    def create(self) -> None:
        """Create the table if it does not exist. Raise ``ValueError`` on a schema mismatch."""
        declared_schema = self.schema.simpleString()
        stored_schema = self._declaration.write_once(
            "columns.txt", lambda: declared_schema
        )
        if stored_schema != declared_schema:
            raise ValueError(
                f"{self.path} holds {stored_schema}, not {declared_schema}"
            )

    def last_commit(self) -> Commit:
        """Return the latest commit, or commit 0 if there is none."""
        return self._log.last()

    def newest_folder(self) -> str:
        """Return the latest commit's data path. After ``replace``, it holds the whole table."""
        return (self._root / self.last_commit().folder).path

    def update_pointer(self) -> str:
        """Record the latest commit's folder in a JSON pointer file and return its fixed path.

        This lets consumers without this library read tables that are always fully overwritten.
        """
        published = None
        while published != (latest := self.last_commit()):
            pointer = {"commit": latest.number, "folder": latest.folder}
            self._root.update_text(POINTER_FILE, json.dumps(pointer))
            published = latest
        return (self._root / POINTER_FILE).path

    def read(self, until: int | None = None) -> DataFrame:
        """Read the current snapshot, or the one at commit ``until``. A missing table is empty."""
        commits = self._log.live(until)
        if not self._starts_with_initial_rows(commits):
            return self._combine(commits)
        initial_df = self.initial_rows
        return initial_df.unionByName(self._combine(commits)) if commits else initial_df

    def appended_between(self, after: int, until: int) -> DataFrame:
        """Read the rows appended by commits in the range ``(after, until]``."""
        commits = self._log.between(after, until)
        return self._scan(
            [commit.folder for commit in commits if commit.mode == APPEND]
        )

    def can_replay(self, after: int | None, until: int) -> bool:
        """Return whether all commits in the range ``(after, until]`` are still on disk."""
        return (
            after is not None and len(self._log.between(after, until)) >= until - after
        )

    def live_folders(self, until: int) -> list[str]:
        """Return the data folders of the snapshot at commit ``until``, relative to the root."""
        commits = self._log.live(until)
        if self._starts_with_initial_rows(commits):
            raise ValueError(f"Some rows of {self.path} lie outside its folders")
        return [commit.folder for commit in commits]

    def stream(self, checkpoint_dir: str) -> DataFrame:
        """Stream the current snapshot and all later appends, without the partition column.

        Progress is tracked under ``checkpoint_dir``. Rewritten rows are not emitted again.
        """

        def get_globs() -> list[str]:
            latest = self.last_commit().number
            return self.live_folders(latest) + append_globs_after(latest)

        schema = StructType(
            [column for column in self.schema if column.name != self.partition_by]
        )
        source = file_stream(self.spark, schema).options(
            **FORMAT_OPTIONS[self.file_format]
        )
        return stream_folders(
            source.format(self.file_format), self._root, checkpoint_dir, get_globs
        )

    def locate(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the partition column. By default, it must already be present."""
        return df

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Collect the distinct partition values in ``df``, one per output partition folder."""
        values = self.locate(df).select(self.partition_by).distinct()
        return [
            value
            for (value,) in values.selectExpr(f"string({self.partition_by})").collect()
        ]

    def read_partitions(self, partitions: Sequence[Partition]) -> DataFrame:
        """Read the current rows in ``partitions``, pruning all other partitions."""
        dtype = self.schema[self.partition_by].dataType.simpleString()
        literals = ", ".join(
            f"{dtype}('{value}')" for value in partitions if value is not None
        )
        predicate = expr(
            f"{self.partition_by} IN ({literals})" if literals else "false"
        )
        if None in partitions:
            predicate |= isnull(self.partition_by)
        return self.read().where(predicate)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the stored rows that could share a key with ``df``: those in the same partitions.

        This keeps the cost of a merge proportional to the batch rather than the full history.
        """
        if self.partition_by and not self.is_new():
            return self.read_partitions(self.partitions_of(df))
        return self.read()

    def without_stored(self, df: DataFrame, absent_at: int | None = None) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table.

        ``absent_at`` is a commit known to contain none of the keys. If it is still the latest
        commit, the anti join is skipped and the table is not read.
        """
        if self.is_new() or self.last_commit().number == absent_at:
            return df
        return df.join(self.read_near(df), list(self.key), "left_anti")

    def append(self, change: Change, position: int | None = None) -> DataFrame:
        """Append rows and return them, read back from storage. Empty input creates no commit."""
        return self._commit(change, APPEND, position)

    def advance(self, df: DataFrame, position: int) -> None:
        """Append ``df`` and record ``position``, even if ``df`` is empty.

        Nothing is written if another writer has reached that position or commits concurrently.
        """
        self.create()
        latest = self._log.last(list_again=True)
        if latest.position is None or latest.position < position:
            commit = Commit(latest.number + 1, APPEND, position, latest.number)
            self._write(df, commit, even_if_empty=True)

    def insert_new(self, df: DataFrame, absent_at: int | None = None) -> DataFrame:
        """Insert rows with new keys and return them, read back from storage.

        ``df`` must already be deduplicated by key.
        """
        return self.append(lambda: self.without_stored(df, absent_at))

    def replace(self, change: Change) -> DataFrame:
        """Overwrite the whole table and return the new rows, read back from storage."""
        return self._commit(change, REPLACE, position=None)

    def compact(self) -> None:
        """Rewrite the table as one commit, so that reads open fewer and larger files."""
        if len(self._log.live()) > 1:
            self.replace(self.read)

    def merge_recent(self) -> None:
        """Compact recent small commits if there are enough. Safe to call after every write."""
        while commits := self._log.worth_merging():
            merged = Commit(
                commits[-1].number + 1, REPLACE, commits[-1].position, commits[0].base
            )
            if (
                self._write(self._combine(commits), merged, self._rewritten_by(commits))
                is None
            ):
                return

    def superseded(self) -> list[str]:
        """Return the commit folders that are no longer part of the current snapshot."""
        return [self._log.folder(number).path for number in self._outdated()]

    def discard_own_superseded(self) -> None:
        """Delete only the superseded commits written by this instance."""
        for number in self._own_commits.keys() & self._outdated():
            self._own_commits.pop(number).withdraw()

    def _outdated(self) -> list[int]:
        numbers = self._log.numbers()
        live_numbers = {
            commit.number for commit in self._log.live(max(numbers, default=0))
        }
        return [number for number in numbers if number not in live_numbers]

    def _starts_with_initial_rows(self, commits: Sequence[Commit]) -> bool:
        return self.initial_rows is not None and (
            not commits or commits[0].base is not None
        )

    def _scan(self, folders: Sequence[str], *extra_cols: str) -> DataFrame:
        """Read the given table folders. ``commit`` is available as an extra column."""
        schema = build_schema(self.schema, commit=LONG)
        if folders:
            options = {"basePath": self._root.path, **FORMAT_OPTIONS[self.file_format]}
            paths = [(self._root / folder).path for folder in folders]
            df = self.spark.read.load(paths, self.file_format, schema, **options)
        else:
            df = self.spark.sql("SELECT 0L AS commit LIMIT 0").to(schema)
        return df.selectExpr(*self.schema.names, *extra_cols)

    def _combine(self, commits: Sequence[Commit]) -> DataFrame:
        """Return the rows that result from applying ``commits``."""
        return self._scan([commit.folder for commit in commits])

    def _rewritten_by(self, commits: Sequence[Commit]) -> list[Partition]:
        """Return the partitions overwritten by ``commits``."""
        return []

    def _commit(
        self,
        change: Change,
        mode: str,
        position: int | None,
        cleared: Sequence[Partition] = (),
    ) -> DataFrame:
        self.create()
        for _ in range(MAX_ATTEMPTS):
            latest = self._log.last(list_again=True)
            if position is not None and (
                existing := self._log.first_at(position, latest)
            ):
                return self._scan([existing.folder] if existing.mode == APPEND else [])
            offset = latest.position if position is None else position
            commit = Commit(
                latest.number + 1,
                mode,
                offset,
                latest.number if mode == APPEND else None,
            )
            written_folders = self._write(
                change() if callable(change) else change, commit, cleared
            )
            if written_folders is not None:
                return self._scan(written_folders)
        raise WriteConflictError(
            f"Gave up writing {self.path} after {MAX_ATTEMPTS} attempts"
        )

    def _write(
        self,
        df: DataFrame,
        commit: Commit,
        cleared: Sequence[Partition] = (),
        even_if_empty: bool = False,
    ) -> list[str] | None:
        """Write a commit and return its folders, or ``None`` on a commit number conflict."""
        with ManagedFolder(self._root, "_staging") as staging:
            data_folder = self._stage(df, commit, cleared, staging)
            if even_if_empty or commit.mode == REPLACE:
                data_folder.create()
            elif not data_folder.exists():
                return []
            if not staging.publish_as(self._log.folder(commit.number)):
                return None
        self._own_commits[commit.number] = staging
        return [commit.folder]

    def _stage(
        self,
        df: DataFrame,
        commit: Commit,
        cleared: Sequence[Partition],
        staging: Folder,
    ) -> Folder:
        """Stage a commit's files and return its data folder, which may be absent if empty."""
        is_compaction = commit.mode == REPLACE and commit.base is not None
        df = self.locate(df).selectExpr(*self.schema.names).to(self.schema)
        # Rebalancing limits the files per partition while splitting large partitions across tasks.
        if self.partition_by and self.gather:
            df = df.hint("rebalance", self.partition_by)
        elif is_compaction:
            df = df.hint("rebalance")
        writer = df.withColumn("mode", lit(commit.mode)).write.format(self.file_format)
        writer.options(**FORMAT_OPTIONS[self.file_format])
        writer.partitionBy("mode", *self._partitioning).save(staging.path)

        data_folder = staging / f"mode={commit.mode}"
        if is_compaction:
            staging.write_text(f"{BASE_MARKER}{commit.base}")
        for value in cleared:
            (data_folder / f"{self.partition_by}={value}").create()
        if commit.position is not None:
            staging.write_text(f"{POSITION_MARKER}{commit.position}")
        return data_folder


class KeyedTable(Table):
    """A merge-on-read table in which appended rows are upserted by key.

    Write cost is proportional to the number of changed rows. Reads select the latest row per key
    from the commits that have not been compacted yet.
    """

    def read_matching(self, df: DataFrame) -> DataFrame:
        """Read the current rows with keys in ``df``. If it is small, only matches are shuffled."""
        return self.read_near(df).join(self.locate(df), self.full_key, "left_semi")

    def _combine(self, commits: Sequence[Commit]) -> DataFrame:
        if len(commits) < 2:
            return super()._combine(commits)
        versions = self._scan([commit.folder for commit in commits], "commit")
        # Including the partition column in the key lets filters on it be pushed down to the scan.
        return last_per_key(versions, self.full_key, ["commit"]).select(
            *self.schema.names
        )


class BucketedTable(KeyedTable):
    """A keyed table partitioned by ``bucket``, derived from a hash of the first key column.

    The bucket count is read from the session config on first use and persisted with the table.
    """

    def __post_init__(self) -> None:
        self.schema, self.partition_by = build_schema(self.schema, bucket=INT), "bucket"
        super().__post_init__()

    @cached_property
    def buckets(self) -> int:
        """The number of buckets in the table."""
        configured_count = self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        return int(
            (self._root / "_buckets").write_once("count.txt", lambda: configured_count)
        )

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the ``bucket`` column to ``df``."""
        key_hash = xxhash64(col(self.key[0]).cast("string"))
        return df.withColumn("bucket", pmod(key_hash, lit(self.buckets)).cast("int"))


class PartitionedTable(Table):
    """A table in which writing to a partition overwrites that partition's existing rows."""

    def replace_partitions(
        self,
        partitions: Sequence[Partition],
        change: Change,
        position: int | None = None,
    ) -> DataFrame:
        """Overwrite ``partitions``, clearing any that have no new rows."""
        return self._commit(change, APPEND, position, cleared=partitions)

    def _combine(self, commits: Sequence[Commit]) -> DataFrame:
        return self._scan(list(self._newest_folders(commits).values()))

    def _rewritten_by(self, commits: Sequence[Commit]) -> list[Partition]:
        return list(self._newest_folders(commits))

    def _newest_folders(self, commits: Sequence[Commit]) -> dict[str, str]:
        prefix = f"{self.partition_by}="
        return {
            name.removeprefix(prefix): f"{commit.folder}/{name}"
            for commit in commits
            for name in (self._root / commit.folder).names()
            if name.startswith(prefix)
        }
