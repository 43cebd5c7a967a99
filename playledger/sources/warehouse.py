"""Star schema for plays and tracks, plus the auxiliary tables maintained by loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playledger import schemas
from playledger.functions.times import week_start
from playledger.operators.cursor import get_max_cursors, compute_high_watermark
from playledger.sources.commits import Commit, append_globs_after
from playledger.sources.folders import Folder
from playledger.sources.streams import file_stream, stream_folders
from playledger.sources.table import Table

FACT_TABLE = "fact_listening_history"
TRACK_TABLE = "dim_tracks"
ARCHIVE_TABLE = "archived_facts"


class CursorTable(Table):
    """A table that resolves to the maximum cursor per listener, so cursors never decrease."""

    def _combine(self, commits: Sequence[Commit]) -> DataFrame:
        df = super()._combine(commits)
        return get_max_cursors(df) if len(commits) > 1 else df


class Warehouse:
    """The warehouse tables stored under one root path.

    ``initial_facts`` and ``initial_tracks`` seed the warehouse from existing read-only tables.
    These are read in place, and only changes are written under ``path``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        initial_facts: DataFrame | None = None,
        initial_tracks: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.facts = Table(
            spark,
            f"{path}/{FACT_TABLE}",
            schemas.FACT,
            key=schemas.FACT_KEY,
            partition_by="play_date",
            initial_rows=initial_facts,
        )
        self.tracks = Table(
            spark,
            f"{path}/{TRACK_TABLE}",
            schemas.TRACK,
            key=["track_id"],
            initial_rows=initial_tracks,
        )
        self.archive = Table(
            spark,
            f"{path}/{ARCHIVE_TABLE}",
            schemas.ARCHIVED_FACT,
            key=schemas.FACT_KEY,
            partition_by="week_start",
        )
        self.rejected_pages = Table(
            spark, f"{path}/rejected_pages", schemas.REJECTED_PAGE, key=["page_id"]
        )
        self.unusable_documents = Table(
            spark,
            f"{path}/unusable_documents",
            schemas.UNUSABLE_DOCUMENT,
            key=["response_id"],
        )
        self.lookup_queue = Table(
            spark, f"{path}/lookup_queue", schemas.QUEUED_LOOKUP, key=["track_id"]
        )
        self.stored_cursors = CursorTable(spark, f"{path}/cursors", schemas.CURSOR)

    @property
    def tables(self) -> list[Table]:
        """All tables in the warehouse."""
        return [table for table in vars(self).values() if isinstance(table, Table)]

    def exists(self) -> bool:
        """Return whether the fact table exists."""
        return self.facts.exists()

    def create(self) -> None:
        """Create the fact and dimension tables if they do not exist, preserving existing rows."""
        self.tracks.create()
        self.facts.create()

    def history(self, until: int | None = None) -> DataFrame:
        """Read live and archived facts, deduplicated. ``until`` pins the live table to a commit."""
        live_df = self.facts.read(until)
        if self.archive.is_new():
            return live_df
        # While a week is being archived, its facts are in both tables.
        df = self.archive.read().unionByName(
            self.archive.without_stored(_with_week(live_df))
        )
        return df.drop("week_start")

    def history_near(self, facts: DataFrame) -> DataFrame:
        """Read live and archived facts from the partitions covering the dates in ``facts``."""
        live_df = self.facts.read_near(facts)
        if self.archive.is_new():
            return live_df
        archived_df = self.archive.read_near(_with_week(facts)).drop("week_start")
        return archived_df.unionByName(
            live_df.join(archived_df, schemas.FACT_KEY, "left_anti")
        )

    def stream_history(self, checkpoint_dir: str) -> DataFrame:
        """Stream all live and archived facts and any later appends, without duplicates.

        Progress is tracked under ``checkpoint_dir``.
        """

        def get_globs() -> list[str]:
            live_commit = self.facts.last_commit().number
            archive_commit = self.archive.last_commit().number
            if archive_commit:
                facts = _with_week(self.facts.read(live_commit))
                if not facts.join(
                    self.archive.read_near(facts), schemas.FACT_KEY
                ).isEmpty():
                    raise ValueError(
                        f"Finish archiving {self.path} before starting a new stream"
                    )
            fact_globs = self.facts.live_folders(live_commit) + append_globs_after(
                live_commit
            )
            return [f"{FACT_TABLE}/{folder}" for folder in fact_globs] + [
                f"{ARCHIVE_TABLE}/{folder}"
                for folder in self.archive.live_folders(archive_commit)
            ]

        source = file_stream(self.spark, schemas.HISTORY).format(self.facts.file_format)
        return stream_folders(
            source, Folder(self.spark, self.path), checkpoint_dir, get_globs
        )

    def cursors(self) -> DataFrame:
        """Return each listener's ``cursor_ms`` over all facts; null if no timestamp is parseable.

        Only facts added since the last ``update_cursors`` call are read.
        """
        processed = self.stored_cursors.last_commit().position
        stored_df = self.stored_cursors.read()
        latest = self.facts.last_commit().number
        if processed == latest:
            return stored_df
        return get_max_cursors(
            stored_df.unionByName(self._cursors_since(processed, latest))
        )

    def update_cursors(self) -> None:
        """Advance the stored cursors using the facts added since the last update."""
        processed = self.stored_cursors.last_commit().position
        latest = self.facts.last_commit().number
        if processed != latest and not self.facts.is_new():
            self.stored_cursors.advance(self._cursors_since(processed, latest), latest)

    def unknown_facts(
        self, facts: DataFrame, absent_at: int | None = None
    ) -> DataFrame:
        """Return the rows of ``facts`` whose key is in neither the live table nor the archive.

        Only partitions covering their dates are read. ``absent_at`` is a commit of the live table
        at which the warehouse contained none of these keys.
        """
        if self.facts.last_commit().number == absent_at:
            return facts
        unmatched_df = self.facts.without_stored(facts)
        return self.archive.without_stored(_with_week(unmatched_df)).drop("week_start")

    def add_facts(self, facts: DataFrame, absent_at: int | None = None) -> DataFrame:
        """Insert facts with new keys and return them, read back from storage.

        ``facts`` must already be deduplicated by key.
        """
        return self.facts.append(lambda: self.unknown_facts(facts, absent_at))

    def compact(self) -> None:
        """Compact the small commits that frequent loads create in each table."""
        for table in self.tables:
            table.compact()
        self.update_cursors()

    def register_views(self) -> None:
        """Register all facts and tracks as temporary views under their table names."""
        self.history().createOrReplaceTempView(FACT_TABLE)
        self.tracks.read().createOrReplaceTempView(TRACK_TABLE)

    def _cursors_since(self, processed: int | None, latest: int) -> DataFrame:
        if self.facts.can_replay(processed, latest):
            return compute_high_watermark(
                self.facts.appended_between(processed, latest)
            )
        return compute_high_watermark(self.history(latest))


def _with_week(facts: DataFrame) -> DataFrame:
    return facts.withColumn("week_start", week_start("play_date"))
