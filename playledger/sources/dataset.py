"""Read-only dataset folders containing an exported warehouse and its pending input data."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playledger import schemas
from playledger.operators.cursor import compute_high_watermark
from playledger.operators.facts import with_play_time
from playledger.session import allow_duplicate_json_keys
from playledger.sources.folders import Folder
from playledger.sources.scratch import ScratchFolder
from playledger.sources.streams import file_stream
from playledger.sources.warehouse import FACT_TABLE, TRACK_TABLE, Warehouse

TABLE_SCHEMAS = {
    FACT_TABLE: schemas.HISTORY,
    TRACK_TABLE: schemas.TRACK,
    "play_pages": schemas.PAGE,
    "staged_plays": schemas.STAGED_PLAY,
    "track_responses": schemas.TRACK_RESPONSE,
    "retry_headers": schemas.RETRY_HEADER,
}

# Default reference time for dataset queries, fixed so that results are reproducible.
DEFAULT_AS_OF = datetime(2025, 1, 5, tzinfo=UTC)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or folder with an explicit schema."""
    return spark.read.schema(schema).parquet(str(path))


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream rows from a single Parquet file or from files arriving in a folder."""
    source = Folder(spark, path)
    # Spark only streams from folders and globs, so convert a single file's path to a glob.
    pattern = (
        f"{source.path[:-1]}[{source.path[-1]}]" if source.is_file() else source.path
    )
    return file_stream(spark, schema).parquet(pattern)


class Dataset:
    """Reader for the tables in ``TABLE_SCHEMAS``, stored at ``<folder>/<name>.parquet``.

    If the folder is a warehouse, facts and tracks are read from its tables instead.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        allow_duplicate_json_keys(spark)
        self.spark = spark
        self.folder = folder
        self._own = Warehouse(spark, folder)

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the named table without transformations."""
        return read_parquet(self.spark, self.path(name), TABLE_SCHEMAS[name])

    def stream(self, name: str) -> DataFrame:
        """Read the named table as a stream."""
        return stream_parquet(self.spark, self.path(name), TABLE_SCHEMAS[name])

    def stream_facts(self, checkpoint_dir: str) -> DataFrame:
        """Stream all stored plays, tracking progress under ``checkpoint_dir``."""
        return (
            self._own.stream_history(checkpoint_dir)
            if self._own.exists()
            else self.stream(FACT_TABLE)
        )

    def cursors(self) -> DataFrame:
        """Return the ``cursor_ms`` of every listener with a stored play."""
        return (
            self._own.cursors()
            if self._own.exists()
            else compute_high_watermark(self.facts())
        )

    def facts(self) -> DataFrame:
        """Read all stored plays, including ``played_ts`` and ``play_date``."""
        return (
            self._own.history()
            if self._own.exists()
            else with_play_time(self.read(FACT_TABLE))
        )

    def tracks(self) -> DataFrame:
        """Read cached track metadata."""
        return self._own.tracks.read() if self._own.exists() else self.read(TRACK_TABLE)

    def pages(self) -> DataFrame:
        """Read raw responses to "recently played" polls."""
        return self.read("play_pages")

    def staged(self) -> DataFrame:
        """Read flattened plays that have not been validated."""
        return self.read("staged_plays")

    def responses(self) -> DataFrame:
        """Read the log of track lookup responses."""
        return self.read("track_responses")

    def retry_headers(self) -> DataFrame:
        """Read the Retry-After headers of failed lookups; empty if the poller does not log them."""
        if Folder(self.spark, self.path("retry_headers")).exists():
            return self.read("retry_headers")
        return self.spark.createDataFrame([], schemas.RETRY_HEADER)

    def stored(self) -> Warehouse:
        """Return the dataset's facts and tracks as a warehouse intended for read-only use."""
        return self._own if self._own.exists() else self.warehouse(self.folder)

    def warehouse(self, path: str | None = None) -> Warehouse:
        """Return a warehouse seeded with the dataset's facts and tracks, or empty if it has none.

        Changes are written to ``path`` or a new scratch folder; the dataset is never modified.
        """
        return Warehouse(
            self.spark,
            path or ScratchFolder(self.spark).path,
            self.facts() if self._has(FACT_TABLE) else None,
            self.tracks() if self._has(TRACK_TABLE) else None,
        )

    def _has(self, name: str) -> bool:
        return Folder(self.spark, self.path(name)).exists() or self._own.exists()
