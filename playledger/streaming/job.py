"""Base class and shared helpers for streaming jobs.

Offline plays arrive days late and must not be dropped, so there are no watermarks, and Spark's
state store would grow without bound. State is kept in tables instead: a batch reads only the part
it affects, and each write is tagged with the batch ID, which makes replays idempotent.
Small commits are merged as they accumulate, to limit the number of files that a batch opens.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct
from pyspark.sql.streaming import StreamingQuery

from playledger.operators.contract import is_valid
from playledger.operators.facts import filter_valid_timestamps, with_play_time
from playledger.sources.table import KeyedTable, Table

# Reads a static table. It is called for every batch, so newly added rows are picked up.
Reader = Callable[[], DataFrame]


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``path``."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)

    def transform(self, source: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Each output micro-batch is passed to ``store``."""
        return source

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the job's tables. Spark may replay it after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    @property
    def tables(self) -> list[Table]:
        """The tables that the job writes."""
        return [table for table in vars(self).values() if isinstance(table, Table)]

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Store one micro-batch, then merge the accumulated small commits."""
        self.store(batch, batch_id)
        for table in self.tables:
            table.merge_recent()

    def start(
        self, source: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint. Without a ``trigger_interval``, stop once caught up."""
        writer = (
            self.transform(source)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/progress")
            .foreachBatch(self.process)
        )
        if trigger_interval is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(
            processingTime=f"{trigger_interval.total_seconds()} seconds"
        ).start()

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, stop, and return the result."""
        self.start(source).awaitTermination()
        return self.read()

    def compact(self) -> None:
        """Rewrite each of the job's tables as one commit. Run this between runs of the stream."""
        for table in self.tables:
            table.compact()


def filter_valid_plays(staged: DataFrame) -> DataFrame:
    """Return the staged rows that pass row-level contract checks, with parsed time columns."""
    return filter_valid_timestamps(with_play_time(staged.where(is_valid())))


def accumulate_deltas(table: KeyedTable, deltas: DataFrame, batch_id: int) -> DataFrame:
    """Add ``deltas`` (one row per key) to the stored measures and return the updated rows.

    Every column other than the key and partition columns is treated as an additive measure.
    """
    measure_cols = [name for name in table.schema.names if name not in table.full_key]
    deltas = table.locate(deltas)

    def compute_totals() -> DataFrame:
        if table.is_new():
            return deltas
        sums = [F.sum(name).alias(name) for name in measure_cols]
        return (
            table.read_matching(deltas)
            .unionByName(deltas)
            .groupBy(*table.full_key)
            .agg(*sums)
        )

    return table.append(compute_totals, batch_id)


def filter_new_or_earlier(
    table: KeyedTable, df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` (one per key) that are new or sort before the stored row.

    Rows are compared on the ``order_by`` columns. The ``displaced`` struct holds those columns
    of the stored row, if there is one.
    """
    sort_key = struct(*order_by)
    stored = table.read_matching(df).select(
        *table.full_key, sort_key.alias("displaced")
    )
    is_new_or_earlier = isnull("displaced") | (sort_key < col("displaced"))
    return (
        table.locate(df).join(stored, table.full_key, "left").where(is_new_or_earlier)
    )
