"""Streaming aggregations over time windows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, isnull, window
from pyspark.sql.streaming import StreamingQuery

from playledger.functions.durations import merge_play_totals, play_totals
from playledger.functions.times import gap_exceeds, utc_date, week_start
from playledger.operators.facts import filter_valid_timestamps, with_play_time
from playledger.schemas import DATE, LONG, PLAY, TIMESTAMP, build_schema
from playledger.session import with_shuffle_tasks
from playledger.sources.scratch import ScratchFolder
from playledger.sources.table import KeyedTable, Table
from playledger.streaming.job import StreamJob, accumulate_deltas

# Listeners are polled twice a day. A play is late if an earlier poll should have returned it.
POLL_PERIOD = timedelta(hours=12)

WINDOW_TOTAL = build_schema(
    listener_id=LONG,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    plays=LONG,
    total_ms=LONG,
    week_start=DATE,
)
DAILY_COUNT = build_schema(play_date=DATE, plays=LONG)
PERIOD_QUALITY = build_schema(
    window_start=TIMESTAMP,
    rows_received=LONG,
    null_rows=LONG,
    bad_time_rows=LONG,
    bad_duration_rows=LONG,
    invalid_rows=LONG,
    late_rows=LONG,
)


class DailyPlaysStream(StreamJob):
    """Counts streamed facts per UTC date. Unparseable timestamps are counted under a null date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.counts = Table(spark, f"{path}/counts", DAILY_COUNT)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Append the partial counts for this batch."""
        counts = (
            with_play_time(batch).groupBy("play_date").agg(count("*").alias("plays"))
        )
        self.counts.append(counts, batch_id)

    def read(self) -> DataFrame:
        """Return the total ``plays`` received so far for each ``play_date``."""
        return (
            self.counts.read().groupBy("play_date").agg(F.sum("plays").alias("plays"))
        )


class RollingTimeStream(StreamJob):
    """Sums plays and listening time per listener over seven-day windows from each UTC midnight."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        key_cols = ["listener_id", "window_start", "window_end"]
        self.totals = KeyedTable(
            spark, f"{path}/totals", WINDOW_TOTAL, key_cols, "week_start"
        )

    def transform(self, source: DataFrame) -> DataFrame:
        """Keep the facts that have a valid timestamp."""
        return filter_valid_timestamps(with_play_time(source)).select(
            "listener_id", "played_ts", "duration_ms"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Update the totals, pre-aggregating by day to avoid copying each play to seven windows."""
        midnight = window("played_ts", "1 day")["start"].alias("midnight")
        daily_totals = batch.groupBy("listener_id", midnight).agg(*play_totals())
        windows = daily_totals.groupBy(
            "listener_id", window("midnight", "7 days", "1 day")
        )
        deltas = windows.agg(*merge_play_totals()).select(
            "listener_id",
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "plays",
            "total_ms",
            week_start(utc_date("window.start")).alias("week_start"),
        )
        with ScratchFolder(self.spark) as scratch:
            accumulate_deltas(self.totals, scratch.save(deltas), batch_id)

    def read(self) -> DataFrame:
        """Return the current totals for each listener and window with at least one play."""
        return self.totals.read().drop("week_start")


class ContractMonitorStream(StreamJob):
    """Counts invalid and late staged plays per polling period.

    With two periods a day the state stays small, so this job uses Spark's own windowed aggregation.
    """

    output_mode = "update"
    state_partitions = 4

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.counts = KeyedTable(
            spark, f"{path}/counts", PERIOD_QUALITY, ["window_start"]
        )

    def start(
        self, source: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query with few state partitions, because each writes files for every batch."""
        with with_shuffle_tasks(source.sparkSession, self.state_partitions):
            return super().start(source, trigger_interval)

    def transform(self, source: DataFrame) -> DataFrame:
        """Compute running data quality counts for each polling period."""
        has_null = greatest(*(isnull(name) for name in PLAY.names))
        bad_time = col("played_at").isNotNull() & col("played_ts").isNull()
        bad_duration = col("duration_ms") <= 0
        is_late = gap_exceeds("played_ts", "received_at", POLL_PERIOD)
        return (
            with_play_time(source)
            .groupBy(window("received_at", f"{POLL_PERIOD.total_seconds()} seconds"))
            .agg(
                count("*").alias("rows_received"),
                count_if(has_null).alias("null_rows"),
                count_if(bad_time).alias("bad_time_rows"),
                count_if(bad_duration).alias("bad_duration_rows"),
                count_if(has_null | bad_time | bad_duration).alias("invalid_rows"),
                count_if(is_late).alias("late_rows"),
            )
            .withColumn("window_start", col("window.start"))
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the periods whose counts changed."""
        # Spark commits its state only if the batch is fully evaluated, even on a replay.
        with ScratchFolder(self.spark) as scratch:
            self.counts.append(scratch.save(batch), batch_id)

    def read(self) -> DataFrame:
        """Return the current counts for each polling period."""
        return self.counts.read()
