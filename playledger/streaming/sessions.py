"""Streaming sessionization of plays. Late plays may extend or merge existing sessions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit

from playledger.functions.times import gap_exceeds, time_bucket, utc_date, week_start
from playledger.operators.joins import join_balanced
from playledger.operators.sessions import SESSION_GAP
from playledger.schemas import DATE, FACT_KEY, LONG, TEXT, TIMESTAMP, build_schema
from playledger.sources.scratch import ScratchFolder
from playledger.sources.table import KeyedTable, Table
from playledger.streaming.job import StreamJob, filter_valid_plays

SEEN_PLAY = build_schema(
    listener_id=LONG, played_at=TEXT, played_ts=TIMESTAMP, week_start=DATE
)
SESSION = build_schema(
    listener_id=LONG, first_ts=TIMESTAMP, last_ts=TIMESTAMP, plays=LONG
)


class SessionStream(StreamJob):
    """Deduplicates a stream of staged plays and merges them into stored sessions.

    Sessions are keyed and partitioned by end time, so a batch prunes those that ended weeks before
    its oldest play. A session merged into a longer one is stored as a tombstone with 0 plays.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.plays = Table(spark, f"{path}/plays", SEEN_PLAY, FACT_KEY, "week_start")
        self.sessions = KeyedTable(
            spark,
            f"{path}/sessions",
            build_schema(SESSION, end_week=DATE),
            key=["listener_id", "last_ts"],
            partition_by="end_week",
        )

    def transform(self, source: DataFrame) -> DataFrame:
        """Drop invalid rows and the columns that sessions do not need."""
        return filter_valid_plays(source).select(*SEEN_PLAY.names)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Append new plays and upsert the sessions that they affect."""
        with ScratchFolder(self.spark) as scratch:
            incoming = scratch.save(batch.distinct())
            new_plays = self.plays.append(
                lambda: self.plays.without_stored(incoming), batch_id
            )
        weeks = self.plays.partitions_of(new_plays)
        if not weeks:
            return
        candidates = self._current().where(
            f"end_week >= DATE '{min(weeks)}' - INTERVAL 1 WEEK"
        )
        listeners = new_plays.select("listener_id").distinct()
        stored_sessions = join_balanced(
            candidates, listeners, "listener_id", "left_semi"
        )
        changes = _merge_sessions(stored_sessions.select(*SESSION.names), new_plays)
        upserts = changes.withColumn("end_week", week_start(utc_date("last_ts")))
        self.sessions.append(upserts, batch_id)

    def read(self) -> DataFrame:
        """Return all sessions, including those that are still open."""
        return self._current().select(*SESSION.names)

    def _current(self) -> DataFrame:
        return self.sessions.read().where(col("plays") > 0)


def _aggregate_play_spans(plays: DataFrame) -> DataFrame:
    """Pre-aggregate plays into one span per listener and 30-minute bucket.

    A session gap cannot fit inside one bucket, so sessions can be built from the spans, which are
    limited to 48 per listener per day.
    """
    return plays.groupBy(
        "listener_id", time_bucket("played_ts", SESSION_GAP).alias("slot")
    ).agg(
        F.min("played_ts").alias("first_ts"),
        F.max("played_ts").alias("last_ts"),
        count("*").alias("plays"),
    )


def _assign_session_numbers(spans: DataFrame) -> DataFrame:
    """Add a 1-based ``session_no`` per listener. The input spans may overlap."""
    window = Window.partitionBy("listener_id").orderBy("first_ts", "last_ts")
    prev_max_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_start = coalesce(gap_exceeds(prev_max_end, "first_ts", SESSION_GAP), lit(True))
    session_no = count_if("_opens").over(window).cast("int")
    return (
        spans.withColumn("_opens", is_start)
        .withColumn("session_no", session_no)
        .drop("_opens")
    )


def _merge_sessions(sessions: DataFrame, plays: DataFrame) -> DataFrame:
    """Return sessions created or updated by ``plays``, and 0-play tombstones for superseded ones."""
    spans = _aggregate_play_spans(plays).select(
        *SESSION.names, lit(True).alias("changed")
    )
    merged = (
        _assign_session_numbers(spans.unionByName(sessions, allowMissingColumns=True))
        .groupBy("listener_id", "session_no")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("plays").alias("plays"),
            bool_or("changed").alias("changed"),
        )
    )
    superseded = sessions.join(merged, ["listener_id", "last_ts"], "left_anti")
    changed = merged.where("changed").select(*SESSION.names)
    return changed.unionByName(superseded.withColumn("plays", lit(0)))
