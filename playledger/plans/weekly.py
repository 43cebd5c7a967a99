"""Weekly aggregate tables: historical charts and incrementally maintained play counts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playledger.functions.durations import merge_play_totals, play_totals
from playledger.functions.times import WEEK, midnight, start_of_week, week_start
from playledger.operators.charts import build_all_charts
from playledger.operators.facts import (
    is_played_before,
    is_played_at_or_after,
    filter_valid_timestamps,
)
from playledger.operators.hot_keys import HotKeys
from playledger.schemas import DATE, INT, LONG, TEXT, build_schema
from playledger.sources.table import PartitionedTable
from playledger.sources.warehouse import Warehouse

WEEKLY_CHART = build_schema(
    listener_id=LONG,
    week_start=DATE,
    chart=TEXT,
    rank=INT,
    title=TEXT,
    artist_name=TEXT,
    plays=LONG,
)
WEEKLY_COUNT = build_schema(week_start=DATE, track_id=TEXT, plays=LONG, total_ms=LONG)


def weekly_charts_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of each listener's three charts, partitioned by ISO week."""
    return PartitionedTable(spark, path, WEEKLY_CHART, partition_by="week_start")


def weekly_counts_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of play counts and listening time per track, partitioned by ISO week."""
    return PartitionedTable(spark, path, WEEKLY_COUNT, partition_by="week_start")


def rebuild_weekly_charts(
    warehouse: Warehouse, path: str, days: Sequence[date] = ()
) -> DataFrame:
    """Overwrite the chart partitions for the weeks containing ``days``, or all weeks if it is empty.

    Other partitions are unchanged. Reads back and returns the full table.
    """
    table = weekly_charts_table(warehouse.spark, path)

    def build_charts(facts: DataFrame) -> DataFrame:
        hot_keys = HotKeys.find(facts, "listener_id")
        return build_all_charts(
            filter_valid_timestamps(facts),
            warehouse.tracks.read(),
            hot_keys,
            per=["week_start"],
        )

    if days:
        week_starts = {start_of_week(midnight(day)) for day in days}
        partition_dates = [start.date() for start in week_starts]
        in_range = is_played_at_or_after(min(week_starts)) & is_played_before(
            max(week_starts) + WEEK
        )
        facts = warehouse.history().where(
            in_range & week_start("play_date").isin(partition_dates)
        )
        table.replace_partitions(partition_dates, build_charts(facts))
    else:
        table.replace(build_charts(warehouse.history()))
    return table.read()


def weekly_play_counts(facts: DataFrame) -> DataFrame:
    """Aggregate ``plays`` and ``total_ms`` by ISO week and track, excluding facts that lack either."""
    facts_with_track = facts.where(col("track_id").isNotNull())
    return (
        filter_valid_timestamps(facts_with_track)
        .groupBy("week_start", "track_id")
        .agg(*play_totals())
    )


def update_weekly_counts(warehouse: Warehouse, path: str) -> DataFrame:
    """Incrementally update the stored weekly counts from the fact table and return them.

    The first run aggregates the full history. Later runs read only newly appended facts and rewrite
    only the affected partitions. The last processed fact commit is checkpointed atomically with the
    counts, so each play is counted exactly once even if a run is interrupted.
    """
    summary = weekly_counts_table(warehouse.spark, path)
    latest_commit = warehouse.facts.last_commit().number

    def merge_counts() -> DataFrame:
        checkpoint = summary.last_commit().position
        if not warehouse.facts.can_replay(checkpoint, latest_commit):
            return weekly_play_counts(warehouse.history(until=latest_commit))
        new_counts = weekly_play_counts(
            warehouse.facts.appended_between(checkpoint, latest_commit)
        )
        existing_counts = summary.read_partitions(summary.partitions_of(new_counts))
        return (
            existing_counts.unionByName(new_counts)
            .groupBy("week_start", "track_id")
            .agg(*merge_play_totals())
        )

    summary.append(merge_counts, position=latest_commit)
    return summary.read()
