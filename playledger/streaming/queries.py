"""Entry points that take ``(spark, sf_dir)`` and run a streaming job on a dataset directory.

Each function streams all available dataset files into a new scratch directory and returns the
stored result.
"""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, lit, pmod

from playledger.functions.durations import play_totals, sum_or_zero
from playledger.operators.contract import get_accepted_rows
from playledger.operators.facts import (
    BATCH_ARRIVAL_ORDER,
    enrich_plays,
    deduplicate_plays,
    with_play_time,
)
from playledger.plans.history import count_files_per_date
from playledger.sources.dataset import DEFAULT_AS_OF, Dataset
from playledger.sources.scratch import ScratchFolder, materialize
from playledger.sources.warehouse import Warehouse
from playledger.streaming.chart import TrackChartStream
from playledger.streaming.enrich import LateMetadataStream, union_plays_and_responses
from playledger.streaming.load import LoadStream
from playledger.streaming.sessions import SessionStream
from playledger.streaming.stats import StatsStream
from playledger.streaming.windows import (
    ContractMonitorStream,
    DailyPlaysStream,
    RollingTimeStream,
)


def streaming_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the pages into the warehouse; return the inserted facts with their metadata."""
    dataset = Dataset(spark, sf_dir)
    warehouse = dataset.warehouse()
    new_facts = LoadStream(warehouse, dataset.responses).catch_up(
        dataset.stream("play_pages")
    )
    return enrich_plays(new_facts, warehouse.tracks.read(), "left")


def stream_publish_stats(
    spark: SparkSession, sf_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Stream the facts into each listener's JSON report; return the current documents."""
    dataset = Dataset(spark, sf_dir)
    job = StatsStream(spark, ScratchFolder(spark).path, dataset.tracks, as_of)
    return job.catch_up(dataset.stream_facts(job.path))


def stream_weekly_track_chart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the staged plays into a chart of the top five tracks per week."""
    dataset = Dataset(spark, sf_dir)
    job = TrackChartStream(spark, ScratchFolder(spark).path, dataset.tracks)
    return job.catch_up(dataset.stream("staged_plays"))


def stream_rolling_listening_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the facts into each listener's totals over sliding seven-day windows."""
    job = RollingTimeStream(spark, ScratchFolder(spark).path)
    return job.catch_up(Dataset(spark, sf_dir).stream_facts(job.path))


def stream_contract_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the staged plays into counts of invalid and late rows per polling period."""
    job = ContractMonitorStream(spark, ScratchFolder(spark).path)
    return job.catch_up(Dataset(spark, sf_dir).stream("staged_plays"))


def stream_listening_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the staged plays into listening sessions."""
    job = SessionStream(spark, ScratchFolder(spark).path)
    return job.catch_up(Dataset(spark, sf_dir).stream("staged_plays"))


def stream_enrich_late_metadata(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream plays and lookups; return plays of uncached tracks with metadata and wait time."""
    dataset = Dataset(spark, sf_dir)
    source = union_plays_and_responses(
        dataset.stream("staged_plays"), dataset.stream("track_responses")
    )
    return LateMetadataStream(
        spark, ScratchFolder(spark).path, dataset.tracks
    ).catch_up(source)


def compact_fact_table(spark: SparkSession, sf_dir: str, loads: int = 3) -> DataFrame:
    """Load the staged plays incrementally and compact; return file and fact counts per date."""
    dataset = Dataset(spark, sf_dir)
    warehouse = Warehouse(spark, ScratchFolder(spark).path)
    warehouse.add_facts(dataset.facts())
    accepted = with_play_time(get_accepted_rows(dataset.staged()))
    staged = materialize(deduplicate_plays(accepted, BATCH_ARRIVAL_ORDER))
    for load_index in range(loads):
        warehouse.add_facts(staged.where(pmod("batch_id", lit(loads)) == load_index))

    files_before = materialize(
        count_files_per_date(warehouse).withColumnRenamed("files", "files_before")
    )
    warehouse.facts.compact()
    warehouse.facts.discard_own_superseded()

    job = DailyPlaysStream(spark, ScratchFolder(spark).path)
    listener_count = count_distinct("listener_id").alias("listeners")
    metric_dfs = [
        warehouse.facts.read().groupBy("play_date").agg(*play_totals(), listener_count),
        job.catch_up(warehouse.stream_history(job.path)).toDF(
            "play_date", "streamed_plays"
        ),
        files_before,
        count_files_per_date(warehouse).withColumnRenamed("files", "files_after"),
    ]
    metric_cols = [
        "plays",
        "listeners",
        "total_ms",
        "streamed_plays",
        "files_before",
        "files_after",
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    return combined.groupBy("play_date").agg(
        *(sum_or_zero(name).alias(name) for name in metric_cols)
    )
