"""Tests that streaming jobs match their reference SQL regardless of batching and restarts."""

import os
import random
import shutil
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playledger.operators.facts import enrich_plays
from playledger.plans.history import archive_closed_weeks
from playledger.sources import commits
from playledger.sources.dataset import (
    DEFAULT_AS_OF,
    TABLE_SCHEMAS,
    Dataset,
    stream_parquet,
)
from playledger.sources.streams import BATCH_SIZE_SETTING
from playledger.streaming.chart import TrackChartStream
from playledger.streaming.enrich import LateMetadataStream, union_plays_and_responses
from playledger.streaming.load import LoadStream
from playledger.streaming.sessions import SessionStream
from playledger.streaming.windows import (
    ContractMonitorStream,
    DailyPlaysStream,
    RollingTimeStream,
)
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    make_facts_df,
    rows,
    staged,
    stop_after_commit,
    utc,
)


class LandingDirectory:
    """A streaming source directory that receives one table's rows as Parquet files."""

    def __init__(self, spark, folder, table_name):
        self.schema = TABLE_SCHEMAS[table_name]
        self.folder = folder / table_name
        self.folder.mkdir()
        self.stream = stream_parquet(spark, self.folder, self.schema)
        self.numbers = count()

    def deliver(self, records):
        file = self.folder / f"{next(self.numbers)}.parquet"
        pq.write_table(make_arrow_table(records, self.schema), file)
        return file


def split_into_thirds(records):
    return [
        records[len(records) * n // 3 : len(records) * (n + 1) // 3] for n in range(3)
    ]


def shuffled(records):
    return random.Random(0).sample(records, len(records))


def catch_up_with_restarts(job, source_df):
    """Restart the job until it has processed all input, injecting a failure after each commit."""
    for num_restarts in range(10):
        try:
            with stop_after_commit():
                job.catch_up(source_df)
        except StreamingQueryException as error:
            assert "Stopped" in str(error)
        else:
            assert num_restarts > 0
            return
    pytest.fail("The stream keeps writing")


def stream_in_three_batches(job, source_df, records_by_landing_dir):
    """Stream the records in three batches, restarting during the second and compacting after it."""

    def write_batch(batch_index):
        for landing_dir, records in records_by_landing_dir.items():
            landing_dir.deliver(split_into_thirds(records)[batch_index])

    write_batch(0)
    job.catch_up(source_df)
    write_batch(1)
    catch_up_with_restarts(job, source_df)
    job.compact()
    write_batch(2)
    return job.catch_up(source_df)


@pytest.fixture
def data(spark, awkward_data):
    return Dataset(spark, awkward_data)


@pytest.fixture
def check(spark, tmp_path, awkward_rows, awkward_data):
    def assert_stream_matches_sql(job, table_name, query_name):
        landing_dir = LandingDirectory(spark, tmp_path, table_name)
        result_df = stream_in_three_batches(
            job, landing_dir.stream, {landing_dir: shuffled(awkward_rows[table_name])}
        )
        assert_matches_sql(result_df, awkward_data, query_name)

    return assert_stream_matches_sql


def test_rolling_time_stream(spark, tmp_path, check):
    job = RollingTimeStream(spark, tmp_path / "job")
    check(job, "fact_listening_history", "stream_rolling_listening_time")


def test_chart_stream(spark, tmp_path, data, check):
    job = TrackChartStream(spark, tmp_path / "job", data.tracks)
    check(job, "staged_plays", "stream_weekly_track_chart")


def test_contract_stream(spark, tmp_path, check):
    check(
        ContractMonitorStream(spark, tmp_path / "job"),
        "staged_plays",
        "stream_contract_monitor",
    )


def test_session_stream(spark, tmp_path, check):
    check(
        SessionStream(spark, tmp_path / "job"),
        "staged_plays",
        "stream_listening_sessions",
    )


def test_late_metadata_stream(spark, tmp_path, data, awkward_rows):
    tables = ["staged_plays", "track_responses"]
    records_by_landing_dir = {
        LandingDirectory(spark, tmp_path, name): shuffled(awkward_rows[name])
        for name in tables
    }
    source_df = union_plays_and_responses(
        *(landing_dir.stream for landing_dir in records_by_landing_dir)
    )
    job = LateMetadataStream(spark, tmp_path / "job", data.tracks)
    result_df = stream_in_three_batches(job, source_df, records_by_landing_dir)
    assert_matches_sql(result_df, data.folder, "stream_enrich_late_metadata")


def test_load_stream(spark, tmp_path, data, awkward_rows):
    landing_dir = LandingDirectory(spark, tmp_path, "play_pages")
    warehouse = data.warehouse(tmp_path / "job")
    sorted_pages = sorted(
        awkward_rows["play_pages"], key=lambda page: (page[2], page[0])
    )
    job = LoadStream(warehouse, data.responses)
    inserted_df = stream_in_three_batches(
        job, landing_dir.stream, {landing_dir: sorted_pages}
    )
    result_df = enrich_plays(inserted_df, warehouse.tracks.read(), "left")
    assert_matches_sql(result_df, data.folder, "streaming_load")


def test_late_arriving_play_merges_sessions_across_week_boundary(spark, tmp_path):
    landing_dir = LandingDirectory(spark, tmp_path, "staged_plays")
    job = SessionStream(spark, tmp_path / "job")
    landing_dir.deliver(
        [staged(1, "2024-12-29T23:40:00Z"), staged(1, "2024-12-30T00:40:00Z")]
    )
    assert job.catch_up(landing_dir.stream).count() == 2
    old_mtime = utc("2020-01-01T00:00:00").timestamp()
    os.utime(landing_dir.deliver([staged(2, "2024-12-30T00:10:00Z")]), (old_mtime,) * 2)
    merged_session = (1, utc("2024-12-29T23:40:00"), utc("2024-12-30T00:40:00"), 3)
    assert rows(job.catch_up(landing_dir.stream)) == [merged_session]


def test_windows_can_start_before_year_one(spark, tmp_path):
    landing_dir = LandingDirectory(spark, tmp_path, "fact_listening_history")
    job = RollingTimeStream(spark, tmp_path / "job")
    for second in (0, 1):
        landing_dir.deliver([(1, f"0001-01-01T00:00:0{second}Z", None, 5)])
        totals_df = job.catch_up(landing_dir.stream)
    assert rows(totals_df, "plays", "total_ms") == [(2, 10)] * 7


def test_stream_processes_facts_exactly_once_across_archiving_and_compaction(
    spark, tmp_path, warehouse
):
    days = ["2024-12-01", "2025-01-03"]
    job = DailyPlaysStream(spark, tmp_path / "job")

    def add_facts_with_old_mtime(listener_id):
        warehouse.add_facts(
            make_facts_df(
                spark, [(listener_id, f"{d}T00:00:00Z", "t", 1) for d in days]
            )
        )
        for file in Path(warehouse.facts.newest_folder()).rglob("*.parquet"):
            os.utime(file, (utc("2020-01-01").timestamp(),) * 2)

    def run_maintenance():
        archive_closed_weeks(warehouse, DEFAULT_AS_OF)
        warehouse.compact()
        for superseded_dir in (
            *warehouse.facts.superseded(),
            *warehouse.archive.superseded(),
        ):
            shutil.rmtree(superseded_dir)

    add_facts_with_old_mtime(1)
    for num_listeners in (2, 3):
        run_maintenance()
        add_facts_with_old_mtime(num_listeners)
        daily_plays_df = job.catch_up(warehouse.stream_history(job.path))
        assert rows(daily_plays_df, "plays") == [(num_listeners,)] * len(days)


def test_stream_history_raises_when_archiving_is_incomplete(
    spark, tmp_path, warehouse, interrupted
):
    warehouse.add_facts(make_facts_df(spark, [(1, "2024-12-01T00:00:00Z", "t", 1)]))
    with interrupted():
        archive_closed_weeks(warehouse, DEFAULT_AS_OF)
    with pytest.raises(ValueError, match="Finish archiving"):
        warehouse.stream_history(tmp_path / "job")


def test_backlog_is_processed_in_micro_batches_and_commits_are_merged(
    spark, tmp_path, configure, monkeypatch
):
    configure({BATCH_SIZE_SETTING: "1"})
    monkeypatch.setattr(commits, "MERGE_FACTOR", 2)
    landing_dir = LandingDirectory(spark, tmp_path, "fact_listening_history")
    for listener_id in range(4):
        landing_dir.deliver([(listener_id, "2025-01-03T00:00:00Z", "t", 1)])
    job = DailyPlaysStream(spark, tmp_path / "job")
    assert rows(job.catch_up(landing_dir.stream), "plays") == [(4,)]
    assert job.counts.last_commit().position == 3
    assert len(job.counts.read().inputFiles()) == 1
