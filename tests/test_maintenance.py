"""Tests for failure recovery and idempotency of table maintenance jobs."""

from datetime import date
from unittest.mock import patch

import pytest

from playledger import schemas
from playledger.analytics.queries import listening_streaks
from playledger.plain_sql import build_plain_sql
from playledger.plans import weekly
from playledger.plans.history import archive_closed_weeks, import_history
from playledger.plans.metadata import refresh_track_metadata, repair_missing_metadata
from playledger.plans.publish import publish_stats
from playledger.sources.dataset import DEFAULT_AS_OF
from playledger.sources.folders import ManagedFolder
from playledger.streaming.queries import compact_fact_table
from tests.support import (
    Stopped,
    assert_matches_sql,
    make_facts_df,
    make_df,
    make_response,
    make_responses_df,
    rows,
    sql_rows,
)

LAST_WEEK = date(2024, 12, 23)
THIS_WEEK = date(2024, 12, 30)
CLOSED_PERIOD_PLAY = (1, "2024-12-29T23:59:59Z", "t", 10)
OPEN_PERIOD_PLAY = (1, "2024-12-30T00:00:00Z", "t", 20)
INVALID_TIMESTAMP_PLAY = (1, "2024-02-30T00:00:00Z", "t", 40)
TRACK = ("t", "Dawn", "Zoé", "a1", "First", 7)


@pytest.fixture
def filled(spark, warehouse):
    warehouse.tracks.append(make_df(spark, [TRACK], schemas.TRACK))
    warehouse.add_facts(
        make_facts_df(
            spark, [CLOSED_PERIOD_PLAY, OPEN_PERIOD_PLAY, INVALID_TIMESTAMP_PLAY]
        )
    )
    return warehouse


def test_interrupted_archive_does_not_lose_or_duplicate_rows(
    spark, filled, interrupted
):
    with interrupted():
        archive_closed_weeks(filled, DEFAULT_AS_OF)
    assert filled.facts.read().count() == filled.history().count() == 3

    archive_closed_weeks(filled, DEFAULT_AS_OF)
    assert rows(filled.archive.read(), *schemas.HISTORY.names) == [CLOSED_PERIOD_PLAY]
    assert rows(filled.facts.read(), *schemas.HISTORY.names) == [
        INVALID_TIMESTAMP_PLAY,
        OPEN_PERIOD_PLAY,
    ]

    commit_before_rerun = filled.facts.last_commit()
    archive_closed_weeks(filled, DEFAULT_AS_OF)
    filled.add_facts(make_facts_df(spark, [CLOSED_PERIOD_PLAY]))
    assert filled.facts.last_commit() == commit_before_rerun


def test_archiving_preserves_query_results_cursors_and_report(
    spark, tmp_path, imported, awkward_data
):
    cursors = rows(imported.cursors())
    archive_closed_weeks(imported, DEFAULT_AS_OF)
    assert_matches_sql(
        listening_streaks(spark, imported.path), awkward_data, "listening_streaks"
    )
    report_df = publish_stats(imported, tmp_path / "report", DEFAULT_AS_OF)
    assert_matches_sql(report_df, awkward_data, "publish_stats")
    assert rows(imported.cursors()) == cursors


def test_registered_views_are_queryable_in_sql(spark, filled):
    filled.register_views()
    join_clause = "fact_listening_history JOIN dim_tracks USING (track_id)"
    assert rows(
        spark.sql(f"SELECT artist_name, count(*) FROM {join_clause} GROUP BY 1")
    ) == [("Zoé", 3)]


def test_metadata_refresh_is_atomic(spark, filled):
    responses_df = make_responses_df(
        spark, make_response(1, "t", popularity=None), make_response(2, "new")
    )
    with patch.object(ManagedFolder, "publish_as", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        refresh_track_metadata(filled, responses_df)
    assert rows(filled.tracks.read()) == [TRACK]

    refreshed_rows = rows(
        refresh_track_metadata(filled, responses_df), "track_id", "popularity", "action"
    )
    assert refreshed_rows == [("new", 7, "inserted"), ("t", None, "updated")]
    assert (
        rows(refresh_track_metadata(filled, responses_df), "action")
        == [("unchanged",)] * 2
    )


def test_metadata_repair_is_idempotent(spark, warehouse):
    warehouse.add_facts(make_facts_df(spark, [OPEN_PERIOD_PLAY]))
    responses_df = make_responses_df(
        spark, make_response(1, "t"), make_response(2, "t", status=404)
    )
    assert rows(repair_missing_metadata(warehouse, responses_df), "outcome") == [
        ("repaired",)
    ]
    assert rows(repair_missing_metadata(warehouse, responses_df)) == []


def test_weekly_counts_include_each_play_exactly_once(spark, tmp_path, filled):
    path = tmp_path / "counts"
    weekly.update_weekly_counts(filled, path)
    filled.add_facts(
        make_facts_df(spark, [OPEN_PERIOD_PLAY, (2, "2025-01-01T00:00:00Z", "t", None)])
    )
    filled.compact()
    for _ in range(2):
        counts = rows(weekly.update_weekly_counts(filled, path))
        assert counts == [(LAST_WEEK, "t", 1, 10), (THIS_WEEK, "t", 2, 20)]
    rewritten_partitions = [
        partition_dir.name for partition_dir in path.glob("commit=2/*/week_start=*")
    ]
    assert rewritten_partitions == [f"week_start={THIS_WEEK}"]


def test_chart_rebuild_overwrites_only_requested_weeks(spark, tmp_path, filled):
    path = tmp_path / "charts"
    weekly.rebuild_weekly_charts(filled, path)
    late_plays = [
        (1, "2024-12-24T00:00:00Z", "t", 1),
        (1, "2025-01-01T00:00:00Z", "t", 1),
    ]
    filled.add_facts(make_facts_df(spark, late_plays))
    charts_df = weekly.rebuild_weekly_charts(filled, path, [date(2024, 12, 25)])
    play_counts = rows(charts_df.where("chart = 'artists'"), "week_start", "plays")
    assert play_counts == [(LAST_WEEK, 2), (THIS_WEEK, 1)]


def test_import_deduplicates_to_smallest_row_per_new_key(spark, filled):
    plays = [
        (2, "x", None, 1),
        (2, "x", "b", 2),
        (2, "x", "a", None),
        (2, None, "a", 1),
    ]
    tracks = [
        ("u", None, "A", "a", "A", 1),
        ("u", "b", None, "z", "Z", 9),
        ("t", *"AAAA", 0),
    ]
    for _ in range(2):
        history_df = make_df(
            spark, 2 * [*plays, (*OPEN_PERIOD_PLAY[:2], "other", 1)], schemas.HISTORY
        )
        import_history(filled, history_df, make_df(spark, 2 * tracks, schemas.TRACK))
    stored_rows = rows(filled.history(), *schemas.HISTORY.names)
    assert stored_rows == [
        INVALID_TIMESTAMP_PLAY,
        CLOSED_PERIOD_PLAY,
        OPEN_PERIOD_PLAY,
        (2, "x", "a", None),
    ]
    assert rows(filled.tracks.read()) == [TRACK, ("u", "b", None, "z", "Z", 9)]


def test_compaction_writes_one_file_per_date_and_preserves_plays(spark, small_data):
    expected_sql = f"""
        SELECT play_date, count(*), count(DISTINCT listener_id),
            coalesce(sum(duration_ms), 0)::BIGINT, count(*) AS streamed_plays
        FROM ({build_plain_sql("append_facts")}) GROUP BY play_date
    """
    partition_stats = rows(compact_fact_table(spark, small_data))
    assert [row[:5] for row in partition_stats] == sql_rows(small_data, expected_sql)
    assert max(files_before for *_, files_before, _ in partition_stats) > 1
    assert {files_after for *_, files_after in partition_stats} == {1}
