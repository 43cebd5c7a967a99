"""Tests for charts and report publishing."""

import json
from pathlib import Path
from unittest.mock import patch

import pytest

from playledger import schemas
from playledger.operators.charts import build_top_chart
from playledger.operators.facts import (
    filter_iso_week,
    filter_rolling_window,
    total_listening_time,
)
from playledger.plain_sql import build_plain_sql
from playledger.plans.publish import publish_stats, publish_week, report_table
from playledger.plans.queries import write_stats
from playledger.sources.folders import ManagedFolder
from tests.support import Stopped, make_facts_df, make_df, rows, run_sql, utc

AS_OF = utc("2025-01-05T12:00:00")


def read_published_lines(report_dir):
    """Read the report's JSON lines through the current.json pointer, as a front end would."""
    files = Path(
        report_dir, json.loads((report_dir / "current.json").read_text())["folder"]
    ).glob("*.json")
    return [
        line for file in files for line in file.read_text(encoding="utf-8").splitlines()
    ]


def test_rolling_window_has_inclusive_start_and_no_upper_bound(spark):
    timestamps = [
        "2024-12-29T11:59:59.999999Z",
        "2024-12-29T12:00:00Z",
        "2999-01-01T00:00:00Z",
        "never",
    ]
    facts_df = make_facts_df(spark, [(1, ts, "t", 1) for ts in timestamps])
    assert rows(filter_rolling_window(facts_df, AS_OF), "played_at") == [
        (timestamps[1],),
        (timestamps[2],),
    ]


def test_iso_week_spans_monday_to_monday_across_year_boundary(spark):
    timestamps = ["2024-12-29T23:59:59", "2024-12-30T00:00:00", "2025-01-05T23:59:59"]
    facts_df = make_facts_df(
        spark, [(1, f"{ts}Z", "t", 1) for ts in [*timestamps, "2025-01-06T00:00:00"]]
    )
    assert rows(filter_iso_week(facts_df, AS_OF), "played_ts") == [
        (utc(timestamps[1]),),
        (utc(timestamps[2]),),
    ]


def test_chart_groups_by_name_and_breaks_ties_by_code_point_with_nulls_last(spark):
    artist_names = [None, "😀", "～", "a", "Z", "twice", "twice"]
    tracks = [
        (f"t{n}", "Dawn", name, f"a{n}", "First", 0)
        for n, name in enumerate(artist_names)
    ]
    facts_df = make_facts_df(
        spark, [(n, "2025-01-03T12:00:00Z", f"t{n}", 1) for n in range(9)]
    )
    chart_df = build_top_chart(
        facts_df, make_df(spark, tracks, schemas.TRACK), "artists"
    )
    assert rows(chart_df) == [
        (1, "twice", 2),
        (2, "Z", 1),
        (3, "a", 1),
        (4, "～", 1),
        (5, "😀", 1),
    ]


def test_publish_preserves_field_order_and_nulls_and_replaces_previous_report(
    spark, tmp_path, warehouse
):
    warehouse.tracks.append(
        make_df(spark, [("t", None, "Zoé", "a", "First", 0)], schemas.TRACK)
    )
    plays = [(1, "2025-01-03T12:00:00Z", "t", 60_000), (1, "never", None, 3_600_000)]
    warehouse.add_facts(make_facts_df(spark, plays))
    report_dir = tmp_path / "report"
    publish_stats(warehouse, report_dir, AS_OF)
    assert read_published_lines(report_dir) == [
        '{"listener_id":1,"last_updated":"2025-01-05T12:00:00.000000",'
        '"total_listening_time":"1h 1m",'
        '"top_artists_weekly":[{"artist_name":"Zoé","plays":1}],'
        '"top_tracks_weekly":[{"track_name":null,"artist_name":"Zoé","plays":1}],'
        '"top_albums_weekly":[{"album_name":"First","artist_name":"Zoé","plays":1}]}'
    ]
    publish_stats(warehouse, report_dir, utc("2025-02-01T00:00:00"))
    current_rows = rows(report_table(spark, report_dir).read())
    assert current_rows == [(1, "2025-02-01T00:00:00.000000", "1h 1m", [], [], [])]


def test_publish_is_skipped_when_warehouse_is_missing(tmp_path, warehouse):
    assert publish_stats(warehouse, tmp_path / "report", AS_OF) is None
    assert publish_week(warehouse, tmp_path / "report", AS_OF) is None
    assert list(tmp_path.iterdir()) == []


def test_stats_documents_round_trip_through_json(spark, awkward_data):
    actual = {
        listener_id: json.loads(text)
        for listener_id, text in write_stats(spark, awkward_data).collect()
    }
    expected = run_sql(awkward_data, build_plain_sql("stats_document")).to_pylist()
    assert actual == {document["listener_id"]: document for document in expected}


def test_failed_publish_leaves_pointer_at_last_complete_report(
    spark, tmp_path, warehouse
):
    warehouse.add_facts(make_facts_df(spark, [(1, "never", None, 1)]))
    report_dir = tmp_path / "report"
    publish_stats(warehouse, report_dir, utc("2025-01-01"))
    publish_stats(warehouse, report_dir, utc("2025-01-02"))
    with patch.object(ManagedFolder, "publish_as", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        publish_stats(warehouse, report_dir, utc("2025-01-03"))
    assert [
        json.loads(line)["last_updated"][:10]
        for line in read_published_lines(report_dir)
    ] == ["2025-01-02"]


def test_report_handles_overflowing_and_negative_durations(spark, tmp_path, warehouse):
    plays = [(1, "a", None, 2**63 - 1), (1, "b", None, 60_000), (2, "a", None, -1)]
    warehouse.add_facts(make_facts_df(spark, plays))
    expected_label = "2562047788015h 13m"
    report_df = publish_stats(warehouse, tmp_path / "report", AS_OF)
    assert rows(report_df, "listener_id", "total_listening_time") == [
        (1, expected_label),
        (2, "-1h 59m"),
    ]
    totals = rows(total_listening_time(warehouse.history()))
    assert totals == [
        (None, None, expected_label),
        (1, None, expected_label),
        (2, -1, "-1h 59m"),
    ]
