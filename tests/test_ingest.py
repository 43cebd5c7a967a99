"""Tests for the ingest job's filtering, reporting and failure recovery, using synthetic pages."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from playledger.operators.cursor import compute_high_watermark
from playledger.plans.history import archive_closed_weeks
from playledger.plans.ingest import (
    LoadMode,
    RejectedPagesError,
    backfill_late_plays,
    ingest,
)
from playledger.plans.metadata import get_lookup_queue
from playledger.plans.queries import incremental_load, strict_page_load
from playledger.sources.dataset import Dataset
from tests.support import (
    make_facts_df,
    item,
    make_page,
    make_pages_df,
    make_response,
    make_responses_df,
    rows,
    utc,
    write_dataset,
)

CURSOR = "2025-01-03T10:00:00.500Z"
LATE = "2025-01-03T10:00:00Z"
SAME_MILLISECOND = "2025-01-03T10:00:00.500999Z"
NEW = "2025-01-03T10:00:00.501Z"


@pytest.fixture(params=["live", "archived"])
def started(spark, warehouse, request):
    """Return a warehouse seeded with one fact for listener 1 at ``CURSOR``."""
    warehouse.add_facts(make_facts_df(spark, [(1, CURSOR, "stored", 1)]))
    warehouse.update_cursors()
    if request.param == "archived":
        archive_closed_weeks(warehouse, utc("2025-02-01"))
    return warehouse


@pytest.fixture
def polls(spark):
    return make_pages_df(
        spark,
        make_page(2, item(NEW, "loser"), item(CURSOR, "other")),
        make_page(
            1,
            item(NEW, "winner"),
            item(SAME_MILLISECOND, "unknown"),
            item(LATE, "late"),
        ),
        make_page(3, item("2025-01-04T00:00:00Z", "refused"), item(NEW, duration_ms=0)),
        make_page(4, item(LATE, "unusable"), listener_id=2),
    )


@pytest.fixture
def answers(spark):
    track_ids = ["winner", "loser", "late", "refused", "other"]
    usable_responses = [
        make_response(n, track_id) for n, track_id in enumerate(track_ids)
    ]
    return make_responses_df(
        spark, *usable_responses, make_response(9, "unusable", artists=[])
    )


def assert_loaded(warehouse):
    facts = rows(warehouse.history(), "listener_id", "played_at", "track_id")
    assert facts == [(1, CURSOR, "stored"), (1, NEW, "winner"), (2, LATE, "unusable")]
    assert rows(warehouse.tracks.read(), "track_id") == [("loser",), ("winner",)]
    assert rows(warehouse.rejected_pages.read(), "page_id", "verdict") == [
        (3, "rejected")
    ]
    assert rows(warehouse.unusable_documents.read(), "response_id") == [(9,)]
    queued_tracks = rows(warehouse.lookup_queue.read(), "track_id")
    assert queued_tracks == [("loser",), ("unusable",), ("winner",)]
    assert rows(warehouse.stored_cursors.read()) == [
        (1, 1_735_898_400_501),
        (2, 1_735_898_400_000),
    ]


def get_commit_numbers(warehouse):
    return [table.last_commit().number for table in warehouse.tables]


def test_ingest_loads_plays_after_cursor_and_is_idempotent(started, polls, answers):
    ingest(started, polls, answers)
    assert_loaded(started)
    commits_before = get_commit_numbers(started)
    ingest(started, polls, answers)
    assert get_commit_numbers(started) == commits_before


def test_ingest_recovers_from_crash_after_each_commit(
    started, polls, answers, interrupted
):
    for _write in ("refusals and work list", "tracks", "facts", "cursors"):
        with interrupted():
            ingest(started, polls, answers)
        assert rows(started.cursors()) == rows(
            compute_high_watermark(started.history())
        )
    assert_loaded(started)


def test_backfill_loads_late_plays_without_advancing_cursor(started, polls, answers):
    cursors_before = rows(started.cursors())
    backfilled_df = backfill_late_plays(started, polls, answers)
    assert rows(backfilled_df, "played_at", "behind_ms", "has_metadata") == [
        (SAME_MILLISECOND, 0, False),
        (LATE, 500, True),
    ]
    assert rows(started.cursors()) == cursors_before
    assert rows(backfill_late_plays(started, polls, answers)) == []


def test_initial_load_keeps_only_latest_fifty_plays_and_their_tracks(spark, warehouse):
    plays = [
        item(f"2025-01-03T10:{minute:02}:00Z", f"t{minute}") for minute in range(52)
    ]
    pages_df = make_pages_df(
        spark, make_page(1, *plays[:30]), make_page(2, *plays[20:])
    )
    ingest(
        warehouse,
        pages_df,
        make_responses_df(spark, make_response(1, "t1"), make_response(2, "t2")),
        LoadMode.FIRST,
    )
    assert rows(warehouse.facts.read(), "played_at") == [
        (p["played_at"],) for p in plays[2:]
    ]
    assert rows(warehouse.tracks.read(), "track_id") == [("t2",)]


def test_loads_plays_at_min_and_max_dates(spark, started):
    timestamps = ["0001-01-01T00:00:00Z", "9999-12-31T23:59:59.999999Z"]
    for mode, listener_id in ((LoadMode.NEW, 2), (LoadMode.ALL, 1)):
        pages_df = make_pages_df(
            spark, make_page(1, *map(item, timestamps), listener_id=listener_id)
        )
        inserted_df = ingest(started, pages_df, make_responses_df(spark), mode).facts
        assert rows(inserted_df, "played_at", "play_date") == [
            (timestamps[0], date.min),
            (timestamps[1], date.max),
        ]


def test_empty_input_creates_tables_without_committing(spark, warehouse):
    ingest(warehouse, make_pages_df(spark, make_page(1)), make_responses_df(spark))
    assert warehouse.facts.exists() and warehouse.tracks.exists()
    assert not any(get_commit_numbers(warehouse))


def test_high_watermark_is_null_without_warehouse(spark, warehouse):
    assert rows(
        compute_high_watermark(
            warehouse.facts.read(), make_pages_df(spark, make_page(1))
        )
    ) == [(1, None)]


def test_incremental_load_is_same_for_warehouse_and_export(
    spark, imported, awkward_data
):
    dataset = Dataset(spark, awkward_data)
    inserted_df = ingest(imported, dataset.pages(), dataset.responses()).facts.drop(
        "play_date"
    )
    assert (
        rows(inserted_df)
        == rows(incremental_load(spark, awkward_data), *inserted_df.columns)
        != []
    )


def test_year_old_play_does_not_trigger_scan_of_intervening_partitions(
    spark, warehouse
):
    warehouse.add_facts(make_facts_df(spark, [(1, CURSOR, "t1", 1)]))
    warehouse.update_cursors()
    # Corrupt the existing files so that any attempt to read them fails.
    for file in Path(warehouse.facts.path).rglob("*.parquet"):
        file.write_text("damaged")
    old_ts = "2024-01-03T00:00:00Z"
    new_ts = "2025-01-04T00:00:00Z"
    for mode, expected in ((LoadMode.NEW, new_ts), (LoadMode.LATE, old_ts)):
        pages_df = make_pages_df(spark, make_page(1, item(new_ts), item(old_ts)))
        inserted_df = ingest(warehouse, pages_df, make_responses_df(spark), mode).facts
        assert rows(inserted_df, "played_at") == [(expected,)]


def test_cursors_catch_up_after_superseded_commits_are_deleted(spark, warehouse):
    warehouse.add_facts(
        make_facts_df(spark, [(1, LATE, "t1", 1), (2, "never", "t1", 1)])
    )
    warehouse.update_cursors()
    warehouse.add_facts(make_facts_df(spark, [(1, NEW, "t1", 1)]))
    warehouse.facts.compact()
    for folder in warehouse.facts.superseded():
        shutil.rmtree(folder)
    assert rows(warehouse.cursors()) == [(1, 1_735_898_400_501), (2, None)]


def test_track_stays_pending_in_lookup_queue_until_cached(spark, warehouse):
    pages_df = make_pages_df(
        spark, make_page(1, item(LATE, "slow"), item(CURSOR, "slow"), item(NEW, ""))
    )
    rate_limited_df = make_responses_df(spark, make_response(1, "slow", status=429))
    for _ in range(2):
        ingest(warehouse, pages_df, rate_limited_df)
    columns = ["track_id", "plays", "pending", "last_status"]
    queued_tracks = rows(get_lookup_queue(warehouse, rate_limited_df), *columns)
    assert queued_tracks == [("", 1, True, None), ("slow", 2, True, 429)]

    with_retry_df = rate_limited_df.union(
        make_responses_df(spark, make_response(2, "slow"))
    )
    ingest(
        warehouse,
        make_pages_df(spark, make_page(2, item("2025-01-04T00:00:00Z", "slow"))),
        with_retry_df,
    )
    queued_tracks = rows(get_lookup_queue(warehouse, with_retry_df), *columns)
    assert queued_tracks == [("", 1, True, None), ("slow", 2, False, 200)]


def test_strict_load_reports_rejected_pages_and_writes_nothing(
    warehouse, polls, answers
):
    with pytest.raises(RejectedPagesError, match=r"3 \(rejected\)") as exc_info:
        ingest(warehouse, polls, answers, strict=True)
    assert rows(exc_info.value.pages, "page_id", "invalid_plays") == [(3, 1)]
    assert not Path(warehouse.path).exists()


def test_strict_load_log_handles_null_keys_and_duplicate_rows(spark, tmp_path):
    valid_page = make_page(1, item(NEW, "fresh"))
    folder = write_dataset(
        tmp_path,
        fact_listening_history=[
            *2 * [(1, LATE, "fresh", 1)],
            (1, CURSOR, "twice", 1),
            (1, None, None, None),
            (None, LATE, "twice", 1),
            (9, LATE, "twice", 1),
        ],
        dim_tracks=[
            (track_id, None, None, None, None, None)
            for track_id in ("twice", "twice", None)
        ],
        play_pages=[
            valid_page,
            valid_page,
            make_page(2, item(NEW, duration_ms=0), listener_id=2),
            make_page(3, listener_id=None),
            make_page(None, fetched_at="2025-01-04T18:00:00"),
        ],
        track_responses=[make_response(1, "fresh")],
    )
    # A null listener ID is reported as 0, with all counts set to zero.
    assert rows(strict_page_load(spark, folder)) == [
        (1, 0, False, 0, 0, 0, 0),
        (1, 1, False, 2, 0, 5, 2),
        (1, 2, False, 1, 1, 0, 0),
        (2, 0, True, 0, 0, 0, 0),
        (2, 1, True, 2, 0, 6, 5),
        (2, 2, True, 0, 0, 0, 0),
        (3, 0, True, 0, 0, 0, 0),
        (3, 1, True, 1, 0, 6, 5),
        (3, 2, True, 0, 0, 0, 0),
    ]
