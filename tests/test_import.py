"""Tests for history import deduplication and performance, using synthetic exports."""

import random
from datetime import date, timedelta

import pytest

from playledger import schemas
from playledger.plans import queries
from playledger.plans.history import import_history
from playledger.sources.dataset import Dataset
from tests.support import (
    assert_matches_sql,
    make_df,
    rows,
    shuffles,
    task_metrics,
    write_dataset,
)

DATE_COUNT = 41
NOON = "2025-01-03T12:00:00Z"


@pytest.fixture
def export(spark, tmp_path):
    """Build a dataset with enough dates to trigger Spark's parallel partition discovery."""
    rng = random.Random(6)
    days = [date(2024, 11, 1) + timedelta(days=offset) for offset in range(DATE_COUNT)]
    facts = [
        (
            listener_id,
            f"{day}T10:00:00.{rng.randrange(10**6)}Z",
            rng.randbytes(11).hex(),
            1,
        )
        for day in days
        for listener_id in range(200)
    ]
    return Dataset(spark, write_dataset(tmp_path, fact_listening_history=facts))


def test_deduplication_keeps_smallest_row_with_nulls_last(spark, warehouse):
    expected = [(1, NOON, "a", None), (1, "never", None, None), (2, NOON, "", -1)]
    duplicates = [
        (1, NOON, None, 1),
        (1, NOON, "b", 1),
        (2, NOON, "", None),
        (2, NOON, "", 0),
    ]
    null_key_rows = [(None, NOON, "a", 1), (1, None, "a", 1)]
    track = ("a", "Zenith", None, "a2", None, 9)
    tracks = [
        ("a", "dawn", "Ada", "a1", "First", 1),
        ("a", *5 * [None]),
        (None, *track[1:]),
        track,
    ]
    plays_df = make_df(
        spark, 2 * (duplicates + null_key_rows + expected), schemas.HISTORY
    )
    import_history(warehouse, plays_df, make_df(spark, 2 * tracks, schemas.TRACK))

    day = date(2025, 1, 3)
    assert rows(warehouse.facts.read(), *schemas.HISTORY.names) == expected
    assert rows(warehouse.facts.read(), "play_date") == [(None,), (day,), (day,)]
    assert rows(warehouse.tracks.read()) == [track]
    assert rows(warehouse.stored_cursors.read()) == [
        (1, 1_735_905_600_000),
        (2, 1_735_905_600_000),
    ]


def test_deduplication_and_write_have_similar_shuffle_size(spark, warehouse, export):
    with shuffles(spark, in_bytes=True) as stages:
        import_history(warehouse, export.facts(), export.tracks())
    *_, second_largest, largest = sorted(map(sum, stages))
    assert largest < 1.2 * second_largest


def test_reading_result_does_not_repeat_partition_discovery(spark, export):
    with task_metrics(spark) as stages:
        imported_df = queries.import_history(spark, export.folder)
        assert_matches_sql(imported_df, export.folder, "import_history")
    # A listing runs one task per date. Allow one to read the facts back and one for the cursors.
    assert sum(len(tasks) == DATE_COUNT for tasks in stages) <= 2
