"""Edge-case tests for the analytics, using small synthetic inputs and hand-computed results."""

from datetime import date

import pytest

from playledger import schemas
from playledger.analytics import catalog, flow, habits, lookups, polls, quality, tastes
from playledger.sources.dataset import Dataset
from tests.support import (
    make_facts_df,
    make_df,
    item,
    make_page,
    make_pages_df,
    make_response,
    make_responses_df,
    rows,
    utc,
)

DEC_16, DEC_23, DEC_30 = (date(2024, 12, day) for day in (16, 23, 30))


def make_play_fact(time, track_id="t1", duration_ms=60_000, listener_id=1):
    """Build a play fact row for a day and time in December 2024, such as ``30T10:00:00``."""
    return listener_id, spelled(time), track_id, duration_ms


def spelled(time):
    return f"2024-12-{time}Z"


def december_timestamp(time):
    return utc(f"2024-12-{time}")


def answer(response_id, track_id, time, status=200, **fields):
    return make_response(response_id, track_id, f"2024-12-{time}", status, **fields)


def poll(page_id, *items, **options):
    """Build a page, using ``page_id`` as the minute of its ``fetched_at`` timestamp."""
    return make_page(
        page_id, *items, fetched_at=f"2024-12-31T00:{page_id:02}:00", **options
    )


@pytest.fixture
def tracks(spark):
    metadata = [
        ("t1", "Ann", "a1", 10),
        ("t2", "Bo", "a2", 40),
        ("t3", "Cy", None, None),
    ]
    track_rows = [
        (track_id, "Dawn", name, artist_id, "First", popularity)
        for track_id, name, artist_id, popularity in metadata
    ]
    return make_df(spark, track_rows, schemas.TRACK)


def test_replayed_runs_advance_cursor_unless_page_is_rejected(spark):
    stored_ts, newer_ts, newest_ts = (
        spelled(f"30T10:00:0{second}") for second in (0, 1, 2)
    )
    pages_df = make_pages_df(
        spark,
        poll(1, item(newest_ts), item(newer_ts, duration_ms=0)),
        poll(2, item(stored_ts), item(newer_ts), item(newer_ts)),
        poll(3, item(spelled("30T10:00:01.000999"))),
    )
    initial_cursor_ms = 1_735_552_800_000
    assert rows(
        polls.replay_scheduled_runs(
            pages_df, make_facts_df(spark, [make_play_fact("30T10:00:00")])
        )
    ) == [
        (1, 1, initial_cursor_ms, "rejected", 0, 1),
        (2, 1, initial_cursor_ms, "loaded", 1, 2),
        (3, 1, initial_cursor_ms + 1_000, "nothing_new", 0, 2),
    ]


def test_overflow_gap_requires_full_page_without_history_overlap(spark):
    def make_items(hour, count):
        return [item(spelled(f"30T{hour}:{minute:02}:00")) for minute in range(count)]

    pages_df = make_pages_df(
        spark,
        poll(1, *make_items(10, 50)),
        poll(2, *make_items(11, 49)),
        poll(3, *make_items(12, 49), None),
        poll(4, *make_items(12, 50), listener_id=2),
    )
    gaps_df = polls.page_overflow_gaps(
        pages_df, make_facts_df(spark, [make_play_fact("30T10:00:00")])
    )
    assert rows(gaps_df) == [
        (
            3,
            1,
            december_timestamp("30T11:48:00"),
            december_timestamp("30T12:00:00"),
            720_000,
        )
    ]


def test_listener_is_stalled_until_page_is_accepted(spark):
    valid = item(spelled("30T10:00:00"))
    invalid = item(None)
    pages_df = make_pages_df(
        spark,
        *(
            poll(1, invalid),
            poll(2, valid),
            poll(3, valid, invalid),
            poll(3, valid, invalid),
            poll(4, invalid),
        ),
        *(
            poll(5, invalid, listener_id=2),
            poll(6, listener_id=2),
            poll(7, invalid, listener_id=3),
        ),
    )
    assert rows(polls.stalled_listeners(pages_df)) == [
        (1, december_timestamp("31T00:02:00"), december_timestamp("31T00:03:00"), 2, 1),
        (3, None, december_timestamp("31T00:07:00"), 1, 0),
    ]


def test_reconciliation_classifies_stored_conflicting_missed_and_pending_plays(
    spark, warehouse
):
    warehouse.add_facts(
        make_facts_df(spark, [make_play_fact("30T10:00:00", duration_ms=180_000)])
    )
    earlier_ts, stored_ts, later_ts = map(
        spelled, ("01T00:00:00", "30T10:00:00", "30T10:00:00.001")
    )
    pages_df = make_pages_df(
        spark,
        poll(1, item(earlier_ts), item(stored_ts), item(stored_ts, "t2")),
        poll(2, item(stored_ts), item(later_ts), item(None)),
    )
    reconciled_df = polls.reconcile_pages_with_facts(pages_df, warehouse)
    assert rows(
        reconciled_df, "status", "played_at", "track_id", "pages", "loadable"
    ) == [
        ("conflict", stored_ts, "t2", 1, True),
        ("missed", earlier_ts, "t1", 1, True),
        ("pending", later_ts, "t1", 1, False),
        ("stored", stored_ts, "t1", 2, True),
    ]


def test_lookup_outcomes_are_split_at_utc_midnight(spark):
    error_responses = [
        answer(status, "t1", "30T23:59:59.999999", status) for status in (404, 429, 503)
    ]
    midnight_responses = [
        answer(1, "t1", "31T00:00:00"),
        answer(2, "t1", "31T00:00:00", artists=[]),
    ]
    daily_df = lookups.lookup_outcomes_daily(
        make_responses_df(spark, *error_responses, *midnight_responses)
    )
    assert rows(daily_df) == [
        (DEC_30, 3, 1, 1, 1, 0, 0),
        (date(2024, 12, 31), 2, 0, 0, 0, 1, 1),
    ]


def test_success_days_after_failure_counts_as_new_lookup(spark):
    responses_df = make_responses_df(
        spark,
        answer(1, "abandoned", "01T10:00:00", 429),
        answer(2, "abandoned", "01T10:00:02", 503),
        answer(3, "abandoned", "20T10:00:00", 503),
        answer(4, "abandoned", "20T10:05:00"),
        answer(5, "forgotten", "01T10:00:00", 500),
        answer(6, "prompt", "01T10:00:00", 404),
        answer(7, "recent", "20T10:01:00", 500),
    )
    assert rows(
        lookups.lookup_retry_audit(
            responses_df, make_df(spark, [], schemas.RETRY_HEADER)
        )
    ) == [
        (
            "abandoned",
            1,
            december_timestamp("01T10:00:00"),
            2,
            1,
            2_000,
            "gave_up",
            None,
            0,
        ),
        (
            "abandoned",
            2,
            december_timestamp("20T10:00:00"),
            2,
            0,
            300_000,
            "found",
            None,
            0,
        ),
        (
            "forgotten",
            1,
            december_timestamp("01T10:00:00"),
            1,
            0,
            0,
            "gave_up",
            None,
            0,
        ),
        (
            "recent",
            1,
            december_timestamp("20T10:01:00"),
            1,
            0,
            0,
            "unanswered",
            None,
            0,
        ),
    ]


def test_retry_after_counts_as_ignored_only_for_early_retries(spark):
    cases = [
        ("exact", "002", "01T10:00:02"),
        ("hasty", "2", "01T10:00:01.999999"),
        ("later", "86400", "01T12:00:00"),
        ("padded", " 9", "01T10:00:01"),
    ]
    rate_limited = [
        answer(n, track_id, "01T10:00:00", 429)
        for n, (track_id, _, _) in enumerate(cases)
    ]
    retries = [
        answer(n, track_id, time) for n, (track_id, _, time) in enumerate(cases, 10)
    ]
    headers = [(n, header) for n, (_, header, _) in enumerate(cases)] + [(99, "5")]
    audit_df = lookups.lookup_retry_audit(
        make_responses_df(spark, *rate_limited, *retries),
        make_df(spark, headers, schemas.RETRY_HEADER),
    )
    assert rows(
        audit_df, "track_id", "outcome", "longest_asked_s", "waits_ignored"
    ) == [
        ("exact", "found", 2, 0),
        ("hasty", "found", 2, 1),
        ("later", "gave_up", 86_400, 1),
        ("padded", "found", None, 0),
    ]


def test_dataset_retry_headers_are_optional(spark, tmp_path):
    headers_df = Dataset(spark, str(tmp_path)).retry_headers()
    assert (headers_df.schema, headers_df.collect()) == (schemas.RETRY_HEADER, [])


def test_equivalent_timestamps_after_the_first_count_as_duplicates(spark):
    duplicate_plays = [
        make_play_fact("30T10:00:00", "t1", 5),
        make_play_fact("30T10:00:00.0", None, 7),
    ]
    distinct_plays = [
        make_play_fact("30T10:00:00.000001"),
        make_play_fact("30T10:00:00", listener_id=2),
    ]
    assert rows(
        quality.duplicate_instant_audit(
            make_facts_df(spark, duplicate_plays + distinct_plays)
        )
    ) == [
        (
            1,
            december_timestamp("30T10:00:00"),
            [spelled("30T10:00:00.0"), spelled("30T10:00:00")],
            1,
            5,
        )
    ]


def test_coverage_counts_null_and_uncached_tracks_as_unmatched(spark, tracks):
    plays = [
        make_play_fact("29T23:59:59"),
        make_play_fact("30T00:00:00"),
        make_play_fact("30T00:00:01", "new", 5),
        make_play_fact("30T00:00:02", "new", None, listener_id=2),
        make_play_fact("30T00:00:03", None, 7),
        (1, "never", "new", 9),
    ]
    assert rows(
        quality.metadata_coverage_weekly(make_facts_df(spark, plays), tracks)
    ) == [
        (None, 1, 1, 1, 1, 9, 0.0),
        (DEC_23, 1, 0, 0, 0, 0, 1.0),
        (DEC_30, 4, 3, 1, 2, 12, 0.25),
    ]


def test_artist_name_conflicts_use_exact_match_and_ignore_nulls(spark):
    credits = [
        *2 * [("Ann", "a1")],
        ("Ann", "a2"),
        ("ann", "a2"),
        ("Bo", "a3"),
        (None, "a3"),
    ]
    track_rows = [
        (f"t{n}", "Dawn", *credit, "First", 0) for n, credit in enumerate(credits)
    ]
    facts_df = make_facts_df(
        spark, [make_play_fact("30T10:00:00", "t1"), (1, "never", "t0", None)]
    )
    assert rows(
        quality.artist_name_conflicts(
            facts_df, make_df(spark, track_rows, schemas.TRACK)
        )
    ) == [
        ("a1", "Ann", 2, 1, 2, 2),
        ("a2", "Ann", 2, 2, 1, 0),
        ("a2", "ann", 1, 2, 1, 0),
    ]


def test_rollup_counts_distinct_tracks_at_each_level(spark):
    plays = [
        make_play_fact("29T23:59:59", "t1", 1),
        make_play_fact("30T00:00:00", "t1", 2),
    ]
    plays += [make_play_fact("30T01:00:00", None, None), (2, "never", "t2", 4)]
    assert rows(habits.listening_time_rollup(make_facts_df(spark, plays))) == [
        ("all", None, None, None, 3, 3, 1),
        ("day", 1, DEC_23, date(2024, 12, 29), 1, 1, 1),
        ("day", 1, DEC_30, DEC_30, 2, 2, 1),
        ("listener", 1, None, None, 3, 3, 1),
        ("week", 1, DEC_23, None, 1, 1, 1),
        ("week", 1, DEC_30, None, 2, 2, 1),
    ]


def test_play_is_truncated_by_next_play_across_week_boundary(spark):
    plays = [
        make_play_fact("29T23:59:50"),
        make_play_fact("30T00:00:00"),
        make_play_fact("30T00:01:00", duration_ms=None),
    ]
    assert rows(habits.time_heard_weekly(make_facts_df(spark, plays))) == [
        (1, DEC_23, 1, 60_000, 10_000, 1),
        (1, DEC_30, 2, 60_000, 60_000, 0),
    ]


def test_listening_clock_groups_by_iso_weekday_and_hour(spark):
    plays = [
        make_play_fact(time)
        for time in ("23T00:00:00", "29T23:59:59", "30T00:59:59", "30T01:00:00")
    ]
    assert rows(habits.listening_clock(make_facts_df(spark, plays))) == [
        (1, 1, 0, 2, 120_000, 0.5),
        (1, 1, 1, 1, 60_000, 0.25),
        (1, 7, 23, 1, 60_000, 0.25),
    ]


def test_longest_streak_breaks_ties_by_earliest_start(spark):
    plays = [make_play_fact(f"{day}T12:00:00") for day in (10, 11, 13, 14, 16)] + [
        make_play_fact("10T13:00:00")
    ]
    streaks_df = habits.listening_streaks(make_facts_df(spark, plays))
    assert rows(streaks_df) == [(1, 5, 3, 2, date(2024, 12, 10), DEC_16, 1)]


def test_listener_returning_after_gap_keeps_original_cohort(spark):
    active_days = {1: (16, 17, 30), 2: (22,), 3: (23,)}
    plays = [
        make_play_fact(f"{day}T00:00:00", listener_id=listener_id)
        for listener_id in active_days
        for day in active_days[listener_id]
    ]
    assert rows(habits.listener_retention(make_facts_df(spark, plays))) == [
        (DEC_16, 0, 2, 2, 1.0),
        (DEC_16, 2, 2, 1, 0.5),
        (DEC_23, 0, 1, 1, 1.0),
    ]


def test_rolling_chart_includes_play_for_next_seven_days(spark, tracks):
    facts_df = make_facts_df(
        spark,
        [make_play_fact("10T00:00:00", "t2"), make_play_fact("16T23:59:59", "t1")],
    )
    chart_rows = rows(
        tastes.rolling_artist_chart(facts_df, tracks),
        "chart_date",
        "rank",
        "artist_name",
    )
    assert [(chart_date.day, rank, name) for chart_date, rank, name in chart_rows] == [
        *((day, 1, "Bo") for day in range(11, 17)),
        *((17, 1, "Ann"), (17, 2, "Bo")),
        *((day, 1, "Ann") for day in range(18, 24)),
    ]


def test_chart_movers_take_previous_rank_only_from_preceding_week(spark, tracks):
    track_by_day = {"02": "t1", "03": "t1", "04": "t2", "09": "t2", "23": "t2"}
    facts_df = make_facts_df(
        spark,
        [
            make_play_fact(f"{day}T00:00:00", track_id)
            for day, track_id in track_by_day.items()
        ],
    )
    assert rows(tastes.weekly_chart_movers(facts_df, tracks, k=1)) == [
        (1, date(2024, 12, 2), 1, "Ann", 2, None, 0, 1),
        (1, date(2024, 12, 9), 1, "Bo", 1, 2, 1, 1),
        (1, DEC_23, 1, "Bo", 1, None, 0, 2),
    ]


def test_artist_counts_as_new_throughout_first_week(spark, tracks):
    track_by_day = {"16": "t1", "22": "t1", "23": "t3", "30": "t1", "31": "t2"}
    facts_df = make_facts_df(
        spark,
        [
            make_play_fact(f"{day}T00:00:00", track_id)
            for day, track_id in track_by_day.items()
        ],
    )
    discovery_df = tastes.artist_discovery_weekly(facts_df, tracks)
    assert rows(discovery_df) == [(1, DEC_16, 2, 1, 1, 2), (1, DEC_30, 2, 2, 1, 1)]


def test_listeners_with_equal_popularity_share_percentile_rank(spark, tracks):
    track_numbers = {1: "112", 2: "12", 3: "213", 4: "3"}
    plays = [
        (listener_id, str(n), f"t{digit}", 1)
        for listener_id in track_numbers
        for n, digit in enumerate(track_numbers[listener_id])
    ]
    assert rows(tastes.popularity_profile(make_facts_df(spark, plays), tracks)) == [
        (1, 3, 20.0, 10.0, 0.0),
        (2, 2, 25.0, 25.0, 1 / 3),
        (3, 2, 25.0, 25.0, 1 / 3),
    ]


def test_reverted_metadata_creates_new_version(spark):
    responses_df = make_responses_df(
        spark,
        answer(1, "t1", "01T00:00:00"),
        answer(2, "t1", "02T00:00:00", artists=[]),
        answer(3, "t1", "03T00:00:00"),
        answer(4, "t1", "03T00:00:00", popularity=None),
        answer(5, "t1", "05T00:00:00"),
    )
    columns = ["version", "popularity", "valid_from", "valid_to", "responses"]
    assert rows(catalog.track_metadata_history(responses_df), *columns) == [
        (1, 7, december_timestamp("01T00:00:00"), december_timestamp("03T00:00:00"), 2),
        (
            2,
            None,
            december_timestamp("03T00:00:00"),
            december_timestamp("05T00:00:00"),
            1,
        ),
        (3, 7, december_timestamp("05T00:00:00"), None, 1),
    ]


def test_duplicate_artist_credits_count_once(spark):
    def make_artists(*artist_ids):
        return [{"id": artist_id, "name": "Ann"} for artist_id in artist_ids]

    responses_df = make_responses_df(
        spark,
        answer(1, "t1", "01T00:00:00", artists=make_artists("former")),
        answer(2, "t1", "02T00:00:00", artists=make_artists("a1", "a2", "a1", None)),
        answer(3, "t2", "02T00:00:00", artists=make_artists("a2")),
    )
    plays = [
        make_play_fact("30T10:00:00"),
        make_play_fact("30T10:00:00", listener_id=2),
        make_play_fact("30T11:00:00", "t2"),
    ]
    artist_plays_df = catalog.credited_artist_plays(
        make_facts_df(spark, plays), responses_df
    )
    assert rows(artist_plays_df) == [("a1", 2, 0, 1, 2), ("a2", 1, 2, 2, 2)]


def test_identity_groups_link_successors_and_rereleases_but_not_empty_titles(spark):
    titles = {"b": "Dawn", "c": "Dawn", "x": "", "y": ""}
    track_rows = [
        (track_id, title, "Ann", "a1", "First", 0) for track_id, title in titles.items()
    ]
    groups_df = catalog.track_identity_groups(
        make_facts_df(
            spark,
            [make_play_fact("30T10:00:00", "a"), make_play_fact("30T11:00:00", "b")],
        ),
        make_df(spark, track_rows, schemas.TRACK),
        make_responses_df(spark, answer(1, "c", "01T00:00:00", id="a")),
    )
    assert rows(groups_df) == [(track_id, "a", 3, 2) for track_id in "abc"] + [
        (track_id, track_id, 1, 0) for track_id in "xy"
    ]


def test_transitions_do_not_span_session_gaps_or_null_tracks(spark):
    track_ids = ["a", "b", "a", "a", None, "b"]
    plays = [
        make_play_fact(f"30T10:0{minute}:00", track_id)
        for minute, track_id in enumerate(track_ids)
    ]
    transitions_df = flow.next_track_transitions(
        make_facts_df(spark, [*plays, make_play_fact("30T12:00:00", "c")])
    )
    assert rows(transitions_df) == [
        ("a", 1, "a", 1, 0.5),
        ("a", 2, "b", 1, 0.5),
        ("b", 1, "a", 1, 1.0),
    ]


def test_half_played_tracks_and_duplicate_timestamps_are_not_skips(spark):
    times = ["10:00:00", "10:00:00.000", "10:00:30", "10:00:45", "10:01:45"]
    skip_rates_df = flow.track_skip_rates(
        make_facts_df(spark, [make_play_fact(f"30T{time}") for time in times])
    )
    assert rows(skip_rates_df) == [("t1", 4, 1, (30 + 15 + 60 + 60) / 240, 0.25)]
