"""Tests for decoding pages and track documents. All bodies, valid or malformed, are synthetic."""

import json

from playledger import schemas
from playledger.analytics.catalog import response_schema_drift
from playledger.operators.pages import flatten_plays, summarize_page_validation
from playledger.operators.tracks import (
    decode_responses,
    get_first_usable_responses,
    get_latest_usable_responses,
)
from tests.support import (
    make_track_document,
    item,
    make_page,
    make_pages_df,
    make_response,
    make_responses_df,
    rows,
    utc,
)

NOON = "2025-01-03T12:00:00Z"


def test_skips_items_without_track_and_preserves_item_index(spark):
    skipped_items = [
        None,
        7,
        {"played_at": NOON},
        {"track": None},
        {"track": {}},
        {"track": "t1"},
    ]
    pages_df = make_pages_df(
        spark, make_page(1, *skipped_items, item(NOON), {"track": {"unknown": None}})
    )
    assert rows(flatten_plays(pages_df)) == [
        (1, 6, 1, NOON, "t1", "Dawn", "Zoé", 180_000),
        (1, 7, 1, None, None, None, "Unknown", None),
    ]


def test_malformed_item_does_not_affect_parsing_of_other_items(spark):
    artist_lists = [[], None, [{}], [None], [{"name": "Lead"}, {"name": "Guest"}]]
    items = [item(NOON, artists=artists) for artists in artist_lists]
    plays_df = flatten_plays(
        make_pages_df(spark, make_page(1, *items), make_page(2, *items, {"track": {}}))
    )
    expected_names = ["Unknown", "Unknown", None, None, "Lead"]
    assert rows(plays_df, "page_id", "item_index", "artist_name") == [
        (page_id, index, name)
        for page_id in (1, 2)
        for index, name in enumerate(expected_names)
    ]


def test_duration_must_be_64_bit_json_integer(spark):
    durations = [2**63 - 1, -5, 2**63, 1.0, "180000", "", True, None]
    pages = [
        make_page(n, item(NOON, duration_ms=duration))
        for n, duration in enumerate(durations)
    ]
    actual = rows(flatten_plays(make_pages_df(spark, *pages)), "page_id", "duration_ms")
    assert actual == list(
        enumerate([2**63 - 1, -5, None, None, None, None, None, None])
    )


def test_page_validation_verdicts(spark):
    valid_page = make_page(1, item(NOON, "", name=""), None)
    truncated_page = (4, 1, utc("2025-01-04T06:00:00"), valid_page[3][:-1])
    invalid_page = make_page(2, item(NOON), item("2025-02-30T12:00:00Z"))
    assert rows(
        summarize_page_validation(
            make_pages_df(
                spark,
                valid_page,
                valid_page,
                invalid_page,
                make_page(3),
                truncated_page,
            )
        )
    ) == [
        (1, 1, 2, 1, 1, 0, "passed"),
        (2, 1, 2, 0, 2, 1, "rejected"),
        (3, 1, 0, 0, 0, 0, "empty"),
        (4, 1, 0, 0, 0, 0, "broken"),
    ]


def test_required_keys_may_be_null_but_not_missing(spark):
    responses_df = make_responses_df(
        spark,
        make_response(1, "asked", id="successor"),
        make_response(
            2,
            "t",
            name=None,
            artists=[{"id": None, "name": None}],
            album={"name": None},
        ),
        make_response(3, "t", artists=[]),
        make_response(4, "t", artists=[{"name": "Zoé"}]),
        make_response(5, "t", album=None),
        make_response(6, "t", status=404),
    )
    columns = ["response_id", "usable", *schemas.TRACK.names]
    assert rows(decode_responses(responses_df), *columns) == [
        (1, True, "asked", "Dawn", "Zoé", "a1", "First", 7),
        (2, True, "t", None, None, None, None, 7),
        *(
            (response_id, False, "t", None, None, None, None, None)
            for response_id in (3, 4, 5)
        ),
    ]


def test_popularity_defaults_to_zero_only_when_missing(spark):
    without_popularity = {
        key: value
        for key, value in make_track_document().items()
        if key != "popularity"
    }
    responses_df = make_responses_df(
        spark,
        (*make_response(1, "t")[:-1], json.dumps(without_popularity)),
        make_response(2, "t", popularity=None),
        make_response(3, "t", popularity="7"),
    )
    decoded = rows(decode_responses(responses_df), "response_id", "popularity")
    assert decoded == [(1, 0), (2, None), (3, None)]


def test_first_and_latest_responses_are_ordered_by_fetch_time_then_id(spark):
    decoded_df = decode_responses(
        make_responses_df(
            spark,
            make_response(1, "t", "2025-01-03T00:00:00"),
            make_response(3, "t", "2025-01-02T00:00:00"),
            make_response(2, "t", "2025-01-02T00:00:00"),
            make_response(4, "t", "2025-01-01T00:00:00", album=None),
        )
    )
    assert rows(get_first_usable_responses(decoded_df), "response_id") == [(2,)]
    assert rows(get_latest_usable_responses(decoded_df), "response_id") == [(1,)]


def test_schema_drift_counts_duplicate_key_once(spark):
    body = '{"name": "a", "name": "b", "album": {"name": 1, "name": 2}}'
    responses_df = make_responses_df(
        spark, (*make_response(1, "t")[:-1], body), (*make_response(2, "t")[:-1], "{}")
    )
    assert rows(response_schema_drift(responses_df).drop("fetch_date")) == [
        ("album", "object", 1, 0.5),
        ("name", "string", 1, 0.5),
    ]


def test_unknown_keys_do_not_break_parsing(spark):
    values = ["x", "", 7, 1.5, 10**30, True, None, [], [1, {}], {"_end": 1}]
    extra_fields = [
        {key: value} for key in ("_end", "_pair", "_fault") for value in values
    ]
    bodies = [json.dumps(extra | {"items": [item(NOON)]}) for extra in extra_fields]
    pages = [(n, 1, utc("2025-01-04T06:00:00"), body) for n, body in enumerate(bodies)]
    assert rows(summarize_page_validation(make_pages_df(spark, *pages)), "verdict") == [
        ("passed",)
    ] * len(extra_fields)
    responses_df = make_responses_df(
        spark, *(make_response(n, "t", **extra) for n, extra in enumerate(extra_fields))
    )
    assert rows(decode_responses(responses_df), "track_name") == [("Dawn",)] * len(
        extra_fields
    )
