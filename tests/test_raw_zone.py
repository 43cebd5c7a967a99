"""Tests that pages round-trip through the raw zone unchanged. Response bodies are synthetic."""

import json
import os

import pytest

from playledger import schemas
from playledger.operators.pages import flatten_plays
from playledger.sources.raw_zone import RawZone, read_saved_responses
from tests.awkward import MALFORMED_BODIES
from tests.support import item, make_pages_df, rows, utc


def test_landing_deduplicates_pages_and_preserves_content(spark, tmp_path):
    bodies = [*MALFORMED_BODIES, '{\r\n\t"é": "\\u00e9   😀"}\n', " ", "\x00"]
    pages = [
        (page_id, 1, utc("2025-01-03T23:59:59.999999"), body)
        for page_id, body in enumerate(bodies)
    ]
    raw_zone = RawZone(spark, tmp_path)
    raw_zone.land(make_pages_df(spark, *pages[1:], *pages[1:]))
    assert rows(raw_zone.land(make_pages_df(spark, *pages)), "page_id") == [(0,)]
    assert rows(raw_zone.pages(), *schemas.PAGE.names) == pages
    assert {file.parent.name for file in tmp_path.rglob("*.json")} == {
        "fetch_date=2025-01-03"
    }


def test_missing_raw_zone_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No raw zone at"):
        RawZone(spark, tmp_path / "nowhere").pages()


def test_saved_responses_are_read_as_pages(spark, tmp_path):
    body = json.dumps({"items": [item("2025-01-03T12:00:00Z")]}, indent=4)
    for filename in ("answer.json", "copy.json"):
        (tmp_path / filename).write_text(body)
    plays_df = flatten_plays(read_saved_responses(spark, tmp_path, listener_id=9))
    assert rows(plays_df, "listener_id", "played_at") == [(9, "2025-01-03T12:00:00Z")]


def test_saved_response_with_newer_mtime_is_not_reingested(spark, tmp_path):
    response_path = tmp_path / "answer.json"
    raw_zone = RawZone(spark, tmp_path / "raw")
    response_path.write_text(json.dumps({"items": []}))
    for day in ("2025-01-01", "2025-01-03"):
        os.utime(response_path, (utc(day).timestamp(),) * 2)
        raw_zone.land_saved(read_saved_responses(spark, response_path, listener_id=9))
    assert rows(raw_zone.pages(), "fetched_at") == [(utc("2025-01-01"),)]
