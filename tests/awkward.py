"""Generate a small dataset of edge cases. All data, including the corrupted text, is synthetic."""

import json
import random
from datetime import timedelta

from tests.support import make_track_document, item, utc

# Timestamps cluster around these, so that plays collide and fall on window and week boundaries.
ANCHOR_TIMESTAMPS = [
    "2024-12-02T10:00:00",
    "2024-12-09T00:00:00",
    "2024-12-15T23:30:00",
    "2024-12-28T23:30:00",
    "2024-12-29T23:30:00",
    "2025-01-02T05:30:00",
    "2025-01-05T23:30:00",
]
EXTREME_TIMESTAMPS = [
    "1969-12-31T23:59:59.9995Z",
    "1500-03-01T00:00:00Z",
    "2999-02-28T12:00:00.123456789Z",
]
INVALID_TIMESTAMPS = [
    "",
    "2024-99-99TjunkZ",
    "2023-02-29T00:00:00Z",
    "2024-12-30T24:00:00Z",
    "2024-12-30T23:59:60Z",
    "2024-12-30T10:00Z",
    "2024-12-30T10:00:00.Z",
    "2024-12-30T10:00:00.1234567890Z",
    "2024-12-30T10:00:00+00:00",
    "2024-12-30 10:00:00Z",
    "2024-12-30T10:00:00Z\n",
    "2024-12-30T10:00\n:00Z",
    "2024-12-30T10:00\r:00Z",
    "٢٠٢٤-12-30T10:00:00Z",
]
NAMES = [None, "", " ", "Zoé", "Zoé", "zoé", "Bram", 'a "b"\t\n\\', "～", "😀", "null"]
TRACK_IDS = ["", " t1", "T1", "～", "😀", *(f"t{number}" for number in range(55))]
ARTIST_IDS = [None, "", "A1", *(f"a{number}" for number in range(16))]
LISTENERS = [-1, 0, 1, 2, 3, 4, 5, 6, 7, 2**62]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    '"text"',
    "<html>\r\n</html>",
    '{"items": [',
    '{"items": []} trailing',
    '{"items": []}{"items": []}',
    "{'items': []}",
]


def generate_edge_case_tables(seed):
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "fact_listening_history": _generate_facts(rng),
        "dim_tracks": _generate_tracks(rng),
        "play_pages": _generate_pages(rng),
        "staged_plays": _generate_staged_plays(rng),
        "track_responses": _generate_responses(rng),
        "retry_headers": _generate_retry_headers(rng),
    }


def _random_played_at(rng, anchors=ANCHOR_TIMESTAMPS):
    offset = timedelta(
        minutes=rng.choice([0, 3, 29, 30, 31, 60, 90, 121]),
        microseconds=rng.choice([0, 0, 0, 1, 999, 1000, 500_000]),
    )
    timestamp = utc(rng.choice(anchors)) + offset
    fraction = f".{timestamp.microsecond:06}999"[: rng.choice([0, 2, 4, 7, 10])]
    return f"{timestamp:%Y-%m-%dT%H:%M:%S}{fraction}Z"


def _random_arrival_time(rng):
    seconds = rng.choice([0, 0, 1, 59.999999, 60, 3600])
    return utc("2025-01-02T00:00:00") + timedelta(
        hours=rng.choice([0, 12, 18]), seconds=seconds
    )


def _random_track_id(rng):
    return "t0" if rng.random() < 0.3 else rng.choice(TRACK_IDS)


def _generate_facts(rng):
    keys = {(1, played_at) for played_at in INVALID_TIMESTAMPS} | {
        (5, INVALID_TIMESTAMPS[1]),
        (4, EXTREME_TIMESTAMPS[0]),
    }
    keys |= {(0, played_at) for played_at in EXTREME_TIMESTAMPS}
    history_specs = [(1, 300, 5), (2, 120, 7), (3, 80, 4), (-1, 4, 2), (2**62, 90, 6)]
    for listener_id, count, num_anchors in history_specs:
        keys |= {
            (listener_id, _random_played_at(rng, ANCHOR_TIMESTAMPS[:num_anchors]))
            for _ in range(count)
        }
    durations = [None, 0, -5_000_000, 1, 180_000, 240_000, 2**33]
    return [
        (
            *key,
            None if rng.random() < 0.05 else _random_track_id(rng),
            rng.choice(durations),
        )
        for key in sorted(keys)
    ]


def _generate_tracks(rng):
    return [
        (
            track_id,
            rng.choice(NAMES),
            rng.choice(NAMES),
            rng.choice(ARTIST_IDS),
            rng.choice(NAMES),
            rng.choice([None, 0, 50, 100, -(2**31), 2**31 - 1]),
        )
        for track_id in TRACK_IDS
        if track_id == "t0" or rng.random() < 0.65
    ]


def _random_item(rng):
    valid_item = item(
        _random_played_at(rng),
        _random_track_id(rng),
        duration_ms=rng.choice([1, 180_000]),
    )
    if rng.random() < 0.85:
        return valid_item
    valid_overrides = [
        {"artists": []},
        {"artists": None},
        {"name": ""},
        {"unknown": {"deep": [1]}},
    ]
    return rng.choice(
        [
            None,
            7,
            [],
            {},
            {"track": None},
            {"track": {}},
            {"track": "t1"},
            {"track": [valid_item]},
        ]
        + [
            valid_item | {"track": valid_item["track"] | override}
            for override in valid_overrides
        ]
    )


def _random_invalid_item(rng):
    played_at = _random_played_at(rng)
    invalid_durations = [None, 0, -1, "180000", 1.0, 1e30, True, 2**63]
    return rng.choice(
        [
            item(rng.choice([None, *INVALID_TIMESTAMPS])),
            item(played_at, None),
            item(played_at, name=None),
            item(played_at, artists=rng.choice([[{}], [None], [{"name": None}]])),
            item(played_at, duration_ms=rng.choice(invalid_durations)),
            {"played_at": played_at, "track": {"unknown": None}},
        ]
    )


def _generate_pages(rng):
    bodies = [
        *MALFORMED_BODIES,
        "{}",
        '{"items": null}',
        '{"items": {"track": {"id": "t1"}}}',
    ]
    bodies.append(
        json.dumps({"items": [item(played_at) for played_at in EXTREME_TIMESTAMPS[:2]]})
    )
    for _ in range(70):
        items = [_random_item(rng) for _ in range(rng.choice([0, 1, 3, 8, 50]))]
        if rng.random() < 0.3:
            items.insert(rng.randrange(len(items) + 1), _random_invalid_item(rng))
        json_options = {
            "indent": rng.choice([None, 2]),
            "ensure_ascii": rng.random() < 0.5,
        }
        bodies.append(json.dumps({"next": None, "items": items}, **json_options))
    rng.shuffle(bodies)
    pages = [
        (n, rng.choice(LISTENERS), _random_arrival_time(rng), body)
        for n, body in enumerate(bodies)
    ]
    full_page = json.dumps({"items": [None] * 49 + [item("2025-02-01T00:00:00.0019Z")]})
    pages += [
        (1000 + listener_id % 100, listener_id, _random_arrival_time(rng), full_page)
        for listener_id in (1, 4, 7)
    ]
    return pages + rng.choices(pages, k=15)


def _generate_staged_plays(rng):
    violations = [(3, rng.choice(INVALID_TIMESTAMPS)) for _ in range(8)] + [
        (7, 0),
        (7, -1),
    ]
    violations += [(col_index, None) for col_index in range(3, 8)]
    staged = []
    for batch_id in range(60):
        is_dirty = rng.random() < 0.35
        received_at = _random_arrival_time(rng)
        for _ in range(rng.choice([1, 4, 20])):
            names = rng.choices(NAMES[1:], k=2)
            row = [batch_id, rng.choice(LISTENERS), received_at, _random_played_at(rng)]
            row += [_random_track_id(rng), *names, rng.choice([1, 180_000])]
            for col_index, value in rng.sample(violations, rng.randrange(3) * is_dirty):
                row[col_index] = value
            staged.append(tuple(row))
    late_arrival = utc("2025-01-03T00:00:00")
    staged += [
        (60, 4, late_arrival, played_at, "t1", "", "", 1)
        for played_at in EXTREME_TIMESTAMPS
    ]
    staged += [
        (61, 6, late_arrival, played_at, "t1", "", "", 1)
        for played_at in INVALID_TIMESTAMPS
    ]
    return staged + rng.choices(staged, k=40)


def _random_document_body(rng):
    artists = [
        {"id": rng.choice(ARTIST_IDS[:6]), "name": rng.choice(NAMES[:2])}
        for _ in range(rng.choice([1, 1, 3]))
    ]
    overrides = [
        {},
        {},
        {"artists": artists},
        {"artists": [*artists, None, {}]},
        {"name": rng.choice(NAMES), "album": {"name": rng.choice(NAMES)}},
        {"popularity": rng.choice([None, "7", 7.0, 2**31, -(2**31), False])},
        {"id": rng.choice([*TRACK_IDS, "successor"])},
        {"id": rng.choice([None, 5])},
        {
            "artists": rng.choice(
                [[], None, [None], [{"id": "a1"}], {"id": "a1", "name": "x"}]
            )
        },
        {"album": rng.choice([None, {}, "First"])},
        {
            rng.choice(["", "é", "a.b", "Name", "_end"]): rng.choice(
                [None, "1", 1.5, [], {}]
            )
        },
    ]
    document = make_track_document(**rng.choice(overrides))
    if rng.random() < 0.15:
        del document[rng.choice(["name", "popularity", "popularity"])]
    return json.dumps(document, ensure_ascii=rng.random() < 0.5)


def _generate_responses(rng):
    requested_ids = TRACK_IDS[:-8]
    return [
        (
            response_id,
            "t0" if rng.random() < 0.3 else rng.choice(requested_ids),
            _random_arrival_time(rng) - timedelta(days=rng.choice([0, 0, 1])),
            rng.choice([200, 200, 200, 200, 404, 429, 503]),
            (
                rng.choice(MALFORMED_BODIES)
                if rng.random() < 0.1
                else _random_document_body(rng)
            ),
        )
        for response_id in rng.sample(range(1000), 220)
    ]


def _generate_retry_headers(rng):
    valid_values = ["0", "1", "060", "3600", "999999999"]
    invalid_values = [
        None,
        "",
        " 5",
        "5\n",
        "-1",
        "1.5",
        "٣",
        "1234567890",
        "Thu, 02 Jan 2025 00:00:00 GMT",
    ]
    return [
        (response_id, rng.choice(2 * valid_values + invalid_values))
        for response_id in range(0, 1000, 2)
    ]
