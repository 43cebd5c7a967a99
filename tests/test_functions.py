"""Tests for timestamps, duration formatting and strict JSON parsing, using synthetic inputs."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql.functions import col, expr, struct

from playledger.functions import json_sql, times
from playledger.functions.durations import format_duration
from playledger.schemas import LONG, TEXT, build_schema
from tests.awkward import INVALID_TIMESTAMPS, MALFORMED_BODIES
from tests.support import make_df, rows, utc


def evaluate(spark, values, expression, value_type=TEXT):
    """Evaluate an expression over the ``value`` column and map each input to its result."""
    input_df = make_df(
        spark, [(value,) for value in values], build_schema(value=value_type)
    )
    return dict(rows(input_df.select("value", expression.alias("result"))))


def test_parses_only_complete_valid_utc_timestamps(spark):
    expected = {
        "2024-02-29T23:59:59Z": utc("2024-02-29T23:59:59"),
        "2024-12-30T10:00:00.5Z": utc("2024-12-30T10:00:00.500"),
        "2024-12-30T10:00:00.999999999Z": utc("2024-12-30T10:00:00.999999"),
        **dict.fromkeys(
            [None, " 2024-12-30T10:00:00Z", "2024-12-30t10:00:00z", *INVALID_TIMESTAMPS]
        ),
    }
    assert evaluate(spark, expected, times.parse_play_time(col("value"))) == expected


def test_date_parts_use_utc_and_weeks_start_on_monday(spark):
    expected = {
        "2024-12-29T23:59:59.999999Z": (date(2024, 12, 29), 23, date(2024, 12, 23)),
        "2024-12-30T00:00:00Z": (date(2024, 12, 30), 0, date(2024, 12, 30)),
        "1969-12-31T23:59:59.5Z": (date(1969, 12, 31), 23, date(1969, 12, 29)),
    }
    timestamp = times.parse_play_time(col("value"))
    day = times.utc_date(timestamp)
    date_parts = struct(day, times.utc_hour(timestamp), times.week_start(day))
    assert evaluate(spark, expected, date_parts) == expected


def test_start_of_week_normalizes_to_utc():
    monday_morning = datetime(2024, 12, 30, 1, tzinfo=timezone(timedelta(hours=2)))
    assert times.start_of_week(monday_morning) == utc("2024-12-23T00:00:00")
    assert times.start_of_week(datetime(2024, 12, 30)) == utc("2024-12-30T00:00:00")


def test_format_duration_truncates_to_minutes_with_unbounded_hours(spark):
    expected = {
        0: "0h 0m",
        59_999: "0h 0m",
        90_180_000: "25h 3m",
        2**63 - 1: "2562047788015h 12m",
    }
    assert evaluate(spark, expected, format_duration(col("value")), LONG) == expected


def test_body_must_be_single_json_object(spark):
    invalid_bodies = [
        *MALFORMED_BODIES,
        "{}]",
        "{},{}",
        '{},{"_end":0}]}',
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    expected = dict.fromkeys(invalid_bodies, False) | {
        "{}": True,
        ' {\n"a": [1, {}]}\r\n': True,
    }
    for parse_expr in (
        json_sql.json_fields("value", a="variant"),
        json_sql.json_entries("value"),
    ):
        assert evaluate(spark, expected, expr(parse_expr).isNotNull()) == expected


def test_json_types_and_integers(spark):
    expected = {
        "7": ("number", 7),
        "7.0": ("number", None),
        "1e2": ("number", None),
        "2147483648": ("number", None),
        '"7"': ("string", None),
        "true": ("boolean", None),
        "null": ("null", None),
        "[]": ("array", None),
        "[null]": ("array", None),
        "{}": ("object", None),
    }
    value = "parse_json(value)"
    type_and_integer = expr(
        f"struct({json_sql.json_type(value)}, {json_sql.json_integer(value, 'int')})"
    )
    assert evaluate(spark, expected, type_and_integer) == expected
