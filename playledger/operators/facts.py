"""Fact table operators: timestamp parsing, time filters, track metadata joins and totals."""

from collections.abc import Sequence
from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, isnotnull

from playledger import schemas
from playledger.functions.durations import format_duration, sum_or_zero, wide_sum
from playledger.functions.evaluation import evaluate_once
from playledger.functions.times import (
    WEEK,
    as_utc,
    parse_play_time,
    start_of_week,
    utc_date,
    week_start,
)
from playledger.operators.joins import join_balanced
from playledger.operators.ranking import first_per_key, top_k

# Maximum number of items that the service returns per poll.
PAGE_SIZE = 50

# Sort keys that define the arrival order of plays, for pages and for staged batches.
PAGE_ARRIVAL_ORDER = ("fetched_at", "page_id")
BATCH_ARRIVAL_ORDER = ("received_at", "batch_id")


def with_play_time(plays: DataFrame) -> DataFrame:
    """Add ``played_ts`` and its UTC ``play_date``; both are null if ``played_at`` is unparsable."""
    parsed = plays.withColumn("played_ts", parse_play_time(col("played_at")))
    return parsed.withColumn("play_date", utc_date("played_ts"))


def project_facts(plays: DataFrame) -> DataFrame:
    """Project plays onto the fact table's columns. Names belong in the track dimension."""
    return with_play_time(plays.select(*schemas.HISTORY.names))


def filter_valid_timestamps(facts: DataFrame) -> DataFrame:
    """Keep facts with a non-null ``played_ts`` and add the ``week_start`` of their ISO week."""
    return (
        facts.withColumn("played_ts", evaluate_once("played_ts"))
        .where(isnotnull("played_ts"))
        .withColumn("play_date", utc_date("played_ts"))
        .withColumn("week_start", week_start("play_date"))
    )


def is_played_at_or_after(start: datetime) -> Column:
    """Return a predicate for facts played at or after ``start``.

    The bound on the ``played_at`` string lets Spark skip row groups of exported history and avoid
    parsing old timestamps. The ``play_date`` bound enables partition pruning on the fact table.
    """
    start = as_utc(start)
    predicate = f"played_at >= '{start.date()}' AND play_date >= DATE '{start.date()}'"
    if start.time() != time.min:
        predicate += f" AND played_ts >= TIMESTAMP '{start}'"
    return expr(predicate)


def is_played_before(end: datetime) -> Column:
    """Return a predicate for facts played strictly before ``end``.

    Enables the same row group skipping and partition pruning as ``is_played_at_or_after``.
    """
    end = as_utc(end)
    next_day = (end - timedelta(microseconds=1)).date() + timedelta(days=1)
    predicate = f"played_at < '{next_day}' AND play_date < DATE '{next_day}'"
    if end.time() != time.min:
        predicate += f" AND played_ts < TIMESTAMP '{end}'"
    return expr(predicate)


def filter_rolling_window(
    facts: DataFrame, as_of: datetime, lookback: timedelta = WEEK
) -> DataFrame:
    """Keep facts from ``as_of - lookback`` onward, with no upper bound to allow for clock skew."""
    return facts.where(is_played_at_or_after(as_utc(as_of) - lookback))


def filter_iso_week(facts: DataFrame, as_of: datetime) -> DataFrame:
    """Keep facts in the ISO week containing ``as_of``, from Monday 00:00 UTC to the next Monday."""
    monday = start_of_week(as_of)
    return facts.where(is_played_at_or_after(monday) & is_played_before(monday + WEEK))


def enrich_plays(facts: DataFrame, tracks: DataFrame, how: str = "inner") -> DataFrame:
    """Join facts to their track metadata. Pass ``how="left"`` to keep unmatched plays."""
    columns = [*schemas.HISTORY.names, "played_ts", *schemas.TRACK_METADATA.names]
    return join_balanced(facts, tracks, "track_id", how).select(*columns)


def deduplicate_plays(plays: DataFrame, arrival_order: Sequence[str]) -> DataFrame:
    """Keep the first play to arrive per fact key, breaking ties by lowest track id and duration."""
    # The date is derived from the key. Including it lets Spark read it without deduplicating first.
    key = [*schemas.FACT_KEY, "play_date"]
    return first_per_key(plays, key, [*arrival_order, "track_id", "duration_ms"])


def get_latest_plays(facts: DataFrame, limit: int = PAGE_SIZE) -> DataFrame:
    """Return each listener's most recent plays by timestamp, with their ``rank``."""
    newest_first = [desc("played_ts"), asc_nulls_last("track_id"), "played_at"]
    return top_k(
        filter_valid_timestamps(facts), ["listener_id"], newest_first, limit
    ).drop("week_start")


def sum_listening_time(facts: DataFrame) -> DataFrame:
    """Sum each listener's listening time as a decimal ``total_ms`` and a formatted duration.

    All facts are included, even those without a timestamp or metadata. Durations are not capped.
    """
    totals = facts.groupBy("listener_id").agg(wide_sum("duration_ms").alias("total_ms"))
    return totals.withColumn("total_listening_time", format_duration(col("total_ms")))


def total_listening_time(facts: DataFrame) -> DataFrame:
    """Return listening time per listener, plus a grand total row with a null ``listener_id``.

    A total that overflows 64 bits keeps its formatted duration but has a null ``total_ms``.
    """
    per_listener = sum_listening_time(facts).select("listener_id", "total_ms")
    grand_total = per_listener.agg(sum_or_zero("total_ms").alias("total_ms"))
    return per_listener.unionByName(grand_total, allowMissingColumns=True).select(
        "listener_id",
        col("total_ms").try_cast("long").alias("total_ms"),
        format_duration(col("total_ms")).alias("total_listening_time"),
    )
