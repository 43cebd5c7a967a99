"""Incremental load cursors: the high watermark of each listener's loaded history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, unix_millis

from playledger.operators.joins import join_balanced


def cursor_ms() -> Column:
    """Return the cursor aggregate: the latest ``played_ts`` in epoch milliseconds."""
    return unix_millis(F.max("played_ts")).alias("cursor_ms")


def compute_high_watermark(
    facts: DataFrame, listeners: DataFrame | None = None
) -> DataFrame:
    """Compute ``cursor_ms`` for each listener in ``facts`` or ``listeners``.

    The cursor is null if the listener has no fact with a valid timestamp.
    """
    timestamps = facts.select("listener_id", "played_ts")
    if listeners is not None:
        timestamps = timestamps.unionByName(
            listeners.select("listener_id"), allowMissingColumns=True
        )
    return timestamps.groupBy("listener_id").agg(cursor_ms())


def get_max_cursors(cursors: DataFrame) -> DataFrame:
    """Return the maximum ``cursor_ms`` for each listener."""
    return cursors.groupBy("listener_id").agg(F.max("cursor_ms").alias("cursor_ms"))


def with_cursor(plays: DataFrame, cursors: DataFrame) -> DataFrame:
    """Add the ``cursor_ms`` of each play's listener."""
    return join_balanced(plays, cursors, "listener_id", "left")


def is_after_cursor(played_ts: Column | str, cursor: Column | None = None) -> Column:
    """Return a predicate for timestamps strictly after the cursor; true if the cursor is null."""
    cursor = col("cursor_ms") if cursor is None else cursor
    return isnull(cursor) | (unix_millis(played_ts) > cursor)


def filter_plays_after_cursor(plays: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return the plays that polling from the cursor would fetch, with their ``cursor_ms``."""
    return with_cursor(plays, cursors).where(is_after_cursor("played_ts"))


def filter_late_plays(plays: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return the plays that polling from the cursor would skip, with their lag as ``behind_ms``."""
    late_plays = with_cursor(plays, cursors).where(~is_after_cursor("played_ts"))
    return late_plays.withColumn(
        "behind_ms", col("cursor_ms") - unix_millis("played_ts")
    )
