"""Listening habit metrics: volume, time of day, streaks and retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    max_by,
    min_by,
    struct,
    unix_date,
    when,
)

from playledger.functions.durations import merge_play_totals, play_totals
from playledger.functions.times import utc_date, utc_hour, week_start
from playledger.operators.facts import filter_valid_timestamps
from playledger.operators.sessions import with_time_heard


def listening_time_rollup(facts: DataFrame) -> DataFrame:
    """Roll up plays, time and distinct tracks by ``day``, ``week``, ``listener`` and ``all``."""
    keys = ["listener_id", "week_start", "play_date"]
    grouping_sets = [[*keys[:depth], "track_id"] for depth in range(len(keys) + 1)]
    per_track = (
        filter_valid_timestamps(facts)
        .groupingSets(grouping_sets, *keys, "track_id")
        .agg(*play_totals())
    )
    # Ensure the grand total row is present even when the input is empty.
    zero_totals = facts.limit(0).agg(*play_totals())
    level = (
        when(col("play_date").isNotNull(), "day")
        .when(col("week_start").isNotNull(), "week")
        .when(col("listener_id").isNotNull(), "listener")
        .otherwise("all")
    )
    return (
        per_track.unionByName(zero_totals, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*merge_play_totals(), count("track_id").alias("distinct_tracks"))
        .select(level.alias("level"), "*")
    )


def time_heard_weekly(facts: DataFrame) -> DataFrame:
    """Sum listed track durations and maximum possible listening time per listener and week."""
    return (
        with_time_heard(facts)
        .groupBy("listener_id", week_start(utc_date("played_ts")).alias("week_start"))
        .agg(
            count("*").alias("plays"),
            F.sum("listed_ms").alias("listed_ms"),
            F.sum("heard_ms").alias("heard_ms"),
            count_if(col("heard_ms") < col("listed_ms")).alias("cut_short"),
        )
    )


def listening_clock(facts: DataFrame) -> DataFrame:
    """Return each listener's plays and play share by UTC ``weekday`` (1 is Monday) and ``hour``."""
    weekday = (F.weekday("play_date") + 1).alias("weekday")
    # Each window partition has at most 168 rows (7 days x 24 hours), regardless of play count.
    listener_window = Window.partitionBy("listener_id")
    return (
        filter_valid_timestamps(facts)
        .groupBy("listener_id", weekday, utc_hour("played_ts").alias("hour"))
        .agg(*play_totals())
        .withColumn("share", col("plays") / F.sum("plays").over(listener_window))
    )


def listening_streaks(facts: DataFrame) -> DataFrame:
    """Return each listener's longest and most recent streak of consecutive listening days."""
    # One row per day keeps window partitions small, even for the most active listener.
    active_days = (
        filter_valid_timestamps(facts).select("listener_id", "play_date").distinct()
    )
    # Gaps and islands: date minus row number is constant within a streak, so it identifies it.
    row_number = F.row_number().over(
        Window.partitionBy("listener_id").orderBy("play_date")
    )
    streaks = (
        active_days.withColumn("streak", unix_date("play_date") - row_number)
        .groupBy("listener_id", "streak")
        .agg(
            count("*").alias("days"),
            F.min("play_date").alias("first_date"),
            F.max("play_date").alias("last_date"),
        )
    )
    return streaks.groupBy("listener_id").agg(
        F.sum("days").alias("active_days"),
        count("*").alias("streaks"),
        F.max("days").alias("longest_days"),
        min_by("first_date", struct(-col("days"), "first_date")).alias("longest_start"),
        F.max("last_date").alias("last_date"),
        max_by("days", "last_date").alias("latest_days"),
    )


def listener_retention(facts: DataFrame) -> DataFrame:
    """Compute weekly retention, with cohorts defined by each listener's first active week."""
    active_weeks = (
        filter_valid_timestamps(facts).select("listener_id", "week_start").distinct()
    )
    first_week = F.min("week_start").over(Window.partitionBy("listener_id"))
    weeks_since = (datediff("week_start", "cohort_week") / 7).cast("int")
    # Every member is active in the cohort's first week, so the maximum count is the cohort size.
    cohort_size = F.max("active_listeners").over(Window.partitionBy("cohort_week"))
    return (
        active_weeks.withColumn("cohort_week", first_week)
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active_listeners"))
        .select(
            "cohort_week",
            "weeks_since",
            cohort_size.alias("cohort_size"),
            "active_listeners",
        )
        .withColumn("retention", col("active_listeners") / col("cohort_size"))
    )
