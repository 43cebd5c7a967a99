"""Listener preferences and how they change over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    isnotnull,
    lag,
    lit,
    percentile,
    sequence,
    when,
)

from playledger.functions.durations import sum_or_zero
from playledger.functions.times import WEEK
from playledger.operators.charts import (
    CHART_LENGTH,
    chart_sort_order,
    plays_with_metadata,
    plays_by,
    rank_entries,
)
from playledger.operators.facts import filter_valid_timestamps
from playledger.operators.hot_keys import HotKeys
from playledger.operators.joins import join_balanced
from playledger.operators.sequences import Sequences, with_rows_before
from playledger.sources.scratch import materialize


def _count_artist_plays(
    period_col: str, artist_col: str, facts: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Count ``plays`` by listener, ``period_col`` and the dimension column ``artist_col``."""
    return plays_by(
        filter_valid_timestamps(facts),
        tracks,
        [artist_col],
        ["listener_id", period_col],
    )


def rolling_artist_chart(
    facts: DataFrame, tracks: DataFrame, k: int = CHART_LENGTH
) -> DataFrame:
    """Return each listener's top artists over the seven days before each UTC midnight."""

    def build_chart(artist_plays: DataFrame) -> DataFrame:
        rolling_counts = (
            artist_plays.groupBy("listener_id", "play_date", "artist_name")
            .agg(F.sum("plays").alias("plays"))
            .withColumn("days_ahead", explode(sequence(lit(1), lit(WEEK.days))))
            .withColumn("chart_date", date_add("play_date", "days_ahead"))
            .groupBy("listener_id", "chart_date", "artist_name")
            .agg(F.sum("plays").alias("plays"))
        )
        return rank_entries(
            rolling_counts, ["artist_name"], ["listener_id", "chart_date"], k
        )

    hot_keys = HotKeys.find(facts, "listener_id")
    artist_names = tracks.select("track_id", "artist_name")
    plays = plays_with_metadata(
        filter_valid_timestamps(facts), artist_names, ["listener_id", "play_date"]
    )
    return hot_keys.per_key(plays, build_chart, copies=WEEK.days)


def weekly_chart_movers(
    facts: DataFrame, tracks: DataFrame, k: int = CHART_LENGTH
) -> DataFrame:
    """Return each listener's weekly top artists with their previous week's rank and play count."""
    weekly_counts = _count_artist_plays("week_start", "artist_name", facts, tracks)
    hot_keys = HotKeys.find(facts, "listener_id")
    ranked = (
        Sequences.of(
            weekly_counts,
            hot_keys,
            chart_sort_order(["artist_name"]),
            per=["week_start"],
        )
        .with_sum_before("ahead", lit(1))
        .rows()
        .withColumn("rank", (col("ahead") + 1).cast("int"))
    )
    week_window = Window.partitionBy("listener_id", "artist_name").orderBy("week_start")
    is_consecutive = lag("week_start").over(week_window) == date_sub(
        "week_start", WEEK.days
    )

    def lag_one_week(column: str) -> Column:
        return when(is_consecutive, lag(column).over(week_window))

    is_top_k = col("rank") <= k
    return ranked.select(
        "listener_id",
        "week_start",
        "rank",
        "artist_name",
        "plays",
        lag_one_week("rank").alias("previous_rank"),
        lag_one_week("plays").otherwise(0).alias("previous_plays"),
        count_if(is_top_k).over(week_window).alias("weeks_in_top"),
    ).where(is_top_k)


def artist_discovery_weekly(facts: DataFrame, tracks: DataFrame) -> DataFrame:
    """Count newly discovered artists and their plays per listener and week."""
    first_week = F.min("week_start").over(
        Window.partitionBy("listener_id", "artist_id")
    )
    return (
        _count_artist_plays(
            "week_start", "artist_id", facts, tracks.where(isnotnull("artist_id"))
        )
        .withColumn("is_new", col("week_start") == first_week)
        .groupBy("listener_id", "week_start")
        .agg(
            F.sum("plays").alias("plays"),
            count("*").alias("artists"),
            count_if("is_new").alias("new_artists"),
            sum_or_zero(when(col("is_new"), col("plays"))).alias("new_artist_plays"),
        )
    )


def popularity_profile(facts: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return mean and median track popularity per listener, and the share with a lower mean."""
    rated_tracks = tracks.where(col("popularity").isNotNull())
    histogram = plays_by(facts, rated_tracks, ["popularity"], ["listener_id"])
    profiles = materialize(
        histogram.groupBy("listener_id").agg(
            F.sum("plays").alias("rated_plays"),
            (F.sum(col("popularity") * col("plays")) / F.sum("plays")).alias(
                "mean_popularity"
            ),
            percentile("popularity", 0.5, col("plays")).alias("median_popularity"),
        )
    )
    cumulative_counts, total_listeners = with_rows_before(
        profiles.groupBy("mean_popularity").count(),
        ["mean_popularity"],
        "below",
        col("count"),
    )
    return join_balanced(profiles, cumulative_counts, "mean_popularity").select(
        *profiles.columns, (col("below") / total_listeners).alias("mainstream_share")
    )
