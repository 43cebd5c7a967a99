"""Data quality audits of warehouse tables for overcounted, omitted or misattributed plays."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    greatest,
    isnull,
    lit,
    min_by,
    size,
    sort_array,
    when,
)

from playledger.functions.durations import play_totals, sum_or_zero
from playledger.functions.times import week_start
from playledger.operators.charts import track_plays
from playledger.operators.facts import filter_valid_timestamps
from playledger.operators.joins import join_balanced


def duplicate_instant_audit(facts: DataFrame) -> DataFrame:
    """Find each listener's plays duplicated across timestamp formats and the excess time they add.

    Groups are small by construction: a microsecond timestamp has few string representations.
    """
    dedup_key = ["listener_id", "played_ts"]
    duration = coalesce("duration_ms", lit(0))
    return (
        filter_valid_timestamps(facts)
        .withColumn("copies", count("*").over(Window.partitionBy(*dedup_key)))
        .where(col("copies") > 1)
        .groupBy(*dedup_key)
        .agg(
            sort_array(collect_list("played_at")).alias("spellings"),
            size(collect_set("track_id")).cast("long").alias("distinct_tracks"),
            (F.sum(duration) - min_by(duration, "played_at")).alias("excess_ms"),
        )
    )


def metadata_coverage_weekly(facts: DataFrame, tracks: DataFrame) -> DataFrame:
    """Report weekly plays and listening time excluded from charts due to missing track metadata.

    Facts without a parseable timestamp are grouped into one row with a null ``week_start``.
    """
    cached_tracks = tracks.select("track_id", lit(True).alias("cached"))
    is_unmatched = isnull("cached")
    # Null out matched ids so each week's matched facts collapse to one row before distinct counts.
    unmatched_ids = [
        when(is_unmatched, col(c)).alias(c) for c in ("track_id", "listener_id")
    ]
    return (
        join_balanced(facts, cached_tracks, "track_id", "left")
        .groupBy(week_start("play_date").alias("week_start"), "cached", *unmatched_ids)
        .agg(*play_totals())
        .groupBy("week_start")
        .agg(
            F.sum("plays").alias("plays"),
            sum_or_zero(when(is_unmatched, col("plays"))).alias("unmatched_plays"),
            count_distinct("track_id").alias("unmatched_tracks"),
            count_distinct("listener_id").alias("affected_listeners"),
            sum_or_zero(when(is_unmatched, col("total_ms"))).alias("unmatched_ms"),
        )
        .withColumn("coverage", (col("plays") - col("unmatched_plays")) / col("plays"))
    )


def artist_name_conflicts(facts: DataFrame, tracks: DataFrame) -> DataFrame:
    """Find artist (id, name) pairs where the name has multiple ids or the id has multiple names.

    Charts group by name, so they merge artists in the first case and split one in the second.
    """
    artist_key = ["artist_id", "artist_name"]
    tracks_with_artist = tracks.dropna(subset=artist_key)
    id_name_pairs = tracks_with_artist.select(*artist_key).distinct()
    ids_per_name = id_name_pairs.groupBy("artist_name").agg(
        count("*").alias("ids_with_name")
    )
    names_per_id = id_name_pairs.groupBy("artist_id").agg(
        count("*").alias("names_with_id")
    )
    totals = (
        tracks_with_artist.join(track_plays(facts), "track_id", "left")
        .groupBy(*artist_key)
        .agg(count("*").alias("tracks"), sum_or_zero("plays").alias("plays"))
    )
    return (
        totals.transform(
            join_balanced, ids_per_name, "artist_name", like=tracks_with_artist
        )
        .transform(join_balanced, names_per_id, "artist_id", like=tracks_with_artist)
        .where(greatest("ids_with_name", "names_with_id") > 1)
        .select(*artist_key, "ids_with_name", "names_with_id", "tracks", "plays")
    )
