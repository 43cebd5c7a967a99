"""Approximate weekly metrics from compact sketches that can be merged across tasks and weeks."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
)
from pyspark.sql.types import BinaryType

from playledger.functions.durations import sum_or_zero
from playledger.operators.facts import filter_valid_timestamps
from playledger.operators.joins import join_balanced
from playledger.schemas import DATE, LONG, TEXT, build_schema
from playledger.sources.table import PartitionedTable

# HyperLogLog with 2^13 buckets has about 1% standard error. Small audiences stay compact and exact.
AUDIENCE_PRECISION = 13
AUDIENCE_SUMMARY_SCHEMA = build_schema(
    artist_id=TEXT, week_start=DATE, plays=LONG, listeners=BinaryType()
)

# With this many counters, the frequent-items sketch's error is at most 0.03% of all plays.
TRACK_COUNTERS = 10_000
# Halfway between the share that must be reported (0.2%) and the one that must not (below 0.1%).
HEAVY_HITTER_THRESHOLD = 0.0015

PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error of an estimated percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


class AudienceSummaries:
    """Persisted HyperLogLog listener sketches per artist and week, mergeable across any weeks."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = PartitionedTable(
            spark, path, AUDIENCE_SUMMARY_SCHEMA, partition_by="week_start"
        )

    def update(self, facts: DataFrame, tracks: DataFrame) -> None:
        """Aggregate ``facts``, which must contain complete weeks, and overwrite those partitions."""
        artists = tracks.select("track_id", "artist_id").dropna()
        self.table.append(
            join_balanced(
                filter_valid_timestamps(facts), artists, "track_id", like=facts
            )
            .groupBy("artist_id", "week_start")
            .agg(
                count("*").alias("plays"),
                hll_sketch_agg("listener_id", AUDIENCE_PRECISION).alias("listeners"),
            )
        )

    def estimates(self, weeks: Sequence[date] | None = None) -> DataFrame:
        """Estimate each artist's distinct listeners per week and across ``weeks`` (default: all).

        The rollup rows have a null ``week_start``.
        """
        summaries = (
            self.table.read() if weeks is None else self.table.read_partitions(weeks)
        )
        grouping_sets = [["artist_id", "week_start"], ["artist_id"]]
        return summaries.groupingSets(grouping_sets, "artist_id", "week_start").agg(
            F.sum("plays").alias("plays"),
            hll_sketch_estimate(hll_union_agg("listeners")).alias("listeners_estimate"),
        )


def heavy_hitter_tracks(facts: DataFrame) -> DataFrame:
    """Return each week's heavy-hitter tracks with estimated play counts.

    Every track with at least 0.2% of plays is reported, none below 0.1%. Only sketches are shuffled.
    """
    max_items = lit(int(1 / HEAVY_HITTER_THRESHOLD) * 2)
    sketch = call_function(
        "approx_top_k", col("track_id"), max_items, lit(TRACK_COUNTERS)
    )
    return (
        filter_valid_timestamps(facts.where(col("track_id").isNotNull()))
        .groupBy("week_start")
        .agg(count("*").alias("week_plays"), sketch.alias("top"))
        .select(
            "week_start",
            "week_plays",
            inline("top").alias("track_id", "plays_estimate"),
        )
        .where(col("plays_estimate") >= col("week_plays") * HEAVY_HITTER_THRESHOLD)
        .select("week_start", "track_id", "week_plays", "plays_estimate")
    )


def listening_time_quantiles(
    facts: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate weekly percentiles of total listening time per listener."""
    by_listener_week = filter_valid_timestamps(facts).groupBy(
        "week_start", "listener_id"
    )
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("total_ms", fractions, PERCENTILE_ACCURACY)
    percentile_map = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        by_listener_week.agg(sum_or_zero("duration_ms").alias("total_ms"))
        .groupBy("week_start")
        .agg(count("*").alias("listeners"), estimates.alias("estimates"))
        .select("*", explode(percentile_map).alias("percentile", "total_ms_estimate"))
        .select("week_start", "percentile", "listeners", "total_ms_estimate")
    )
