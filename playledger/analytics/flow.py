"""Track and artist transition analytics across all listening sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, isnotnull

from playledger.operators.graphs import page_rank
from playledger.operators.numbering import OrdinalEncoder
from playledger.operators.ranking import top_k
from playledger.operators.sessions import artist_steps, track_steps, with_time_heard
from playledger.sources.scratch import materialize

# A play counts as a skip if its maximum possible listening time is below this share of the track.
SKIP_THRESHOLD = 0.5


def _count_transitions(transitions: DataFrame) -> DataFrame:
    return transitions.groupBy("source", "target").agg(count("*").alias("weight"))


def next_track_transitions(facts: DataFrame, k: int = 5) -> DataFrame:
    """Return each track's top ``k`` next tracks, with their share of its outgoing transitions."""
    counts = _count_transitions(track_steps(facts))
    totals = counts.groupBy("source").agg(F.sum("weight").alias("total"))
    return (
        top_k(counts, ["source"], [desc("weight"), "target"], k)
        .join(totals, "source")
        .selectExpr("source", "rank", "target", "weight", "weight / total")
        .toDF("track_id", "rank", "next_track_id", "transitions", "share")
    )


def track_skip_rates(facts: DataFrame) -> DataFrame:
    """Compute each track's skip rate over plays with a positive duration.

    Plays recorded at the same instant in different timestamp formats count once.
    """
    heard_ms = col("heard_ms")
    listed_ms = col("listed_ms")
    return (
        with_time_heard(facts)
        .where(isnotnull("track_id") & (listed_ms > 0) & ~col("doubled"))
        .groupBy("track_id")
        .agg(
            count("*").alias("plays"),
            count_if(heard_ms < listed_ms * SKIP_THRESHOLD).alias("skips"),
            (F.sum(heard_ms) / F.sum(listed_ms)).alias("heard_share"),
        )
        .withColumn("skip_rate", col("skips") / col("plays"))
    )


def artist_flow_rank(
    facts: DataFrame, tracks: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute artist PageRank, weighted by artist-to-artist transition counts."""
    encoder = OrdinalEncoder.of(tracks, "artist_id")
    encoded_tracks = materialize(encoder.encode(tracks.select("track_id", "artist_id")))
    ranks = page_rank(
        _count_transitions(artist_steps(facts, encoded_tracks)), damping, iterations
    )
    return encoder.decode(
        materialize(ranks.toDF("artist_id", "moves_in", "moves_out", "score"))
    )
