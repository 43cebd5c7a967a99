"""Recommend artists from the artist communities that a listener already plays.

Artists played consecutively form a community (the ``scene`` column), and the whole catalog counts
as one more. An artist's score is its share of a community's audience, multiplied by the number of
artists the listener has heard in that community. Each community therefore has one ranking for all
listeners, so the exact top recommendations are found without scoring every listener-artist pair.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
)

from playledger.operators.charts import count_artist_plays
from playledger.operators.facts import is_played_before, is_played_at_or_after
from playledger.operators.graphs import communities
from playledger.operators.hot_keys import HotKeys
from playledger.operators.joins import join_balanced
from playledger.operators.numbering import OrdinalEncoder
from playledger.operators.ranking import top_k
from playledger.operators.sequences import Sequences
from playledger.operators.sessions import artist_steps, mutual_links
from playledger.sources.scratch import materialize

# Every other community is identified by the encoded id of one of its artists.
WHOLE_CATALOG = -1

_PAIR_COLUMNS = ["listener_id", "artist_id"]

# Chart positions are generated in chunks of this length to bound the row size.
_RUN = 1_000


class Recommendations(NamedTuple):
    """Ranked ``suggestions`` and their ``quality``: model and baseline hits on held-out plays."""

    suggestions: DataFrame
    quality: dict[str, int]


def recommend_artists(
    facts: DataFrame, tracks: DataFrame, cutoff: datetime, k: int = 5
) -> Recommendations:
    """Train on plays before ``cutoff`` and recommend ``k`` unheard artists to each listener.

    Later plays are used only to count hits for the model and for a popularity baseline.
    """
    artist_encoder = OrdinalEncoder.of(tracks, "artist_id")
    tracks = materialize(artist_encoder.encode(tracks.select("track_id", "artist_id")))
    training = facts.where(is_played_before(cutoff))
    interactions = materialize(
        count_artist_plays(training, tracks, ["listener_id"]).select(*_PAIR_COLUMNS)
    )
    assignments = _assign_communities(
        interactions, mutual_links(artist_steps(training, tracks))
    )
    candidates = materialize(
        _top_chart_candidates(assignments, k).join(
            interactions, _PAIR_COLUMNS, "left_anti"
        )
    )

    scores = candidates.groupBy(*_PAIR_COLUMNS).agg(F.max("score").alias("score"))
    recommended = materialize(
        top_k(scores, ["listener_id"], [desc("score"), "artist_id"], k)
    )
    baseline = top_k(
        candidates.where(col("scene") == WHOLE_CATALOG),
        ["listener_id"],
        ["position"],
        k,
    )

    holdout = count_artist_plays(
        facts.where(is_played_at_or_after(cutoff)), tracks, ["listener_id"]
    )
    return Recommendations(
        artist_encoder.decode(
            recommended.select("listener_id", "rank", "artist_id", "score")
        ),
        _count_hits(recommended, baseline, holdout),
    )


def _assign_communities(interactions: DataFrame, edges: DataFrame) -> DataFrame:
    """Explode each listener-artist pair into one row per community (``scene``) of the artist."""
    members = communities(edges).toDF("artist_id", "community")
    community_ids = array_compact(array("community", lit(WHOLE_CATALOG)))
    joined = join_balanced(interactions, members, "artist_id", "left")
    return joined.select(*_PAIR_COLUMNS, explode(community_ids).alias("scene"))


def _community_charts(assignments: DataFrame) -> DataFrame:
    """Rank each community's artists, adding a zero-based ``position`` and audience ``share``."""
    audiences = materialize(assignments.groupBy("scene", "artist_id").count())
    totals = audiences.groupBy("scene").agg(F.sum("count").alias("total"))
    shares = join_balanced(audiences, totals, "scene").withColumn(
        "share", expr("count / total")
    )
    ranked = Sequences.of(
        shares, HotKeys.find(audiences, "scene"), [desc("count"), "artist_id"]
    )
    return materialize(
        ranked.with_sum_before("position", lit(1)).rows().drop("count", "total")
    )


def _top_chart_candidates(assignments: DataFrame, k: int) -> DataFrame:
    """Select enough top artists per listener and community to include ``k`` unheard ones.

    A listener who has heard ``n`` of its artists gets the top ``n + k``, each with a ``score``.
    """
    chunk_starts = expr(f"sequence(0, known + {k} - 1, {_RUN})")
    positions = expr(f"sequence(run_start, least(run_start + {_RUN}, known + {k}) - 1)")
    return (
        assignments.groupBy("listener_id", "scene")
        .agg(count("*").alias("known"))
        .withColumn("run_start", explode(chunk_starts))
        .withColumn("position", explode(positions))
        .transform(join_balanced, _community_charts(assignments), ["scene", "position"])
        .selectExpr(*_PAIR_COLUMNS, "scene", "position", "known * share AS score")
    )


def _count_hits(
    recommended: DataFrame, baseline: DataFrame, holdout: DataFrame
) -> dict[str, int]:
    model_pairs = recommended.selectExpr(*_PAIR_COLUMNS, "true AS by_model")
    all_pairs = model_pairs.unionByName(
        baseline.selectExpr(*_PAIR_COLUMNS, "false AS by_model")
    )
    hits = all_pairs.join(holdout, _PAIR_COLUMNS, "left_semi").selectExpr(
        "count_if(by_model) AS hits", "count_if(NOT by_model) AS baseline_hits"
    )
    return hits.first().asDict()
