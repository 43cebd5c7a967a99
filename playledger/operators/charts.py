"""Charts: the most played artists, tracks and albums.

Charts group by name rather than id, so entries with the same name are merged, as are re-releases.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    desc,
    inline,
    isnotnull,
    lit,
    struct,
)

from playledger.operators.hot_keys import HotKeys
from playledger.operators.joins import join_balanced
from playledger.operators.ranking import top_k
from playledger.session import fits_broadcast

CHART_LENGTH = 5

# The dimension columns that identify an entry in each chart.
CHARTS = {
    "artists": ("artist_name",),
    "tracks": ("track_name", "artist_name"),
    "albums": ("album_name", "artist_name"),
}


def track_plays(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``plays`` per group and track."""
    return facts.groupBy(*by, "track_id").agg(count("*").alias("plays"))


def plays_by(
    facts: DataFrame, tracks: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count ``plays`` per group and combination of the track dimension's ``columns``."""
    enriched = plays_with_metadata(facts, tracks.select("track_id", *columns), by)
    return enriched.groupBy(*by, *columns).agg(F.sum("plays").alias("plays"))


def plays_with_metadata(
    facts: DataFrame, tracks: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return ``plays`` counts with their group and track metadata, dropping unmatched tracks.

    If the join requires a shuffle, plays are pre-aggregated by track so that a popular track
    contributes only one row per group.
    """
    if fits_broadcast(tracks):
        return facts.selectExpr(*by, "track_id", "1L AS plays").join(tracks, "track_id")
    if not by:
        return track_plays(facts).join(tracks, "track_id")
    return join_balanced(track_plays(facts, by), tracks, "track_id", like=facts)


def count_artist_plays(
    facts: DataFrame, tracks: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count ``plays`` per group and non-null ``artist_id``."""
    return plays_by(facts, tracks.where(isnotnull("artist_id")), ["artist_id"], by)


def chart_sort_order(name_cols: Sequence[str]) -> list[Column]:
    """Return the chart sort order: plays descending, then names ascending with nulls last."""
    return [desc("plays"), *(asc_nulls_last(name) for name in name_cols)]


def rank_entries(
    entries: DataFrame,
    name_cols: Sequence[str],
    by: Sequence[str] = (),
    k: int = CHART_LENGTH,
) -> DataFrame:
    """Return the top ``k`` entries of each group, ranked in chart order."""
    return top_k(entries, by, chart_sort_order(name_cols), k).select(
        *by, "rank", *name_cols, "plays"
    )


def build_top_chart(
    facts: DataFrame,
    tracks: DataFrame,
    chart: str,
    by: Sequence[str] = (),
    k: int = CHART_LENGTH,
) -> DataFrame:
    """Build one of the ``CHARTS`` from ``facts``, per ``by`` group or overall."""
    name_cols = CHARTS[chart]
    return rank_entries(plays_by(facts, tracks, name_cols, by), name_cols, by, k)


def build_all_charts(
    facts: DataFrame,
    tracks: DataFrame,
    hot_keys: HotKeys,
    per: Sequence[str] = (),
    k: int = CHART_LENGTH,
) -> DataFrame:
    """Build all three charts, grouped by ``hot_keys.key`` and ``per``, with one dimension join.

    ``chart`` identifies each row's chart. ``title`` is the track or album name, or null for artists.
    """
    by = [*hot_keys.key, *per]
    titles = [
        struct(
            lit(chart).alias("chart"),
            (
                col(name_cols[0]) if len(name_cols) > 1 else lit(None).cast("string")
            ).alias("title"),
        )
        for chart, name_cols in CHARTS.items()
    ]

    def rank_charts(enriched: DataFrame) -> DataFrame:
        entries = (
            enriched.select(*by, "artist_name", "plays", inline(array(*titles)))
            .groupBy(*by, "chart", "title", "artist_name")
            .agg(F.sum("plays").alias("plays"))
        )
        return rank_entries(entries, ["title", "artist_name"], [*by, "chart"], k)

    metadata = tracks.select("track_id", "track_name", "artist_name", "album_name")
    return hot_keys.per_key(
        plays_with_metadata(facts, metadata, by), rank_charts, copies=len(CHARTS)
    )
