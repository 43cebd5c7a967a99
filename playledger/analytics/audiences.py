"""Listener-artist membership sets used by the similarity searches.

``audience`` is an artist's distinct listener count; ``breadth`` is a listener's distinct artist
count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from playledger.operators.charts import count_artist_plays
from playledger.operators.joins import join_balanced
from playledger.sources.scratch import materialize


def jaccard_similarity(overlap: Column, size_col: str, other_size_col: str) -> Column:
    """Compute Jaccard similarity from two set sizes and their intersection size, ``overlap``."""
    return overlap / (col(size_col) + col(other_size_col) - overlap)


def listener_artist_memberships(facts: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return one row per listener and artist played, with ``audience`` and ``breadth``."""
    memberships = materialize(
        count_artist_plays(facts, tracks, ["listener_id"]).drop("plays")
    )
    audiences = memberships.groupBy("artist_id").agg(count("*").alias("audience"))
    breadths = memberships.groupBy("listener_id").agg(count("*").alias("breadth"))
    with_audience = join_balanced(memberships, audiences, "artist_id")
    return join_balanced(with_audience, breadths, "listener_id", like=memberships)


def alias_as_other(*columns: str) -> list[Column]:
    """Alias the columns with an ``other_`` prefix for the second side of a pair."""
    return [col(column).alias(f"other_{column}") for column in columns]
