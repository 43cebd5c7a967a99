"""Artists with similar audiences, by exact Jaccard similarity.

A self-join on listener is quadratic in the largest number of artists per listener (``breadth``).
This module applies the size and prefix filters of Bayardo et al., "Scaling Up All Pairs Similarity
Search" (2007), so the highest-breadth listeners are used only to verify candidates, not to generate
them. No listener is dropped.

Candidate pairs are never shuffled. Each block of artists receives its listeners' artist lists, then
counts and ranks its pairs within the partition. Only that count is quadratic in the worst case.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bit_or,
    col,
    collect_list,
    count,
    desc,
    expr,
    inline,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
)

from playledger.analytics.audiences import (
    alias_as_other,
    jaccard_similarity,
    listener_artist_memberships,
)
from playledger.operators.joins import join_balanced, join_in_tiles, assign_tile
from playledger.operators.ranking import top_k
from playledger.session import get_shuffle_partitions
from playledger.sources.scratch import materialize

# Seed candidates taken on each side of an artist, with a listener's artists sorted by audience.
SEED_NEIGHBOURS = 3

# Number of highest-breadth listeners encoded in each artist's ``mask`` bitmask.
MASKED_LISTENERS = 64

_PAIR_COLUMNS = ["artist_id", "other_artist_id", "audience", "other_audience"]
_ARTIST_COLUMNS = ["artist_id", "audience", "mask", "floor", "last_guess"]


def most_similar_artists(facts: DataFrame, tracks: DataFrame, k: int = 5) -> DataFrame:
    """Return each artist's ``k`` most similar artists by audience. The result is exact."""
    # Pairs far outnumber plays, so encode artist ids as order-preserving numeric surrogate keys.
    track_artists = tracks.select("track_id", "artist_id").dropna()
    sorted_artists = track_artists.select("artist_id").distinct().orderBy("artist_id")
    artist_keys = materialize(
        sorted_artists.withColumn("number", monotonically_increasing_id())
    )
    encoded_tracks = materialize(
        join_balanced(track_artists, artist_keys, "artist_id").selectExpr(
            "track_id", "number AS artist_id"
        )
    )
    return (
        _find_top_k_similar(
            materialize(listener_artist_memberships(facts, encoded_tracks)), k
        )
        .withColumnsRenamed({"artist_id": "number", "other_artist_id": "other_number"})
        .join(artist_keys, "number")
        .join(artist_keys.toDF("similar_artist_id", "other_number"), "other_number")
        .select(
            "artist_id", "rank", "similar_artist_id", "shared_listeners", "similarity"
        )
    )


def _find_top_k_similar(memberships: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` matches for each artist.

    A few seed candidates per membership give each artist a lower bound (``floor``) on its top ``k``
    similarities. Candidate generation then prunes listeners and audience sizes that cannot reach it.
    """
    seeds = materialize(_top_k_matches(_seed_candidates(memberships, k), k))
    listeners = memberships.select("listener_id", "breadth").distinct()
    masked_listeners = top_k(
        listeners, [], [desc("breadth"), desc("listener_id")], MASKED_LISTENERS
    )
    listener_bits = materialize(
        masked_listeners.selectExpr("listener_id", "shiftleft(1L, rank - 1) AS bit")
    )
    memberships = join_balanced(
        memberships, listener_bits, "listener_id", "left"
    ).fillna({"bit": 0})
    limits = materialize(_pruning_bounds(memberships, seeds))

    memberships = join_balanced(memberships, limits, "artist_id")
    is_pruned = expr("bit != 0 AND (listener_id = broadest OR breadth >= spare_from)")
    cooccurrences = _cooccurrence_blocks(
        memberships.where(~is_pruned), memberships
    ).unionByName(_seeds_as_cooccurrences(seeds, limits))
    return _top_k_matches(_count_shared_listeners(cooccurrences), k, "block")


def _top_k_matches(pairs: DataFrame, k: int, *partition_cols: str) -> DataFrame:
    similarity = jaccard_similarity(
        col("shared_listeners"), "audience", "other_audience"
    )
    order = [desc("similarity"), "other_artist_id"]
    return top_k(
        pairs.withColumn("similarity", similarity),
        [*partition_cols, "artist_id"],
        order,
        k,
    )


def _seed_candidates(memberships: DataFrame, k: int) -> DataFrame:
    """Generate likely matches, with a lower bound on their ``shared_listeners``.

    Each artist is paired with its neighbours by audience size among a listener's artists, and with
    that listener's ``k + 1`` smallest artists. The latter outrank any other artist that shares only
    this listener, so the seeds include every top match based on a single shared listener.
    """
    artist = struct(*alias_as_other("audience", "artist_id"))
    audience_order = ["audience", "artist_id"]
    smallest_artists = (
        top_k(memberships, ["listener_id"], audience_order, k + 1)
        .groupBy("listener_id")
        .agg(collect_list(artist).alias("smallest"))
    )
    neighbour_window = (
        Window.partitionBy("listener_id", assign_tile("artist_id", "breadth"))
        .orderBy(*audience_order)
        .rowsBetween(-SEED_NEIGHBOURS, SEED_NEIGHBOURS)
    )
    with_neighbours = memberships.withColumn(
        "neighbours", collect_list(artist).over(neighbour_window)
    )
    return (
        join_balanced(
            with_neighbours, smallest_artists, "listener_id", like=memberships
        )
        .select("artist_id", "audience", inline(array_union("smallest", "neighbours")))
        .where("artist_id != other_artist_id")
        .groupBy(*_PAIR_COLUMNS)
        .agg(count("*").alias("shared_listeners"))
    )


def _pruning_bounds(memberships: DataFrame, seeds: DataFrame) -> DataFrame:
    """Compute each artist's listener ``mask``, similarity ``floor`` and prefix filter bounds.

    ``floor`` is the similarity of the lowest-ranked seed, ``last_guess``. Listeners with a breadth
    of at least ``spare_from`` can be pruned, as they are too few to reach the floor on their own.
    The ``broadest`` listener can always be pruned, because the seeds cover single-listener matches.
    """
    lower_bounds = seeds.groupBy("artist_id").agg(
        F.min("similarity").alias("floor"),
        max_by("other_artist_id", "rank").alias("last_guess"),
    )
    breadth_histogram = memberships.groupBy("artist_id", "audience", "breadth").agg(
        count("*").alias("listeners"),
        F.max("listener_id").alias("listener_id"),
        bit_or("bit").alias("mask"),
    )
    cumulative_listeners = F.sum("listeners").over(
        Window.partitionBy("artist_id").orderBy(desc("breadth"))
    )
    is_below_floor = expr("at_least / audience < floor")
    return (
        breadth_histogram.withColumn("at_least", cumulative_listeners)
        .join(lower_bounds, "artist_id")
        .groupBy("artist_id", "floor", "last_guess")
        .agg(
            (F.max(when(~is_below_floor, col("breadth"))) + 1).alias("spare_from"),
            max_by("listener_id", "breadth").alias("broadest"),
            bit_or("mask").alias("mask"),
        )
    )


def _can_reach_top_k(max_overlap: Column) -> Column:
    """Check whether ``max_overlap`` shared listeners would rank a pair at or above the last seed."""
    upper_bound = jaccard_similarity(
        least(max_overlap, "other_audience"), "audience", "other_audience"
    )
    wins_tie = expr("other_artist_id <= last_guess")
    return (upper_bound > col("floor")) | ((upper_bound == col("floor")) & wins_tie)


def _block_id(artists: DataFrame) -> Column:
    return pmod(
        F.hash("artist_id"), lit(get_shuffle_partitions(artists.sparkSession))
    ).alias("block")


def _cooccurrence_blocks(
    prefix_memberships: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Pair each block of a listener's ``artists`` with each tile of all their artists (``others``).

    Each row contributes one shared listener (``found``), unless the masks already count that listener.
    """
    listener_cols = ["listener_id", "breadth"]
    shared_count = expr("int(bit = 0) AS found")
    other_artist = struct(*alias_as_other("artist_id", "audience", "mask"))
    blocks = prefix_memberships.groupBy(
        *listener_cols, shared_count, _block_id(prefix_memberships)
    )
    tiles = memberships.groupBy(
        *listener_cols, assign_tile("artist_id", "breadth").alias("tile")
    )
    return join_in_tiles(
        blocks.agg(collect_list(struct(*_ARTIST_COLUMNS)).alias("artists")),
        tiles.agg(
            collect_list(other_artist).alias("others"),
            F.min("artist_id").alias("example"),
        ),
        *listener_cols,
        "example",
    ).select("block", "found", "artists", "others")


def _seeds_as_cooccurrences(seeds: DataFrame, limits: DataFrame) -> DataFrame:
    """Convert seeds to co-occurrences, so they are counted even if all their listeners are pruned."""
    masks = limits.select(*alias_as_other("artist_id", "mask"))
    pairs = join_balanced(seeds, masks, "other_artist_id").join(limits, "artist_id")
    return pairs.select(
        _block_id(pairs),
        lit(0).alias("found"),
        array(struct(*_ARTIST_COLUMNS)).alias("artists"),
        array(struct("other_artist_id", "other_audience", "other_mask")).alias(
            "others"
        ),
    )


def _count_shared_listeners(cooccurrences: DataFrame) -> DataFrame:
    """Count exact ``shared_listeners`` for top-k candidates, keeping them partitioned by block."""
    masked_overlap = expr("bit_count(mask & other_mask)")
    max_unmasked_overlap = expr(
        "least(audience - bit_count(mask), other_audience - bit_count(other_mask))"
    )
    return (
        cooccurrences.repartitionById(
            get_shuffle_partitions(cooccurrences.sparkSession), "block"
        )
        .select("block", "found", "others", inline("artists"))
        .select("block", "found", *_ARTIST_COLUMNS, inline("others"))
        .where(
            _can_reach_top_k(masked_overlap + max_unmasked_overlap)
            & expr("artist_id != other_artist_id")
        )
        .groupBy("block", *_PAIR_COLUMNS)
        .agg((F.max(masked_overlap) + F.sum("found")).alias("shared_listeners"))
    )
