"""Listeners with similar artist sets, by Jaccard similarity.

A self-join on artist is quadratic in the largest audience. Instead, locality-sensitive hashing (LSH)
pairs listeners only if a band of their MinHash signatures matches. All reported values are exact.
"""

from math import ceil, log, log1p

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from playledger.analytics.audiences import (
    alias_as_other,
    jaccard_similarity,
    listener_artist_memberships,
)
from playledger.operators.joins import join_balanced, join_in_tiles
from playledger.sources.scratch import materialize

# Probability of missing a pair exactly at the threshold. It is far lower for more similar pairs.
FALSE_NEGATIVE_RATE = 0.001

# Use the longest band for which a pair at the threshold still collides with this probability.
BAND_HIT_RATE, LONGEST_BAND = 0.08, 12

# Size of a listener's bitmap fingerprint in 64-bit words. Each artist flips one bit.
FINGERPRINT_WORDS = 4

_PAIR_COLUMNS = ["listener_id", "other_listener_id", "breadth", "other_breadth"]


def similar_listeners(
    facts: DataFrame, tracks: DataFrame, threshold: float = 0.5, min_artists: int = 10
) -> DataFrame:
    """Return listener pairs with at least ``min_artists`` each and similarity >= ``threshold``.

    Whether a pair is found depends only on its two artist sets and the threshold.
    """
    num_bands, rows_per_band = choose_lsh_params(threshold)
    memberships = materialize(
        listener_artist_memberships(facts, tracks).where(col("breadth") >= min_artists)
    )
    candidates = _candidate_pairs(
        _assign_lsh_buckets(memberships, num_bands, rows_per_band), threshold
    )
    listener_artists = memberships.select("listener_id", "artist_id", "breadth")
    other_listener_artists = memberships.select(
        *alias_as_other("listener_id"), "artist_id"
    )
    return (
        join_in_tiles(
            candidates, listener_artists, "listener_id", "breadth", "artist_id"
        )
        .join(other_listener_artists, ["other_listener_id", "artist_id"])
        .groupBy(*_PAIR_COLUMNS)
        .agg(count("*").alias("shared_artists"))
        .select(
            least("listener_id", "other_listener_id").alias("listener_id"),
            greatest("listener_id", "other_listener_id").alias("other_listener_id"),
            "shared_artists",
            jaccard_similarity(col("shared_artists"), "breadth", "other_breadth").alias(
                "similarity"
            ),
        )
        .where(col("similarity") >= threshold)
    )


def choose_lsh_params(threshold: float) -> tuple[int, int]:
    """Return the band count and rows per band that meet ``FALSE_NEGATIVE_RATE`` at ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    similarity = min(threshold, 0.99)
    rows_per_band = min(LONGEST_BAND, max(1, int(log(BAND_HIT_RATE, similarity))))
    return (
        ceil(log(FALSE_NEGATIVE_RATE) / log1p(-(similarity**rows_per_band))),
        rows_per_band,
    )


def _assign_lsh_buckets(
    memberships: DataFrame, num_bands: int, rows_per_band: int
) -> DataFrame:
    """Return each listener's non-singleton LSH buckets, with ``fingerprint`` and ``bucket_size``."""
    bit_index = f"pmod(hash(artist_id), {64 * FINGERPRINT_WORDS})"
    words = [
        expr(
            f"bit_xor(if({bit_index} div 64 = {word}, shiftleft(1L, {bit_index} % 64), 0))"
        )
        for word in range(FINGERPRINT_WORDS)
    ]
    fingerprints = memberships.groupBy("listener_id", "breadth").agg(
        array(*words).alias("fingerprint")
    )
    min_hashes = [
        F.min(xxhash64("band", lit(row), "artist")) for row in range(rows_per_band)
    ]
    listener_buckets = materialize(
        memberships.withColumn("artist", xxhash64("artist_id"))
        .withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .groupBy("listener_id", "band")
        .agg(xxhash64(*min_hashes).alias("bucket"))
        .drop("band")
    )
    bucket_sizes = listener_buckets.groupBy("bucket").agg(
        count("*").alias("bucket_size")
    )
    shared_buckets = join_balanced(
        listener_buckets, bucket_sizes.where("bucket_size > 1"), "bucket"
    )
    return materialize(shared_buckets.join(fingerprints, "listener_id"))


def _candidate_pairs(buckets: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs that share a bucket and pass the size and bitmap filters.

    The Hamming distance of two fingerprints is at most the size of the symmetric difference of
    their artist sets (Sandes et al., "Bitmap Filter", 2017).
    """
    other_listeners = buckets.select(
        "bucket",
        "bucket_size",
        *alias_as_other("listener_id", "breadth", "fingerprint"),
    )
    hamming_distance = " + ".join(
        f"bit_count(fingerprint[{word}] ^ other_fingerprint[{word}])"
        for word in range(FINGERPRINT_WORDS)
    )
    fingerprint_bound = expr(f"(breadth + other_breadth - ({hamming_distance})) / 2")
    max_overlap = least("other_breadth", fingerprint_bound)
    return (
        join_in_tiles(
            buckets, other_listeners, "bucket", "bucket_size", "other_listener_id"
        )
        .where(
            struct("other_breadth", "other_listener_id")
            < struct("breadth", "listener_id")
        )
        .where(jaccard_similarity(max_overlap, "breadth", "other_breadth") >= threshold)
        .select(*_PAIR_COLUMNS)
        .distinct()
    )
