"""Tests that compare the pruned similarity searches with brute-force, all-pairs results."""

import random
from itertools import combinations

import pytest

from playledger.analytics import similar_artists
from playledger.analytics.similar_artists import most_similar_artists
from playledger.analytics.similar_listeners import similar_listeners
from playledger.operators import joins
from playledger.plain_sql import build_plain_sql
from playledger.sources.dataset import Dataset
from tests.support import assert_matches_sql, rows, shuffles, sql_rows, write_dataset

NUM_ARTISTS = 120


def generate_listener_artist_sets(seed):
    """Generate artist sets for clusters of similar listeners.

    One artist appears in every set, and two listeners play all or nearly all artists.
    """
    rng = random.Random(seed)
    artist_sets = [set(range(NUM_ARTISTS)), set(range(NUM_ARTISTS - 1))]
    for _cluster in range(50):
        core_artists = rng.sample(range(NUM_ARTISTS - 20), rng.choice([1, 9, 12, 30]))
        for _listener in range(rng.choice([1, 2, 6])):
            sampled_artists = {artist for artist in core_artists if rng.random() < 0.85}
            artist_sets.append(
                {0}
                | sampled_artists
                | set(rng.sample(range(NUM_ARTISTS - 10), rng.randrange(3)))
            )
    return artist_sets


@pytest.fixture
def dataset_of(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "TILE_SIZE", 16)

    def build_dataset(artist_sets):
        tracks = [
            (f"t{n}", None, None, f"a{n}", None, None) for n in range(NUM_ARTISTS)
        ]
        tracks.append(("uncredited", None, None, None, None, None))
        facts = [
            (listener_id, f"unreadable {i}", track_id, None)
            for listener_id, artists in enumerate(artist_sets)
            for i, track_id in enumerate(
                [None, "uncredited", "t0", *(f"t{n}" for n in artists)]
            )
        ]
        data_dir = write_dataset(
            tmp_path, fact_listening_history=facts, dim_tracks=tracks
        )
        return Dataset(spark, data_dir)

    return build_dataset


@pytest.mark.parametrize(("seed", "masked"), [(1, 64), (2, 64), (2, 1)])
def test_similar_artists_match_reference_sql(dataset_of, monkeypatch, seed, masked):
    monkeypatch.setattr(similar_artists, "MASKED_LISTENERS", masked)
    data = dataset_of(generate_listener_artist_sets(seed))
    assert_matches_sql(
        most_similar_artists(data.facts(), data.tracks()),
        data.folder,
        "similar_artists",
    )


def test_listeners_with_many_artists_do_not_cause_quadratic_shuffle_growth(spark):
    def count_shuffled_rows(num_artists):
        tracks_df = spark.range(num_artists).selectExpr(
            "string(id) AS track_id", "track_id AS artist_id"
        )
        plays_df = spark.range(20 * num_artists).where("xxhash64(id) > 0")
        facts_df = plays_df.selectExpr(
            "id % 20 AS listener_id", "string(id div 20) AS track_id"
        )
        with shuffles(spark) as stages:
            assert (
                len(most_similar_artists(facts_df, tracks_df).collect())
                == 5 * num_artists
            )
        return sum(map(sum, stages))

    assert count_shuffled_rows(1_000) < 2.3 * count_shuffled_rows(500)


@pytest.mark.parametrize("threshold", [0.5, 0.3])
def test_similar_listeners_have_no_false_positives_and_high_recall(
    dataset_of, threshold
):
    artist_sets = generate_listener_artist_sets(seed=3)
    artist_sets += [set(range(10)), set(range(20)), set(range(9))]
    expected_pairs = {
        (listener_a, listener_b, len(a & b), len(a & b) / len(a | b))
        for (listener_a, a), (listener_b, b) in combinations(enumerate(artist_sets), 2)
        if min(len(a), len(b)) >= 10 and len(a & b) / len(a | b) >= threshold
    }
    data = dataset_of(artist_sets)
    actual_pairs = rows(similar_listeners(data.facts(), data.tracks(), threshold))
    assert len(expected_pairs) > 30
    assert set(actual_pairs) <= expected_pairs
    assert len(actual_pairs) == len(set(actual_pairs)) >= 0.99 * len(expected_pairs)


@pytest.mark.parametrize("dataset", ["awkward_data", "large_data"])
def test_similar_listeners_have_full_recall_on_sample_datasets(spark, request, dataset):
    data = Dataset(spark, request.getfixturevalue(dataset))
    expected_pairs = sql_rows(
        data.folder,
        f"""WITH heard AS (FROM ({build_plain_sql("heard_artists")}) WHERE breadth >= 10)
        SELECT a.listener_id, b.listener_id AS other_listener_id, count(*),
            count(*) / (a.breadth + b.breadth - count(*)) AS similarity
        FROM heard a JOIN heard b ON a.artist_id = b.artist_id AND a.listener_id < b.listener_id
        GROUP BY a.listener_id, b.listener_id, a.breadth, b.breadth
        HAVING similarity >= 0.5""",
    )
    assert rows(similar_listeners(data.facts(), data.tracks())) == expected_pairs != []
