"""Tests for model quality on held-out plays and for the absence of data leakage."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from playledger.models.queries import DEFAULT_CUTOFF
from playledger.models.recommendations import recommend_artists
from playledger.models.returns import predict_listener_return
from playledger.models.segments import habit_clusters, mean_profiles_table
from playledger.operators.facts import is_played_before
from playledger.plain_sql import build_plain_sql
from playledger.sources.dataset import Dataset
from tests.support import make_facts_df, rows, sql_rows, write_dataset

VALID_FACTS_SQL = (
    f"(FROM ({build_plain_sql('timed_facts')}) WHERE played_ts IS NOT NULL)"
)
CUTOFF = f"TIMESTAMP '{DEFAULT_CUTOFF:%Y-%m-%d}'"


def get_artists_by_listener(data_dir, cutoff_operator):
    artists_by_listener = defaultdict(set)
    for listener_id, artist_id in sql_rows(
        data_dir,
        f"""SELECT DISTINCT listener_id, artist_id FROM {VALID_FACTS_SQL} JOIN dim_tracks USING (track_id)
        WHERE artist_id IS NOT NULL AND played_ts {cutoff_operator} {CUTOFF}""",
    ):
        artists_by_listener[listener_id].add(artist_id)
    return artists_by_listener


def validate_recommendations(data_dir, recommendations):
    """Validate the recommendation lists and reported metrics; return (hits, baseline_hits)."""
    train = get_artists_by_listener(data_dir, "<")
    holdout = get_artists_by_listener(data_dir, ">=")
    listener_counts = Counter(
        artist for artists in train.values() for artist in artists
    )
    artists_by_popularity = sorted(
        listener_counts, key=lambda artist: (-listener_counts[artist], artist)
    )
    recs_by_listener = defaultdict(list)
    for listener_id, *rec in rows(recommendations.suggestions):
        recs_by_listener[listener_id].append(rec)
    assert recs_by_listener.keys() <= train.keys()

    hits = baseline_hits = 0
    for listener_id, played_artists in train.items():
        candidates = [
            artist for artist in artists_by_popularity if artist not in played_artists
        ]
        ranks, artists, scores = (
            [rec[i] for rec in recs_by_listener[listener_id]] for i in range(3)
        )
        assert ranks == list(range(1, len(candidates[:5]) + 1))
        assert len(set(artists) & set(candidates)) == len(artists)
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()
        hits += len(holdout[listener_id] & set(artists))
        baseline_hits += len(holdout[listener_id] & set(candidates[:5]))
    assert recommendations.quality == {"hits": hits, "baseline_hits": baseline_hits}
    return hits, baseline_hits


def test_recommendations_outperform_popularity_baseline(spark, large_data):
    data = Dataset(spark, large_data)
    recommendations = recommend_artists(data.facts(), data.tracks(), DEFAULT_CUTOFF)
    hits, baseline_hits = validate_recommendations(large_data, recommendations)
    assert hits >= 1.1 * baseline_hits


def test_recommendations_favor_related_artists_and_exclude_played_artists(
    spark, tmp_path
):
    plays_by_listener = {
        listener_id: ["pop1", "pop2", "pop3", "pop4", "pop1", "pop3"]
        for listener_id in range(6)
    }
    plays_by_listener |= {
        6: ["jazz1", "jazz2", "jazz3", "jazz1"],
        7: ["jazz1", "jazz2"],
        8: ["alone"],
    }
    facts = [
        (listener_id, f"2024-12-01T10:{minute:02}:00Z", artist, 1)
        for listener_id, artists in plays_by_listener.items()
        for minute, artist in enumerate(artists)
    ]
    tracks = [
        (artist, None, None, artist, None, None)
        for artist in {fact[2] for fact in facts}
    ]
    data = Dataset(
        spark, write_dataset(tmp_path, fact_listening_history=facts, dim_tracks=tracks)
    )
    recommendations_df, _ = recommend_artists(
        data.facts(), data.tracks(), DEFAULT_CUTOFF, k=2
    )
    assert rows(recommendations_df.where("listener_id >= 7").drop("score")) == [
        (7, 1, "jazz3"),
        (7, 2, "pop1"),
        (8, 1, "pop1"),
        (8, 2, "pop2"),
    ]


def test_recommendations_ignore_held_out_plays(spark, awkward_data):
    data = Dataset(spark, awkward_data)
    full_history_recs = recommend_artists(data.facts(), data.tracks(), DEFAULT_CUTOFF)
    validate_recommendations(awkward_data, full_history_recs)
    train_df = data.facts().where(is_played_before(DEFAULT_CUTOFF))
    train_only_recs = recommend_artists(train_df, data.tracks(), DEFAULT_CUTOFF)
    assert rows(train_only_recs.suggestions) == rows(full_history_recs.suggestions)


def area_under_roc(positives, negatives):
    sorted_negatives = np.sort(negatives)
    doubled_ranks = np.searchsorted(sorted_negatives, positives) + np.searchsorted(
        sorted_negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(sorted_negatives)


def get_listeners_with_history(data_dir):
    return sql_rows(
        data_dir,
        f"""SELECT listener_id, count(*) FILTER (played_ts < {CUTOFF}) AS past_plays,
            max(played_ts) FILTER (played_ts < {CUTOFF}),
            bool_or(played_ts >= {CUTOFF} AND played_ts < {CUTOFF} + INTERVAL 7 DAY)
        FROM {VALID_FACTS_SQL} GROUP BY listener_id HAVING past_plays > 0""",
    )


def test_forecast_meets_baselines_without_data_leakage(spark, large_data):
    facts_df = Dataset(spark, large_data).facts()
    forecast = predict_listener_return(facts_df, DEFAULT_CUTOFF)
    predictions = rows(forecast.predictions)
    assert [row[:4] for row in predictions] == get_listeners_with_history(large_data)

    _, _, last_play_times, returned, probability = map(
        np.array, zip(*predictions, strict=True)
    )
    recency = np.array([played_ts.timestamp() for played_ts in last_play_times])
    metrics = {
        "auc": area_under_roc(probability[returned], probability[~returned]),
        "baseline_auc": area_under_roc(recency[returned], recency[~returned]),
        "mean_squared_error": np.mean((probability - returned) ** 2),
        "baseline_mean_squared_error": returned.var(),
    }
    assert forecast.quality == pytest.approx(metrics)
    assert metrics["auc"] >= metrics["baseline_auc"] - 0.01
    assert metrics["mean_squared_error"] < metrics["baseline_mean_squared_error"]

    train_only_forecast = predict_listener_return(
        facts_df.where(is_played_before(DEFAULT_CUTOFF)), DEFAULT_CUTOFF
    )
    assert [row[-1] for row in rows(train_only_forecast.predictions)] == pytest.approx(
        probability, abs=1e-9
    )


def test_forecast_handles_edge_case_histories(spark, awkward_data):
    forecast = predict_listener_return(
        Dataset(spark, awkward_data).facts(), DEFAULT_CUTOFF
    )
    predictions = rows(forecast.predictions)
    assert [row[:4] for row in predictions] == get_listeners_with_history(awkward_data)
    assert all(0 <= row[-1] <= 1 for row in predictions)


def test_forecast_defaults_to_50_percent_without_training_weeks(spark):
    facts_df = make_facts_df(spark, [(1, "2024-12-15T23:59:59.999999Z", None, None)])
    forecast = predict_listener_return(facts_df, DEFAULT_CUTOFF)
    assert rows(forecast.predictions, "past_plays", "returned", "probability") == [
        (1, False, 0.5)
    ]


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def reference_k_means_cost(points, seed):
    centroids = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), 4, replace=False
    )
    for _ in range(50):
        labels = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return squared_distances(points, centroids).min(axis=1).sum()


def cluster_and_validate_profiles(spark, data_dir, model_path):
    """Cluster listeners and validate the result; return profiles and squared centroid distances."""
    hourly_plays = defaultdict(lambda: np.zeros(24))
    count_sql = f"SELECT listener_id, hour(played_ts), count(*) FROM {VALID_FACTS_SQL} GROUP BY ALL"
    for listener_id, hour, plays in sql_rows(data_dir, count_sql):
        hourly_plays[listener_id][hour] = plays
    assignments = rows(habit_clusters(Dataset(spark, data_dir).facts(), model_path))
    assert [row[:3] for row in assignments] == [
        (key, h.sum(), h.argmax()) for key, h in hourly_plays.items()
    ]

    profiles = np.array([plays / plays.sum() for plays in hourly_plays.values()])
    labels, distances = (
        np.array([row[column] for row in assignments]) for column in (3, 4)
    )
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    stored_centroids = rows(mean_profiles_table(spark, model_path).read())
    assert np.allclose([row[-1] for row in stored_centroids], centroids)
    centroid_distances = squared_distances(profiles, centroids)
    assert np.allclose(distances, centroid_distances[np.arange(len(profiles)), labels])
    assert np.mean(np.isclose(distances, centroid_distances.min(axis=1))) >= 0.98
    return profiles, distances


def test_clustering_cost_is_close_to_best_of_ten_reference_runs(
    spark, tmp_path, large_data
):
    profiles, distances = cluster_and_validate_profiles(spark, large_data, tmp_path)
    assert distances.sum() <= 1.25 * min(
        reference_k_means_cost(profiles, seed) for seed in range(10)
    )


def test_small_dataset_produces_four_non_empty_clusters(spark, tmp_path, awkward_data):
    cluster_and_validate_profiles(spark, awkward_data, tmp_path)


def test_identical_profiles_share_a_cluster(spark, tmp_path):
    plays = [(1, "08:00"), (2, "08:00"), (2, "08:30"), (3, "20:00")]
    facts_df = make_facts_df(
        spark,
        [
            (listener_id, f"2025-01-03T{time}:00Z", None, None)
            for listener_id, time in plays
        ],
    )
    assignments = rows(
        habit_clusters(facts_df, tmp_path), "listener_id", "cluster", "distance"
    )
    assert assignments in [[(1, n, 0.0), (2, n, 0.0), (3, 1 - n, 0.0)] for n in (0, 1)]
