"""Tests that approximate aggregates stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest

from playledger.analytics import queries
from playledger.analytics.sketches import PERCENTILES, AudienceSummaries
from playledger.plain_sql import build_plain_sql
from playledger.sources.dataset import Dataset
from tests.support import rows, sql_rows, write_dataset

VALID_FACTS_SQL = (
    f"(FROM ({build_plain_sql('timed_facts')}) WHERE played_ts IS NOT NULL)"
)


@pytest.fixture(scope="module")
def crowded_data(tmp_path_factory):
    """Write a dataset whose weekly listener and track cardinality is too high for exact sketches."""
    rng = random.Random(5)
    facts = [
        (
            rng.randrange(60_000),
            f"2024-12-{rng.choice([23, 30])}T10:00:00.{i:06}Z",
            f"t{int(rng.paretovariate(0.7))}" if i % 2 else f"rare{i}",
            rng.choice([None, rng.randrange(10**6)]),
        )
        for i in range(120_000)
    ]
    tracks = [(f"t{i}", None, None, f"a{i}", None, None) for i in range(200)]
    data_dir = tmp_path_factory.mktemp("crowded")
    return write_dataset(data_dir, fact_listening_history=facts, dim_tracks=tracks)


@pytest.fixture(params=["awkward_data", "crowded_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_audience_estimates_are_within_error_bounds(spark, folder):
    exact_rows = sql_rows(
        folder,
        f"""SELECT artist_id, week_start, count(*), count(DISTINCT listener_id)
        FROM {VALID_FACTS_SQL} JOIN dim_tracks USING (track_id) WHERE artist_id IS NOT NULL
        GROUP BY artist_id, ROLLUP (week_start)""",
    )
    approx_rows = rows(queries.approx_artist_audience(spark, folder))
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for (*_, estimate), (*_, num_listeners) in zip(
        approx_rows, exact_rows, strict=True
    ):
        assert estimate >= 1 and abs(estimate - num_listeners) <= max(
            2, 0.05 * num_listeners
        )


def test_stored_audience_sketches_merge_across_selected_weeks(
    spark, tmp_path, awkward_data
):
    data = Dataset(spark, awkward_data)
    summaries = AudienceSummaries(spark, tmp_path)
    summaries.update(data.facts(), data.tracks())
    summaries.update(data.facts().where("play_date >= '2024-12-23'"), data.tracks())
    estimates_df = summaries.estimates([date(2024, 12, 2), date(2024, 12, 23)])
    assert rows(
        estimates_df.where("week_start IS NULL").drop("week_start")
    ) == sql_rows(
        awkward_data,
        f"""SELECT artist_id, count(*), count(DISTINCT listener_id)
        FROM {VALID_FACTS_SQL} JOIN dim_tracks USING (track_id)
        WHERE artist_id IS NOT NULL AND week_start IN ('2024-12-02', '2024-12-23')
        GROUP BY artist_id""",
    )


def test_heavy_hitter_tracks_are_within_error_bounds(spark, folder):
    count_sql = f"SELECT week_start, track_id, count(*) FROM {VALID_FACTS_SQL} WHERE track_id IS NOT NULL"
    exact_counts = {
        (week, track): n
        for week, track, n in sql_rows(folder, f"{count_sql} GROUP BY ALL")
    }
    plays_by_week = Counter()
    for (week, _), plays in exact_counts.items():
        plays_by_week[week] += plays

    approx_rows = rows(queries.approx_heavy_tracks(spark, folder))
    heavy_hitters = {
        key
        for key, plays in exact_counts.items()
        if plays >= 0.002 * plays_by_week[key[0]]
    }
    assert heavy_hitters <= {row[:2] for row in approx_rows}
    for week, track, total, estimate in approx_rows:
        assert total == plays_by_week[week]
        assert (
            abs(estimate - exact_counts[week, track])
            <= 0.001 * total
            <= exact_counts[week, track]
        )


def test_listening_time_quantiles_are_within_rank_error_bounds(spark, folder):
    totals_sql = f"SELECT week_start, coalesce(sum(duration_ms), 0)::BIGINT FROM {VALID_FACTS_SQL}"
    totals = defaultdict(list)
    for week, total in sql_rows(
        folder, f"{totals_sql} GROUP BY week_start, listener_id"
    ):
        totals[week].append(total)

    approx_rows = rows(queries.approx_listening_time_quantiles(spark, folder))
    assert [row[:2] for row in approx_rows] == [
        (week, p) for week in totals for p in PERCENTILES
    ]
    for week, percentile, num_listeners, estimate in approx_rows:
        min_rank = bisect_left(totals[week], estimate) + 1
        max_rank = bisect_right(totals[week], estimate)
        tolerance = 0.01 * num_listeners + 1
        assert num_listeners == len(totals[week]) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= num_listeners * percentile / 100
            <= max_rank + tolerance
        )
