"""Query entry points that take ``(spark, sf_dir)`` and run an analysis on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from playledger.analytics import (
    catalog,
    flow,
    habits,
    lookups,
    polls,
    quality,
    sketches,
    tastes,
)
from playledger.analytics.similar_artists import most_similar_artists
from playledger.analytics.similar_listeners import similar_listeners
from playledger.sources.dataset import Dataset
from playledger.sources.scratch import ScratchFolder


def replay_scheduled_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate one incremental load per page, advancing the cursor after each run."""
    dataset = Dataset(spark, sf_dir)
    return polls.replay_scheduled_runs(dataset.pages(), dataset.facts())


def page_overflow_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find polls that hit the page size limit without overlapping known history."""
    dataset = Dataset(spark, sf_dir)
    return polls.page_overflow_gaps(dataset.pages(), dataset.facts())


def reconcile_pages_with_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify valid plays in the raw pages as stored, conflicting, missed or pending."""
    dataset = Dataset(spark, sf_dir)
    return polls.reconcile_pages_with_facts(dataset.pages(), dataset.stored())


def stalled_listeners(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find listeners whose latest pages were all rejected."""
    return polls.stalled_listeners(Dataset(spark, sf_dir).pages())


def lookup_outcomes_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count daily track lookup attempts by outcome."""
    return lookups.lookup_outcomes_daily(Dataset(spark, sf_dir).responses())


def lookup_retry_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report retry outcomes for track lookups whose first attempt failed."""
    dataset = Dataset(spark, sf_dir)
    return lookups.lookup_retry_audit(dataset.responses(), dataset.retry_headers())


def duplicate_instant_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate plays stored with different formats of the same timestamp."""
    return quality.duplicate_instant_audit(Dataset(spark, sf_dir).facts())


def metadata_coverage_weekly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report weekly plays and listening time with missing track metadata."""
    dataset = Dataset(spark, sf_dir)
    return quality.metadata_coverage_weekly(dataset.facts(), dataset.tracks())


def artist_name_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find cases where ranking by name merges different artists or splits a single artist."""
    dataset = Dataset(spark, sf_dir)
    return quality.artist_name_conflicts(dataset.facts(), dataset.tracks())


def track_metadata_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every version of each track's metadata with its validity period."""
    return catalog.track_metadata_history(Dataset(spark, sf_dir).responses())


def response_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count track documents by day, top-level field and JSON type."""
    return catalog.response_schema_drift(Dataset(spark, sf_dir).responses())


def credited_artist_plays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count plays for every credited artist, including guests."""
    dataset = Dataset(spark, sf_dir)
    return catalog.credited_artist_plays(dataset.facts(), dataset.responses())


def track_identity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group track ids that refer to the same song and sum each group's plays."""
    dataset = Dataset(spark, sf_dir)
    return catalog.track_identity_groups(
        dataset.facts(), dataset.tracks(), dataset.responses()
    )


def listening_time_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up plays, listening time and distinct tracks by day, week, listener and overall."""
    return habits.listening_time_rollup(Dataset(spark, sf_dir).facts())


def time_heard_weekly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute weekly listening time, adjusted for tracks interrupted by the next play."""
    return habits.time_heard_weekly(Dataset(spark, sf_dir).facts())


def listening_clock(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each listener's plays by weekday and hour."""
    return habits.listening_clock(Dataset(spark, sf_dir).facts())


def listening_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listener's longest and most recent streak of consecutive listening days."""
    return habits.listening_streaks(Dataset(spark, sf_dir).facts())


def listener_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute listener retention by weekly cohort."""
    return habits.listener_retention(Dataset(spark, sf_dir).facts())


def rolling_artist_chart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listener's top five artists over a rolling seven-day window at each midnight."""
    dataset = Dataset(spark, sf_dir)
    return tastes.rolling_artist_chart(dataset.facts(), dataset.tracks())


def weekly_chart_movers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return week-over-week rank changes for each listener's top five artists."""
    dataset = Dataset(spark, sf_dir)
    return tastes.weekly_chart_movers(dataset.facts(), dataset.tracks())


def artist_discovery_weekly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count artists played for the first time, per listener and week."""
    dataset = Dataset(spark, sf_dir)
    return tastes.artist_discovery_weekly(dataset.facts(), dataset.tracks())


def popularity_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how mainstream each listener's taste is."""
    dataset = Dataset(spark, sf_dir)
    return tastes.popularity_profile(dataset.facts(), dataset.tracks())


def next_track_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five most frequent next tracks for each track."""
    return flow.next_track_transitions(Dataset(spark, sf_dir).facts())


def track_skip_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how often each track is skipped before its halfway point."""
    return flow.track_skip_rates(Dataset(spark, sf_dir).facts())


def artist_flow_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score artists by PageRank over within-session transitions."""
    dataset = Dataset(spark, sf_dir)
    return flow.artist_flow_rank(dataset.facts(), dataset.tracks())


def similar_artists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each artist's five most similar artists by audience overlap."""
    dataset = Dataset(spark, sf_dir)
    return most_similar_artists(dataset.facts(), dataset.tracks())


def approx_similar_listeners(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of listeners with highly similar artist sets."""
    dataset = Dataset(spark, sf_dir)
    return similar_listeners(dataset.facts(), dataset.tracks())


def approx_artist_audience(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each artist's weekly and overall audience from stored weekly sketches."""
    dataset = Dataset(spark, sf_dir)
    summaries = sketches.AudienceSummaries(spark, ScratchFolder(spark).path)
    summaries.update(dataset.facts(), dataset.tracks())
    return summaries.estimates()


def approx_heavy_tracks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each week's heavy-hitter tracks by share of plays."""
    return sketches.heavy_hitter_tracks(Dataset(spark, sf_dir).facts())


def approx_listening_time_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate percentiles of weekly listening time across listeners."""
    return sketches.listening_time_quantiles(Dataset(spark, sf_dir).facts())
