"""Queries that apply each operator to a dataset directory, as functions of ``(spark, sf_dir)``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import extract, lit, weekofyear

from playledger import schemas
from playledger.operators import charts, contract, cursor, facts, pages, report, tracks
from playledger.sources.dataset import DEFAULT_AS_OF, Dataset
from playledger.sources.scratch import materialize

_VIOLATION_CONTEXT = ("batch_id", "listener_id", "played_at")


def scan_play_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode each page into a typed, nested row with its item count and array of plays."""
    return pages.deduplicate_pages(pages.decode_pages(Dataset(spark, sf_dir).pages()))


def flatten_plays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five fields of every play on every page, without validation."""
    return pages.flatten_plays(Dataset(spark, sf_dir).pages())


def drop_trackless_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the indexes of the items that flattening skips because they have no track."""
    return pages.find_trackless_items(Dataset(spark, sf_dir).pages())


def project_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project staged plays onto the fact table schema, with parsed time columns."""
    return facts.project_facts(Dataset(spark, sf_dir).staged())


def project_track_metadata(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the dimension columns and ``usable`` flag of every successful lookup."""
    decoded = tracks.decode_responses(Dataset(spark, sf_dir).responses())
    return decoded.select(
        "response_id", "track_id", "usable", *schemas.TRACK_METADATA.names
    )


def rolling_window(
    spark: SparkSession, sf_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the facts from the last seven days."""
    return facts.filter_rolling_window(Dataset(spark, sf_dir).facts(), as_of)


def iso_week_scope(
    spark: SparkSession, sf_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the facts from the current ISO week, with the ISO year and week number."""
    week_facts = facts.filter_iso_week(Dataset(spark, sf_dir).facts(), as_of)
    iso_year = extract(lit("yearofweek"), "play_date")
    return week_facts.withColumns(
        {"iso_year": iso_year, "iso_week": weekofyear("play_date")}
    )


def contract_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all data contract violations in the staged plays."""
    return contract.find_violations(Dataset(spark, sf_dir).staged(), _VIOLATION_CONTEXT)


def check_not_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return not-null violations in the five fields of staged plays."""
    return contract.find_violations(
        Dataset(spark, sf_dir).staged(), _VIOLATION_CONTEXT, "not_null"
    )


def check_timestamp_format(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return violations for staged plays whose timestamp does not match the service's format."""
    staged = Dataset(spark, sf_dir).staged()
    return contract.find_violations(staged, _VIOLATION_CONTEXT, "timestamp_format")


def check_positive_duration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return violations for staged plays whose duration is zero or negative."""
    staged = Dataset(spark, sf_dir).staged()
    return contract.find_violations(staged, _VIOLATION_CONTEXT, "positive_duration")


def high_watermark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cursor of every listener with stored or staged plays."""
    data = Dataset(spark, sf_dir)
    listeners = data.staged().select("listener_id")
    return cursor.get_max_cursors(
        data.cursors().unionByName(listeners, allowMissingColumns=True)
    )


def plays_after_cursor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the staged plays that are newer than their listener's stored history."""
    data = Dataset(spark, sf_dir)
    new_plays = cursor.filter_plays_after_cursor(
        facts.with_play_time(data.staged()), data.cursors()
    )
    return new_plays.select(*schemas.STAGED_PLAY.names, "cursor_ms")


def distinct_track_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct track ids of staged plays."""
    return tracks.distinct_track_ids(Dataset(spark, sf_dir).staged())


def uncached_track_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct track ids of staged plays that have no cached metadata."""
    data = Dataset(spark, sf_dir)
    return tracks.uncached_track_ids(data.staged(), data.tracks())


def lookup_track_metadata(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first usable response for each uncached track in the staged plays."""
    # Materialize the ids so that Spark knows their size and can avoid shuffling response bodies.
    track_ids = materialize(uncached_track_ids(spark, sf_dir))
    responses = tracks.look_up_tracks(track_ids, Dataset(spark, sf_dir).responses())
    return tracks.get_first_usable_responses(responses).select(
        *schemas.TRACK.names, "response_id"
    )


def enrich_plays(
    spark: SparkSession, sf_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Join the last seven days of facts to track metadata, dropping unmatched facts."""
    data = Dataset(spark, sf_dir)
    return facts.enrich_plays(
        facts.filter_rolling_window(data.facts(), as_of), data.tracks()
    )


def latest_plays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listener's 50 most recent facts."""
    latest = facts.get_latest_plays(Dataset(spark, sf_dir).facts())
    return latest.select(
        "listener_id", "rank", "played_at", "played_ts", "track_id", "duration_ms"
    )


def total_listening_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all-time listening time per listener and overall."""
    return facts.total_listening_time(Dataset(spark, sf_dir).facts())


def top_artists_weekly(
    spark: SparkSession, sf_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the five most played artists of the last seven days, across all listeners."""
    return _build_weekly_chart(Dataset(spark, sf_dir), "artists", as_of)


def top_tracks_weekly(
    spark: SparkSession, sf_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the five most played tracks of the last seven days, across all listeners."""
    return _build_weekly_chart(Dataset(spark, sf_dir), "tracks", as_of)


def top_albums_weekly(
    spark: SparkSession, sf_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the five most played albums of the last seven days, across all listeners."""
    return _build_weekly_chart(Dataset(spark, sf_dir), "albums", as_of)


def stats_document(
    spark: SparkSession, sf_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build each listener's report as a nested row, without writing it."""
    data = Dataset(spark, sf_dir)
    return report.build_stats_documents(data.facts(), data.tracks(), as_of)


def _build_weekly_chart(data: Dataset, chart: str, as_of: datetime) -> DataFrame:
    return charts.build_top_chart(
        facts.filter_rolling_window(data.facts(), as_of), data.tracks(), chart
    )
