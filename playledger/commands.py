"""Job entry points for the CLI or an orchestrator.

Each takes a Spark session and paths, and returns a short run summary.
"""

import inspect
import json
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get_json_object, lit, struct, to_json

from playledger import schemas
from playledger.functions.times import start_of_week
from playledger.models import recommendations, returns, segments
from playledger.operators.contract import ContractError
from playledger.operators.pages import filter_fetched_since, summarize_page_validation
from playledger.plans import history, metadata, staging, weekly
from playledger.plans.ingest import PreparedLoad, LoadMode
from playledger.plans.publish import (
    resolve_current_report_folder,
    publish_stats,
    publish_week,
)
from playledger.registry import discover_queries
from playledger.sources.dataset import read_parquet, stream_parquet
from playledger.sources.raw_zone import RawZone, read_saved_responses
from playledger.sources.scratch import ScratchFolder
from playledger.sources.table import POINTER_FILE, Table
from playledger.sources.warehouse import Warehouse
from playledger.streaming.chart import TrackChartStream
from playledger.streaming.enrich import LateMetadataStream, union_plays_and_responses
from playledger.streaming.job import StreamJob
from playledger.streaming.load import LoadStream
from playledger.streaming.sessions import SessionStream
from playledger.streaming.stats import StatsStream, stats_documents_table
from playledger.streaming.windows import ContractMonitorStream, RollingTimeStream

Summary = dict[str, object]


def init(spark: SparkSession, warehouse: str) -> Summary:
    """Create the fact and dimension tables if they do not exist."""
    Warehouse(spark, warehouse).create()
    return {"warehouse": warehouse}


def import_history(
    spark: SparkSession,
    facts: str,
    tracks: str,
    warehouse: str,
    listener: int | None = None,
) -> Summary:
    """Copy exported plays and tracks into the warehouse."""
    # Infer the schema from the files, so that a missing column raises an error.
    store = Warehouse(spark, warehouse)
    plays = spark.read.parquet(facts)
    if listener is not None:
        plays = plays.withColumn("listener_id", lit(listener))
    history.import_history(store, plays, spark.read.parquet(tracks))
    return {"plays": store.history().count(), "tracks": store.tracks.read().count()}


def land(
    spark: SparkSession, pages: str, raw_zone: str, listener: int | None = None
) -> Summary:
    """Write pages to the raw zone unmodified.

    Pages are read from Parquet or, for a single listener, from JSON files with one page each.
    """
    zone = RawZone(spark, raw_zone)
    if listener is None:
        landed = zone.land(read_parquet(spark, pages, schemas.PAGE))
    else:
        landed = zone.land_saved(read_saved_responses(spark, pages, listener))
    return {"pages_landed": landed.count()}


def validate(
    spark: SparkSession, raw_zone: str, strict: bool = False, since: date | None = None
) -> Summary:
    """Validate landed pages against the data contract without loading them."""
    results = summarize_page_validation(
        filter_fetched_since(RawZone(spark, raw_zone).pages(), since)
    )
    counts = dict(results.groupBy("verdict").count().collect())
    if strict and counts.keys() & {"broken", "rejected"}:
        raise ContractError(f"Some pages would be refused: {counts}")
    return counts


def cursors(spark: SparkSession, warehouse: str, output: str) -> Summary:
    """Write each listener's cursor for the poller to resume from."""
    return {"cursors": _overwrite_table(Warehouse(spark, warehouse).cursors(), output)}


def lookups(
    spark: SparkSession, responses: str, warehouse: str, output: str
) -> Summary:
    """Write the pending lookups for tracks that were not cached at load time."""
    store = _open_existing_warehouse(spark, warehouse)
    lookup_queue = metadata.get_lookup_queue(store, _read_responses(spark, responses))
    return {
        "lookups": _overwrite_table(
            lookup_queue.where("pending").drop("pending"), output
        )
    }


def load(
    spark: SparkSession,
    pages: str,
    responses: str,
    warehouse: str,
    mode: LoadMode = LoadMode.NEW,
    since: date | None = None,
    strict: bool = False,
) -> Summary:
    """Load plays from pages and cache the metadata of new tracks."""
    pages_df = _read_pages(spark, pages, since)
    responses_df = _read_responses(spark, responses)
    with ScratchFolder(spark) as scratch:
        prepared = PreparedLoad.prepare(
            Warehouse(spark, warehouse), pages_df, responses_df, scratch, mode, strict
        )
        counts = dict(prepared.counts().collect())
        prepared.store()
    return counts


def publish(
    spark: SparkSession,
    warehouse: str,
    output: str,
    as_of: datetime | None = None,
    week_only: bool = False,
) -> Summary:
    """Replace the JSON report, which has one document per listener."""
    job = publish_week if week_only else publish_stats
    documents = job(Warehouse(spark, warehouse), output, as_of or datetime.now(UTC))
    if documents is None:
        return {"documents": 0, "report": None}
    return {
        "documents": documents.count(),
        "report": resolve_current_report_folder(spark, output),
        "pointer": f"{output}/{POINTER_FILE}",
    }


def document(spark: SparkSession, report: str, listener: int) -> Summary:
    """Return one listener's front-end document from a batch or streaming report."""
    streaming_table = stats_documents_table(spark, report)
    if streaming_table.exists():
        listener_rows = streaming_table.read_matching(
            spark.sql("SELECT bigint(?) AS listener_id", [listener])
        )
        document_json = to_json(struct("*"), {"ignoreNullFields": "false"})
        lines = listener_rows.drop("bucket").select(document_json.alias("value"))
    else:
        lines = spark.read.text(resolve_current_report_folder(spark, report))
    line = lines.where(
        get_json_object("value", "$.listener_id") == str(listener)
    ).first()
    if line is None:
        raise ValueError(f"The report has no document for listener {listener}")
    return json.loads(line.value)


def run(
    spark: SparkSession,
    pages: str,
    responses: str,
    warehouse: str,
    output: str,
    as_of: datetime | None = None,
    since: date | None = None,
    strict: bool = False,
) -> Summary:
    """Run the scheduled pipeline: load new plays, then publish if the load succeeds."""
    counts = load(spark, pages, responses, warehouse, since=since, strict=strict)
    return counts | publish(spark, warehouse, output, as_of)


def load_staged(
    spark: SparkSession,
    staged: str,
    responses: str,
    warehouse: str,
    strict: bool = False,
) -> Summary:
    """Load the staged batches that pass the data contract and cache their track metadata."""
    store = Warehouse(spark, warehouse)
    rejected_path = f"{warehouse}/refused_batches"
    # Infer the schema from the files, so that validation detects missing or mistyped columns.
    valid_plays = staging.enforce_contract(
        spark.read.parquet(staged), rejected_path, strict
    )
    tracks = metadata.cache_tracks(
        store, valid_plays, _read_responses(spark, responses)
    )
    return {
        "batches_refused": staging.rejected_batches_table(spark, rejected_path)
        .read()
        .count(),
        "tracks_added": tracks.count(),
        "plays_added": staging.append_plays(store, valid_plays).count(),
    }


def quarantine(spark: SparkSession, staged: str, output: str) -> Summary:
    """Split rejected batches into quarantined rows and valid rows ready for loading."""
    tables = staging.Quarantine(spark, output)
    tables.salvage(spark.read.parquet(staged))
    return dict(tables.read().groupBy("destination").count().collect())


def repair_tracks(spark: SparkSession, responses: str, warehouse: str) -> Summary:
    """Backfill missing track metadata for stored plays."""
    store = _open_existing_warehouse(spark, warehouse)
    outcomes = metadata.repair_missing_metadata(
        store, _read_responses(spark, responses)
    )
    return dict(outcomes.groupBy("outcome").count().collect())


def refresh_tracks(spark: SparkSession, responses: str, warehouse: str) -> Summary:
    """Refresh the cached metadata from each track's latest document."""
    store = _open_existing_warehouse(spark, warehouse)
    tracks = metadata.refresh_track_metadata(store, _read_responses(spark, responses))
    return dict(tracks.groupBy("action").count().collect())


def weekly_charts(
    spark: SparkSession, warehouse: str, output: str, week_of: list[date] | None = None
) -> Summary:
    """Rebuild every listener's stored charts for the given weeks (default: all)."""
    charts = weekly.rebuild_weekly_charts(
        _open_existing_warehouse(spark, warehouse), output, week_of or ()
    )
    return {"entries": charts.count()}


def weekly_counts(spark: SparkSession, warehouse: str, output: str) -> Summary:
    """Merge the plays loaded since the last run into the stored counts per week and track."""
    return {
        "entries": weekly.update_weekly_counts(
            _open_existing_warehouse(spark, warehouse), output
        ).count()
    }


def archive(
    spark: SparkSession, warehouse: str, as_of: datetime | None = None
) -> Summary:
    """Move closed weeks from the live fact table to the archive."""
    store = _open_existing_warehouse(spark, warehouse)
    history.archive_closed_weeks(store, as_of or datetime.now(UTC))
    return {"live_plays": store.facts.read().count()}


def compact(spark: SparkSession, warehouse: str) -> Summary:
    """Compact the small files left by frequent loads and list the superseded folders."""
    store = _open_existing_warehouse(spark, warehouse)
    store.compact()
    return {
        "superseded": [
            folder for table in store.tables for folder in table.superseded()
        ]
    }


def recommend(
    spark: SparkSession, warehouse: str, output: str, cutoff: datetime | None = None
) -> Summary:
    """Write five artist recommendations per listener and report hits on held-out plays."""
    store = _open_existing_warehouse(spark, warehouse)
    recommended_artists, metrics = recommendations.recommend_artists(
        store.history(), store.tracks.read(), cutoff or start_of_week(datetime.now(UTC))
    )
    return {"suggestions": _overwrite_table(recommended_artists, output), **metrics}


def forecast(
    spark: SparkSession, warehouse: str, output: str, cutoff: datetime | None = None
) -> Summary:
    """Write each listener's probability of listening in the coming week and report model metrics."""
    predictions, metrics = returns.predict_listener_return(
        _open_existing_warehouse(spark, warehouse).history(),
        cutoff or start_of_week(datetime.now(UTC)),
    )
    return {"predictions": _overwrite_table(predictions, output), **metrics}


def segment(spark: SparkSession, warehouse: str, output: str) -> Summary:
    """Cluster listeners by listening hours and write the assignments and mean cluster profiles."""
    clusters = segments.habit_clusters(
        _open_existing_warehouse(spark, warehouse).history(), f"{output}/profiles"
    )
    return {"listeners": _overwrite_table(clusters, f"{output}/listeners")}


def query(
    spark: SparkSession,
    name: str,
    data: str,
    output: str | None = None,
    as_of: datetime | None = None,
) -> Summary:
    """Run a named query, and write its result or show the first rows."""
    query_fn = discover_queries()[name]
    if as_of and "as_of" not in inspect.signature(query_fn).parameters:
        raise ValueError(f"{name} does not depend on the current time")
    result = query_fn(spark, data, as_of=as_of) if as_of else query_fn(spark, data)
    if output:
        return {"result": _overwrite_table(result, output)}
    result.show()
    return {"columns": result.columns}


def stream_load(
    spark: SparkSession,
    pages: str,
    responses: str,
    warehouse: str,
    every: timedelta | None = None,
) -> Summary:
    """Load pages as they arrive, including late-arriving plays."""
    zone = RawZone(spark, pages)
    job = LoadStream(
        Warehouse(spark, warehouse), lambda: _read_responses(spark, responses)
    )
    source = (
        zone.stream(job.path)
        if zone.exists()
        else stream_parquet(spark, pages, schemas.PAGE)
    )
    return _run_stream(job, source, every)


def stream_stats(
    spark: SparkSession,
    warehouse: str,
    output: str,
    as_of: datetime | None = None,
    every: timedelta | None = None,
) -> Summary:
    """Update listeners' JSON documents as their plays are loaded."""
    store = _open_existing_warehouse(spark, warehouse)
    job = StatsStream(spark, output, store.tracks.read, as_of)
    return _run_stream(job, store.stream_history(job.path), every)


def stream_rolling_time(
    spark: SparkSession, warehouse: str, output: str, every: timedelta | None = None
) -> Summary:
    """Maintain each listener's totals over sliding seven-day windows."""
    job = RollingTimeStream(spark, output)
    return _run_stream(
        job, _open_existing_warehouse(spark, warehouse).stream_history(job.path), every
    )


def stream_chart(
    spark: SparkSession,
    staged: str,
    warehouse: str,
    output: str,
    every: timedelta | None = None,
) -> Summary:
    """Maintain the top five tracks per week from a stream of staged plays."""
    job = TrackChartStream(
        spark, output, _open_existing_warehouse(spark, warehouse).tracks.read
    )
    return _run_stream(job, stream_parquet(spark, staged, schemas.STAGED_PLAY), every)


def stream_sessions(
    spark: SparkSession, staged: str, output: str, every: timedelta | None = None
) -> Summary:
    """Maintain listening sessions from a stream of staged plays."""
    source = stream_parquet(spark, staged, schemas.STAGED_PLAY)
    return _run_stream(SessionStream(spark, output), source, every)


def stream_contract(
    spark: SparkSession, staged: str, output: str, every: timedelta | None = None
) -> Summary:
    """Count invalid and late-arriving staged plays per polling interval."""
    source = stream_parquet(spark, staged, schemas.STAGED_PLAY)
    return _run_stream(ContractMonitorStream(spark, output), source, every)


def stream_late_metadata(
    spark: SparkSession,
    staged: str,
    responses: str,
    warehouse: str,
    output: str,
    every: timedelta | None = None,
) -> Summary:
    """Buffer staged plays of uncached tracks and enrich them when their metadata arrives."""
    source = union_plays_and_responses(
        stream_parquet(spark, staged, schemas.STAGED_PLAY),
        stream_parquet(spark, responses, schemas.TRACK_RESPONSE),
    )
    job = LateMetadataStream(
        spark, output, _open_existing_warehouse(spark, warehouse).tracks.read
    )
    return _run_stream(job, source, every)


def _open_existing_warehouse(spark: SparkSession, path: str) -> Warehouse:
    warehouse = Warehouse(spark, path)
    if not warehouse.exists():
        raise FileNotFoundError(f"No warehouse at {path}")
    return warehouse


def _read_pages(spark: SparkSession, path: str, since: date | None) -> DataFrame:
    """Read pages from a raw zone or Parquet files, optionally filtered by fetch time."""
    zone = RawZone(spark, path)
    pages = zone.pages() if zone.exists() else read_parquet(spark, path, schemas.PAGE)
    return filter_fetched_since(pages, since)


def _read_responses(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, schemas.TRACK_RESPONSE)


def _overwrite_table(df: DataFrame, path: str) -> str:
    """Replace the table at ``path``; return the new files' folder, which ``current.json`` names."""
    table = Table(df.sparkSession, path, df.schema)
    table.replace(df)
    table.update_pointer()
    return table.newest_folder()


def _run_stream(job: StreamJob, source: DataFrame, every: timedelta | None) -> Summary:
    job.start(source, every).awaitTermination()
    return {"stream": job.path}
