"""Entry points that run each batch job on a dataset folder, given ``(spark, sf_dir)``.

Each job writes to a new scratch folder, and its entry point reads the output back and returns it.
"""

from datetime import UTC, datetime, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    get_json_object,
    greatest,
    lit,
    posexplode,
    sequence,
    unix_micros,
)

from playledger import schemas
from playledger.functions.durations import play_totals
from playledger.operators.contract import get_accepted_rows
from playledger.operators.facts import enrich_plays
from playledger.operators.joins import join_balanced
from playledger.operators.pages import filter_fetched_since, summarize_page_validation
from playledger.operators.report import STATS_DOCUMENT
from playledger.operators.tracks import decode_responses
from playledger.plans import history, ingest, metadata, publish, staging, weekly
from playledger.sources.dataset import DEFAULT_AS_OF, Dataset
from playledger.sources.raw_zone import RawZone
from playledger.sources.scratch import ScratchFolder
from playledger.sources.warehouse import Warehouse


class _RunResult(NamedTuple):
    """A strict load's status, input and rejected pages, and inserted rows read back from the tables."""

    succeeded: bool
    covered: DataFrame
    rejected: DataFrame
    facts: DataFrame
    tracks: DataFrame


def init_star_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import the history into a new warehouse, rerun table creation and return the row counts."""
    dataset = Dataset(spark, sf_dir)
    warehouse = Warehouse(spark, ScratchFolder(spark).path)
    history.import_history(warehouse, dataset.facts(), dataset.tracks())
    warehouse.create()
    return history.count_table_rows(warehouse)


def land_raw_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to a raw zone and read them back."""
    raw_zone = RawZone(spark, ScratchFolder(spark).path)
    raw_zone.land(Dataset(spark, sf_dir).pages())
    return raw_zone.pages()


def validate_landed_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry run: return each landed page's counts and validation result without using a warehouse."""
    return summarize_page_validation(land_raw_pages(spark, sf_dir))


def incremental_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the plays after each listener's cursor; return the inserted facts with their metadata."""
    dataset = Dataset(spark, sf_dir)
    warehouse = dataset.warehouse()
    result = ingest.ingest(warehouse, dataset.pages(), dataset.responses())
    return enrich_plays(result.facts, warehouse.tracks.read(), "left")


def initial_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seed a warehouse with each listener's 50 latest plays; return them with their metadata."""
    dataset = Dataset(spark, sf_dir)
    warehouse = Warehouse(spark, ScratchFolder(spark).path)
    ingest.ingest(
        warehouse, dataset.pages(), dataset.responses(), ingest.LoadMode.FIRST
    )
    return enrich_plays(warehouse.facts.read(), warehouse.tracks.read(), "left")


def resume_interrupted_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Interrupt a load after it writes the tracks, then rerun it; return totals per track."""
    dataset = Dataset(spark, sf_dir)
    partial_warehouse = dataset.warehouse()
    with ScratchFolder(spark) as scratch:
        ingest.PreparedLoad.prepare(
            partial_warehouse, dataset.pages(), dataset.responses(), scratch
        ).store_tracks()

    warehouse = dataset.warehouse(partial_warehouse.path)
    ingest.ingest(warehouse, dataset.pages(), dataset.responses())

    fact_totals = warehouse.facts.read().groupBy("track_id").agg(*play_totals())
    dimension_counts = (
        warehouse.tracks.read()
        .groupBy("track_id")
        .agg(
            count("*").alias("dimension_rows"), F.min("track_name").alias("track_name")
        )
    )
    return fact_totals.join(dimension_counts, "track_id", "full").fillna(0)


def load_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the records that an incremental load receives, validates, looks up and would store."""
    dataset = Dataset(spark, sf_dir)
    load = ingest.PreparedLoad.prepare(
        dataset.warehouse(), dataset.pages(), dataset.responses(), ScratchFolder(spark)
    )
    return load.counts()


def backfill_late_plays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill late-arriving plays; return them with their lag behind the cursor."""
    dataset = Dataset(spark, sf_dir)
    return ingest.backfill_late_plays(
        dataset.warehouse(), dataset.pages(), dataset.responses()
    )


def enforce_contract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the staged plays from batches that fully satisfy the data contract."""
    # An explicit schema would fill a missing column with nulls and hide it from schema validation.
    staged_plays = spark.read.parquet(Dataset(spark, sf_dir).path("staged_plays"))
    return staging.enforce_contract(staged_plays, ScratchFolder(spark).path)


def quarantine_invalid_plays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split rejected batches into quarantined and released rows; return both."""
    quarantine = staging.Quarantine(spark, ScratchFolder(spark).path)
    quarantine.salvage(Dataset(spark, sf_dir).staged())
    return quarantine.read()


def append_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append new plays from accepted staged batches; return the full fact table."""
    dataset = Dataset(spark, sf_dir)
    warehouse = dataset.warehouse()
    staging.append_plays(warehouse, get_accepted_rows(dataset.staged()))
    return warehouse.facts.read()


def append_tracks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cache new tracks from the staged plays; return the dimension with an ``added`` flag."""
    dataset = Dataset(spark, sf_dir)
    warehouse = dataset.warehouse()
    new_tracks = metadata.cache_tracks(warehouse, dataset.staged(), dataset.responses())
    flags = new_tracks.select("track_id", lit(True).alias("added"))
    return (
        warehouse.tracks.read().join(flags, "track_id", "left").fillna({"added": False})
    )


def repair_missing_metadata(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill missing track metadata for stored plays; return the outcome per track."""
    dataset = Dataset(spark, sf_dir)
    return metadata.repair_missing_metadata(dataset.warehouse(), dataset.responses())


def refresh_track_metadata(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the latest track documents; return the dimension with each track's ``action``."""
    dataset = Dataset(spark, sf_dir)
    return metadata.refresh_track_metadata(dataset.warehouse(), dataset.responses())


def publish_stats(
    spark: SparkSession, sf_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Write each listener's JSON report; return the documents."""
    return publish.publish_stats(
        Dataset(spark, sf_dir).warehouse(), ScratchFolder(spark).path, as_of
    )


def write_stats(
    spark: SparkSession, sf_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Write each listener's JSON report; return the raw JSON lines that a front end would read."""
    lines = spark.read.text(publish_stats(spark, sf_dir, as_of).inputFiles())
    listener_id = get_json_object("value", "$.listener_id").cast("long")
    return lines.select(
        listener_id.alias("listener_id"), col("value").alias("document")
    )


def weekly_reset_report(
    spark: SparkSession, sf_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Write each listener's report for the current ISO week only; return the documents."""
    return publish.publish_week(
        Dataset(spark, sf_dir).warehouse(), ScratchFolder(spark).path, as_of
    )


def load_and_publish(
    spark: SparkSession, sf_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the scheduled load and publish; return the documents with ``plays_added``."""
    dataset = Dataset(spark, sf_dir)
    output = ScratchFolder(spark).path
    return publish.load_and_publish(
        dataset.warehouse(), dataset.pages(), dataset.responses(), output, as_of
    )


def weekly_report_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill each listener's three charts for every week in the history; return the charts."""
    return weekly.rebuild_weekly_charts(
        Dataset(spark, sf_dir).warehouse(), ScratchFolder(spark).path
    )


def merge_weekly_play_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the facts by week, then load and merge in the staged plays; return the summary."""
    dataset = Dataset(spark, sf_dir)
    warehouse = dataset.warehouse()
    path = ScratchFolder(spark).path
    weekly.update_weekly_counts(warehouse, path)
    new_counts = weekly.weekly_play_counts(
        staging.append_plays(warehouse, get_accepted_rows(dataset.staged()))
    )
    join_keys = ["week_start", "track_id"]
    return (
        weekly.update_weekly_counts(warehouse, path)
        .join(
            new_counts.select(*join_keys, col("plays").alias("plays_added")),
            join_keys,
            "left",
        )
        .fillna({"plays_added": 0})
    )


def archive_closed_weeks(
    spark: SparkSession, sf_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Archive completed weeks; return weekly totals for the live and archive tables."""
    warehouse = Dataset(spark, sf_dir).warehouse()
    history.archive_closed_weeks(warehouse, as_of)
    return history.summarize_archive(warehouse)


def import_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import all stored and staged plays and all known tracks; return the stored facts."""
    dataset = Dataset(spark, sf_dir)
    warehouse = Warehouse(spark, ScratchFolder(spark).path)
    play_cols = schemas.HISTORY.names
    track_cols = schemas.TRACK.names
    usable_responses = decode_responses(dataset.responses()).where("usable")
    stored_facts = history.import_history(
        warehouse,
        dataset.facts().select(*play_cols).union(dataset.staged().select(*play_cols)),
        dataset.tracks().union(usable_responses.select(*track_cols)),
    )
    return enrich_plays(stored_facts, warehouse.tracks.read(), "left")


def queue_track_lookups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the new plays; return the persisted lookup queue for their uncached tracks."""
    dataset = Dataset(spark, sf_dir)
    warehouse = dataset.warehouse()
    ingest.ingest(warehouse, dataset.pages(), dataset.responses())
    return metadata.get_lookup_queue(warehouse, dataset.responses())


def serve_current_report(
    spark: SparkSession, sf_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Publish twice, twelve hours apart; return the report a front end would read after each run."""
    warehouse = Dataset(spark, sf_dir).warehouse()
    output = ScratchFolder(spark).path
    snapshots = []
    for publish_no, publish_time in enumerate((as_of - timedelta(hours=12), as_of), 1):
        publish.publish_stats(warehouse, output, publish_time)
        report = spark.read.json(
            publish.resolve_current_report_folder(spark, output), STATS_DOCUMENT
        )
        snapshots.append(
            report.select(lit(publish_no).alias("publish_no"), *STATS_DOCUMENT.names)
        )
    return reduce(DataFrame.union, snapshots)


def strict_page_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run and summarize strict loads of all pages, valid pages, and pages after the last rejection."""
    dataset = Dataset(spark, sf_dir)
    warehouse = dataset.warehouse()
    pages = dataset.pages()
    runs = []
    facts = warehouse.history()
    tracks = warehouse.tracks.read()

    def run_strict_load(input_pages: DataFrame) -> DataFrame:
        tables = warehouse.facts, warehouse.tracks
        start_commits = [(table, table.last_commit().number) for table in tables]
        try:
            ingest.ingest(warehouse, input_pages, dataset.responses(), strict=True)
            succeeded, rejected_pages = True, input_pages.limit(0)
        except ingest.RejectedPagesError as error:
            succeeded, rejected_pages = False, error.pages
        new_rows = [
            table.appended_between(start, table.last_commit().number)
            for table, start in start_commits
        ]
        runs.append(_RunResult(succeeded, input_pages, rejected_pages, *new_rows))
        return rejected_pages

    rejected_pages = run_strict_load(pages)
    run_strict_load(join_balanced(pages, rejected_pages, "page_id", "left_anti"))
    (cutoff_us,) = rejected_pages.agg(unix_micros(F.max("fetched_at"))).first()
    epoch = datetime.fromtimestamp(0, UTC)
    run_strict_load(
        filter_fetched_since(
            pages,
            None if cutoff_us is None else epoch + timedelta(microseconds=cutoff_us),
        )
    )
    return _summarize_runs(facts, tracks, pages, runs)


def weekly_rotation_run(
    spark: SparkSession, sf_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Archive, load and publish; return each listener's play counts, stored cursors and report."""
    dataset = Dataset(spark, sf_dir)
    warehouse = dataset.warehouse()
    output = ScratchFolder(spark).path
    warehouse.update_cursors()
    history.archive_closed_weeks(warehouse, as_of)
    cursors_before = warehouse.stored_cursors.read().toDF(
        "listener_id", "cursor_before_ms"
    )
    documents = publish.load_and_publish(
        warehouse, dataset.pages(), dataset.responses(), output, as_of
    )
    metric_dfs = [
        _count_per_listener(warehouse.archive.read(), "archived_plays"),
        _count_per_listener(warehouse.facts.read(), "live_plays"),
        cursors_before,
        warehouse.stored_cursors.read(),
    ]
    count_cols = ["archived_plays", "live_plays", "plays_added"]
    cursor_cols = ["cursor_before_ms", "cursor_ms"]
    return (
        _join_metrics(documents, metric_dfs)
        .fillna(0, count_cols)
        .select(
            "listener_id",
            *count_cols,
            *cursor_cols,
            "total_listening_time",
            "top_artists_weekly"
        )
    )


def _summarize_runs(
    facts: DataFrame, tracks: DataFrame, pages: DataFrame, runs: list[_RunResult]
) -> DataFrame:
    """Return page counts and cumulative stored play counts for each run and listener in ``pages``.

    ``facts`` and ``tracks`` are snapshots of the warehouse taken before the first run.
    """
    outcomes = posexplode(lit([run.succeeded for run in runs])).alias(
        "position", "succeeded"
    )
    listener_runs = (
        pages.select("listener_id")
        .distinct()
        .select("listener_id", outcomes)
        .selectExpr("position + 1 AS run_no", "listener_id", "succeeded")
    )
    input_pages = _union_with_index([run.covered for run in runs], "run_no", start=1)
    rejected_pages = _union_with_index(
        [run.rejected.select("listener_id") for run in runs], "run_no", start=1
    )
    distinct_pages = input_pages.select("run_no", "listener_id", "page_id").distinct()
    partial_counts = (
        _count_per_listener(distinct_pages, "pages", "run_no")
        .unionByName(
            _count_per_listener(rejected_pages, "rejected_pages", "run_no"),
            allowMissingColumns=True,
        )
        .unionByName(_count_stored_plays(facts, tracks, runs), allowMissingColumns=True)
    )
    count_cols = ["pages", "rejected_pages", "plays_stored", "plays_with_metadata"]
    totals = partial_counts.groupBy("run_no", "listener_id").agg(
        *(F.sum(c).alias(c) for c in count_cols)
    )
    return _join_metrics(listener_runs, [totals], "run_no").fillna(0)


def _count_stored_plays(
    facts: DataFrame, tracks: DataFrame, runs: list[_RunResult]
) -> DataFrame:
    """Return partial counts of stored plays and plays with metadata, to sum by run and listener.

    Loads are append-only, so tagging each row with the run that inserted it lets one join cover all runs.
    """
    tagged_facts = _union_with_index(
        [facts, *(run.facts for run in runs)], "stored_in", start=0
    )
    tagged_tracks = _union_with_index(
        [tracks, *(run.tracks for run in runs)], "cached_in", start=0
    )
    plays = tagged_facts.select("listener_id", "track_id", "stored_in")
    runs_since_insert = sequence(greatest("stored_in", lit(1)), lit(len(runs)))
    return (
        join_balanced(
            plays, tagged_tracks.select("track_id", "cached_in"), "track_id", "left"
        )
        .groupBy("listener_id", "stored_in", "cached_in")
        .agg(count("*").alias("plays_stored"))
        .withColumn("run_no", explode(runs_since_insert))
        .withColumn(
            "plays_with_metadata", expr("if(cached_in <= run_no, plays_stored, 0)")
        )
    )


def _union_with_index(dfs: list[DataFrame], name: str, start: int) -> DataFrame:
    indexed_dfs = (
        df.withColumn(name, lit(index)) for index, df in enumerate(dfs, start)
    )
    return reduce(DataFrame.unionByName, indexed_dfs)


def _count_per_listener(df: DataFrame, name: str, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols, "listener_id").agg(count("*").alias(name))


def _join_metrics(
    listeners: DataFrame, metric_dfs: list[DataFrame], *extra_keys: str
) -> DataFrame:
    join_keys = [*extra_keys, "listener_id"]
    return reduce(
        lambda acc, df: acc.join(df, join_keys, "left"), metric_dfs, listeners
    )
