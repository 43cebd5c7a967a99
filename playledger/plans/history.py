"""Import history into the warehouse, and archive closed weeks from the live fact table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, input_file_name, lit

from playledger import schemas
from playledger.functions.durations import sum_or_zero
from playledger.functions.times import start_of_week, week_start
from playledger.operators.facts import is_played_before, project_facts
from playledger.operators.ranking import min_per_key
from playledger.sources.warehouse import FACT_TABLE, TRACK_TABLE, Warehouse


def import_history(
    warehouse: Warehouse, history: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Load exported plays and tracks into the warehouse, deduplicated by key.

    Existing rows are never overwritten. Among exported duplicates, the smallest row is kept
    (comparing all columns, nulls last), so input order does not matter. Rows with a null key are
    dropped.

    Returns the inserted facts, read back from the warehouse.
    """
    warehouse.create()
    tracks = tracks.select(*schemas.TRACK.names).dropna(subset="track_id")
    warehouse.tracks.insert_new(min_per_key(tracks, ["track_id"]))
    plays = history.select(*schemas.HISTORY.names).dropna(subset=schemas.FACT_KEY)
    # The parsed time columns are derived from the key, so add them after deduplication.
    inserted_facts = warehouse.add_facts(
        project_facts(min_per_key(plays, schemas.FACT_KEY))
    )
    warehouse.update_cursors()
    return inserted_facts


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Count the stored rows: per ``play_date`` for facts, and in total for tracks."""
    row_count = count("*").alias("row_count")
    fact_counts = (
        warehouse.facts.read()
        .groupBy(lit(FACT_TABLE).alias("table_name"), "play_date")
        .agg(
            row_count,
            F.min("played_ts").alias("first_ts"),
            F.max("played_ts").alias("last_ts"),
        )
    )
    track_counts = warehouse.tracks.read().agg(
        lit(TRACK_TABLE).alias("table_name"), row_count
    )
    return fact_counts.unionByName(track_counts, allowMissingColumns=True)


def count_files_per_date(warehouse: Warehouse) -> DataFrame:
    """Count the live fact table's ``files`` per ``play_date``. Compaction reduces this count."""
    fact_files = warehouse.facts.read().select(
        "play_date", input_file_name().alias("file")
    )
    return fact_files.groupBy("play_date").agg(count_distinct("file").alias("files"))


def archive_closed_weeks(warehouse: Warehouse, as_of: datetime) -> None:
    """Move the facts from before the ISO week of ``as_of`` to the archive.

    Facts with future or unparseable timestamps stay in the live table. That table is replaced only
    after the archive write commits, and the archive skips existing keys, so an interrupted run is
    safe to retry. Archived facts are still included in cursors, deduplication and reports.
    """
    is_closed = is_played_before(start_of_week(as_of))

    def archive_and_get_remaining() -> DataFrame:
        live = warehouse.facts.read()
        closed = live.where(is_closed).withColumn("week_start", week_start("play_date"))
        warehouse.archive.insert_new(closed)
        return live.where(~is_closed.eqNullSafe(True))

    if not warehouse.facts.read().where(is_closed).isEmpty():
        warehouse.facts.replace(archive_and_get_remaining)
    warehouse.update_cursors()


def summarize_archive(warehouse: Warehouse) -> DataFrame:
    """Aggregate plays, listeners and listening time per week for the archive and live tables."""
    archived = warehouse.archive.read().withColumn("location", lit("archive"))
    live = warehouse.facts.read().withColumns(
        {"week_start": week_start("play_date"), "location": lit("live")}
    )
    return (
        archived.unionByName(live)
        .groupBy("location", "week_start")
        .agg(
            count("*").alias("plays"),
            count_distinct("listener_id").alias("listeners"),
            sum_or_zero("duration_ms").alias("total_ms"),
        )
    )
