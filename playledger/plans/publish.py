"""The publish job, and the scheduled run that loads and then publishes."""

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from playledger.operators.report import (
    STATS_DOCUMENT,
    WEEK_DOCUMENT,
    build_stats_documents,
    build_weekly_documents,
)
from playledger.plans.ingest import ingest
from playledger.sources.folders import Folder
from playledger.sources.table import POINTER_FILE, Table
from playledger.sources.warehouse import Warehouse


def report_table(
    spark: SparkSession, path: str, schema: StructType = STATS_DOCUMENT
) -> Table:
    """Return a report table: JSON Lines with one document per listener, including null fields."""
    return Table(spark, path, schema, key=["listener_id"], file_format="json")


def resolve_current_report_folder(spark: SparkSession, output: str) -> str:
    """Where the current documents lie, found as a front end does: through ``current.json``."""
    report_root = Folder(spark, output)
    if not (report_root / POINTER_FILE).exists():
        raise FileNotFoundError(f"No report at {output}")
    return (
        report_root / json.loads(report_root.read_text(POINTER_FILE))["folder"]
    ).path


def publish_stats(
    warehouse: Warehouse, output: str, as_of: datetime
) -> DataFrame | None:
    """Replace the report at ``output`` and read it back.

    The report covers live and archived facts. ``current.json`` points to its folder once the write
    completes. If the warehouse does not exist, keeps the previous report and returns ``None``.
    """
    if not warehouse.exists():
        return None
    documents = build_stats_documents(
        warehouse.history(), warehouse.tracks.read(), as_of
    )
    return _publish(report_table(warehouse.spark, output), documents)


def publish_week(
    warehouse: Warehouse, output: str, as_of: datetime
) -> DataFrame | None:
    """Publish a report like ``publish_stats``, covering only the ISO week containing ``as_of``."""
    if not warehouse.exists():
        return None
    documents = build_weekly_documents(
        warehouse.history(), warehouse.tracks.read(), as_of
    )
    return _publish(report_table(warehouse.spark, output, WEEK_DOCUMENT), documents)


def load_and_publish(
    warehouse: Warehouse,
    pages: DataFrame,
    responses: DataFrame,
    output: str,
    as_of: datetime,
) -> DataFrame:
    """Ingest the pending pages and, on success, publish the report from the warehouse tables.

    The report is replaced even if nothing was inserted, because its rolling seven-day window has
    advanced. Returns the documents with each listener's ``plays_added``.
    """
    new_facts = ingest(warehouse, pages, responses).facts
    new_play_counts = new_facts.groupBy("listener_id").agg(
        count("*").alias("plays_added")
    )
    documents = publish_stats(warehouse, output, as_of)
    return (
        documents.join(new_play_counts, "listener_id", "left")
        .fillna({"plays_added": 0})
        .select("listener_id", "plays_added", *documents.columns[1:])
    )


def _publish(table: Table, documents: DataFrame) -> DataFrame:
    published_documents = table.replace(documents)
    table.update_pointer()
    return published_documents
