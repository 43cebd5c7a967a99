"""Incrementally update each listener's JSON report as facts arrive."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playledger import schemas
from playledger.functions.durations import WIDE_INTEGER, format_duration
from playledger.operators.facts import (
    sum_listening_time,
    project_facts,
    filter_rolling_window,
)
from playledger.operators.joins import join_balanced
from playledger.operators.report import STATS_DOCUMENT, assemble_documents, last_updated
from playledger.schemas import LONG, build_schema
from playledger.sources.scratch import ScratchFolder
from playledger.sources.table import BucketedTable, Table
from playledger.streaming.job import Reader, StreamJob, accumulate_deltas

LISTENER_TOTAL = build_schema(listener_id=LONG, total_ms=WIDE_INTEGER)


def stats_documents_table(spark: SparkSession, path: str) -> BucketedTable:
    """Return the table of JSON documents written by the ``StatsStream`` at ``path``."""
    return BucketedTable(
        spark, f"{path}/documents", STATS_DOCUMENT, ["listener_id"], file_format="json"
    )


class StatsStream(StreamJob):
    """Upserts documents only for listeners who have new facts.

    It stores a running total per listener and recent plays partitioned by date, so a batch never
    rereads more than seven days. Without ``as_of``, each batch uses the current time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tracks: Reader,
        as_of: datetime | None = None,
    ) -> None:
        super().__init__(spark, path)
        self.tracks = tracks
        self.as_of = as_of
        self.totals = BucketedTable(
            spark, f"{path}/totals", LISTENER_TOTAL, ["listener_id"]
        )
        self.recent = Table(
            spark, f"{path}/recent", schemas.FACT, partition_by="play_date"
        )
        self.documents = stats_documents_table(spark, path)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Update totals and recent plays, then the documents that depend on them."""
        as_of = self.as_of or datetime.now(UTC)
        with ScratchFolder(self.spark) as scratch:
            deltas = scratch.save(
                sum_listening_time(batch).select(*LISTENER_TOTAL.names)
            )
            totals = accumulate_deltas(self.totals, deltas, batch_id)
        self.recent.append(filter_rolling_window(project_facts(batch), as_of), batch_id)

        recent_plays = filter_rolling_window(self.recent.read(), as_of)
        chart_plays = join_balanced(recent_plays, totals, "listener_id", "left_semi")
        formatted = totals.withColumn(
            "total_listening_time", format_duration(col("total_ms"))
        )
        documents = assemble_documents(
            formatted, chart_plays, self.tracks(), last_updated(as_of)
        )
        self.documents.append(documents, batch_id)

    def read(self) -> DataFrame:
        """Return each listener's current document."""
        return self.documents.read().drop("bucket")
