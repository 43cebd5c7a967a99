"""Streaming track chart per ISO week, built from overlapping polls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from playledger.operators.charts import CHARTS, rank_entries
from playledger.operators.facts import BATCH_ARRIVAL_ORDER
from playledger.operators.ranking import first_per_key
from playledger.schemas import DATE, FACT_KEY, INT, LONG, TEXT, TIMESTAMP, build_schema
from playledger.sources.scratch import ScratchFolder
from playledger.sources.table import KeyedTable, PartitionedTable
from playledger.streaming.job import (
    Reader,
    StreamJob,
    accumulate_deltas,
    filter_new_or_earlier,
    filter_valid_plays,
)

# Among duplicates of a play, the first record in this order determines which track is counted.
DEDUP_ORDER = (*BATCH_ARRIVAL_ORDER, "track_id")

COUNTED_PLAY = build_schema(
    listener_id=LONG,
    played_at=TEXT,
    week_start=DATE,
    received_at=TIMESTAMP,
    batch_id=LONG,
    track_id=TEXT,
    displaced_track_id=TEXT,
)
TRACK_COUNT = build_schema(week_start=DATE, track_id=TEXT, plays=LONG)
CHART_ENTRY = build_schema(
    week_start=DATE, rank=INT, track_name=TEXT, artist_name=TEXT, plays=LONG
)


class TrackChartStream(StreamJob):
    """Deduplicates and counts staged plays, then re-ranks the weeks affected by each batch."""

    def __init__(self, spark: SparkSession, path: str, tracks: Reader) -> None:
        super().__init__(spark, path)
        self.tracks = tracks
        self.plays = KeyedTable(
            spark, f"{path}/plays", COUNTED_PLAY, FACT_KEY, "week_start"
        )
        self.counts = KeyedTable(
            spark, f"{path}/counts", TRACK_COUNT, ["track_id"], "week_start"
        )
        self.chart = PartitionedTable(
            spark, f"{path}/chart", CHART_ENTRY, ["rank"], "week_start"
        )

    def transform(self, source: DataFrame) -> DataFrame:
        """Drop invalid rows and the columns that the chart does not need."""
        return filter_valid_plays(source).select(*FACT_KEY, "week_start", *DEDUP_ORDER)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Count new plays. If a record supersedes a stored one, move its count to the new track."""
        with ScratchFolder(self.spark) as scratch:
            deduplicated = scratch.save(first_per_key(batch, FACT_KEY, DEDUP_ORDER))
            upserts = filter_new_or_earlier(self.plays, deduplicated, DEDUP_ORDER)
            upserted_plays = self.plays.append(
                upserts.withColumn("displaced_track_id", col("displaced.track_id")),
                batch_id,
            )
        increments = upserted_plays.select(
            "week_start", "track_id", lit(1).alias("plays")
        )
        decrements = upserted_plays.select(
            "week_start", "displaced_track_id", lit(-1)
        ).dropna()
        deltas = increments.union(decrements).groupBy("week_start", "track_id")
        updated_counts = accumulate_deltas(
            self.counts, deltas.agg(F.sum("plays").alias("plays")), batch_id
        )

        affected_weeks = self.counts.partitions_of(updated_counts)
        counts = self.counts.read_partitions(affected_weeks).where(col("plays") > 0)
        name_cols = CHARTS["tracks"]
        grouped_counts = counts.join(self.tracks(), "track_id").groupBy(
            "week_start", *name_cols
        )
        entries = rank_entries(
            grouped_counts.agg(F.sum("plays").alias("plays")), name_cols, ["week_start"]
        )
        self.chart.replace_partitions(affected_weeks, entries, batch_id)

    def read(self) -> DataFrame:
        """Return the current top five tracks for each week."""
        return self.chart.read()
