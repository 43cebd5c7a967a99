"""Enrich plays of uncached tracks once their metadata arrives on the lookup stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, isnotnull, lit, when

from playledger.functions.times import millis_between
from playledger.operators.contract import is_valid
from playledger.operators.joins import join_balanced
from playledger.operators.ranking import first_per_key
from playledger.operators.tracks import RESPONSE_ORDER, decode_responses
from playledger.schemas import LONG, TEXT, TIMESTAMP, build_schema
from playledger.sources.scratch import ScratchFolder
from playledger.sources.table import BucketedTable
from playledger.streaming.job import Reader, StreamJob, filter_new_or_earlier

# track_id comes first so that all plays of a track are stored in the same bucket.
PLAY_KEY = ["track_id", "listener_id", "played_at"]

_PENDING_PLAY = build_schema(
    listener_id=LONG, played_at=TEXT, track_id=TEXT, received_at=TIMESTAMP
)
_RESPONSE_METADATA = build_schema(
    response_id=LONG, track_name=TEXT, artist_name=TEXT, album_name=TEXT
)
FIRST_RESPONSE = build_schema(_RESPONSE_METADATA, track_id=TEXT, fetched_at=TIMESTAMP)
ENRICHED_PLAY = build_schema(_PENDING_PLAY, _RESPONSE_METADATA, wait_ms=LONG)


def union_plays_and_responses(staged: DataFrame, responses: DataFrame) -> DataFrame:
    """Union valid plays with usable responses. Only response rows have a ``response_id``."""
    plays = staged.where(is_valid()).select(*_PENDING_PLAY.names)
    usable_responses = (
        decode_responses(responses).where("usable").select(*FIRST_RESPONSE.names)
    )
    return plays.unionByName(usable_responses, allowMissingColumns=True)


class LateMetadataStream(StreamJob):
    """Joins plays to responses in a ``union_plays_and_responses`` stream, with no time bound.

    Each play is written immediately, with null metadata if necessary, and upserted when the
    response for its track arrives.
    """

    def __init__(self, spark: SparkSession, path: str, tracks: Reader) -> None:
        super().__init__(spark, path)
        self.tracks = tracks
        self.answers = BucketedTable(
            spark, f"{path}/answers", FIRST_RESPONSE, ["track_id"]
        )
        self.plays = BucketedTable(spark, f"{path}/plays", ENRICHED_PLAY, PLAY_KEY)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Store each track's earliest response, then upsert the plays affected by the batch."""
        with ScratchFolder(self.spark) as scratch:
            incoming = scratch.save(batch)
            has_response = isnotnull("response_id")
            first_responses = first_per_key(
                incoming.where(has_response), ["track_id"], RESPONSE_ORDER
            )
            new_responses = self.answers.append(
                filter_new_or_earlier(self.answers, first_responses, RESPONSE_ORDER),
                batch_id,
            )

            affected_plays = scratch.save(
                self._touched_plays(incoming.where(~has_response), new_responses)
            )
            responses = self.answers.read_matching(
                affected_plays.select("track_id").distinct()
            )
            wait_ms = greatest(millis_between("received_at", "fetched_at"), lit(0))
            enriched = join_balanced(affected_plays, responses, "track_id", "left")
            self.plays.append(
                enriched.withColumn("wait_ms", when(has_response, wait_ms)), batch_id
            )

    def read(self) -> DataFrame:
        """Return all plays of uncached tracks. Pending plays have null metadata and ``wait_ms``."""
        return self.plays.read().drop("bucket")

    def _touched_plays(
        self, incoming_plays: DataFrame, new_responses: DataFrame
    ) -> DataFrame:
        """Return incoming plays and those with a new response, with their earliest ``received_at``."""
        uncached = join_balanced(incoming_plays, self.tracks(), "track_id", "left_anti")
        existing = self.plays.read_matching(incoming_plays.select(*PLAY_KEY).distinct())
        resolved = join_balanced(
            self.plays.read_near(new_responses), new_responses, "track_id", "left_semi"
        )
        return (
            uncached.select(*_PENDING_PLAY.names)
            .unionByName(existing.unionByName(resolved).select(*_PENDING_PLAY.names))
            .groupBy(*PLAY_KEY)
            .agg(F.min("received_at").alias("received_at"))
        )
