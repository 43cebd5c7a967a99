"""Jobs that populate and refresh the track dimension from the lookup response log."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from playledger import schemas
from playledger.operators.charts import track_plays
from playledger.operators.joins import join_balanced
from playledger.operators.ranking import last_per_key
from playledger.operators.tracks import (
    HTTP_NOT_FOUND,
    HTTP_OK,
    RESPONSE_ORDER,
    decode_responses,
    get_first_usable_responses,
    get_latest_usable_responses,
    look_up_tracks,
    uncached_track_ids,
)
from playledger.session import run_concurrently
from playledger.sources.scratch import ScratchFolder, materialize
from playledger.sources.warehouse import Warehouse


@dataclass(frozen=True)
class TrackLookups:
    """The ``track_ids`` missing from the dimension at commit ``absent_at``, and their responses."""

    warehouse: Warehouse
    track_ids: DataFrame
    absent_at: int
    answers: DataFrame

    @classmethod
    def prepare(
        cls,
        warehouse: Warehouse,
        plays: DataFrame,
        responses: DataFrame,
        scratch: ScratchFolder,
    ) -> Self:
        """Find the uncached tracks in ``plays`` and decode their lookup responses."""
        commit = warehouse.tracks.last_commit().number
        track_ids = scratch.save(
            uncached_track_ids(plays, warehouse.tracks.read(commit))
        )
        return cls(
            warehouse,
            track_ids,
            commit,
            scratch.save(look_up_tracks(track_ids, responses)),
        )

    def queue(self, plays: DataFrame, seen_at_col: str) -> None:
        """Add the tracks and their play counts to the lookup queue. Existing entries are unchanged."""
        plays_by_track = join_balanced(
            plays, self.track_ids, "track_id", "left_semi"
        ).groupBy("track_id")
        self.warehouse.lookup_queue.insert_new(
            plays_by_track.agg(
                count_distinct(*schemas.FACT_KEY).alias("plays"),
                F.min(seen_at_col).alias("first_seen_at"),
            )
        )

    def record_unusable(self) -> None:
        """Record the response documents that contain no usable track metadata."""
        self.warehouse.unusable_documents.insert_new(self.answers.where("NOT usable"))

    def cache(self) -> DataFrame:
        """Insert each track's first usable response and read back the inserted tracks.

        Existing tracks are never updated. Call this last, because a rerun skips cached tracks.
        """
        return self.warehouse.tracks.insert_new(
            get_first_usable_responses(self.answers), self.absent_at
        )


def cache_tracks(
    warehouse: Warehouse, staged_plays: DataFrame, responses: DataFrame
) -> DataFrame:
    """Enqueue and look up the uncached tracks in ``staged_plays``; return the inserted tracks."""
    with ScratchFolder(warehouse.spark) as scratch:
        lookups = TrackLookups.prepare(warehouse, staged_plays, responses, scratch)
        run_concurrently(
            warehouse.spark,
            lambda: lookups.queue(staged_plays, "received_at"),
            lookups.record_unusable,
        )
        return lookups.cache()


def get_lookup_queue(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Return the lookup queue with a ``pending`` flag for tracks that are still uncached.

    ``last_status`` is the HTTP status of the track's latest response, or null if never requested.
    """
    queued_tracks = warehouse.lookup_queue.read()
    cached_tracks = warehouse.tracks.read().select(
        "track_id", lit(True).alias("cached")
    )
    return (
        queued_tracks.join(cached_tracks, "track_id", "left")
        .join(_get_latest_attempts(queued_tracks, responses), "track_id", "left")
        .selectExpr(
            *queued_tracks.columns,
            "cached IS NULL AS pending",
            "http_status AS last_status"
        )
    )


def repair_missing_metadata(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Backfill track metadata that stored plays are missing after a crash or a failed lookup.

    Returns one row per missing track with its ``plays`` and an ``outcome``: either ``repaired`` or
    a failure reason derived from its latest response.
    """
    commit = warehouse.tracks.last_commit().number
    play_counts = track_plays(warehouse.history().where(isnotnull("track_id")))
    missing_tracks = materialize(
        play_counts.join(warehouse.tracks.read(commit), "track_id", "left_anti")
    )
    with ScratchFolder(warehouse.spark) as scratch:
        decoded_responses = scratch.save(look_up_tracks(missing_tracks, responses))
        lookups = TrackLookups(warehouse, missing_tracks, commit, decoded_responses)
        lookups.record_unusable()
        repaired_tracks = lookups.cache()

    status = col("http_status")
    outcome = (
        when(col("repaired"), "repaired")
        .when(status.isNull(), "never_asked")
        .when(status == HTTP_NOT_FOUND, "not_found")
        .when(status == HTTP_OK, "bad_document")
        .otherwise("failed")
    )
    return (
        missing_tracks.join(
            repaired_tracks.withColumn("repaired", lit(True)), "track_id", "left"
        )
        .join(_get_latest_attempts(missing_tracks, responses), "track_id", "left")
        .select(
            "track_id", "plays", outcome.alias("outcome"), *schemas.TRACK_METADATA.names
        )
    )


def refresh_track_metadata(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Upsert every track's latest usable response into the dimension. Nothing is deleted.

    Returns the full dimension with this run's ``action`` per track. The dimension is replaced
    atomically, so an interrupted run leaves the previous version intact.
    """
    metadata = struct(*schemas.TRACK_METADATA.names)
    existing_tracks = warehouse.tracks.read().select(
        "track_id", metadata.alias("stored")
    )
    action = when(isnull("stored"), "inserted").otherwise("updated")
    changes = materialize(
        get_latest_usable_responses(decode_responses(responses).drop("document"))
        .join(existing_tracks, "track_id", "left")
        .where(~metadata.eqNullSafe(col("stored")))
        .select(*schemas.TRACK.names, action.alias("action"))
    )

    def merge_changes() -> DataFrame:
        unchanged_tracks = warehouse.tracks.read().join(
            changes, "track_id", "left_anti"
        )
        return unchanged_tracks.unionByName(changes.drop("action"))

    if not changes.isEmpty():
        warehouse.tracks.replace(merge_changes)
    actions = changes.select("track_id", "action")
    return (
        warehouse.tracks.read()
        .join(actions, "track_id", "left")
        .fillna({"action": "unchanged"})
    )


def _get_latest_attempts(tracks: DataFrame, responses: DataFrame) -> DataFrame:
    attempts = join_balanced(responses.drop("body"), tracks, "track_id", "left_semi")
    return last_per_key(attempts, ["track_id"], RESPONSE_ORDER)
