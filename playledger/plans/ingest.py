"""Ingest job: load raw pages into the fact table and the track dimension."""

from dataclasses import dataclass
from enum import StrEnum
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from playledger import schemas
from playledger.functions.durations import sum_or_zero
from playledger.operators.contract import ContractError
from playledger.operators.cursor import filter_plays_after_cursor, filter_late_plays
from playledger.operators.facts import (
    PAGE_ARRIVAL_ORDER,
    deduplicate_plays,
    get_latest_plays,
)
from playledger.operators.joins import join_balanced
from playledger.operators.pages import (
    extract_accepted_plays,
    validate_pages,
    rejected_pages,
)
from playledger.operators.tracks import distinct_track_ids
from playledger.plans.metadata import TrackLookups
from playledger.session import run_concurrently
from playledger.sources.scratch import ScratchFolder, materialize
from playledger.sources.warehouse import Warehouse

MAX_PAGES_IN_ERROR = 20


class RejectedPagesError(ContractError):
    """Raised when pages fail validation in a strict load. ``pages`` has one row per rejected page."""

    def __init__(self, pages: DataFrame) -> None:
        self.pages = pages
        sample = (
            pages.select("page_id", "verdict")
            .orderBy("page_id")
            .take(MAX_PAGES_IN_ERROR)
        )
        details = ", ".join(f"{page_id} ({verdict})" for page_id, verdict in sample)
        super().__init__(
            f"Nothing was loaded. Refused pages: {pages.count()}, among them {details}"
        )


class LoadMode(StrEnum):
    """Controls which plays are loaded from the accepted pages."""

    # Incremental load: plays after each listener's cursor.
    NEW = "new"
    # Initial load: each listener's 50 latest plays.
    FIRST = "first"
    # Backfill: late-arriving plays that are behind the cursor and not yet stored.
    LATE = "late"
    # Full load: all plays, regardless of the cursor.
    ALL = "all"


class LoadResult(NamedTuple):
    """The rows inserted by a load, read back from the warehouse."""

    facts: DataFrame
    tracks: DataFrame


@dataclass(frozen=True)
class PreparedLoad:
    """A load that has been validated and computed but not yet written.

    ``absent_at`` is a fact table commit known to contain none of ``plays``, or ``None`` if unknown.
    """

    warehouse: Warehouse
    pages: DataFrame
    plays: DataFrame
    absent_at: int | None
    lookups: TrackLookups

    @classmethod
    def prepare(
        cls,
        warehouse: Warehouse,
        pages: DataFrame,
        responses: DataFrame,
        scratch: ScratchFolder,
        mode: LoadMode = LoadMode.NEW,
        strict: bool = False,
    ) -> Self:
        """Parse and validate the pages, select the plays to load and look up uncached tracks.

        Raises ``RejectedPagesError`` if ``strict`` is set and any page is rejected.
        """
        validated_pages = scratch.save(validate_pages(pages))
        if strict and not validated_pages.where("NOT accepted").isEmpty():
            raise RejectedPagesError(materialize(rejected_pages(validated_pages)))
        commit = warehouse.facts.last_commit().number
        plays = extract_accepted_plays(validated_pages).drop(
            "item_index", "track_name", "artist_name"
        )
        if mode != LoadMode.ALL:
            plays = scratch.save(_select_plays_to_load(plays, warehouse, mode))
        absent_at = commit if mode in (LoadMode.NEW, LoadMode.LATE) else None
        lookups = TrackLookups.prepare(warehouse, plays, responses, scratch)
        return cls(warehouse, validated_pages, plays, absent_at, lookups)

    def store_tracks(self) -> DataFrame:
        """Step 1: record rejected pages and documents, enqueue lookups and cache the new tracks."""
        self.warehouse.create()
        run_concurrently(
            self.warehouse.spark,
            lambda: self.warehouse.rejected_pages.insert_new(
                rejected_pages(self.pages)
            ),
            lambda: self.lookups.queue(self.plays, "fetched_at"),
            self.lookups.record_unusable,
        )
        return self.lookups.cache()

    def store_facts(self) -> DataFrame:
        """Step 2: deduplicate the plays, insert those with new keys and advance the cursors."""
        new_facts = self.warehouse.add_facts(
            deduplicate_plays(self.plays, PAGE_ARRIVAL_ORDER), self.absent_at
        )
        self.warehouse.update_cursors()
        return new_facts

    def store(self) -> LoadResult:
        """Write tracks, then facts.

        Facts are written last because they advance the cursor. If a run is interrupted earlier, its
        plays remain ahead of the cursor and the next run picks them up.
        """
        tracks = self.store_tracks()
        return LoadResult(self.store_facts(), tracks)

    def counts(self) -> DataFrame:
        """Return the load's input and expected output counts as ``(metric, n)`` rows.

        Call this before ``store``: it compares the load with the current warehouse state.
        """
        warehouse = self.warehouse
        row_count = count("*")
        pages = self.pages.selectExpr(
            "page_id", "accepted", "item_count", "size(plays) AS plays"
        )
        new_facts = warehouse.unknown_facts(
            deduplicate_plays(self.plays, PAGE_ARRIVAL_ORDER), self.absent_at
        )
        resolved_track_ids = distinct_track_ids(self.lookups.answers.where("usable"))
        metric_dfs = [
            _aggregate_metrics(
                pages.distinct(),
                pages_received=row_count,
                pages_rejected=count_if(~col("accepted")),
                items_received=sum_or_zero("item_count"),
                rows_validated=sum_or_zero(when(col("accepted"), col("plays"))),
            ),
            _aggregate_metrics(
                new_facts, plays_added=row_count, stored_plays=row_count
            ),
            _aggregate_metrics(self.lookups.track_ids, uncached_ids=row_count),
            _aggregate_metrics(
                resolved_track_ids, tracks_added=row_count, stored_tracks=row_count
            ),
            _aggregate_metrics(warehouse.history(), stored_plays=row_count),
            _aggregate_metrics(warehouse.tracks.read(), stored_tracks=row_count),
        ]
        return (
            reduce(DataFrame.unionByName, metric_dfs)
            .groupBy("metric")
            .agg(F.sum("n").alias("n"))
        )


def _select_plays_to_load(
    plays: DataFrame, warehouse: Warehouse, mode: LoadMode
) -> DataFrame:
    if mode == LoadMode.FIRST:
        return get_latest_plays(deduplicate_plays(plays, PAGE_ARRIVAL_ORDER)).drop(
            "rank"
        )
    # If no cursors are stored yet, persisting them here means the history is scanned for them only once.
    warehouse.update_cursors()
    if mode == LoadMode.NEW:
        return filter_plays_after_cursor(plays, warehouse.cursors()).drop("cursor_ms")
    late_plays = filter_late_plays(plays, warehouse.cursors()).drop("cursor_ms")
    return warehouse.unknown_facts(deduplicate_plays(late_plays, PAGE_ARRIVAL_ORDER))


def _aggregate_metrics(df: DataFrame, **aggregates: Column) -> DataFrame:
    totals = df.agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    return totals.unpivot([], list(aggregates), "metric", "n")


def ingest(
    warehouse: Warehouse,
    pages: DataFrame,
    responses: DataFrame,
    mode: LoadMode = LoadMode.NEW,
    strict: bool = False,
) -> LoadResult:
    """Load plays from the accepted ``pages`` and cache their tracks from ``responses``.

    Missing tables are created. Rejected pages and unusable documents are recorded in the warehouse.
    With ``strict``, any rejected page instead raises ``RejectedPagesError`` before anything is
    written. The load is idempotent: existing rows are never updated and a rerun inserts nothing.
    """
    with ScratchFolder(warehouse.spark) as scratch:
        return PreparedLoad.prepare(
            warehouse, pages, responses, scratch, mode, strict
        ).store()


def backfill_late_plays(
    warehouse: Warehouse, pages: DataFrame, responses: DataFrame
) -> DataFrame:
    """Backfill late-arriving plays that the cursor skipped, such as offline listening synced later.

    Returns the inserted facts with ``behind_ms`` and a ``has_metadata`` flag for their track.
    """
    load = PreparedLoad.prepare(
        warehouse, pages, responses, ScratchFolder(warehouse.spark), LoadMode.LATE
    )
    new_facts = load.store().facts
    cached_tracks = warehouse.tracks.read().select(
        "track_id", lit(True).alias("has_metadata")
    )
    return (
        join_balanced(new_facts, cached_tracks, "track_id", "left")
        .fillna({"has_metadata": False})
        .join(load.plays.select(*schemas.FACT_KEY, "behind_ms"), schemas.FACT_KEY)
        .select(*schemas.HISTORY.names, "behind_ms", "has_metadata")
    )
