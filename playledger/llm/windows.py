"""Co-locate identical sliding windows of a corpus in one task without shuffling every window.

A window's anchor (minimizer) is its fixed-length substring with the smallest hash. Identical
windows have the same anchor, so its hash serves as the bucket key. Adjacent windows usually share
an anchor, so they are shuffled together as a run. Nothing is sampled and no duplicate is missed:

1. Shuffle only run hashes and offsets. A run that is alone in its bucket has no duplicate.
2. Load the remaining runs with their symbols, as segments.
3. Salt skewed buckets into parts and deduplicate segments within each part, keeping the earliest.
   Rebucket the rest with longer anchors, up to the full window, until no bucket is skewed.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, repeat
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    count,
    expr,
    first,
    pmod,
    sort_array,
    xxhash64,
)

from playledger.llm.anchors import AnchorRuns, find_anchor_runs
from playledger.llm.arrays import Ragged, concat_ranges
from playledger.llm.frames import Workspace
from playledger.llm.tasks import map_blocks
from playledger.operators.joins import join_balanced

# Anchor lengths as fractions of the window width. Longer anchors produce shorter runs.
ANCHOR_FRACTIONS = (0.4, 0.85, 1.0)

# A bucket over BUCKET_LIMIT segments is skewed. Each pass reduces duplicates PART_SIZE-fold.
BUCKET_LIMIT, PART_SIZE = 1_000, 64

CHUNK_SCHEMA = "doc_id long, start int, symbols binary"
SEGMENT_SCHEMA = "bucket long, doc_id long, start int, stop int, symbols binary"
DUPLICATE_COLUMNS = ("doc_id", "start", "stop", "source_id", "source_start")


class Buckets(NamedTuple):
    """All candidate duplicate windows. Each row covers the windows starting in ``[start, stop)``.

    ``segments`` has ``bucket``, ``doc_id`` and ``symbols``; identical windows share a bucket.
    ``copies`` holds exact duplicates of the earlier segment at ``source_id`` and ``source_start``.
    """

    segments: DataFrame
    copies: DataFrame


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``width`` symbols of type ``dtype``, extracted with ``symbols_of``.

    Buckets with more than ``bucket_limit`` segments are split, which never affects the result.
    """

    width: int
    symbols_of: Callable[[pa.Array], Ragged]
    dtype: type
    bucket_limit: int = BUCKET_LIMIT

    def __post_init__(self) -> None:
        if self.width < 1:
            raise ValueError("A window cannot be empty")

    def deal(self, texts: DataFrame, workspace: Workspace) -> Buckets:
        """Partition the windows of ``texts`` into buckets of bounded size. Ids must be unique."""
        anchor_lens = sorted(
            {ceil(self.width * fraction) for fraction in ANCHOR_FRACTIONS}
        )
        chunks = workspace.save(
            self._suspect_stretches(texts, anchor_lens[0], workspace)
        )
        unskewed_dfs, duplicate_dfs = [], []
        is_duplicate = expr("doc_id != source_id OR start != source_start")
        for anchor_len in chain(anchor_lens, repeat(self.width)):
            segments = self._segments(chunks, anchor_len, workspace)
            unskewed_dfs.append(segments.where("parts IS NULL").drop("parts"))
            skewed_segments = workspace.save(
                _with_sources(segments.where("parts IS NOT NULL"))
            )
            duplicate_dfs.append(
                skewed_segments.where(is_duplicate).select(*DUPLICATE_COLUMNS)
            )
            chunks = skewed_segments.where(~is_duplicate).select(
                *unskewed_dfs[-1].columns
            )
            # At the maximum anchor length, another pass only helps if this one found duplicates.
            if (chunks if anchor_len < self.width else duplicate_dfs[-1]).isEmpty():
                break
        return Buckets(
            reduce(DataFrame.unionByName, unskewed_dfs, chunks),
            reduce(DataFrame.union, duplicate_dfs),
        )

    def _suspect_stretches(
        self, texts: DataFrame, anchor_len: int, workspace: Workspace
    ) -> DataFrame:
        """Return chunks of symbols covering all windows whose anchor occurs more than once."""
        schema = "bucket long, doc_id long, span long"
        runs = map_blocks(texts, partial(self._locate_runs, anchor_len), schema)
        # Joining back the singleton runs avoids a join on the bucket key, which may be skewed.
        singleton_runs = (
            runs.groupBy("bucket")
            .agg(
                count("*").alias("runs"),
                *(F.min(c).alias(c) for c in ("doc_id", "span")),
            )
            .where("runs = 1 AND span > 0")
            .select("doc_id", "span")
            .repartition("doc_id")
            .selectExpr(
                "doc_id", "int(span >> 32) AS start", "int(span & 4294967295) AS stop"
            )
        )
        unique_spans = workspace.save(merge_adjacent_runs(singleton_runs))
        return map_blocks(
            texts.join(unique_spans, "doc_id", "left"),
            self._cut_out_unique,
            CHUNK_SCHEMA,
        )

    def _segments(
        self, chunks: DataFrame, anchor_len: int, workspace: Workspace
    ) -> DataFrame:
        """Split chunks into segments and add the salt count, ``parts``, for skewed buckets."""
        chunks = chunks.select("doc_id", "start", "symbols")
        segments = map_blocks(
            chunks, partial(self._cut_segments, anchor_len), SEGMENT_SCHEMA
        )
        buckets = map_blocks(
            chunks, partial(self._name_buckets, anchor_len), "bucket long"
        )
        skewed_buckets = (
            buckets.groupBy("bucket").count().where(col("count") > self.bucket_limit)
        )
        num_parts = F.ceil(col("count") / min(PART_SIZE, self.bucket_limit)).alias(
            "parts"
        )
        skewed_buckets = workspace.save(skewed_buckets.select("bucket", num_parts))
        return workspace.save(
            join_balanced(segments, skewed_buckets, "bucket", "left", like=buckets)
        )

    def _locate_runs(self, anchor_len: int, block: pa.RecordBatch) -> dict:
        symbols = self.symbols_of(block["text"])
        runs = find_anchor_runs(symbols, self.width, anchor_len)
        row_offsets = symbols.bounds[runs.owners]
        spans = (runs.starts - row_offsets) << 32 | (runs.stops - row_offsets)
        return {
            "bucket": runs.buckets,
            "doc_id": block["doc_id"].take(runs.owners),
            "span": np.where(runs.periodic, 0, spans),
        }

    def _cut_out_unique(self, block: pa.RecordBatch) -> dict:
        symbols = self.symbols_of(block["text"])
        unique_starts = Ragged.of_lists(block["starts"])
        unique_stops = Ragged.of_lists(block["stops"])
        starts = np.insert(unique_stops.values, unique_stops.bounds[:-1], 0)
        stops = np.insert(
            unique_starts.values,
            unique_starts.bounds[1:],
            symbols.lengths - self.width + 1,
        )
        row_ids = np.repeat(np.arange(len(block)), unique_starts.lengths + 1)
        row_ids, starts, stops = (
            values[starts < stops] for values in (row_ids, starts, stops)
        )
        row_offsets = symbols.bounds[row_ids]
        chunks = symbols.slices(
            row_offsets + starts, row_offsets + stops + self.width - 1
        )
        return {
            "doc_id": block["doc_id"].take(row_ids),
            "start": starts,
            "symbols": chunks.to_binary(),
        }

    def _name_buckets(self, anchor_len: int, block: pa.RecordBatch) -> dict:
        chunks = Ragged.of_bytes(block["symbols"], self.dtype)
        return {"bucket": self._short_runs(chunks, anchor_len).buckets}

    def _cut_segments(self, anchor_len: int, block: pa.RecordBatch) -> dict:
        chunks = Ragged.of_bytes(block["symbols"], self.dtype)
        runs = self._short_runs(chunks, anchor_len)
        doc_offset_deltas = (block["start"].to_numpy() - chunks.bounds[:-1])[
            runs.owners
        ]
        return {
            "bucket": runs.buckets,
            "doc_id": block["doc_id"].take(runs.owners),
            "start": runs.starts + doc_offset_deltas,
            "stop": runs.stops + doc_offset_deltas,
            "symbols": chunks.slices(
                runs.starts, runs.stops + self.width - 1
            ).to_binary(),
        }

    def _short_runs(self, chunks: Ragged, anchor_len: int) -> AnchorRuns:
        """Find anchor runs, split to cap row size because periodic text yields unbounded runs."""
        runs, max_run_len = (
            find_anchor_runs(chunks, self.width, anchor_len),
            self.width - anchor_len + 1,
        )
        split_counts = -((runs.starts - runs.stops) // max_run_len)
        starts = concat_ranges(runs.starts, split_counts, max_run_len)
        runs = AnchorRuns(*(np.repeat(values, split_counts) for values in runs))
        return runs._replace(
            starts=starts, stops=np.minimum(starts + max_run_len, runs.stops)
        )


def merge_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Merge adjacent runs and return sorted ``starts`` and ``stops`` arrays for each document.

    Runs must not overlap. The number of runs per document is bounded by its symbol count.
    """
    starts = collect_list("start")
    stops = collect_list("stop")
    return runs.groupBy("doc_id").agg(
        sort_array(array_except(starts, stops)).alias("starts"),
        sort_array(array_except(stops, starts)).alias("stops"),
    )


def _with_sources(skewed_segments: DataFrame) -> DataFrame:
    """Add the location of the earliest identical segment with the same bucket and salt."""
    salt = pmod(xxhash64("doc_id", "start"), "parts")
    window_spec = Window.partitionBy("bucket", salt, "symbols").orderBy(
        "doc_id", "start"
    )
    return skewed_segments.withColumns(
        {
            "source_id": first("doc_id").over(window_spec),
            "source_start": first("start").over(window_spec),
        }
    )
