"""Exact deduplication of word sequences by compacting the corpus's De Bruijn graph.

Each k-word window is an edge from the node for its first k - 1 words to the node for its last
k - 1, so a document is a walk through the graph. An edge's source is its first occurrence. A node
is non-branching if the walks entering by one edge are exactly those leaving by another. A chain of
such nodes forms a path that every walk traverses in full.

Edges are partitioned into buckets (see ``windows``), where duplicates are detected and chained.
Chains are then merged across buckets by joining on their end nodes. The graph represents words only
by short hash codes, so every path is verified against its source text before anything is removed.
The rare hash collisions are resolved by comparing the actual words, so the result is exact.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, collect_list, lead, struct

from playledger.llm.arrays import (
    Ragged,
    list_lengths,
    build_list_array,
    merge_spans,
    outside_spans_mask,
    concat_ranges,
    build_struct_array,
    find_run_boundaries,
)
from playledger.llm.frames import (
    Workspace,
    attach_results,
    unambiguous_texts,
    lasting,
    text_column,
)
from playledger.llm.hashing import hash_integers, rolling_hashes
from playledger.llm.tasks import map_blocks, map_groups, with_computed_columns
from playledger.llm.texts import Words
from playledger.llm.windows import BUCKET_LIMIT, Windows
from playledger.operators.joins import join_balanced, join_salted

CHAIN_SCHEMA = "doc_id long, start int, stop int, source_id long, source_start int, entry long, exit long"
SOURCE_COLUMNS = ["source_id", "source_start", "n_words"]


class _Span(NamedTuple):
    """A verified duplicate span or, if ``words`` is set, a window with a possible hash collision."""

    doc_id: int
    start: int
    stop: int
    words: bytes | None = None


def remove_repeated_words(
    documents: DataFrame, min_words: int = 20, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Add ``n_words``, ``removed_spans`` and ``kept_text`` to documents.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is part of a
    sequence of ``min_words`` words that also starts earlier, either in a document with a smaller
    ``doc_id`` or in the same one. Occurrences may overlap and are matched on the original input.
    ``removed_spans`` holds the maximal removed spans as half-open word ranges. ``kept_text`` is
    the text without those spans and their trailing whitespace.

    Null text is treated as empty. Duplicate rows count as one document and get the same result.
    Rows whose id is null or shared by different texts cannot be ordered: nothing is removed from
    them, and they do not count as earlier occurrences.
    """
    with Workspace(documents.sparkSession) as workspace:
        texts = unambiguous_texts(documents, workspace)
        paths = find_repeated_paths(texts, min_words, bucket_limit)
        spans = _verified_spans(paths, texts, min_words, workspace).repartition(
            "doc_id"
        )
        span_list = collect_list(struct("start", "stop")).alias("spans")
        spans_by_doc = lasting(spans.groupBy("doc_id").agg(span_list))

    joined, result_col = attach_results(documents, spans_by_doc)
    schema = "n_words long, removed_spans array<struct<start: long, stop: long>>, kept_text string"
    return with_computed_columns(
        joined, _remove_spans, schema, [text_column(), col(f"{result_col}.spans")]
    ).drop(result_col)


def find_repeated_paths(
    texts: DataFrame, k: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return unverified duplicates: every traversal of a non-branching path after the first.

    In each row, the ``n_words`` words from ``start`` in ``doc_id`` have the same hash codes as
    those from ``source_start`` in ``source_id``. Ids in ``texts`` must be unique. If a bucket was
    oversized, a path may be split into several parts, and a source may have an earlier source.
    """
    with Workspace(texts.sparkSession) as workspace:
        segments, duplicates = Windows(k, word_codes, np.uint32, bucket_limit).deal(
            texts, workspace
        )
        chains = map_groups(
            segments.drop("stop"), "bucket", partial(_chain_edges, k), CHAIN_SCHEMA
        )
        duplicates = duplicates.selectExpr("*", "0L AS entry", "0L AS exit")
        return lasting(
            _compact_chains(workspace.save(chains.unionByName(duplicates)), k)
        )


def word_codes(texts: pa.Array) -> Ragged:
    """Return a 32-bit hash code for each word of each text."""
    hashes = Words.between_spaces(Ragged.of_bytes(texts)).hashes()
    return Ragged(hashes.values.astype(np.uint32), hashes.bounds)


def _chain_edges(k: int, block: pa.RecordBatch) -> dict:
    """Link duplicate edge occurrences in a block of complete buckets into non-branching chains.

    ``entry`` and ``exit`` are checksums of all walks that enter and leave the chain.
    """
    block = block.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    segments = Ragged.of_bytes(block["symbols"], np.uint32)
    edge_counts = segments.lengths - k + 1
    doc_ids = np.repeat(block["doc_id"].to_numpy(), edge_counts)
    positions = concat_ranges(block["start"].to_numpy(), edge_counts)
    edge_hashes = rolling_hashes(segments.values, k)[
        concat_ranges(segments.bounds[:-1], edge_counts)
    ]
    _, sources, edges = np.unique(edge_hashes, return_index=True, return_inverse=True)

    entry_checksums, exit_checksums = np.zeros((2, len(sources)), np.uint64)
    position_keys = hash_integers(doc_ids) + positions.astype(np.uint64)
    np.add.at(entry_checksums, edges, hash_integers(position_keys))
    np.add.at(exit_checksums, edges, hash_integers(position_keys + 1))

    dup_indices = np.flatnonzero(sources[edges] != np.arange(len(edges)))
    dup_doc_ids = doc_ids[dup_indices]
    dup_positions = positions[dup_indices]
    edges = edges[dup_indices]
    is_adjacent = (dup_doc_ids[1:] == dup_doc_ids[:-1]) & (np.diff(dup_positions) == 1)
    heads, tails = find_run_boundaries(
        is_adjacent & (exit_checksums[edges[:-1]] == entry_checksums[edges[1:]]),
        len(dup_indices),
    )
    return {
        "doc_id": dup_doc_ids[heads],
        "start": dup_positions[heads],
        "stop": dup_positions[tails] + 1,
        "source_id": doc_ids[sources[edges[heads]]],
        "source_start": positions[sources[edges[heads]]],
        "entry": entry_checksums[edges[heads]].view(np.int64),
        "exit": exit_checksums[edges[tails]].view(np.int64),
    }


def _compact_chains(chains: DataFrame, k: int) -> DataFrame:
    """Merge chains that meet at a non-branching node. Unmatched endpoints start or end a path."""
    walk_exprs = ["doc_id", "source_id", "source_start - start AS shift"]
    outgoing = chains.selectExpr(
        *walk_exprs, "start AS node", "entry AS walks", "true AS leaves"
    )
    incoming = chains.selectExpr(
        *walk_exprs, "stop AS node", "exit AS walks", "true AS arrives"
    )
    nodes = outgoing.join(
        incoming, ["doc_id", "node", "walks", "source_id", "shift"], "full"
    )
    doc_window = Window.partitionBy("doc_id").orderBy("node", asc_nulls_first("leaves"))
    return (
        nodes.where("leaves IS NULL OR arrives IS NULL")
        .withColumn("n_words", lead("node").over(doc_window) - col("node") + k - 1)
        .where("leaves")
        .selectExpr(
            "doc_id",
            "node AS start",
            "n_words",
            "source_id",
            "node + shift AS source_start",
        )
    )


def _verified_spans(
    paths: DataFrame, texts: DataFrame, k: int, workspace: Workspace
) -> DataFrame:
    """Return the word spans in ``paths`` that are verified duplicates. Spans may overlap."""
    # Keeping both joins in one plan lets sources and candidates reuse one shuffle of the texts.
    passages = _source_passages(paths, texts)
    candidates = (
        join_salted(paths, passages.hint("merge"), SOURCE_COLUMNS)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list(struct("start", *SOURCE_COLUMNS, "passage")).alias("claims"))
    )
    candidate_docs = texts.join(candidates.hint("merge"), "doc_id")
    schema = "doc_id long, start int, stop int, words binary"
    spans = workspace.save(
        map_blocks(candidate_docs, partial(_verify_matches, k), schema)
    )
    resolved = _resolve_hash_collisions(spans.where("words IS NOT NULL").distinct())
    return spans.where("words IS NULL").drop("words").unionByName(resolved)


def _resolve_hash_collisions(collisions: DataFrame) -> DataFrame:
    """Return the windows in ``collisions`` whose exact words also occur earlier.

    Comparing these windows with each other is sufficient. The first occurrence of a word sequence
    either differs from its own source, and so is included, or all sources lead back to it, in which
    case an included source window has the same words.
    """
    position = struct("doc_id", "start")
    first_occurrences = collisions.groupBy("words").agg(
        F.min(position).alias("earliest")
    )
    duplicates = join_balanced(collisions, first_occurrences, "words").where(
        position > col("earliest")
    )
    return duplicates.select("doc_id", "start", "stop")


def _source_passages(paths: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract the text of each distinct source span once, however many paths reference it."""
    source_spans = (
        paths.select(*SOURCE_COLUMNS)
        .distinct()
        .groupBy(col("source_id").alias("doc_id"))
        .agg(collect_list(struct("source_start", "n_words")).alias("wanted"))
    )
    schema = "source_id long, source_start int, n_words int, passage binary"
    return map_blocks(
        texts.join(source_spans.hint("merge"), "doc_id"), _read_passages, schema
    )


def _read_passages(block: pa.RecordBatch) -> dict:
    words = Words.between_spaces(Ragged.of_bytes(block["text"]))
    row_indices = np.repeat(np.arange(len(block)), list_lengths(block["wanted"]))
    source_starts, lengths = (
        field.to_numpy() for field in block["wanted"].flatten().flatten()
    )
    starts = words.bounds[row_indices] + source_starts
    return {
        "source_id": block["doc_id"].take(row_indices),
        "source_start": source_starts,
        "n_words": lengths,
        "passage": _passages(words, starts, starts + lengths),
    }


def _passages(words: Words, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    return words.texts.slices(words.starts[starts], words.stops[stops - 1]).to_binary()


def _verify_matches(k: int, block: pa.RecordBatch) -> dict:
    """Verify candidates against their sources. On a mismatch, emit collision windows for both."""
    words = Words.between_spaces(Ragged.of_bytes(block["text"]))
    doc_ids = block["doc_id"].to_numpy()
    candidates = block["claims"].flatten()
    row_indices = np.repeat(np.arange(len(block)), list_lengths(block["claims"]))
    starts = words.bounds[row_indices] + candidates.field("start").to_numpy()
    stops = starts + candidates.field("n_words").to_numpy()

    passages = _passages(words, starts, stops)
    is_identical = pc.equal(passages, candidates.field("passage").cast(passages.type))
    is_verified, spans = np.ones(len(candidates), bool), []
    for i in np.flatnonzero(~is_identical.to_numpy(zero_copy_only=False)):
        candidate = candidates[i].as_py()
        candidate_words = passages[i].as_py().split()
        source_words = candidate["passage"].split()
        if candidate_words != source_words:
            is_verified[i] = False
            spans += _collision_windows(
                doc_ids[row_indices[i]], candidate["start"], candidate_words, k
            )
            spans += _collision_windows(
                candidate["source_id"], candidate["source_start"], source_words, k
            )

    row_indices, starts, stops = merge_spans(
        row_indices[is_verified], starts[is_verified], stops[is_verified]
    )
    spans += map(
        _Span,
        doc_ids[row_indices],
        starts - words.bounds[row_indices],
        stops - words.bounds[row_indices],
    )
    return {name: [span[i] for span in spans] for i, name in enumerate(_Span._fields)}


def _collision_windows(
    doc_id: int, start: int, words: list[bytes], k: int
) -> list[_Span]:
    return [
        _Span(
            doc_id,
            start + offset,
            start + offset + k,
            b" ".join(words[offset : offset + k]),
        )
        for offset in range(len(words) - k + 1)
    ]


def _remove_spans(block: pa.RecordBatch) -> dict:
    texts = Ragged.of_bytes(block["text"])
    words = Words.between_spaces(texts)
    row_indices = np.repeat(np.arange(len(block)), list_lengths(block["spans"]))
    span_bounds = (
        words.bounds[row_indices] + field.to_numpy()
        for field in block["spans"].flatten().flatten()
    )
    row_indices, starts, stops = merge_spans(row_indices, *span_bounds)

    next_word_offsets = np.append(words.starts, len(texts.values))[stops]
    byte_stops = np.minimum(next_word_offsets, texts.bounds[row_indices + 1])
    kept_texts = texts.where(
        outside_spans_mask(words.starts[starts], byte_stops, len(texts.values))
    )
    spans = build_struct_array(
        start=starts - words.bounds[row_indices], stop=stops - words.bounds[row_indices]
    )
    return {
        "n_words": np.diff(words.bounds),
        "removed_spans": build_list_array(row_indices, len(block), spans),
        "kept_text": kept_texts.to_binary().view(pa.large_string()),
    }
