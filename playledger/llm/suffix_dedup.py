"""Exact substring deduplication using a suffix sort limited to the minimum match length.

Suffixes are partitioned into buckets (see ``windows``) and each bucket is sorted with an MSD radix
sort. A suffix is pruned once it differs from all others, so the groups that are still tied at the
full depth are exactly the duplicate windows. The sort compares raw bytes, never their hashes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, struct

from playledger.llm.arrays import (
    Ragged,
    read_uint64_windows,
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
from playledger.llm.tasks import map_groups, with_computed_columns
from playledger.llm.texts import is_utf8_start_byte
from playledger.llm.windows import BUCKET_LIMIT, Windows, merge_adjacent_runs
from playledger.operators.joins import quoted


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = 100, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Add ``removed_spans``, ``kept_bytes`` and ``kept_text`` columns to ``documents``.

    A byte of UTF-8 text is removed if it is part of a ``min_bytes``-byte substring that also occurs
    earlier, either in the same document or in one with a smaller ``doc_id``. Matches may overlap,
    never cross documents, and are computed on the original input. ``removed_spans`` holds the
    maximal removed spans as half-open byte ranges, and ``kept_bytes`` holds the remaining bytes.
    ``kept_text`` also retains partially removed characters, so that it stays valid UTF-8.

    Null text is treated as empty. Duplicate rows count as one document and get the same result.
    Rows whose id is null or shared by different texts cannot be ordered, so nothing is removed from
    them and they never count as an earlier occurrence.
    """
    windows = Windows(min_bytes, Ragged.of_bytes, np.uint8, bucket_limit)
    with Workspace(documents.sparkSession) as workspace:
        segments, duplicate_segments = windows.deal(
            unambiguous_texts(documents, workspace), workspace
        )
        duplicate_runs = map_groups(
            segments.drop("stop"),
            "bucket",
            partial(_find_repeated_windows, min_bytes),
            "doc_id long, start int, stop int",
        )
        duplicate_runs = duplicate_runs.union(
            duplicate_segments.select(*duplicate_runs.columns)
        ).repartition("doc_id")
        merged_runs = lasting(merge_adjacent_runs(duplicate_runs))

    joined, result_col = attach_results(documents, merged_runs)
    input_cols = [
        text_column(),
        col(f"{result_col}.starts"),
        col(f"{result_col}.stops"),
    ]
    bytes_schema = (
        "removed_spans array<struct<start: long, stop: long>>, kept_bytes binary"
    )
    joined = with_computed_columns(
        joined, partial(_remove_bytes, min_bytes), bytes_schema, input_cols
    )
    joined = with_computed_columns(
        joined, partial(_remove_characters, min_bytes), "kept_text string", input_cols
    )
    return joined.drop(result_col)


def drop_repeated_bytes(documents: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Replace each document's text with the ``kept_text`` from ``remove_repeated_bytes``.

    Documents whose text is removed entirely are dropped. Null or empty input text is unchanged.
    """
    other_cols = struct(*(quoted(name) for name in documents.columns if name != "text"))
    deduplicated = remove_repeated_bytes(
        documents.select("doc_id", "text", other_cols.alias("row")), min_bytes
    )
    # Use explode because a filter would be pushed below the projection and evaluate the UDF twice.
    text_array_expr = (
        "if(kept_text != '', array(kept_text), if(text != '', array(), array(text)))"
    )
    result = deduplicated.select("row.*", explode(expr(text_array_expr)).alias("text"))
    return result.select(*map(quoted, documents.columns))


def find_tied_suffixes(
    data: np.ndarray, suffixes: np.ndarray, group_ids: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the ``suffixes`` of ``data`` within each group by their first ``depth`` bytes.

    Return the suffixes that tie with another one, in sorted order, with a group id for each set of
    ties. The sort is stable.
    """
    packed_bytes = read_uint64_windows(data).astype(np.uint64)
    # Each pass sorts on a 64-bit key: the current group id, then a digit in the remaining bits.
    digit_bytes = (64 - max(1, len(suffixes)).bit_length()) // 8
    for offset in range(0, depth, digit_bytes):
        if not suffixes.size:
            break
        bits = 8 * min(digit_bytes, depth - offset)
        keys = group_ids.astype(np.uint64) << bits | packed_bytes[
            suffixes + offset
        ] >> (64 - bits)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        equals_previous = np.append(False, keys[1:] == keys[:-1])
        tied = np.flatnonzero(equals_previous | np.append(equals_previous[1:], False))
        suffixes = suffixes[order[tied]]
        group_ids = np.cumsum(~equals_previous[tied])
    return suffixes, group_ids


def _find_repeated_windows(width: int, block: pa.RecordBatch) -> dict:
    """Find the runs of windows that also occur earlier, given a block of complete buckets."""
    block = block.sort_by(
        [(name, "ascending") for name in ("bucket", "doc_id", "start")]
    )
    segments = Ragged.of_bytes(block["symbols"])
    window_counts = segments.lengths - width + 1

    # Sort only the first occurrence of each segment. All windows in later ones are duplicates.
    content_ids = block["symbols"].dictionary_encode().indices.to_numpy()
    is_first = np.zeros(len(block), bool)
    is_first[np.unique(content_ids, return_index=True)[1]] = True
    bucket_ids = np.unique(block["bucket"].to_numpy()[is_first], return_inverse=True)[1]
    suffixes, group_ids = find_tied_suffixes(
        segments.values,
        concat_ranges(segments.bounds[:-1][is_first], window_counts[is_first]),
        np.repeat(bucket_ids, window_counts[is_first]),
        width,
    )

    duplicate_offsets = np.sort(suffixes[1:][group_ids[1:] == group_ids[:-1]])
    row_ids = segments.owner_of(duplicate_offsets)
    first_idx, last_idx = find_run_boundaries(
        (np.diff(duplicate_offsets) == 1) & (np.diff(row_ids) == 0),
        len(duplicate_offsets),
    )
    duplicate_rows = np.flatnonzero(~is_first)
    row_ids = np.concatenate((row_ids[first_idx], duplicate_rows))
    starts = np.concatenate(
        (duplicate_offsets[first_idx], segments.bounds[duplicate_rows])
    )
    starts += (block["start"].to_numpy() - segments.bounds[:-1])[row_ids]
    run_lengths = np.concatenate(
        (last_idx - first_idx + 1, window_counts[duplicate_rows])
    )
    return {
        "doc_id": block["doc_id"].take(row_ids),
        "start": starts,
        "stop": starts + run_lengths,
    }


def _removed_spans(
    width: int, block: pa.RecordBatch, texts: Ragged
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts = Ragged.of_lists(block["starts"])
    stops = Ragged.of_lists(block["stops"])
    row_ids = starts.owners()
    row_offsets = texts.bounds[row_ids]
    return merge_spans(
        row_ids, row_offsets + starts.values, row_offsets + stops.values + width - 1
    )


def _remove_bytes(width: int, block: pa.RecordBatch) -> dict:
    texts = Ragged.of_bytes(block["text"])
    row_ids, starts, stops = _removed_spans(width, block, texts)
    spans = build_struct_array(
        start=starts - texts.bounds[row_ids], stop=stops - texts.bounds[row_ids]
    )
    return {
        "removed_spans": build_list_array(row_ids, len(texts), spans),
        "kept_bytes": texts.where(
            outside_spans_mask(starts, stops, len(texts.values))
        ).to_binary(),
    }


def _remove_characters(width: int, block: pa.RecordBatch) -> dict:
    texts = Ragged.of_bytes(block["text"])
    _, starts, stops = _removed_spans(width, block, texts)
    is_continuation = np.append(~is_utf8_start_byte(texts.values), False)
    is_continuation[texts.bounds] = False
    # A UTF-8 character has at most three continuation bytes.
    for _ in range(3):
        starts = starts + is_continuation[starts]
        stops = stops - is_continuation[stops]
    keep_mask = outside_spans_mask(
        starts[starts < stops], stops[starts < stops], len(texts.values)
    )
    return {"kept_text": texts.where(keep_mask).to_binary().view(pa.large_string())}
