"""Detection of benchmark questions and answers in a corpus, in one scan and without a shuffle."""

from collections.abc import Sequence
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    pmod,
    sha2,
    size,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from playledger.llm.arrays import (
    Ragged,
    build_list_array,
    merge_spans,
    concat_ranges,
    build_struct_array,
)
from playledger.llm.automaton import WordAutomaton
from playledger.llm.frames import Workspace, lasting, text_column
from playledger.llm.tasks import LARGE_BLOCK, map_blocks, with_computed_columns
from playledger.llm.texts import Words, is_utf8_start_byte, lower_ascii, in_ascii_range
from playledger.operators.joins import join_balanced, quoted, make_unique_column_name

SPAN_TYPE = "struct<first_word: long, end_word: long, start: long, stop: long>"


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    windows_per_scan: int = 300_000,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated`` to documents.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    A window is any ``window`` consecutive words in one of the ``fields`` of a ``benchmark`` item,
    or the whole field if it is shorter. A document word is a hit if it is part of a window match.
    ``hit_spans`` holds the maximal runs of hits, as half-open ranges of word indices and character
    offsets in the original text. ``item_ids`` holds the distinct matched ids, sorted as strings.

    A null text has no words. Items with a null id still match but are not listed, and items sharing
    an id count as one. Each document row is evaluated independently of other rows and columns.

    A single automaton over all windows is broadcast, at about 400 bytes per window. A benchmark
    with more than ``windows_per_scan`` windows takes multiple corpus scans, with the same result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    texts = explode(array(*(col(field).cast("string") for field in fields)))
    items = benchmark.select(col("item_id").cast("string"), texts.alias("text"))
    windows = map_blocks(
        items, partial(_extract_windows, window), "item_id string, words binary"
    )
    with Workspace(documents.sparkSession) as workspace:
        windows = workspace.save(windows.distinct())
        num_scans = max(1, ceil(windows.count() / windows_per_scan))
        shard_id = pmod(xxhash64("item_id", "words"), lit(num_scans))
        marked = _scan(documents, windows.where(shard_id == 0))
        if num_scans > 1:
            shards = [windows.where(shard_id == scan) for scan in range(1, num_scans)]
            marked = _merge_remaining_scans(marked, documents, shards, workspace)
    return marked.withColumns(
        {
            "n_hit": expr(
                "aggregate(hit_spans, 0L, (n, s) -> n + s.end_word - s.first_word)"
            ),
            "item_ids": array_sort(array_distinct(array_compact("item_ids"))),
            "contaminated": size("hit_spans") > 0,
        }
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
) -> DataFrame:
    """Drop the documents flagged by ``mark_contamination`` and return the rest unchanged."""
    packed = documents.select(
        "text", struct(*map(quoted, documents.columns)).alias("document")
    )
    marked = mark_contamination(packed, benchmark, fields, window)
    return marked.where("NOT contaminated").select("document.*")


class _Matcher:
    """Matches benchmark windows with an automaton and maps its final states to benchmark items."""

    def __init__(self, windows: pa.Table) -> None:
        patterns = Ragged.of_bytes(windows["words"].combine_chunks(), np.uint64)
        self._automaton = WordAutomaton(patterns)
        items = (
            windows["item_id"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
        )
        order = np.argsort(self._automaton.final_states)
        self._item_ids = items.dictionary
        self._items = Ragged.with_lengths(
            items.indices.to_numpy()[order], np.bincount(self._automaton.final_states)
        )

    def __call__(self, block: pa.RecordBatch) -> dict:
        words = _tokenize(block["text"])
        hashes = words.hashes()
        starts, stops, states = self._automaton.find(hashes)
        row_indices = hashes.owner_of(starts)
        return {
            "n_words": hashes.lengths,
            "hit_spans": _build_hit_spans(
                words, *merge_spans(row_indices, starts, stops)
            ),
            "item_ids": self._items_found(row_indices, states, len(block)),
        }

    def _items_found(
        self, row_indices: np.ndarray, states: np.ndarray, num_rows: int
    ) -> pa.Array:
        row_indices, states = np.divmod(np.unique(row_indices << 32 | states), 1 << 32)
        starts = self._items.bounds[states]
        counts = self._items.bounds[states + 1] - starts
        pairs = (
            np.repeat(row_indices, counts) << 32
            | self._items.values[concat_ranges(starts, counts)]
        )
        row_indices, item_indices = np.divmod(np.unique(pairs), 1 << 32)
        return build_list_array(
            row_indices, num_rows, self._item_ids.take(item_indices)
        )


def _scan(documents: DataFrame, windows: DataFrame) -> DataFrame:
    matcher = documents.sparkSession.sparkContext.broadcast(_Matcher(windows.toArrow()))
    schema = f"n_words long, hit_spans array<{SPAN_TYPE}>, item_ids array<string>"
    return with_computed_columns(
        documents,
        lambda block: matcher.value(block),
        schema,
        [text_column()],
        LARGE_BLOCK,
    )


def _merge_remaining_scans(
    marked: DataFrame,
    documents: DataFrame,
    shards: list[DataFrame],
    workspace: Workspace,
) -> DataFrame:
    """Merge hits from the remaining window ``shards`` into ``marked``, materializing only hits."""
    digest_col = make_unique_column_name("digest", marked)
    extra_hits_col = make_unique_column_name("more", marked)
    text_digest = sha2(text_column(), 256).alias(digest_col)
    shard_hits = [
        workspace.save(
            _scan(documents, windows)
            .where("size(hit_spans) > 0")
            .select(text_digest, "hit_spans", "item_ids")
        )
        for windows in shards
    ]
    agg_exprs = (
        flatten(collect_list(name)).alias(name) for name in ("hit_spans", "item_ids")
    )
    extra_hits = reduce(DataFrame.union, shard_hits).distinct().groupBy(digest_col)
    extra_hits = lasting(extra_hits.agg(struct(*agg_exprs).alias(extra_hits_col)))

    def concat_hits(name: str) -> Column:
        return coalesce(concat(name, col(extra_hits_col)[name]), name)

    joined = join_balanced(
        marked.withColumn(digest_col, text_digest), extra_hits, digest_col, "left"
    )
    merged = {
        "hit_spans": _merge_hit_spans(concat_hits("hit_spans")),
        "item_ids": concat_hits("item_ids"),
    }
    return joined.withColumns(merged).drop(digest_col, extra_hits_col)


def _merge_hit_spans(spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        merged = last
        for field in ("end_word", "stop"):
            merged = merged.withField(field, greatest(last[field], span[field]))
        extended = array_append(F.slice(acc, 1, size(acc) - 1), merged)
        can_merge = span["first_word"] <= last["end_word"]
        return when(can_merge, extended).otherwise(array_append(acc, span))

    return aggregate(array_sort(spans), array().cast(f"array<{SPAN_TYPE}>"), merge_span)


def _tokenize(column: pa.Array) -> Words:
    texts = lower_ascii(Ragged.of_bytes(column))
    data = texts.values
    return Words.of(
        texts,
        in_ascii_range(data, "a", "z")
        | in_ascii_range(data, "0", "9")
        | (data >= 0x80),
    )


def _extract_windows(window: int, block: pa.RecordBatch) -> dict:
    words = _tokenize(block["text"]).hashes()
    widths = np.minimum(words.lengths, window)
    counts = np.where(widths > 0, words.lengths - widths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    return {
        "item_id": block["item_id"].take(words.owner_of(starts)),
        "words": words.slices(starts, starts + np.repeat(widths, counts)).to_binary(),
    }


def _build_hit_spans(
    words: Words, row_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Build each text's list of hit spans, with both word and character offsets."""
    continuation_positions = np.flatnonzero(~is_utf8_start_byte(words.texts.values))

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_positions, byte_offsets)

    text_starts = to_char_offsets(words.texts.bounds[row_indices])
    spans = build_struct_array(
        first_word=starts - words.bounds[row_indices],
        end_word=stops - words.bounds[row_indices],
        start=to_char_offsets(words.starts[starts]) - text_starts,
        stop=to_char_offsets(words.stops[stops - 1]) - text_starts,
    )
    return build_list_array(row_indices, len(words.texts), spans)
