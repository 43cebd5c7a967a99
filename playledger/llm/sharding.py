"""Range partitioning of a corpus into shards of equal byte size, using histogram sort.

Spark computes exact byte counts between candidate key boundaries (probes). The histogram is refined
until every target split has a close enough boundary, and the rows are then shuffled once. Only
built-in Spark functions are used.
"""

from bisect import bisect_right
from collections import Counter
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftleft,
    xxhash64,
)

from playledger.llm.frames import Workspace, array_literal, search_sorted, text_column
from playledger.operators.joins import make_unique_column_name
from playledger.session import get_shuffle_partitions

ID_BYTES = 8
PROBES_PER_SPLITTER = 32

# Each shard is sorted in several partitions (pieces), which only need to be roughly balanced.
PIECE_TOLERANCE, PROBES_PER_PIECE = 0.25, 4


class _SplitTarget(NamedTuple):
    """A splitter's target byte offset, allowed error, and number of probes per pass."""

    target: float
    slack: float
    probes: int


def shard_documents(
    documents: DataFrame,
    num_shards: int,
    tolerance: float = 0.001,
    key: Column | None = None,
) -> DataFrame:
    """Add each document's ``size``, zero-based ``shard``, and consecutive ``slot`` in the shard.

    The size is the text's UTF-8 byte length (0 for null) plus 8. Shards are ranges of a 64-bit
    ``key``, with null treated as 0. The default key is a checksum of the text followed by a hash of
    the id, which randomizes the corpus order and keeps identical texts adjacent; such a group is
    split across shards only where balance requires it.

    Each boundary is within ``tolerance`` times the shard size of its target, or else as close as
    possible without splitting a key. Rows with the same key, such as duplicates, share a shard and
    get consecutive slots ordered by ``doc_id``, nulls first. Shards may be empty if documents are
    few or very large. The input is read twice and must be deterministic.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    text_bytes = coalesce(text_column(), lit("")).cast("binary")
    if key is None:
        key = shiftleft(crc32(text_bytes), 32) + pmod(xxhash64("doc_id"), lit(1 << 32))
    key_col = make_unique_column_name("key", documents)
    partition_col = make_unique_column_name("piece", documents)
    keyed = documents.withColumns(
        {
            key_col: coalesce(key.cast("long"), lit(0)),
            "size": octet_length(text_bytes).cast("long") + ID_BYTES,
        }
    )

    partitions_per_shard = ceil(
        get_shuffle_partitions(documents.sparkSession) / num_shards
    )
    with Workspace(documents.sparkSession) as workspace:
        row_sizes = workspace.save(keyed.select(col(key_col).alias("key"), "size"))
        splitters, row_offsets = find_splitters(
            row_sizes, num_shards, partitions_per_shard, tolerance
        )

    slot_offsets = [
        offset - row_offsets[i - i % partitions_per_shard]
        for i, offset in enumerate(row_offsets)
    ]
    partition_id = search_sorted(
        col(key_col), array_literal(splitters, "long"), len(splitters)
    )
    row_index = (
        row_number().over(Window.partitionBy(partition_col).orderBy(key_col, "doc_id"))
        - 1
    )
    return (
        keyed.withColumn(partition_col, partition_id)
        .repartitionById(num_shards * partitions_per_shard, partition_col)
        .withColumn("shard", expr(f"int({partition_col} div {partitions_per_shard})"))
        .withColumn(
            "slot",
            get(array_literal(slot_offsets, "long"), col(partition_col)) + row_index,
        )
        .drop(key_col, partition_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``shard_documents`` to a new folder, as Parquet under ``shard=N``."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_splitters(
    row_sizes: DataFrame, num_shards: int, partitions_per_shard: int, tolerance: float
) -> tuple[list[int], list[int]]:
    """Find ``num_shards * partitions_per_shard`` ranges of ``key`` with equal total ``size``.

    Returns the first key of each range after the first, and the number of rows before each range.
    Trailing empty ranges are omitted.
    """
    num_partitions = num_shards * partitions_per_shard
    histogram = _Histogram(row_sizes, probes=[])
    if not histogram.cells:
        return [], [0]
    total_bytes = histogram.bytes_before[-1]
    splits = [
        (
            _SplitTarget(
                total_bytes * i / num_partitions,
                total_bytes * PIECE_TOLERANCE / num_partitions,
                PROBES_PER_PIECE,
            )
            if i % partitions_per_shard
            else _SplitTarget(
                total_bytes * i / num_partitions,
                total_bytes * tolerance / num_shards,
                PROBES_PER_SPLITTER,
            )
        )
        for i in range(1, num_partitions)
    ]
    while probes := histogram.finer_probes(splits):
        histogram = _Histogram(row_sizes, probes)
    edges = [
        edge
        for edge in map(histogram.nearest_edge, splits)
        if edge < len(histogram.cells)
    ]
    return (
        [histogram.cells[edge].low for edge in edges],
        [histogram.rows_before[edge] for edge in (0, *edges)],
    )


class _Histogram:
    """Exact byte and row counts per cell (bin) between probes. Edge i is cell i's lower edge."""

    def __init__(self, row_sizes: DataFrame, probes: list[int]) -> None:
        cell = search_sorted(col("key"), array_literal(probes, "long"), len(probes))
        cell_stats = row_sizes.groupBy(cell.alias("cell")).agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.sum("size").alias("size"),
            F.count("*").alias("rows"),
        )
        self.cells = sorted(cell_stats.collect())
        self.bytes_before = [0, *accumulate(cell.size for cell in self.cells)]
        self.rows_before = [0, *accumulate(cell.rows for cell in self.cells)]

    def nearest_edge(self, split: _SplitTarget) -> int:
        """Return the index of the edge closest to the split's target byte offset."""
        cell_index = self._cell_at(split)
        return min(
            cell_index,
            cell_index + 1,
            key=lambda edge: abs(self.bytes_before[edge] - split.target),
        )

    def finer_probes(self, splits: list[_SplitTarget]) -> list[int]:
        """Return the next pass's probes; empty if each split is within tolerance or optimal."""
        probe_counts = Counter()
        for split in splits:
            if (
                abs(self.bytes_before[self.nearest_edge(split)] - split.target)
                > split.slack
            ):
                probe_counts[self.cells[self._cell_at(split)]] += split.probes
        probes = {
            cell.low + 1 + (cell.high - cell.low) * step // count
            for cell, count in probe_counts.items()
            if cell.low < cell.high
            for step in range(count)
        }
        adjacent_cells = (self.cells[i : i + 2] for i in map(self._cell_at, splits))
        return (
            sorted(probes.union(cell.low for pair in adjacent_cells for cell in pair))
            if probes
            else []
        )

    def _cell_at(self, split: _SplitTarget) -> int:
        return bisect_right(self.bytes_before, split.target) - 1
