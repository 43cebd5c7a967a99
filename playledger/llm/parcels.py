"""Pack many small records into a few rows and shuffle them, one part of the corpus at a time.

A record is a row in a matrix of 64-bit integers. A parcel is a binary value holding one batch's
records for one bucket, so Spark sorts and shuffles parcels instead of one row per word.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playledger.llm.arrays import Ragged, find_run_boundaries
from playledger.llm.kneser_ney import row_indices_by_language
from playledger.llm.tasks import LARGE_BLOCK, map_batches, map_blocks

# Target bucket size in words. Each bucket is processed by one task.
WORDS_PER_BUCKET = 600_000

# Records are several times the size of the corpus, so large corpora are shuffled in several passes.
FEWEST_WORDS_PER_PASS, MOST_PASSES = 4_000_000, 5


def choose_pass_count(words: int) -> int:
    """Return the number of shuffle passes for the given word count."""
    return min(max(words // FEWEST_WORDS_PER_PASS, 1), MOST_PASSES)


def choose_bucket_count(words: float) -> int:
    """Return the number of buckets for the given word count."""
    return max(ceil(words / WORDS_PER_BUCKET), 1)


def pack_records(
    df: DataFrame,
    get_records: Callable[[str, pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Pack each language's bucketed records into rows of ``lang``, ``bucket`` and ``parcel``."""

    def pack_language(
        lang: str, records: np.ndarray, buckets: np.ndarray
    ) -> pa.RecordBatch:
        order = np.argsort(
            buckets.astype(np.min_scalar_type(buckets.max(initial=0))), stable=True
        )
        buckets = buckets[order].astype(np.int32)
        starts, _ = find_run_boundaries(buckets[1:] == buckets[:-1], len(buckets))
        packed = Ragged(
            records[order].ravel(), np.append(starts, len(order)) * records.shape[1]
        )
        columns = [pa.repeat(lang, len(starts)), buckets[starts], packed.to_binary()]
        return pa.record_batch(columns, ["lang", "bucket", "parcel"])

    def pack_batch(batch: pa.RecordBatch) -> dict:
        groups = row_indices_by_language(batch)
        parts = [
            pack_language(lang, *get_records(lang, batch.take(rows)))
            for lang, rows in groups
        ]
        packed = pa.concat_batches(parts)
        return dict(zip(packed.column_names, packed.columns, strict=True))

    return map_blocks(
        df, pack_batch, "lang string, bucket int, parcel binary", LARGE_BLOCK
    )


def unpack_records(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """Unpack the ``parcel`` column into a matrix with ``width`` values per record."""
    return Ragged.of_bytes(batch["parcel"], np.uint64).values.reshape(-1, width)


def map_buckets(
    packed_df: DataFrame,
    n_buckets: int,
    func: Callable[[str, Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: str,
    *sort_cols: str,
) -> DataFrame:
    """Apply ``func`` to each language's packed records within each bucket.

    Rows are sorted by ``sort_cols`` and streamed in batches, so a bucket need not fit in memory.
    """

    def slice_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, rows in row_indices_by_language(batch):
                yield batch[rows[0] : rows[-1] + 1]

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for lang, group in groupby(
            slice_by_language(batches), lambda run: run["lang"][0].as_py()
        ):
            yield from func(lang, group)

    partitioned = packed_df.repartitionById(n_buckets, "bucket").sortWithinPartitions(
        "lang", *sort_cols
    )
    return map_batches(partitioned, process_partition, schema)
