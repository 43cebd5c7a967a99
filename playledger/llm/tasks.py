"""Helpers for running vectorised functions on Spark partitions in size-limited Arrow blocks.

A block always contains at least one row, so a task's memory use scales with its longest text.
"""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playledger.sources.scratch import ScratchFolder

# Takes a record batch and returns the output columns, keyed by name.
BatchFunction = Callable[[pa.RecordBatch], dict[str, Any]]

# Small blocks fit in the CPU cache. Large blocks suit work that is done once per distinct value.
SMALL_BLOCK, LARGE_BLOCK = 600_000, 2_400_000
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def with_computed_columns(
    df: DataFrame,
    func: BatchFunction,
    schema: str,
    input_cols: list[Column],
    block_bytes: int = SMALL_BLOCK,
) -> DataFrame:
    """Add the columns that ``func`` computes from ``input_cols``, one output row per input row.

    Only the input columns are serialised to Python. Existing columns of the same name are replaced.
    """
    spark_schema, arrow_schema = _prepare(df.sparkSession, schema)

    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in _split_batch(
                pa.RecordBatch.from_struct_array(batch), block_bytes
            ):
                yield _to_record_batch(func(block), arrow_schema).to_struct_array()

    result = arrow_udf(compute_columns, spark_schema)(struct(*input_cols))
    return df.withColumns({name: result[name] for name in spark_schema.names})


def map_blocks(
    df: DataFrame,
    func: BatchFunction,
    schema: str | StructType,
    block_bytes: int = SMALL_BLOCK,
) -> DataFrame:
    """Apply ``func`` to each block of ``df`` and return the resulting rows."""
    spark_schema, arrow_schema = _prepare(df.sparkSession, schema)

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _split_batch(batch, block_bytes):
                yield _to_record_batch(func(block), arrow_schema)

    return df.mapInArrow(process_blocks, spark_schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of batches and return the resulting rows."""
    spark_schema, arrow_schema = _prepare(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from _split_batch(
                _to_record_batch(columns, arrow_schema), LARGE_BLOCK
            )

    return df.mapInArrow(process_partition, spark_schema)


def map_groups(df: DataFrame, key: str, func: BatchFunction, schema: str) -> DataFrame:
    """Like ``map_blocks``, but each block holds complete groups, sorted by an integer ``key``.

    The caller must bound the group size. Unlike ``applyInArrow``, this avoids one call per group,
    which matters when there are millions of small groups.
    """
    spark_schema, arrow_schema = _prepare(df.sparkSession, schema)

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            for block in _split_batch(batch, SMALL_BLOCK):
                keys = block[key].to_numpy()
                if buffer and buffer[-1][key][-1].as_py() != keys[-1]:
                    last_group_start = np.searchsorted(keys, keys[-1])
                    complete_groups = pa.concat_batches(
                        [*buffer, block[:last_group_start]]
                    )
                    buffer, block = [], block[last_group_start:]
                    yield _to_record_batch(func(complete_groups), arrow_schema)
                buffer.append(block)
        if buffer:
            yield _to_record_batch(func(pa.concat_batches(buffer)), arrow_schema)

    grouped = df.repartition(key).sortWithinPartitions(key)
    return grouped.mapInArrow(process_groups, spark_schema)


def _split_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from _split_batch(batch[: len(batch) // 2], max_bytes)
        yield from _split_batch(batch[len(batch) // 2 :], max_bytes)
    elif len(batch):
        yield batch


def _to_record_batch(columns: dict[str, Any], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)


def _prepare(
    spark: SparkSession, schema: str | StructType
) -> tuple[StructType, pa.Schema]:
    # By default a batch of long texts takes 64 MB, and several copies are held off-heap.
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, "2m")
    if spark.sparkContext not in _contexts_with_package:
        _ship_package(spark)
        _contexts_with_package.add(spark.sparkContext)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark_schema, to_arrow_schema(spark_schema)


def _ship_package(spark: SparkSession) -> None:
    """Zip and distribute this package so that executors can import it without installing it."""
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as zip_file:
        for module_path in package_dir.rglob("*.py"):
            zip_file.write(module_path, module_path.relative_to(package_dir.parent))
    scratch_dir = ScratchFolder(spark)
    zip_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    scratch_dir.write_bytes(zip_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile((scratch_dir / zip_name).path)
