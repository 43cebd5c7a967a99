"""DataFrame helpers shared by several operators."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    get,
    lit,
    struct,
    when,
)

from playledger.operators.joins import join_salted, quoted, make_unique_column_name
from playledger.sources.folders import Folder, ManagedFolder
from playledger.sources.scratch import ScratchFolder

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace(ScratchFolder):
    """Scratch space for jobs whose shuffles are as large as the corpus."""

    def save(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to shared storage and let Spark clean up the upstream shuffle files."""
        conf = self.spark.conf
        previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
        conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        try:
            return super().save(rows)
        finally:
            conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def lasting(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for the application's lifetime, so upstream data can be deleted."""
    return Workspace(rows.sparkSession).save(rows)


def load_or_compute(
    folder: Folder, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the Parquet table ``name`` from ``folder``, computing it first if it does not exist.

    The table is staged and published once complete, so an interrupted run leaves no partial table.
    """
    table = folder / name
    if not table.exists():
        with ManagedFolder(folder, "_staging") as staging:
            compute().write.parquet(staging.path)
            staging.publish_as(table)
    return folder.spark.read.parquet(table.path)


def text_column() -> Column:
    """Return the ``text`` column, cast so that it has string type even if it is entirely null."""
    return col("text").cast("string").alias("text")


def unambiguous_texts(documents: DataFrame, workspace: Workspace) -> DataFrame:
    """Return deduplicated ``doc_id`` and ``text`` rows, treating null text as empty.

    Null ids and ids with conflicting texts are dropped.
    """
    texts = documents.select(
        col("doc_id").cast("long"), coalesce(text_column(), lit("")).alias("text")
    ).where("doc_id IS NOT NULL")
    if texts.groupBy("doc_id").count().where("count > 1").isEmpty():
        return texts
    min_max = texts.groupBy("doc_id").agg(
        F.min("text").alias("text"), F.max("text").alias("last")
    )
    return workspace.save(min_max.where("text = last").drop("last"))


def attach_results(documents: DataFrame, results: DataFrame) -> tuple[DataFrame, str]:
    """Left-join ``results`` onto ``documents`` as a struct column that is null where unmatched.

    Returns the joined DataFrame and the name of the struct column.
    """
    result_col = make_unique_column_name("findings", documents)
    result_struct = struct(
        *(column for column in results.columns if column != "doc_id")
    )
    # Avoid a broadcast join: results for duplicates compress so well that their size on disk
    # understates their size in memory.
    packed = results.select("doc_id", result_struct.alias(result_col)).hint("merge")
    joined = join_salted(documents, packed, "doc_id", "left")
    return joined.select(*map(quoted, documents.columns), result_col), result_col


def array_literal(values: list, element_type: str) -> Column:
    """Build an array literal from JSON, so even a large array is sent to the JVM in one call."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def search_sorted(key: Column, boundaries: Column, num_boundaries: int) -> Column:
    """Count the sorted ``boundaries`` less than or equal to ``key``, using binary search."""
    strides = [1 << bit for bit in reversed(range(num_boundaries.bit_length()))]

    def advance(rank: Column, stride: Column) -> Column:
        return when(get(boundaries, rank + stride - 1) <= key, rank + stride).otherwise(
            rank
        )

    return aggregate(array_literal(strides, "int"), lit(0), advance)
