"""Jobs for staged plays: enforce the data contract, quarantine invalid rows and append facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, size
from pyspark.sql.types import ArrayType

from playledger.operators.contract import (
    ContractError,
    check_schema,
    summarize_rejected_batches,
    get_rejected_rows,
)
from playledger.operators.facts import (
    BATCH_ARRIVAL_ORDER,
    deduplicate_plays,
    with_play_time,
)
from playledger.operators.joins import join_balanced
from playledger.schemas import LONG, STAGED_PLAY, TEXT, build_schema
from playledger.sources.scratch import ScratchFolder
from playledger.sources.table import Table
from playledger.sources.warehouse import Warehouse

REJECTED_BATCH = build_schema(
    batch_id=LONG, violations=LONG, broken_rules=ArrayType(TEXT)
)
QUARANTINED_PLAY = build_schema(STAGED_PLAY, faulty_columns=ArrayType(TEXT))


def rejected_batches_table(spark: SparkSession, path: str) -> Table:
    """Return the table of batches rejected by the last validation run, with the rules they violated."""
    return Table(spark, path, REJECTED_BATCH, key=["batch_id"])


def enforce_contract(
    staged_plays: DataFrame, rejected_path: str, strict: bool = False
) -> DataFrame:
    """Accept each batch unchanged or reject it entirely, recording rejections at ``rejected_path``.

    Raises ``ContractError`` if a column is missing or has the wrong type, or if ``strict`` is set
    and any batch is rejected.
    """
    check_schema(staged_plays)
    rejected = rejected_batches_table(staged_plays.sparkSession, rejected_path).replace(
        summarize_rejected_batches(staged_plays)
    )
    if strict and (example := rejected.orderBy("batch_id").first()):
        raise ContractError(
            f"Refused batches: {rejected.count()}, listed in {rejected_path}. "
            f"Batch {example.batch_id} breaks {', '.join(example.broken_rules)}"
        )
    return join_balanced(staged_plays, rejected, "batch_id", "left_anti").select(
        *staged_plays.columns
    )


def append_plays(warehouse: Warehouse, accepted_plays: DataFrame) -> DataFrame:
    """Deduplicate already validated plays, insert those with new keys and read back the new rows."""
    plays = with_play_time(accepted_plays.drop("track_name", "artist_name"))
    with ScratchFolder(warehouse.spark) as scratch:
        warehouse.create()
        return warehouse.add_facts(
            scratch.save(deduplicate_plays(plays, BATCH_ARRIVAL_ORDER))
        )


class Quarantine:
    """Splits rejected batches into quarantined invalid rows and valid rows released for loading."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.held = Table(spark, f"{path}/quarantine", QUARANTINED_PLAY)
        self.released = Table(spark, f"{path}/released", STAGED_PLAY)

    def salvage(self, staged_plays: DataFrame) -> None:
        """Write invalid and valid rows of rejected batches separately, skipping processed batches."""
        with ScratchFolder(self.spark) as scratch:
            rejected_rows = scratch.save(get_rejected_rows(staged_plays))
            is_invalid = size("faulty_columns") > 0
            _append_new_batches(self.held, rejected_rows.where(is_invalid))
            _append_new_batches(self.released, rejected_rows.where(~is_invalid))

    def read(self) -> DataFrame:
        """Return the union of both tables, with each row's ``destination`` and ``faulty_columns``."""
        quarantined = self.held.read().withColumn("destination", lit("quarantine"))
        released = self.released.read().withColumns(
            {"destination": lit("released"), "faulty_columns": array()}
        )
        columns = [*STAGED_PLAY.names, "destination", "faulty_columns"]
        return quarantined.unionByName(released).select(*columns)


def _append_new_batches(table: Table, df: DataFrame) -> None:
    # A batch may contain duplicate rows, so idempotency is enforced per batch rather than per row.
    def filter_new_batches() -> DataFrame:
        existing_batch_ids = table.read().select("batch_id").distinct()
        return join_balanced(df, existing_batch_ids, "batch_id", "left_anti")

    table.append(filter_new_batches)
