"""Tests for data contract validation, enforcement and quarantine, using synthetic plays."""

import pytest
from pyspark.sql.functions import lit

from playledger import schemas
from playledger.operators.contract import ContractError, is_valid, find_violations
from playledger.plans import queries
from playledger.plans.staging import (
    Quarantine,
    append_plays,
    enforce_contract,
    rejected_batches_table,
)
from tests.support import make_df, rows, staged, make_staged_df

NOON = "2025-01-03T12:00:00Z"


@pytest.fixture
def batches(spark):
    """Batch 1 is valid and has a duplicate row; batch 2 has one row with two violations."""
    invalid_row = staged(2, "2025-13-01T00:00:00Z", duration_ms=0)
    return make_staged_df(
        spark, staged(1, NOON), staged(1, NOON), staged(2, NOON), invalid_row
    )


def test_each_value_violates_at_most_one_rule(spark):
    plays_df = make_staged_df(
        spark,
        staged(1, None, duration_ms=None),
        staged(2, "yesterday", duration_ms=-1),
        staged(3, "2025-99-99TjunkZ", track_id=""),
    )
    assert rows(find_violations(plays_df, ["batch_id"])) == [
        (1, "duration_ms", "not_null", None),
        (1, "played_at", "not_null", None),
        (2, "duration_ms", "positive_duration", "-1"),
        (2, "played_at", "timestamp_format", "yesterday"),
        (3, "played_at", "timestamp_readable", "2025-99-99TjunkZ"),
    ]
    with pytest.raises(ValueError, match="Unknown rule"):
        find_violations(plays_df, [], "spelling")


def test_is_valid_agrees_with_find_violations(spark, awkward_rows):
    numbered_rows = [
        (n, *row[1:]) for n, row in enumerate(awkward_rows["staged_plays"])
    ]
    plays_df = make_df(spark, numbered_rows, schemas.STAGED_PLAY)
    invalid_ids_df = (
        find_violations(plays_df, ["batch_id"]).select("batch_id").distinct()
    )
    assert rows(invalid_ids_df) == rows(plays_df.where(~is_valid()), "batch_id") != []


def test_enforce_contract_rejects_whole_batches_and_records_reasons(
    spark, tmp_path, batches
):
    assert rows(enforce_contract(batches, tmp_path)) == [staged(1, NOON)] * 2
    assert rows(rejected_batches_table(spark, tmp_path).read()) == [
        (2, 2, ["duration_ms:positive_duration", "played_at:timestamp_readable"])
    ]


def test_strict_mode_raises_on_any_rejected_batch(tmp_path, batches):
    with pytest.raises(
        ContractError, match="Batch 2 breaks duration_ms:positive_duration"
    ):
        enforce_contract(batches, tmp_path, strict=True)
    assert (
        enforce_contract(batches.where("batch_id = 1"), tmp_path, strict=True).count()
        == 2
    )


def test_enforce_contract_validates_schema(tmp_path, batches):
    with pytest.raises(ContractError, match="track_id must be string but is missing"):
        enforce_contract(batches.drop("track_id"), tmp_path)
    with pytest.raises(ContractError, match="duration_ms must be bigint but is double"):
        enforce_contract(batches.withColumn("duration_ms", lit(1.5)), tmp_path)


def test_enforce_contract_detects_column_missing_from_source_files(
    spark, tmp_path, batches
):
    batches.drop("artist_name").write.parquet(str(tmp_path / "staged_plays.parquet"))
    with pytest.raises(
        ContractError, match="artist_name must be string but is missing"
    ):
        queries.enforce_contract(spark, tmp_path)


def test_quarantine_is_idempotent_after_interruption(
    spark, tmp_path, batches, interrupted
):
    quarantine = Quarantine(spark, tmp_path)
    with interrupted():
        quarantine.salvage(batches)
    quarantine.salvage(batches)
    quarantine.salvage(batches)
    assert rows(quarantine.read(), "batch_id", "destination", "faulty_columns") == [
        (2, "quarantine", ["played_at", "duration_ms"]),
        (2, "released", []),
    ]


def test_append_keeps_earliest_row_per_key_and_never_overwrites(spark, warehouse):
    staged_df = make_staged_df(
        spark, staged(2, NOON, "a"), staged(1, NOON, "c"), staged(1, NOON, "b")
    )
    append_plays(warehouse, staged_df)
    noon_with_millis = "2025-01-03T12:00:00.000Z"
    append_plays(
        warehouse,
        make_staged_df(spark, staged(0, NOON, "a"), staged(0, noon_with_millis, "a")),
    )
    assert rows(warehouse.facts.read(), "played_at", "track_id") == [
        (noon_with_millis, "a"),
        (NOON, "b"),
    ]
