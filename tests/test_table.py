"""Tests for tables and scratch folders: writes are atomic, idempotent and concurrency-safe."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from fnmatch import fnmatch
from pathlib import Path
from unittest.mock import Mock, patch
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import raise_error

from playledger.schemas import DATE, LONG, TEXT, build_schema
from playledger.sources import commits
from playledger.sources.commits import CommitLog, append_globs_after
from playledger.sources.folders import Folder, ManagedFolder
from playledger.sources.scratch import ScratchFolder, get_checkpoint_folder
from playledger.sources.table import (
    BUCKETS_SETTING,
    BucketedTable,
    KeyedTable,
    PartitionedTable,
    Table,
)
from tests.support import make_df, rows

SCHEMA = build_schema(id=LONG, day=DATE, value=TEXT)
MONDAY, TUESDAY = date(2024, 12, 30), date(2024, 12, 31)


@pytest.fixture
def batch(spark):
    return lambda *records: make_df(spark, records, SCHEMA)


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda cls=Table, **options: cls(
        spark, tmp_path, SCHEMA, ["id"], "day", **options
    )


def test_inserts_only_new_keys(open_table, batch):
    table = open_table()
    assert not table.exists()
    assert rows(table.read()) == []
    table.insert_new(batch((1, MONDAY, "old"), (2, None, "old")))
    inserted_df = table.insert_new(
        batch((1, MONDAY, "new"), (2, None, "new"), (3, TUESDAY, "new"))
    )
    assert rows(inserted_df) == [(3, TUESDAY, "new")]
    assert rows(table.read(), "id", "value") == [(1, "old"), (2, "old"), (3, "new")]
    assert rows(table.read(until=1), "id") == [(1,), (2,)]

    assert rows(table.insert_new(batch((3, TUESDAY, "again")))) == []
    assert table.last_commit().number == 2


def test_initial_rows_are_included_until_table_is_replaced(open_table, batch):
    table = open_table(initial_rows=batch((1, MONDAY, "initial")))
    table.insert_new(batch((1, MONDAY, "new"), (2, MONDAY, "new")))
    snapshot_df = table.read()
    table.replace(batch())
    assert rows(table.read()) == []
    assert rows(snapshot_df, "value") == [("initial",), ("new",)]


def test_failed_write_is_rolled_back(tmp_path, open_table, batch):
    table = open_table()
    table.append(batch((1, MONDAY, "kept")))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            table.read().withColumn("value", raise_error("disk full").cast("string"))
        )
    assert rows(table.read(), "value") == [("kept",)]
    assert sorted(entry.name for entry in tmp_path.iterdir()) == ["_schema", "commit=1"]


def test_writer_retries_after_commit_conflict(open_table, batch):
    slow_writer = open_table()
    fast_writer = open_table()

    def build_batch_with_conflict():
        new_df = slow_writer.without_stored(
            batch((1, MONDAY, "slow"), (2, MONDAY, "slow")), absent_at=0
        )
        fast_writer.insert_new(batch((1, MONDAY, "quick")))
        return new_df

    slow_writer.append(build_batch_with_conflict)
    assert rows(slow_writer.read(), "id", "value") == [(1, "quick"), (2, "slow")]


def test_concurrent_writers_insert_each_key_once(open_table, batch):
    def write(writer_id):
        open_table().insert_new(
            batch((0, MONDAY, "shared"), (writer_id, MONDAY, "own"))
        )

    with ThreadPoolExecutor(3) as pool:
        list(pool.map(write, [1, 2, 3]))
    assert rows(open_table().read(), "id") == [(0,), (1,), (2,), (3,)]


def test_publish_leaves_concurrently_created_target_unchanged(spark, tmp_path):
    root = Folder(spark, tmp_path)
    target = root / "taken"
    target.write_text("theirs")
    target.exists = Mock(side_effect=[False, True])
    with ManagedFolder(root, "staging") as staging:
        staging.write_text("ours")
        assert not staging.publish_as(target)
    assert root.glob("*/*") == [["taken", "theirs"]]


def test_append_is_idempotent_per_position_after_compaction(open_table, batch):
    table = open_table()
    table.append(batch((1, MONDAY, "first")), position=0)
    table.append(batch((2, MONDAY, "second")), position=1)
    table.compact()
    assert rows(table.append(batch((2, MONDAY, "repeat")), position=1), "value") == [
        ("second",)
    ]
    assert rows(table.read(), "value") == [("first",), ("second",)]
    assert [Path(folder).name for folder in table.superseded()] == [
        "commit=1",
        "commit=2",
    ]


def test_create_rejects_schema_mismatch(spark, tmp_path, open_table):
    open_table().create()
    with pytest.raises(ValueError, match="holds struct<id:bigint"):
        Table(spark, tmp_path, build_schema(id=TEXT)).create()


def test_keyed_table_returns_latest_row_per_key(open_table, batch):
    table = open_table(KeyedTable)
    table.append(batch((1, MONDAY, "old"), (2, MONDAY, "old")))
    table.append(batch((2, MONDAY, None)))
    assert rows(table.read()) == [(1, MONDAY, "old"), (2, MONDAY, None)]
    assert rows(table.read_matching(batch((2, MONDAY, "any")))) == [(2, MONDAY, None)]


def test_only_specified_partitions_are_overwritten_or_cleared(open_table, batch):
    table = open_table(PartitionedTable)
    table.append(batch((1, MONDAY, "old"), (2, TUESDAY, "old"), (3, None, "old")))
    table.replace_partitions([MONDAY, TUESDAY], batch((4, MONDAY, "new")))
    assert rows(table.read()) == [(3, None, "old"), (4, MONDAY, "new")]


def test_scratch_files_use_checkpoint_folder_and_are_cleaned_up(spark, batch):
    with ScratchFolder(spark) as scratch:
        file_url, *_ = scratch.save(batch((1, MONDAY, "saved"))).inputFiles()
    file_path, checkpoint_dir = (
        Path(urlparse(url).path)
        for url in (file_url, get_checkpoint_folder(spark).path)
    )
    assert file_path.is_relative_to(checkpoint_dir)
    assert checkpoint_dir.exists() and not file_path.exists()


def test_cluster_requires_checkpoint_dir():
    cluster_spark = Mock()
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_spark)


def test_merge_recent_preserves_rows_and_reduces_file_count(
    open_table, batch, monkeypatch
):
    monkeypatch.setattr(commits, "MERGE_FACTOR", 2)
    table, file_counts = open_table(KeyedTable), []
    for batch_id in range(8):
        table.append(
            batch((batch_id // 3, MONDAY, f"write {batch_id}")), position=batch_id
        )
        table.merge_recent()
        file_counts.append(len(open_table(KeyedTable).read().inputFiles()))
    assert file_counts == [1, 1, 2, 1, 2, 2, 3, 1]
    assert rows(table.read(), "value") == [("write 2",), ("write 5",), ("write 7",)]
    assert rows(table.append(batch((9, MONDAY, "repeat")), position=7), "value") == [
        ("write 7",)
    ]


def test_live_commit_count_stays_bounded_over_200_batches(spark, tmp_path):
    log, commit_number, live_counts = CommitLog(Folder(spark, tmp_path)), 0, []

    def write_commit(*entries):
        nonlocal commit_number
        commit_number += 1
        for entry in entries:
            (tmp_path / f"commit={commit_number}" / entry).mkdir(parents=True)

    for _ in range(200):
        write_commit("mode=append")
        while merge_candidates := log.worth_merging():
            write_commit(
                "mode=replace", f"{commits.BASE_MARKER}{merge_candidates[0].base}"
            )
        live_counts.append(len(log.live()))
    assert live_counts[-1] == 4 and max(live_counts) <= 2 * commits.MERGE_FACTOR


def test_merge_preserves_initial_rows_and_cleared_partitions(
    open_table, batch, monkeypatch
):
    monkeypatch.setattr(commits, "MERGE_FACTOR", 2)
    table = open_table(PartitionedTable, initial_rows=batch((0, None, "initial")))
    for day, values in ((MONDAY, "a"), (MONDAY, "b"), (MONDAY, ""), (TUESDAY, "c")):
        table.replace_partitions([day], batch(*((1, day, value) for value in values)))
        table.merge_recent()
    assert rows(table.read(), "value") == [("c",), ("initial",)]


def test_write_lists_commits_once(open_table, batch):
    table = open_table()
    table.append(batch((1, MONDAY, "first")))
    table.read()
    with patch.object(
        CommitLog, "numbers", autospec=True, side_effect=CommitLog.numbers
    ) as spy:
        table.insert_new(batch((2, MONDAY, "second")))
        assert table.read().count() == 2
    assert spy.call_count == 1


def test_writer_discards_only_its_own_superseded_commits(open_table, batch):
    open_table().append(batch((1, MONDAY, "theirs")))
    table = open_table()
    table.append(batch((2, MONDAY, "ours")))
    table.compact()
    table.discard_own_superseded()
    assert [Path(folder).name for folder in table.superseded()] == ["commit=1"]
    assert rows(open_table().read(), "id") == [(1,), (2,)]


def test_bucketed_table_prunes_buckets_by_lookup_key(spark, tmp_path, batch, configure):
    configure({BUCKETS_SETTING: "4"})
    stored_df = batch(*((row_id, None, "") for row_id in range(40)))
    BucketedTable(spark, tmp_path, SCHEMA, ["id"]).append(stored_df)
    configure({BUCKETS_SETTING: "7"})
    table = BucketedTable(spark, tmp_path, SCHEMA, ["id"])
    lookup_df = batch((5, None, "any"))
    assert len(set(rows(table.read_near(lookup_df), "bucket"))) == 1
    assert rows(table.read_matching(lookup_df), "id") == [(5,)]
    assert table.buckets == 4


@pytest.mark.parametrize("number", [0, 7, 9, 10, 99, 190, 909])
def test_append_globs_match_exactly_the_later_commits(number):
    def count_matches(candidate):
        return sum(
            fnmatch(f"commit={candidate}/mode=append", glob)
            for glob in append_globs_after(number)
        )

    assert all(
        count_matches(candidate) == (candidate > number)
        for candidate in range(1, 1_200)
    )


def test_update_text_overwrites_file_on_non_local_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.tests.link./in", tmp_path.as_uri()
    )
    folder = Folder(spark, "viewfs://tests/in/report")
    for text in ("first", "second"):
        folder.update_text("current.json", text)
    assert (folder.names(), folder.read_text("current.json")) == (
        ["current.json"],
        "second",
    )
