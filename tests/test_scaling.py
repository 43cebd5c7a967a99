"""Scalability tests: hot keys are salted, scans are pruned and response bodies are not shuffled."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from playledger.operators import hot_keys
from playledger.operators.facts import get_latest_plays, filter_rolling_window
from playledger.operators.hot_keys import MIN_ROWS_SETTING
from playledger.operators.joins import join_balanced
from playledger.operators.queries import lookup_track_metadata, top_artists_weekly
from playledger.registry import discover_queries
from playledger.sources.dataset import DEFAULT_AS_OF, Dataset
from tests.support import (
    assert_matches_sql,
    rows,
    shuffles,
    task_metrics,
    write_random_sessions,
)

# Simulate large tables: disable broadcast joins and treat keys with few rows as hot.
CLUSTER_LIKE_CONF = {
    MIN_ROWS_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ["rolling_artist_chart", "weekly_report_backfill"])
def test_chart_parallelism_scales_with_row_count(spark, monkeypatch, tmp_path, name):
    monkeypatch.setattr(hot_keys, "ROWS_PER_TASK", 1_500)
    monkeypatch.setattr(hot_keys, "DEFAULT_MIN_ROWS", 1_000)
    data_dir = write_random_sessions(tmp_path, id_length=22)
    with shuffles(spark) as stages:
        assert_matches_sql(discover_queries()[name](spark, data_dir), data_dir, name)
    assert max(sum(task_rows > 0 for task_rows in stage) for stage in stages) >= 20


def test_strict_page_load_reuses_history_counts_across_runs(spark, configure, tmp_path):
    configure(CLUSTER_LIKE_CONF)
    data_dir = write_random_sessions(tmp_path, id_length=22)
    with task_metrics(spark) as stages:
        log_df = discover_queries()["strict_page_load"](spark, data_dir)
        assert_matches_sql(log_df, data_dir, "strict_page_load")
    records_read = sum(
        task.inputMetrics().recordsRead() for stage in stages for task in stage
    )
    # Allow one history scan each for the cursors, hot track detection and the counts.
    assert records_read < 4 * Dataset(spark, data_dir).facts().count()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_balanced_join_distributes_hot_keys_and_matches_regular_join(
    spark, configure, how
):
    configure(CLUSTER_LIKE_CONF)
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    plays_df = spark.range(9_000, numPartitions=16).selectExpr("id", key_expr)
    lookup_df = spark.range(0, 9_000, 2).selectExpr("int(id) AS key", "-id AS value")
    rows_with_partition_id = rows(
        join_balanced(plays_df, lookup_df, "key", how), "*", spark_partition_id()
    )
    assert [row[:-1] for row in rows_with_partition_id] == rows(
        plays_df.join(lookup_df, "key", how)
    )
    assert max(Counter(row[-1] for row in rows_with_partition_id).values()) < 2_400


def test_balanced_join_distributes_hot_key_from_single_partition(spark, configure):
    configure(CLUSTER_LIKE_CONF)
    plays_df = spark.range(4_000, numPartitions=1).selectExpr(
        "id", "0L AS key", "map(1, 2) AS _salt"
    )
    joined_df = join_balanced(plays_df, spark.range(10).toDF("key"), "key")
    assert joined_df.columns == ["key", "id", "_salt"]
    assert max(Counter(rows(joined_df, spark_partition_id())).values()) < 1_500


def test_lookup_is_broadcast_only_within_threshold(spark, configure, plan_of):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    plays_df = spark.range(10_000)
    assert "BroadcastHashJoin" in plan_of(
        join_balanced(plays_df, spark.range(100), "id")
    )
    assert "BroadcastHashJoin" not in plan_of(
        join_balanced(plays_df, spark.range(1_000), "id")
    )


def test_top_n_limit_is_applied_before_shuffle(spark, plan_of, small_data):
    plan = plan_of(get_latest_plays(Dataset(spark, small_data).facts()), "simple")
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* 50, Partial", plan)


def test_chart_uses_predicate_pushdown_and_column_pruning(spark, plan_of, small_data):
    plan = plan_of(top_artists_weekly(spark, small_data))
    assert "GreaterThanOrEqual(played_at,2024-12-29)" in plan
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<played_at:string,track_id:string>",
        "struct<track_id:string,artist_name:string>",
    ]


def test_rolling_window_prunes_old_warehouse_partitions(plan_of, imported):
    plan = plan_of(filter_rolling_window(imported.facts.read(), DEFAULT_AS_OF))
    assert re.search(r"PartitionFilters: .*play_date#\d+ >= 2024-12-29", plan)


def test_small_metadata_lookup_uses_broadcast_semi_join(spark, plan_of, small_data):
    plan = plan_of(lookup_track_metadata(spark, small_data), "simple")
    assert re.search(r"BroadcastHashJoin .* LeftSemi", plan)
    assert plan.count("from_json") == 1
