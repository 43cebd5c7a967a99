"""Test that operators recover from mid-query shuffle output loss when hot keys are salted."""

from itertools import islice

import pytest

from playledger.llm import queries
from tests.llm import brute_force
from tests.llm.corpora import read_texts
from tests.support import rows
from tests.test_scaling import CLUSTER_LIKE_CONF


def collect_with_shuffle_loss(df):
    """Collect sorted rows, unregistering all shuffle outputs after the first few tasks."""
    spark_env = df.sparkSession._jvm.org.apache.spark.SparkEnv.get()
    row_iterator = df.toLocalIterator()
    rows_before_loss = list(islice(row_iterator, 60))
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    return sorted(map(tuple, [*rows_before_loss, *row_iterator]))


@pytest.mark.parametrize("name", ["substring_dedup", "suffix_dedup", "near_duplicates"])
def test_deduplication_recovers_from_shuffle_loss(spark, configure, small_data, name):
    configure(CLUSTER_LIKE_CONF)
    expected = getattr(brute_force, name)(read_texts(small_data))
    assert (
        collect_with_shuffle_loss(getattr(queries, name)(spark, small_data)) == expected
    )


def test_sharding_recovers_from_shuffle_loss(spark, configure, small_data):
    configure(CLUSTER_LIKE_CONF)
    sharded_df = queries.document_shards(spark, small_data)
    assert collect_with_shuffle_loss(sharded_df) == rows(sharded_df, "*")
