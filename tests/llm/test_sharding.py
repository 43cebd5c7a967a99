"""Test that shards are balanced key ranges with contiguous slot numbers."""

from zlib import crc32

import pytest
from pyspark.sql.functions import col

from playledger.llm import queries
from playledger.llm.sharding import shard_documents, write_shards
from tests.llm.corpora import read_texts, make_texts_df
from tests.support import rows, shuffles


def shard_sizes(sharded_pdf):
    shards = sharded_pdf.groupby("shard")
    assert all(sorted(group.slot) == list(range(len(group))) for _, group in shards)
    return shards["size"].sum()


def test_shards_are_balanced_and_cover_all_documents(spark, folder):
    sharded_pdf = (
        queries.document_shards(spark, folder).toPandas().sort_values("doc_id")
    )
    encoded_texts = [
        (text or "").encode() for _, text in sorted(read_texts(folder).items())
    ]
    assert list(sharded_pdf["size"]) == [len(text) + 8 for text in encoded_texts]
    assert list(sharded_pdf.text_crc32) == list(map(crc32, encoded_texts))
    assert set(sharded_pdf.law) == {"bytes"} and sharded_pdf.grown_shard.isna().all()
    sizes = shard_sizes(sharded_pdf).reindex(range(24), fill_value=0)
    assert sizes.sum() == sharded_pdf["size"].sum()
    assert (sizes - sizes.mean()).abs().max() <= sharded_pdf["size"].max()


def test_duplicate_heavy_corpus_is_sharded_in_parallel_within_tolerance(spark):
    text_expr = "if(id % 3 = 0, repeat('copy', 40), repeat(string(id), id % 7)) AS text"
    documents_df = spark.range(30_000).selectExpr("id AS doc_id", text_expr)
    with shuffles(spark) as stages:
        sizes = shard_sizes(
            shard_documents(documents_df, 3, tolerance=0.001).toPandas()
        )
    assert list(sizes) == pytest.approx([sizes.mean()] * 3, rel=0.002)
    assert sum(task_rows > 0 for task_rows in max(stages, key=sum)) == 9


def test_shards_with_skewed_keys_are_written_in_key_order(spark, tmp_path):
    ids = [-(2**63), *range(58), 2**63 - 1]
    documents_df = make_texts_df(spark, [(doc_id, "ab") for doc_id in reversed(ids)])
    write_shards(
        shard_documents(documents_df, 4, key=col("doc_id")), str(tmp_path / "shards")
    )
    actual = rows(
        spark.read.parquet(str(tmp_path / "shards")), "doc_id", "shard", "slot"
    )
    assert actual == [(doc_id, *divmod(index, 15)) for index, doc_id in enumerate(ids)]


def test_duplicate_rows_are_assigned_to_same_shard(spark):
    sharded_pdf = shard_documents(
        make_texts_df(spark, [(None, None)] * 5), 3
    ).toPandas()
    assert list(shard_sizes(sharded_pdf)) == [40]


def test_plan_has_one_shuffle_and_no_python_udfs(spark, small_data, capsys):
    queries.document_shards(spark, small_data).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan
