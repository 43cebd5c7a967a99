"""Queries that run the corpus operators with production settings on the tables in a folder.

Texts, spans and token ids are reported by their sizes and SHA-256 digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    regexp_replace,
    sha2,
    size,
    trim,
)

from playledger.llm.bpe import BytePairCodec
from playledger.llm.decontamination import mark_contamination
from playledger.llm.language_id import LanguageIdentifier
from playledger.llm.near_duplicates import near_duplicate_groups
from playledger.llm.quality import evaluate_quality
from playledger.llm.sharding import shard_documents
from playledger.llm.substring_dedup import remove_repeated_words
from playledger.llm.suffix_dedup import remove_repeated_bytes
from playledger.llm.toxicity import ToxicityModel
from playledger.llm.urls import apply_url_rules

URL_RULES = """
    VALUES ('net', '/', 'block'),
           ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')
    AS rules (host, path, verdict)
"""
TOKENIZER_FILE = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.7
SHARDS = 24


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether the rules allow or block each page's URL."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, spark.sql(URL_RULES)).drop("url")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each document to BPE tokens and decode them back to text."""
    documents = read_table(spark, sf_dir, "documents")
    return with_token_digests(load_default_codec(spark).round_trip(documents)).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the items it matches."""
    documents, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return mark_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 20-word sequences across the corpus and summarize each remaining text."""
    normalized_text = trim(regexp_replace("kept_text", r"\s(?:\s+|(?<! ))", " "))
    return remove_repeated_words(_read_texts(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        _removed_length().alias("n_removed"),
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with models trained on three quarters of the documents."""
    documents = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    predictions = LanguageIdentifier.fit(documents.where("NOT held_out")).identify(
        documents
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "rejected", "cross_entropy"
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each document against the heuristic rules and its language's perplexity band."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = evaluate_quality(read_table(spark, sf_dir, "documents"))
    perplexity_cols = (
        "perplexity",
        "lowest",
        "highest",
        "adjusted_perplexity",
        "adjusted_highest",
    )
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", *perplexity_cols
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on two thirds of the labels."""
    documents = read_table(spark, sf_dir, "documents")
    scored = train_toxicity_model(documents, sf_dir).score(documents)
    return scored.select(
        "doc_id",
        _in_fold(1, of=3).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards balanced by byte size."""
    documents = _read_texts(spark, sf_dir).withColumn(
        "text_crc32", expr("crc32(ifnull(text, ''))")
    )
    return shard_documents(documents, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    return near_duplicate_groups(_read_texts(spark, sf_dir))


def suffix_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings across the corpus and summarize each remaining text."""
    return remove_repeated_bytes(_read_texts(spark, sf_dir)).select(
        "doc_id",
        expr("bigint(octet_length(ifnull(text, ''))) AS n_bytes"),
        _removed_length().alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_default_codec(spark: SparkSession, folder: str | None = None) -> BytePairCodec:
    """Load the production tokenizer from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return BytePairCodec(spark, f"{folder}/{TOKENIZER_FILE}")


def train_toxicity_model(documents: DataFrame, folder: str) -> ToxicityModel:
    """Train a classifier on ``documents`` and the folder's labels, excluding the holdout fold."""
    labels = read_table(documents.sparkSession, folder, "labels")
    return ToxicityModel.fit(documents, labels.where(~_in_fold(1, of=3)))


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Add ``n_tokens`` and digests of the token ids and decoded text to a round-trip result."""
    return encoded.withColumns(
        {
            "n_tokens": size("token_ids").cast("long"),
            "ids_sha256": sha2(
                concat_ws(",", col("token_ids").cast("array<string>")), 256
            ),
            "decoded_sha256": sha2("decoded_text", 256),
        }
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _removed_length() -> Column:
    return expr(
        "aggregate(removed_spans, 0L, (total, span) -> total + span.stop - span.start)"
    )
