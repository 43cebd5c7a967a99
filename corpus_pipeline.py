"""Pipeline that turns raw documents into training tokens. Part of ``playledger.llm``.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns. Null
and duplicate row handling is defined by the underlying operators.
"""

import argparse
import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from playledger.llm import queries
from playledger.llm.decontamination import drop_contaminated
from playledger.llm.frames import Workspace, lasting, load_or_compute
from playledger.llm.near_duplicates import drop_near_duplicates
from playledger.llm.suffix_dedup import drop_repeated_bytes
from playledger.session import build_session
from playledger.sources.folders import Folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    return queries.train_toxicity_model(docs, sf_dir).drop_toxic(
        docs, queries.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that duplicate at least 100 bytes of earlier text and update ``n_chars``."""
    deduplicated = drop_repeated_bytes(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, plus digests of the tokens and the decoded text."""
    encoded = queries.load_default_codec(spark).round_trip(docs)
    return queries.with_token_digests(encoded).drop("text", "decoded_text")


STAGES = [
    ("toxicity", remove_toxic),
    ("minhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("decontamination", remove_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in filter_stages:
            docs = workspace.save(stage(spark, docs, sf_dir))
        return lasting(final_stage(spark, docs, sf_dir))


def build(spark: SparkSession, sf_dir: str, output: str) -> dict[str, int]:
    """Like ``run``, but checkpoint each stage to ``<output>/<stage>`` and return the row counts.

    An interrupted build resumes after the last completed stage, so the input must not change
    between runs. Raises ``ValueError`` if ``output`` was started from a different input directory.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    output_folder = Folder(spark, output)
    input_path = Folder(spark, sf_dir).path
    recorded_input_path = (output_folder / "_input").write_once(
        "path", lambda: input_path
    )
    if recorded_input_path != input_path:
        raise ValueError(
            f"{output} holds the stages of {recorded_input_path}; name a new folder"
        )
    row_counts = {}
    for name, stage in STAGES:
        docs = load_or_compute(output_folder, name, partial(stage, spark, docs, sf_dir))
        row_counts[name] = docs.count()
    return row_counts


def main() -> None:
    """Build or resume a corpus from the command line and print each stage's row count."""
    parser = argparse.ArgumentParser(
        description="From raw documents to training tokens."
    )
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder for a Parquet table per stage"
    )
    args = parser.parse_args()
    print(json.dumps(build(build_session(), args.data, args.output)))


if __name__ == "__main__":
    main()
