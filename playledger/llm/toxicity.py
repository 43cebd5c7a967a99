"""Toxicity scoring with a linear classifier over character n-grams.

Each feature is scaled by its naive Bayes log-count ratio before a logistic regression is fitted, as
in Wang and Manning, "Baselines and Bigrams" (2012). A feature's value is the square root of the
n-gram's length-normalised frequency, so that chance matches do not inflate scores for long texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    desc,
    greatest,
    lit,
    xxhash64,
)

from playledger.llm.arrays import Ragged, build_list_array
from playledger.llm.frames import Workspace, text_column
from playledger.llm.hashing import FIRST_MULTIPLIER
from playledger.llm.regression import fit_logistic
from playledger.llm.tasks import map_blocks, with_computed_columns
from playledger.llm.texts import CHARACTERS_PER_CHUNK, CharacterTable, code_points
from playledger.operators.joins import make_unique_column_name

SHORTEST_NGRAM, LONGEST_NGRAM = 4, 6
HASH_BITS = 22

# Select an n-gram as a feature if a G-test shows it is more frequent in toxic texts (p < 0.001).
LEAST_EVIDENCE, MAX_FEATURES = 9.55, 30_000

# Rates are per RATE_UNIT characters, smoothed by adding LENGTH_PRIOR to the text length.
RATE_UNIT, LENGTH_PRIOR = 1_000, 200
PENALTY = 10.0

_normalisation_table = CharacterTable(
    lambda c: ord(c.lower()[0] if c.isalnum() else " "), np.uint32
)


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier with per-feature hash ``slots``, log-count ``ratios``, ``weights``, and a bias."""

    slots: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, examples_per_class: int = 10_000
    ) -> Self:
        """Train on the full text of the documents whose ``toxic`` value in ``labels`` is 0 or 1.

        At most ``examples_per_class`` documents are sampled from each class by hashing their ids.
        Other labels and null ids are ignored. Duplicate ids count as one example, which is toxic if
        any of its labels is. If no feature is significant, e.g. with only one class, the model
        predicts the smoothed fraction of toxic examples. All n-grams in the examples are counted,
        and up to ``MAX_FEATURES`` with the highest G statistic are selected as features.
        """
        with Workspace(documents.sparkSession) as workspace:
            examples = workspace.save(
                _sample_training_examples(
                    documents, labels, examples_per_class, workspace
                )
            )
            class_counts = {0: 0, 1: 0} | dict(
                examples.groupBy("toxic").count().collect()
            )
            slots, ratios = _select_ngram_features(examples, workspace)
            if not slots.size:
                return cls(
                    slots,
                    ratios,
                    ratios,
                    log((class_counts[1] + 1) / (class_counts[0] + 1)),
                )

            extractor_bc = documents.sparkSession.sparkContext.broadcast(
                _FeatureExtractor(slots, ratios)
            )
            schema = "label int, indices array<int>, values array<double>"
            vectors = map_blocks(
                examples, lambda block: extractor_bc.value.vectors(block), schema
            )
            weights, bias = fit_logistic(
                workspace.save(vectors), len(slots), class_counts, PENALTY
            )
        return cls(slots, ratios, weights, bias)

    def score(self, documents: DataFrame, output_col: str = "score") -> DataFrame:
        """Add ``output_col`` with the probability of toxicity, assuming balanced classes.

        The score depends only on the row's full text. Null text is scored as empty.
        """
        weighted_extractor = _FeatureExtractor(self.slots, self.ratios * self.weights)
        extractor_bc = documents.sparkSession.sparkContext.broadcast(weighted_extractor)
        bias = self.bias

        def predict_proba(block: pa.RecordBatch) -> dict:
            row_ids, _, values = extractor_bc.value.of(block["text"])
            margins = bias + np.bincount(row_ids, values, len(block))
            return {output_col: (1 + np.tanh(margins / 2)) / 2}

        return with_computed_columns(
            documents, predict_proba, f"`{output_col}` double", [_padded_text()]
        )

    def drop_toxic(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Return the documents that score below ``threshold``, with their columns unchanged."""
        score_col = make_unique_column_name("score", documents)
        return (
            self.score(documents, score_col)
            .where(col(score_col) < threshold)
            .drop(score_col)
        )


class _FeatureExtractor:
    """Converts texts to scaled n-gram frequency features for the given hash ``slots``."""

    def __init__(self, slots: np.ndarray, scales: np.ndarray) -> None:
        self._feature_of_slot = np.full(1 << HASH_BITS, -1, np.int16)
        self._feature_of_slot[slots] = np.arange(len(slots))
        self._scales = scales

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix in COO format: row ids, feature ids and values."""
        characters = _normalise_characters(texts)
        matches = [np.zeros(0, np.int64)]
        for offset, ngram_size, slots in _hash_ngrams(characters):
            feature_ids = self._feature_of_slot.take(slots)
            positions = np.flatnonzero(feature_ids >= 0)
            row_ids = characters.owner_of(offset + positions)
            in_bounds = (
                offset + positions + ngram_size <= characters.bounds[row_ids + 1]
            )
            matches.append((row_ids << 16 | feature_ids[positions])[in_bounds])
        pairs, counts = np.unique(np.concatenate(matches), return_counts=True)
        row_ids, feature_ids = np.divmod(pairs, 1 << 16)
        rates = counts * RATE_UNIT / (characters.lengths[row_ids] + LENGTH_PRIOR)
        return row_ids, feature_ids, np.sqrt(rates) * self._scales[feature_ids]

    def vectors(self, block: pa.RecordBatch) -> dict:
        """Return the label and sparse feature vector of each example."""
        row_ids, feature_ids, values = self.of(block["text"])
        return {
            "label": block["toxic"],
            "indices": build_list_array(row_ids, len(block), pa.array(feature_ids)),
            "values": build_list_array(row_ids, len(block), pa.array(values)),
        }


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_per_class: int, workspace: Workspace
) -> DataFrame:
    labels = workspace.save(
        labels.select("doc_id", col("toxic").cast("int"))
        .where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(documents.select("doc_id").distinct(), "doc_id")
    )
    clean, toxic = (
        labels.where(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (0, 1)
    )
    sampled_labels = broadcast(clean.union(toxic))
    texts = documents.select("doc_id", _padded_text()).join(sampled_labels, "doc_id")
    return (
        texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).drop("doc_id")
    )


def _select_ngram_features(
    examples: DataFrame, workspace: Workspace
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slots most associated with toxicity, and their log-count ratios."""
    counts = map_blocks(examples, count_ngrams, "slot int, clean long, toxic long")
    sum_exprs = [F.sum(label).alias(label) for label in ("clean", "toxic")]
    counts = workspace.save(counts.groupBy("slot").agg(*sum_exprs))
    total_clean, total_toxic = counts.agg(*sum_exprs).first()
    if not total_clean or not total_toxic:
        return np.zeros(0, np.int64), np.zeros(0)

    # Smooth in proportion to the class totals so that an unseen n-gram has a log ratio of zero.
    toxic_fraction = total_toxic / (total_clean + total_toxic)
    clean = col("clean")
    toxic = col("toxic")
    log_ratio = F.log((toxic / toxic_fraction + 1) / (clean / (1 - toxic_fraction) + 1))
    g_statistic = 2 * sum(
        count * F.log(greatest(count, lit(1)) / ((clean + toxic) * expected_fraction))
        for count, expected_fraction in (
            (toxic, toxic_fraction),
            (clean, 1 - toxic_fraction),
        )
    )
    top_features = (
        counts.select("slot", log_ratio.alias("ratio"), g_statistic.alias("evidence"))
        .where(f"ratio > 0 AND evidence > {LEAST_EVIDENCE}")
        .orderBy(desc("evidence"), "slot")
        .limit(MAX_FEATURES)
        .toArrow()
    )
    return top_features["slot"].to_numpy(), top_features["ratio"].to_numpy()


def count_ngrams(block: pa.RecordBatch) -> dict:
    """Compute each hash slot's document frequency in clean and in toxic texts."""
    pairs = _distinct_hash_buckets(_normalise_characters(block["text"]))
    slots, doc_counts = np.unique(pairs >> 32, return_counts=True)
    toxic_counts = Ragged.with_lengths(pairs, doc_counts).sums(
        block["toxic"].to_numpy()[pairs & 0xFFFFFFFF]
    )
    return {"slot": slots, "clean": doc_counts - toxic_counts, "toxic": toxic_counts}


def _distinct_hash_buckets(characters: Ragged) -> np.ndarray:
    """Return sorted, distinct (slot, row id) pairs, packed with the row id in the low 32 bits."""
    if len(characters) == 1:
        # A single-row block can be arbitrarily large, so use a mask instead of listing n-grams.
        seen = np.zeros(1 << HASH_BITS, bool)
        for _, _, slots in _hash_ngrams(characters):
            seen[slots] = True
        return np.flatnonzero(seen) << 32

    row_ids = characters.owners()
    pairs = [np.zeros(0, np.int64)]
    for offset, ngram_size, slots in _hash_ngrams(characters):
        start_rows, end_rows = (
            row_ids[i : i + len(slots)] for i in (offset, offset + ngram_size - 1)
        )
        pairs.append((slots << 32 | start_rows)[start_rows == end_rows])
    return np.unique(np.concatenate(pairs), return_counts=True)[0]


def _hash_ngrams(characters: Ragged) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (chunk offset, n-gram size, hash slots) for each chunk and n-gram size."""
    for offset in range(0, len(characters.values), CHARACTERS_PER_CHUNK):
        chunk = characters.values[
            offset : offset + CHARACTERS_PER_CHUNK + LONGEST_NGRAM - 1
        ]
        hashes = np.zeros(len(chunk) + 1, np.uint64)
        for ngram_size in range(1, LONGEST_NGRAM + 1):
            hashes = hashes[:-1]
            hashes += chunk[ngram_size - 1 :]
            hashes *= FIRST_MULTIPLIER
            if ngram_size >= SHORTEST_NGRAM:
                yield offset, ngram_size, (
                    hashes[:CHARACTERS_PER_CHUNK] >> 64 - HASH_BITS
                ).view(np.int64)


def _normalise_characters(texts: pa.Array) -> Ragged:
    """Lowercase alphanumeric characters and replace all others with spaces."""
    return _normalisation_table(code_points(Ragged.of_bytes(texts)))


def _padded_text() -> Column:
    return concat_ws("", lit(" "), text_column(), lit(" ")).alias("text")
