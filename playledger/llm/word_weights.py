"""Score texts with a word-level model that is too large to fit in a single task.

A text's surprisal is a sum over its n-grams. Each stored n-gram contributes its ``own`` weight: the
change in its last word's surprisal relative to backing off. If a word follows, it also contributes
its ``onward`` weight: its backoff cost as a context. Tasks can therefore sum the weights of the
most frequent n-grams locally, and the rest are looked up in the buckets that hold them.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from playledger.llm.arrays import Ragged
from playledger.llm.frames import Workspace
from playledger.llm.gram_layouts import WIDE
from playledger.llm.hashing import HashIndex
from playledger.llm.kneser_ney import wide_ngrams
from playledger.llm.parcels import map_buckets, pack_records, unpack_records
from playledger.llm.tasks import with_computed_columns
from playledger.operators.joins import join_balanced


class NgramWeights:
    """Lookup table for a subset of one language's weights, built from ``weight_records``."""

    def __init__(self, records: np.ndarray) -> None:
        self._index = HashIndex(records[:, 0])
        self._own, self._onward = (
            records[:, i].copy().view(np.float64) for i in (1, 2)
        )

    def find(
        self, keys: np.ndarray, has_next: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the ``keys`` found in this table and the weight each one adds."""
        indices = self._index.find(keys)
        hits = np.flatnonzero(indices >= 0)
        return (
            hits,
            self._own[indices[hits]] + has_next[hits] * self._onward[indices[hits]],
        )

    def sums(self, symbols: Ragged, order: int) -> np.ndarray:
        """Sum the weights found in this table for each text."""
        sums = np.zeros(len(symbols))
        for keys, text_indices, has_next in _iter_ngram_occurrences(symbols, order):
            hits, weights = self.find(keys, has_next)
            sums += np.bincount(text_indices[hits], weights, len(symbols))
        return sums

    def questions(self, symbols: Ragged, order: int, row_ids: np.ndarray) -> np.ndarray:
        """Build a lookup request for each n-gram missing from this table.

        A request holds the n-gram's key and a tag: twice its text's row id, plus one if a word
        follows.
        """
        requests = []
        for keys, text_indices, has_next in _iter_ngram_occurrences(symbols, order):
            misses = np.flatnonzero(self._index.find(keys) < 0)
            tags = (2 * row_ids[text_indices[misses]] + has_next[misses]).astype(
                np.uint64
            )
            requests.append(np.column_stack((keys[misses], tags)))
        return np.concatenate(requests)


EMPTY_WEIGHTS = NgramWeights(np.zeros((0, 3), np.uint64))


def weight_records(weights: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Pack each row's ``key``, ``own`` and ``onward`` values into three 64-bit fields."""
    columns = (weights[name].to_numpy() for name in ("key", "own", "onward"))
    return np.column_stack([column.view(np.uint64) for column in columns])


def model_weights(entries: DataFrame, order: int, workspace: Workspace) -> DataFrame:
    """Compute the weights of all n-grams and contexts.

    Returns ``lang``, ``n``, ``key``, ``own``, ``onward`` and ``rarity``. ``entries`` must include
    the empty n-gram, both of whose weights apply to every word.
    """
    context = WIDE.context("gram").alias("context")
    rarity = F.min("rarity").alias("rarity")
    backoff = (1 - F.sum("share")).alias("left")
    contexts = workspace.save(
        entries.where("n > 0").groupBy("lang", context).agg(backoff, rarity)
    )
    columns = "lang", "gram", "rarity"
    levels = [
        entries.where("n = 0").selectExpr(
            *columns, "share AS chance", "-ln(share) AS own"
        )
    ]
    for n in range(1, order + 1):
        suffix = WIDE.suffix("gram", n - 1).alias("suffix")
        keyed = entries.where(col("n") == n).select("*", context, suffix)
        lower_order = levels[-1].selectExpr("lang", "gram AS suffix", "chance AS lower")
        level = (
            join_balanced(keyed, contexts.drop("rarity"), ["lang", "context"])
            .transform(join_balanced, lower_order, ["lang", "suffix"], like=keyed)
            .selectExpr(
                *columns,
                "share + left * lower AS chance",
                "-log1p(share / left / lower) own"
            )
        )
        levels.append(workspace.save(level))
    ngram_weights = reduce(DataFrame.union, levels).selectExpr(
        *columns, "own", "0D AS onward"
    )
    backoff_weights = contexts.selectExpr(
        "lang", "context", "rarity", "0D", "-ln(left)"
    )
    sums = (F.sum(name).alias(name) for name in ("own", "onward"))
    weights = (
        ngram_weights.union(backoff_weights).groupBy("lang", "gram").agg(*sums, rarity)
    )
    keyed = with_computed_columns(
        weights, _compute_ngram_keys, "n int, key long", [col("gram")]
    )
    return keyed.drop("gram")


def lookup_weights(requests: DataFrame, weights: DataFrame, buckets: int) -> DataFrame:
    """Look up packed requests from ``NgramWeights.questions`` and sum the weights per ``row``."""
    packed = pack_records(
        weights, lambda _, batch: bucket_by_key(weight_records(batch), buckets)
    )
    combined = packed.withColumn("asks", lit(False)).union(
        requests.withColumn("asks", lit(True))
    )
    partial_sums = map_buckets(
        combined, buckets, _lookup_bucket_weights, "row long, weight double", "asks"
    )
    return partial_sums.groupBy("row").agg(F.sum("weight").alias("weight"))


def bucket_by_key(records: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the records with bucket ids that co-locate lookup requests and weights by key."""
    return records, records[:, 0] % buckets


def _lookup_bucket_weights(_: str, parcels: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    buffer, weights = [], None
    for batch in parcels:
        if weights is None:
            buffer.append(unpack_records(batch.filter(pc.invert(batch["asks"])), 3))
        keys, tags = unpack_records(batch.filter(batch["asks"]), 2).T
        if len(keys):
            weights = weights or NgramWeights(np.concatenate(buffer))
            hits, hit_weights = weights.find(keys, tags & 1)
            row_ids, group_ids = np.unique(tags[hits] >> 1, return_inverse=True)
            yield {
                "row": row_ids.astype(np.int64),
                "weight": np.bincount(group_ids, hit_weights),
            }


def _iter_ngram_occurrences(
    symbols: Ragged, order: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each order, yield every n-gram's key, its text index, and whether a word follows it.

    The padding before a text's first word counts as one additional n-gram.
    """
    ngrams = wide_ngrams(symbols, order).values
    nonempty = np.flatnonzero(symbols.lengths)
    ngrams = np.concatenate((ngrams, np.zeros((len(nonempty), order), np.uint64)))
    text_indices = np.concatenate((symbols.owners(), nonempty))
    has_next = np.ones(len(ngrams), bool)
    has_next[symbols.bounds[nonempty + 1] - 1] = False
    for n in range(1, order + 1):
        yield WIDE.keys(ngrams[:, -n:]), text_indices, has_next


def _compute_ngram_keys(block: pa.RecordBatch) -> dict:
    ngrams = Ragged.of_bytes(block["gram"], np.uint64)
    keys = np.zeros(len(ngrams), np.uint64)
    for n in np.unique(ngrams.lengths):
        rows = np.flatnonzero(ngrams.lengths == n)
        keys[rows] = WIDE.keys(ngrams.values[ngrams.bounds[rows, None] + np.arange(n)])
    return {"n": ngrams.lengths, "key": keys.view(np.int64)}
