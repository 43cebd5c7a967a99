"""Estimate a word-level Kneser-Ney model, where distinct n-grams are nearly as numerous as words.

N-grams are bucketed by their last two symbols, so all orders above unigrams can be fully counted
within a bucket. N-grams too rare to store are emitted only as aggregates, never individually.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from playledger.llm.arrays import Ragged
from playledger.llm.frames import Workspace
from playledger.llm.gram_layouts import WIDE
from playledger.llm.kneser_ney import apply_discounts, wide_ngrams
from playledger.llm.parcels import (
    choose_bucket_count,
    map_buckets,
    pack_records,
    choose_pass_count,
    unpack_records,
)

SymbolEncoder = Callable[[str, pa.RecordBatch], Ragged]

# A GRAM row counts one n-gram; a CONTEXT row totals all n-grams of one context. Any other ``role``
# is a count value, and the row holds the number of pruned n-grams with that count.
GRAM, CONTEXT = 0, -1
SUMMARY_SCHEMA = (
    "lang string, n int, role int, gram binary, count long, occurrences long"
)


def estimate_from_texts(
    texts: DataFrame,
    symbols_of: SymbolEncoder,
    word_count: int,
    order: int,
    fewest: int,
    workspace: Workspace,
) -> DataFrame:
    """Estimate a modified Kneser-Ney model from ``texts`` containing ``word_count`` words.

    The result matches the modified variant of ``estimate_kneser_ney`` run on all their n-grams.
    """
    passes = choose_pass_count(word_count)
    buckets = choose_bucket_count(word_count / passes)
    parts = []
    for number in range(passes):
        parcels = pack_records(
            texts,
            partial(_count_block_ngrams, symbols_of, order, number, passes, buckets),
        )
        part = map_buckets(
            parcels, buckets, partial(_summarise, order, fewest), SUMMARY_SCHEMA
        )
        parts.append(workspace.save(_sum_counts(part)))
    summary = (
        workspace.save(_sum_counts(reduce(DataFrame.union, parts)))
        if passes > 1
        else parts[0]
    )

    retained = summary.where(f"role = {GRAM}").drop("role").withColumn("alike", lit(1))
    pruned = summary.where("role > 0").withColumnRenamed("count", "alike").drop("gram")
    ngrams = retained.unionByName(pruned.withColumnRenamed("role", "count"), True)
    context_totals = summary.where(f"role = {CONTEXT}").selectExpr(
        "lang", "n", "gram AS context", "count AS total"
    )
    return apply_discounts(ngrams, context_totals, order, workspace, True, fewest, WIDE)


def _sum_counts(summary: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("count", "occurrences"))
    return summary.groupBy("lang", "n", "role", "gram").agg(*sums)


def _count_block_ngrams(
    symbols_of: SymbolEncoder,
    order: int,
    number: int,
    passes: int,
    buckets: int,
    lang: str,
    rows: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one pass's n-grams with occurrence and end-of-text counts, and their bucket ids."""
    ngrams = wide_ngrams(symbols_of(lang, rows), order)
    is_last = np.zeros(len(ngrams.values), np.uint64)
    is_last[ngrams.bounds[1:][ngrams.lengths > 0] - 1] = 1
    in_pass = np.flatnonzero(WIDE.keys(ngrams.values[:, -2:]) % passes == number)
    records = np.column_stack(
        (ngrams.values[in_pass], np.ones(len(in_pass), np.uint64), is_last[in_pass])
    )
    aggregated = _sum_by_ngram(records, order)
    return aggregated, WIDE.keys(aggregated[:, :order][:, -2:]) // passes % buckets


def _sum_by_ngram(records: np.ndarray, n: int) -> np.ndarray:
    """Group records by the n-gram in the first ``n`` columns and sum the remaining columns."""
    encoded = pa.array(WIDE.keys(records[:, :n])).dictionary_encode()
    group_ids = encoded.indices.to_numpy()
    row_indices = np.empty(len(encoded.dictionary), np.int64)
    row_indices[group_ids] = np.arange(len(group_ids))
    aggregated = records.take(row_indices, axis=0)
    for column in range(n, records.shape[1]):
        aggregated[:, column] = np.bincount(group_ids, records[:, column])
    return aggregated


def _summarise(
    order: int, fewest: int, lang: str, parcels: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    buffer = []
    for batch in parcels:
        buffer.append(unpack_records(batch, order + 2))
        buffered_rows = sum(map(len, buffer))
        if choose_bucket_count(buffered_rows) > 1 and buffered_rows > 2 * len(
            buffer[0]
        ):
            buffer = [_sum_by_ngram(np.concatenate(buffer), order)]
    aggregated = _sum_by_ngram(np.concatenate(buffer), order)
    # Record layout from here on: symbols, occurrences, end-of-text occurrences, Kneser-Ney count.
    records = np.column_stack((aggregated, aggregated[:, order]))

    for n in range(order, 0, -1):
        ngrams, (occurrences, end_counts, counts) = records[:, :n], records[:, n:].T
        retained = (occurrences >= fewest) | (n == 1)
        yield _build_summary_rows(
            lang, n, GRAM, ngrams[retained], counts[retained], occurrences[retained]
        )

        pruned_counts = counts[~retained].astype(np.int64)
        histogram = np.bincount(pruned_counts)
        occurrence_sums = np.bincount(pruned_counts, occurrences[~retained])
        bins = np.flatnonzero(histogram)
        yield _build_summary_rows(
            lang,
            n,
            bins,
            ngrams[: len(bins), :0],
            histogram[bins],
            occurrence_sums[bins],
        )

        # There are too many highest-order contexts to emit here. Each is counted where it appears
        # as an n-gram instead, as its occurrences followed by a word. The exception is the
        # start-of-text context, which is not an n-gram.
        selected = ngrams[:, -2] == 0 if n == order > 2 else slice(None)
        totals = _sum_by_ngram(
            np.column_stack((ngrams[selected, :-1], counts[selected])), n - 1
        )
        yield _build_summary_rows(lang, n, CONTEXT, totals[:, :-1], totals[:, -1], 0)
        if n == order - 1 > 1:
            yield _build_summary_rows(
                lang,
                order,
                CONTEXT,
                ngrams[retained],
                (occurrences - end_counts)[retained],
                0,
            )

        # Lower orders use continuation counts: the number of distinct preceding symbols.
        lower_order = ngrams[:, 1:], occurrences, end_counts, np.ones_like(counts)
        records = _sum_by_ngram(np.column_stack(lower_order), n - 1)


def _build_summary_rows(
    lang: str,
    n: int,
    role: np.ndarray | int,
    ngrams: np.ndarray,
    counts: np.ndarray,
    occurrences: np.ndarray | int,
) -> dict:
    fields = {"n": n, "role": role, "count": counts, "occurrences": occurrences}
    columns = {
        name: np.full(len(ngrams), value, np.int64) for name, value in fields.items()
    }
    return columns | {
        "lang": pa.repeat(lang, len(ngrams)),
        "gram": WIDE.to_arrow(ngrams),
    }
