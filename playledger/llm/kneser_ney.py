"""Interpolated Kneser-Ney language models, trained with Spark and stored in sorted hash arrays.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).
The n-gram ``layout`` is packed for characters and wide for words (see ``gram_layouts``).
"""

from collections.abc import Callable
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, expr, isnotnull, lit, log2, when

from playledger.llm.arrays import Ragged, read_uint64_windows
from playledger.llm.frames import Workspace
from playledger.llm.gram_layouts import HIGHEST_ORDER, PACKED, Layout
from playledger.llm.hashing import HashIndex
from playledger.llm.tasks import LARGE_BLOCK, map_blocks
from playledger.operators.joins import join_balanced

# Maximum n-grams to broadcast per order, across all languages. Each takes about 40 bytes.
MAX_BROADCAST_ENTRIES = 1_000_000


class LanguageModel:
    """A single-language model built from ``n``, ``gram`` and ``share`` (discounted probability).

    Each context's remaining probability mass backs off to the next shorter context, and finally to
    a uniform distribution over all ``symbols``, so every context's probabilities sum to one.
    """

    def __init__(
        self, entries: pa.Table, order: int, symbols: int, layout: Layout = PACKED
    ) -> None:
        self._uniform, self._layout = 1 / symbols, layout
        self._grams: list[tuple[HashIndex, np.ndarray]] = []
        self._contexts: list[tuple[HashIndex, np.ndarray]] = []
        for n in range(1, order + 1):
            rows = entries.filter(pc.field("n") == n).sort_by("gram")
            grams = layout.from_arrow(rows["gram"])
            discounted_probs = rows["share"].to_numpy()
            contexts, context_ids = np.unique(
                layout.context_keys(grams), return_inverse=True
            )
            backoff = 1 - np.bincount(context_ids, discounted_probs)
            probs = discounted_probs + backoff[context_ids] * self._chances(
                grams, n - 1
            )
            # The appended value is the default for missing keys.
            self._grams.append((HashIndex(layout.keys(grams)), np.append(probs, 0.0)))
            self._contexts.append((HashIndex(contexts), np.append(backoff, 1.0)))

    def surprise(self, grams: np.ndarray) -> np.ndarray:
        """Return the surprisal (negative natural log probability) of each n-gram's last symbol."""
        return -np.log(self._chances(grams, len(self._grams)))

    def _chances(self, grams: np.ndarray, n: int) -> np.ndarray:
        if n == 0:
            return np.full(len(grams), self._uniform)
        grams = self._layout.last_symbols(grams, n)
        (index, stored_probs), (contexts, backoff) = (
            self._grams[n - 1],
            self._contexts[n - 1],
        )
        positions = index.find(self._layout.keys(grams))
        probs = stored_probs[positions]
        unseen = np.flatnonzero(positions < 0)
        grams = grams[unseen]
        context_ids = contexts.find(self._layout.context_keys(grams))
        probs[unseen] = backoff[context_ids] * self._chances(grams, n - 1)
        return probs


class PartialModel:
    """Precomputed surprisal for a subset of highest-order n-grams of a model too big for a task."""

    def __init__(self, scored: pa.Table, layout: Layout = PACKED) -> None:
        self._layout = layout
        self._index = HashIndex(layout.keys(layout.from_arrow(scored["gram"])))
        self._surprises = np.append(scored["surprise"].to_numpy(), np.nan)

    def surprise(self, grams: np.ndarray) -> np.ndarray:
        """Return the full model's surprisal for each n-gram, or NaN if it is not in the subset."""
        return self._surprises[self._index.find(self._layout.keys(grams))]


def select_most_frequent(entries: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` most frequent entries, using a log-scale histogram to avoid a sort."""
    rarity_bin = ceil(log2("rarity") * 8)
    histogram = dict(sorted(entries.groupBy(rarity_bin).count().collect()))
    cumulative_counts = zip(histogram, accumulate(histogram.values()), strict=True)
    max_bin = max(
        (bin_id for bin_id, total in cumulative_counts if total <= limit), default=-1
    )
    return entries.where(rarity_bin <= max_bin)


def with_surprisal(
    grams: DataFrame,
    entries: DataFrame,
    order: int,
    workspace: Workspace,
    layout: Layout = PACKED,
) -> DataFrame:
    """Compute ``LanguageModel.surprise`` with joins, for distinct ``lang`` and ``gram`` rows.

    ``entries`` stays distributed, so it can be any size. For each language it must include the
    empty n-gram (``n`` = 0), whose ``share`` is the uniform probability of a symbol.
    N-grams of other languages are dropped.
    """
    uniform_probs = entries.where("n = 0").selectExpr("lang", "share AS chance")
    scored = join_balanced(grams, workspace.save(uniform_probs), "lang")
    for n in range(1, order + 1):
        suffix = layout.suffix("gram", n).alias("suffix")
        context = layout.context("suffix").alias("context")
        order_entries = entries.where(col("n") == n).select("lang", suffix, "share")
        backoff = order_entries.groupBy("lang", context).agg(
            (1 - F.sum("share")).alias("left")
        )
        keyed = workspace.save(scored).select("*", suffix).select("*", context)
        scored = (
            join_balanced(keyed, order_entries, ["lang", "suffix"], "left")
            .transform(join_balanced, backoff, ["lang", "context"], "left", like=keyed)
            .selectExpr(
                "lang", "gram", "ifnull(share, 0) + ifnull(left, 1) * chance AS chance"
            )
        )
    return workspace.save(scored.selectExpr("lang", "gram", "-ln(chance) AS surprise"))


def ngrams(symbols: Ragged, order: int) -> Ragged:
    """Return the n-gram ending at each symbol."""
    if not 1 <= order <= HIGHEST_ORDER:
        raise ValueError(f"The order must be from 1 to {HIGHEST_ORDER}")
    padded = np.zeros(HIGHEST_ORDER - 1 + len(symbols.values), ">u2")
    padded[HIGHEST_ORDER - 1 :] = symbols.values
    windows = read_uint64_windows(padded.view(np.uint8), step=2)[: len(symbols.values)]
    grams = PACKED.last_symbols(windows, order)
    for length in range(1, order):
        positions = symbols.bounds[:-1][symbols.lengths >= length] + length - 1
        grams[positions] = PACKED.last_symbols(grams[positions], length)
    return Ragged(grams, symbols.bounds)


def wide_ngrams(symbols: Ragged, order: int) -> Ragged:
    """Return the n-gram ending at each 64-bit symbol, in the wide layout."""
    if order < 1:
        raise ValueError("The order must be at least 1")
    grams = np.column_stack(
        [np.roll(symbols.values, lag) for lag in reversed(range(order))]
    )
    for length in range(1, order):
        grams[symbols.bounds[:-1][symbols.lengths >= length] + length - 1, :-length] = 0
    return Ragged(grams, symbols.bounds)


def row_indices_by_language(batch: pa.RecordBatch) -> list[tuple[str, np.ndarray]]:
    """Group a batch's row indices by its ``lang`` column, which must not contain nulls."""
    encoded = batch["lang"].dictionary_encode()
    lang_ids = encoded.indices.to_numpy()
    languages = encoded.dictionary.to_pylist()
    return [
        (lang, np.flatnonzero(lang_ids == lang_id))
        for lang_id, lang in enumerate(languages)
    ]


def count_by_language(
    texts: DataFrame,
    extract_grams: Callable[[str, pa.RecordBatch], Ragged],
    output_col: str,
    layout: Layout = PACKED,
) -> DataFrame:
    """Count the occurrences of each value returned by ``extract_grams``, per language."""

    def value_counts(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gram_ids = pa.array(layout.keys(grams)).dictionary_encode().indices.to_numpy()
        counts = np.bincount(gram_ids)
        positions = np.empty(len(counts), np.int64)
        positions[gram_ids] = np.arange(len(gram_ids))
        return grams[positions], counts

    def count_batch(batch: pa.RecordBatch) -> dict:
        groups = row_indices_by_language(batch)
        extracted = (
            extract_grams(lang, batch.take(rows)).values for lang, rows in groups
        )
        grams, counts = zip(*map(value_counts, extracted), strict=True)
        rows = np.repeat(
            [rows[0] for _, rows in groups], [len(values) for values in grams]
        )
        return {
            "lang": batch["lang"].take(rows),
            output_col: layout.to_arrow(np.concatenate(grams)),
            "count": np.concatenate(counts),
        }

    schema = f"lang string, {output_col} {layout.sql_type}, count long"
    partial_counts = map_blocks(texts, count_batch, schema, LARGE_BLOCK)
    return partial_counts.groupBy("lang", output_col).agg(F.sum("count").alias("count"))


def estimate_kneser_ney(
    counts: DataFrame,
    order: int,
    workspace: Workspace,
    modified: bool = False,
    fewest: int = 1,
    layout: Layout = PACKED,
) -> DataFrame:
    """Estimate per-language model entries from materialized ``lang``, ``gram`` and ``count`` rows.

    Each order has one discount, or three if ``modified`` (for counts of 1, 2 and 3+). All n-grams
    contribute to the discounts and totals, but only those occurring at least ``fewest`` times are
    stored; the rest back off to shorter contexts. An entry's ``rarity`` is its inverse relative
    frequency in its language times the number of languages, so at most r entries per order have
    a rarity of r or less.
    """
    levels = [
        counts.selectExpr(
            "lang", f"{order} AS n", "gram", "count", "count AS occurrences"
        )
    ]
    for n in range(order - 1, 0, -1):
        # Lower orders use continuation counts: the number of distinct preceding symbols.
        suffix = layout.suffix("gram", n).alias("gram")
        by_suffix = levels[-1].groupBy("lang", lit(n).alias("n"), suffix)
        aggs = F.count("*").alias("count"), F.sum("occurrences").alias("occurrences")
        levels.append(workspace.save(by_suffix.agg(*aggs)))
    grams = reduce(DataFrame.unionByName, levels).withColumn("alike", lit(1))
    by_context = grams.groupBy("lang", "n", layout.context("gram").alias("context"))
    totals = by_context.agg(F.sum("count").alias("total"))
    return apply_discounts(grams, totals, order, workspace, modified, fewest, layout)


def apply_discounts(
    grams: DataFrame,
    totals: DataFrame,
    order: int,
    workspace: Workspace,
    modified: bool,
    fewest: int,
    layout: Layout,
) -> DataFrame:
    """Build ``estimate_kneser_ney`` entries from ``grams`` of all orders and context ``totals``.

    Each row represents ``alike`` n-grams of equal count. Rows with a null ``gram`` are not stored.
    """
    aggs = _estimate_discounts(modified).alias("discounts"), F.sum("occurrences").alias(
        "symbols"
    )
    order_stats = workspace.save(grams.groupBy("lang", "n").agg(*aggs))
    rarity = col("symbols") / col("occurrences") * (order_stats.count() // order)
    frequent = grams.where(isnotnull("gram") & (col("occurrences") >= fewest)).drop(
        "alike"
    )
    enriched = join_balanced(frequent, order_stats, ["lang", "n"])
    enriched = enriched.withColumns(
        {"context": layout.context("gram"), "rarity": rarity}
    )
    share_expr = "(count - discounts[int(least(count, 3)) - 1]) / total AS share"
    # The empty context has a row for each word of the vocabulary, which makes it a hot key.
    entries = join_balanced(workspace.save(enriched), totals, ["lang", "n", "context"])
    return entries.selectExpr("lang", "n", "gram", share_expr, "rarity")


def split_by_language(table: pa.Table) -> dict[str, pa.Table]:
    """Split a table by ``lang``, ordered by language name."""
    languages = sorted(table["lang"].unique().to_pylist())
    return {lang: table.filter(pc.field("lang") == lang) for lang in languages}


def _estimate_discounts(modified: bool) -> Column:
    """Estimate the discounts for counts of 1, 2 and 3+ from the counts of counts."""
    # Adding one keeps the estimates defined for a tiny corpus.
    freq = {
        count: expr(f"sum(if(count = {count}, alike, 0))") + 1.0
        for count in (1, 2, 3, 4)
    }
    base_discount = freq[1] / (freq[1] + 2 * freq[2])
    if not modified:
        return array(base_discount, base_discount, base_discount)
    discounts = (k - (k + 1) * base_discount * freq[k + 1] / freq[k] for k in (1, 2, 3))
    return array(
        *(when(value > 0, value).otherwise(base_discount) for value in discounts)
    )
