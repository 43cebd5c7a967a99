"""Document quality filtering with heuristic rules and word n-gram perplexity.

The language model is trained on the corpus itself. Unusually high perplexity for a language
indicates noise, while unusually low perplexity indicates boilerplate or a list.

The model and its vocabulary grow with the corpus and are never truncated to fit in task memory. If
they are too large to broadcast, only the most frequent words and n-grams are broadcast and the rest
are looked up through shuffles. Both strategies give the same results.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from math import log
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    exp,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    nanvl,
    percentile,
    pmod,
    rint,
    try_divide,
    xxhash64,
    zeroifnull,
)

from playledger.llm.arrays import Ragged, build_struct_array
from playledger.llm.frames import Workspace, lasting, text_column
from playledger.llm.gram_layouts import WIDE
from playledger.llm.hashing import HashIndex
from playledger.llm.kneser_ney import (
    MAX_BROADCAST_ENTRIES,
    LanguageModel,
    row_indices_by_language,
    select_most_frequent,
    count_by_language,
    split_by_language,
    wide_ngrams,
)
from playledger.llm.parcels import choose_bucket_count, pack_records, choose_pass_count
from playledger.llm.tasks import LARGE_BLOCK, map_blocks, with_computed_columns
from playledger.llm.text_statistics import STATISTICS_SCHEMA, text_statistics
from playledger.llm.texts import Words
from playledger.llm.word_counts import estimate_from_texts
from playledger.llm.word_weights import (
    EMPTY_WEIGHTS,
    NgramWeights,
    lookup_weights,
    bucket_by_key,
    model_weights,
    weight_records,
)
from playledger.operators.joins import join_balanced, make_unique_column_name

FEWEST_WORDS, MOST_REPEATED_PERCENT = 50, 50

# Less frequent words and n-grams are pruned so that the model cannot memorize a single text.
MIN_OCCURRENCES = 20

# In-vocabulary words are encoded as their 64-bit hash. Out-of-vocabulary (OOV) words are encoded as
# their shape: the classes of their first and last byte. Class 0 is any byte not listed here.
BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".?",
    b",;:",
    b"!",
    b"\"'()[]-",
)
_BYTE_CLASS_COUNT = len(BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        sum(
            class_id
            for class_id, members in enumerate(BYTE_CLASSES, 1)
            if byte in members
        )
        for byte in range(256)
    ]
)
NON_WORD_SYMBOL_COUNT = 1 + _BYTE_CLASS_COUNT**2

# Interquartile range of a normal distribution, in standard deviations.
STANDARD_NORMAL_IQR = 1.349


@dataclass(frozen=True)
class Vocabulary:
    """The hash of every ``word`` that occurs at least ``MIN_OCCURRENCES`` times in a ``lang``.

    ``words`` is the full vocabulary, ``common`` is the subset that is broadcast, and ``whole`` is
    true if that subset is complete. ``rare`` is the number of distinct OOV words per language, and
    ``total`` is the word count of the corpus.
    """

    words: DataFrame
    common: dict[str, HashIndex]
    whole: bool
    rare: dict[str, int]
    total: int

    @classmethod
    def fit(cls, texts: DataFrame, capacity: int) -> Self:
        """Build the vocabulary from ``texts``. At most ``capacity`` words are broadcast."""
        counts = count_by_language(
            texts, lambda _, batch: _tokenize(batch).hashes(), "word"
        )
        with Workspace(texts.sparkSession) as workspace:
            counts, is_frequent = (
                workspace.save(counts),
                col("count") >= MIN_OCCURRENCES,
            )
            words = lasting(counts.where(is_frequent))
            oov_counts = dict(
                counts.where(~is_frequent).groupBy("lang").count().collect()
            )
            (total_words,) = counts.agg(F.sum("count")).first()
        vocab_size, max_count = words.agg(count("*"), F.max("count")).first()
        common_words = words
        fits_broadcast = vocab_size <= capacity
        if not fits_broadcast:
            common_words = select_most_frequent(
                words.withColumn("rarity", max_count / col("count")), capacity
            )
        tables = split_by_language(
            common_words.select("lang", "word").toArrow()
        ).items()
        indexes = {lang: HashIndex(table["word"].to_numpy()) for lang, table in tables}
        return cls(words, indexes, fits_broadcast, oov_counts, total_words or 0)

    def with_uncommon(
        self,
        documents: DataFrame,
        output_col: str,
        materialize: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Add ``output_col``, an array of each text's in-vocabulary words not in ``common``."""
        if self.whole:
            return documents.withColumn(output_col, lit(None).cast("array<long>"))
        broadcast_vocab = documents.sparkSession.sparkContext.broadcast(self.common)
        row_id_col = make_unique_column_name("row", documents)
        indexed = materialize(
            documents.withColumn(row_id_col, monotonically_increasing_id())
        )
        lookups = map_blocks(
            indexed.select(
                col(row_id_col).alias("row"), _language_column(), text_column()
            ),
            lambda block: _extract_uncommon_words(broadcast_vocab.value, block),
            "row long, lang string, word long",
        )
        matched = join_balanced(
            materialize(lookups), self.words.select("lang", "word"), ["lang", "word"]
        )
        words_by_row = (
            matched.groupBy("row").agg(collect_set("word")).toDF(row_id_col, output_col)
        )
        return indexed.join(words_by_row.hint("merge"), row_id_col, "left").drop(
            row_id_col
        )


@dataclass(frozen=True)
class PerplexityModel:
    """A vocabulary and a modified Kneser-Ney model over words and word shapes, per language.

    ``entries`` is the full model. If ``whole`` is true, the broadcast ``models`` are complete too.
    Otherwise they hold only the most frequent n-gram ``weights``, and each word also contributes
    its language's ``base`` surprisal.
    """

    vocabulary: Vocabulary
    entries: DataFrame
    models: dict[str, LanguageModel | NgramWeights]
    whole: bool
    order: int
    weights: DataFrame | None = None
    base: dict[str, float] | None = None

    @classmethod
    def fit(
        cls, documents: DataFrame, order: int = 3, capacity: int = MAX_BROADCAST_ENTRIES
    ) -> Self:
        """Train on the full ``text`` of every document. A null ``lang`` is treated as "".

        At most ``capacity`` words and ``order * capacity`` n-grams are broadcast. This limit does
        not affect the results.
        """
        texts = documents.select(_language_column(), text_column())
        vocabulary = Vocabulary.fit(texts, capacity)
        with Workspace(documents.sparkSession) as workspace:
            ngrams = lasting(_estimate_model(texts, vocabulary, order, workspace))
        symbol_counts = lasting(_symbol_counts(ngrams, vocabulary))
        zero_order_exprs = (
            "lang",
            "0 AS n",
            f"{WIDE.sql_empty} AS gram",
            "1 / symbols AS share",
        )
        entries = ngrams.unionByName(symbol_counts.selectExpr(*zero_order_exprs), True)

        if ngrams.count() <= order * capacity:
            num_symbols = dict(symbol_counts.collect())
            models = {
                lang: LanguageModel(table, order, num_symbols[lang], WIDE)
                for lang, table in split_by_language(
                    ngrams.drop("rarity").toArrow()
                ).items()
            }
            return cls(vocabulary, entries, models, True, order)

        with Workspace(documents.sparkSession) as workspace:
            weights = lasting(model_weights(entries, order, workspace))
        base_surprisal = dict(
            weights.where("n = 0").selectExpr("lang", "own + onward").collect()
        )
        common_weights = (
            select_most_frequent(weights, order * capacity)
            .drop("n", "rarity")
            .toArrow()
        )
        tables = split_by_language(common_weights).items()
        models = {lang: NgramWeights(weight_records(table)) for lang, table in tables}
        return cls(
            vocabulary,
            entries,
            models,
            False,
            order,
            weights.drop("n", "rarity"),
            base_surprisal,
        )

    def measure(self, documents: DataFrame) -> DataFrame:
        """Replace ``text`` with the ``text_statistics`` counts and the per-word ``perplexity``.

        ``perplexity`` gives an OOV word the full probability of its shape. ``adjusted_perplexity``
        divides that probability by the language's number of distinct OOV words, so that noise with
        common shapes does not score well. Both are null if the text has no words or its language
        has no model.
        """
        vocabulary = self.vocabulary
        scorer = _Scorer(
            vocabulary.common, vocabulary.rare, self.models, self.base, self.order
        )
        broadcast_scorer = documents.sparkSession.sparkContext.broadcast(scorer)
        uncommon_col = make_unique_column_name("uncommon", documents)
        if self.whole:
            annotated = vocabulary.with_uncommon(documents, uncommon_col, lasting)
            return _with_perplexities(
                _with_metrics(annotated, uncommon_col, broadcast_scorer), lit(0.0)
            )
        parts = (
            self._measure_part(part, uncommon_col, broadcast_scorer)
            for part in _split_into_passes(documents, vocabulary)
        )
        return reduce(DataFrame.union, parts)

    def _measure_part(
        self, documents: DataFrame, uncommon_col: str, broadcast_scorer: Broadcast
    ) -> DataFrame:
        """Run one pass of ``measure``, looking up non-broadcast n-gram weights with a shuffle."""
        row_id_col = make_unique_column_name("row", documents)
        residual_col = make_unique_column_name("rest", documents)
        with Workspace(documents.sparkSession) as workspace:
            annotated = self.vocabulary.with_uncommon(
                documents, uncommon_col, workspace.save
            )
            annotated = workspace.save(
                annotated.withColumn(row_id_col, monotonically_increasing_id())
            )
            metrics = workspace.save(
                _with_metrics(annotated, uncommon_col, broadcast_scorer)
            )
            (total_words,) = metrics.agg(F.sum("n_words")).first()
            num_buckets = choose_bucket_count((total_words or 0) + self.weights.count())
            lookups = pack_records(
                annotated.select(
                    col(row_id_col).alias("row"), *_input_columns(uncommon_col)
                ),
                lambda lang, batch: bucket_by_key(
                    broadcast_scorer.value.questions(lang, batch), num_buckets
                ),
            )
            residuals = lookup_weights(lookups, self.weights, num_buckets).toDF(
                row_id_col, residual_col
            )
            joined = metrics.join(residuals.hint("merge"), row_id_col, "left")
            return lasting(
                _with_perplexities(joined, zeroifnull(residual_col)).drop(
                    row_id_col, residual_col
                )
            )


@dataclass(frozen=True)
class _Scorer:
    """The part of a ``PerplexityModel`` that is broadcast to executors."""

    common: dict[str, HashIndex]
    rare: dict[str, int]
    models: dict[str, LanguageModel | NgramWeights]
    base: dict[str, float] | None
    order: int

    def surprises(self, lang: str, symbols: Ragged) -> np.ndarray:
        """Return each text's surprisal from broadcast data only; NaN if ``lang`` has no model."""
        if self.base is not None:
            partial_sums = self.models.get(lang, EMPTY_WEIGHTS).sums(
                symbols, self.order
            )
            return partial_sums + symbols.lengths * self.base.get(lang, np.nan)
        if lang not in self.models:
            return np.full(len(symbols), np.nan)
        ngrams = wide_ngrams(symbols, self.order)
        return ngrams.sums(self.models[lang].surprise(ngrams.values), np.float64)

    def questions(self, lang: str, batch: pa.RecordBatch) -> np.ndarray:
        """Return lookup records for the n-grams that ``surprises`` does not cover."""
        symbols = _encode_texts(self.common, lang, batch)
        local_weights = self.models.get(lang, EMPTY_WEIGHTS)
        return local_weights.questions(symbols, self.order, batch["row"].to_numpy())


def evaluate_quality(
    documents: DataFrame,
    model: PerplexityModel | None = None,
    num_stddevs: float = 4.0,
    min_factor: float = 3.5,
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, quality metrics, perplexity band and ``kept`` flag.

    ``base_failed`` flags texts that are null, have fewer than 50 words, or have more than half of
    their words in repeated trigrams. Any other text is kept unless its perplexity is below
    ``lowest`` or above ``highest`` (see ``perplexity_bands``), or its adjusted perplexity is above
    ``adjusted_highest``. If no ``model`` is given, one is fitted on the documents.

    Documents with a null language are grouped under "". Every row contributes to the statistics
    and gets a result, including duplicates and rows with a null id.
    """
    texts = documents.select("doc_id", _language_column(), text_column())
    fails_rules = f"n_words < {FEWEST_WORDS} OR 100 * n_repeat_words > {MOST_REPEATED_PERCENT} * n_words"
    metrics = (model or PerplexityModel.fit(texts)).measure(texts).drop("text")
    metrics = lasting(metrics.withColumn("base_failed", expr(fails_rules)))
    passed = metrics.where("NOT base_failed")
    raw_bands, adjusted_bands = (
        perplexity_bands(
            passed.withColumn("perplexity", col(name)), num_stddevs, min_factor
        )
        for name in ("perplexity", "adjusted_perplexity")
    )
    bands = lasting(
        raw_bands.join(
            adjusted_bands.selectExpr("lang", "highest AS adjusted_highest"), "lang"
        )
    )
    within_band = "perplexity BETWEEN lowest AND highest AND adjusted_perplexity <= adjusted_highest"
    return join_balanced(metrics, bands, "lang", "left").selectExpr(
        *metrics.columns,
        "lowest",
        "highest",
        "adjusted_highest",
        f"NOT base_failed AND ({within_band}) IS NOT FALSE AS kept",
    )


def perplexity_bands(
    metrics: DataFrame, num_stddevs: float, min_factor: float
) -> DataFrame:
    """Return the ``lowest`` and ``highest`` accepted ``perplexity`` for each ``lang``.

    The band extends ``num_stddevs`` standard deviations from the median on a log scale, and at
    least a factor of ``min_factor`` in each direction. The standard deviation is estimated from
    the interquartile range, which is robust to outliers, so a clean corpus loses almost nothing.
    Rounding to three decimals lets the exact quartiles be computed from a small histogram.
    """
    log_perplexity = rint(F.log("perplexity") * 1_000) / 1_000
    quartiles = percentile(log_perplexity, [0.25, 0.5, 0.75])
    stddev = (quartiles[2] - quartiles[0]) / STANDARD_NORMAL_IQR
    half_width = greatest(num_stddevs * stddev, lit(log(min_factor)))
    return metrics.groupBy("lang").agg(
        exp(quartiles[1] - half_width).alias("lowest"),
        exp(quartiles[1] + half_width).alias("highest"),
    )


def _estimate_model(
    texts: DataFrame, vocabulary: Vocabulary, order: int, workspace: Workspace
) -> DataFrame:
    def annotate_and_save(part: DataFrame) -> DataFrame:
        with Workspace(texts.sparkSession) as temp_workspace:
            return workspace.save(
                vocabulary.with_uncommon(part, "uncommon", temp_workspace.save)
            )

    if vocabulary.whole:
        annotated = vocabulary.with_uncommon(texts, "uncommon", workspace.save)
    else:
        annotated = reduce(
            DataFrame.union,
            map(annotate_and_save, _split_into_passes(texts, vocabulary)),
        )
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(vocabulary.common)

    def encode_batch(lang: str, batch: pa.RecordBatch) -> Ragged:
        return _encode_texts(broadcast_vocab.value, lang, batch)

    total_words = vocabulary.total
    return estimate_from_texts(
        annotated, encode_batch, total_words, order, MIN_OCCURRENCES, workspace
    )


def _split_into_passes(documents: DataFrame, vocabulary: Vocabulary) -> list[DataFrame]:
    """Split documents by text hash into subsets that are shuffled sequentially."""
    num_passes = choose_pass_count(vocabulary.total)
    pass_id = pmod(xxhash64(text_column()), lit(num_passes))
    return [documents.where(pass_id == i) for i in range(num_passes)]


def _input_columns(uncommon_col: str) -> list[Column]:
    return [_language_column(), text_column(), col(uncommon_col).alias("uncommon")]


def _with_metrics(
    annotated: DataFrame, uncommon_col: str, broadcast_scorer: Broadcast
) -> DataFrame:
    return with_computed_columns(
        annotated,
        lambda block: _compute_metrics(broadcast_scorer.value, block),
        f"{STATISTICS_SCHEMA}, perplexity struct<surprise: double, adjustment: double>",
        _input_columns(uncommon_col),
        LARGE_BLOCK,
    ).drop("text", uncommon_col)


def _with_perplexities(metrics: DataFrame, residual: Column) -> DataFrame:
    cross_entropy = try_divide(
        nanvl("perplexity.surprise", lit(None)) + residual, "n_words"
    )
    adjusted = cross_entropy + try_divide("perplexity.adjustment", "n_words")
    columns = {"perplexity": exp(cross_entropy), "adjusted_perplexity": exp(adjusted)}
    return metrics.withColumns(columns)


def _symbol_counts(entries: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count the ``symbols`` (words and shapes) of each ``lang`` that has model entries."""
    languages = entries.select("lang").distinct()
    vocab_sizes = vocabulary.words.groupBy("lang").count()
    return languages.join(vocab_sizes, "lang", "left").selectExpr(
        "lang", f"{NON_WORD_SYMBOL_COUNT} + ifnull(count, 0) AS symbols"
    )


def _tokenize(batch: pa.RecordBatch) -> Words:
    return Words.between_spaces(Ragged.of_bytes(batch["text"]))


def _extract_uncommon_words(
    common_words: dict[str, HashIndex], block: pa.RecordBatch
) -> dict:
    """Return each ``word`` not in ``common_words``, with the ``row`` and ``lang`` of its text."""
    row_indices, words = [], []
    for lang, indices in row_indices_by_language(block):
        hashes = _tokenize(block.take(indices)).hashes()
        if lang in common_words:
            hashes = hashes.where(common_words[lang].find(hashes.values) < 0)
        row_indices.append(indices[hashes.owners()])
        words.append(hashes.values.view(np.int64))
    row_keys = block.select(["row", "lang"]).take(np.concatenate(row_indices))
    return {
        "row": row_keys["row"],
        "lang": row_keys["lang"],
        "word": np.concatenate(words),
    }


def _encode_words(
    words: Words,
    hashes: Ragged,
    common_index: HashIndex | None,
    uncommon_words: pa.Array,
) -> Ragged:
    first_class, last_class = (
        _BYTE_TO_CLASS[words.texts.values[offsets]]
        for offsets in (words.starts, words.stops - 1)
    )
    shapes = (1 + first_class * _BYTE_CLASS_COUNT + last_class).astype(np.uint64)
    in_vocab = (
        common_index.find(hashes.values) >= 0
        if common_index
        else np.zeros(len(shapes), bool)
    )
    misses = np.flatnonzero(~in_vocab)
    uncommon_index = HashIndex(np.unique(Ragged.of_lists(uncommon_words).values))
    in_vocab[misses] = uncommon_index.find(hashes.values[misses]) >= 0
    return Ragged(np.where(in_vocab, hashes.values, shapes), words.bounds)


def _encode_texts(
    common_words: dict[str, HashIndex], lang: str, batch: pa.RecordBatch
) -> Ragged:
    words = _tokenize(batch)
    return _encode_words(
        words, words.hashes(), common_words.get(lang), batch["uncommon"]
    )


def _compute_metrics(scorer: _Scorer, block: pa.RecordBatch) -> dict:
    results = []
    language_groups = row_indices_by_language(block)
    for lang, indices in language_groups:
        batch = block.take(indices)
        words = _tokenize(batch)
        hashes = words.hashes()
        symbols = _encode_words(
            words, hashes, scorer.common.get(lang), batch["uncommon"]
        )
        oov_counts = symbols.count(symbols.values < NON_WORD_SYMBOL_COUNT)
        partial_scores = build_struct_array(
            surprise=scorer.surprises(lang, symbols),
            adjustment=oov_counts * log(scorer.rare.get(lang, 1)),
        )
        results.append(
            pa.record_batch(
                text_statistics(words, hashes) | {"perplexity": partial_scores}
            )
        )
    input_order = np.argsort(
        np.concatenate([indices for _, indices in language_groups])
    )
    metrics = pa.concat_batches(results).take(input_order)
    return dict(zip(metrics.column_names, metrics.columns, strict=True))


def _language_column() -> Column:
    return coalesce(col("lang").cast("string"), lit("")).alias("lang")
