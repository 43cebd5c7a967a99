"""Language identification using the cross-entropy of character-level language models.

The models store every n-gram in their training texts. If they are too large to broadcast, only the
most frequent n-grams are broadcast and the rest are scored with joins, giving the same results.
"""

import unicodedata
from dataclasses import dataclass, replace
from statistics import NormalDist
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    percentile,
    pmod,
    rint,
    sort_array,
    sqrt,
    stddev,
    struct,
    xxhash64,
    zip_with,
)

from playledger.llm.arrays import Ragged, build_struct_array
from playledger.llm.frames import Workspace, array_literal, lasting, text_column
from playledger.llm.gram_layouts import SYMBOL_BITS
from playledger.llm.kneser_ney import (
    MAX_BROADCAST_ENTRIES,
    PartialModel,
    LanguageModel,
    select_most_frequent,
    count_by_language,
    estimate_kneser_ney,
    ngrams,
    split_by_language,
    with_surprisal,
)
from playledger.llm.tasks import LARGE_BLOCK, with_computed_columns
from playledger.llm.texts import CharacterTable, code_points
from playledger.operators.joins import join_balanced, make_unique_column_name

UNDETERMINED = "und"

PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean, cross_entropy double, n_symbols long"
SCORE_FIELDS = "surprises: array<double>, unscored: array<long>, n_symbols: long, has_letter: boolean"

# One in CALIBRATION_FOLDS texts is held out to calibrate the rejection thresholds.
CALIBRATION_FOLDS = 10
FEWEST_CALIBRATION_TEXTS = 5

# Up to this length, cross-entropy variance is mostly sampling noise, which shrinks with length.
SETTLED_LENGTH = 200

# Anything but a letter or a mark maps to GAP. Letters beyond U+FFFF share the surrogate codes.
GAP, SURROGATES = 1, range(0xD800, 0xE000)


def _char_to_symbol(character: str) -> int:
    if unicodedata.category(character)[0] not in "LM":
        return GAP
    code = ord(character.lower()[0])
    return code if code < 1 << SYMBOL_BITS else SURROGATES[code % len(SURROGATES)]


_symbol_table = CharacterTable(_char_to_symbol, np.uint16)


class RejectionThreshold(NamedTuple):
    """A language's mean cross-entropy (``usual``) and the ``excess`` allowed at text length 1."""

    usual: float = np.inf
    excess: float = 0.0


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier with an interpolated Kneser-Ney model and a rejection threshold per language.

    ``entries`` holds the full models. The broadcast ``models``, sorted by language, are complete
    if ``whole`` is true. Otherwise they are partial models that all cover the same n-grams.
    """

    entries: DataFrame
    models: dict[str, LanguageModel | PartialModel]
    whole: bool
    limits: dict[str, RejectionThreshold]
    order: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        order: int = 4,
        false_reject_rate: float = 0.001,
        capacity: int = MAX_BROADCAST_ENTRIES,
    ) -> Self:
        """Train on the full ``text`` of every document with a non-null ``lang``.

        Rejection thresholds are calibrated on held-out texts so that about ``false_reject_rate``
        of a language's own texts exceed them. A language with too few texts to calibrate rejects
        nothing. The final models are trained on all texts, including duplicates.

        Every n-gram is counted and stored. At most ``capacity`` n-grams per order are broadcast;
        this limit never affects the results.
        """
        texts = documents.select(col("lang").cast("string"), text_column()).dropna()
        held_out = pmod(xxhash64("text"), lit(CALIBRATION_FOLDS)) == 0

        def count_ngrams(df: DataFrame) -> DataFrame:
            counts = count_by_language(
                df, lambda _, batch: _extract_ngrams(batch["text"], order), "gram"
            )
            return workspace.save(counts)

        def fit_uncalibrated(counts: DataFrame) -> Self:
            estimated = lasting(estimate_kneser_ney(counts, order, workspace))
            vocab_size = 1 << SYMBOL_BITS
            lang_df = estimated.where("n = 1").select("lang").distinct()
            uniform = lang_df.selectExpr(
                "lang", "0 AS n", "0L AS gram", f"1 / {vocab_size} AS share"
            )
            entries = estimated.unionByName(uniform, True)

            fits_broadcast = estimated.count() <= order * capacity
            if fits_broadcast:
                tables = split_by_language(estimated.drop("rarity").toArrow()).items()
                models = {
                    lang: LanguageModel(table, order, vocab_size)
                    for lang, table in tables
                }
            else:
                languages = sorted(lang for (lang,) in lang_df.collect())
                frequent = select_most_frequent(
                    estimated.where(f"n = {order}"), capacity // len(languages)
                )
                scored = _surprisal_by_language(
                    frequent, languages, entries, order, workspace
                ).toArrow()
                models = {
                    lang: PartialModel(scored.filter(pc.field("lang") == lang))
                    for lang in languages
                }
            return cls(entries, models, fits_broadcast, {}, order)

        with Workspace(documents.sparkSession) as workspace:
            train = count_ngrams(texts.where(~held_out))
            holdout = count_ngrams(texts.where(held_out))
            thresholds = fit_uncalibrated(train).calibrate(
                texts.where(held_out), false_reject_rate
            )
            totals = (
                train.union(holdout)
                .groupBy("lang", "gram")
                .agg(F.sum("count").alias("count"))
            )
            return replace(fit_uncalibrated(workspace.save(totals)), limits=thresholds)

    def calibrate(
        self, texts: DataFrame, false_reject_rate: float
    ) -> dict[str, RejectionThreshold]:
        """Compute per-language rejection thresholds from correctly classified held-out ``texts``.

        The excess is the larger of the empirical and normal quantiles, as small samples lack tails.
        """
        predictions = lasting(self.identify(texts).drop("text"))
        correct = predictions.where("lang_pred = lang AND cross_entropy IS NOT NULL")
        weight = least("n_symbols", lit(SETTLED_LENGTH))
        entropy = col("cross_entropy")
        means = correct.groupBy("lang").agg(
            (F.sum(weight * entropy) / F.sum(weight)).alias("usual")
        )
        # Round so that the exact quantile only needs a small histogram.
        excess = rint((entropy - col("usual")) * sqrt(weight) * 1_000) / 1_000
        normal_quantile = NormalDist().inv_cdf(1 - false_reject_rate) * stddev(excess)
        max_excess = greatest(
            percentile(excess, 1 - false_reject_rate), normal_quantile
        )
        by_language = join_balanced(correct, means, "lang").groupBy("lang")
        stats = by_language.agg(F.min("usual"), max_excess, count("*")).collect()
        return {
            lang: RejectionThreshold(*params)
            for lang, *params, n in stats
            if n >= FEWEST_CALIBRATION_TEXTS
        }

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score``, ``rejected``, ``cross_entropy`` and ``n_symbols``.

        Predict the language with the lowest per-symbol cross-entropy over the full text, breaking
        ties by name. The prediction is ``rejected`` if it exceeds that language's threshold, e.g.
        for a language not seen in training. The score (0 to 1) is confidence relative to the rest.

        Null texts, texts without letters, and all texts if no language was trained are labeled
        "und" and rejected, with a score of 0 and null cross-entropy. Rows are scored independently.
        """
        broadcast = documents.sparkSession.sparkContext.broadcast(
            (self.models, self.order)
        )
        thresholds = {
            lang: self.limits.get(lang, RejectionThreshold()) for lang in self.models
        }
        if self.whole:
            return with_computed_columns(
                documents,
                lambda batch: _predict_language(
                    thresholds, _score_texts(*broadcast.value, batch)
                ),
                PREDICTION_SCHEMA,
                [text_column()],
                LARGE_BLOCK,
            )

        id_col, partial_col, joined_col = (
            make_unique_column_name(stem, documents)
            for stem in ("row", "so_far", "joined")
        )
        scored = with_computed_columns(
            documents,
            lambda batch: {partial_col: _score_texts(*broadcast.value, batch)},
            f"{partial_col} struct<{SCORE_FIELDS}>",
            [text_column()],
            LARGE_BLOCK,
        )
        scored = lasting(scored.withColumn(id_col, monotonically_increasing_id()))
        unscored = scored.select(
            id_col, explode(f"{partial_col}.unscored").alias("gram")
        )
        scored = scored.join(
            self._score_by_joins(unscored, id_col).toDF(id_col, joined_col),
            id_col,
            "left",
        )
        partial_sums = col(f"{partial_col}.surprises")
        sums = coalesce(
            zip_with(partial_sums, joined_col, lambda x, y: x + y), partial_sums
        )
        stats = (
            col(partial_col)
            .withField("surprises", sums)
            .dropFields("unscored")
            .alias("all")
        )
        predictions = with_computed_columns(
            scored,
            lambda batch: _predict_language(thresholds, batch["all"]),
            PREDICTION_SCHEMA,
            [stats],
        )
        return predictions.drop(id_col, partial_col, joined_col)

    def _score_by_joins(self, grams: DataFrame, id_col: str) -> DataFrame:
        """Sum the surprisal of ``grams`` by ``id_col`` into an array with a total per language."""
        languages = list(self.models)
        sorted_by_lang = sort_array(collect_list(struct("lang", "surprise")))[
            "surprise"
        ]
        sums = array(*(F.sum(col("surprises")[i]) for i in range(len(languages))))
        with Workspace(grams.sparkSession) as workspace:
            scored = _surprisal_by_language(
                grams, languages, self.entries, self.order, workspace
            )
            per_gram = workspace.save(
                scored.groupBy("gram").agg(sorted_by_lang.alias("surprises"))
            )
            joined = join_balanced(grams, per_gram, "gram")
            return lasting(joined.groupBy(id_col).agg(sums.alias("surprises")))


def _surprisal_by_language(
    grams: DataFrame,
    languages: list[str],
    entries: DataFrame,
    order: int,
    workspace: Workspace,
) -> DataFrame:
    """Compute the surprisal of each distinct ``gram`` in each of the given ``languages``."""
    distinct = workspace.save(grams.select("gram").distinct())
    pairs = distinct.select(
        explode(array_literal(languages, "string")).alias("lang"), "gram"
    )
    return with_surprisal(pairs, entries, order, workspace)


def _score_texts(
    models: dict[str, LanguageModel | PartialModel], order: int, batch: pa.RecordBatch
) -> pa.StructArray:
    """Sum each text's surprisal per model, returning n-grams the models lack as ``unscored``."""
    grams = _extract_ngrams(batch["text"], order)
    encoded = pa.array(grams.values).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    gram_ids = encoded.indices.to_numpy().astype(np.int64)
    sums = np.zeros((len(batch), len(models)))
    missing = np.zeros(len(distinct), bool)
    for i, model in enumerate(models.values()):
        surprisals = model.surprise(distinct)
        missing = np.isnan(surprisals)
        sums[:, i] = grams.sums(
            np.where(missing, 0.0, surprisals).take(gram_ids), np.float64
        )
    unscored = Ragged(grams.values.view(np.int64), grams.bounds).where(
        missing.take(gram_ids)
    )
    return build_struct_array(
        surprises=Ragged.with_lengths(
            sums.ravel(), np.full(len(batch), len(models))
        ).to_lists(),
        unscored=unscored.to_lists(),
        n_symbols=grams.lengths,
        has_letter=pc.match_substring_regex(batch["text"], r"\p{L}").fill_null(False),
    )


def _predict_language(
    thresholds: dict[str, RejectionThreshold], stats: pa.StructArray
) -> dict:
    n_symbols = stats.field("n_symbols").to_numpy()
    lengths = np.maximum(n_symbols, 1)
    languages = list(thresholds) or [UNDETERMINED]
    entropies = np.zeros((1, len(stats)))
    if thresholds:
        sums = Ragged.of_lists(stats.field("surprises")).values
        entropies = sums.reshape(len(stats), len(thresholds)).T / lengths

    best = entropies.argmin(axis=0)
    min_entropy = entropies.min(axis=0)
    # Adjacent characters are not independent, so evidence grows sublinearly with length.
    scores = 1 / np.exp((min_entropy - entropies) * np.sqrt(lengths)).sum(axis=0)
    mean, excess = np.array(
        [thresholds.get(lang, RejectionThreshold()) for lang in languages]
    )[best].T
    exceeds_threshold = min_entropy > mean + excess / np.sqrt(
        np.minimum(lengths, SETTLED_LENGTH)
    )

    undetermined = ~stats.field("has_letter").to_numpy(zero_copy_only=False) | (
        not thresholds
    )
    return {
        "lang_pred": pc.if_else(
            undetermined, UNDETERMINED, pa.array(languages).take(best)
        ),
        "score": np.where(undetermined, 0.0, scores),
        "rejected": undetermined | exceeds_threshold,
        "cross_entropy": pa.array(min_entropy, mask=undetermined),
        "n_symbols": n_symbols,
    }


def _extract_ngrams(texts: pa.Array, order: int) -> Ragged:
    """Extract n-grams of lowercase letters and marks, collapsing other runs into one ``GAP``."""
    symbols = _symbol_table(code_points(Ragged.of_bytes(texts)))
    is_gap = symbols.values == GAP
    is_repeated_gap = is_gap & np.roll(is_gap, 1)
    is_repeated_gap[symbols.bounds[:-1][symbols.lengths > 0]] = False
    return ngrams(symbols.where(~is_repeated_gap), order)
