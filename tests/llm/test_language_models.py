"""Test Kneser-Ney models against the textbook formulas, plus language ID and quality filtering."""

import random
from collections import Counter

import numpy as np
import pytest

from playledger.llm import parcels, queries
from playledger.llm.arrays import Ragged
from playledger.llm.frames import Workspace
from playledger.llm.gram_layouts import WIDE
from playledger.llm.hashing import GOLDEN
from playledger.llm.kneser_ney import (
    LanguageModel,
    estimate_kneser_ney,
    ngrams,
    wide_ngrams,
)
from playledger.llm.language_id import LanguageIdentifier
from playledger.llm.quality import MIN_OCCURRENCES, PerplexityModel, evaluate_quality
from playledger.llm.word_counts import estimate_from_texts
from playledger.schemas import LONG, TEXT, build_schema
from tests.llm.brute_force import text_statistics
from tests.llm.corpora import TEXTS, generate_text, read_texts, make_texts_df
from tests.support import make_df, rows, shuffles
from tests.test_scaling import CLUSTER_LIKE_CONF

SYMBOLS, ORDER = 12, 3
SEQUENCES = [
    random.Random(seed).choices(
        range(1, 11), [1 / rank for rank in range(1, 11)], k=seed
    )
    for seed in range(40)
]
ALL_NGRAMS = list(np.ndindex(*[SYMBOLS] * ORDER))
LABELLED = build_schema(TEXTS, lang=TEXT)


def build_reference_model(modified):
    padded = [(0,) * (ORDER - 1) + tuple(sequence) for sequence in SEQUENCES]
    counts = {
        ORDER: Counter(gram for row in padded for gram in zip(row, row[1:], row[2:]))
    }
    for n in range(ORDER - 1, 0, -1):
        counts[n] = Counter(gram[1:] for gram in counts[n + 1])

    def discount(n, count):
        count_of_counts = Counter([1, 2, 3, 4, *counts[n].values()])
        k = min(count, 3)
        base_discount = count_of_counts[1] / (
            count_of_counts[1] + 2 * count_of_counts[2]
        )
        modified_discount = (
            k - (k + 1) * base_discount * count_of_counts[k + 1] / count_of_counts[k]
        )
        return (
            modified_discount if modified and modified_discount > 0 else base_discount
        )

    def probability(gram):
        if not gram:
            return 1 / SYMBOLS
        n = len(gram)
        context_counts = [
            count for other, count in counts[n].items() if other[:-1] == gram[:-1]
        ]
        if not context_counts:
            return probability(gram[1:])
        discounted_count = (
            counts[n][gram] - discount(n, counts[n][gram]) if gram in counts[n] else 0
        )
        backoff_mass = sum(discount(n, count) for count in context_counts)
        return (discounted_count + backoff_mass * probability(gram[1:])) / sum(
            context_counts
        )

    return probability


def fit_spark_model(spark, **options):
    symbols = Ragged.with_lengths(
        np.concatenate(SEQUENCES), np.array(list(map(len, SEQUENCES)))
    )
    counts = [
        ("x", *pair) for pair in Counter(ngrams(symbols, ORDER).values.tolist()).items()
    ]
    counts_df = make_df(
        spark, counts, build_schema(lang=TEXT, gram=LONG, count=LONG)
    ).coalesce(1)
    with Workspace(spark) as workspace:
        entries = estimate_kneser_ney(counts_df, ORDER, workspace, **options).toArrow()
    grams = np.array([a << 32 | b << 16 | c for a, b, c in ALL_NGRAMS], np.uint64)
    return len(entries), np.exp(-LanguageModel(entries, ORDER, SYMBOLS).surprise(grams))


@pytest.mark.parametrize("modified", [False, True])
def test_probabilities_match_reference_model(spark, modified):
    expected = list(map(build_reference_model(modified), ALL_NGRAMS))
    assert fit_spark_model(spark, modified=modified)[1] == pytest.approx(expected)


def test_probabilities_of_64_bit_symbols_match_reference_model(spark):
    hashes = np.concatenate(SEQUENCES).astype(np.uint64) * GOLDEN
    symbols = Ragged.with_lengths(hashes, np.array(list(map(len, SEQUENCES))))
    counts = Counter(WIDE.to_arrow(wide_ngrams(symbols, ORDER).values).to_pylist())
    schema = "lang string, gram binary, count long"
    counts_df = spark.createDataFrame([("x", *pair) for pair in counts.items()], schema)
    with Workspace(spark) as workspace:
        entries = estimate_kneser_ney(
            workspace.save(counts_df), ORDER, workspace, True, layout=WIDE
        ).toArrow()
    model = LanguageModel(entries, ORDER, SYMBOLS, WIDE)
    probabilities = np.exp(-model.surprise(np.array(ALL_NGRAMS, np.uint64) * GOLDEN))
    assert probabilities == pytest.approx(
        list(map(build_reference_model(True), ALL_NGRAMS))
    )


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_multi_pass_bucketed_counting_produces_same_model(spark, monkeypatch, order):
    monkeypatch.setattr(parcels, "FEWEST_WORDS_PER_PASS", 300)
    monkeypatch.setattr(parcels, "WORDS_PER_BUCKET", 150)
    values = np.concatenate(SEQUENCES).astype(np.uint64)
    symbols = Ragged.with_lengths(values, np.array(list(map(len, SEQUENCES))))
    counts = Counter(WIDE.to_arrow(wide_ngrams(symbols, order).values).to_pylist())
    schema = "lang string, gram binary, count long"
    counts_df = spark.createDataFrame([("x", *pair) for pair in counts.items()], schema)
    packed_rows = [("x", text) for text in symbols.to_binary().to_pylist()]
    texts_df = spark.createDataFrame(packed_rows, "lang string, text binary").coalesce(
        2
    )

    def unpack_symbols(_, batch):
        return Ragged.of_bytes(batch["text"], np.uint64)

    with Workspace(spark) as workspace:
        expected = rows(
            estimate_kneser_ney(
                workspace.save(counts_df), order, workspace, True, 4, WIDE
            )
        )
        actual = rows(
            estimate_from_texts(
                texts_df, unpack_symbols, len(values), order, 4, workspace
            )
        )
    assert actual == expected


def test_does_not_shuffle_one_row_per_ngram(spark, monkeypatch):
    # Synthetic corpus: a small vocabulary in random order, so nearly all trigrams are rare.
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)]
    corpus = [(n, " ".join(rng.choices(words, k=1_000)), "en") for n in range(100)]
    documents_df = make_df(spark, corpus, LABELLED).coalesce(2)
    expected = rows(
        PerplexityModel.fit(documents_df).measure(documents_df), "doc_id", "perplexity"
    )

    monkeypatch.setattr(parcels, "FEWEST_WORDS_PER_PASS", 50_000)
    monkeypatch.setattr(parcels, "WORDS_PER_BUCKET", 20_000)
    with shuffles(spark) as stages:
        model = PerplexityModel.fit(documents_df, capacity=30)
        actual = rows(model.measure(documents_df), "doc_id", "perplexity")
    assert not model.whole and np.array(actual) == pytest.approx(
        np.array(expected), rel=1e-9
    )
    assert max(map(sum, stages)) < 10_000


def test_pruned_model_probabilities_sum_to_one(spark):
    num_entries, probabilities = fit_spark_model(spark, modified=True, fewest=8)
    assert 20 < num_entries <= ORDER * 100
    assert probabilities.reshape(-1, SYMBOLS).sum(axis=1) == pytest.approx(1)


def test_language_id_accuracy_on_held_out_documents(spark, medium_data):
    labels_df = queries.read_table(spark, medium_data, "documents").select(
        "doc_id", "lang"
    )
    predictions_pdf = (
        queries.document_languages(spark, medium_data)
        .join(labels_df, "doc_id")
        .toPandas()
    )
    held_out_pdf = predictions_pdf[predictions_pdf.held_out]
    assert len(predictions_pdf) == 1_000 and predictions_pdf.score.between(0, 1).all()
    assert (held_out_pdf.lang == held_out_pdf.lang_pred).mean() > 0.98
    assert held_out_pdf.rejected.mean() < 0.05


def test_unknown_languages_are_rejected_and_texts_without_letters_undetermined(spark):
    rng = random.Random(11)
    labelled_rows = [
        (n, generate_text(rng, 80, lang), lang)
        for n in range(200)
        for lang in ("ka", "lo")
    ]
    incomplete_rows = [(1, generate_text(rng, 80, "ти"), None), (2, None, "empty")]
    identifier = LanguageIdentifier.fit(
        make_df(spark, labelled_rows + incomplete_rows, LABELLED).coalesce(2)
    )
    texts = [
        generate_text(rng, 50, "ka").upper(),
        generate_text(rng, 5, "lo"),
        generate_text(rng, 50, "ти"),
    ]
    unseen_df = make_texts_df(spark, enumerate([*texts, None, "", "1 + 1 = 2"]))
    actual = rows(
        identifier.identify(unseen_df), "doc_id", "lang_pred", "rejected", "score"
    )
    assert [row[1:3] for row in actual[:2]] == [("ka", False), ("lo", False)]
    assert actual[2][1:3] in [("ka", True), ("lo", True)]
    assert [row[1:] for row in actual[3:]] == [("und", True, 0.0)] * 3


@pytest.mark.parametrize("capacity", [2_000, 0])
def test_language_id_is_independent_of_broadcast_capacity(spark, small_data, capacity):
    sample_df = queries.read_table(spark, small_data, "documents").select(
        *LABELLED.names
    )
    edge_cases = [
        (-1, None, "en"),
        (-2, "", None),
        (-3, "1 + 1", None),
        *2 * [(-4, "тико нажи", None)],
    ]
    documents_df = sample_df.union(make_df(spark, edge_cases, LABELLED).coalesce(1))
    columns = "doc_id", "lang_pred", "rejected", "n_symbols", "score", "cross_entropy"
    expected = rows(
        LanguageIdentifier.fit(documents_df).identify(documents_df), *columns
    )

    identifier = LanguageIdentifier.fit(documents_df, capacity=capacity)
    actual = rows(identifier.identify(documents_df), *columns)
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    actual_scores, expected_scores = (
        np.array([row[4:] for row in result], float) for result in (actual, expected)
    )
    assert actual_scores == pytest.approx(expected_scores, rel=1e-9, nan_ok=True)
    assert identifier.limits and not identifier.whole


def test_text_statistics_and_base_quality_rules(spark, odd_folder):
    actual = rows(queries.document_quality(spark, odd_folder))
    texts = sorted(read_texts(odd_folder).items())
    assert [row[:6] for row in actual] == [
        (doc_id, *text_statistics(text)) for doc_id, text in texts
    ]
    for _, n_words, _, _, _, n_repeated, base_failed, is_kept, *_ in actual:
        assert base_failed == (n_words < 50 or 2 * n_repeated > n_words)
        assert not (base_failed and is_kept)


def test_perplexity_has_lower_and_upper_bounds_per_language(spark):
    rng = random.Random(12)

    def make_templated_text(num_phrases):
        nouns = rng.sample([f"n{i}" for i in range(40)], num_phrases)
        return " ".join(f"the {noun} of a{i}x is" for i, noun in enumerate(nouns))

    inliers = [(make_templated_text(30), "formal") for _ in range(100)]
    inliers += [(generate_text(rng, 150), None) for _ in range(100)]
    words = make_templated_text(30).split()
    scrambled = " ".join(rng.sample(words, len(words)))
    listing = " ".join(f"item{i}$" for i in range(500))
    entries = [(scrambled, "formal"), (listing, None), *inliers]
    documents_df = make_df(
        spark, [(n, *entry) for n, entry in enumerate(entries)], LABELLED
    )
    actual = evaluate_quality(documents_df.coalesce(2)).orderBy("doc_id").collect()
    assert (
        actual[0].perplexity > actual[0].highest
        and actual[1].perplexity < actual[1].lowest
    )
    assert [row.kept for row in actual] == [False, False] + [True] * len(inliers)
    assert not any(row.base_failed for row in actual)


@pytest.mark.parametrize(
    "order, capacity, settings",
    [(3, 400, CLUSTER_LIKE_CONF), (4, 0, {})],
    ids=["some", "none"],
)
def test_perplexity_is_independent_of_broadcast_capacity(
    spark, configure, medium_data, order, capacity, settings
):
    sample_df = queries.read_table(spark, medium_data, "documents").select(
        *LABELLED.names
    )
    edge_cases = [
        (None, "a b " * 40, None),
        (-1, None, "en"),
        *2 * [(-2, "c", "en")],
        (-3, "d e", "new"),
    ]
    documents_df = sample_df.union(make_df(spark, edge_cases, LABELLED).coalesce(1))
    columns = "doc_id", "kept", "perplexity"
    expected = rows(
        evaluate_quality(documents_df, PerplexityModel.fit(documents_df, order)),
        *columns,
    )

    configure(settings)
    model = PerplexityModel.fit(documents_df, order, capacity)
    assert not model.whole and bool(model.models) == bool(capacity)
    actual = rows(evaluate_quality(documents_df, model), *columns)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    actual_scores, expected_scores = (
        np.array([row[2] for row in result], float) for result in (actual, expected)
    )
    assert actual_scores == pytest.approx(expected_scores, rel=1e-9, nan_ok=True)
    assert [row[2] is None for row in actual[:5]] == [False, True, False, False, True]


def test_model_size_grows_with_corpus(spark, small_data, medium_data):
    corpora = (
        queries.read_table(spark, data, "documents")
        for data in (small_data, medium_data)
    )
    small_count, medium_count = (
        PerplexityModel.fit(corpus_df).entries.count() for corpus_df in corpora
    )
    assert medium_count > 2 * small_count


def test_vocabulary_includes_repeated_words_regardless_of_relative_frequency(spark):
    # Synthetic corpus: more words than 16-bit IDs can represent, all with the same word shape.
    lines = [[f"w{line}x{position}y" for position in range(100)] for line in range(700)]
    corpus = [
        (n, " ".join(line), "en") for n, line in enumerate(lines * MIN_OCCURRENCES)
    ]
    model = PerplexityModel.fit(make_df(spark, corpus, LABELLED).coalesce(2))
    assert model.entries.where("n = 1").count() == 70_000

    eval_rows = [
        (0, " ".join(lines[-1]), "en"),
        (1, " ".join(reversed(lines[-1])), "en"),
    ]
    original_row, reversed_row = rows(
        model.measure(make_df(spark, eval_rows, LABELLED)), "doc_id", "perplexity"
    )
    assert reversed_row[1] > 100 * original_row[1]


def test_rare_words_share_word_shape_probability(spark):
    corpus = [(n, f"one of the rare{n}", "en") for n in range(81)]
    documents_df = make_df(spark, corpus, LABELLED).coalesce(1)
    scores = PerplexityModel.fit(documents_df).measure(documents_df).first()
    assert scores.adjusted_perplexity == pytest.approx(
        scores.perplexity * 81 ** (1 / 4)
    )


def test_quality_filter_drops_low_quality_and_keeps_clean_documents(spark, medium_data):
    labels_df = queries.read_table(spark, medium_data, "labels")
    quality_pdf = (
        queries.document_quality(spark, medium_data)
        .join(labels_df, "doc_id")
        .toPandas()
    )
    retention_rates = (
        quality_pdf[~quality_pdf.base_failed].groupby("quality").kept.mean()
    )
    assert retention_rates[0] < 0.2 and retention_rates[1] > 0.98
