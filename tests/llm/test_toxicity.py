"""Test the toxicity classifier on held-out documents. The insults are synthetic."""

import random
import tracemalloc
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from playledger.llm import queries
from playledger.llm.toxicity import ToxicityModel, count_ngrams
from tests.llm.corpora import (
    INSULTS,
    SCHEMAS,
    make_document_rows,
    generate_text,
    make_texts_df,
    write_corpus,
)
from tests.support import make_df, rows


def test_recall_and_false_positive_rate_on_held_out_documents(spark, large_data):
    labels_df = queries.read_table(spark, large_data, "labels")
    scored_pdf = (
        queries.toxicity_scores(spark, large_data)
        .join(labels_df, "doc_id", "left")
        .toPandas()
    )
    assert len(scored_pdf) == 10_000 and scored_pdf.score.between(0, 1).all()
    assert (scored_pdf.predicted == (scored_pdf.score >= 0.7)).all()
    positive_rates = scored_pdf[scored_pdf.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.85


def test_predictions_are_independent_of_held_out_labels_and_text_length(
    spark, tmp_path
):
    rng = random.Random(13)

    def make_text(num_paragraphs, is_toxic):
        endings = rng.choices(INSULTS if is_toxic else [""], k=num_paragraphs)
        return " ".join(generate_text(rng, 40) + ending for ending in endings)

    true_labels = {doc_id: int(doc_id % 5 == 0) for doc_id in range(402)}
    corpus = {
        doc_id: (make_text(3 if doc_id < 400 else 1_000, label), None)
        for doc_id, label in true_labels.items()
    }
    held_out = {doc_id: crc32(str(doc_id).encode()) % 3 == 1 for doc_id in true_labels}
    corrupted_labels = [
        (doc_id, None, true_labels[doc_id] ^ held_out[doc_id]) for doc_id in range(400)
    ]
    folder = write_corpus(
        tmp_path, documents=make_document_rows(corpus), labels=corrupted_labels
    )
    actual = rows(
        queries.toxicity_scores(spark, folder), "doc_id", "held_out", "predicted"
    )
    assert actual == [
        (doc_id, held_out[doc_id], label) for doc_id, label in true_labels.items()
    ]


def test_single_class_model_predicts_smoothed_prior(spark):
    documents_df = make_texts_df(
        spark, [(1, "kind words"), (1, "kind words"), (2, None), (None, "")]
    )
    labels = [
        (1, None, 0),
        (1, None, 0),
        (2, None, 0),
        (None, None, 1),
        (2, 1, None),
        (9, None, 1),
    ]
    model = ToxicityModel.fit(documents_df, make_df(spark, labels, SCHEMAS["labels"]))
    assert rows(model.score(documents_df), "score") == [(pytest.approx(1 / 4),)] * 4


def test_counts_all_ngrams_of_large_document_within_memory_limit():
    text = generate_text(random.Random(16), 2_000) * 150 + INSULTS[0]
    tracemalloc.start()
    try:
        single_row_counts = count_ngrams(
            pa.record_batch({"text": [text], "toxic": [1]})
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    multi_row_counts = count_ngrams(
        pa.record_batch({"text": ["", text], "toxic": [0, 1]})
    )
    np.testing.assert_equal(single_row_counts, multi_row_counts)
    assert peak_bytes < 20 * len(text)
