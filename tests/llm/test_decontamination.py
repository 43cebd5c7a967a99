"""Compare automaton-based benchmark matching with a brute-force lookup of every n-gram window."""

import random

import pytest

from playledger.llm import queries
from playledger.llm.decontamination import drop_contaminated, mark_contamination
from playledger.schemas import TEXT, build_schema
from tests.llm.brute_force import find_contamination, sha256
from tests.llm.corpora import ANSWER, QUESTION, SCHEMAS, read_texts, make_texts_df
from tests.support import make_df, rows


def test_benchmark_contamination_matches_brute_force(spark, folder):
    items = rows(queries.read_table(spark, folder, "benchmark"))
    expected = [
        (doc_id, n_words, n_hit, len(item_ids), sha256(",".join(item_ids)), n_hit > 0)
        for doc_id, n_words, n_hit, _, item_ids in find_contamination(
            read_texts(folder), items
        )
    ]
    assert rows(queries.benchmark_contamination(spark, folder)) == expected
    assert any(contaminated for *_, contaminated in expected)


@pytest.mark.parametrize("windows_per_scan", [1_000, 30])
def test_reports_offsets_of_overlapping_and_nested_windows(spark, windows_per_scan):
    rng = random.Random(3)

    def make_random_text(num_words):
        words = rng.choices(["a", "A", "é", "É", "b7", "😀"], k=num_words)
        return "".join(rng.choice([" ", "_", ", ", "\n"]) + word for word in words)

    items = [
        (rng.choice([None, *range(12)]), make_random_text(rng.randint(2, 9)))
        for _ in range(30)
    ]
    texts = {
        doc_id: make_random_text(rng.choice([0, 1, 3, 8, 150])) for doc_id in range(120)
    }
    marked_df = mark_contamination(
        make_texts_df(spark, texts.items()).coalesce(2),
        make_df(spark, items, SCHEMAS["benchmark"]),
        window=5,
        windows_per_scan=windows_per_scan,
    )
    actual = rows(marked_df, "doc_id", "n_words", "n_hit", "hit_spans", "item_ids")
    assert actual == find_contamination(texts, items, width=5)


def test_windows_do_not_span_benchmark_columns_or_documents(spark):
    item = ("q1", QUESTION, ANSWER)
    benchmark_df = make_df(
        spark, [item], build_schema(item_id=TEXT, question=TEXT, answer=TEXT)
    )
    texts = [
        "rises first and in which season does it set? Pale",
        "Orrin",
        "pale; ORRIN",
        QUESTION,
    ]
    documents_df = make_texts_df(spark, enumerate(texts)).coalesce(1)
    clean_df = drop_contaminated(documents_df, benchmark_df, ["question", "answer"])
    assert rows(clean_df) == list(enumerate(texts[:2]))
