"""Corpus fixtures shared across test modules."""

import pytest

from tests.llm.corpora import (
    ANSWER,
    QUESTION,
    make_document_rows,
    build_edge_case_corpus,
    write_corpus,
)

# Synthetic test URLs.
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://net",
    "http://net/",
    "HTTP://WWW.Example.NET/en/x?y=/de/#z",
    "http://example.net/EN/",
    "http://example.net/en",
    "http://notexample.net/en/",
    "http://example.net:8080/en/",
    "http://example.net./en/",
    "http://É.example.com/de/\n\U0010ffff",
    "http://example.com?next=http://example.com/de/",
    "http://a.org#/fr/",
    "x/y://a..org/fr/",
]


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    corpus = build_edge_case_corpus()
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=make_document_rows(corpus),
        labels=[(doc_id, None, [0, 0, 0, None][doc_id % 4]) for doc_id in corpus],
        benchmark=[
            (10, QUESTION),
            *2 * [(9, QUESTION)],
            (None, ANSWER),
            (1, None),
            (2, "?"),
        ],
        pages=[(page_id, url, None) for page_id, url in enumerate(2 * EDGE_CASE_URLS)],
    )


@pytest.fixture(params=["odd_folder", "small_data"])
def folder(request):
    """Parametrize a test over the edge-case corpus and the smallest sample dataset."""
    return request.getfixturevalue(request.param)
