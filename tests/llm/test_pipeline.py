"""Test the pipeline on injected defects and all operators on dirty tables, using synthetic text."""

import random

import pytest
from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from playledger.llm import queries
from tests.llm.corpora import (
    INSULTS,
    QUESTION,
    SCHEMAS,
    make_document_rows,
    replace_random_words,
    generate_text,
    read_texts,
    write_corpus,
)
from tests.support import make_df, rows

QUERIES = [
    queries.url_verdicts,
    queries.token_round_trip,
    queries.benchmark_contamination,
    queries.substring_dedup,
    queries.document_languages,
    queries.document_quality,
    queries.toxicity_scores,
    queries.document_shards,
    queries.near_duplicates,
    queries.suffix_dedup,
]

# Output and intermediate column names used by the operators, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = """
    _findings _key _piece _salt _score bucket component_id contaminated count document held_out
    host kept kept_text n_words removed_spans row rule score shard size start token_ids toxic
    verdict a.b `c`
""".split()


def with_conflicting_columns(df):
    extra_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(extra_columns, create_map(lit(1), lit("x"))))


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("no_corpus"))


@pytest.fixture(scope="module")
def awkward_folder(spark, tmp_path_factory):
    """Write tables with conflicting column names, duplicated rows and nulls in each base column."""
    folder = tmp_path_factory.mktemp("awkward_corpus")
    complete_rows = {
        "documents": (1, generate_text(random.Random(14), 70), "ka", "web", 3),
        "labels": (1, 1, 0),
        "benchmark": (1, QUESTION),
        "pages": (1, "http://example.net/", "<p>"),
    }
    for name, row in complete_rows.items():
        rows_with_nulls = [
            (i + 1, *row[1:i], None, *row[i + 1 :]) for i in range(1, len(row))
        ]
        df = make_df(
            spark, 2 * [row, (None, *row[1:]), *rows_with_nulls], SCHEMAS[name]
        ).coalesce(1)
        with_conflicting_columns(df).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []


@pytest.mark.parametrize("query", QUERIES)
def test_queries_handle_nulls_duplicates_and_conflicting_columns(
    spark, awkward_folder, query
):
    result_df = query(spark, awkward_folder)
    assert len(rows(result_df)) == {
        queries.url_verdicts: 8,
        queries.near_duplicates: 5,
    }.get(query, 12)
    assert not any(dtype.startswith("map") for _, dtype in result_df.dtypes)


def test_filter_stages_preserve_schema_with_conflicting_columns(spark, awkward_folder):
    documents_df = queries.read_table(spark, awkward_folder, "documents")
    stages = [stage for _, stage in corpus_pipeline.STAGES]
    *filtered_dfs, tokens_df = (
        stage(spark, documents_df, awkward_folder) for stage in stages
    )
    assert [df.dtypes for df in filtered_dfs] == [documents_df.dtypes] * 4
    assert [len(df.collect()) for df in (*filtered_dfs, tokens_df)] == [
        12,
        4,
        6,
        12,
        12,
    ]


def test_pipeline_removes_injected_defects_and_preserves_clean_documents(
    spark, tmp_path
):
    rng = random.Random(15)
    clean = {doc_id: generate_text(rng, 120, "lo") for doc_id in range(100, 250)} | {
        250: "",
        251: None,
    }
    toxic = {
        doc_id: " ".join(generate_text(rng, 40, "lo") + insult for insult in INSULTS)
        for doc_id in range(40)
    }
    unique_prefix = f"{generate_text(rng, 100, 'lo')}#"
    injected = {
        300: clean[100],
        301: replace_random_words(rng, clean[101], 1),
        302: unique_prefix + clean[102][:400],
        303: generate_text(rng, 100, "lo") + QUESTION,
    }
    corpus = {
        doc_id: (text, "lo") for doc_id, text in (clean | toxic | injected).items()
    }
    folder = write_corpus(
        tmp_path,
        documents=make_document_rows(corpus),
        labels=[(doc_id, 1, int(doc_id in toxic)) for doc_id in range(10, 200)],
        benchmark=[(1, QUESTION)],
    )
    decoded_df = queries.load_default_codec(spark).decode(
        corpus_pipeline.run(spark, folder)
    )
    expected_texts = clean | {251: "", 302: unique_prefix}
    expected = [(doc_id, text, len(text)) for doc_id, text in expected_texts.items()]
    assert rows(decoded_df, "doc_id", "decoded_text", "n_chars") == expected


def test_interrupted_build_resumes_after_last_completed_stage(
    spark, small_data, empty_folder, tmp_path, monkeypatch
):
    started_stages = []

    def make_filter_stage(condition):
        def stage(_spark, documents_df, _folder):
            started_stages.append(condition)
            return documents_df.where(condition)

        return stage

    def build(folder, first_condition, second_condition):
        stages = [
            ("first", make_filter_stage(first_condition)),
            ("second", make_filter_stage(second_condition)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.build(spark, folder, str(tmp_path))

    even = "doc_id % 2 = 0"
    multiple_of_3 = "doc_id % 3 = 0"
    failing = "boolean(raise_error('stopped'))"
    with pytest.raises(Exception, match="stopped"):
        build(small_data, even, failing)
    assert sorted(entry.name for entry in tmp_path.iterdir()) == ["_input", "first"]

    ids = read_texts(small_data)
    counts = {
        "first": sum(n % 2 == 0 for n in ids),
        "second": sum(n % 6 == 0 for n in ids),
    }
    assert (
        build(small_data, even, multiple_of_3)
        == build(small_data, even, multiple_of_3)
        == counts
    )
    assert started_stages == [even, failing, multiple_of_3]
    with pytest.raises(ValueError, match="new folder"):
        build(empty_folder, even, multiple_of_3)
