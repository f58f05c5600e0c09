"""End-to-end tests for the named queries and the corpus pipeline."""

from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from shelfrank.catalog import sql_definition
from shelfrank.llm import queries
from shelfrank.llm.corpus import CORPUS_SCHEMAS
from shelfrank.sources.workspace import materialize
from tests.llm.support import documents, make_edge_case_rows, random_text, split_words
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    sort_rows,
    collect_sorted,
    session_with,
)


@pytest.fixture(scope="module")
def empty_corpus(data_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty-corpus")
    for name in CORPUS_SCHEMAS:
        pq.write_table(
            pq.read_schema(f"{data_dir}/{name}.parquet").empty_table(),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.mark.parametrize("query", [*queries.QUERIES, corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, empty_corpus, run_case, query):
    def check(query) -> None:
        assert collect_sorted(query(spark, empty_corpus)) == []

    run_case(check)


@pytest.mark.parametrize(
    "query", [queries.substring_dedup, queries.embedding_neighbours]
)
def test_queries_match_sql_definitions(spark, data_dir, query):
    connection = duckdb.connect()
    for name in CORPUS_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    result = query(session_with(spark, NO_BROADCAST), data_dir)
    expected = connection.sql(sql_definition(query))
    assert result.columns == expected.columns
    assert_same_rows(collect_sorted(result), expected.fetchall())


def test_each_stage_processes_previous_stage_output(spark):
    footer = "Sign up for our made-up newsletter"
    article = random_text(1, 3000)
    rows = [
        (1, f"{article}\n{footer}", "a"),
        (2, f"{random_text(2, 40)}\n{footer}!", "b"),
        (3, f"{article} with an addition", "a"),
        (4, random_text(4, 40).upper(), "a"),
        *make_edge_case_rows(),
    ]
    docs, results = documents(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES:
        assert not results or docs.columns == CORPUS_SCHEMAS["documents"].names
        docs = materialize(stage(spark, docs, ""), name)
        results[name] = docs.collect()

    def get_ids(stage: str) -> list[int | None]:
        return [doc_id for (doc_id,) in sort_rows(row[:1] for row in results[stage])]

    assert (
        get_ids("quality_rules")
        == get_ids("line_dedup")
        == [None, 1, 2, 3, 1009, 1100, 1100, 1101, 1101]
    )
    assert [
        (row.text, row.n_chars) for row in results["line_dedup"] if row.doc_id == 2
    ] == [(random_text(2, 40), len(random_text(2, 40)))]
    assert get_ids("simhash_near_dedup") == [None, 1, 2, 1009, 1100, 1101, 1101]
    assert get_ids("source_mixing").count(1) == get_ids("source_mixing").count(2) == 2

    processor = SentencePieceProcessor(
        model_file=str(queries.tokenizer_file(queries.PIECE_MODEL_FILE))
    )
    expected = [
        (row.doc_id, processor.encode(row.text, add_eos=True))
        for row in results["source_mixing"]
    ]
    assert sort_rows(
        (row.doc_id, row.ids) for row in results["sentencepiece"]
    ) == sort_rows(expected)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_in_isolation(spark, run_case, name):
    rows = make_edge_case_rows()
    nonblank_ids = [doc_id for doc_id, text in rows if split_words(text)]
    expected_ids = {
        "quality_rules": [None, 1009, 1100, 1100, 1101, 1101],
        "line_dedup": [doc_id for doc_id, _ in rows],
        "simhash_near_dedup": [1000, *range(1004, 1010), 1100, 1101, 1101, None],
        "sentencepiece": [doc_id for doc_id, _ in rows],
    }

    def check(name: str) -> None:
        result = dict(corpus_pipeline.STAGES)[name](spark, documents(spark, rows), "")
        id_counts = Counter(row.doc_id for row in result.collect())
        if name == "source_mixing":
            assert Counter(nonblank_ids) <= id_counts <= Counter(nonblank_ids * 2)
        else:
            assert id_counts == Counter(expected_ids[name])

    run_case(check)
