"""Per-stage and end-to-end pipeline tests, plus query checks for empty input and label leakage."""

import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from assaylens.cli import collect_queries
from assaylens.llm import queries
from assaylens.llm.toxicity import INSULTS
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    inject_insults,
    junk,
    prose,
    write_corpus,
)
from tests.support import assert_rows_equal, run_queries_concurrently, to_sorted_tuples

N_CLEAN, N_BAD = 120, 40


def make_labelled_texts():
    """Return clean, low-quality and toxic texts, in that order, with quality and toxicity labels."""
    rng = random.Random(0)
    clean_texts = [prose(rng, rng.randrange(60, 300)) for _ in range(N_CLEAN)]
    junk_texts = [junk(rng, rng.randrange(60, 300)) for _ in range(N_BAD)]
    toxic_texts = [inject_insults(rng, prose(rng, 100), INSULTS) for _ in range(N_BAD)]
    quality_labels = [1] * N_CLEAN + [0] * N_BAD + [1] * N_BAD
    return (
        clean_texts + junk_texts + toxic_texts,
        quality_labels,
        [0] * (N_CLEAN + N_BAD) + [1] * N_BAD,
    )


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    texts, quality_labels, toxic_labels = make_labelled_texts()
    duplicates = [
        *texts[:5],
        *[texts[5]] * 100,
        *(f"{text} Sent from afar." for text in texts[3:9]),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        [*texts, *duplicates, None],
        quality_labels,
        toxic_labels,
    )


def test_pipeline_packs_only_clean_deduplicated_documents(spark, data_dir):
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert to_sorted_tuples(packed_df, "doc_id") == [
        (doc_id,) for doc_id in range(N_CLEAN)
    ]


@pytest.fixture(scope="module")
def odd_docs(spark):
    clean_text = prose(random.Random(1), 100)
    ids = [*range(len(EDGE_CASE_TEXTS)), 99, 99, None]
    docs = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, clean_text, clean_text, "no id"], ids
    )
    colliding_columns = {name: lit("mine") for name in COLLIDING_COLUMN_NAMES}
    return docs.withColumns(
        {"lang": lit(None).cast("string"), "a.b": create_map(), **colliding_columns}
    )


@pytest.fixture(scope="module")
def stage_results(request, spark, data_dir, odd_docs):
    def run_stage(stage):
        output_dfs = (
            stage(spark, docs, data_dir) for docs in (odd_docs, odd_docs.limit(0))
        )
        return [(df.columns, df.collect()) for df in output_dfs]

    return run_queries_concurrently(request, run_stage)


# Row counts per `odd_docs` ID before and after each stage. IDs 0-2 have no words; 99 is duplicated.
INPUT_ROW_COUNTS = {**dict.fromkeys(range(len(EDGE_CASE_TEXTS)), 1), 99: 2, None: 1}
EXPECTED_ROW_COUNTS = {
    corpus_pipeline.keep_good: {0: 0, 1: 0, 2: 0, len(EDGE_CASE_TEXTS) - 1: 1, 99: 2},
    corpus_pipeline.drop_toxic: INPUT_ROW_COUNTS,
    corpus_pipeline.drop_copies: INPUT_ROW_COUNTS | {1: 0, 99: 1},
    corpus_pipeline.drop_near_copies: INPUT_ROW_COUNTS | {99: 1},
    corpus_pipeline.pack: INPUT_ROW_COUNTS,
}


@pytest.mark.parametrize("query", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_edge_cases_column_name_collisions_and_empty_input(
    odd_docs, stage_results, query
):
    (columns, rows), empty_result = stage_results[query].result()
    assert empty_result == (columns, [])
    row_counts = Counter(
        row.doc_id
        for row in rows
        if query is not corpus_pipeline.pack or row.piece == 0
    )
    assert {
        doc_id: row_counts[doc_id] for doc_id in EXPECTED_ROW_COUNTS[query]
    } == EXPECTED_ROW_COUNTS[query]
    if query is not corpus_pipeline.pack:
        input_rows = odd_docs.collect()
        assert columns == odd_docs.columns and all(row in input_rows for row in rows)


@pytest.fixture(scope="module")
def query_results(request, spark, tmp_path_factory):
    empty_dir = write_corpus(tmp_path_factory.mktemp("empty"), [])
    labels = [1, 0, None, 1, 0, 1]
    edge_case_dir = write_corpus(
        tmp_path_factory.mktemp("odd"), EDGE_CASE_TEXTS * 2, labels, labels
    )
    return run_queries_concurrently(
        request,
        lambda query: [query(spark, d).collect() for d in (empty_dir, edge_case_dir)],
    )


@pytest.mark.parametrize("query", collect_queries([queries]).values())
def test_query_handles_edge_case_rows_and_empty_input(query_results, query):
    empty_result, edge_case_result = query_results[query].result()
    assert empty_result == []
    assert {row[0] for row in edge_case_result} == set(range(2 * len(EDGE_CASE_TEXTS)))
    assert all(
        value is not None and value == value
        for row in edge_case_result
        for value in row
    )


@pytest.mark.parametrize(
    "query, fold, n_folds",
    [(queries.quality_scores, 0, 5), (queries.toxicity_scores, 2, 4)],
)
def test_held_out_labels_do_not_affect_scores(
    spark, tmp_path_factory, query, fold, n_folds
):
    texts, *original_labels = make_labelled_texts()
    held_out = [
        zlib.crc32(str(doc_id).encode()) % n_folds == fold
        for doc_id in range(len(texts))
    ]
    flipped_labels = [
        [label ^ flip for label, flip in zip(column, held_out)]
        for column in original_labels
    ]
    original_scores, flipped_scores = (
        query(
            spark, write_corpus(tmp_path_factory.mktemp("corpus"), texts, *labels)
        ).toArrow()
        for labels in (original_labels, flipped_labels)
    )
    assert_rows_equal(original_scores, flipped_scores)
    assert to_sorted_tuples(original_scores, "doc_id", "held_out") == list(
        enumerate(held_out)
    )
