"""Tests for the pipeline on injected bad records, and for every query and stage on empty and all-null tables."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from courtflow.llm import queries
from courtflow.llm.corpus import resolve_tokenizer_path
from courtflow.llm.workspace import Workspace, limit_arrow_batch_size
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    replace_words,
    with_conflicting_columns,
)
from tests.support.compare import run_in_parallel, to_rows, to_sorted_tuples

QUERIES = (
    queries.exact_dedup,
    queries.jaccard_components,
    queries.sentencepiece_digests,
    queries.language_predictions,
    queries.quality_scores,
    queries.benchmark_contamination,
    queries.license_scan,
    queries.shard_assignments,
    queries.token_store_digests,
    queries.maxent_scores,
)
STAGES = dict(corpus_pipeline.STAGES)
BENCHMARK_TEXT = generate_text(30, 999)


def write_corpus(corpus_dir, rows):
    tables = {
        "documents": pa.Table.from_pylist(
            [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
        ),
        "benchmark": pa.table({"item_id": [1], "text": [BENCHMARK_TEXT]})[: len(rows)],
        "labels": pa.table({"doc_id": [1], "quality": pa.array([1], pa.int32())})[
            : len(rows)
        ],
    }
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def on_null_rows(spark, tmp_path_factory):
    """Collect the output of each query and stage on an empty table and on a table of two all-null rows."""
    corpus_dirs = {
        count: write_corpus(tmp_path_factory.mktemp("nulls"), [()] * count)
        for count in (0, 2)
    }

    def run_step(step, count):
        corpus_dir = corpus_dirs[count]
        if step in STAGES:
            return to_rows(
                STAGES[step](
                    spark,
                    spark.read.parquet(f"{corpus_dir}/documents.parquet"),
                    corpus_dir,
                )
            )
        return to_rows(step(spark, corpus_dir))

    return run_in_parallel(
        run_step,
        [(step, count) for step in (*QUERIES, *STAGES) for count in corpus_dirs],
    )


@pytest.mark.parametrize("count", [0, 2])
@pytest.mark.parametrize("query", QUERIES)
def test_query_preserves_row_count_on_empty_and_all_null_input(
    on_null_rows, query, count
):
    assert len(on_null_rows[query, count].result()) == count


@pytest.mark.parametrize(("stage", "kept"), list(zip(STAGES, (0, 1, 1, 2, 2))))
def test_stage_handles_empty_input_and_duplicate_null_rows(on_null_rows, stage, kept):
    assert [len(on_null_rows[stage, count].result()) for count in (0, 2)] == [0, kept]


@pytest.mark.usefixtures("side_by_side")
def test_near_duplicate_stage_deduplicates_edge_cases_and_preserves_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(100), (500, "A TEXT without an id")])
    )
    deduplicated_rows = to_rows(corpus_pipeline.remove_near_copies(spark, docs, ""))
    dropped_rows = set(to_sorted_tuples(docs)) - set(
        to_sorted_tuples(deduplicated_rows)
    )
    assert {row[:2] for row in dropped_rows} == {
        (105, "a "),
        (None, "a text without an id"),
    }
    assert len(deduplicated_rows) == len(set(to_sorted_tuples(deduplicated_rows)))


@pytest.mark.usefixtures("side_by_side")
def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    languages = list(SYLLABLES)
    clean_texts = {
        doc_id: generate_text(150, doc_id, languages[doc_id % 3])
        for doc_id in range(10, 40)
    }
    bad_rows = [
        (1, "12345 !!!"),
        (2, clean_texts[12].upper()),
        (50, replace_words(clean_texts[15], 70)),
        (
            51,
            f"{generate_text(60, 51)} {replace_words(BENCHMARK_TEXT, 4, 12, 20)} {generate_text(60, 52)}",
        ),
    ]
    rows = [
        (doc_id, text, languages[doc_id % 3]) for doc_id, text in clean_texts.items()
    ]
    corpus_dir = write_corpus(tmp_path, [*rows, *((*row, "north") for row in bad_rows)])
    processor = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    expected = [
        (doc_id, processor.encode(text)) for doc_id, text in clean_texts.items()
    ]
    assert (
        to_sorted_tuples(corpus_pipeline.run(spark, corpus_dir), "doc_id", "ids")
        == expected
    )


def test_workspace_removes_its_tables_even_after_a_failure(spark):
    with pytest.raises(ZeroDivisionError), Workspace(spark, "test") as workspace:
        staged = workspace.stage(spark.range(4), total=F.sum("id"))
        raise ZeroDivisionError
    assert staged.measured == {"total": 6}
    assert not Path(urlparse(staged.path).path).exists()


def test_arrow_batch_size_is_limited_unless_already_configured(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(config_key, "100m")
    for session in (default_session, tuned_session):
        limit_arrow_batch_size(session)
    assert (
        int(default_session.conf.get(config_key)) <= 8 * 2**20
        and tuned_session.conf.get(config_key) == "100m"
    )
