"""Tests that encoding deduplicated chunks matches the sentencepiece library's output on full texts."""

import hashlib
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from courtflow.llm.chunk_table import ChunkedCorpus
from courtflow.llm.corpus import resolve_tokenizer_path
from courtflow.llm.kernels.splitting import words_and_ends
from courtflow.llm.queries import PIECE_MODEL, sentencepiece_digests
from courtflow.llm.sentence_pieces import decode_pieces, encode_pieces
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.plans import get_physical_plan, find_shuffles
from tests.support.tables import read_rows


def reference_tokenizer():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))


@pytest.mark.usefixtures("side_by_side")
def test_ids_and_decoded_texts_match_reference_tokenizer(spark):
    rng = random.Random(1)
    processor = reference_tokenizer()
    random_texts = [
        "".join(rng.choices("ab  ▁\n\r.с1", k=rng.randint(1, 25))) for _ in range(1500)
    ]
    rows = [
        *make_edge_case_rows(10_000),
        *enumerate(random_texts),
        (-1, " " * 40 + "indented" + " " * 40),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    expected = [
        {"doc_id": doc_id, "ids": processor.encode(text or "")} for doc_id, text in rows
    ]
    expected = [
        row | {"decoded": processor.decode(row["ids"]) or ""} for row in expected
    ]
    assert_same_rows(
        encode_pieces(
            docs,
            resolve_tokenizer_path(PIECE_MODEL),
            round_trip=True,
            block_bytes=20_000,
        ),
        expected,
    )


@pytest.mark.usefixtures("side_by_side")
def test_decodes_arbitrary_id_sequences(spark):
    id_sequences = [None, [], [1, 264, 0, 2], [200, 200, 264], [28705, 264]]
    ids_df = spark.createDataFrame(
        list(enumerate(id_sequences)), "place int, ids array<int>"
    )
    decoded_df = ids_df.select(
        "place",
        decode_pieces(F.col("ids"), resolve_tokenizer_path(PIECE_MODEL)).alias("text"),
    )
    assert to_sorted_tuples(decoded_df) == [
        (index, reference_tokenizer().decode(ids) if ids else "")
        for index, ids in enumerate(id_sequences)
    ]


@pytest.mark.usefixtures("side_by_side")
def test_each_distinct_chunk_is_computed_once_and_positions_are_not_shuffled(spark):
    rows = [(doc_id, generate_text(200, doc_id)) for doc_id in range(30)]
    chunk_counter = spark.sparkContext.accumulator(0)

    def count_chunks(chunks):
        chunk_counter.add(len(chunks))
        return chunks

    corpus = ChunkedCorpus(documents(spark, rows), words_and_ends, block_bytes=10_000)
    comparison_df = corpus.join_back(
        corpus.compute(count_chunks),
        lambda block: pa.table({"agree": [block.values == block.chunks]}),
        "agree boolean",
    )
    assert not any(
        "codes" in shuffle
        for shuffle in find_shuffles(get_physical_plan(comparison_df))
    )
    assert set(to_sorted_tuples(comparison_df)) == {(True,)}
    assert chunk_counter.value == len(
        {word for _, text in rows for word in [*split_words(text), ""]}
    )


@pytest.mark.usefixtures("side_by_side")
def test_query_matches_reference_on_full_table(spark, season_dir):
    processor, expected = reference_tokenizer(), []
    for row in read_rows(season_dir, "documents"):
        ids = processor.encode(row["text"])
        digest_inputs = ",".join(map(str, ids)), processor.decode(ids)
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in digest_inputs),
            )
        )
    assert to_sorted_tuples(sentencepiece_digests(spark, season_dir)) == sorted(
        expected
    )
