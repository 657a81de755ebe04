"""Tests for the maximum-entropy model: exact counts, normalized probabilities and improved held-out scores."""

import math
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.serializers import CloudPickleSerializer

from courtflow.llm import lm_scoring
from courtflow.llm.kernels.maxent import (
    NUM_LEAVES,
    BRANCHING_FACTOR,
    HierarchicalSoftmax,
    TokenFeatures,
    featurize_words,
)
from courtflow.llm.kernels.splitting import words_and_ends
from courtflow.llm.lm_scoring import train_maxent
from courtflow.llm.queries import maxent_scores
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, to_rows, to_sorted_tuples
from tests.support.tables import read_rows

UNIGRAM_COLUMNS = ("doc_id", "n_tokens", "n_known", "base_score")


def tokenize(text):
    return [*split_words(text), ""]


def unigram_scores(train_rows, rows):
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = math.fsum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        yield dict(
            zip(
                UNIGRAM_COLUMNS,
                (doc_id, len(token_counts), sum(map(bool, token_counts)), score),
            )
        )


def test_leaf_probabilities_sum_to_one_in_any_context():
    rng = np.random.default_rng(1)
    softmax = HierarchicalSoftmax(
        rng.integers(1, 50, NUM_LEAVES).astype(float),
        rng.normal(0, 4, (64, BRANCHING_FACTOR)).astype("f4"),
    )
    for context in rng.integers(0, 2**31, (5, 4, 1), np.int32):
        leaf_features = TokenFeatures(
            np.arange(NUM_LEAVES), np.repeat(context, NUM_LEAVES, axis=1)
        )
        assert np.exp(softmax.log_probabilities(leaf_features)).sum() == pytest.approx(
            1, rel=1e-5
        )


@pytest.mark.usefixtures("side_by_side")
def test_batch_scores_match_per_document_scores_on_edge_cases(spark):
    train_rows = [
        *make_edge_case_rows(100),
        *((doc_id, generate_text(50, doc_id)) for doc_id in range(20)),
    ]
    rows = [*train_rows, (50, generate_text(30, 1, "east"))]
    model = train_maxent(
        with_conflicting_columns(documents(spark, train_rows)), table_bits=10
    )
    counts = {bytes(word).decode(): count for word, count in model.vocabulary.collect()}
    assert (
        model.leaf_mass.sum()
        == model.train_tokens + model.distinct_tokens + NUM_LEAVES // 2
    )

    def score_document(text):
        features = featurize_words(
            *words_and_ends(pa.array([text], pa.string())), model.common_words
        )
        within_leaf_probs = (
            np.array([counts.get(token, 0) + 1 for token in tokenize(text)])
            / model.leaf_mass[features.leaves]
        )
        return (
            HierarchicalSoftmax(model.leaf_mass, model.weights).log_probabilities(
                features
            )
            + np.log(within_leaf_probs)
        ).sum() / np.log(10)

    expected = [
        row | {"score": score_document(text)}
        for row, (_, text) in zip(unigram_scores(train_rows, rows), rows)
    ]
    assert_same_rows(
        model.score(with_conflicting_columns(documents(spark, rows))),
        expected,
        tolerance=1e-5,
    )


def test_distributed_training_learns_skip_gram_dependency(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "_FEWEST_TASK_TOKENS", 1000)
    monkeypatch.setattr(lm_scoring, "_FAN_IN", 2)
    rng = random.Random(1)

    def generate_bracket_text(shift):
        kinds = rng.choices(range(4), k=50)
        return " ".join(
            f"open{kind} filler{rng.randrange(10**6)} close{(kind + shift) % 4}"
            for kind in kinds
        )

    train_df = documents(
        spark,
        [(doc_id, generate_bracket_text(0)) for doc_id in range(600)],
        partitions=4,
    )
    model = train_maxent(train_df, table_bits=14)
    matched, mismatched = to_sorted_tuples(
        model.score(
            documents(
                spark, [(1, generate_bracket_text(0)), (2, generate_bracket_text(1))]
            )
        )
    )
    assert matched[-1] > matched[-2] + 50 and matched[-1] > mismatched[-1] + 50


def test_weight_table_grows_with_training_token_count(spark):
    def count_weight_rows(num_docs):
        return len(
            train_maxent(
                spark.range(num_docs).selectExpr(
                    "id AS doc_id", "repeat('a ', 999) AS text"
                )
            ).weights
        )

    assert (count_weight_rows(0), count_weight_rows(9000)) == (2**17, 2**18)


def test_weights_are_not_pickled_in_closures_or_copied_for_parameter_mixing(
    spark, monkeypatch
):
    pickle_sizes = []
    original_dumps = CloudPickleSerializer.dumps

    def spy_dumps(serializer, function):
        pickled = original_dumps(serializer, function)
        pickle_sizes.append(len(pickled))
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", spy_dumps)
    docs = documents(
        spark, [(doc_id, generate_text(50, doc_id)) for doc_id in range(20)]
    )
    tracemalloc.start()
    try:
        model = train_maxent(docs, table_bits=18)
        assert len(model.score(docs).collect()) == 20
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert max(pickle_sizes) < model.weights.nbytes / 100
    assert peak_bytes < 3 * model.weights.nbytes


def test_large_blocks_are_tokenized_in_slices_with_exact_counts(spark, monkeypatch):
    def split_with_size_limit(texts):
        if texts.nbytes > 2 * 2**20:
            raise MemoryError(f"{texts.nbytes} bytes were split at once.")
        return words_and_ends(texts)

    rows = [
        (doc_id, f"word{doc_id} Word{doc_id % 7} " * 1000 if doc_id % 50 else None)
        for doc_id in range(300)
    ]
    docs = documents(spark, rows, partitions=1)
    monkeypatch.setattr(lm_scoring, "words_and_ends", split_with_size_limit)
    scores_df = train_maxent(docs, table_bits=10, phases=1).score(docs)
    assert_same_rows(
        scores_df.select(*UNIGRAM_COLUMNS), list(unigram_scores(rows, rows))
    )


@pytest.mark.usefixtures("side_by_side")
def test_query_counts_exactly_and_beats_unigram_baseline_on_held_out_texts(
    spark, season_dir
):
    rows = to_sorted_tuples(read_rows(season_dir, "documents"), "doc_id", "text")
    train_rows = [
        (doc_id, text)
        for doc_id, text in rows
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    actual = to_rows(maxent_scores(spark, season_dir))
    assert_same_rows(
        [{name: row[name] for name in UNIGRAM_COLUMNS} for row in actual],
        list(unigram_scores(train_rows, rows)),
    )
    assert {row["train_tokens"] for row in actual} == {
        sum(row["n_tokens"] for row in actual if not row["held_out"])
    }
    held_out = [row for row in actual if row["held_out"]]
    assert sum(row["score"] for row in held_out) > 0.95 * sum(
        row["base_score"] for row in held_out
    )
