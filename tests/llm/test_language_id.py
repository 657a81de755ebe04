"""Tests for the forward algorithm against brute-force segmentation, and for predictions on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtflow.llm.kernels.lattice import Lattice, PieceTrie
from courtflow.llm.language_id import (
    LanguageModel,
    filter_by_language_score,
    train_language_model,
)
from courtflow.llm.queries import FOREIGN_ODDS, language_predictions
from tests.llm.texts import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import to_rows, to_sorted_tuples
from tests.support.tables import read_rows

PIECES = [bytes([byte]) for byte in range(256)] + [
    b"ab",
    b"ba",
    b"aba",
    b" a",
    b" abb",
    b"bbbb",
    b"sk",
    b"ma",
]
TRIE = PieceTrie(PIECES)
PROBABILITIES = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)), size=2)


def segmentations(text: bytes):
    if not text:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if text.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(text[len(piece) :]))


@given(st.lists(st.text("ab é", max_size=9), min_size=1, max_size=4))
def test_likelihood_sums_over_all_segmentations_of_full_text(texts):
    model = LanguageModel(("one", "two"), np.zeros(2), np.log(PROBABILITIES), TRIE)
    expected = [
        [
            sum(
                piece_probs[piece_ids].prod()
                for piece_ids in segmentations(f" {text}".encode())
            )
            for text in texts
        ]
        for piece_probs in PROBABILITIES
    ]
    assert model.log_likelihoods(pa.array(texts)) == pytest.approx(np.log(expected))


@given(st.lists(st.text("ab ", min_size=1, max_size=8), min_size=1, max_size=4))
def test_expected_counts_weight_each_segmentation_by_its_posterior(chunks):
    weights = np.arange(1, len(chunks) + 1)
    expected = np.zeros(len(PIECES))
    for chunk, weight in zip(chunks, weights):
        chunk_segmentations = list(segmentations(chunk.encode()))
        total = sum(
            PROBABILITIES[0][piece_ids].prod() for piece_ids in chunk_segmentations
        )
        for piece_ids in chunk_segmentations:
            np.add.at(
                expected, piece_ids, weight * PROBABILITIES[0][piece_ids].prod() / total
            )
    assert Lattice(pa.array(chunks), TRIE).expected_counts(
        np.log(PROBABILITIES[0]), weights
    ) == pytest.approx(expected)


@pytest.mark.usefixtures("side_by_side")
def test_predicts_language_of_unseen_texts_and_edge_cases(spark):
    train_rows = [
        (seed, generate_text(80, seed, language), language)
        for language in SYLLABLES
        for seed in range(40)
    ]
    train_rows += [
        (None, generate_text(80, 1), "north"),
        (90, None, "west"),
        (91, "123", "west"),
        (92, generate_text(80, 2), None),
    ]
    model = train_language_model(
        with_conflicting_columns(documents(spark, train_rows)),
        PIECES,
        docs_per_language=20,
    )
    assert model.languages == ("east", "north", "south")
    assert np.exp(model.log_probs).sum(axis=1) == pytest.approx(1, rel=1e-4)

    unseen_rows = [
        (seed, generate_text(12, seed, language), language)
        for language in SYLLABLES
        for seed in range(100, 110)
    ]
    docs = with_conflicting_columns(
        documents(
            spark, [*unseen_rows, *make_edge_case_rows(1000), (1, "12 + 34 = 46")]
        )
    )
    predictions = to_rows(
        docs.select("text", "lang", model.predict(F.col("text")).alias("predicted"))
    )
    assert len(predictions) == docs.count()
    for row in predictions:
        if not any(map(str.isalpha, row["text"] or "")):
            assert row["predicted"] == {"lang_pred": "und", "score": 0}
        else:
            assert (
                row["lang"] in (None, row["predicted"]["lang_pred"])
                and 1 / 3 <= row["predicted"]["score"] <= 1
            )
    filtered_df = filter_by_language_score(docs, model, min_score=0.9)
    assert filtered_df.columns == docs.columns
    assert to_sorted_tuples(filtered_df, "text") == to_sorted_tuples(
        [row for row in predictions if row["predicted"]["score"] >= 0.9], "text"
    )


@pytest.mark.usefixtures("side_by_side")
def test_single_language_model_rejects_unknown_scripts(spark):
    model = train_language_model(
        documents(
            spark, [(seed, generate_text(80, seed), "north") for seed in range(20)]
        ),
        PIECES,
    )
    docs = documents(
        spark,
        [
            (1, generate_text(30, 100)),
            (2, generate_text(1, 101)),
            (3, generate_text(30, 102, "east")),
            (4, "漢字" * 20),
        ],
    )
    predicted_language = model.predict(F.col("text"), FOREIGN_ODDS)["lang_pred"]
    assert (
        to_sorted_tuples(docs.select(predicted_language.alias("lang")))
        == [("north",)] * 4
    )
    assert to_sorted_tuples(
        filter_by_language_score(docs, model, foreign_odds=FOREIGN_ODDS), "doc_id"
    ) == [(1,), (2,)]
    assert filter_by_language_score(docs, model).count() == 4


@pytest.mark.usefixtures("side_by_side")
def test_tie_resolves_to_first_language(spark):
    tied_model = LanguageModel(
        ("one", "two"), np.zeros(2), np.log(PROBABILITIES[[0, 0]]), TRIE
    )
    assert tuple(
        documents(spark, [(1, "abba")])
        .select(tied_model.predict(F.col("text")))
        .first()[0]
    ) == ("one", 0.5)


@pytest.mark.usefixtures("side_by_side")
def test_held_out_accuracy_on_full_table(spark, season_dir):
    labels = dict(
        to_sorted_tuples(read_rows(season_dir, "documents"), "doc_id", "lang")
    )
    predictions = to_rows(language_predictions(spark, season_dir))
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert (
        len(predictions) == len(labels) and 0.15 < len(is_correct) / len(labels) < 0.25
    )
    assert np.mean(is_correct) >= 0.98
