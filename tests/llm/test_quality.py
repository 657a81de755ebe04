"""Tests for shrinkage of host and path priors, and for the quality classifier on held-out documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtflow.llm.quality import (
    score_quality,
    train_quality_classifier,
    url_host,
    url_section,
    with_site_priors,
)
from courtflow.llm.queries import quality_scores
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import to_rows, to_sorted_tuples
from tests.support.tables import read_rows

RATES_SCHEMA = "host string, path string, rate double"


@pytest.mark.usefixtures("side_by_side")
def test_priors_match_hand_computed_values(spark):
    """The variances are 0.02 within paths, 0.01 between paths and 0.07 between hosts, around a mean of 0.5."""
    rates = {"a1": (0.1, 0.3), "a2": (0.3, 0.5), "b1": (0.5, 0.7), "b2": (0.7, 0.9)}
    rates_df = spark.createDataFrame(
        [(*site, rate) for site, site_rates in rates.items() for rate in site_rates],
        RATES_SCHEMA,
    )
    *_, host_prior, path_prior = to_sorted_tuples(with_site_priors(rates_df, "rate"))[0]
    # The global mean and the host's other path each have the weight of one document, as does the host prior at path level.
    assert host_prior == pytest.approx((0.5 + 0.4) / 2)
    assert path_prior == pytest.approx((host_prior + 0.3) / 2)


@pytest.mark.usefixtures("side_by_side")
def test_shrinkage_priors_have_lower_mse_than_raw_and_global_rates(spark):
    rng = np.random.default_rng(1)
    rows = []
    true_rate_by_site = {}
    for host, host_rate in enumerate(rng.beta(4, 2, 150)):
        for path in range(4):
            rate = true_rate_by_site[str(host), str(path)] = rng.beta(
                15 * host_rate, 15 * (1 - host_rate)
            )
            rows += [
                (str(host), str(path), float(rng.random() < rate))
                for _ in range(rng.integers(2, 8))
            ]
    priors_pdf = with_site_priors(
        spark.createDataFrame([*rows, ("lone", "0", 0.0)], RATES_SCHEMA), "rate"
    ).toPandas()
    assert priors_pdf[priors_pdf.host == "lone"].path_prior.item() == pytest.approx(
        priors_pdf.rate.mean()
    )
    priors_pdf = priors_pdf[priors_pdf.host != "lone"]
    true_rates = np.array(
        [true_rate_by_site[site] for site in zip(priors_pdf.host, priors_pdf.path)]
    )
    raw_rates = priors_pdf.groupby(["host", "path"]).rate.transform("mean")
    shrinkage_mse, *baseline_mses = (
        np.mean((estimate - true_rates) ** 2)
        for estimate in (priors_pdf.path_prior, raw_rates, priors_pdf.rate.mean())
    )
    assert shrinkage_mse < 0.6 * min(baseline_mses)


@pytest.mark.usefixtures("side_by_side")
def test_site_prior_resolves_ambiguous_text_and_edge_cases_are_scored(spark):
    good_rows = [
        (doc_id, generate_text(100, doc_id), None, "https://Library.example/books/1")
        for doc_id in range(40)
    ]
    spam_rows = [
        (doc_id, f"WIN{doc_id}!!! $$$ " * 50, None, "http://spam.example/ads/1?x=/")
        for doc_id in range(40, 80)
    ]
    ambiguous_rows = [
        (doc_id, "so so", None, site_rows[0][3])
        for doc_id, site_rows in ((80, good_rows), (81, spam_rows))
    ]
    rows = [
        *good_rows,
        *spam_rows,
        *ambiguous_rows,
        *make_edge_case_rows(100),
        (99, "text", None, "not a url"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    labels = [
        *((doc_id, int(doc_id < 40)) for doc_id in range(80)),
        (80, 0),
        (80, 1),
        (81, None),
        (None, 1),
        (7777, 0),
    ]
    classifier = train_quality_classifier(
        docs, spark.createDataFrame(labels, "doc_id bigint, quality int")
    )
    actual = to_rows(
        score_quality(
            docs, classifier, url_host(F.col("source")), url_section(F.col("source"))
        )
    )
    by_id = {row["doc_id"]: row for row in actual}
    assert len(actual) == len(rows) and all(0 <= row["score"] <= 1 for row in actual)
    assert [by_id[doc_id]["kept"] for doc_id in range(82)] == [True] * 40 + [
        False
    ] * 40 + [True, False]
    assert (by_id[80]["host"], by_id[80]["path"], by_id[99]["host"]) == (
        "library.example",
        "books",
        None,
    )
    assert [by_id[doc_id]["score"] for doc_id in (100, 101, 102, 103)] == [0, 0, 0, 0]


@pytest.mark.usefixtures("side_by_side")
def test_held_out_accuracy_on_full_table(spark, large_season_dir):
    labels = dict(
        to_sorted_tuples(read_rows(large_season_dir, "labels"), "doc_id", "quality")
    )
    held_out = [
        row
        for row in to_rows(quality_scores(spark, large_season_dir))
        if row["held_out"]
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row["kept"] == label
                    for row in held_out
                    if labels.get(row["doc_id"]) == label
                ]
            )
            >= 0.95
        )
