"""Document quality scoring with hierarchical empirical Bayes.

A classifier scores each text independently, and the scores are aggregated by path and host. Each host's
rate of good documents is shrunk towards the global rate, and each path's towards its host's, based on the
between-host and between-path variance. The path's posterior then replaces the classifier's own prior.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtflow.algorithms.joins import join_summary
from courtflow.llm.kernels.text_statistics import TEXT_FEATURES, extract_text_features
from courtflow.sources.scratch import materialize

_L2_PENALTY = 0.01
_NEWTON_STEPS = 100
# Prior weight, in documents, used when sampling noise explains all the between-group variance.
_MAX_PRIOR_WEIGHT = 1e12
_MAX_PROBABILITY = 1 - 1e-6


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic regression on text features, with the prior log odds of its training labels."""

    weights: np.ndarray
    prior_log_odds: float

    def evidence(self, text: Column) -> Column:
        """Return the log-likelihood ratio of good to bad quality for the full text. Null is treated as empty."""

        @F.arrow_udf("double")
        def compute_log_likelihood_ratio(texts: pa.Array) -> pa.Array:
            return pa.array(
                _design_matrix(extract_text_features(texts)) @ self.weights
                - self.prior_log_odds
            )

        return compute_log_likelihood_ratio(text)


def train_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> QualityClassifier:
    """Fit a classifier to ``labels`` (``doc_id``, ``quality`` 0 or 1), hash-sampled to at most ``max_examples``.

    Null labels and IDs are ignored, and multiple labels for a document are averaged. With no training
    examples, the log-likelihood ratio is 0 for every text.
    """

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(extract_text_features(texts)))

    mean_labels_df = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
    )
    sample_df = mean_labels_df.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    examples_df = docs.select("doc_id", "text").join(F.broadcast(sample_df), "doc_id")
    train_table = (
        materialize(
            examples_df.select(extract_features("text").alias("shares"), "quality")
        )
        .orderBy(F.xxhash64("shares"), "quality")
        .limit(max_examples)
        .toArrow()
    )
    quality = train_table["quality"].to_numpy()
    design = _design_matrix(
        train_table["shares"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(TEXT_FEATURES))
    )
    prior_odds = (quality.sum() + 1) / ((1 - quality).sum() + 1)
    return QualityClassifier(_fit_logistic(design, quality), float(np.log(prior_odds)))


def url_host(url: Column) -> Column:
    """Return the lowercased URL host, or null if there is none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def url_section(url: Column) -> Column:
    """Return the top-level directory of the URL path, or an empty string if there is none."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame, classifier: QualityClassifier, host: Column, path: Column
) -> DataFrame:
    """Estimate the probability that each document is good quality, returning one row per input row.

    The output has ``doc_id``, ``host``, ``path``, ``classifier_score`` (from the text only), ``host_prior``
    (from the host's other paths), ``path_prior`` (from ``host_prior`` and the path's other documents),
    ``score`` (all combined, without double counting) and ``kept`` (``score >= 0.5``). A null host or path
    forms its own group. Null or blank text scores 0.
    """
    probability = _sigmoid(
        classifier.evidence(F.col("text")) + classifier.prior_log_odds
    )
    scored_df = materialize(
        docs.select(
            "doc_id",
            F.struct(host.alias("name")).alias("host"),
            F.struct(path.alias("name")).alias("path"),
            F.when(F.col("text").rlike(r"\S"), probability)
            .otherwise(0.0)
            .alias("classifier_score"),
        )
    )
    classifier_score = F.col("classifier_score")
    odds_ratio = F.exp(_logit(F.col("path_prior")) - classifier.prior_log_odds)
    score = (
        classifier_score
        * odds_ratio
        / (classifier_score * odds_ratio + 1 - classifier_score)
    )
    return with_site_priors(scored_df, "classifier_score").select(
        "doc_id",
        F.col("host.name").alias("host"),
        F.col("path.name").alias("path"),
        "classifier_score",
        "host_prior",
        "path_prior",
        score.alias("score"),
        (score >= 0.5).alias("kept"),
    )


def with_site_priors(df: DataFrame, score_col: str) -> DataFrame:
    """Add leave-one-out priors for ``score_col``: ``host_prior`` excludes the row's path, ``path_prior`` the row."""
    score = F.col(score_col)
    score_sum = F.col("good")
    path_size = F.col("size")
    path_stats_df = materialize(
        df.groupBy("host", "path").agg(
            F.count("*").cast("double").alias("size"),
            F.sum(score).alias("good"),
            F.sum(score * score).alias("squares"),
        )
    )
    host_stats_df = materialize(
        path_stats_df.groupBy("host").agg(
            F.sum(path_size).alias("host_size"),
            F.sum(score_sum).alias("host_good"),
            F.sum("squares").alias("squares"),
            F.count("*").alias("paths"),
            F.sum(score_sum * score_sum / path_size).alias("path_squares"),
            F.sum(path_size * path_size).alias("size_squares"),
        )
    )
    global_mean, host_weight, path_weight = _estimate_hyperparameters(host_stats_df)
    # Between-path variance caps a path's effective sample size for its host at ``path_weight`` documents.
    effective_size = 1 / (1 / path_size + 1 / path_weight)
    host_totals_df = path_stats_df.groupBy("host").agg(
        F.sum(effective_size).alias("told"),
        F.sum(effective_size * score_sum / path_size).alias("told_good"),
    )
    host_effective_size = host_weight + F.col("told") - effective_size
    priors_df = join_summary(path_stats_df, host_totals_df, "host").withColumns(
        {
            "host_prior": (
                host_weight * global_mean
                + F.col("told_good")
                - effective_size * score_sum / path_size
            )
            / host_effective_size,
            "weight": 1 / (1 / host_effective_size + 1 / path_weight),
        }
    )
    path_prior = (F.col("weight") * F.col("host_prior") + score_sum - score) / (
        F.col("weight") + path_size - 1
    )
    return join_summary(df, priors_df, ["host", "path"]).select(
        *df.columns, "host_prior", path_prior.alias("path_prior")
    )


def _estimate_hyperparameters(host_stats_df: DataFrame) -> tuple[float, float, float]:
    """Estimate the global mean and the host and path prior weights using nested ANOVA."""
    host_size = F.col("host_size")
    score_sum = F.col("host_good")
    totals = host_stats_df.agg(
        F.count("*").alias("hosts"),
        F.sum("paths").alias("paths"),
        F.sum(host_size).alias("rows"),
        F.sum(score_sum).alias("good"),
        F.sum(F.col("squares") - F.col("path_squares")).alias("within_paths"),
        F.sum(F.col("path_squares") - score_sum * score_sum / host_size).alias(
            "between_paths"
        ),
        F.sum(score_sum * score_sum / host_size).alias("host_squares"),
        F.sum(F.col("size_squares") / host_size).alias("path_sizes_in_host"),
        F.sum("size_squares").alias("path_sizes"),
        F.sum(host_size * host_size).alias("host_sizes"),
    ).first()
    if not totals.hosts:
        return 0.5, _MAX_PRIOR_WEIGHT, _MAX_PRIOR_WEIGHT

    def estimate_variance(sum_squares: float, effective_dof: float) -> float:
        return max(sum_squares / effective_dof, 0) if effective_dof > 0.5 else 0

    def compute_prior_weight(variance: float) -> float:
        return (
            min(max(residual_var / variance, 1), _MAX_PRIOR_WEIGHT)
            if variance and totals.rows > totals.paths
            else _MAX_PRIOR_WEIGHT
        )

    global_mean = totals.good / totals.rows
    residual_var = estimate_variance(totals.within_paths, totals.rows - totals.paths)
    path_var = estimate_variance(
        totals.between_paths - (totals.paths - totals.hosts) * residual_var,
        totals.rows - totals.path_sizes_in_host,
    )
    explained_ss = (totals.hosts - 1) * residual_var + (
        totals.path_sizes_in_host - totals.path_sizes / totals.rows
    ) * path_var
    host_var = estimate_variance(
        totals.host_squares - totals.good * global_mean - explained_ss,
        totals.rows - totals.host_sizes / totals.rows,
    )
    return global_mean, compute_prior_weight(host_var), compute_prior_weight(path_var)


def _design_matrix(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features, np.sqrt(features)])


def _fit_logistic(design: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Fit an L2-regularised logistic regression using the damped Newton method."""
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (probs - target) + _L2_PENALTY * weights
        hessian = (design.T * (probs * (1 - probs))) @ design + _L2_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-9:
            return weights
        weights -= step / max(1, np.abs(design @ step).max() / 8)
    raise RuntimeError(f"The classifier did not converge in {_NEWTON_STEPS} steps.")


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(probability: Column) -> Column:
    clipped = F.least(
        F.greatest(probability, F.lit(1 - _MAX_PROBABILITY)), F.lit(_MAX_PROBABILITY)
    )
    return F.log(clipped / (1 - clipped))
