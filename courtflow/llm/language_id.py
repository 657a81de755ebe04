"""Language identification with unigram models marginalised over segmentations.

Each language is modelled as a distribution over the pieces of a fixed byte-level vocabulary. The forward
algorithm computes a text's likelihood by summing over all its segmentations. Texts are split only at byte
boundaries that no piece spans, which preserves that sum and lets a task score each distinct chunk once
per batch. Runs of over 4096 bytes without such a boundary are not real words and are scored in chunks of
that length, because a forward pass takes one step per byte of the longest chunk.

An optional out-of-distribution class assigns equal probability to all pieces. With it, text in an unseen
script scores near 0, although the closest trained language is still predicted.
"""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtflow.llm.kernels.arrays import (
    Batches,
    rebatch_by_size,
    segment_sums,
    text_slices,
)
from courtflow.llm.kernels.lattice import Lattice, PieceTrie
from courtflow.llm.kernels.memory import release_memory, releases_memory
from courtflow.llm.kernels.splitting import (
    SplitResult,
    split_at_boundaries,
    dictionary_encode_chunks,
    lower_ascii,
)
from courtflow.llm.workspace import Workspace

UNDETERMINED = "und"
# Limits model size: the model is sent to every task and has one vocabulary-length row per language.
MAX_LANGUAGES = 500

_LETTER_PATTERN = r"\p{L}"
_BLOCK_BYTES = 8 * 2**20
_LATTICE_BYTES = 2**19
_MAX_CHUNK_BYTES = 4096
# Probability mass distributed uniformly over all pieces. Every language uses the same value, so
# a script absent from the training data does not favour any of them.
_SMOOTHING_MASS = 0.01


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probs: np.ndarray
    trie: PieceTrie

    def predict(self, text: Column, foreign_odds: float = 0) -> Column:
        """Return a struct with the full text's most probable language, ``lang_pred``, and its posterior ``score``.

        ``foreign_odds`` is the prior odds that a text is in none of the trained languages.
        Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no
        languages. Ties are broken alphabetically.
        """
        languages = self.languages
        model = self._with_foreign(foreign_odds) if foreign_odds else self

        @F.arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            best_index = np.full(len(texts), len(languages))
            score = np.zeros(len(texts))
            has_letters = np.asarray(
                pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
            )
            if languages and has_letters.any():
                log_joint = (
                    model.log_likelihoods(texts)[:, has_letters]
                    + model.log_priors[:, None]
                )
                odds = np.exp(log_joint - log_joint.max(axis=0))
                best_index[has_letters] = log_joint[: len(languages)].argmax(axis=0)
                score[has_letters] = odds[: len(languages)].max(axis=0) / odds.sum(
                    axis=0
                )
            release_memory()
            labels = pa.array([*languages, UNDETERMINED]).take(best_index)
            return pa.StructArray.from_arrays([labels, score], ["lang_pred", "score"])

        return predict_language(text)

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return natural-log likelihoods with one row per language and one column per text."""
        block_scores = []
        for block in text_slices(
            texts, _BLOCK_BYTES // (1 + len(self.languages) // 16)
        ):
            chunks, offsets = _split_into_chunks(block, self.trie)
            unique_chunks, codes = dictionary_encode_chunks(chunks)
            lattices = (
                Lattice(batch, self.trie)
                for batch in text_slices(unique_chunks, _LATTICE_BYTES)
            )
            chunk_scores = np.hstack(
                [lattice.log_likelihoods(self.log_probs) for lattice in lattices]
            )
            block_scores.append(
                [segment_sums(scores.take(codes), offsets) for scores in chunk_scores]
            )
        return np.hstack(block_scores)

    def _with_foreign(self, odds: float) -> "LanguageModel":
        """Return a copy of the model with a uniform class appended to represent all unseen languages."""
        uniform = np.full(
            (1, self.trie.size), -np.log(self.trie.size), self.log_probs.dtype
        )
        log_priors = np.append(self.log_priors, np.log(odds))
        log_probs = np.vstack([self.log_probs, uniform])
        return LanguageModel(
            (*self.languages, UNDETERMINED), log_priors, log_probs, self.trie
        )


def read_pieces(rank_file: str) -> list[bytes]:
    """Read vocabulary pieces from a tiktoken file, which has one base64 piece and its rank per line."""
    return [
        base64.b64decode(line.split()[0])
        for line in Path(rank_file).read_bytes().splitlines()
        if line
    ]


def train_language_model(
    docs: DataFrame,
    pieces: list[bytes],
    docs_per_language: int = 4000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit piece probabilities to ``text`` and ``lang`` by expectation-maximisation.

    Rows with a null language or no letters are ignored. Languages with more than ``docs_per_language`` rows
    are downsampled to about that many full texts by hashing ``doc_id``. Priors use the counts before sampling.
    """
    labelled_df = docs.select("doc_id", "text", "lang").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    doc_counts = dict(
        labelled_df.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values.")
    trie = PieceTrie(pieces)
    log_probs = np.full((len(doc_counts), trie.size), -np.log(trie.size), np.float32)
    if doc_counts:
        with Workspace(docs.sparkSession, "language-id") as workspace:
            chunks_df = workspace.stage(
                _count_chunks(
                    _sample_per_language(labelled_df, doc_counts, docs_per_language),
                    trie,
                )
            ).rows
            for _ in range(iterations):
                log_probs = _run_em_step(chunks_df, trie, log_probs)
    priors = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        tuple(doc_counts), np.log(priors / priors.sum()), log_probs, trie
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    foreign_odds: float = 0,
) -> DataFrame:
    """Return rows with a language score of at least ``min_score``, unchanged. Always drop ``und`` predictions."""
    prediction = model.predict(F.col("text"), foreign_odds)
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _sample_per_language(
    labelled_df: DataFrame, doc_counts: dict[str, int], docs_per_language: int
) -> DataFrame:
    language_index = F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1
    sample_rate = F.get(
        F.lit([docs_per_language / count for count in doc_counts.values()]),
        language_index.cast("int"),
    )
    hash_fraction = (
        F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(2**40))
        / 2**40
    )
    return labelled_df.filter(hash_fraction < sample_rate).select(
        language_index.alias("language"), "text"
    )


def _split_into_chunks(texts: pa.Array, trie: PieceTrie) -> SplitResult:
    """Split texts, lowercasing A-Z and prepending a space so uppercase and leading words use the usual pieces."""
    return split_at_boundaries(
        pc.binary_join_element_wise(" ", lower_ascii(texts), ""),
        trie.uncrossed,
        _MAX_CHUNK_BYTES,
    )


def _count_chunks(sample_df: DataFrame, trie: PieceTrie) -> DataFrame:
    @releases_memory
    def count_partition_chunks(batches: Batches) -> Batches:
        for language, batch in _group_by_language(
            rebatch_by_size(batches, _BLOCK_BYTES)
        ):
            chunks, counts = pc.value_counts(
                _split_into_chunks(batch["text"], trie)[0]
            ).flatten()
            yield pa.record_batch(
                {
                    "language": np.full(len(chunks), language),
                    "text": chunks,
                    "count": counts,
                }
            )

    counts_df = sample_df.mapInArrow(
        count_partition_chunks, "language bigint, text binary, count bigint"
    )
    return counts_df.groupBy("language", "text").agg(F.sum("count").alias("count"))


def _run_em_step(
    chunks_df: DataFrame, trie: PieceTrie, log_probs: np.ndarray
) -> np.ndarray:
    """Run one expectation-maximisation step, collecting at most one row per (language, piece) to the driver."""

    @releases_memory
    def compute_expected_counts(batches: Batches) -> Batches:
        expected_counts = np.zeros(log_probs.shape)
        for language, batch in _group_by_language(
            rebatch_by_size(batches, _LATTICE_BYTES)
        ):
            lattice = Lattice(batch["text"], trie)
            expected_counts[language] += lattice.expected_counts(
                log_probs[language], batch["count"].to_numpy()
            )
        nonzero_indices = np.flatnonzero(expected_counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "uses": expected_counts.ravel()[nonzero_indices]}
        )

    totals = (
        chunks_df.mapInArrow(compute_expected_counts, "cell bigint, uses double")
        .groupBy("cell")
        .sum("uses")
        .toArrow()
    )
    piece_counts = np.zeros(log_probs.shape)
    piece_counts.ravel()[totals[0].to_numpy()] = totals[1].to_numpy()
    probs = piece_counts / np.maximum(piece_counts.sum(axis=1, keepdims=True), 1)
    return np.log((1 - _SMOOTHING_MASS) * probs + _SMOOTHING_MASS / trie.size).astype(
        np.float32
    )


def _group_by_language(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for language in pc.unique(batch["language"]).to_pylist():
            yield language, batch.filter(pc.equal(batch["language"], language))
