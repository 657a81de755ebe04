"""Score texts with a hashed maximum-entropy language model trained on the corpus.

Texts are tokenized on ASCII whitespace, with A-Z lowercased and an end token appended. The model is

    P(word | context) = P(class | context) * P(leaf | class, context) * P(word | leaf)

The first two factors are softmaxes over hashed n-gram and skip-gram features. The last uses add-one smoothed
word counts, with one count per shared leaf reserved for unseen words. The weights grow with the square root
of the corpus size and are broadcast; the counts grow with the corpus and remain in a distributed table.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtflow.llm.chunk_table import BLOCK_BYTES, Block, ChunkedCorpus
from courtflow.llm.kernels.arrays import (
    Batches,
    rebatch_by_size,
    byte_view,
    slices_by_size,
    segment_sums,
    with_columns,
)
from courtflow.llm.kernels.hashing import hash_values
from courtflow.llm.kernels.maxent import (
    NUM_COMMON_WORDS,
    NUM_LEAVES,
    BRANCHING_FACTOR,
    HierarchicalSoftmax,
    assign_leaves,
    featurize_words,
    build_context_features,
)
from courtflow.llm.kernels.memory import release_memory, releases_memory
from courtflow.llm.kernels.splitting import split_in_slices, words_and_ends
from courtflow.llm.workspace import limit_arrow_batch_size
from courtflow.session import temporary_setting
from courtflow.sources.scratch import materialize_with_metrics

_TRAINING_BYTES = 2**20
_SCORED_TOKENS = 2**17
# Each task emits a full table of weight deltas, so it needs enough tokens to amortise that without running too long.
_FEWEST_TASK_TOKENS = 2**22
_MOST_TASK_TOKENS = 2**26
# Number of row bands and the fan-in for tree aggregation of weight deltas.
_BANDS, _FAN_IN = 256, 256
# Minimum weight table size (log2 of the row count) and the number of training tokens it is sized for.
_BASE_TABLE_BITS, _BASE_TABLE_TOKENS = 17, 2**22

_DELTA_SCHEMA = "band bigint, sender bigint, change binary"
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class MaxEntModel:
    """Trained model. ``vocabulary`` holds each ``word`` as bytes (empty for the end token) and its ``count``."""

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    common_words: pa.BinaryArray
    leaf_mass: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each input row.

        ``score`` is the log10 probability of the full text, and ``base_score`` is the add-one unigram baseline.
        Null text is treated as empty, so only the end token is scored. Null and duplicate IDs are preserved.
        """
        corpus = ChunkedCorpus(docs, words_and_ends)
        big_endian_count = F.unhex(F.lpad(F.hex("count"), 16, "0"))
        lookup_df = self.vocabulary.select(
            F.col("word").alias("chunk"), big_endian_count.alias("value")
        )
        counts = corpus.look_up(lookup_df, default=bytes(8))
        base_mass = self.train_tokens + self.distinct_tokens + 1
        # Broadcast the weights: in a closure, each worker would hold both a pickled and an unpickled copy.
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        score_fn = partial(
            _score_block, self.common_words, self.leaf_mass, weights, base_mass
        )
        return corpus.join_back(counts, score_fn, _SCORE_SCHEMA)


def train_maxent(
    docs: DataFrame, table_bits: int | None = None, phases: int = 2, rate: float = 0.5
) -> MaxEntModel:
    """Train for one epoch on the full ``text`` of every row, using ``2**table_bits`` weight rows.

    By default, the row count doubles each time the token count quadruples. Each row takes 128 bytes, and a
    training task holds two copies of the table while a scoring task holds one, so memory use grows with the
    corpus unless ``table_bits`` is set.

    The corpus is hash-partitioned into ``phases`` shards. In each phase, all tasks run gradient descent from
    the same weights, and their deltas are averaged, weighted by per-row update counts (iterative parameter
    mixing). Results are reproducible for the same partitioning. With empty input, all words are out of vocabulary.
    """
    limit_arrow_batch_size(docs.sparkSession)
    vocabulary_df, totals = materialize_with_metrics(
        _count_words(docs), tokens=F.zeroifnull(F.sum("count")), words=F.count("*")
    )
    top_words = (
        vocabulary_df.orderBy(F.desc("count"), "word").limit(NUM_COMMON_WORDS).collect()
    )
    common_words = pa.array([bytes(row.word) for row in top_words], pa.binary())
    if table_bits is None:
        table_bits = _BASE_TABLE_BITS + round(
            math.log(max(totals["tokens"] / _BASE_TABLE_TOKENS, 1), 4)
        )
    weights = np.zeros((2**table_bits, BRANCHING_FACTOR), np.float32)
    model = MaxEntModel(
        vocabulary_df,
        totals["tokens"],
        totals["words"],
        common_words,
        _leaf_mass(vocabulary_df, common_words),
        weights,
    )

    spark = docs.sparkSession
    phase_tokens = totals["tokens"] // phases
    parallelism = spark.sparkContext.defaultParallelism
    num_tasks = max(
        min(phase_tokens // _FEWEST_TASK_TOKENS + 1, parallelism),
        phase_tokens // _MOST_TASK_TOKENS,
    )
    update_counts = np.zeros(len(weights), np.float32)
    for phase in range(phases):
        shard_df = (
            docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(phases)) == phase)
            .select("text")
            .coalesce(num_tasks)
        )
        initial_state = spark.sparkContext.broadcast((weights, update_counts))
        train_fn = partial(
            _train_partition, common_words, model.leaf_mass, initial_state, rate, phase
        )
        try:
            # Each task shuffles a full table. Without cleanup, the files stay on disk long after aggregation.
            with temporary_setting(
                spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
            ):
                _apply_averaged_deltas(
                    _tree_sum_deltas(
                        shard_df.mapInArrow(train_fn, _DELTA_SCHEMA), num_tasks
                    ),
                    num_tasks,
                    weights,
                    update_counts,
                )
        finally:
            initial_state.destroy()
        release_memory()
    return model


def _count_words(docs: DataFrame) -> DataFrame:
    @releases_memory
    def count_partition_words(batches: Batches) -> Batches:
        for block in rebatch_by_size(batches, BLOCK_BYTES):
            word_counts = pc.value_counts(
                split_in_slices(words_and_ends, block["text"])[0]
            )
            yield pa.record_batch(word_counts.flatten(), ["word", "count"])

    counts_df = docs.select("text").mapInArrow(
        count_partition_words, "word binary, count bigint"
    )
    return counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def _leaf_mass(vocabulary_df: DataFrame, common: pa.BinaryArray) -> np.ndarray:
    """Sum the add-one smoothed word counts per leaf, plus one count per shared leaf for unseen words."""

    @F.arrow_udf("bigint")
    def get_leaf_ids(words: pa.Array) -> pa.Array:
        return pa.array(assign_leaves(words.cast(pa.binary()), common))

    mass = (np.arange(NUM_LEAVES) >= NUM_COMMON_WORDS).astype(float)
    for leaf_id, smoothed_count in (
        vocabulary_df.groupBy(get_leaf_ids("word"))
        .agg(F.sum(F.col("count") + 1))
        .collect()
    ):
        mass[leaf_id] += smoothed_count
    return mass


@releases_memory
def _train_partition(
    common: pa.BinaryArray,
    mass: np.ndarray,
    start: Broadcast,
    rate: float,
    phase: int,
    batches: Batches,
) -> Batches:
    """Train on one partition and emit each weight row's count-weighted delta and update count."""
    partition_id, (weights, initial_counts) = (
        TaskContext.get().partitionId(),
        start.value,
    )
    # A plain copy would keep the unpickled dtype object, which makes ``np.add.at`` several times slower.
    model = HierarchicalSoftmax(mass, weights.astype(np.float32))
    update_counts = initial_counts.astype(np.float32)
    rng = np.random.default_rng([phase, partition_id])
    for block in rebatch_by_size(batches, _TRAINING_BYTES):
        model.learn(
            featurize_words(*words_and_ends(block["text"]), common),
            update_counts,
            rate,
            rng,
        )
    local_counts = (update_counts - initial_counts)[:, None]
    for band in range(_BANDS):
        rows = _band_slice(band, len(weights))
        delta = np.hstack(
            [
                (model.weights[rows] - weights[rows]) * local_counts[rows],
                local_counts[rows],
            ]
        )
        yield pa.record_batch(
            {"band": [band], "sender": [partition_id], "change": [delta.tobytes()]}
        )


def _band_slice(band: int, num_rows: int) -> slice:
    return slice(band * num_rows // _BANDS, (band + 1) * num_rows // _BANDS)


def _tree_sum_deltas(deltas_df: DataFrame, num_senders: int) -> pa.Table:
    """Sum task deltas by tree aggregation, so the driver collects one table regardless of the task count."""

    def sum_deltas(group: pa.Table) -> pa.Table:
        total = (
            byte_view(group["change"])[0]
            .view(np.float32)
            .reshape(len(group), -1)
            .sum(axis=0)
        )
        return with_columns(group[:1], change=[total.tobytes()])

    while num_senders > 1:
        deltas_df = deltas_df.withColumn("sender", F.floor(F.col("sender") / _FAN_IN))
        deltas_df = deltas_df.groupBy("band", "sender").applyInArrow(
            sum_deltas, _DELTA_SCHEMA
        )
        num_senders = -(-num_senders // _FAN_IN)
    return deltas_df.toArrow()


def _apply_averaged_deltas(
    summed_deltas: pa.Table,
    num_tasks: int,
    weights: np.ndarray,
    update_counts: np.ndarray,
) -> None:
    """Apply the averaged deltas in place, one band at a time, to avoid allocating another weight table."""
    for band, packed in zip(summed_deltas["band"].to_pylist(), summed_deltas["change"]):
        delta = np.frombuffer(packed.as_buffer(), np.float32).reshape(
            -1, BRANCHING_FACTOR + 1
        )
        rows = _band_slice(band, len(weights))
        band_counts = delta[:, -1]
        weights[rows] += delta[:, :-1] / np.maximum(band_counts, 1)[:, None]
        update_counts[rows] += band_counts / num_tasks


def _score_block(
    common: pa.BinaryArray,
    mass: np.ndarray,
    weights: Broadcast,
    base_mass: int,
    block: Block,
) -> pa.Table:
    counts = byte_view(block.values)[0].view(">i8")
    hashes = hash_values(block.chunks)
    leaves = assign_leaves(block.chunks, common)
    model = HierarchicalSoftmax(mass, weights.value)
    word_metrics = {
        "n_known": (counts > 0).astype(np.int64),
        "base_score": np.log10((counts + 1) / base_mass),
        "score": np.log10((counts + 1) / mass[leaves]),
    }
    batches = []
    for rows in slices_by_size(np.diff(block.offsets), _SCORED_TOKENS):
        offsets = block.offsets[rows.start : rows.stop + 1]
        codes, offsets = (
            block.codes[offsets[0] : offsets[-1]].astype(np.int64),
            offsets - offsets[0],
        )
        doc_metrics = {
            name: segment_sums(values.take(codes), offsets)
            for name, values in word_metrics.items()
        }
        leaf_log_probs = model.log_probabilities(
            build_context_features(hashes.take(codes), leaves.take(codes), offsets)
        )
        doc_metrics["score"] += segment_sums(leaf_log_probs, offsets) / np.log(10)
        batches.append(
            pa.record_batch(
                {"doc_id": block.doc_ids[rows], "n_tokens": np.diff(offsets)}
                | doc_metrics
            )
        )
    return pa.Table.from_batches(batches)
