"""The token-group matrix (Li, Yu and Koudas, 2021), which records the shingles in each group of documents.

Documents are sorted by minimum shingle hash, and adjacent documents with the same minimum (a family) are
split into groups of bounded size. A group's matrix row is the union of its members' shingles. Only columns
shared by several groups are stored, because the rest cannot contribute to an overlap between groups.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtflow.algorithms.joins import join_summary
from courtflow.llm.corpus import ROW_KEY_FIELD, row_key
from courtflow.llm.kernels.arrays import (
    Batches,
    binary_array,
    rebatch_by_size,
    byte_view,
    delta_decode,
    list_array,
    lengths_to_offsets,
    delta_encode,
    with_columns,
)
from courtflow.llm.kernels.hashing import hash_partition_arrays
from courtflow.llm.kernels.memory import releases_memory
from courtflow.llm.kernels.splitting import distinct, shingle_sets
from courtflow.llm.workspace import Workspace

_BLOCK_BYTES = 8 * 2**20
_GROUP_SHINGLES = 2**17
_ENTRIES_PER_STRIPE = 2**21
# Sentinel group id that marks a shingle as already known to be shared.
_SHARED_SENTINEL = -1

_SIGNATURE_SCHEMA = f"{ROW_KEY_FIELD}, text string, size bigint, family bigint, branch bigint, fingerprint binary"
_GROUPED_SCHEMA = (
    f"{ROW_KEY_FIELD}, text string, size bigint, row_id bigint, set_id bigint, group_id bigint, label bigint, "
    "links map<bigint, bigint>"
)


@dataclass(frozen=True)
class Similarity:
    """Minimum Jaccard similarity, as a percentage, between two texts' sets of ``width``-word shingles."""

    percent: int = 80
    width: int = 5

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.width < 1:
            raise ValueError("percent must be from 1 to 100, and width at least 1.")

    def reached(self, overlap, size, other_size):
        """Return whether two sets meet the threshold, using integer arithmetic. Accepts arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


class TokenGroups(NamedTuple):
    """The materialized tables of a token-group matrix.

    ``documents`` holds every input row with its shingle set's ``size``, ``set_id`` and ``group_id``. Within
    a group, ``links`` maps earlier similar sets to their overlap, and ``label`` is the connected component.
    ``unions`` and ``members`` hold the groups and sets that share enough shingles to match another group,
    with their ``shared`` shingles in ascending order of frequency.
    """

    documents: DataFrame
    unions: DataFrame
    members: DataFrame


def build_token_groups(
    docs: DataFrame, similarity: Similarity, group_size: int, workspace: Workspace
) -> TokenGroups:
    """Group documents, with at most ``group_size`` distinct shingle sets per group, and materialize the matrix."""
    signatures = docs.select(row_key().alias("row_key"), "text").mapInArrow(
        partial(_compute_signatures, similarity.width), _SIGNATURE_SCHEMA
    )
    # Unlike hash partitioning, range partitioning spreads a huge family or heavily duplicated text across tasks.
    sort_keys = ("family", "branch", "fingerprint", "row_key")
    sorted_signatures = signatures.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    grouped = sorted_signatures.withColumn(
        "row_id", F.monotonically_increasing_id()
    ).mapInArrow(partial(_form_groups, similarity, group_size), _GROUPED_SCHEMA)
    is_representative = F.col("text").isNotNull()
    documents, _, metrics = workspace.stage(
        grouped, shingles=F.zeroifnull(F.sum(F.when(is_representative, F.col("size"))))
    )
    sets = documents.filter("row_id = set_id AND size > 0")

    entries = workspace.stage(
        _find_shared_entries(sets, similarity.width, metrics["shingles"])
    ).rows
    # Staging this narrow table separately lets Spark filter out other groups' texts and entries before shuffling.
    candidate_groups = workspace.stage(
        _filter_linkable_groups(entries, sets, similarity)
    ).rows
    unions = workspace.stage(
        _build_group_unions(entries.join(candidate_groups, "group_id"))
    ).rows
    members = _filter_linkable_members(
        sets.join(candidate_groups, "group_id", "left_semi"), unions, similarity
    )
    return TokenGroups(documents, unions, workspace.stage(members).rows)


def _find_shared_entries(sets: DataFrame, width: int, num_shingles: int) -> DataFrame:
    """Transpose the matrix in array-packed column partitions (stripes) and return the entries of shared columns."""
    num_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stripes = max(num_shingles // _ENTRIES_PER_STRIPE, 2 * num_partitions)
    packed = sets.select("group_id", "text").mapInArrow(
        partial(_pack_unions, width, stripes),
        "stripe bigint, tokens binary, group_gaps binary",
    )
    return packed.groupBy("stripe").applyInArrow(
        _filter_shared_entries, "token bigint, group_id bigint"
    )


def _filter_linkable_groups(
    entries: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep groups with enough shared shingles for their ``smallest`` set to match a set in another group."""
    min_sizes = sets.groupBy("group_id").agg(F.min("size").alias("smallest"))
    meets_threshold = 100 * F.col("count") >= similarity.percent * F.col("smallest")
    return (
        entries.groupBy("group_id")
        .count()
        .join(min_sizes, "group_id")
        .filter(meets_threshold)
        .drop("count")
    )


def _build_group_unions(entries: DataFrame) -> DataFrame:
    token_counts = (
        entries.groupBy("token").agg(F.count("*").alias("groups")).filter("groups > 1")
    )
    tokens_by_frequency = F.sort_array(F.collect_list(F.struct("groups", "token")))[
        "token"
    ]
    return (
        join_summary(entries, token_counts, "token")
        .groupBy("group_id", "smallest")
        .agg(tokens_by_frequency.alias("shared"))
    )


def _filter_linkable_members(
    sets: DataFrame, unions: DataFrame, similarity: Similarity
) -> DataFrame:
    @F.arrow_udf("array<bigint>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        token_sets = shingle_sets(texts, similarity.width)
        return list_array(
            np.concatenate(token_sets),
            lengths_to_offsets([len(tokens) for tokens in token_sets]),
        )

    # array_intersect preserves the order of its first argument.
    shared = F.array_intersect("shared", compute_shingles.asNondeterministic()("text"))
    members = sets.join(unions, "group_id").select(
        "set_id", "group_id", "label", "size", shared.alias("shared")
    )
    return members.filter(
        100 * F.size("shared").cast("bigint") >= similarity.percent * F.col("size")
    )


@releases_memory
def _compute_signatures(width: int, batches: Batches) -> Batches:
    """Add each shingle set's size, minimum hash (``family``), maximum hash (``branch``) and fingerprint.

    Two sets have the same minimum, and likewise maximum, with probability equal to their Jaccard similarity.
    """
    for block in rebatch_by_size(batches, _BLOCK_BYTES):
        sets = shingle_sets(block["text"], width)
        yield with_columns(
            block,
            size=np.array([len(tokens) for tokens in sets]),
            family=np.array([tokens[0] if len(tokens) else 0 for tokens in sets]),
            branch=np.array([tokens[-1] if len(tokens) else 0 for tokens in sets]),
            fingerprint=pa.array([xxhash.xxh3_128_digest(tokens) for tokens in sets]),
        )


@releases_memory
def _form_groups(similarity: Similarity, group_size: int, batches: Batches) -> Batches:
    """Deduplicate adjacent identical sets, split each family into groups, and link similar sets within a group."""
    for block in rebatch_by_size(batches, _BLOCK_BYTES):
        ids = block["row_id"].to_numpy()
        sizes = block["size"].to_numpy()
        fingerprints = byte_view(block["fingerprint"])[0].reshape(len(block), -1)
        is_first = np.concatenate(
            [[True], (fingerprints[1:] != fingerprints[:-1]).any(axis=1)]
        ) | (sizes == 0)
        is_representative = is_first & (sizes > 0)
        groups = ids.copy()
        labels = ids.copy()
        links = [None] * len(block)
        for rows in _split_families(
            np.flatnonzero(is_representative),
            block["family"].to_numpy(),
            sizes,
            group_size,
        ):
            overlaps = _intersection_sizes(
                shingle_sets(block["text"].take(rows), similarity.width)
            )
            adjacency = similarity.reached(overlaps, sizes[rows, None], sizes[rows])
            groups[rows], labels[rows] = (
                ids[rows[0]],
                ids[rows[_min_reachable_index(adjacency)]],
            )
            for row, is_match, overlap in zip(rows, np.tril(adjacency, -1), overlaps):
                links[row] = list(
                    zip(ids[rows[is_match]].tolist(), overlap[is_match].tolist())
                )
        first_indices = np.flatnonzero(is_first)[np.cumsum(is_first) - 1]
        yield with_columns(
            block.select(["row_key", "text", "size", "row_id"]),
            text=pc.if_else(is_representative, block["text"], None),
            set_id=ids[first_indices],
            group_id=groups[first_indices],
            label=labels[first_indices],
            links=pa.array(links, pa.map_(pa.int64(), pa.int64())),
        )


def _split_families(
    rows: np.ndarray, families: np.ndarray, sizes: np.ndarray, group_size: int
) -> Iterator[np.ndarray]:
    """Split families into bounded groups and yield the row indices of each group with more than one set."""
    for family in np.split(rows, np.flatnonzero(np.diff(families[rows])) + 1):
        while len(family) > 1:
            split_index = np.searchsorted(
                np.cumsum(sizes[family[:group_size]]), _GROUP_SHINGLES
            )
            group, family = np.split(family, [max(split_index, 1)])
            if len(group) > 1:
                yield group


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    union = distinct(np.concatenate(sets))
    incidence = np.zeros((len(sets), len(union)), np.float32)
    for row, tokens in zip(incidence, sets):
        row[np.searchsorted(union, tokens)] = 1
    return (incidence @ incidence.T).astype(np.int64)


def _min_reachable_index(reachable: np.ndarray) -> np.ndarray:
    for _ in range(len(reachable).bit_length()):
        reachable = reachable @ reachable
    return reachable.argmax(axis=1)


@releases_memory
def _pack_unions(width: int, stripes: int, batches: Batches) -> Batches:
    """Hash-partition the entries of each group's union into stripes by shingle.

    A shingle that occurs in several groups within a block is known to be shared. To avoid skew, its entries
    are salted per block, and a single sentinel entry is sent to the shingle's unsalted stripe.
    """
    for block in rebatch_by_size(batches, _BLOCK_BYTES):
        sets_by_group = {}
        for group, tokens in zip(
            block["group_id"].to_pylist(), shingle_sets(block["text"], width)
        ):
            sets_by_group.setdefault(group, []).append(tokens)
        unions = [
            sets[0] if len(sets) == 1 else distinct(np.concatenate(sets))
            for sets in sets_by_group.values()
        ]
        tokens = np.concatenate(unions)
        groups = np.repeat(list(sets_by_group), [len(union) for union in unions])
        repeated, is_repeated = _find_repeated_tokens(tokens)
        salt = xxhash.xxh32_intdigest(groups[:1])
        partition_keys = np.concatenate(
            [np.where(is_repeated, tokens + salt, tokens), repeated]
        )
        tokens = np.concatenate([tokens, repeated])
        groups = np.concatenate([groups, np.full(len(repeated), _SHARED_SENTINEL)])
        stripe_ids, order, offsets = hash_partition_arrays(
            partition_keys.view(np.uint64), stripes
        )
        yield pa.record_batch(
            {
                "stripe": stripe_ids,
                "tokens": binary_array(tokens[order], offsets),
                "group_gaps": binary_array(
                    delta_encode(groups[order], offsets), offsets
                ),
            }
        )


def _filter_shared_entries(stripe: pa.Table) -> pa.Table:
    tokens, (deltas, byte_offsets) = byte_view(stripe["tokens"])[0].view(
        np.int64
    ), byte_view(stripe["group_gaps"])
    groups = delta_decode(deltas.view(np.int64), byte_offsets // 8)
    is_shared = _find_repeated_tokens(tokens)[1] & (groups != _SHARED_SENTINEL)
    # Deduplicate, because a group that spans two blocks can emit the same entry twice.
    entries = pa.table({"token": tokens[is_shared], "group_id": groups[is_shared]})
    return entries.group_by(entries.column_names, use_threads=False).aggregate([])


def _find_repeated_tokens(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the tokens that occur more than once and a boolean mask of their positions."""
    sorted_tokens = np.sort(tokens)
    repeated = distinct(sorted_tokens[1:][sorted_tokens[1:] == sorted_tokens[:-1]])
    return repeated, np.asarray(pc.is_in(tokens, pa.array(repeated)))
