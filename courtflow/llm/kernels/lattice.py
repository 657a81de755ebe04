"""Lattice of all segmentations of text chunks into the pieces of a byte-level vocabulary."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from courtflow.llm.kernels.arrays import (
    byte_view,
    lengths_to_offsets,
    segment_positions,
)
from courtflow.llm.kernels.ranked_bits import RankedBits
from courtflow.llm.kernels.splitting import build_split_table


class PieceTrie:
    """A trie of reversed pieces. Nodes are numbered breadth-first, so an edge's rank gives its child's id."""

    def __init__(self, pieces: Sequence[bytes]):
        if len({piece for piece in pieces if len(piece) == 1}) < 256:
            raise ValueError(
                "Every single byte must be a piece, so that any text can be spelled."
            )
        piece_ids = {piece[::-1]: piece_id for piece_id, piece in enumerate(pieces)}
        paths = {path[:length] for path in piece_ids for length in range(len(path) + 1)}
        nodes = {path: node for node, path in enumerate(sorted(sorted(paths), key=len))}
        edges = np.array([256 * nodes[path[:-1]] + path[-1] for path in nodes if path])
        self.size = len(pieces)
        self.edges = RankedBits.of(edges, 256 * len(nodes))
        self.piece_after_edge = np.array(
            [piece_ids.get(path, -1) for path in nodes if path], np.int32
        )
        self.uncrossed = build_split_table(pieces)


class Lattice:
    """A segmentation lattice with one state per chunk prefix and one arc per piece connecting two states.

    States are ordered by prefix length, so each step of a forward or backward pass is vectorised across chunks.
    """

    def __init__(self, chunks: pa.Array, trie: PieceTrie):
        data, offsets = byte_view(chunks)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        states_per_depth = np.cumsum(np.bincount(lengths, minlength=1)[::-1])[::-1]
        state_offsets = lengths_to_offsets(states_per_depth)
        depth = np.repeat(np.arange(len(states_per_depth)), states_per_depth)
        rank = segment_positions(states_per_depth)
        target, piece_length, self._piece = _pieces_ending_at(
            data, offsets[longest_first][rank] + depth, depth, trie
        )
        self._target = target
        self._source = state_offsets[depth[target] - piece_length] + rank[target]
        self._first_arc = lengths_to_offsets(np.bincount(target, minlength=len(depth)))
        self._steps = list(pairwise(state_offsets[1:].tolist()))
        self._final = state_offsets[lengths] + np.argsort(longest_first)

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each chunk's log-likelihood, marginalised over segmentations, for each row of ``log_probs``."""
        return self._forward(log_probs)[:, self._final]

    def expected_counts(self, log_probs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, given the chunk frequencies in ``weights``."""
        log_alpha = self._forward(log_probs[None])[0]
        arc_counts = np.exp(
            log_alpha[self._source] + log_probs[self._piece] - log_alpha[self._target]
        )
        state_counts = np.zeros(len(log_alpha))
        state_counts[self._final] = weights
        for start, end in reversed(self._steps):
            arcs = slice(self._first_arc[start], self._first_arc[end])
            arc_counts[arcs] *= state_counts[self._target[arcs]]
            np.add.at(state_counts, self._source[arcs], arc_counts[arcs])
        return np.bincount(self._piece, arc_counts, minlength=len(log_probs))

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        log_alpha = np.zeros((len(log_probs), len(self._first_arc) - 1))
        for start, end in self._steps:
            arcs = slice(self._first_arc[start], self._first_arc[end])
            arc_scores = log_alpha.take(self._source[arcs], axis=1) + log_probs.take(
                self._piece[arcs], axis=1
            )
            log_alpha[:, start:end] = np.logaddexp.reduceat(
                arc_scores, self._first_arc[start:end] - arcs.start, axis=1
            )
        return log_alpha


def _pieces_ending_at(
    data: np.ndarray, ends: np.ndarray, max_lengths: np.ndarray, trie: PieceTrie
) -> list[np.ndarray]:
    """Return the end index, length and id of every piece of up to ``max_lengths`` bytes ending at ``ends``."""
    active = np.flatnonzero(max_lengths)
    nodes = np.zeros(len(active), np.int64)
    length = 0
    matches = []
    while len(active) or not matches:
        length += 1
        found, edges = trie.edges.find(256 * nodes + data[ends[active] - length])
        active = active[found]
        piece_ids = trie.piece_after_edge[edges]
        terminal = np.flatnonzero(piece_ids >= 0)
        extendable = np.flatnonzero(max_lengths[active] > length)
        matches.append(
            (active[terminal], np.full(len(terminal), length), piece_ids[terminal])
        )
        active = active[extendable]
        nodes = edges[extendable] + 1
    columns = [np.concatenate(column) for column in zip(*matches)]
    order = np.argsort(columns[0], kind="stable")
    return [column[order] for column in columns]
