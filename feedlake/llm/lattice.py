"""Subword segmentation lattices with log-space forward-backward (Kudo, "Subword regularization", 2018)."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

from feedlake.llm.arrays import reduce_lists, find_run_offsets


class PieceTrie:
    """Byte trie of distinct subword pieces. Every single byte must be a piece so that any text can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        transitions, terminal_nodes = {}, []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self._piece_at[terminal_nodes] = np.arange(len(pieces))

    def matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and piece id of every match in ``data`` that does not cross a word boundary."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        ends = np.arange(len(data), dtype=np.int32)
        nodes = np.zeros(len(data), np.int64)
        matches_by_length = []
        while len(ends):
            nodes = self._steps.get_indexer(nodes << 8 | data[ends]) + 1
            ends = ends + 1
            piece_ids = self._piece_at[nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            matches_by_length.append(
                (
                    ends[matched] - len(matches_by_length) - 1,
                    ends[matched],
                    piece_ids[matched],
                )
            )
            active = np.flatnonzero((nodes > 0) & ~is_boundary[ends])
            nodes, ends = nodes[active], ends[active]
        return tuple(np.concatenate(column) for column in zip(*matches_by_length))


class Lattice:
    """Segmentation lattice for a batch of non-empty words, stored as bytes in ``data`` and delimited by ``offsets``.

    The lattice is split into independent segments at positions that no piece spans. The forward and backward passes
    are vectorised across segments, so even very long words need few iterations.
    """

    def __init__(
        self,
        trie: PieceTrie,
        log_weights: np.ndarray,
        data: np.ndarray,
        offsets: np.ndarray,
    ):
        starts, ends, piece_ids = trie.matches(data, offsets)
        n_positions = len(data) + 1
        is_split_point = (
            np.cumsum(
                np.bincount(starts + 1, minlength=n_positions)
                - np.bincount(ends, minlength=n_positions)
            )
            == 0
        )
        split_points = np.flatnonzero(is_split_point)
        segment_ids = np.cumsum(is_split_point, dtype=np.int32) - 1
        depths = ends - split_points[segment_ids[starts]]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )

        # A split point needs a node in both adjacent segments, so a node's id is its position plus its segment id.
        self._part = segment_ids[starts[order]]
        self._pieces = piece_ids[order]
        self._sources, self._targets = (
            starts[order] + self._part,
            ends[order] + self._part,
        )
        self._firsts, self._lasts = (
            positions + np.arange(len(split_points) - 1)
            for positions in (split_points[:-1], split_points[1:])
        )
        self._steps = find_run_offsets(depths[order])
        self._weights = log_weights[self._pieces]
        self._n_pieces = len(log_weights)
        self._word_offsets = segment_ids[offsets]

    def log_marginals(self) -> np.ndarray:
        """Return the natural log of each word's total weight over all segmentations."""
        return reduce_lists(self._forward()[self._lasts], self._word_offsets)

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count under the posterior over segmentations, weighted by ``word_counts``."""
        forward = self._forward()
        edge_log_marginals = (
            forward[self._sources] + self._weights + self._backward()[self._targets]
        )
        posteriors = np.exp(edge_log_marginals - forward[self._lasts][self._part])
        segment_counts = np.repeat(word_counts, np.diff(self._word_offsets))
        return np.bincount(
            self._pieces, posteriors * segment_counts[self._part], self._n_pieces
        )

    def _forward(self) -> np.ndarray:
        return self._sweep(self._firsts, self._sources, self._targets, self._steps)

    def _backward(self) -> np.ndarray:
        return self._sweep(self._lasts, self._targets, self._sources, self._steps[::-1])

    def _sweep(
        self,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        step_offsets: np.ndarray,
    ) -> np.ndarray:
        log_totals = np.full(self._lasts[-1] + 1, -np.inf)
        log_totals[start_nodes] = 0
        for bounds in pairwise(step_offsets.tolist()):
            edges = slice(*sorted(bounds))
            np.logaddexp.at(
                log_totals,
                targets[edges],
                log_totals[sources[edges]] + self._weights[edges],
            )
        return log_totals
