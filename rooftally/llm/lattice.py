"""Subword segmentation lattices and the forward-backward algorithm over them."""

import base64
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from rooftally.llm.arrays import (
    sizes_to_bounds,
    flatten,
    sizes_to_part_ids,
    concat_ranges,
    is_run_start,
)

# Long words are split into chunks of this many bytes for vectorization. Results are unaffected.
STRETCH_BYTES = 256

# Matching pieces are held in memory for about this many positions at a time, for any word length.
PLACES_AT_ONCE = 2**19

# Substitute for log(0) that stays finite under subtraction.
LOG_ZERO = np.float32(-1e30)

# Marks a position with no byte; it matches no trie transition.
SENTINEL_BYTE = -(2**62)


class Vocabulary(NamedTuple):
    """A trie of subword pieces. Transition ``steps[n]`` (256 * parent + byte) leads to node n + 1."""

    steps: pd.Index
    piece_at_node: np.ndarray
    size: int


def build_vocabulary(pieces: Sequence[bytes]) -> Vocabulary:
    """Build a vocabulary of the distinct pieces in order, followed by any missing single bytes."""
    pieces = list(
        dict.fromkeys(
            [*filter(None, pieces), *(bytes([value]) for value in range(256))]
        )
    )
    transitions: dict[int, int] = {}
    terminal_nodes = []
    for piece in pieces:
        node = 0
        for value in piece:
            node = transitions.setdefault(256 * node + value, len(transitions) + 1)
        terminal_nodes.append(node)
    piece_at_node = np.full(len(transitions) + 1, -1, np.int32)
    piece_at_node[terminal_nodes] = np.arange(len(pieces))
    return Vocabulary(pd.Index(np.array(list(transitions))), piece_at_node, len(pieces))


def read_vocabulary(path: str) -> Vocabulary:
    """Read a tiktoken rank file, which has one base64-encoded piece and its rank per line."""
    fields = Path(path).read_bytes().split()
    return build_vocabulary([base64.b64decode(field) for field in fields[::2]])


def _find_matching_pieces(
    vocabulary: Vocabulary,
    byte_values: np.ndarray,
    next_position: np.ndarray,
    source: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (sources, targets, pieces) for the matches of each length, shortest first.

    Consuming ``byte_values[i]`` advances from position ``i`` to ``next_position[i]``.
    """
    position = source
    node = np.zeros(len(source), np.int64)
    while len(source):
        node = vocabulary.steps.get_indexer(256 * node + byte_values[position]) + 1
        active = np.flatnonzero(node)
        source = source[active]
        position = next_position[position[active]]
        node = node[active]
        piece = vocabulary.piece_at_node[node]
        matches = np.flatnonzero(piece >= 0)
        yield source[matches], position[matches], piece[matches]


def _find_entry_points(
    vocabulary: Vocabulary, data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the entry points and the maximum distance a piece extends past a chunk boundary.

    An entry point is a position where a segmentation can start, enter a chunk or end.
    """
    sizes = np.diff(bounds)
    long_words = np.flatnonzero(sizes > STRETCH_BYTES)
    position = concat_ranges(bounds[long_words], sizes[long_words])
    offset = concat_ranges(0 * long_words, sizes[long_words])
    indices = np.arange(len(position))
    byte_values = data[position]
    next_indices = indices + 1
    is_entry_point = np.zeros(len(data), bool)
    is_entry_point[bounds[:-1]] = is_entry_point[bounds[1:] - 1] = True
    max_overlap = 0
    for batch in np.split(indices, indices[PLACES_AT_ONCE::PLACES_AT_ONCE]):
        for source, target, _ in _find_matching_pieces(
            vocabulary, byte_values, next_indices, batch
        ):
            overlap = (
                offset[target] - (offset[source] // STRETCH_BYTES + 1) * STRETCH_BYTES
            )
            is_entry_point[position[target[overlap >= 0]]] = True
            max_overlap = overlap.max(initial=max_overlap)
    return np.flatnonzero(is_entry_point), max_overlap


class _Lanes:
    """Byte ranges (lanes), longest first, with every matching piece starting before a lane's stop.

    Lattice nodes are numbered in column-major order, so one array operation advances all lanes.
    """

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, extents: np.ndarray):
        starts, stops, sizes = extents
        column_sizes = np.cumsum(np.bincount(sizes)[::-1])[::-1]
        self.column_bounds = sizes_to_bounds(column_sizes)
        column = sizes_to_part_ids(column_sizes)
        nodes = np.arange(len(column))
        lane = nodes - self.column_bounds[column]
        position = starts[lane] + column
        byte_values = np.where(column < sizes[lane], data[position], SENTINEL_BYTE)
        edges_by_column = [[] for _ in column_sizes]
        sources = np.flatnonzero(position < stops[lane])
        for edges in _find_matching_pieces(
            vocabulary, byte_values, nodes + column_sizes[column], sources
        ):
            bounds = np.searchsorted(edges[0], self.column_bounds)
            for i in np.flatnonzero(np.diff(bounds)):
                edges_by_column[i].append(
                    tuple(array[bounds[i] : bounds[i + 1]] for array in edges)
                )
        # Edge groups as (sources, targets, pieces). No node occurs twice within a group.
        self.edges = [group for groups in edges_by_column for group in groups]

    def forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each node's log-probability, summed over all paths from the start of its lane."""
        return self._sum_paths(
            np.arange(self.column_bounds[1]), 0, self.edges, log_probabilities
        )

    def uses(
        self,
        log_probabilities: np.ndarray,
        end_nodes: np.ndarray,
        log_weights: np.ndarray,
    ) -> np.ndarray:
        """Return the weighted count of each piece over all paths to ``end_nodes``."""
        reversed_edges = [
            (target, source, piece) for source, target, piece in reversed(self.edges)
        ]
        log_alpha = self.forward(log_probabilities)
        log_beta = self._sum_paths(
            end_nodes, log_weights, reversed_edges, log_probabilities
        )
        source, target, piece = map(np.concatenate, zip(*self.edges))
        edge_counts = np.exp(
            log_alpha[source, 0] + log_probabilities[piece, 0] + log_beta[target, 0]
        )
        return np.bincount(piece, edge_counts, len(log_probabilities))

    def _sum_paths(
        self,
        start_nodes: np.ndarray,
        initial: np.ndarray | float,
        edges: list,
        log_probabilities: np.ndarray,
    ) -> np.ndarray:
        log_sums = np.full(
            (self.column_bounds[-1], log_probabilities.shape[1]), LOG_ZERO
        )
        log_sums[start_nodes] = initial
        for source, target, piece in edges:
            incoming = log_sums.take(source, 0) + log_probabilities.take(piece, 0)
            current = log_sums.take(target, 0)
            abs_diff = np.minimum(np.abs(incoming - current), np.float32(30))
            log_sums[target] = np.maximum(incoming, current) + np.log1p(
                np.exp(-abs_diff)
            )
        return log_sums


class Lattice:
    """A lattice of every matching piece at every position in a batch of space-prefixed words.

    Each word is split into chunks. A chunk has one *lane* per entry point, where an earlier piece
    may end. A *hop* sums all paths from the start of a lane to a later entry point. Chaining hops
    also accounts for pieces that cross chunk boundaries. A short word has one lane and one hop.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        self.vocabulary = vocabulary
        word_bytes, bounds = flatten(words)
        delimiters = np.tile([ord(" "), SENTINEL_BYTE], len(words))
        self.data = np.insert(
            word_bytes.astype(np.int64), np.repeat(bounds, 2)[1:-1], delimiters
        )
        bounds = bounds + 2 * np.arange(len(bounds))
        entry_points, max_overlap = _find_entry_points(vocabulary, self.data, bounds)
        entry_bounds = np.searchsorted(entry_points, bounds)
        self.firsts = entry_bounds[:-1]
        self.lasts = entry_bounds[1:] - 1
        self.word_of_entrance = word_ids = sizes_to_part_ids(np.diff(entry_bounds))

        # A lane's pieces start before its stop, but may extend up to max_overlap bytes past it.
        word_ends = bounds[word_ids + 1] - 1
        chunk_ids, chunk_offsets = np.divmod(
            entry_points - bounds[word_ids], STRETCH_BYTES
        )
        stops = np.minimum(entry_points - chunk_offsets + STRETCH_BYTES, word_ends)
        sizes = np.minimum(stops + max_overlap, word_ends) - entry_points
        lanes = np.flatnonzero(sizes)
        lanes = lanes[np.argsort(-sizes[lanes].astype(np.int16), kind="stable")]
        self.extents = starts, stops, sizes = np.stack([entry_points, stops, sizes])[
            :, lanes
        ]

        first_targets = np.searchsorted(entry_points, stops)
        hop_counts = (
            np.searchsorted(entry_points, starts + sizes, "right") - first_targets
        )
        self.hop_lanes = sizes_to_part_ids(hop_counts)
        self.hop_targets = concat_ranges(first_targets, hop_counts)
        self.hop_sources = lanes[self.hop_lanes]
        self.hop_sizes = entry_points[self.hop_targets] - entry_points[self.hop_sources]
        chunk_ids = chunk_ids[self.hop_sources]
        self.hops = np.split(
            np.argsort(chunk_ids, kind="stable"), np.cumsum(np.bincount(chunk_ids))
        )

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's marginal log-likelihood under each column of ``log_probabilities``."""
        return self._chain(self._hop_sums(log_probabilities), backwards=False)[
            self.lasts
        ]

    def expected_uses(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece over all segmentations under a single model."""
        piece_scores = np.ascontiguousarray(log_probabilities)[:, None]
        hop_sums = self._hop_sums(piece_scores)
        word_ids = self.word_of_entrance[self.hop_sources]
        log_alpha, log_beta = (
            self._chain(hop_sums, backwards) for backwards in (False, True)
        )
        log_scale = np.log(word_counts)[:, None] - log_alpha[self.lasts]
        log_weights = (
            log_alpha[self.hop_sources]
            + log_beta[self.hop_targets]
            + log_scale[word_ids]
        )
        batch_counts = (
            lanes.uses(piece_scores, end_nodes, log_weights[hops])
            for lanes, hops, end_nodes in self._portions()
        )
        return sum(batch_counts, np.zeros(len(piece_scores)))

    def _portions(self) -> Iterator[tuple[_Lanes, slice, np.ndarray]]:
        """Yield batches of lanes, each with its slice of hops and their end nodes."""
        batch_ids = sizes_to_bounds(self.extents[2])[:-1] // PLACES_AT_ONCE
        for start, stop in pairwise(
            [*np.flatnonzero(is_run_start(batch_ids)), len(batch_ids)]
        ):
            lanes = _Lanes(self.vocabulary, self.data, self.extents[:, start:stop])
            hops = slice(*np.searchsorted(self.hop_lanes, [start, stop]))
            end_nodes = (
                lanes.column_bounds[self.hop_sizes[hops]] + self.hop_lanes[hops] - start
            )
            yield lanes, hops, end_nodes

    def _hop_sums(self, log_probabilities: np.ndarray) -> np.ndarray:
        log_sums = np.empty((len(self.hop_lanes), log_probabilities.shape[1]))
        for lanes, hops, end_nodes in self._portions():
            log_sums[hops] = lanes.forward(log_probabilities)[end_nodes]
        return log_sums

    def _chain(self, hop_sums: np.ndarray, backwards: bool) -> np.ndarray:
        """Return each entry point's log-probability, summed over all hop sequences.

        Sequences run from the start of the word, or to its end if ``backwards`` is true.
        """
        direction = -1 if backwards else 1
        sources, targets = (self.hop_sources, self.hop_targets)[::direction]
        log_sums = np.full((len(self.word_of_entrance), hop_sums.shape[1]), -np.inf)
        log_sums[self.lasts if backwards else self.firsts] = 0
        for hops in self.hops[::direction]:
            np.logaddexp.at(
                log_sums, targets[hops], log_sums[sources[hops]] + hop_sums[hops]
            )
        return log_sums
