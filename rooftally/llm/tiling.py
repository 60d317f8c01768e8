"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np

from rooftally.llm.arrays import GOLDEN_GAMMA, mix64

# Initial search length, halved after each pass until it reaches the minimum match length.
FIRST_SEARCH_LENGTH = 20


class Tile(NamedTuple):
    item_start: int
    doc_start: int
    length: int


def karp_rabin(tokens: np.ndarray, length: int) -> np.ndarray:
    """Compute the polynomial hash, modulo 2**64, of every window of ``length`` uint64 tokens."""
    num_windows = max(len(tokens) - length + 1, 0)
    hashes = tokens[:num_windows].copy()
    for offset in range(1, length):
        hashes *= GOLDEN_GAMMA
        hashes += tokens[offset : offset + num_windows]
    return mix64(hashes)


def find_greedy_tiles(item: list[int], doc: list[int], min_match: int) -> list[Tile]:
    """Greedily select non-overlapping matches of at least ``min_match`` tokens, longest first.

    Each token in either sequence belongs to at most one tile. Ties are broken by the earliest start
    in ``item``, then in ``doc``.
    """
    item_unmarked = [True] * len(item)
    doc_unmarked = [True] * len(doc)
    tiles = []
    search_length = max(FIRST_SEARCH_LENGTH, min_match)
    while True:
        matches = list(
            _find_maximal_matches(item, item_unmarked, doc, doc_unmarked, search_length)
        )
        heapq.heapify(matches)
        while matches:
            neg_length, item_pos, doc_pos = heapq.heappop(matches)
            length = -neg_length
            unmarked = [
                item_unmarked[item_pos + i] and doc_unmarked[doc_pos + i]
                for i in range(length)
            ]
            if all(unmarked):
                item_unmarked[item_pos : item_pos + length] = [False] * length
                doc_unmarked[doc_pos : doc_pos + length] = [False] * length
                tiles.append(Tile(item_pos, doc_pos, length))
                continue
            # The match overlaps an existing tile, so requeue any unmarked runs that are long enough.
            for is_unmarked, run in groupby(unmarked):
                run_length = len(list(run))
                if is_unmarked and run_length >= search_length:
                    heapq.heappush(matches, (-run_length, item_pos, doc_pos))
                item_pos, doc_pos = item_pos + run_length, doc_pos + run_length
        if search_length == min_match or not any(item_unmarked):
            return tiles
        search_length = max(search_length // 2, min_match)


def _rolling_hashes(
    tokens: list[int], unmarked: list[bool], length: int
) -> Iterator[tuple[int, int]]:
    """Yield the start offset and rolling hash of each window of ``length`` unmarked tokens."""
    base, modulus = int(GOLDEN_GAMMA), 2**61 - 1
    base_power = pow(base, length, modulus)
    window_hash = run_length = 0
    for pos, token in enumerate(tokens):
        window_hash, run_length = (
            ((window_hash * base + token) % modulus, run_length + 1)
            if unmarked[pos]
            else (0, 0)
        )
        if run_length > length:
            window_hash = (window_hash - base_power * tokens[pos - length]) % modulus
        if run_length >= length:
            yield pos - length + 1, window_hash


def _find_maximal_matches(
    item: list[int],
    item_unmarked: list[bool],
    doc: list[int],
    doc_unmarked: list[bool],
    min_length: int,
) -> Iterator[tuple[int, int, int]]:
    """Find the maximal matches of at least ``min_length`` unmarked tokens.

    Yields ``(-length, item_pos, doc_pos)`` so that a min-heap pops the longest match first.
    """

    def tokens_match(item_pos: int, doc_pos: int) -> bool:
        in_bounds = 0 <= item_pos < len(item) and 0 <= doc_pos < len(doc)
        return (
            in_bounds
            and item_unmarked[item_pos]
            and doc_unmarked[doc_pos]
            and item[item_pos] == doc[doc_pos]
        )

    positions_by_hash = defaultdict(list)
    for item_pos, window_hash in _rolling_hashes(item, item_unmarked, min_length):
        positions_by_hash[window_hash].append(item_pos)
    for doc_pos, window_hash in _rolling_hashes(doc, doc_unmarked, min_length):
        for item_pos in positions_by_hash.get(window_hash, ()):
            if not tokens_match(item_pos - 1, doc_pos - 1):
                length = 0
                while tokens_match(item_pos + length, doc_pos + length):
                    length += 1
                if length >= min_length:
                    yield -length, item_pos, doc_pos
