"""Content-defined chunking with minimizers, so that identical windows get the same seed."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from rooftally.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_part_ids,
    concat_ranges,
    is_run_start,
)

# Windows hashed per batch, sized to fit the CPU cache regardless of text length.
WINDOWS_AT_ONCE = 2**15


class Pieces(NamedTuple):
    """Runs of windows sharing a seed. ``recurs`` flags pieces that may have duplicate windows."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    seeds: np.ndarray
    recurs: np.ndarray


def split_into_pieces(symbols: np.ndarray, bounds: np.ndarray, window: int) -> Pieces:
    """Assign each window of the texts delimited by ``bounds`` to exactly one piece.

    A window's seed is its minimizer: the smallest hash of its n-grams, where n is a third of the
    window size. Every piece is shorter than twice the window size. How a text is split does not
    depend on the adjacent texts.
    """
    ngram_size = max(window // 3, 1)
    ngrams_per_window = window - ngram_size + 1
    runs = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool))]
    for batch_start in range(0, len(symbols) - window + 1, WINDOWS_AT_ONCE):
        batch = symbols[
            batch_start : batch_start + WINDOWS_AT_ONCE + window - 1
        ].astype(np.uint64)
        ngram_hashes = mix64(_sliding_reduce(batch, ngram_size, _chain))
        minimizers = _sliding_reduce(
            ngram_hashes,
            ngrams_per_window,
            lambda left, right, _: np.minimum(left, right),
        )
        run_offsets = np.flatnonzero(is_run_start(minimizers))
        runs.append(
            (
                batch_start + run_offsets,
                minimizers[run_offsets],
                _is_repeated_seed(minimizers[run_offsets], ngram_hashes),
            )
        )
    run_starts, seeds, may_repeat = map(np.concatenate, zip(*runs))
    # Merge runs that span batches. Repeats are only detected within a batch, so flag these runs.
    is_first_part = is_run_start(seeds)
    may_repeat[:-1] |= ~is_first_part[1:]
    run_starts, seeds, may_repeat = (
        values[is_first_part] for values in (run_starts, seeds, may_repeat)
    )

    # Windows starting at or after a text's limit would extend past the end of that text.
    limits = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    split_points = np.sort(np.concatenate([run_starts, bounds, limits]))
    split_points = split_points[is_run_start(split_points)]
    rows = np.searchsorted(bounds, split_points[:-1], "right") - 1
    piece_counts = np.where(
        split_points[:-1] < limits[rows],
        -(-np.diff(split_points) // ngrams_per_window),
        0,
    )
    segment_ids = sizes_to_part_ids(piece_counts)
    starts = concat_ranges(split_points[:-1], piece_counts, ngrams_per_window)
    ends = (
        np.minimum(starts + ngrams_per_window, split_points[1:][segment_ids])
        + window
        - 1
    )
    run_ids = np.searchsorted(run_starts, starts, "right") - 1
    return Pieces(
        rows[segment_ids],
        starts,
        ends,
        seeds[run_ids].view(np.int64),
        may_repeat[run_ids],
    )


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining spans of doubling length."""
    span_length = 1
    while span_length < width:
        shift = min(span_length, width - span_length)
        values = combine(values[:-shift], values[shift:], span_length)
        span_length += shift
    return values


def _chain(left: np.ndarray, right: np.ndarray, span_length: int) -> np.ndarray:
    hashes = left * np.uint64(pow(int(GOLDEN_GAMMA), span_length, 2**64))
    hashes += right
    return hashes


def _is_repeated_seed(seeds: np.ndarray, ngram_hashes: np.ndarray) -> np.ndarray:
    """Return whether each seed occurs more than once in ``ngram_hashes``."""
    prefilter = np.zeros(2**16, bool)
    prefilter[seeds.astype(np.uint16)] = True
    candidates = np.sort(ngram_hashes[prefilter.take(ngram_hashes.astype(np.uint16))])
    return (
        np.searchsorted(candidates, seeds, "right") - np.searchsorted(candidates, seeds)
        > 1
    )
