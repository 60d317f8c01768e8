"""Suffix array construction with the DC3 algorithm (Kärkkäinen, Sanders and Burkhardt, 2006)."""

import numpy as np

from rooftally.llm.arrays import is_run_start

# Limit on the number of symbols ``common_prefix_lengths`` compares per iteration.
COMPARISON_BATCH_SIZE = 2**19


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence of positive 31-bit integers."""
    size = len(text)
    if size < 2:
        return np.zeros(size, np.int64)
    padded = np.concatenate([text, np.zeros(3, np.int64)])
    base = int(text.max()) + 1
    pairs = padded[:-1] * base + padded[1:]
    if base * base * max(base, size + 1) >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # Sort the triples at positions 1 and 2 modulo 3. The first half ends in padding, which stops
    # comparisons from crossing into the second half.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples = pairs[sample] * base + padded[2:][sample]
    order = np.argsort(triples)
    ranks = np.empty(len(sample), np.int64)
    ranks[order] = np.cumsum(is_run_start(triples[order]))
    # Break ties between duplicate triples by recursing on the sequence of ranks.
    if ranks[order[-1]] < len(sample):
        order = suffix_array(ranks)
    sorted_sample = sample[order]
    return _merge_unsampled_suffixes(
        padded, pairs, sorted_sample[sorted_sample < size], size
    )


def _merge_unsampled_suffixes(
    padded: np.ndarray, pairs: np.ndarray, sorted_sample: np.ndarray, size: int
) -> np.ndarray:
    """Merge the suffixes at positions 0 modulo 3 into the sorted sample suffixes.

    Each comparison needs only one or two symbols before both suffixes reach sampled positions,
    whose ranks are already known.
    """
    ranks = np.zeros(size + 2, np.int64)
    ranks[sorted_sample] = np.arange(1, len(sorted_sample) + 1)
    one_symbol_keys = padded[:size] * (size + 1) + ranks[1:-1]
    two_symbol_keys = pairs[:size] * (size + 1) + ranks[2:]

    unsampled = 3 * np.argsort(one_symbol_keys[::3])
    is_mod1 = sorted_sample % 3 == 1
    positions = (
        np.arange(len(unsampled))
        + np.searchsorted(
            one_symbol_keys[sorted_sample[is_mod1]], one_symbol_keys[unsampled]
        )
        + np.searchsorted(
            two_symbol_keys[sorted_sample[~is_mod1]], two_symbol_keys[unsampled]
        )
    )
    merged = np.empty(size, np.int64)
    is_sampled = np.ones(size, bool)
    merged[positions], is_sampled[positions] = unsampled, False
    merged[is_sampled] = sorted_sample
    return merged


def common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length for each pair of suffix offsets.

    The offsets in each pair must differ, and the last symbol of ``text`` must be unique.
    """
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.flatnonzero(text[left] == text[right])
    num_compared = 1
    while len(active_pairs):
        step = max(
            min(2 * num_compared + 2, COMPARISON_BATCH_SIZE // len(active_pairs)), 1
        )
        offsets = np.arange(num_compared, num_compared + step)
        left_symbols = text.take(left[active_pairs, None] + offsets, mode="clip")
        mismatches = left_symbols != text.take(
            right[active_pairs, None] + offsets, mode="clip"
        )
        lengths[active_pairs] = num_compared + mismatches.argmax(1)
        active_pairs = active_pairs[~mismatches.any(1)]
        num_compared += step
    return lengths
