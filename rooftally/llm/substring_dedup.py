"""Word-level substring deduplication using relative Lempel-Ziv parsing.

The corpus serves as its own dictionary and is partitioned so that all long matches for a piece of
a document are in one block (see ``repeats``). Each block is indexed and its pieces are greedily
factorized against it: a factor is the longest word sequence, starting where the previous factor
ended, that also occurs elsewhere in the block. Long factors are duplicate spans. A duplicate can
also cross a factor boundary, so windows that span a boundary are checked as well.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rooftally.llm.arrays import concat_ranges
from rooftally.llm.repeats import Block, RepeatRemover
from rooftally.llm.suffix_array import common_prefix_lengths, suffix_array
from rooftally.llm.words import WordTokens


def drop_repeated_words(
    docs: DataFrame, min_words: int = 35, max_pieces: int = 16384
) -> DataFrame:
    """Remove every sequence of at least ``min_words`` words that occurs more than once.

    Words are split on whitespace and compared without normalization. Returns one row per document:
    ``doc_id``, ``n_words``, ``n_removed``, the maximal removed ``spans`` (``start`` and ``end``
    word offsets) and the remaining ``text``, with each word's trailing whitespace preserved.

    All occurrences are removed, including overlapping ones and those within a single document.
    Nothing is removed from null or empty texts or those shorter than ``min_words``; null becomes
    an empty string. Rows with identical text count as duplicates regardless of their ids. Other
    columns are ignored.
    """
    deduplicated = RepeatRemover(
        WordTokens, min_words, long_factors, max_pieces
    ).remove(docs)
    return deduplicated.select(
        "doc_id",
        col("n_units").alias("n_words"),
        "n_removed",
        "spans",
        col("kept").cast("string").alias("text"),
    )


class BlockIndex:
    """Suffix array index for longest-match queries within a block."""

    def __init__(self, text: np.ndarray):
        self.text, self.order = text, suffix_array(text)
        self.rank = np.empty_like(self.order)
        self.rank[self.order] = np.arange(len(text))

    def longest_match(self, starts: np.ndarray) -> np.ndarray:
        """Return the length in words of the longest match elsewhere in the block for each start."""
        predecessors, successors = (
            self.order.take(self.rank[starts] + delta, mode="wrap") for delta in (-1, 1)
        )
        return np.maximum(
            common_prefix_lengths(self.text, starts, predecessors),
            common_prefix_lengths(self.text, starts, successors),
        )


def factorize(block: Block, index: BlockIndex) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and lengths of the greedy factors, sorted by offset.

    Unmatched words have length 0. Parsing is vectorized, with one factor per piece per iteration.
    """
    starts = [block.starts[:0]]
    lengths = [block.starts[:0]]
    cursors, ends = block.starts, block.ends
    while len(cursors):
        starts.append(cursors)
        lengths.append(index.longest_match(cursors))
        cursors = cursors + np.maximum(lengths[-1], 1)
        cursors, ends = cursors[cursors < ends], ends[cursors < ends]
    starts = np.concatenate(starts)
    lengths = np.concatenate(lengths)
    order = np.argsort(starts)
    return starts[order], lengths[order]


def long_factors(block: Block, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Find factors of at least ``min_words`` words and duplicate windows that cross factors."""
    index = BlockIndex(block.text)
    starts, lengths = factorize(block, index)
    ends = starts + lengths
    is_long = lengths >= min_words

    # The part of a duplicate window after a boundary is itself a match. The next factor is the
    # longest match at that position, so the window must end within it.
    boundaries = ends[:-1]
    min_starts = np.maximum(starts[:-1], boundaries - min_words) + 1
    max_starts = np.minimum(boundaries - 1, ends[1:] - min_words)
    counts = np.where(
        boundaries == starts[1:], np.maximum(max_starts - min_starts + 1, 0), 0
    )
    window_starts = concat_ranges(min_starts, counts)
    window_starts = window_starts[index.longest_match(window_starts) >= min_words]
    return (
        np.concatenate([starts[is_long], window_starts]),
        np.concatenate([ends[is_long], window_starts + min_words]),
    )
