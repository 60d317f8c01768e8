"""Byte-level substring deduplication using a distributed suffix array.

Suffixes are partitioned so that those sharing a long enough prefix are in the same block (see
``repeats``). Each block is sorted with the difference cover (DC3) algorithm: rank the sampled
triples, recurse on the ranks, then merge in the remaining suffixes. A substring is a duplicate if
and only if it is a common prefix of two adjacent suffixes in the suffix array.
"""

import numpy as np
from pyspark.sql import DataFrame

from rooftally.llm.repeats import Block, RepeatRemover
from rooftally.llm.suffix_array import common_prefix_lengths, suffix_array
from rooftally.llm.words import ByteTokens


def drop_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, max_pieces: int = 2048
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed
    ``spans`` (``start`` and ``end`` UTF-8 byte offsets) and the ``kept`` bytes. ``kept`` is binary
    because a span may end inside a multi-byte character.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches never cross document boundaries. Nothing is removed from null or empty texts or those
    shorter than ``min_bytes``. Rows with identical text count as duplicates regardless of their
    ids. Other columns are ignored.
    """
    remover = RepeatRemover(ByteTokens, min_bytes, long_adjacent_prefixes, max_pieces)
    return remover.remove(docs).withColumnRenamed("n_units", "n_bytes")


def long_adjacent_prefixes(
    block: Block, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return both spans of each prefix of at least ``min_bytes`` shared by adjacent suffixes."""
    text = block.text
    order = suffix_array(text)
    predecessors = np.empty_like(order)
    predecessors[order] = np.roll(order, 1)

    # Skip pairs whose match is already covered by the pair starting one byte earlier.
    is_continuation = np.zeros(len(text), bool)
    is_continuation[1:] = (np.diff(predecessors) == 1) & (text == text[predecessors])[
        :-1
    ]
    candidates = np.flatnonzero(~is_continuation)
    # Prefilter on the last byte of a minimum-length match, which rules out most candidates.
    last_bytes = text[min(min_bytes, len(text)) - 1 :]
    candidates = candidates[
        last_bytes.take(candidates, mode="clip")
        == last_bytes.take(predecessors[candidates], mode="clip")
    ]

    lengths = common_prefix_lengths(text, candidates, predecessors[candidates])
    candidates = candidates[lengths >= min_bytes]
    lengths = lengths[lengths >= min_bytes]
    starts = np.concatenate([candidates, predecessors[candidates]])
    return starts, starts + np.tile(lengths, 2)
