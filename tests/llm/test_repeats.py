"""Test suffix-array and Lempel-Ziv deduplication against a brute-force window count."""

import random
from collections import Counter
from itertools import compress, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftally.llm import minimizers
from rooftally.llm.arrays import sizes_to_bounds
from rooftally.llm.repeats import Block
from rooftally.llm.substring_dedup import (
    BlockIndex,
    drop_repeated_words,
    factorize,
    long_factors,
)
from rooftally.llm.suffix_array import suffix_array
from rooftally.llm.suffix_dedup import drop_repeated_bytes, long_adjacent_prefixes
from tests.helpers import assert_same_rows, setting
from tests.llm.corpus import make_edge_case_rows, documents, generate_text

thorough_settings = settings(max_examples=300, deadline=None, database=None)
PIECES = st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=30), max_size=5)


def compute_repeat_mask(texts: list, window: int) -> list[list[bool]]:
    """Return a mask for each text, marking the positions covered by a repeated window."""
    windows = [
        [text[i : i + window] for i in range(len(text) - window + 1)] for text in texts
    ]
    counts = Counter(ngram for ngrams in windows for ngram in ngrams)
    masks = [[False] * len(text) for text in texts]
    for mask, ngrams in zip(masks, windows):
        for i, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                mask[i : i + window] = [True] * window
    return masks


def reference_result(rows, tokenize, window: int) -> list[tuple]:
    texts = [tokenize((text or "").encode()) for _, text in rows]
    result = []
    for (doc_id, _), text, mask in zip(rows, texts, compute_repeat_mask(texts, window)):
        runs = groupby(range(len(text)), mask.__getitem__)
        repeated_runs = (list(run) for is_repeated, run in runs if is_repeated)
        spans = [(run[0], run[-1] + 1) for run in repeated_runs]
        retained_tokens = list(
            compress(text, [not is_repeated for is_repeated in mask])
        )
        result.append((doc_id, len(text), sum(mask), spans, retained_tokens))
    return result


def words(text: bytes) -> tuple:
    return tuple(text.split())


def compare(spark, rows, unit: str, window: int, **options) -> None:
    deduplicate = drop_repeated_bytes if unit == "bytes" else drop_repeated_words
    tokenize = bytes if unit == "bytes" else words

    def get_retained_tokens(row) -> list:
        return list(row.kept if unit == "bytes" else words(row.text.encode()))

    actual = [
        (*row[:3], list(map(tuple, row.spans)), get_retained_tokens(row))
        for row in deduplicate(documents(spark, rows), window, **options).collect()
    ]
    assert_same_rows(actual, reference_result(rows, tokenize, window))


def make_block(pieces: list[list[int]]) -> Block:
    text = [
        n for i, piece in enumerate(pieces) for n in (*(10 + s for s in piece), i + 1)
    ]
    bounds = sizes_to_bounds([len(piece) + 1 for piece in pieces])
    return Block(np.array(text, np.int64), bounds[:-1], bounds[1:] - 1)


@thorough_settings
@given(
    st.lists(st.sampled_from([1, 2, 2**31 - 1]))
    | st.integers(0, 70).map(lambda n: [1] * n)
)
def test_suffixes_are_sorted(text):
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_array(np.array(text, np.int64)).tolist() == expected


@pytest.mark.parametrize("search", [long_adjacent_prefixes, long_factors])
@thorough_settings
@given(pieces=PIECES, window=st.integers(1, 8))
def test_search_covers_exactly_the_repeated_windows(search, pieces, window):
    block = make_block(pieces)
    mask = np.zeros(len(block.text), bool)
    for start, end in zip(*search(block, window)):
        mask[start:end] = True
    expected = compute_repeat_mask(list(map(tuple, pieces)), window)
    assert mask.tolist() == [
        flag for piece_mask in expected for flag in (*piece_mask, False)
    ]


def test_finds_repeat_spanning_two_short_factors():
    block = make_block([[1, 2, 3, 4, 5], [1, 2, 3], [6, 2, 3, 4, 5], [6, 2, 3]])
    starts, lengths = factorize(block, BlockIndex(block.text))
    assert (starts.tolist(), lengths.tolist()) == (
        [0, 3, 6, 10, 13, 16],
        [3, 2, 3, 3, 2, 3],
    )
    assert [offsets.tolist() for offsets in long_factors(block, 4)] == [
        [1, 11],
        [5, 15],
    ]


@thorough_settings
@given(
    st.lists(st.lists(st.integers(0, 1), max_size=60), max_size=5), st.integers(1, 13)
)
def test_pieces_partition_windows_and_equal_windows_share_a_seed(texts, window):
    symbols = np.array(sum(texts, []), np.uint8)
    bounds = sizes_to_bounds(list(map(len, texts)))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(minimizers, "WINDOWS_AT_ONCE", 37)
        pieces = minimizers.split_into_pieces(symbols, bounds, window)
    window_starts, seeds = [], {}
    for row, start, end, seed, may_repeat in zip(*pieces):
        ngrams = [
            symbols[i : i + window].tobytes() for i in range(start, end - window + 1)
        ]
        window_starts += [(row, i) for i in range(start, end - window + 1)]
        assert all(seeds.setdefault(ngram, seed) == seed for ngram in ngrams)
        assert may_repeat or len(set(ngrams)) == len(ngrams)
        assert window <= end - start < 2 * window
    rows = range(len(texts))
    limits = bounds[1:] - window + 1
    for row in rows:
        text = symbols[bounds[row] : bounds[row + 1]]
        row_pieces = minimizers.split_into_pieces(
            text, sizes_to_bounds([len(text)]), window
        )
        assert (row_pieces.starts + bounds[row]).tolist() == pieces.starts[
            pieces.rows == row
        ].tolist()
    assert window_starts == [
        (row, i) for row in rows for i in range(bounds[row], limits[row])
    ]


@pytest.mark.parametrize(("unit", "window"), [("bytes", 400), ("words", 35)])
def test_edge_case_rows_and_repeats_at_length_threshold(spark, unit, window):
    def make_passage(seed: int, length: int) -> str:
        return (
            generate_text(seed, 500)[:length]
            if unit == "bytes"
            else f" {generate_text(seed, length)} "
        )

    boundary_rows = [
        (
            100 + 2 * length + copy_index,
            f"{delimiter}{make_passage(length, length)}{delimiter}",
        )
        for length in (window - 1, window)
        for copy_index, delimiter in enumerate("<>")
    ]
    overlap_rows = [
        (900, generate_text(5, 100)[:330]),
        (901, generate_text(5, 100)[330:660]),
        (902, generate_text(5, 100)),
    ]
    compare(spark, make_edge_case_rows() + boundary_rows + overlap_rows, unit, window)


@pytest.mark.parametrize("max_pieces", [100_000, 12, 1])
@pytest.mark.parametrize(("unit", "window"), [("bytes", 24), ("words", 12)])
def test_skewed_seeds_and_small_batches_do_not_affect_results(
    spark, unit, window, max_pieces
):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("aab", k=rng.randrange(70))) for _ in range(60)]
    texts += [
        f"{generate_text(n, 4)} {generate_text(0, 20)} {generate_text(-n, n % 5)}"
        for n in range(1, 30)
    ]
    texts += [generate_text(100 + n // 2, 15) for n in range(9)]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "11"):
        compare(spark, list(enumerate(texts)), unit, window, max_pieces=max_pieces)


@pytest.mark.parametrize("unit", ["bytes", "words"])
def test_handles_empty_input(spark, unit):
    compare(spark, [], unit, 5)


def test_word_deduplication_preserves_whitespace(spark):
    docs = documents(spark, [(1, " a\n\nb c\td  e\n"), (2, "b c d")])
    deduplicated_df = drop_repeated_words(docs, 3).select("doc_id", "text")
    assert_same_rows(deduplicated_df, [(1, " a\n\ne\n"), (2, "")])
