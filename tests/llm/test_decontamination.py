"""Tests for benchmark decontamination. The benchmark items defined here are synthetic."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftally.llm import decontamination, tiling
from rooftally.llm.decontamination import (
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contamination,
)
from rooftally.llm.queries import benchmark_contamination, read_corpus_table
from tests.helpers import assert_same_rows
from tests.llm.corpus import make_edge_case_rows, documents, generate_text

ITEM = [f"word{n}" for n in range(40)]
TOKENS = st.lists(st.integers(1, 3), max_size=30)


def benchmark(spark, texts: list[str | None]):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def reference_tiles(item: list, doc: list, min_match: int) -> list[tuple]:
    item, doc, tiles = list(item), list(doc), []

    def get_match_length(item_start: int, doc_start: int) -> int:
        pairs = [*zip(item[item_start:], doc[doc_start:]), (0, 1)]
        return next(
            n
            for n, (item_token, doc_token) in enumerate(pairs)
            if item_token != doc_token
        )

    while True:
        candidates = [
            (a, b, get_match_length(a, b))
            for a in range(len(item))
            for b in range(len(doc))
        ]
        item_start, doc_start, length = max(
            candidates, key=lambda tile: tile[2], default=(0, 0, 0)
        )
        if length < min_match:
            return tiles
        tiles.append((item_start, doc_start, length))
        item[item_start : item_start + length], doc[doc_start : doc_start + length] = [
            -1
        ] * length, [-2] * length


@settings(max_examples=300, deadline=None, database=None)
@given(TOKENS, TOKENS, st.integers(1, 4), st.integers(1, 9))
def test_rolling_hash_tiling_matches_brute_force(
    item, doc, min_match, first_search_length
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tiling, "FIRST_SEARCH_LENGTH", first_search_length)
        assert tiling.find_greedy_tiles(item, doc, min_match) == reference_tiles(
            item, doc, min_match
        )


def test_detects_reordered_and_reformatted_items(spark):
    passages = [" ".join(ITEM[start : start + 5]) for start in range(0, 40, 5)]
    cases = {
        101: (f"{generate_text(1, 50_000)} {' '.join(ITEM)}", 1.0, 1),
        102: (" … ".join(reversed(passages)), 1.0, 8),
        103: (",\n".join(ITEM[:20]).upper(), 0.5, 1),
        104: (" ".join(ITEM[:19]), 0.0, 0),
        105: (" ".join(ITEM[:10] * 9), 0.0, 0),
        106: (
            " and ".join(
                " ".join(ITEM[start : start + 4]) for start in range(0, 40, 4)
            ),
            0.0,
            0,
        ),
    }
    rows = [(doc_id, text) for doc_id, (text, *_) in cases.items()]
    rows += [(None, cases[102][0]), rows[2]]
    docs = documents(spark, rows + make_edge_case_rows())
    items = benchmark(spark, [None, "", "two words", " ".join(ITEM), ". ".join(ITEM)])

    outcomes = {text: outcome for text, *outcome in cases.values()}
    expected = []
    for doc_id, text in rows + make_edge_case_rows():
        coverage, num_tiles = outcomes.get(text, (0.0, 0))
        expected.append(
            (
                doc_id,
                num_tiles > 0,
                int(num_tiles > 0),
                coverage,
                3 if num_tiles else None,
                num_tiles,
            )
        )
    assert_same_rows(flag_contamination(docs, items), expected)
    assert_same_rows(
        drop_contaminated(docs, items),
        documents(spark, rows[3:6] + make_edge_case_rows()),
    )


@pytest.mark.parametrize("filter_bits", [2**28, 64])
def test_finds_all_overlaps_with_shared_templates_or_saturated_filter(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    rng = random.Random(2)
    template = "which of the following holds".split()
    items = [template + rng.choices("abcd", k=rng.randrange(14)) for _ in range(14)]
    texts = [rng.choices("abcde", k=25) + template * (n % 2) for n in range(30)]
    expected = [
        (doc_id, items.index(item), covered / len(item), tiles)
        for doc_id, text in enumerate(texts)
        for item in map(list, set(map(tuple, items)))
        for tiles in [reference_tiles(item, text, 3)]
        if (covered := sum(tile[2] for tile in tiles)) / len(item) >= 0.6
    ]
    actual = find_benchmark_overlaps(
        documents(spark, list(enumerate(map(" ".join, texts)))),
        benchmark(spark, list(map(" ".join, items))),
        min_match=3,
        min_coverage=0.6,
    )
    assert len(expected) > 40
    assert_same_rows(
        [(*row[:3], list(map(tuple, row.tiles))) for row in actual.collect()], expected
    )


def test_empty_tables(spark):
    docs = documents(spark, [(1, " ".join(ITEM))])
    items = benchmark(spark, [" ".join(ITEM)])
    assert flag_contamination(docs.limit(0), items).isEmpty()
    assert drop_contaminated(docs, items.limit(0)).count() == 1


def test_query_flags_all_verbatim_matches_and_few_other_documents(spark, sample_dir):
    def normalise(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalise(row.text)
        for row in read_corpus_table(spark, sample_dir, "benchmark").collect()
    ]
    texts = {
        row.doc_id: normalise(row.text)
        for row in read_corpus_table(spark, sample_dir).collect()
    }
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flags = dict(
        row[:2] for row in benchmark_contamination(spark, sample_dir).collect()
    )
    assert flags.keys() == texts.keys()
    assert verbatim_ids and all(flags[doc_id] for doc_id in verbatim_ids)
    assert sum(flags.values()) < len(verbatim_ids) + 0.02 * len(texts)
