import hashlib
from collections import Counter, defaultdict

import pytest

from rooftally.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    fold_case_and_spaces,
)
from tests.helpers import assert_same_rows, setting, to_tuples
from tests.llm.corpus import make_edge_case_rows, documents, generate_text


def reference_decisions(rows, select_keep_id) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[(text or "").encode()].append(doc_id)
    return [
        (doc_id, keep_id, len(ids), doc_id == keep_id, hashlib.sha256(text).digest())
        for text, ids in ids_by_text.items()
        for keep_id in [select_keep_id((n for n in ids if n is not None), default=None)]
        for doc_id in ids
    ]


@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_edge_case_rows_match_reference(spark, keep, best):
    actual = find_exact_duplicates(documents(spark, make_edge_case_rows()), keep=keep)
    assert_same_rows(
        actual.drop("key"), reference_decisions(make_edge_case_rows(), best)
    )


def test_merges_groups_across_range_partitions_and_batches(spark):
    prefix = generate_text(0, 40)
    texts = (
        [generate_text(1, 30)] * 10
        + [f"{prefix} {n}" for n in range(13)]
        + list("abcdefg")
    )
    rows = [(n, texts[n * 7 % 30]) for n in range(900)] + [(900, prefix)]
    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "47"),
    ):
        actual = find_exact_duplicates(documents(spark, rows))
    assert_same_rows(actual.drop("key"), reference_decisions(rows, min))


def test_keeps_one_row_per_normalised_text(spark):
    rows = [(3, "A  b"), (2, "a B\n"), (2, "a b"), (5, "c"), (5, "c")]
    rows += [(None, "d"), (7, None), (6, " ")]
    docs = documents(spark, rows)
    deduplicated = drop_exact_duplicates(docs, normalise=fold_case_and_spaces)
    assert deduplicated.columns == docs.columns
    assert Counter(to_tuples(deduplicated.select("doc_id"))) == Counter(
        [(2,), (5,), (None,), (6,)]
    )


def test_empty_table(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
