from collections import defaultdict

import numpy as np
import pytest

from rooftally.llm.line_dedup import LineIndex, drop_repeated_lines
from rooftally.llm.perfect_hash import PerfectHash
from tests.helpers import assert_same_rows
from tests.llm.corpus import make_edge_case_rows, documents, generate_text

COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def reference_line_dedup(rows, min_chars: int, min_docs: int) -> list[tuple]:
    def normalise(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    ids_by_line = defaultdict(list)
    for doc_id, lines in doc_lines:
        for line_key in set(map(normalise, lines)):
            ids_by_line[line_key].append(doc_id)
    keep_id_by_line = {
        line_key: max((n for n in ids if n is not None), default=None)
        for line_key, ids in ids_by_line.items()
        if len(line_key) >= min_chars and len(ids) >= min_docs
    }
    return [
        (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        for doc_id, lines in doc_lines
        for kept_lines in [
            [
                line
                for line in lines
                if keep_id_by_line.get(normalise(line), doc_id) == doc_id
            ]
        ]
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 64, 50_000])
def test_hash_is_minimal_perfect_and_compact(size):
    keys = np.random.default_rng(size).integers(2**64, size=(size, 2), dtype=np.uint64)
    keys[: size // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert 64 * len(perfect_hash.words) < 3.5 * size + 400
    assert (perfect_hash.slots(keys + np.uint64(1)) < size).all()


@pytest.fixture(scope="module")
def rows():
    boundary_lines = [
        "я" * 39,
        "я" * 40,
        "Я" * 40,
        " " + "y" * 39,
        "\N{NO-BREAK SPACE}" + "z" * 39,
    ]
    boundary_rows = [(100 + n, "\n".join(boundary_lines)) for n in range(5)]
    # Line k appears in k documents.
    frequency_rows = [
        (200 + n, "\n".join(generate_text(k, 9) for k in range(n + 1, 31)))
        for n in range(30)
    ]
    return (
        make_edge_case_rows()
        + boundary_rows
        + frequency_rows
        + [(300, "\n".join([generate_text(99, 9)] * 8))]
    )


@pytest.fixture(scope="module")
def index(spark, rows):
    return LineIndex.build(documents(spark, rows), min_chars=40, keys_per_shard=3)


@pytest.mark.parametrize("max_broadcast_bytes", [2**20, 0])
@pytest.mark.parametrize("min_docs", [2, 5])
def test_broadcast_and_shuffle_lookups_match_reference(
    spark, rows, index, min_docs, max_broadcast_bytes
):
    docs = documents(spark, rows)
    actual = drop_repeated_lines(
        docs,
        40,
        min_docs,
        index,
        max_broadcast_bytes=max_broadcast_bytes,
        probes_per_task=30,
    )
    assert index.shards > 8
    assert actual.columns == docs.columns
    assert_same_rows(actual.select(*COLUMNS), reference_line_dedup(rows, 40, min_docs))


@pytest.mark.parametrize("few", [[], [(1, None), (2, generate_text(1, 20))]])
def test_input_without_duplicate_lines(spark, few):
    actual = drop_repeated_lines(documents(spark, few))
    assert_same_rows(actual.select(*COLUMNS), reference_line_dedup(few, 40, 5))
