import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from rooftally.llm.queries import read_corpus_table, simhash_near_dedup
from rooftally.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.helpers import assert_same_rows, to_tuples
from tests.llm.corpus import make_edge_case_rows, documents


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def find_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_groups(rows) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    indices = range(len(rows))
    edges = (
        (a, b)
        for a, b in combinations(indices, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    )
    components = find_connected_components(indices, edges)
    return [
        (
            doc_id,
            fingerprints[i],
            min({rows[j][0] for j in components[i]} - {None}, default=None),
        )
        for i, (doc_id, _) in enumerate(rows)
    ]


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(0, 64), (1, 2), (2, 999), (2, 3), (2, 0), (3, 3)]
)
def test_connected_components_match_brute_force(spark, max_distance, max_bucket):
    rng = random.Random(max_distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(300):
        bits = rng.choice([range(64), range(32), range(32, 64)])
        flipped_bits = rng.sample(bits, rng.randint(1, 4))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = {value - 2**63 for value in fingerprints}
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")

    edges = to_tuples(find_close_pairs(df, max_distance, max_bucket))

    assert all(hamming_distance(*edge) <= max_distance for edge in edges)
    close_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, close_pairs
    )


def test_edge_case_rows_match_reference(spark):
    actual = find_near_duplicate_groups(
        documents(spark, make_edge_case_rows())
    ).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual]
    assert_same_rows(actual, reference_groups(make_edge_case_rows()))


def test_keeps_one_row_per_group_including_skewed_groups(spark, tiny_groups):
    rows = [
        (None, "a b c"),
        (4, "A b  c"),
        (4, "a b c"),
        (9, ""),
        (8, None),
        (None, "alone"),
    ]
    docs = documents(spark, rows + [(20 + n // 2, "many copies") for n in range(60)])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [4, 8, None, 20]
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_all_pairs_comparison(spark, sample_dir, tmp_path):
    rows = to_tuples(read_corpus_table(spark, sample_dir).select("doc_id", "text"))
    rows += [(-1 - doc_id, f"{text} one more word") for doc_id, text in rows[::4]]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in reference_groups(rows)
    ]
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert_same_rows(simhash_near_dedup(spark, str(tmp_path)), expected)
