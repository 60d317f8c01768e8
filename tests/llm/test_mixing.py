import struct
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
import xxhash
from pyspark.sql.functions import lit

from rooftally.llm.mixing import (
    MixtureConfig,
    Weights,
    allocate_leaf_budgets,
    mix_sources,
    build_mixture_manifest,
)
from rooftally.llm.queries import TRAINING_MIX, read_corpus_table, source_mixture
from tests.helpers import assert_same_rows, to_tuples
from tests.llm.corpus import make_edge_case_rows, documents

LEAVES = [
    ("web", "en", "blogs", 1000),
    ("web", "en", "forums", 10),
    ("web", "de", "news", 1000),
    ("books", "en", "novels", 30),
    ("books", "de", "poems", 200),
    ("books", None, None, 0),
]


@pytest.mark.parametrize(
    ("recipe", "budgets"),
    [
        # Blogs cover the shortfall in forums, and poems in novels; each domain still gets half.
        (MixtureConfig(tokens=400), [90, 10, 100, 30, 170, 0]),
        # Budget is reallocated to web only once the books domain is exhausted.
        (MixtureConfig(tokens=1030), [390, 10, 400, 30, 200, 0]),
        (MixtureConfig(tokens=10**6, max_epochs=1.5), [1500, 15, 1500, 45, 300, 0]),
        (
            MixtureConfig(
                tokens=101,
                domain_weights=Weights({"web": 1}, 0),
                lang_weights=Weights({"en": 2}),
            ),
            [57, 10, 34, 0, 0, 0],
        ),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark, recipe, budgets):
    leaves = spark.createDataFrame(
        LEAVES, "domain string, lang string, source string, tokens long"
    )
    allocated = {
        row.source: row.budget
        for row in allocate_leaf_budgets(leaves, recipe).collect()
    }
    assert [allocated[source] for _, _, source, _ in LEAVES] == budgets


def lot(seed: int, epoch: int, doc_id: int) -> int:
    hash_value = 42
    for fmt, number in (("<i", seed), ("<i", epoch), ("<q", doc_id)):
        hash_value = xxhash.xxh64_intdigest(struct.pack(fmt, number), hash_value)
    return hash_value ^ 2**63


def test_each_leaf_fills_its_budget_in_epoch_and_hash_order(spark, sample_dir):
    mixture = source_mixture(spark, sample_dir).collect()
    budgets = {(row.domain, row.lang, row.source): row.leaf_budget for row in mixture}
    leaves = defaultdict(dict)
    for doc in read_corpus_table(spark, sample_dir).collect():
        leaves[doc.lang, doc.source][doc.doc_id] = len(doc.text.encode().split())

    expected = []
    for (_, *leaf), remaining in budgets.items():
        for epoch in range(2):
            token_counts = leaves[tuple(leaf)]
            for doc_id in sorted(
                token_counts, key=lambda n: lot(TRAINING_MIX.seed, epoch, n)
            ):
                expected += [(doc_id, epoch, token_counts[doc_id])] * (remaining > 0)
                remaining -= token_counts[doc_id]
        assert remaining <= 0
    assert sorted((row.doc_id, row.epoch, row.n_tokens) for row in mixture) == sorted(
        expected
    )
    assert {row.epoch for row in mixture} == {0, 1}

    total = sum(budgets.values())
    assert total == int(
        0.8 * sum(sum(token_counts.values()) for token_counts in leaves.values())
    )
    for domain, weight in TRAINING_MIX.domain_weights.named.items():
        allocated = sum(budget for leaf, budget in budgets.items() if leaf[0] == domain)
        assert allocated == pytest.approx(weight * total, abs=1)


def test_larger_budget_yields_superset_regardless_of_partitioning(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id",
        "'en' AS lang",
        "if(id % 3 = 0, 'hot', string(id % 40)) AS source",
    )
    config = MixtureConfig(
        tokens=4000, max_epochs=3, source_weights=Weights({"hot": 40})
    )

    def collect_sample(df, config):
        mixed = mix_sources(df, config, tokens=lit(5))
        return set(to_tuples(mixed.select("doc_id", "epoch")))

    small_sample = collect_sample(docs, config)
    assert (len(small_sample), sum(doc_id % 3 == 0 for doc_id, _ in small_sample)) == (
        800,
        400,
    )
    assert small_sample < collect_sample(
        docs.repartition(5), replace(config, tokens=30_000)
    )


def test_edge_case_rows_are_sampled_once_per_epoch_unless_empty(spark):
    lang_source_pairs = [(None, None), ("en", None), (None, "web")]
    rows = [
        (*row, *lang_source_pairs[n % 3]) for n, row in enumerate(make_edge_case_rows())
    ]
    docs = documents(spark, rows)
    mixed = mix_sources(docs, MixtureConfig(share=2, max_epochs=2)).collect()
    expected = [
        (*row, epoch) for row in rows if (row[1] or "").strip() for epoch in range(2)
    ]
    assert Counter((*row[:4], row.epoch) for row in mixed) == Counter(expected)
    assert {(row.domain, row.budget, row["_plan"]) for row in mixed} == {("other",) * 3}
    assert mix_sources(docs.limit(0), MixtureConfig()).isEmpty()


def test_manifest_matches_mixture_with_duplicate_ids(spark):
    docs = documents(spark, [(n % 3 or None, "word " * n) for n in range(40)])
    manifest = build_mixture_manifest(docs, MixtureConfig(share=0.5))
    assert 390 <= sum(row.n_tokens for row in manifest.collect()) < 390 + 39
    assert_same_rows(
        mix_sources(docs, MixtureConfig(share=0.5)).select(*manifest.columns), manifest
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="not negative"):
        Weights({"web": -1})
