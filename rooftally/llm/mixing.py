"""Mix sources to target weights with hierarchical token budgets, using only DataFrame functions.

The corpus is a tree of domains, languages and sources. The token budget is allocated top-down by
weight. A node's shortfall is redistributed to its siblings, and only their combined shortfall is
redistributed at a higher level. Each leaf then supplies a prefix of a sequence of shuffled epochs.
The cutoff is computed from ids and token counts alone, so sampling is a filter on the documents.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    expr,
    floor,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from rooftally.llm.documents import SPACE_CLASS, unique_column_name
from rooftally.llm.offsets import ShuffledOrder, text_tiebreaker
from rooftally.runtime import materialize

LEVELS = ("domain", "lang", "source")

_WORD = f"[^{SPACE_CLASS}]+"


@dataclass(frozen=True)
class Weights:
    """Relative weights of sibling nodes by name. Unlisted and null names use ``default``."""

    named: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf for weight in (*self.named.values(), self.default)
        ):
            raise ValueError("weights must be finite and not negative")


@dataclass(frozen=True)
class MixtureConfig:
    """Target size and composition of a mixture.

    ``domains`` maps sources to domains; unlisted sources belong to ``default_domain``. The target
    size is ``tokens`` if set, otherwise ``share`` times the corpus token count. The mixture may
    fall short of it, since no source is read more than ``max_epochs`` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "other"
    domain_weights: Weights = Weights()
    lang_weights: Weights = Weights()
    source_weights: Weights = Weights()
    tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if min(self.tokens or 0, self.share, self.max_epochs) < 0:
            raise ValueError("tokens, share and max_epochs must not be negative")


def mix_sources(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return the mixture, with one row per document for each epoch in which it is sampled.

    ``docs`` must have ``doc_id``, ``lang`` and ``source``; ``tokens`` defaults to the text's word
    count. The result has the input columns plus ``n_tokens``, ``epoch`` (zero-based), ``domain``
    and ``leaf_budget``, the tokens allocated to the document's language and source. A document is
    sampled if it starts within that budget, so a leaf exceeds it by less than one document, and
    increasing the budget only ever adds rows.

    A null language or source is treated as a regular node. Rows with the same id and text all
    count toward the budget and are included or excluded together. Documents without tokens (null
    or empty texts) are never sampled.
    """
    counted_docs = _count_tokens(docs, tokens)
    return _sample_epochs(
        counted_docs,
        text_tiebreaker(counted_docs),
        _plan_leaves(_materialize_metadata(counted_docs), config),
        config.seed,
    )


def build_mixture_manifest(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return the ``mix_sources`` rows without text or extra columns, scanning ``docs`` once."""
    metadata = _materialize_metadata(_count_tokens(docs, tokens))
    return _sample_epochs(
        metadata, col("tie"), _plan_leaves(metadata, config), config.seed
    ).drop("tie")


def _count_tokens(docs: DataFrame, tokens: Column | None) -> DataFrame:
    """Filter out documents without tokens and add ``n_tokens``."""
    has_tokens = col("text").rlike(_WORD) if tokens is None else tokens >= 1
    tokens = regexp_count("text", lit(_WORD)) if tokens is None else tokens
    return docs.filter(has_tokens).withColumn("n_tokens", tokens.cast("long"))


def _materialize_metadata(counted_docs: DataFrame) -> DataFrame:
    tiebreaker = text_tiebreaker(counted_docs).alias("tie")
    return materialize(
        counted_docs.select("doc_id", "lang", "source", "n_tokens", tiebreaker)
    )


def _leaf_key() -> Column:
    return struct("lang", "source")


def _epoch_order(seed: int, epoch: Column, tiebreaker: Column) -> ShuffledOrder:
    sort_hash = xxhash64(
        lit(seed), epoch, coalesce(col("doc_id").cast("long"), tiebreaker)
    )
    return ShuffledOrder(_leaf_key(), sort_hash, tiebreaker, col("n_tokens"))


def _plan_leaves(metadata: DataFrame, config: MixtureConfig) -> DataFrame:
    """Build a ``plan`` per ``leaf``: its full epochs and its partial epoch's ``last`` position."""
    leaves = (
        metadata.groupBy("lang", "source")
        .agg(F.sum("n_tokens").alias("tokens"))
        .withColumn(
            "domain", _look_up(col("source"), config.domains, config.default_domain)
        )
    )
    budgets = materialize(
        allocate_leaf_budgets(leaves, config).select(
            _leaf_key().alias("leaf"),
            "domain",
            "budget",
            expr("int(budget div tokens) AS whole_epochs"),
            expr("budget % tokens AS rest"),
        )
    )
    partial_epoch_order = _epoch_order(config.seed, col("whole_epochs"), col("tie"))
    cutoffs = partial_epoch_order.prefix_ends(
        metadata.join(budgets, _leaf_key() == col("leaf")), col("rest")
    )
    plan = struct("domain", "budget", "whole_epochs", "last").alias("plan")
    return materialize(
        budgets.join(cutoffs.toDF("leaf", "last"), "leaf", "left").select("leaf", plan)
    )


def _sample_epochs(
    df: DataFrame, tiebreaker: Column, plans: DataFrame, seed: int
) -> DataFrame:
    temp_cols = unique_column_name(df, "leaf"), unique_column_name(df, "plan")
    leaf, plan = map(col, temp_cols)
    in_prefix = (
        _epoch_order(seed, plan["whole_epochs"], tiebreaker).position <= plan["last"]
    )
    last_epoch = plan["whole_epochs"] - when(in_prefix, 0).otherwise(1)
    return (
        df.join(plans.toDF(*temp_cols), _leaf_key() == leaf)
        .withColumn(
            "epoch", explode(when(last_epoch >= 0, sequence(lit(0), last_epoch)))
        )
        .withColumns({"domain": plan["domain"], "leaf_budget": plan["budget"]})
        .drop(*temp_cols)
    )


def allocate_leaf_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Allocate a token ``budget`` to each leaf.

    ``leaves`` has one row per ``domain``, ``lang`` and ``source``, with its count of ``tokens``.
    Budgets are integers that sum to the configured total, or to the combined capacity of the nodes
    with positive weight if that is smaller.
    """
    weight_tables = config.domain_weights, config.lang_weights, config.source_weights
    weights = [
        _look_up(col(level), table.named, table.default).cast("double")
        for level, table in zip(LEVELS, weight_tables)
    ]
    max_tokens = floor(col("tokens") * config.max_epochs)
    capacity = when(least(*weights) > 0, max_tokens).otherwise(0)
    leaves = materialize(leaves.select(*LEVELS, "tokens", capacity.alias("capacity")))

    corpus_tokens, total_capacity = leaves.agg(
        F.sum("tokens"), F.sum("capacity")
    ).first()
    target_tokens = (
        int((corpus_tokens or 0) * config.share)
        if config.tokens is None
        else config.tokens
    )
    allocations = None
    for depth, weight in enumerate(weights, start=1):
        nodes = leaves.groupBy(*LEVELS[:depth]).agg(
            F.sum("tokens").alias("tokens"), F.sum("capacity").alias("capacity")
        )
        nodes = nodes.withColumns(
            {"node": _node_key(depth), "parent": _node_key(depth - 1)}
        )
        if allocations is None:
            nodes = nodes.withColumn(
                "offered", lit(min(target_tokens, total_capacity or 0)).cast("long")
            )
        else:
            parent_budgets = allocations.select(
                col("node").alias("parent"), col("budget").alias("offered")
            )
            nodes = nodes.join(parent_budgets, "parent")
        allocations = _allocate_sibling_budgets(nodes.withColumn("weight", weight))
    return allocations.select(*LEVELS, "tokens", "budget")


def _node_key(depth: int) -> Column:
    return struct(lit(depth).alias("depth"), *LEVELS[:depth])


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget (``offered``) among its children by weighted water-filling.

    Each node gets ``min(capacity, level * weight)``, at the level that exhausts the budget.
    Siblings saturate in order of capacity per unit weight. Assuming all preceding siblings are
    saturated gives a lower bound on the level, which is exact for the first unsaturated node.
    """
    capacity = col("capacity")
    weight = col("weight")
    parent_budget = col("offered")
    sibling_window = Window.partitionBy("parent")
    saturation_level = try_divide(capacity, weight)
    tiebreaker = col("node")
    prefix_window = sibling_window.orderBy(saturation_level.asc(), tiebreaker.asc())
    suffix_window = sibling_window.orderBy(saturation_level.desc(), tiebreaker.desc())
    remaining_budget = parent_budget - (F.sum(capacity).over(prefix_window) - capacity)
    exact_budget = least(
        capacity, coalesce(F.max("level").over(sibling_window), lit(0)) * weight
    )
    floored_budget = floor("exact")
    remainder_window = sibling_window.orderBy(
        floored_budget == capacity, floored_budget - col("exact"), "node"
    )
    should_round_up = row_number().over(remainder_window) <= parent_budget - F.sum(
        floored_budget
    ).over(sibling_window)
    return (
        nodes.withColumn(
            "level", try_divide(remaining_budget, F.sum(weight).over(suffix_window))
        )
        .withColumn("exact", exact_budget)
        .withColumn("budget", floored_budget + should_round_up.cast("int"))
    )


def _look_up(key: Column, mapping: Mapping, default) -> Column:
    if not mapping:
        return lit(default)
    map_expr = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return coalesce(try_element_at(map_expr, key.cast("string")), lit(default))
