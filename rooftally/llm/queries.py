"""Queries that run each corpus operator with production settings on a directory of tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic) and
``benchmark`` (item_id, text), each as ``NAME.parquet``. Rewritten texts are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from rooftally.llm.decontamination import flag_contamination
from rooftally.llm.documents import SPACE_CLASS, text_bytes
from rooftally.llm.exact_dedup import find_exact_duplicates
from rooftally.llm.language_id import LanguageModel
from rooftally.llm.line_dedup import drop_repeated_lines
from rooftally.llm.mixing import MixtureConfig, Weights, build_mixture_manifest
from rooftally.llm.sharding import assign_shards, shard_for_key
from rooftally.llm.simhash import find_near_duplicate_groups
from rooftally.llm.substring_dedup import drop_repeated_words
from rooftally.llm.suffix_dedup import drop_repeated_bytes
from rooftally.llm.toxicity import ToxicityModel
from rooftally.runtime import materialize

SHARDS = 24
NEAR_DUPLICATES = {"shingle_words": 3, "max_distance": 2}
CONTAMINATION = {"min_match": 5, "min_coverage": 0.5}

# 80% of the corpus token count, upweighting curated sources and lower-resource languages.
TRAINING_MIX = MixtureConfig(
    domains={
        **{f"src{number}": "books" for number in range(10, 15)},
        **{f"src{number}": "articles" for number in range(15, 20)},
    },
    default_domain="web",
    domain_weights=Weights({"web": 0.5, "books": 0.3, "articles": 0.2}),
    lang_weights=Weights({"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}, default=0.05),
    share=0.8,
    max_epochs=2,
    seed=42,
)

# Per-document storage overhead beyond the text: the 64-bit id.
ID_BYTES = 8


def read_corpus_table(
    spark: SparkSession, tables_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold`` out of ``num_folds``."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents and summarize each result."""
    deduplicated = drop_repeated_lines(
        read_corpus_table(spark, tables_dir), min_chars=40, min_docs=5
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def suffix_array_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop repeated substrings of at least 400 bytes and summarize each resulting document."""
    return drop_repeated_bytes(
        read_corpus_table(spark, tables_dir), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the training mixture manifest, with one row per sampled document and epoch."""
    return build_mixture_manifest(
        read_corpus_table(spark, tables_dir), TRAINING_MIX
    ).select("doc_id", "domain", "lang", "source", "epoch", "n_tokens", "leaf_budget")


def jump_sharding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard after one more shard is added."""
    metadata = read_corpus_table(spark, tables_dir).select(
        "doc_id",
        (length(text_bytes()).cast("long") + ID_BYTES).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = assign_shards(
        materialize(metadata), SHARDS, order_by=("doc_id", "text_crc32")
    )
    return sharded.withColumn("grown_shard", shard_for_key("doc_id", SHARDS + 1))


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop repeated sequences of at least 35 words and summarize each resulting document."""
    # Skip separators that are already a single space, which avoids most replacements.
    whitespace_pattern = rf"[\x09-\x0D][{SPACE_CLASS}]*| [{SPACE_CLASS}]+"
    normalized_text = trim(regexp_replace("text", whitespace_pattern, " "))
    return drop_repeated_words(
        read_corpus_table(spark, tables_dir), min_words=35
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each document to the copy to keep: the largest ``doc_id`` with identical text."""
    return find_exact_duplicates(
        read_corpus_table(spark, tables_dir), keep="largest"
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def simhash_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's fingerprint and the first document in its near-duplicate group."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, tables_dir), **NEAR_DUPLICATES
    )
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one fifth of the labels from training."""
    docs = read_corpus_table(spark, tables_dir)
    held_out = in_fold(0, 5)
    model = ToxicityModel.fit(
        docs, read_corpus_table(spark, tables_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        size("passages").alias("n_passages"),
    )


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, holding out one quarter of the documents from training."""
    docs = read_corpus_table(spark, tables_dir)
    held_out = in_fold(2, 4)
    model = LanguageModel.fit(docs.filter(~held_out))
    return model.identify(docs).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any passage order."""
    benchmark = read_corpus_table(spark, tables_dir, "benchmark")
    return flag_contamination(
        read_corpus_table(spark, tables_dir), benchmark, **CONTAMINATION
    )
