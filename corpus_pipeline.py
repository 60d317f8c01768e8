"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves the input schema and leaves the text unchanged. Handling of
null IDs, null text, duplicate rows and empty tables is defined by each stage's operator.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from rooftally.llm.decontamination import drop_contaminated
from rooftally.llm.mixing import mix_sources
from rooftally.llm.queries import (
    CONTAMINATION,
    NEAR_DUPLICATES,
    SHARDS,
    TRAINING_MIX,
    read_corpus_table,
)
from rooftally.llm.sharding import assign_shards, write_shards
from rooftally.llm.simhash import drop_near_duplicates
from rooftally.llm.toxicity import ToxicityModel
from rooftally.runtime import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fit on the labels in ``sf_dir``; keep null or empty text."""
    model = ToxicityModel.fit(
        read_corpus_table(spark, sf_dir), read_corpus_table(spark, sf_dir, "labels")
    )
    return model.drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates; null and empty text form one cluster."""
    return drop_near_duplicates(docs, **NEAR_DUPLICATES)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), **CONTAMINATION
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture. Documents appear once per epoch; those with no words are dropped."""
    packed_df = docs.select(
        "doc_id", "text", "lang", "source", struct("*").alias("row")
    )
    return mix_sources(packed_df, TRAINING_MIX).select("row.*")


def split_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a unique (``shard``, ``slot``) pair, overwriting those columns if present."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix_to_weights),
    ("sharding", split_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline. The master and ``spark.checkpoint.dir`` come from the Spark config."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="a new folder for the shards")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", False
    )
    write_shards(run(builder.getOrCreate(), args.tables), args.output)


if __name__ == "__main__":
    main()
