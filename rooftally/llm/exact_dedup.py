"""Sort-based exact deduplication of document contents.

Texts are range-partitioned on sampled boundaries, Spark's external sort makes equal texts adjacent,
and adjacent rows are compared byte for byte. Text equality never depends on a hash.
"""

from collections.abc import Callable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    substring,
    trim,
    unhex,
)

from rooftally.llm.arrays import sizes_to_part_ids
from rooftally.llm.documents import SPACE_CLASS, document_key, deduplicate_by_key
from rooftally.runtime import materialize

# The range partition key is a text prefix of this many bytes plus the id. The prefix keeps the
# sample small regardless of text length, and the id spreads a large duplicate group across tasks.
SPLITTER_BYTES = 64

_RUNS_SCHEMA = """
    doc_id long, text_hash long, digest binary,
    run long, run_keep long, run_size long, may_continue boolean, content binary
"""


def fold_case_and_spaces(text: Column) -> Column:
    """Normalise text by lowercasing it, collapsing whitespace to single spaces and trimming."""
    return trim(regexp_replace(lower(text), f"[{SPACE_CLASS}]+", " "))


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] | None = None,
    keep: Literal["smallest", "largest"] = "smallest",
) -> DataFrame:
    """Return one row per document, identifying which member of its duplicate group to keep.

    Output columns: ``doc_id``, ``keep_id`` (the group's smallest or largest id), ``group_size``,
    ``kept``, ``digest`` (SHA-256 of the normalised text, for matching groups across job runs) and
    the document ``key``. Null and empty texts form one group. A null id is kept only if its group
    has no other id. Rows with a repeated id all count toward ``group_size`` and get the same result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    keep_agg = F.min if keep == "smallest" else F.max
    keep_order = asc_nulls_last if keep == "smallest" else desc_nulls_last
    text = coalesce("text", lit(""))
    content = coalesce(normalise(text), lit("")) if normalise else text
    runs = materialize(
        docs.select(
            document_key().alias("key"), content.cast("binary").alias("content")
        )
        .select("key.*", "content")
        .repartitionByRange(substring("content", 1, SPLITTER_BYTES), "doc_id")
        .sortWithinPartitions("content", keep_order("doc_id"))
        .withColumn("digest", unhex(sha2("content", 256)))
        .withColumn("position", monotonically_increasing_id())
        .mapInArrow(_find_duplicate_runs, _RUNS_SCHEMA)
    )

    # A run at a batch boundary may continue in other batches, so its first row retains the text.
    boundary_runs = runs.filter(col("content").isNotNull())
    groups = boundary_runs.groupBy("content").agg(
        keep_agg("run_keep").alias("group_keep"), F.sum("run_size").alias("group_size")
    )
    merged_runs = materialize(
        boundary_runs.join(groups, "content").select("run", "group_keep", "group_size")
    )
    keep_id = coalesce("group_keep", "run_keep")
    return (
        runs.filter("may_continue")
        .join(merged_runs, "run")
        .unionByName(runs.filter("not may_continue"), allowMissingColumns=True)
        .select(
            "doc_id",
            keep_id.alias("keep_id"),
            coalesce("group_size", "run_size").alias("group_size"),
            keep_id.eqNullSafe(col("doc_id")).alias("kept"),
            "digest",
            struct("doc_id", "text_hash").alias("key"),
        )
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep exactly one row per ``find_exact_duplicates`` group, preserving all columns."""
    retained_docs = find_exact_duplicates(docs, **options).filter("kept")
    keys = retained_docs.groupBy("digest").agg(
        F.min("key").alias("key"), count("*").alias("rows")
    )
    return deduplicate_by_key(docs, keys)


def _find_duplicate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find runs of consecutive rows with equal ``content`` in sorted batches."""
    for batch in filter(len, batches):
        content = batch["content"]
        is_run_start = np.ones(len(content), bool)
        is_run_start[1:] = pc.not_equal(content[1:], content[:-1]).to_numpy(
            zero_copy_only=False
        )
        run_starts = np.flatnonzero(is_run_start)
        run_sizes = np.diff(run_starts, append=len(content))
        run_ids = sizes_to_part_ids(run_sizes)

        prefixes = pc.binary_slice(content, 0, SPLITTER_BYTES)
        may_continue = pc.or_(
            pc.equal(prefixes, prefixes[0]), pc.equal(prefixes, prefixes[-1])
        )
        include_content = pc.and_(may_continue, pa.array(is_run_start))
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("doc_id", "text_hash", "digest")},
                "run": batch["position"].take(run_starts[run_ids]),
                "run_keep": batch["doc_id"].take(run_starts[run_ids]),
                "run_size": run_sizes[run_ids],
                "may_continue": may_continue,
                "content": pc.if_else(
                    include_content, content, pa.scalar(None, content.type)
                ),
            }
        )
