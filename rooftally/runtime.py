"""Spark session utilities: shared scratch storage, lineage truncation and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rooftally.sources.filesystem import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, with all tasks running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only for single-machine sessions, which default to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="rooftally-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_unique_name(prefix: str) -> str:
    """Generate a folder, view or table name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def make_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique folder path under the shared folder."""
    return f"{get_shared_folder(spark)}/rooftally/{make_unique_name(prefix)}"


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a scratch table in the shared folder and read it back.

    The table survives executor loss, and its actual size on disk lets Spark choose the right join
    strategy. Filters on ``partition_by`` benefit from partition pruning. The table is deleted when
    the application exits.
    """
    spark = rows.sparkSession
    folder = Folder(spark, make_workspace_path(spark, "scratch"))
    rows.write.parquet(
        folder.path, mode="errorifexists", partitionBy=list(partition_by) or None
    )
    folder.remove_on_exit()
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    return materialized_df.select(*rows.columns) if partition_by else materialized_df


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and compute the aggregate ``metric`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]], max_workers: int = 8
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    The first failure is raised after running actions finish; queued actions are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
