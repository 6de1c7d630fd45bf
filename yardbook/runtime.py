"""Spark runtime helpers for all jobs: shared scratch space, materialization and size guards."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

from yardbook import jvm

SMALL_INPUT_BYTES_PER_CORE = 8 << 20
MAX_PYTHON_BATCH_BYTES = 4 << 20
MAX_GROUP_ROWS_SETTING = "spark.yardbook.maxGroupRows"


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder that all executors share, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root is None:
        if not context.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="yardbook-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_table(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but store the result as a Parquet table.

    This enables column pruning downstream and gives the planner an accurate size for broadcast
    join decisions. The table is deleted when the application exits.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path, compression="zstd")
    jvm.register_exit_cleanup(rows.sparkSession, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_by(rows: DataFrame, column: str) -> DataFrame:
    """Run :func:`materialize_table` with partitions sorted by ``column`` for data skipping."""
    return materialize_table(rows.sortWithinPartitions(column))


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows in a group before it is split across tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, "100000"))


def limit_python_batches(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size, as workers hold each batch in memory and cannot spill."""
    if not 0 < jvm.python_batch_bytes(spark) <= MAX_PYTHON_BATCH_BYTES:
        spark.conf.set(
            "spark.sql.execution.arrow.maxBytesPerBatch", MAX_PYTHON_BATCH_BYTES
        )


def collect_small(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a lookup table to the driver, raising ``ValueError`` if it exceeds ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"Expected at most {limit} {description}.")
    return collected


def materialize_with_metrics(
    rows: DataFrame, keep: Callable[[DataFrame], DataFrame], **metrics: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``rows`` and compute aggregate ``metrics`` in the same pass.

    ``keep`` is the materialization function, such as :func:`materialize`. The metrics are used to
    size downstream steps and default to 0 for empty input.
    """
    observation = Observation()
    materialized = keep(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized, {name: observation.get.get(name) or 0 for name in metrics}


def is_small(rows: DataFrame) -> bool:
    """Return whether the estimated size per core is below the broadcast and small-input limits."""
    max_bytes_per_core = min(
        jvm.broadcast_threshold_bytes(rows.sparkSession), SMALL_INPUT_BYTES_PER_CORE
    )
    return (
        jvm.estimated_bytes(rows)
        < rows.sparkSession.sparkContext.defaultParallelism * max_bytes_per_core
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before a CPU-intensive step.

    Spark sizes tasks by compressed bytes, so it would otherwise parse a few megabytes of pages in a
    single task. Large inputs already have enough partitions and are not shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(num_cores) if is_small(rows) else rows


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
