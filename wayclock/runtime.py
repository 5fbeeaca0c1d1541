"""Spark session setup and scratch space for intermediate tables."""

import functools
import math
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wayclock.sources.folders import UniqueFolder
from wayclock.sources.formats import parquet_writer

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Config key and default for the number of rows per task when sorting a large table.
TASK_ROWS_SETTING = "spark.wayclock.taskRows"
TASK_ROWS = 250_000
# Tables that need at most this many tasks use Spark's default partitioning.
FEW_TASKS = 2

# Scratch folders created in the innermost active `scratch_scope`, if any.
_scoped_folders: ContextVar[list[UniqueFolder]] = ContextVar("scoped_folders")


def build_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. All jobs also accept a custom session."""
    config = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def get_default_parallelism(spark: SparkSession) -> int:
    """Return `spark.default.parallelism`, the task count for compute-heavy stages."""
    return spark.sparkContext.defaultParallelism


def estimate_task_count(
    spark: SparkSession, size: float, size_per_task: int | None = None
) -> int | None:
    """Estimate the task count for a table of `size` (rows by default), or None if it is small."""
    size_per_task = size_per_task or int(
        spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS))
    )
    required_tasks = math.ceil(size / size_per_task)
    parallelism = get_default_parallelism(spark)
    return (
        math.ceil(required_tasks / parallelism) * parallelism
        if required_tasks > FEW_TASKS
        else None
    )


def repartition_by_keys(
    rows: DataFrame, num_partitions: int | None, *keys: str
) -> DataFrame:
    """Repartition `rows` by `keys` for downstream windows and joins.

    `num_partitions` comes from `estimate_task_count`; None skips the shuffle. Spark sizes
    partitions by compressed bytes, which greatly underestimates the size of sorted data.
    """
    return rows.repartition(num_partitions, *keys) if num_partitions else rows


def run_concurrently[T](spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run steps concurrently so that their Spark jobs share the cluster."""
    with ThreadPoolExecutor(len(steps)) as pool:
        targets = (inheritable_thread_target(spark)(step) for step in steps)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Rebalance a small, highly compressed table before expensive parsing.

    A table that already has enough partitions is returned unchanged, without a shuffle.
    """
    has_enough_partitions = 2 * rows.rdd.getNumPartitions() > get_default_parallelism(
        rows.sparkSession
    )
    return rows if has_enough_partitions else rows.hint("rebalance")


@functools.cache
def _local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="wayclock-")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder that `spark.checkpoint.dir` names."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = _local_scratch_root()
    folder = UniqueFolder(
        spark, f"{root.rstrip('/')}/wayclock-{sc.applicationId}", name
    )
    _scoped_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this scope on exit. Consume lazy results before exiting."""
    token = _scoped_folders.set(created_folders := [])
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.discard()


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    parquet_writer(rows).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Materialize `rows` in shared scratch space so that the result survives executor loss."""
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, name))


class RollingCheckpoint:
    """Truncates the lineage of iterative state, keeping only the latest copy in scratch space."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.parent = new_scratch_path(spark, name)
        self.latest: UniqueFolder | None = None

    def advance(self, state: DataFrame) -> DataFrame:
        """Checkpoint the next state. The previously returned DataFrame becomes unreadable."""
        previous, self.latest = self.latest, UniqueFolder(
            self.spark, self.parent, "state"
        )
        checkpointed_df = _write_and_reload(state, self.latest.path)
        if previous:
            previous.discard()
        return checkpointed_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across actions and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
