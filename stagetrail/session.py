"""Spark session setup, shared scratch storage, and concurrent job execution."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from uuid import uuid4

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stagetrail.sources.folders import Folder

T = TypeVar("T")

SCRATCH_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A build generates more classes than the default codegen cache holds; later builds reuse them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column more than doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_PROCESS_SCRATCH_FOLDER = f"stagetrail-{uuid4().hex}"

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("stagetrail")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that adaptive query execution cannot tune.

    Uses the session setting. If it is unset, a local session gets one partition per core.
    """
    if _is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def override_parallelism(
    spark: SparkSession, num_tasks: int
) -> AbstractContextManager[None]:
    """Set scan and shuffle parallelism to `num_tasks` for actions run inside the context.

    This also applies to plans built outside the context. A Parquet row group is never split.
    """
    return overridden(
        spark,
        {
            SHUFFLE_PARTITIONS_SETTING: str(num_tasks),
            "spark.sql.files.minPartitionNum": str(num_tasks),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Name a new folder inside the shared folder that the session has in `spark.checkpoint.dir`.

    All that a process names there lies in one folder of its own, which is removed when it ends.

    Only a local session may leave the setting out: on a cluster, a machine's own temporary folder
    is invisible to the other executors and is lost with the machine.
    """
    root = (
        spark.conf.get(SCRATCH_SETTING, None) or spark.sparkContext.getCheckpointDir()
    )
    if not (root or _is_local(spark)):
        raise ValueError(
            f"set {SCRATCH_SETTING} to a folder that all executors can reach"
        )
    scratch_root = Folder(spark, root or tempfile.gettempdir())
    scratch_root.create_until_exit(_PROCESS_SCRATCH_FOLDER)
    return f"{scratch_root.path}/{_PROCESS_SCRATCH_FOLDER}/{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to the scratch folder as Parquet and read them back.

    This truncates the lineage, survives executor loss, and gives the optimizer the actual size.
    """
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    if cleanup := _cleanup.get():
        root, _, name = path.rpartition("/")
        cleanup.callback(Folder(rows.sparkSession, root).discard, name)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def transient_scratch() -> Iterator[None]:
    """On exit, delete the folders that `materialize` created inside the context.

    Results must be persisted before then. This limits scratch usage in long-running jobs.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def materialize_with_cleanup(
    build_df: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of `build_df`, then delete its intermediate scratch data."""
    outer_context = copy_context()
    with transient_scratch():
        return outer_context.run(materialize, build_df(), purpose)


def create_literal_df(
    spark: SparkSession, rows: list[dict[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame inlined in the plan. Uses Arrow so executors do not need Python."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct)), struct
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently so straggler tasks do not leave the cluster idle.

    Waits for all jobs to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
