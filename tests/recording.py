"""Context managers that capture physical plans and execution metrics from Spark's status stores."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import SparkSession

from stagetrail.session import overridden


@dataclass
class ExecutionMetrics:
    plans: list[str] = field(default_factory=list)
    rows_read: list[tuple[str, int]] = field(default_factory=list)

    def scans(self, table: str) -> list[int]:
        """Return the number of rows read by each file scan of the table."""
        return [row_count for scan, row_count in self.rows_read if f"/{table}" in scan]


@contextmanager
def recorded(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    store = spark._jsparkSession.sharedState().statusStore()
    metrics = ExecutionMetrics()

    def get_recent_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return _seq_to_list(store.executionsList().takeRight(100))

    baseline_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield metrics
    for execution in get_recent_executions():
        if (execution_id := execution.executionId()) > baseline_id:
            metrics.plans.append(execution.physicalPlanDescription())
            metric_values = {
                pair._1(): pair._2()
                for pair in _seq_to_list(store.executionMetrics(execution_id).toSeq())
            }
            for node in _seq_to_list(store.planGraph(execution_id).allNodes()):
                if node.name().startswith("Scan parquet"):
                    metric_ids = {
                        m.name(): m.accumulatorId()
                        for m in _seq_to_list(node.metrics())
                    }
                    row_count = metric_values.get(
                        metric_ids["number of output rows"], "0"
                    )
                    metrics.rows_read.append(
                        (node.desc(), int(row_count.replace(",", "")))
                    )


@contextmanager
def task_loads(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list of per-task shuffle read record counts, populated when the block exits."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    record_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield record_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        for task in _seq_to_list(store.taskList(stage_id, 0, 2**31 - 1)):
            record_counts.append(
                task.taskMetrics().get().shuffleReadMetrics().recordsRead()
            )


def _seq_to_list(scala_seq) -> list:
    return [scala_seq.apply(index) for index in range(scala_seq.size())]
