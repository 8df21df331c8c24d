"""Inspect a query's physical plans and shuffle metrics, including jobs that write scratch tables and stores."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _wait_for_listeners(spark: SparkSession):
    """Wait for the listener bus to drain, then return the JVM SparkContext."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context


def _iter_jvm_sequence(sequence) -> Iterator:
    iterator = sequence.iterator()
    while iterator.hasNext():
        yield iterator.next()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list filled on exit with the physical plan of each action in the block. Other threads may use Spark concurrently."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    job_description = uuid.uuid4().hex
    plans = []

    def get_next_id() -> int:
        last_execution = status_store.executionsList().lastOption()
        return (
            last_execution.get().executionId() + 1 if last_execution.isDefined() else 0
        )

    first_id = get_next_id()
    spark.sparkContext.setJobDescription(job_description)
    try:
        yield plans
    finally:
        spark.sparkContext.setJobDescription(None)
    _wait_for_listeners(spark)
    executions = [
        option.get()
        for option in map(status_store.execution, range(first_id, get_next_id()))
        if option.isDefined()
    ]
    plans += [
        execution.physicalPlanDescription()
        for execution in executions
        if execution.description() == job_description
    ]


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[list[int]]]:
    """Yield a list filled on exit with the number of records written per task for each shuffle in the block."""
    status_store = _wait_for_listeners(spark).statusStore()
    shuffles = []
    first_job_id = _wait_for_listeners(spark).dagScheduler().numTotalJobs()
    yield shuffles
    job_ids = range(
        first_job_id, _wait_for_listeners(spark).dagScheduler().numTotalJobs()
    )
    for stage_id in sorted(
        {
            stage_id
            for job_id in job_ids
            for stage_id in _iter_jvm_sequence(status_store.job(job_id).stageIds())
        }
    ):
        task_metrics = [
            task.taskMetrics()
            for task in _iter_jvm_sequence(status_store.taskList(stage_id, 0, 10_000))
        ]
        records_written = [
            option.get().shuffleWriteMetrics().recordsWritten()
            for option in task_metrics
            if option.isDefined()
        ]
        if any(records_written):
            shuffles.append(records_written)


def scale_faults(plan: str) -> set[str]:
    """Return a plan's scalability issues: Cartesian or nested loop joins, row-at-a-time Python UDFs and single-partition stages.

    Global aggregates and windows over a top-N result also use a single partition, but are exempt as it receives few rows.
    """
    issues = set(re.findall("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan))
    nodes = dict(
        re.findall(r"^\((\d+)\) (.*?)\n\n", plan + "\n\n", re.MULTILINE | re.DOTALL)
    )
    for node_id, node in nodes.items():
        is_single_partition = re.match(
            r"Exchange.*Arguments: SinglePartition|Coalesce.*Arguments: 1$",
            node,
            re.DOTALL,
        )
        if is_single_partition and not re.search(
            r"Keys: \[\]|Limit|TakeOrdered", nodes.get(str(int(node_id) - 1), "")
        ):
            issues.add("one task")
    return issues
