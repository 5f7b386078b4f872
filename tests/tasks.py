"""Collect per-task input and output metrics from Spark's status store."""

from collections.abc import Callable
from dataclasses import dataclass


@dataclass(frozen=True)
class TaskMetrics:
    stage: int
    input_bytes: int
    output_rows: int


def collect_task_metrics(spark, action: Callable[[], object]) -> list[TaskMetrics]:
    """Run `action` and return its task metrics, including streaming jobs. Input bytes cover files and cached blocks."""
    spark_context = spark.sparkContext._jsc.sc()
    status_store = spark_context.statusStore()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def run_marker_stage() -> int:
        spark.range(0, 1, 1, 1).collect()
        spark_context.listenerBus().waitUntilEmpty()
        return status_store.jobsList(None).head().stageIds().head()

    def to_task_metrics(stage_id: int, metrics) -> TaskMetrics:
        return TaskMetrics(
            stage_id,
            metrics.inputMetrics().bytesRead(),
            metrics.outputMetrics().recordsWritten(),
        )

    start_marker_id = run_marker_stage()
    action()
    tasks_by_stage = {
        stage_id: as_list(status_store.taskList(stage_id, 0, 10_000))
        for stage_id in range(start_marker_id + 1, run_marker_stage())
    }
    return [
        to_task_metrics(stage_id, task.taskMetrics().get())
        for stage_id, tasks in tasks_by_stage.items()
        for task in tasks
    ]
