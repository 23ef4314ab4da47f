"""Look up and run tasks by job and task name."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tierflow.errors import UnknownTaskError
from tierflow.runtime.session import configure
from tierflow.tasks import analyses, layers, streams, upkeep
from tierflow.tasks.request import TaskRequest, Task

JOBS: dict[str, dict[str, Task]] = {
    "load": layers.LOAD_TASKS,
    "refresh": layers.REFRESH_TASKS,
    "records": layers.RECORD_TASKS,
    "stream": streams.STREAM_TASKS,
    "tidy": upkeep.MAINTENANCE_TASKS,
    "repair": upkeep.REPAIR_TASKS,
    "export": analyses.EXPORT_TASKS,
    "check": analyses.CHECK_TASKS,
    "report": analyses.REPORT_TASKS,
    "estimate": analyses.ESTIMATE_TASKS,
    "model": analyses.MODEL_TASKS,
}


def find_task(request: TaskRequest) -> Task:
    """Return the requested task, or raise `UnknownTaskError` if it is not registered."""
    request.require("job", "task")
    if request.job not in JOBS:
        raise UnknownTaskError(f"There is no job {request.job}, only {', '.join(JOBS)}")
    tasks = JOBS[request.job]
    if request.task not in tasks:
        raise UnknownTaskError(
            f"Job {request.job} has no task {request.task}, only {', '.join(tasks)}"
        )
    return tasks[request.task]


def run_task(spark: SparkSession, request: TaskRequest) -> object:
    """Run one task in the given session and return its report."""
    return find_task(request)(configure(spark), request)
