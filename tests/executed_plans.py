"""Capture the physical plans of all queries that a job runs, including intermediate writes."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager


@contextmanager
def recorded_plans(spark) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the plans run by this thread and its helper threads."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    job_label = uuid.uuid4().hex
    plans = []
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    initial_count = status_store.executionsCount()
    spark.sparkContext.setJobDescription(job_label)
    try:
        yield plans
    finally:
        spark.sparkContext.setJobDescription(None)
    listener_bus.waitUntilEmpty(60_000)
    executions = status_store.executionsList(initial_count, 1 << 20).iterator()
    while executions.hasNext():
        execution = executions.next()
        if execution.description() == job_label:
            plans.append(execution.physicalPlanDescription())
