"""Batch jobs, grouped by subject area.

A job is a function ``(spark, input_dir)`` that returns its main result. Jobs that write tables also
take ``output_dir``. The SQL file of the same name next to each job is an independent reference
implementation; the tests run it in DuckDB and compare the results.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


def quality_check(fails_where: str = "true") -> Callable[[Job], Job]:
    """Mark a job as a data quality check that fails if any result row matches the SQL condition.

    By default the result is treated as a list of violations, so any row fails the check.
    """

    def decorator(job: Job) -> Job:
        job.fails_where = fails_where
        return job

    return decorator
