"""Verify that row-numbering, counting and iterative jobs are deterministic under stage retries."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

import pytest

from supplyloom.cli import discover_jobs
from supplyloom.statements import load_statement
from tests.comparing import assert_matches_sql


@contextmanager
def losing_shuffle_output(
    spark, times: int = 3, every_seconds: float = 0.6
) -> Iterator[None]:
    """Simulate executor loss by periodically unregistering all shuffle output.

    Spark aborts a stage after four consecutive failures, so it always recovers from three losses.
    """
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = Event()
    host = spark_env.blockManager().blockManagerId().host()

    def remove_shuffle_output():
        for _ in range(times):
            if not stop_event.wait(every_seconds):
                spark_env.mapOutputTracker().removeOutputsOnHost(host)

    thread = Thread(target=remove_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "name",
    [
        "material_requirements",
        "transport_charges",
        "overlapping_price_periods",
        "critical_supplier_exposure",
        "stream_emergency_transport",
    ],
)
def test_results_match_sql_after_shuffle_output_loss(spark, rough_dir, name):
    with losing_shuffle_output(spark):
        assert_matches_sql(
            discover_jobs()[name](spark, rough_dir), load_statement(name), rough_dir
        )
