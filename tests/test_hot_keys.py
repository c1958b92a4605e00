"""Skew tests using Spark's event log: no task reads all rows of a hot key (a third of a table)."""

import json
from collections import defaultdict
from concurrent.futures import ProcessPoolExecutor, ThreadPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from supplyloom.cli import discover_jobs
from tests.hot_tables import SKEW_CASES, write_skewed_tables

# Minimum hot key row count across each job's input tables, rounded down.
HOT_ROWS = {
    "priced_order_lines": 5_500,
    "overlapping_price_periods": 5_500,
    "on_time_shipping": 11_000,
    "order_shipment_validation": 11_000,
    "sufficiency_by_pair": 11_000,
    "duplicate_keys": 11_000,
    "allocate_stock_to_orders": 11_000,
    "stream_emergency_transport": 20_000,
    "transport_charges": 24_000,
    "purchase_order_totals": 30_000,
    "supplier_scorecard": 30_000,
    "location_purchase_ledger": 30_000,
}

# Spark's size thresholds, scaled down for the test data. The recommended settings are not needed.
SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "50k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.shuffle.compress": "false",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "6g",
}


def rows_read_by_task(
    folders: dict[str, str], logs: Path
) -> dict[str, dict[int, list[int]]]:
    """Run each job on each folder and return shuffle records read per task, by run and stage."""
    builder = SparkSession.builder.master("local[8]").config(map=SETTINGS)
    spark = builder.config("spark.eventLog.dir", str(logs)).getOrCreate()
    jobs = discover_jobs()

    def run_job(name, case):
        spark.sparkContext.setLocalProperty("run", f"{name}, {case}")
        jobs[name](spark, folders[case]).write.format("noop").mode("append").save()

    with spark, ThreadPoolExecutor(4) as pool:
        for future in [
            pool.submit(run_job, name, case) for name in HOT_ROWS for case in folders
        ]:
            future.result()
    runs = defaultdict(dict)
    stages = defaultdict(list)
    [event_log] = logs.glob("local-*")
    with event_log.open(encoding="utf-8") as lines:
        for event in map(json.loads, lines):
            if event["Event"] == "SparkListenerStageSubmitted":
                stage_id = event["Stage Info"]["Stage ID"]
                runs[event["Properties"].get("run")][stage_id] = stages[stage_id]
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                records_read = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                stages[event["Stage ID"]].append(records_read)
    return dict(runs)


@pytest.fixture(scope="module")
def runs(tmp_path_factory, data_dir):
    """Run the jobs in a separate process, because the event log is scoped to an application."""
    source = str(data_dir / "sf0.1")
    folders = {
        c: write_skewed_tables(source, tmp_path_factory.mktemp("hot"), c)
        for c in SKEW_CASES
    }
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        return pool.submit(
            rows_read_by_task, folders, tmp_path_factory.mktemp("log")
        ).result()


@pytest.mark.parametrize("case", SKEW_CASES)
@pytest.mark.parametrize("name", HOT_ROWS)
def test_no_task_reads_all_rows_of_hot_key(runs, name, case):
    for row_counts in runs[f"{name}, {case}"].values():
        max_rows = max(row_counts, default=0)
        assert max_rows < HOT_ROWS[name] or max_rows < sum(row_counts) / 4, sorted(
            row_counts
        )
