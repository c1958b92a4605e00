"""The live jobs end up with the batch answer, whatever the batches and wherever they stop."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest

from supplyloom.statements import load_statement
from supplyloom.streaming import jobs, overdue
from supplyloom.streaming.upserts import Pace
from tests.comparing import assert_matches_sql
from tests.rough_tables import generate_dirty_rows, write_table
from tests.sample_rows import header, line, collect_sorted, price, shipped, update
from tests.stopping import commit_count, stopped_at

STREAMS = [
    (jobs.stream_current_inventory, "current_stock", ["inventory_record"]),
    (jobs.stream_revenue_by_area, "revenue_by_area", ["order_item"]),
    (jobs.stream_emergency_transport, "emergency_transport", ["transport_cost"]),
    (jobs.stream_order_fulfilment, "order_fulfilment", ["order_item", "shipment_item"]),
]


@pytest.mark.parametrize(
    ("job", "table", "feeds"), STREAMS, ids=[s[1] for s in STREAMS]
)
def test_stops_and_replays_lose_and_double_nothing(
    spark, tmp_path, output, job, table, feeds
):
    folder = tmp_path / "feeds"
    for standing in ("order_header", "price_condition"):
        write_table(folder, standing, generate_dirty_rows(standing, seed=9))

    def arrive(part):
        for feed in feeds:
            rows = generate_dirty_rows(feed, seed=9)[part::3]
            write_table(Path(folder, f"{feed}.parquet"), feed, rows, f"part-{part}")

    def run():
        return job(spark, str(folder), output.folder, pace=Pace(files_per_batch=1))

    arrive(0)
    arrive(1)
    with stopped_at("_commits/000001", once_committed=True):
        run()
    with stopped_at("_commits/000002"):
        run()
    with stopped_at(f"{table}/_commits/000002", once_committed=True):
        run()
    arrive(2)
    assert_matches_sql(run(), load_statement(job.__name__), str(folder))
    assert commit_count(output.folder, table) == 3


def test_a_running_stream_takes_in_files_as_they_arrive(spark, tmp_path, output):
    feed = tmp_path / "feeds" / "inventory_record.parquet"
    feed.mkdir(parents=True)

    def stock_after(number, moment, quantity):
        write_table(tmp_path, "inventory_record", [update(moment, quantity)], "draft")
        (tmp_path / "draft.parquet").rename(feed / f"{number}.parquet")
        deadline = time.monotonic() + 120
        while commit_count(output.folder, "current_stock") < number:
            assert time.monotonic() < deadline and not running.done()
            time.sleep(0.1)
        return output.read("current_stock").first().inventory_quantity

    with ThreadPoolExecutor() as pool:
        places = (str(feed.parent), output.folder)
        pace = Pace(every_seconds=1)
        running = pool.submit(jobs.stream_current_inventory, spark, *places, pace=pace)
        try:
            assert stock_after(1, "2025-12-02", 5) == 5
            assert stock_after(2, "2025-12-01", 9) == 5
            assert stock_after(3, "2025-12-03", 2) == 2
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_sorted(running.result(), "inventory_quantity") == [(2,)]


FEED_JOBS = {
    "intake": (
        jobs.stream_order_intake,
        ["order_header", "order_item"],
        ["accepted_order_lines", "held_order_lines"],
    ),
    "alerts": (
        jobs.stream_overdue_alerts,
        ["order_item", "shipment_item"],
        ["overdue_alert_events", "overdue_alerts", "_alert_timers"],
    ),
}


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Add a file to each of a job's two feeds, and run the job until it has caught up."""

    def run(name, *deliveries):
        job, feeds, _ = FEED_JOBS[name]
        for feed, rows in zip(feeds, deliveries):
            write_table(
                tmp_path / f"{feed}.parquet", feed, rows, f"part-{time.monotonic_ns()}"
            )
        return job(spark, str(tmp_path), output.folder)

    return run


@pytest.mark.parametrize("name", FEED_JOBS)
def test_a_stop_between_any_two_tables_changes_nothing(tmp_path, deliver, name):
    job, feeds, tables = FEED_JOBS[name]
    for standing in ("price_condition", "partner_master", "item_master"):
        write_table(tmp_path, standing, generate_dirty_rows(standing, seed=9))
    first, second = (
        [generate_dirty_rows(feed, seed=9)[part::2] for feed in feeds]
        for part in (0, 1)
    )
    deliver(name, *first)
    for table, rows in zip(tables, [second, [], []]):
        with stopped_at(f"{table}/_commits/000002"):
            deliver(name, *rows)
    assert_matches_sql(deliver(name), load_statement(job.__name__), str(tmp_path))


def test_a_line_waits_expires_and_is_still_priced_once(tmp_path, output, deliver):
    def statuses(headers, lines):
        return collect_sorted(
            deliver("intake", headers, lines), "order_id", "status", "revenue"
        )

    write_table(tmp_path, "price_condition", [price(100)])
    write_table(
        tmp_path, "partner_master", [dict(partner_id="A", partner_type="dealer")]
    )
    write_table(tmp_path, "item_master", [dict(product_id="P")])
    waiting = statuses([header("B-1", "2025-04-15")], [line("A-1"), line("B-1")])
    assert waiting == [("A-1", "waiting", None), ("B-1", "accepted", 110)]
    assert statuses([header("B-2", "2025-04-16")], [])[0] == ("A-1", "expired", None)
    write_table(tmp_path, "price_condition", [price(200)])
    released = statuses(
        [header("A-1"), header("B-1", "2025-04-15")], [line("B-2", product_id="Q")]
    )
    assert released == [
        ("A-1", "accepted", 220),
        ("B-1", "accepted", 110),
        ("B-2", "unknown_product", None),
    ]
    progress = collect_sorted(output.read("intake_progress").drop("clock"))
    assert progress == [(1, 1, 0, 1, 0), (2, 0, 0, 0, 1), (3, 1, 1, 0, 0)]


def test_the_clock_alone_raises_an_alert_and_wakes_no_other_block(
    output, deliver, monkeypatch
):
    def ordered(order_id, day):
        return line(order_id, 2, promised_delivery_date=f"2025-03-{day}")

    def left(order_id, day, quantity=2):
        return shipped(day, order_id, quantity, actual_ship_timestamp=f"2025-03-{day}")

    def recording(state, evaluate=overdue.short_lines):
        evaluated.append({row.order_id for row in state.collect()})
        return evaluate(state)

    evaluated = []
    monkeypatch.setattr(overdue, "short_lines", recording)
    lines = [ordered("A-1", 10), ordered("B-1", 10), ordered("C-1", 30)]
    assert deliver("alerts", lines, [left("X-1", 10)]).isEmpty()
    assert collect_sorted(deliver("alerts", [], [left("X-1", 11)]), "order_id") == [
        ("A-1",),
        ("B-1",),
    ]
    assert evaluated[-1] == {"A-1", "B-1", "X-1"}
    alerts = deliver(
        "alerts", [], [left("A-1", 10), left("B-1", 12, 1), left("B-1", 13, 1)]
    )
    assert collect_sorted(alerts, "order_id", "cleared_at") == [
        ("B-1", datetime(2025, 3, 13))
    ]
    assert collect_sorted(
        output.read("overdue_alert_events"), "batch", "order_id", "event"
    ) == [
        (2, "A-1", "raised"),
        (2, "B-1", "raised"),
        (3, "A-1", "withdrawn"),
        (3, "B-1", "cleared"),
    ]


def test_a_file_that_keeps_an_old_timestamp_is_still_taken_in(spark, tmp_path, output):
    feed = tmp_path / "inventory_record.parquet"

    def deliver_aged(product_id, days):
        write_table(
            feed, "inventory_record", [update("2025-12-01", 1, product_id)], product_id
        )
        os.utime(feed / f"{product_id}.parquet", (time.time() - days * 86400,) * 2)
        stock = jobs.stream_current_inventory(spark, str(tmp_path), output.folder)
        return collect_sorted(stock, "product_id")

    assert deliver_aged("P", 0) == [("P",)]
    assert deliver_aged("Q", 400) == [("P",), ("Q",)]
