"""Test output, alerts, state retention and eviction for streams that use Spark's state store."""

import time
from datetime import datetime, timedelta

import pytest

from supplyloom.statements import load_statement
from supplyloom.streaming import jobs, matching
from supplyloom.streaming.upserts import get_checkpoint_path
from tests.comparing import assert_matches_sql
from tests.rough_tables import generate_dirty_rows, write_table
from tests.sample_rows import header, line, collect_sorted, price, shipped
from tests.stopping import stopped_at


@pytest.fixture(autouse=True)
def few_state_files(settings):
    """Use few partitions, since writing files per state store partition dominates batch time here."""
    settings({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def arrive(tmp_path):
    """Return a function that adds a file to each of the named feeds."""

    def write_feeds(**feeds):
        for feed, rows in feeds.items():
            write_table(
                tmp_path / f"{feed}.parquet", feed, rows, f"part-{time.monotonic_ns()}"
            )
        return str(tmp_path)

    return write_feeds


@pytest.fixture
def match(spark, tmp_path, output, arrive):
    """Return a function that writes order headers and lines, then restarts the pricing job."""
    write_table(tmp_path, "price_condition", [price(100)])

    def run_job(headers, lines, **options):
        input_dir = arrive(order_header=headers, order_item=lines)
        return jobs.stream_priced_lines(spark, input_dir, output.folder, **options)

    return run_job


@pytest.fixture
def watch(spark, output, arrive):
    """Return a function that writes lines and shipments, then restarts the unshipped lines job."""

    def run_job(lines, shipments, **options):
        input_dir = arrive(order_item=lines, shipment_item=shipments)
        return jobs.stream_unshipped_lines(spark, input_dir, output.folder, **options)

    return run_job


def read_state_store(output, table_name, **options):
    reader = output.spark.read.format("statestore").options(**options)
    return reader.load(get_checkpoint_path(output.table(table_name)))


def read_tracked_lines(output):
    return read_state_store(output, "unshipped_notices").select(
        "value.groupState.lines"
    )


def promised_line(order_id, date_suffix, **overrides):
    return line(order_id, promised_delivery_date=f"2025-{date_suffix}", **overrides)


def left(order_id, date_suffix):
    return shipped(date_suffix, order_id, actual_ship_timestamp=f"2025-{date_suffix}")


def test_join_accepts_either_arrival_order_and_ignores_duplicate_headers(
    tmp_path, match
):
    def run_and_get_statuses(headers, lines):
        return collect_sorted(match(headers, lines), "order_id", "status", "revenue")

    assert run_and_get_statuses([header("B")] * 2, [line("A")]) == [
        ("A", "waiting", None)
    ]
    priced_rows = [("A", "priced", 110), ("B", "priced", 220)]
    assert (
        run_and_get_statuses([header("A", "2019-01-01"), header("B")], [line("B", 2)])
        == priced_rows
    )
    write_table(tmp_path, "price_condition", [price(200)])
    final_rows = run_and_get_statuses(
        [header("A", "2019-01-01")], [line("B", 2), line("B", pricing_date=None)]
    )
    assert final_rows == [*priced_rows, ("B", "priced", 440), ("B", "unpriced", None)]


def test_unmatched_line_expires_once_after_both_watermarks_advance(output, match):
    def run_and_get_statuses(headers, lines):
        time.sleep(0.3)
        result_df = match(headers, lines, patience_hours=0.1 / 3600)
        return collect_sorted(result_df.filter("order_id = 'A'"), "status")

    assert run_and_get_statuses([header("B")], [line("A"), line("B")]) == [("waiting",)]
    assert run_and_get_statuses([], [line("C")]) == [("waiting",)]
    assert run_and_get_statuses([header("A"), header("D")], [line("D")]) == [
        ("expired",)
    ]
    assert collect_sorted(output.read("expired_lines"), "order_id") == [("A",), ("C",)]
    assert collect_sorted(
        read_state_store(output, "priced_lines", joinSide="left"), "value.id"
    ) == [("D",)]


def test_duplicate_lines_are_salted_across_state_keys(output, match):
    assert (
        match([header("A")], [line("A")] * 800).filter("status = 'priced'").count()
        == 800
    )
    key_counts_df = (
        read_state_store(output, "priced_lines", joinSide="left").groupBy("key").count()
    )
    assert max(collect_sorted(key_counts_df, "count")) < (
        2 * 800 / matching.SALT_BUCKETS,
    )


def test_pricing_matches_batch_result_after_restarts(tmp_path, match):
    write_table(
        tmp_path, "price_condition", generate_dirty_rows("price_condition", seed=9)
    )
    headers, lines = (
        generate_dirty_rows(feed, seed=9) for feed in ("order_header", "order_item")
    )
    with stopped_at("priced_lines/_commits/000001"):
        match(headers[::2], lines[::2])
    with stopped_at("priced_lines/_commits/000001", once_committed=True):
        match([], [])
    result_df = match(headers[1::2], lines[1::2])
    assert_matches_sql(result_df, load_statement("stream_priced_lines"), str(tmp_path))


def test_timeout_raises_alert_once_and_late_arriving_on_time_shipment_withdraws_it(
    watch,
):
    def run_and_get_notices(lines, shipments):
        return collect_sorted(
            watch(lines, shipments), "order_id", "notice", "first_left_at"
        )

    # This time falls in the daylight saving gap of the test time zone.
    lines = [promised_line("A", "03-09 02:30:00"), promised_line("B", "03-09 02:30:00")]
    assert (
        run_and_get_notices(
            [*lines, promised_line("C", "03-30")], [left("X", "03-10 02:30:00")]
        )
        == []
    )
    raised_notices = [("A", "raised", None), ("B", "raised", None)]
    assert run_and_get_notices([], [left("X", "03-10 02:30:01")]) == raised_notices
    final_notices = run_and_get_notices(
        lines, [left("A", "03-09 02:30:01"), left("B", "03-09 02:30:00")]
    )
    assert final_notices == [
        *raised_notices,
        ("B", "withdrawn", datetime(2025, 3, 9, 2, 30)),
    ]


def test_resolved_lines_are_evicted_and_rows_past_retention_are_reported(output, watch):
    lines = [
        promised_line("A", "01-10"),
        promised_line("B", "01-10"),
        promised_line("C", "06-20"),
        line("D"),
    ]
    watch(lines, [left("B", "01-09"), left("X", "06-01")], memory_days=30)
    assert collect_sorted(
        read_tracked_lines(output).selectExpr("inline(lines)"), "order_id"
    ) == [("C",), ("X",)]
    notices_df = watch(
        [promised_line("A", "01-10"), promised_line("E", "05-20")], [], memory_days=30
    )
    expected = [("A", "raised"), ("A", "too_late"), ("E", "raised")]
    assert collect_sorted(notices_df, "order_id", "notice") == expected


def test_large_order_is_split_across_state_keys_and_mistyped_year_raises_no_alert(
    output, watch
):
    lines = [
        promised_line("A", "06-20", line_number=str(number)) for number in range(300)
    ]
    future_shipment = shipped("S", "X", actual_ship_timestamp="2205-06-01")
    assert watch(lines, [left("X", "06-01"), future_shipment]).isEmpty()
    state_sizes_df = read_tracked_lines(output).selectExpr(
        "max(size(lines))", "sum(size(lines))"
    )
    assert collect_sorted(state_sizes_df) == [(11, 301)]


def test_active_alerts_match_batch_result_after_restart(tmp_path, watch):
    lines, shipments = (
        generate_dirty_rows(feed, seed=9) for feed in ("order_item", "shipment_item")
    )
    with stopped_at("unshipped_notices/_commits/000001", once_committed=True):
        watch(lines[::2], shipments[::2], memory_days=10_000)
    notices_df = watch(lines[1::2], shipments[1::2], memory_days=10_000)
    raised_df, withdrawn_df = (
        notices_df.filter(notices_df.notice == notice).select("order_id", "line_number")
        for notice in ("raised", "withdrawn")
    )
    assert not raised_df.isEmpty()
    active_alerts_sql = f"SELECT order_id, line_number FROM (\n{load_statement('stream_unshipped_lines')})"
    assert_matches_sql(
        raised_df.exceptAll(withdrawn_df), active_alerts_sql, str(tmp_path)
    )


def test_rejects_zero_timeout_and_negative_grace_period(spark, watch):
    with pytest.raises(ValueError, match="positive"):
        matching.join_headers_with_timeout(
            spark.range(1), spark.range(1), "id", timedelta(0)
        )
    with pytest.raises(ValueError, match="negative"):
        watch([], [], grace_days=-1)
