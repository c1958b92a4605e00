"""Tests that bucketed joins of headers and lines match unbucketed results without a shuffle."""

import re

import pytest

from supplyloom.operators import fulfilment, orders
from supplyloom.plans.ingest import jobs as ingest
from supplyloom.plans.ingest.documents import DOCUMENT_TABLES
from supplyloom.plans.pricing.jobs import priced_order_lines
from supplyloom.plans.sales.jobs import silver_order_book
from supplyloom.sources import buckets
from supplyloom.sources.bronze import ORDER_TABLES, Bronze
from tests.comparing import assert_same_rows
from tests.executed_plans import recorded_plans
from tests.sample_rows import header, line, collect_sorted, shipped
from tests.test_scaling import executed_plan

TABLES = DOCUMENT_TABLES["order_id"]


@pytest.mark.usefixtures("many_partitions")
def test_bucketed_joins_avoid_shuffle_and_sort(spark, sample_dir, tmp_path):
    unbucketed_dir = str(tmp_path / "plain")
    bucketed_dir = str(tmp_path / "it's in buckets")
    ingest.build_silver_layer(spark, sample_dir, unbucketed_dir, tables=TABLES)
    for _ in range(2):
        ingest.bucket_silver_documents(
            spark, sample_dir, bucketed_dir, documents=["order_id"]
        )
    assert not spark.catalog.listTables(pattern="buckets*")

    def join_headers(folder):
        return orders.left_join_headers(
            *Bronze(spark, folder).tables(*ORDER_TABLES), "customer_id"
        )

    assert_same_rows(
        join_headers(bucketed_dir).collect(), join_headers(unbucketed_dir).collect()
    )
    assert "Exchange" in executed_plan(join_headers(unbucketed_dir))
    assert "Exchange" not in executed_plan(join_headers(bucketed_dir))
    items_df, headers_df = Bronze(spark, bucketed_dir).tables(*ORDER_TABLES)
    assert not re.search(
        r"Exchange|Sort \[", executed_plan(items_df.join(headers_df, "order_id"))
    )
    with recorded_plans(spark) as plans:
        silver_order_book(spark, bucketed_dir)
    assert "SortMergeJoin" in "".join(plans) and "Exchange" not in "".join(plans)


@pytest.mark.usefixtures("many_partitions")
def test_oversize_order_is_excluded_from_buckets(spark, given):
    folder = given(
        order_header=[header(i) for i in range(20)],
        order_item=[line(max(i, 0), line_number=i) for i in range(-99, 20)],
        shipment_item=[shipped("S", 0), shipped("S", 1)],
    )
    expected = priced_order_lines(spark, folder).collect()
    ingest.bucket_silver_documents(
        spark, folder, folder, documents=["order_id"], rows_per_bucket=20
    )
    for name in TABLES:
        bucketed_table = buckets.read(spark, f"{folder}/{name}")
        assert {row.order_id for row in bucketed_table.oversize.collect()} == {"0"}
        assert bucketed_table.buckets.filter("order_id = '0'").isEmpty()
    order_book_df = Bronze(spark, folder).per_document(fulfilment.order_book, *TABLES)
    rows = collect_sorted(order_book_df, "order_id", "lines", "shipped")
    assert rows[:3] == [("0", 100, 1), ("1", 1, 1), ("10", 1, 0)] and len(rows) == 20
    assert executed_plan(order_book_df).count("Bucketed: true") == 3
    assert_same_rows(priced_order_lines(spark, folder).collect(), expected)
