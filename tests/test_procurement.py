"""Tests for purchase order calculations and updates to the stored purchase table."""

from decimal import Decimal

import pytest

from supplyloom.plans.procurement import jobs
from supplyloom.sources import folders
from supplyloom.sources.bronze import Bronze
from tests.sample_rows import line, collect_sorted, purchase
from tests.stopping import stopped_at, stopped_before


@pytest.fixture
def lines(spark, given):
    return lambda *rows: Bronze(spark, given(po_item=rows)).po_item


def test_header_totals_are_aggregated_from_lines(spark, given):
    common_fields = dict(line_shipping_fee_incl_tax=2200, order_total_incl_tax=6040)
    first = dict(
        line_subtotal_ex_tax=1000, line_tax_amount=100, line_discount_incl_tax=10
    )
    second = dict(line_subtotal_ex_tax=500, line_tax_amount=50, line_number=2)
    rows = [
        purchase("A", 3290, **first, **common_fields),
        purchase("A", 2750, **second, **common_fields),
    ]
    totals = jobs.purchase_order_totals(spark, given(po_item=rows * 2))
    assert collect_sorted(totals) == [("A", 2, 1500, 4000, 150, 10, 6040, 0, True)]


def test_amount_audit_counts_lines_not_findings(spark, given, output):
    inputs = dict(quantity=3, unit_price_ex_tax=1235, line_tax_rate="0.1")
    valid_amounts = dict(
        line_subtotal_ex_tax=3705, line_tax_amount=370, line_subtotal_incl_tax=4075
    )
    rows = [
        purchase("right", 4075, **inputs, **valid_amounts),
        purchase("wrong", **inputs),
    ]
    rows.append(purchase("blank"))
    assert (
        jobs.purchase_amount_audit(
            spark, given(po_item=rows * 2), output.folder
        ).count()
        == 4
    )
    assert collect_sorted(output.read("purchase_amount_summary")) == [
        (2, 1, 1, 0.5, False)
    ]


def test_category_rules_and_price_bands_are_configurable(spark, given):
    ids = ["X-1", "X-BIG-1", "Y-1"]
    folder = given(
        po_item=[purchase(n, 1, material_id=n, unit_price_ex_tax=50) for n in ids]
    )
    out_of_band = jobs.price_out_of_band(
        spark, folder, bands={"X-": (1, 9), "X-BIG-": (1, 50)}
    )
    assert collect_sorted(out_of_band, "material_id") == [("X-1",)]
    spend = jobs.spend_by_part_category(spark, folder, rules=[("X-", "crosses")])
    assert collect_sorted(spend) == [("Other Parts", 1, 1, 1), ("crosses", 2, 2, 2)]


def test_summary_tables_are_written_with_results(spark, given, output):
    folder = given(
        po_item=[purchase(p, 60, product_id=p) for p in "abc"]
        + [purchase("d", 5, "indirect")] * 2,
        order_item=[
            line("1", quantity, product_id=p) for p, quantity in zip("abc", [2, 2, 5])
        ],
    )
    ranked = jobs.unit_cost_by_product(spark, folder, output.folder)
    assert collect_sorted(ranked, "product_id", "cost_rank") == [
        ("a", 1),
        ("b", 1),
        ("c", 3),
    ]
    assert collect_sorted(
        output.read("unit_cost_summary"), "mean", "minimum", "maximum"
    ) == [(24, 12, 30)]
    jobs.indirect_po_summary(spark, folder, output.folder)
    assert collect_sorted(output.read("indirect_po_counts")) == [(5, 2, 1)]
    jobs.procurement_verification(spark, folder, output.folder)
    assert collect_sorted(output.read("purchase_row_counts")) == [
        ("material_category", None, 5),
        ("material_type", "direct", 3),
        ("material_type", "indirect", 2),
    ]


def test_rescale_is_idempotent_across_restarts(spark, given):
    folder = given(
        po_item=[purchase("A", "-10.90", product_id="P")],
        item_master=[dict(product_id="P", item_group="suv")],
    )

    def run_rescale(**kwargs):
        jobs.rescale_purchase_amounts(spark, folder, folder, **kwargs)
        return Bronze(spark, folder).po_item.first().line_total_incl_tax

    with stopped_before(folders, "write_parquet"):
        run_rescale(class_factors=None)
    assert run_rescale(class_factors=None) == -32
    assert run_rescale(general_factor=None) == -38
    assert run_rescale(class_factors=None) == -38
    assert (
        run_rescale(
            class_factors=None, general_factor=Decimal(3), restatement_id="again"
        )
        == -114
    )


def test_rescale_accepts_per_product_factors(spark, given):
    folder = given(
        po_item=[purchase("A", 101, product_id="P"), purchase("B", 101, product_id="Q")]
    )
    factors_df = spark.sql("SELECT 'P' AS product_id, 0.5 AS factor")
    job_kwargs = dict(general_factor=None, product_factors=factors_df)
    rescaled = jobs.rescale_purchase_amounts(spark, folder, **job_kwargs)
    assert collect_sorted(rescaled, "purchase_order_id", "line_total_incl_tax") == [
        ("A", 50),
        ("B", 101),
    ]
    with pytest.raises(ValueError, match="restatement_id"):
        jobs.rescale_purchase_amounts(spark, folder, folder, **job_kwargs)


def test_append_merge_and_rescale_preserve_columns_not_in_schema(spark, lines, output):
    def with_extra_column(order_id, column):
        return lines(purchase(order_id, 10)).selectExpr(
            "*", f"'{order_id}' AS {column}"
        )

    output.write("po_item", with_extra_column("A", "approver"))
    jobs.append_new_purchase_lines(
        spark, output.folder, batch=with_extra_column("B", "project")
    )
    jobs.merge_purchase_receipts(
        spark, output.folder, delivery=with_extra_column("C", "approver")
    )
    jobs.rescale_purchase_amounts(
        spark, output.folder, output.folder, class_factors=None
    )
    jobs.merge_purchase_receipts(spark, output.folder, delivery=lines(purchase("D", 1)))
    assert collect_sorted(
        output.read("po_item"), "approver", "project", "line_total_incl_tax"
    ) == [
        ("A", None, 30),
        ("C", None, 30),
        (None, "B", 30),
        (None, None, 1),
    ]


def test_append_skips_existing_orders_and_preserves_data_files(spark, lines, output):
    existing = output.table("po_item").replace(lines(purchase("A", 1)))
    batch = lines(
        purchase("A", 10, line_number=2), purchase("B", 100), purchase("B", 100)
    )
    batch = batch.select(*reversed(batch.columns))
    first_run, rerun = (
        jobs.append_new_purchase_lines(spark, output.folder, batch=batch) for _ in "12"
    )
    assert collect_sorted(first_run) == [("direct", 1, 2, 1, 3, 201)]
    assert collect_sorted(rerun) == [("direct", 3, 0, 3, 3, 201)]
    assert set(existing.inputFiles()) < set(output.read("po_item").inputFiles())


def test_merge_is_atomic_and_idempotent(spark, lines, output):
    old_id = "PO-2022-000000001"
    recent_id = "PO-2025-000000001"
    output.table("po_item").replace(lines(purchase(old_id), purchase(recent_id)))
    receipt_fields = dict(received_date="2025-02-08", received_quantity=4)
    receipt = purchase(recent_id, order_date="2025-02-01", **receipt_fields)
    batch = lines(receipt, receipt, purchase(recent_id, line_number=2, order_date=None))
    with stopped_at("_commits/000003"):
        jobs.merge_purchase_receipts(spark, output.folder, delivery=batch)
    before_merge = output.read("po_item")
    assert collect_sorted(before_merge, "received_date") == [(None,), (None,)]
    assert collect_sorted(
        jobs.merge_purchase_receipts(spark, output.folder, delivery=batch)
    ) == [
        ("2025-01", 1, 0, 0, 0, 0),
        ("2025-02", 1, 0, 1, 1, 4),
        (None, 1, 1, 0, 0, 0),
    ]
    merged = output.read("po_item")
    assert len(set(before_merge.inputFiles()) & set(merged.inputFiles())) == 1
    jobs.merge_purchase_receipts(spark, output.folder, delivery=batch)
    assert collect_sorted(output.read("po_item")) == collect_sorted(merged)
    jobs.append_new_purchase_lines(spark, output.folder, batch=lines(purchase("later")))
    assert Bronze(spark, output.folder).po_item.count() == 4
