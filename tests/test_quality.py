"""Tests for key integrity checks and order corrections."""

import json

import pytest

from supplyloom.plans.quality import jobs as quality
from supplyloom.plans.sales import jobs as sales
from supplyloom.sources.output import Output
from tests.sample_rows import header, line, collect_sorted, purchase


def test_orphans_and_empty_keys_are_reported_separately(spark, given, output):
    folder = given(
        order_item=[line("lost"), line("lost"), line("lost", product_id="")],
        item_master=[dict(product_id="P")],
    )
    summary = quality.referential_integrity(spark, folder, output.folder)
    assert ("order_item.order_id", 0, 3, 3, 1, 0.0, False) in collect_sorted(summary)
    orphans = output.read("orphan_rows")
    assert (
        collect_sorted(orphans, "relation", "key")
        == [("order_item.order_id", "lost")] * 3
    )
    [empty_key_row] = output.read("empty_key_rows").collect()
    assert empty_key_row.relation == "order_item.product_id"
    assert json.loads(empty_key_row.record)["order_id"] == "lost"
    assert collect_sorted(output.read("integrity_verdict")) == [(13, 1, False)]


def test_duplicate_keys_distinguishes_exact_duplicates_from_conflicts(spark, given):
    rows = [line("resent")] * 2 + [
        line("changed", product_id=p) for p in (None, "", "")
    ]
    duplicates = collect_sorted(
        quality.duplicate_keys(spark, given(order_item=[*rows, line("once")]))
    )
    assert duplicates == [
        ("order_item", "changed|1", 3, 2),
        ("order_item", "resent|1", 2, 1),
    ]


def test_mistyped_keys_suggests_only_unambiguous_matches(spark, given):
    raw_ids = ["ALV-1", "alv-1", " ALV-1 ", "ALV-1X", "ALV-1X", "alv-12", "Twin", "ALV"]
    folder = given(
        item_master=[
            dict(product_id=name) for name in ("ALV-1", "ALV-12", "TWIN", "twin")
        ],
        order_item=[line("1", product_id=name) for name in raw_ids],
    )
    assert collect_sorted(
        quality.mistyped_keys(spark, folder), "key", "child_rows", "likely_key"
    ) == [
        (" ALV-1 ", 1, "ALV-1"),
        ("ALV", 1, None),
        ("ALV-1X", 2, "ALV-1"),
        ("Twin", 1, None),
        ("alv-1", 1, "ALV-1"),
        ("alv-12", 1, "ALV-12"),
    ]


def test_code_lists_are_configurable(spark, given):
    folder = given(
        po_item=[purchase("A", kind=kind) for kind in ("own", "Own ", "direct", None)]
    )
    assert collect_sorted(
        quality.unknown_codes(spark, folder, code_lists={"material_type": ["own"]})
    ) == [
        ("po_item", "material_type", "Own ", 1, "own"),
        ("po_item", "material_type", "direct", 1, None),
    ]


def test_header_audit_distinguishes_missing_from_conflicting_headers(spark, given):
    january, february = "2025-01-01", "2025-02-01"
    order_dates = {
        "sound": [january, january],
        "lost": [None],
        "partly_lost": [january, None],
        "conflicting": [january, february, None],
    }
    rows = [
        purchase(name, order_date=day)
        for name, days in order_dates.items()
        for day in days
    ]
    findings = quality.document_header_audit(spark, given(po_item=rows))
    expected = [(name, name) for name in ("conflicting", "lost", "partly_lost")]
    assert collect_sorted(findings, "document_id", "finding") == expected


def test_minimum_quantities_are_configurable_per_dealer(spark, given):
    folder = given(
        order_header=[header("1")], order_item=[line("1", 3), line("no header", 0)]
    )

    def apply_minimums(*minimums):
        minimums_df = spark.createDataFrame(minimums, "customer_id string, minimum int")
        corrected = sales.fix_minimum_order_quantity(
            spark, folder, dealer_minimums=minimums_df
        )
        return collect_sorted(corrected, "quantity")

    assert apply_minimums(("A", 8), ("A", 8), ("B", None)) == [(1,), (8,)]
    with pytest.raises(Exception, match="more than one minimum is given for A"):
        apply_minimums(("A", 8), ("A", 9))


def test_fix_minimum_order_quantity_is_idempotent(spark, given):
    folder = given(
        order_header=[header("far"), header("near", customer_id="unknown")],
        order_item=[line("far", 3), line("far", None), line("near", 1)],
        partner_master=[dict(partner_id="A", partner_type="dealer", region="overseas")],
    )
    for expected_changes in (1, 0):
        corrected = sales.fix_minimum_order_quantity(spark, folder, folder)
        assert collect_sorted(corrected, "order_id", "quantity") == [
            ("far", 5),
            ("far", None),
            ("near", 1),
        ]
        assert collect_sorted(
            Output(spark, folder).read("minimum_quantity_changes")
        ) == [(expected_changes, 3)]
