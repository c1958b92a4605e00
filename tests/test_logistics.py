"""Tests for order-shipment validation, split deliveries and transport charges."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

from supplyloom.operators.shipping import Tariff
from supplyloom.plans.logistics import jobs
from supplyloom.sources.schemas import SCHEMAS
from tests.sample_rows import header, line, collect_sorted, shipped


def test_shipment_validation_writes_each_violation_with_values(spark, given, output):
    folder = given(
        order_header=[header("whole"), header("whole"), header("unshipped")],
        order_item=[line("whole", 5), line("unshipped", 5)],
        shipment_item=[
            shipped("early", "whole", 2, shipment_timestamp="2025-01-14"),
            shipped("on the day", "whole", 3, shipment_timestamp="2025-01-15"),
        ],
    )
    summary = jobs.order_shipment_validation(spark, folder, output.folder)
    assert ("overall", 8, 4, 0.5, False) in collect_sorted(summary)
    violations = output.read("order_shipment_violations")
    assert collect_sorted(
        violations, "check_name", "order_id", "shipment_id", "ordered", "shipped"
    ) == [
        ("coverage", "unshipped", None, None, None),
        ("line_quantity", "unshipped", None, 5, 0),
        ("product_quantity", "unshipped", None, 5, 0),
        ("ship_after_order", "whole", "early", None, None),
    ]
    assert collect_sorted(output.read("order_shipment_record_counts")) == [(2, 2, 2, 2)]


def test_status_audit_skips_arrivals_without_promised_date(spark, given, output):
    lines = [
        shipped("1", "unknown", actual_arrival_timestamp="2025-01-20"),
        shipped("2", "unknown", delivery_status="in_transit"),
        shipped("3", "unknown", delivery_status="delivered"),
    ]
    mismatches = jobs.delivery_status_audit(
        spark, given(shipment_item=lines * 2), output.folder
    )
    assert collect_sorted(mismatches) == [
        ("3", "unknown", "1", "delivered", "in_transit")
    ]
    assert collect_sorted(output.read("delivery_status_summary")) == [
        (2, 1, 1, 0.5, False)
    ]


def test_order_split_assigns_remainder_to_last_delivery(spark, given, output):
    plan = spark.createDataFrame(
        [
            (
                order_id,
                delivery_no,
                3,
                "OWN",
                "road",
                datetime(2025, 2, delivery_no, 12),
                arrival,
            )
            for order_id in "AB"
            for delivery_no, arrival in enumerate(
                [datetime(2025, 2, 5), datetime(2025, 2, 9), None], 1
            )
        ],
        """order_id string, delivery_no int, delivery_count int, carrier_code string,
        transportation_mode string, ship_timestamp timestamp_ntz,
        arrival_timestamp timestamp_ntz""",
    )
    folder = given(
        order_item=[line("A", 2), line("B", 7, promised_delivery_date="2025-02-05")]
    )
    shipment_lines = jobs.shipments_from_orders(spark, folder, output.folder, plan=plan)
    assert collect_sorted(
        shipment_lines, "shipment_id", "order_id", "quantity", "delivery_status"
    ) == [
        ("OWN-road-20250201-001", "B", 2, "delivered"),
        ("OWN-road-20250202-001", "B", 2, "delayed"),
        ("OWN-road-20250203-001", "A", 2, "in_transit"),
        ("OWN-road-20250203-002", "B", 3, "in_transit"),
    ]
    headers = output.read("planned_shipment_header")
    assert collect_sorted(headers, "shipment_id") == collect_sorted(
        shipment_lines, "shipment_id"
    )


def test_transport_charges_apply_tariff_and_generate_ids_above_999(
    spark, given, output, many_partitions
):
    rail_fields = dict(transportation_mode="rail", shipment_timestamp="2025-12-10")
    lines = [shipped(f"S{i:04d}", "1", 2, **rail_fields) for i in range(1000)]
    lines[-1]["delivery_status"] = "delayed"
    lines += [
        shipped("undated", "1"),
        shipped("by road", "1", shipment_timestamp="2025-12-10"),
    ]
    tariff = Tariff({"rail": 101}, per_unit=10, expedite_rate=Decimal("0.5"))
    folder = given(shipment_item=lines)
    charges = jobs.transport_charges(spark, folder, output.folder, tariff=tariff)
    assert collect_sorted(charges, "shipment_id", "cost_id", "cost_amount")[-3:] == [
        ("S0998", "COST-2026-999", 121),
        ("S0999", "COST-2026-1000", 121),
        ("S0999", "COST-2026-1001", 60),
    ]
    assert (None, 2026, 1001, 121_060) in collect_sorted(
        output.read("transport_charge_totals")
    )
    skipped = collect_sorted(
        output.read("skipped_shipments"), "shipment_id", "skip_reason"
    )
    assert skipped == [("by road", "unknown_mode"), ("undated", "no_timestamp")]
    exported_csv = next(
        Path(output.folder, "transport_charges").rglob("*.csv")
    ).read_text()
    assert (
        exported_csv.startswith(",".join(SCHEMAS["transport_cost"].names))
        and ",JPY," in exported_csv
    )
