"""Compare job outputs with hand-calculated results on sample data with nulls, duplicates and ties."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from decimal import Decimal

import pytest

from supplyloom.cli import discover_jobs
from tests.rough_tables import TABLE_SPECS, write_table
from tests.sample_rows import (
    bom_row,
    stock_count,
    header,
    line,
    price,
    purchase,
    shipped,
    update,
)

JAN, FEB, MAR = "2025-01", "2025-02", "2025-03"


def item(product_id, name=None, hierarchy=None, category=None, market=None):
    attrs = dict(
        item_hierarchy=hierarchy, detail_category=category, import_export_group=market
    )
    return dict(attrs, product_id=product_id, product_name=name)


def partner(partner_id, partner_type="dealer", region=None, **fields):
    return dict(
        partner_id=partner_id, partner_type=partner_type, region=region, **fields
    )


def pay_slip(
    employee, department, period, base, overtime=None, allowances=None, net=None
):
    pay = dict(
        base_salary=base, overtime_pay=overtime, allowances=allowances, net_salary=net
    )
    keys = dict(
        payroll_id=f"{employee} {period}", employee_id=employee, payment_period=period
    )
    return dict(keys, department=department, **pay)


def transport_cost_row(
    cost_id, shipment_id, cost_type, amount, billing_date="2025-01-31"
):
    keys = dict(cost_id=cost_id, shipment_id=shipment_id, cost_type=cost_type)
    return dict(keys, cost_amount=amount, billing_date=billing_date)


def forecast_row(week, snapshot_date, p10, p50, p90, product_id="P"):
    keys = dict(
        product_id=product_id,
        site_id="L",
        forecast_week=week,
        snapshot_date=snapshot_date,
    )
    return dict(keys, p10=p10, p50=p50, p90=p90)


# January sales at pre-tax prices: customer A buys 4 E at 80 and 1 H at 200 (location L); customer B
# buys 1 E at 100 and 4 X at 50 (null location). February has one priced line with a null quantity.
# An undated order adds another 80.
SALES = dict(
    item_master=[
        item("E", "Electra", "EV/suv", "ADAS", "domestic"),
        item("H", "Hybrid", "HEV/suv", "ADAS", "海外市場向け"),
        item("N"),
    ],
    partner_master=[
        partner("A", region="domestic", country="JP", valid_to="2025-01-15"),
        partner("B", region="overseas", country="NA", is_active="inactive"),
        partner("C", region="Overseas"),
        partner("L", "location", "domestic", valid_from="2025-01-20"),
    ],
    price_condition=[
        price(100, product_id="E"),
        price(80, customer_id="A", product_id="E"),
        price(70, "2021-01-01", customer_id="A", product_id="E"),
        price(200, customer_id="DEFAULT", product_id="H"),
        price(50, product_id="X"),
    ],
    order_header=[
        *[header("1")] * 2,
        header("2", "2025-01-31 23:59:59", None, "B"),
        header("3", "2025-02-01", customer_id="Z"),
        header("undated", None),
        header("no lines", "2025-01-20"),
    ],
    order_item=[
        *[line("1", 2, product_id="E")] * 2,
        line("1", 1, product_id="H", line_number="2"),
        line("1", 3, product_id="N", line_number="3"),
        line("2", 1, product_id="E"),
        line("2", 4, product_id="X", line_number="2"),
        line("3", None, product_id="H"),
        line("undated", 1, product_id="E"),
        line("lost", 1, product_id="E"),
    ],
    po_item=[
        *[purchase("1", 154, product_id="E")] * 2,
        purchase("2", 40, "indirect"),
        purchase("3", 50, order_date="2025-03-01", product_id="H"),
        purchase("4", 999, "Direct"),
        purchase("5", 10, product_id=""),
    ],
    payroll=[
        pay_slip("1", "manufacturing", JAN, 100, 10, net=80),
        *[pay_slip("2", None, JAN, 21, -1, 5, net=15)] * 2,
        pay_slip(None, None, None, 7),
    ],
    shipment_item=[
        shipped("S1", "1", customer_id="B"),
        shipped("S1", "1", line_number="2", customer_id="A"),
        shipped("S2", "2", customer_id="C"),
    ],
    transport_cost=[
        transport_cost_row("1", "S1", "freight", 60),
        *[transport_cost_row("2", "S1", "expedite", 15)] * 2,
        transport_cost_row("3", "S2", "Expedite", 9, None),
        transport_cost_row("4", None, "freight", 5, "2024-12-31"),
        transport_cost_row("5", None, None, -5, "2024-01-01"),
    ],
)
SALES_RESULTS = {
    "gross_margin_by_product": [
        (JAN, "E", "Electra", 462, 0.333333),
        (JAN, "H", "Hybrid", 220, 1),
        (JAN, "X", None, 220, 1),
        (FEB, "H", "Hybrid", 0, None),
        (MAR, "H", "Hybrid", 0, None),
    ],
    "ebitda": [(JAN, 902, 584, 200, 384), (FEB, 0, 0, 0, 0), (MAR, 0, -50, 0, -50)],
    "ev_share_by_area": [
        (JAN, "L", 572, 352, 0.615385),
        (JAN, None, 330, 110, 0.333333),
        (FEB, "L", 0, 0, None),
    ],
    "ev_share_by_market": [
        (JAN, "domestic", "JP", 572, 352, 0.615385),
        (JAN, "overseas", "NA", 330, 110, 0.333333),
        (FEB, None, None, 0, 0, None),
    ],
    "safety_share": [(JAN, 902, 682, 0.756098), (FEB, 0, 0, None)],
    "safety_share_by_area": [
        (JAN, "L", 572, 572, 1),
        (JAN, None, 330, 110, 0.333333),
        (FEB, "L", 0, 0, None),
    ],
    "safety_share_by_market": [
        (JAN, "domestic", "JP", 572, 572, 1),
        (JAN, "overseas", "NA", 330, 110, 0.333333),
        (FEB, None, None, 0, 0, None),
    ],
    "unit_share_by_market": [
        (JAN, "domestic", "JP", 8, 4, 5, 0.5, 0.625),
        (JAN, "overseas", "NA", 5, 1, 1, 0.2, 0.2),
        (FEB, None, None, 0, 0, 0, None, None),
    ],
    "transport_cost_ratios": [
        (99 / 990, 99 / (368 + 110 + 99), 99 / 408, 30 / 99, 30 / 990)
    ],
    "transport_cost_by_year": [
        (2024, 2, 0, 5, 0, None, None),
        (2025, 3, 90, 60, 30, 2 / 3, 1 / 3),
    ],
    "build_finance_reports": [
        ("2024-01", 0, 0, 0, 0, 0, -5),
        ("2024-12", 0, 0, 0, 0, 0, 5),
        (JAN, 902, 318, 40, 110, 50, 90),
        (FEB, 0, 0, 0, 0, 0, 0),
        (MAR, 0, 50, 0, 0, 0, 0),
    ],
    "cost_profit_by_year": [
        row
        for name, amount, is_cost_component in [
            ("revenue", 902, False),
            ("direct_materials", 368, True),
            ("indirect_materials", 40, True),
            ("manufacturing_pay", 110, True),
            ("other_pay", 50, True),
            ("transport", 90, True),
            ("cogs", 568, False),
            ("sga", 90, False),
            ("gross_profit", 334, False),
            ("operating_profit", 244, False),
        ]
        for row in [
            (2024, name, 0, None, None),
            (
                2025,
                name,
                amount,
                amount / 902,
                amount / 658 if is_cost_component else None,
            ),
        ]
    ],
    "dealer_cost_to_serve": [
        ("A", 660, 90, 30, 90 / 660),
        ("B", 330, 0, 0, 0),
        ("C", 0, 9, 0, None),
        ("Z", 0, 0, 0, None),
    ],
    "region_mismatch": [
        ("1", "2", "H", "A", "export", "domestic"),
        ("2", "1", "E", "B", "domestic", "overseas"),
    ],
    "sellable_products": [("A", "E", "domestic"), ("B", "H", "export")],
    "dealer_order_frequency": [
        ("A", "domestic", 2, 1, 2, 2),
        ("B", "overseas", 1, 1, 1, 1),
        ("Z", None, 1, 1, 1, 1),
    ],
    "location_month_volume": [
        ("L", JAN, 2, 4, 8, 2, 2),
        (None, JAN, 1, 2, 5, 2, 2.5),
        ("L", FEB, 1, 1, 0, 1, 0),
    ],
    "order_size_distribution": [
        (0, 1, 0, None),
        (1, 2, 1, 0.5),
        (2, 1, 5, 2.5),
        (4, 1, 8, 2),
    ],
    "order_cost_estimate": [
        ("1", "E", 4, 44, 176),
        ("2", "E", 1, 44, 44),
        ("undated", "E", 1, 44, 44),
        ("lost", "E", 1, 44, 44),
        ("1", "H", 1, 50, 50),
        ("3", "H", 0, 50, 0),
    ],
    "inactive_partner_orders": [
        ("1", "2025-01-15", "location", "L", "not_yet_valid"),
        ("2", "2025-01-31", "customer", "B", "inactive"),
        ("no lines", "2025-01-20", "customer", "A", "no_longer_valid"),
    ],
    "payroll_by_department": [
        ("manufacturing", 1, 1, 110, 80, 80),
        (None, 3, 1, 57, 30, 10),
    ],
    "stacked_series": [
        (JAN, "base_salary", 142, 0, 142),
        (JAN, "overtime_pay", 8, 142, 150),
        (JAN, "allowances", 10, 150, 160),
    ],
    "sales_data_checklist": [
        (name, checked, failed, 1 - failed / checked, not failed)
        for name, checked, failed in [
            ("order_header.location_id", 5, 0),
            ("order_header.customer_id", 6, 1),
            ("order_item.order_id", 9, 1),
            ("order_item.product_id", 9, 1),
            ("price_condition.product_id", 5, 1),
            ("price_condition.customer_id", 2, 0),
            ("periods_run_forward", 5, 0),
            ("periods_do_not_overlap", 5, 1),
            ("one_price_per_line", 9, 5),
            ("product_suits_market", 9, 2),
            ("overall", 64, 12),
        ]
    ],
}


def received_purchase(
    order_id, total, received=None, supplier_id="S", material_id="bolt", **fields
):
    dates = dict(expected_delivery_date="2025-01-22", received_date=received)
    keys = dict(supplier_id=supplier_id, material_id=material_id)
    return purchase(order_id, total, **(dates | keys | fields))


PURCHASES = dict(
    item_master=[item("P", "Panther")],
    partner_master=[
        partner("S", "supplier", partner_name="Sato", partner_category="tier1_supplier")
    ],
    po_item=[
        *[
            received_purchase(
                "1", 100, "2025-01-22", product_id="P", quantity=10, received_quantity=5
            )
        ]
        * 2,
        received_purchase(
            "2",
            20,
            "2025-01-20",
            product_id="P",
            material_name="b",
            ship_date="2025-01-18",
        ),
        received_purchase(
            "2", 30, "2025-01-28", product_id="P", material_name="B", line_number=2
        ),
        received_purchase(
            "3",
            50,
            None,
            "T",
            "",
            kind="indirect",
            product_id="",
            material_category="Tools",
        ),
        received_purchase(
            "4", 25, None, "T", None, kind="indirect", order_status="cancelled"
        ),
        received_purchase(
            "5",
            None,
            kind="Direct",
            product_id="R",
            expected_delivery_date="2025-01-25",
        ),
        received_purchase(
            "6",
            5,
            None,
            "",
            kind=None,
            product_id="Q",
            order_date=None,
            ship_date="2024-02-29",
        ),
    ],
    bom_master=[
        bom_row("1", "P", "bolt", supplier_id="S", is_critical="yes"),
        bom_row("2", "P", "bolt", site_id="S000001", supplier_id="S"),
        bom_row("3", "Q", "bolt"),
        bom_row("4", "Q", "nut", is_critical="Yes"),
    ],
)
PURCHASE_RESULTS = {
    "on_time_receiving": [
        (JAN, "S", "bolt", "P", "Sato", "B", "Panther", 2, 1, 0.5),
        (JAN, "S", "bolt", "R", "Sato", None, None, 1, 0, 0),
        (JAN, "T", None, None, None, None, None, 2, 0, 0),
    ],
    "material_cost_analysis": [
        ("type", "direct", 4, 250, 250 / 325, 1),
        ("type", "indirect", 2, 75, 75 / 325, 0.3),
        ("category", "Tools", 1, 50, 2 / 3, 0.2),
        ("category", "unknown", 1, 25, 1 / 3, 0.1),
    ],
    "procurement_verification": [
        (8, 4, 2, 2, 2, 1, 330, 41.25, "2024-02-29", "2025-01-18")
    ],
    "top_purchased_products": [("P", 1, 4, 250), ("Q", 2, 1, 5), ("R", 3, 1, 0)],
    "supplier_scorecard": [
        ("S", 2025, "tier1_supplier", 3, 150, 0.75, 3, 2 / 3, 2, 0.5),
        ("T", 2025, None, 1, 50, 0.25, 0, None, None, None),
    ],
    "purchase_lead_time_audit": [
        ("tier1_supplier", 7, 3, 2, 0, 1, 8),
        (None, None, 2, 0, 0, 0, 7),
    ],
    "component_usage": [("bolt", 3, 2, 2, 1, True), ("nut", 1, 1, 1, 0, False)],
}

SETTLED_PURCHASE = purchase(
    "1", 100, location_id="L", received_date="2025-02-03", payment_date="2025-04-01"
)
LEDGER = dict(
    po_item=[
        *[SETTLED_PURCHASE] * 2,
        purchase("prepaid", 20, "indirect", location_id="L", payment_date="2024-12-01"),
        purchase("unpaid", 3, "Direct", received_date="2024-01-01"),
        purchase("cancelled", 999, order_status="cancelled"),
        purchase("undated", 999, order_date=None, received_date="2025-06-01"),
    ]
)
LEDGER_RESULTS = {
    "location_purchase_ledger": [
        ("L", JAN, 120, 100, 20, 0, 20, 120, 0),
        ("L", FEB, 0, 0, 0, 100, 0, 20, 100),
        ("L", "2025-04", 0, 0, 0, 0, 100, 20, 0),
        (None, JAN, 3, 0, 0, 3, 0, 0, 3),
    ]
}

# Ordered quantity of P: 6 in January, 3 in February, 1 in March, 0 in April and 2 in December.
STOCK = dict(
    item_master=[item("P", "Panther")],
    order_header=[
        header(month, f"2025-{month}-15") for month in ("01", "02", "03", "04", "12")
    ],
    order_item=[
        *[line("01", 3)] * 2,
        line("02", 3),
        line("03"),
        line("04", 0),
        line("12", 2),
    ],
    inventory_record=[
        stock_count(JAN, 4, snapshot_date="2025-01-31", inventory_status="available"),
        stock_count(JAN, 3, snapshot_date="2025-01-31", inventory_status="damaged"),
        stock_count(FEB, 6, snapshot_date="2025-02-28"),
        stock_count(MAR, None),
        stock_count("2025-11", 5, "Q", snapshot_date="2025-11-30"),
        update("2025-12-10", 9),
        update("2025-12-31 23:00:00", 2),
        update("2026-01-01", 7),
    ],
    price_condition=[
        price(1, valid_to="2025-01-31", list_price_ex_tax=10),
        price(2, customer_id="A", list_price_ex_tax=20),
        price(3, customer_id="B", list_price_ex_tax=30),
    ],
    po_item=[
        purchase("1", 90, product_id="P"),
        purchase("2", 999, "indirect", product_id="P"),
        purchase("3", 40, order_date="2025-12-01", product_id="P"),
    ],
    demand_forecast=[
        forecast_row("2025-01-12", "2025-01-01", 0, 1, 2),
        *[forecast_row("2025-01-12", "2025-01-11", 2, 4, 6)] * 2,
        forecast_row("2025-01-12", "2025-01-12", 6, 6, 6),
        forecast_row("2025-01-19", "2025-01-01", 1, 2, 3),
        forecast_row("2025-01-19", "2025-01-11", 9, None, 1),
        forecast_row("2025-01-19", "2025-01-01", 0, 1, 2, "Q"),
    ],
)
STOCK_RESULTS = {
    "inventory_rotation_by_product": [
        (JAN, "P", "Panther", 90, 70, 23.333333),
        (FEB, "P", "Panther", 0, 180, None),
        (MAR, "P", "Panther", 0, 0, None),
        ("2025-11", "Q", None, 0, 0, None),
    ],
    "current_inventory_rotation": [("2025-12", "P", "Panther", 40, 60, 45)],
    "stock_turnover_days": [
        ("P", "L", JAN, 6, 7, 35, "within"),
        ("P", "L", FEB, 3, 6, 60, "above"),
        ("P", "L", MAR, 1, 0, 0, "below"),
    ],
    "sufficiency_by_pair": [("P", "L", 4, 2, 2, 0.5)],
    "current_stock_estimate": [
        ("P", "L", "Panther", 2, "demand"),
        ("Q", "L", "Q", 5, "previous_stock"),
    ],
    "forecast_accuracy": [
        ("P", "L", 2, 6, 6, 4, 4 / 6, 0.5),
        ("Q", "L", 1, 0, 1, 1, None, 1),
    ],
    "repeat_latest_forecast": [
        (
            product,
            "L",
            horizon,
            date(2025, 1, 19) + timedelta(weeks=horizon),
            "2025-01-19",
            *quantiles,
        )
        for product, quantiles in [("P", (9, None, 1)), ("Q", (0, 1, 2))]
        for horizon in range(1, 13)
    ],
}

PROMISED = "2025-01-20 17:00:00"
LATER = "2025-01-20 17:00:01"


def sent(shipment_id, order_id, quantity, shipped_at, arrived_at=None, **fields):
    times = dict(actual_ship_timestamp=shipped_at, actual_arrival_timestamp=arrived_at)
    return shipped(
        shipment_id, order_id, quantity, transportation_mode="sea", **times, **fields
    )


SHIPPING = dict(
    order_header=[header(order_id) for order_id in ("1", "1", "2", "3", "4")],
    order_item=[
        line("1", 4, promised_delivery_date=PROMISED),
        line("1", 1, promised_delivery_date="2025-03-01"),
        line("2", 3, promised_delivery_date=PROMISED),
        line("3", 2, line_number="2"),
        line("3", 2, line_number="10"),
        line("4", 1, product_id="Q"),
    ],
    price_condition=[price(10, list_price_ex_tax=11)],
    shipment_item=[
        *[sent("S1", "1", 1, PROMISED, LATER, delivery_status="delayed")] * 2,
        sent("S2", "1", 1, LATER),
        sent("S3", "1", 1, None),
        sent("S4", "2", 3, "2025-01-19", PROMISED, carrier_name="Blue"),
        sent("S5", "unknown", 1, "2025-02-01"),
    ],
    inventory_record=[
        stock_count(JAN, 3, snapshot_date="2025-01-31"),
        dict(update("2025-12-01", 99), inventory_status="available"),
        dict(update("2025-12-02", 5), inventory_status="available"),
        dict(update("2025-12-02", 5), inventory_status="reserved"),
        dict(update("2025-12-02", 5, "Q"), inventory_status="damaged"),
    ],
    transport_cost=[
        *[transport_cost_row("1", "S1", "freight", 10)] * 2,
        transport_cost_row("2", "S1", "expedite", 5),
        transport_cost_row("3", "S2", "freight", 10),
        transport_cost_row("4", "S2", "freight", None),
        transport_cost_row("5", "S3", "expedite", 7),
        transport_cost_row("6", "S4", "freight", 1),
        transport_cost_row("7", "S4", "expedite", 2),
        transport_cost_row("8", "s1", "customs", 3),
    ],
)
SHIPPING_RESULTS = {
    "on_time_shipping": [(JAN, "P", None, 4, 1, 0.25), (JAN, "Q", None, 1, 0, 0)],
    "on_time_by_carrier": [
        (JAN, None, "sea", 2, 1, 1, 0, 0.5, 0),
        (JAN, "Blue", "sea", *[1] * 6),
    ],
    "split_shipments": [("1", 2, 3, PROMISED, LATER)],
    "freight_invoice_match": [
        ("S1", 1, 15, "ok"),
        ("S2", 2, 10, "billed_twice"),
        ("S3", 0, 7, "unbilled"),
        ("S4", 1, 3, "expedite_without_delay"),
        ("S5", 0, 0, "unbilled"),
        ("s1", 0, 3, "unknown_shipment"),
    ],
    "stock_and_service_report": [
        (JAN, "P", 132, 33, 0.25, 3, 2, 2 / 3),
        (FEB, "P", 0, 0, None, 1, 0, 0),
    ],
    "allocate_stock_to_orders": [
        ("1", "1", "P", "L", PROMISED, 1, 1, 0),
        ("3", "10", "P", "L", None, 2, 2, 0),
        ("3", "2", "P", "L", None, 2, 2, 0),
        ("4", "1", "Q", "L", None, 1, 0, 1),
    ],
}

SHORTAGE = dict(
    SHIPPING,
    inventory_record=[dict(update("2025-12-01", 2), inventory_status="available")],
)
SHORTAGE_RESULTS = {
    "allocate_stock_to_orders": [
        ("1", "1", "P", "L", PROMISED, 1, 1, 0),
        ("3", "10", "P", "L", None, 2, 1, 1),
        ("3", "2", "P", "L", None, 2, 0, 2),
        ("4", "1", "Q", "L", None, 1, 0, 1),
    ]
}

# Monthly order counts from January. An order with a null customer ID extends the period to June.
DEALER_ORDER_PATTERNS = {
    "A": [4, 0, 3, 9],
    "B": [0, 0, 0, 0, 3],
    "C": [1],
    None: [0, 0, 0, 0, 0, 1],
}
CADENCE = dict(
    partner_master=[
        *(partner(dealer_id, region="domestic") for dealer_id in "AC"),
        *(partner(dealer_id, region="overseas") for dealer_id in "BD"),
        partner("E", "customer", "domestic"),
    ],
    order_header=[
        header(
            f"{dealer_id} {month} {order_index}",
            f"2025-0{month}-01",
            customer_id=dealer_id,
        )
        for dealer_id, counts in DEALER_ORDER_PATTERNS.items()
        for month, count in enumerate(counts, 1)
        for order_index in [*range(count)] * 2
    ],
)
CADENCE_RESULTS = {
    "dealer_cadence_review": [
        ("A", "domestic", 4, 1, 1, 2, 2, "within"),
        ("B", "overseas", 5, 0, 1, 4, 1, "above"),
        ("C", "domestic", 6, 0, 0, 6, 5, "below"),
        ("D", "overseas", 6, 0, 0, 6, 6, "no_orders"),
    ]
}

GAPS = dict(
    order_header=[
        header("1", None, " "),
        header("2", location_id=None),
        header("3", LATER),
    ]
)
GAP_RESULTS = {
    "empty_fields": [
        ("order_header", "order_id", 3, 0, 0, 1),
        ("order_header", "location_id", 3, 1, 1, 1 / 3),
        ("order_header", "customer_id", 3, 0, 0, 1),
    ],
    "date_coverage": [
        ("order_header", "order_timestamp", 3, 2, "2025-01-15", "2025-01-20")
    ],
    "approx_purchase_distincts": [("all", 0, 0, 0, 0)],
}
JOB_OPTIONS = dict.fromkeys(
    ["empty_fields", "date_coverage"], {"tables": ["order_header"]}
)

SCENARIOS = {
    "sales": (SALES, SALES_RESULTS),
    "purchases": (PURCHASES, PURCHASE_RESULTS),
    "ledger": (LEDGER, LEDGER_RESULTS),
    "stock": (STOCK, STOCK_RESULTS),
    "shipping": (SHIPPING, SHIPPING_RESULTS),
    "shortage": (SHORTAGE, SHORTAGE_RESULTS),
    "cadence": (CADENCE, CADENCE_RESULTS),
    "gaps": (GAPS, GAP_RESULTS),
}
CASES = [
    (company, job) for company, (_, expected) in SCENARIOS.items() for job in expected
]


def normalize_rows(rows):
    def normalize_value(value):
        if isinstance(value, date):
            return str(value)
        is_number = isinstance(value, int | float | Decimal) and not isinstance(
            value, bool
        )
        return round(float(value), 9) + 0.0 if is_number else value

    return sorted((tuple(map(normalize_value, row)) for row in rows), key=repr)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return a future of each job's rows. Jobs run concurrently as each leaves most cores idle."""
    jobs, futures = discover_jobs(), {}
    with ThreadPoolExecutor(4) as pool:
        for company, (tables, expected) in SCENARIOS.items():
            input_dir = tmp_path_factory.mktemp(company)
            for table in TABLE_SPECS:
                write_table(input_dir, table, tables.get(table, []))
            for job_name in expected:
                args = jobs[job_name], str(input_dir), JOB_OPTIONS.get(job_name, {})
                future = pool.submit(
                    lambda job, path, options: job(spark, path, **options).collect(),
                    *args,
                )
                futures[company, job_name] = future
    return futures


@pytest.mark.parametrize(("company", "job"), CASES)
def test_job_returns_expected_rows(results, company, job):
    assert normalize_rows(results[company, job].result()) == normalize_rows(
        SCENARIOS[company][1][job]
    )
